"""License notice detection with a paragraph classifier built on Spark SQL and MLlib.

Each paragraph is represented as a set of word unigrams and bigrams. Logistic regression classifies
it as a license family, ``unknown`` (a notice whose family cannot be identified confidently) or not
a notice. A predicted family is then confirmed by n-gram overlap with one of its templates.

Hard wrapping splits a notice across paragraphs, so continuation paragraphs are also merged and
classified as a group.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    nested_literal,
    build_hash_table,
    let,
    hash_lookup,
    stage,
    text_or_empty,
    with_broadcast_lookup,
)
from tillstar.llm.license_texts import (
    LICENSE_FAMILIES,
    NOTICE_TEMPLATES,
    PLACEHOLDER_NAME,
    UNLISTED_TITLES,
    LicenseFamily,
)
from tillstar.sources.literal import create_literal_df

NO_NOTICE, UNKNOWN = "none", "unknown"

# English stop words, which do not help distinguish notices from other text.
_STOP_WORDS = (
    "a an and are as at be for in is it of on or that the this to with".split()
)

_EXAMPLES_PER_CLASS = 200
_WORD_DROPOUT = 0.1
_HOLDOUT_MODULUS = 4
_TEMPERATURES = np.geomspace(0.25, 4, 33)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier with one temperature-scaled weight per n-gram and class."""

    classes: Sequence[str]
    weights: DataFrame
    intercepts: Sequence[float]
    least_probability: float
    templates: Mapping[str, Sequence[Sequence[int]]]
    paragraph_break: str

    def scan(self, docs: DataFrame, min_overlap: float = 0.75) -> DataFrame:
        """Classify every paragraph and add ``notices`` and ``licenses`` columns, without a shuffle.

        Each notice has a zero-based ``paragraph`` index, ``family``, ``probability``,
        ``template_overlap`` and ``confirmed``, which is true if the overlap reaches ``min_overlap``.
        ``licenses`` lists the confirmed families in sorted order. Both arrays are empty for null or
        empty text. A paragraph gets a single family, so an even split between two families is
        ``unknown``. Duplicate rows get identical results, other columns pass through, and empty
        input returns no rows.

        A paragraph that does not end a sentence is grouped with the next one if that starts in
        lowercase, or if the bigram spanning the break is in the vocabulary. Groups can be any
        length. A notice confirmed on a group takes the index of the group's first paragraph.
        """

        def detect_notices(weights: Column) -> Column:
            def in_vocabulary(ngram: Column) -> Column:
                return hash_lookup(weights, ngram).isNotNull()

            def classify_group(group: Column) -> Column:
                merged = F.array(group[0].withField("words", F.flatten(group["words"])))
                candidates = F.when(
                    F.size(group) > 1, F.concat(merged, group)
                ).otherwise(group)
                return let(
                    F.transform(candidates, classify_paragraph), _reconcile_predictions
                )

            def classify_paragraph(paragraph: Column) -> Column:
                known_ngrams = F.array_distinct(
                    F.filter(_with_bigrams(paragraph["words"]), in_vocabulary)
                )
                return let(
                    known_ngrams,
                    lambda ngrams: classify_ngrams(ngrams, paragraph["number"]),
                )

            def classify_ngrams(ngrams: Column, paragraph_idx: Column) -> Column:
                logits = F.aggregate(
                    ngrams,
                    nested_literal(self.intercepts, "array<double>"),
                    lambda acc, ngram: F.zip_with(
                        acc, hash_lookup(weights, ngram), lambda a, b: a + b
                    ),
                )
                return let(
                    logits,
                    lambda x: self._notice(x, ngrams, paragraph_idx, min_overlap),
                )

            groups = _group_paragraphs(
                F.split(text_or_empty(), self.paragraph_break), in_vocabulary
            )
            return F.flatten(F.transform(groups, classify_group))

        confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
            "family"
        ]
        scanned_df = with_broadcast_lookup(
            docs, "notices", self.weights, detect_notices
        )
        return scanned_df.withColumn(
            "licenses", F.sort_array(F.array_distinct(confirmed_families))
        )

    def _notice(
        self, logits: Column, ngrams: Column, paragraph_idx: Column, min_overlap: float
    ) -> Column:
        """Build a notice struct from a paragraph's logits, or null if no notice is predicted."""
        max_logit = F.array_max(logits)
        top_class = F.element_at(
            F.lit(list(self.classes)), F.array_position(logits, max_logit).cast("int")
        )
        probability = 1 / F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        family = F.when(probability >= self.least_probability, top_class).otherwise(
            UNKNOWN
        )

        templates = nested_literal(self.templates, "map<string, array<array<bigint>>>")
        overlaps = F.transform(
            F.try_element_at(templates, family),
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
        overlap = F.coalesce(F.array_max(overlaps), F.lit(0.0))
        notice = F.struct(
            paragraph_idx.alias("paragraph"),
            family.alias("family"),
            probability.alias("probability"),
            overlap.alias("template_overlap"),
            ((family != UNKNOWN) & (overlap >= min_overlap)).alias("confirmed"),
        )
        return F.when(top_class != NO_NOTICE, notice)


def fit_licenses(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    paragraph_break: str = "\n",
    background_paragraphs: int = 2000,
    precision: float = 0.995,
    seed: int = 0,
) -> LicenseModel:
    """Train a license classifier on synthetic notices for ``families`` and on negative examples.

    The negatives are up to ``background_paragraphs`` paragraphs that do not mention licenses or
    rights, hash-sampled from all of ``docs``, plus random bags of words from the notices. The
    vocabulary comes from the notices' n-grams, so its size is independent of the corpus. A quarter
    of the examples are held out to calibrate the temperature and the probability threshold below
    which a family becomes ``unknown``. The threshold is the lowest value, starting at 0.5, at which
    family predictions reach ``precision``.
    """
    spark = docs.sparkSession
    classes = [NO_NOTICE, UNKNOWN, *families]
    ngrams = F.array_distinct(_ngram_hashes(F.col("text"))).alias("ngrams")
    synthetic_rows = (
        {**example, "lot": i}
        for i, example in enumerate(_generate_training_examples(families, seed))
    )
    synthetic_df = create_literal_df(
        spark, synthetic_rows, "name string, text string, lot bigint"
    )
    background_df = _sample_background_paragraphs(
        docs, paragraph_break, background_paragraphs, seed
    )
    is_held_out = (F.col("lot") % _HOLDOUT_MODULUS == 0).alias("held_out")
    label = (
        (F.array_position(F.lit(classes), F.col("name")) - 1)
        .cast("double")
        .alias("label")
    )
    examples_df = stage(
        synthetic_df.unionByName(background_df).select(label, is_held_out, ngrams)
    )

    notice_ngrams_df = examples_df.filter(F.col("label") > 0).select(
        F.explode("ngrams").alias("ngram")
    )
    vocabulary_df = notice_ngrams_df.groupBy("ngram").count().filter(F.col("count") > 1)
    vocabulary = sorted(ngram for ngram, _ in vocabulary_df.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*map(str, vocabulary)], "terms", "features"
    )
    terms = F.col("ngrams").cast("array<string>")
    examples_df = vectorizer.transform(examples_df.withColumn("terms", terms))
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    ).fit(examples_df.filter(~F.col("held_out")))

    holdout_df = lr_model.transform(examples_df.filter("held_out"))
    labels, logits = zip(
        *holdout_df.select("label", vector_to_array("rawPrediction")).collect()
    )
    temperature, threshold = _calibrate(
        np.array(logits), np.array(labels, int), precision
    )

    coefficients = lr_model.coefficientMatrix.toArray().T / temperature
    entries = (
        {"key": key, "value": class_weights.tolist()}
        for key, class_weights in zip(vocabulary, coefficients)
    )
    weights_df = create_literal_df(spark, entries, "key bigint, value array<double>")
    return LicenseModel(
        classes,
        stage(build_hash_table(weights_df, 8 * len(vocabulary))),
        (lr_model.interceptVector.toArray() / temperature).tolist(),
        threshold,
        _template_ngrams(docs, families),
        paragraph_break,
    )


def _group_paragraphs(
    texts: Column, in_vocabulary: Callable[[Column], Column]
) -> Column:
    """Group paragraphs with their continuations, keeping each one's original index in ``number``.

    Paragraphs with no ``words`` are dropped.
    """

    def tokenize_paragraph(text: Column, i: Column) -> Column:
        return F.struct(
            i.alias("number"), text.alias("text"), _word_hashes(text).alias("words")
        )

    def is_continuation(previous: Column, current: Column) -> Column:
        bigram = F.xxhash64(F.element_at(previous["words"], -1), current["words"][0])
        continues = current["text"].rlike(r"^[^\p{L}\p{N}]*+\p{Ll}") | in_vocabulary(
            bigram
        )
        return continues & ~previous["text"].rlike(r"[.!?]\s*+$")

    def build_groups(paragraphs: Column) -> Column:
        def mark_group_start(paragraph: Column, i: Column) -> Column:
            return F.when(i == 0, i).when(
                ~is_continuation(paragraphs[i - 1], paragraph), i
            )

        def split_at(starts: Column) -> Column:
            def slice_group(start: Column, group_idx: Column) -> Column:
                end = F.coalesce(F.get(starts, group_idx + 1), F.size(paragraphs))
                return F.transform(F.sequence(start, end - 1), lambda i: paragraphs[i])

            return F.transform(starts, slice_group)

        return let(F.array_compact(F.transform(paragraphs, mark_group_start)), split_at)

    non_empty = F.filter(
        F.transform(texts, tokenize_paragraph),
        lambda paragraph: F.size(paragraph["words"]) > 0,
    )
    return let(non_empty, build_groups)


def _reconcile_predictions(verdicts: Column) -> Column:
    """Combine group-level and paragraph-level predictions into the group's notices.

    ``verdicts`` holds the prediction for the merged group, followed by one per paragraph. A family
    confirmed only on the merged group replaces the paragraph predictions, except for confirmed
    notices whose template overlap is at least as high.
    """
    group_pred = verdicts[0]
    paragraph_preds = F.slice(verdicts, 2, F.size(verdicts))
    confirmed = F.filter(paragraph_preds, lambda notice: notice["confirmed"])
    high_overlap = F.filter(
        confirmed,
        lambda notice: notice["template_overlap"] >= group_pred["template_overlap"],
    )
    is_new_family = group_pred["confirmed"] & ~F.array_contains(
        confirmed["family"], group_pred["family"]
    )
    return F.array_compact(
        F.when(F.size(verdicts) == 1, verdicts)
        .when(is_new_family, F.concat(F.array(group_pred), high_overlap))
        .otherwise(paragraph_preds)
    )


def _word_hashes(paragraph: Column) -> Column:
    """Tokenize a paragraph, remove stop words and hash the remaining words."""
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    words = F.filter(
        F.split(normalized, r"[^\p{L}\p{N}]+"), lambda w: ~w.isin("", *_STOP_WORDS)
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_bigrams(hashes: Column) -> Column:
    next_hashes = F.slice(hashes, 2, F.size(hashes))
    return F.concat(
        hashes,
        F.transform(next_hashes, lambda next_hash, i: F.xxhash64(hashes[i], next_hash)),
    )


def _ngram_hashes(paragraph: Column) -> Column:
    """Return a paragraph's unigram and bigram hashes after stop word removal."""
    return let(_word_hashes(paragraph), _with_bigrams)


def _generate_training_examples(
    families: Mapping[str, LicenseFamily], seed: int
) -> Iterator[dict[str, str]]:
    """Yield synthetic notices with word dropout, then random bags of their words as negatives."""
    rng = random.Random(seed)

    def apply_dropout(text: str) -> str:
        return " ".join(
            w for w in text.split() if "{}" in w or rng.random() > _WORD_DROPOUT
        )

    def generate_notice(family: LicenseFamily) -> str:
        snippet = rng.choice([*family.titles, *family.titles, *family.passages])
        is_title = snippet in family.titles
        return (
            apply_dropout(rng.choice(NOTICE_TEMPLATES)).format(snippet)
            if is_title
            else apply_dropout(snippet)
        )

    words = set()
    for name, family in {**families, UNKNOWN: LicenseFamily(UNLISTED_TITLES)}.items():
        for i in range(_EXAMPLES_PER_CLASS):
            # Use each synthetic name once so it stays out of vocabulary, like a real unlisted name.
            text = generate_notice(family).replace(
                PLACEHOLDER_NAME, f"{PLACEHOLDER_NAME}{i}"
            )
            words.update(text.split())
            yield {"name": name, "text": text}
    word_pool = sorted(word for word in words if word.isalpha())
    for _ in range(5 * _EXAMPLES_PER_CLASS):
        yield {
            "name": NO_NOTICE,
            "text": " etc ".join(rng.sample(word_pool, rng.randint(1, 16))),
        }


def _sample_background_paragraphs(
    docs: DataFrame, paragraph_break: str, limit: int, seed: int
) -> DataFrame:
    """Hash-sample about ``limit`` documents and return up to ``limit`` paragraphs with no legal terms."""
    sample_hash = F.xxhash64(F.lit(seed), "text")
    sampled_df = docs.select("text").filter(
        F.pmod(sample_hash, F.lit(max(docs.count(), 1))) < limit
    )
    paragraphs_df = sampled_df.select(
        F.explode(F.split("text", paragraph_break)).alias("text")
    )
    has_legal_terms = F.col("text").rlike(
        r"(?i)licen[cs]|right|permi[st]|domain|prohibit|gpl|\bcc0?\b"
    )
    background_df = (
        paragraphs_df.filter(~has_legal_terms).orderBy(sample_hash).limit(limit)
    )
    return background_df.select(
        F.lit(NO_NOTICE).alias("name"), "text", sample_hash.alias("lot")
    )


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that minimizes log loss and the probability threshold for a family."""

    def log_softmax(temperature: float) -> np.ndarray:
        scaled = logits / temperature
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)

    rows = np.arange(len(labels))
    temperature = max(_TEMPERATURES, key=lambda t: log_softmax(t)[rows, labels].sum())
    confidence = np.exp(log_softmax(temperature).max(axis=1))
    predictions = logits.argmax(axis=1)
    for threshold in np.linspace(0.5, 0.95, 10):
        has_family = (predictions > 1) & (confidence >= threshold)
        if (predictions == labels)[has_family].sum() >= precision * has_family.sum():
            break
    return float(temperature), float(threshold)


def _template_ngrams(
    docs: DataFrame, families: Mapping[str, LicenseFamily]
) -> dict[str, list[list[int]]]:
    rows = [
        {"name": name, "texts": [*f.titles, *f.passages]}
        for name, f in families.items()
    ]
    templates_df = create_literal_df(
        docs.sparkSession, rows, "name string, texts array<string>"
    )
    ngrams = F.transform("texts", lambda text: F.array_distinct(_ngram_hashes(text)))
    return dict(templates_df.select("name", ngrams).collect())
