"""Test language identification against a reference PPM coder and on held-out documents."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows, sql_rows
from tillstar.llm import language_id, queries
from tillstar.llm.language_id import fit_languages

LABELLED_SCHEMA = "lang string, text string"
# Synthetic sentences.
TRAINING_ROWS = [
    ("en", "the cat sat on the mat with the other cat"),
    ("en", "then they went there"),
    ("de", "die katze saß auf der matte und schlief"),
    ("de", ""),
    ("de", None),
    (None, "zzz zzz zzz"),
]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (sample.encode() for sample in training_texts):
        for i, byte in enumerate(data):
            for length in range(min(i, order) + 1):
                context_counts[data[i - length : i]][byte] += 1

    def probability(context, byte):
        excluded, escape_prob = set(), 1
        for start in range(len(context) + 1):
            counts = context_counts[context[start:]]
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    data = text.encode()
    contexts = (data[max(i - order, 0) : i] for i in range(len(data)))
    return -sum(map(math.log2, map(probability, contexts, data)))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = ["t", "the mat", "die matte", "ßüx the katze!", "qqq"]
    models = fit_languages(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS, partitions=2), order
    )
    for row in models.predict(corpus.documents(spark, enumerate(texts), 1)).collect():
        bits = {
            lang: reference_code_length(
                [t for label, t in TRAINING_ROWS if label == lang and t],
                row.text,
                order,
            )
            for lang in ("de", "en")
        }
        best_lang = min(bits, key=bits.get)
        assert row.lang_pred == best_lang
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(
            bits[best_lang]
        )
        assert row.score == pytest.approx(
            2 ** -bits[best_lang] / sum(2**-b for b in bits.values())
        )


@pytest.mark.parametrize(("order", "max_nodes"), [(3, 60), (6, 200), (3, 1), (0, 1)])
def test_sharded_trees_match_unsharded_predictions(
    spark, monkeypatch, order, max_nodes
):
    monkeypatch.setattr(language_id, "_SHARD_NODES", 20)
    texts = [
        "t",
        "the mat",
        "the mat",
        "die matte und",
        "ßüx the katze!",
        "qqq",
        "12",
        "",
        None,
    ]
    docs = corpus.documents(spark, enumerate(texts))
    train_df = make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    unsharded = collect_sorted_rows(fit_languages(train_df, order).predict(docs))
    sharded = collect_sorted_rows(
        fit_languages(train_df, order, max_nodes).predict(docs)
    )
    assert [row[:3] for row in sharded] == [row[:3] for row in unsharded]
    for actual, expected in zip(sharded, unsharded):
        assert actual[3:] == (
            expected[3:]
            if expected[2] == "und"
            else pytest.approx(expected[3:], rel=1e-12)
        )


def test_accuracy_on_held_out_documents(spark, sample_corpus):
    labels = dict(sql_rows(sample_corpus, "SELECT doc_id, lang FROM documents"))
    result = queries.document_languages(spark, sample_corpus).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_sharded_trees_handle_edge_cases_and_conflicting_columns(spark):
    models = fit_languages(make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_nodes=60)
    assert 0 < sum(len(tree[0]) for tree in models.trees.values()) <= 60

    mostly_german = (7, "the cat " * 50 + "die katze und der " * 100_000)
    rows = [*corpus.edge_case_rows(), mostly_german]
    result = models.predict(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()
    corpus.assert_columns_preserved(result)
    assert len(result) == len(rows)
    assert [row.lang_pred for row in result if row.doc_id == 7] == ["de"]
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", row.score >= 0.5) == (has_letter, has_letter)


def test_breaks_ties_alphabetically_and_accepts_invalid_utf8(spark):
    models = fit_languages(
        make_df(spark, LABELLED_SCHEMA, [("yy", "abc"), ("xx", "abc")])
    )
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_rows(
        models.predict(malformed_df).select("lang_pred", "score")
    ) == [("xx", 0.5)]


def test_empty_training_set_predicts_undetermined_language(spark):
    models = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    predictions = models.predict(corpus.documents(spark, [(1, "a")]))
    assert collect_sorted_rows(predictions) == [(1, "a", "und", 0, None)]
    assert models.predict(corpus.documents(spark, [])).collect() == []
