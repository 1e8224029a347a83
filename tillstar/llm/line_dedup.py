"""Deduplicate lines with an exact set-similarity join in Spark SQL.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). The words of each line are sorted by ascending
frequency, so similar lines must have overlapping prefixes. Length and positional filters prune the
candidates, and the remaining pairs are verified by the Jaccard similarity of their word sets.

Even a rare word appears in thousands of lines of a large corpus, so prefixes are matched on
shingles (the ``run`` column) of adjacent words in that sort order. A word found only in this line
invalidates at most ``run_words`` of its shingles, and a word found only in the other line at most
one fewer. A prefix longer than the maximum number of invalidated shingles therefore loses no match.

Texts are tokenised once, and the filters operate on 32-bit word hashes. A collision cannot cause a
false positive, since verification uses the words themselves. It can cause a false negative only if
it occurs within the pair and the pair is right at the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import nested_literal, let, stage, text_or_empty
from tillstar.operators.joins import join_aggregated
from tillstar.sources.scratch import keeping_only_the_last

_BLANKS = " \t\r"
_DOCUMENT = ["has_id", "id", "version"]
_PLACE = [*_DOCUMENT, "number"]
_BITMAPS = [f"bitmap{part}" for part in range(4)]

# A word's sort key is an integer: its frequency level in the high byte, then 24 bits of its hash.
_HASH_BITS = 24
_LEVELS_PER_DOUBLING = 2


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, run_words: int = 2, count_bits: int = 16
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns, and are not
    normalised. Lines are ordered by ``doc_id`` (nulls first) and then by position, and an earlier
    line counts even if it is itself removed. Blank lines are always kept.

    Returns every row with its deduplicated ``text``, its original number of non-blank lines
    (``n_lines``), and the number removed (``n_removed``). Null text stays null. Rows with the same
    id and text are treated as one document and get the same result; different texts with the same
    id are ordered by hash. Other columns pass through, and empty input returns no rows.

    The remaining parameters affect only performance. A larger ``run_words`` (the shingle size)
    shuffles more rows but produces far fewer spurious candidates. Word frequencies are counted in
    ``2 ** count_bits`` hash buckets, which every task holds in memory.
    """
    bounds = _SimilarityBounds(threshold, run_words)
    texts = docs.select(*_document_key_columns(), "text")
    with keeping_only_the_last():
        lines = stage(_distinct_lines(texts))
        candidates = stage(_find_candidates(lines, bounds, count_bits))
        duplicates = _find_near_duplicate_lines(
            candidates, stage(_fetch_lines(texts, candidates)), bounds
        )
        kept_lines = stage(_kept_line_numbers(lines, duplicates))
    return _rebuild_documents(docs, kept_lines)


class _SimilarityBounds:
    """Overlap, length and prefix bounds derived from the Jaccard threshold."""

    def __init__(self, threshold: float, run_words: int):
        if not 0 < threshold <= 1 or run_words < 1:
            raise ValueError("threshold must be in (0, 1] and run_words at least 1")
        self.run_words = run_words
        self._least = min_similarity = Fraction(threshold).limit_denominator(10_000)
        self.prefix_share = (1 - min_similarity) * max(
            run_words, (run_words - 1) / min_similarity
        )
        if self.prefix_share >= 1:
            raise ValueError(
                f"runs of {run_words} words would miss matches at {threshold}"
            )

    def overlap_needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of words two lines must share to reach the threshold."""
        return F.ceil(
            _multiply_by_fraction(size_a + size_b, self._least / (1 + self._least))
        )

    def prefix_runs(self, size: Column) -> Column:
        """Return the prefix length: the most shingles a match can lack, plus the overlap margin."""
        return F.least(
            size,
            F.floor(_multiply_by_fraction(size, self.prefix_share))
            + _chance_overlap_margin(size),
        ).cast("int")

    def runs_needed(self, size: Column) -> Column:
        """Return the minimum number of prefix shingles a line shares with any similar line."""
        min_intact = size - F.floor(_multiply_by_fraction(size, self.prefix_share))
        return F.least(
            min_intact,
            _chance_overlap_margin(F.ceil(_multiply_by_fraction(size, self._least))),
        )

    def lengths_and_positions_fit(self, a: Column, b: Column) -> Column:
        """Check whether two postings of a shingle pass the length and positional filters."""
        slack_a, slack_b = self._spare_words(a, b)
        pos_a = _unpack_position(a)
        pos_b = _unpack_position(b)
        width = self.run_words
        return (
            (F.least(slack_a, slack_b) >= 0)
            & (pos_a - pos_b).between(-slack_b, slack_a)
            & (
                pos_a
                < width * slack_a
                + (width - 1) * slack_b
                + _chance_overlap_margin(_unpack_size(a))
            )
            & (
                pos_b
                < width * slack_b
                + (width - 1) * slack_a
                + _chance_overlap_margin(_unpack_size(b))
            )
        )

    def bitmaps_fit(self) -> Column:
        """Check rows ``a`` and ``b`` against the bitmap filter (Sandes, Teodoro and Melo, 2020)."""
        bit_diffs = (
            F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")) for name in _BITMAPS
        )
        max_distance = sum(self._spare_words(F.col("a.spot"), F.col("b.spot")))
        return sum(map(F.bit_count, bit_diffs)) <= max_distance

    def _spare_words(self, a: Column, b: Column) -> tuple[Column, Column]:
        min_overlap = self.overlap_needed(_unpack_size(a), _unpack_size(b))
        return _unpack_size(a) - min_overlap, _unpack_size(b) - min_overlap


def _pack_posting(size: Column, position: Column, may_be_hot: Column) -> Column:
    """Pack line size, position and hot-key flag into a bigint to shrink the largest shuffle."""
    return F.shiftleft(size.cast("bigint"), 32) + position * 2 + may_be_hot.cast("int")


def _unpack_size(posting: Column) -> Column:
    return F.shiftright(posting, 32)


def _unpack_position(posting: Column) -> Column:
    return F.shiftright(posting.bitwiseAND(0xFFFFFFFF), 1)


def _unpack_may_be_hot(posting: Column) -> Column:
    return posting.bitwiseAND(1) == 1


def _multiply_by_fraction(count: Column, share: Fraction) -> Column:
    return count.cast("bigint") * share.numerator / share.denominator


def _chance_overlap_margin(size: Column) -> Column:
    """Return a shingle overlap that a line of this size is unlikely to reach by chance."""
    return 2 + F.shiftright(size, 5)


def _document_key_columns() -> list[Column]:
    has_id = F.isnotnull("doc_id").alias("has_id")
    id_or_zero = F.zeroifnull("doc_id").alias("id")
    return [has_id, id_or_zero, F.xxhash64("text").alias("version")]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _split_words(line_col: str) -> Column:
    """Split a line into words. Repeated, leading or trailing whitespace yields empty strings."""
    text = F.col(line_col)
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    return F.split(
        F.when(has_tab_or_cr, F.translate(text, "\t\r", "  ")).otherwise(text), " "
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line, with its word hashes in ``words``."""
    numbered_lines = F.transform(
        _split_lines(), lambda line, number: F.struct(number, line)
    )
    hashes = F.array_distinct(
        F.transform(_split_words("line"), lambda word: F.hash(word))
    )
    lines = texts.select(
        *_DOCUMENT, F.inline(numbered_lines).alias("number", "line")
    ).select(*_PLACE, F.xxhash64("line").alias("digest"), hashes.alias("words"))
    # Spark keeps only the first copy per task before the shuffle, so frequent lines cause no skew.
    row_num = F.row_number().over(
        Window.partitionBy("digest", F.hash("words")).orderBy(*_PLACE)
    )
    words = F.array_remove("words", F.hash(F.lit(""))).alias("words")
    first_occurrences = lines.withColumn("copy", row_num).filter(F.col("copy") == 1)
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("line"), *_PLACE, words
    )


def _prefix_shingles(
    lines: DataFrame, bounds: _SimilarityBounds, count_bits: int
) -> DataFrame:
    """Return each prefix shingle (``run``) of each ``line``, with its packed posting (``spot``).

    The frequency of a shingle's first word is an upper bound on its own. It is flagged as a
    possible hot key if that bound exceeds the average number of rows per shuffle partition.
    """

    def hash_bucket(word: Column) -> Column:
        return word.bitwiseAND((1 << count_bits) - 1)

    words = lines.select(F.explode("words").alias("word"))
    counts = dict(words.groupBy(hash_bucket(F.col("word"))).count().collect())
    hot_level = _frequency_level(
        1 + sum(counts.values()) * bounds.prefix_share / _num_shuffle_partitions(lines)
    )
    levels = nested_literal(
        [_frequency_level(counts.get(bucket, 1)) for bucket in range(1 << count_bits)],
        "array<int>",
    )

    def sort_key(word: Column) -> Column:
        level = F.shiftleft(F.get(levels, hash_bucket(word)), _HASH_BITS)
        # Spark sorts an array several times faster when its elements are non-nullable.
        return F.coalesce(
            level.bitwiseOR(F.shiftrightunsigned(word, 32 - _HASH_BITS)), F.lit(0)
        )

    size = F.size("words")
    position = F.col("position")
    shingle = F.xxhash64(
        *[F.get("words", position + offset) for offset in range(bounds.run_words)]
    )
    posting = _pack_posting(
        size, position, F.shiftright(F.get("words", position), _HASH_BITS) >= hot_level
    )
    return (
        lines.filter(size > 0)
        .withColumn("words", F.sort_array(F.transform("words", sort_key)))
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), bounds.prefix_runs(size) - 1))
        )
        .select(shingle.alias("run"), "line", posting.alias("spot"))
    )


def _frequency_level(count: float) -> int:
    return math.ceil(math.log2(count) * _LEVELS_PER_DOUBLING)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_candidates(
    lines: DataFrame, bounds: _SimilarityBounds, count_bits: int
) -> DataFrame:
    """Return lines with enough shared shingles, along with those ``hits``, bitmaps and a ``rank``.

    A semi join cannot split a skewed key, so hot shingles are salted and assumed to be shared.
    """

    def toggle_salt(df: DataFrame) -> DataFrame:
        salt = F.when(_unpack_may_be_hot(F.col("spot")), F.xxhash64("line")).otherwise(
            0
        )
        return df.withColumn("run", F.col("run").bitwiseXOR(salt))

    def build_bitmap(part: int) -> Column:
        def flip_bit(bits: Column, word: Column) -> Column:
            flipped = bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), word)
            )
            return F.when(F.shiftrightunsigned(word, 30) == part, flipped).otherwise(
                bits
            )

        return F.aggregate("words", F.lit(0).cast("bigint"), flip_bit).alias(
            _BITMAPS[part]
        )

    shingles = toggle_salt(_prefix_shingles(lines, bounds, count_bits))
    a, b = F.col("a.spot"), F.col("b.spot")
    # Also accept equal postings. Otherwise each line in a large near-duplicate group would scan all
    # the others without a match, for trailing prefix shingles that only a shorter line could need.
    may_match = (a == b) | bounds.lengths_and_positions_fit(a, b)
    is_candidate_pair = (F.col("a.line") != F.col("b.line")) & may_match
    is_shared = (F.col("a.run") == F.col("b.run")) & (
        _unpack_may_be_hot(a) | is_candidate_pair
    )
    hits = stage(
        toggle_salt(
            shingles.alias("a").join(shingles.alias("b"), is_shared, "left_semi")
        )
        .groupBy("line")
        .agg(F.sort_array(F.collect_list(F.struct("spot", "run"))).alias("hits"))
        .filter(
            F.size("hits") >= bounds.runs_needed(_unpack_size(F.col("hits")[0]["spot"]))
        )
    )
    rank = F.monotonically_increasing_id().alias("rank")
    sorted_lines = lines.join(hits, "line").orderBy(*_PLACE)
    return sorted_lines.select(
        *_PLACE, rank, "hits", *map(build_bitmap, range(len(_BITMAPS)))
    )


def _fetch_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Look up each candidate's ``line`` text in its document, keyed by ``rank``."""

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["number"]])
        )

    line_refs = F.collect_list(F.struct("number", "rank")).alias("wanted")
    return (
        join_aggregated(texts, candidates.groupBy(*_DOCUMENT).agg(line_refs), _DOCUMENT)
        .select(F.inline(let(_split_lines(), attach_line_text)))
        .select("rank", "line")
        .distinct()
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, texts: DataFrame, bounds: _SimilarityBounds
) -> DataFrame:
    """Return the document key and line number of each near-duplicate of an earlier line.

    One match is enough to remove a line. For each of its shingles, it is first compared with the
    earliest line (a likely match for near-duplicates) and the shortest earlier line (a likely match
    for lines that contain a shared passage). This resolves large groups without enumerating their
    pairs. Only unmatched lines are then compared with every earlier line that shares a shingle.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_texts = pairs.join(texts.toDF("other", "other_line"), "other").join(
            texts, "rank"
        )
        words = (
            F.array_remove(_split_words(name), "") for name in ("line", "other_line")
        )
        word_sets = F.array(*map(F.array_distinct, words))
        return stage(pair_texts.filter(let(word_sets, is_similar)).select("rank"))

    def is_similar(word_sets: Column) -> Column:
        overlap = F.size(F.array_intersect(word_sets[0], word_sets[1]))
        return overlap >= bounds.overlap_needed(
            F.size(word_sets[0]), F.size(word_sets[1])
        )

    initial_matches = verify_pairs(_likeliest_pairs(candidates, bounds))
    unmatched = candidates.join(initial_matches, "rank", "left_anti")
    remaining_matches = verify_pairs(_remaining_pairs(unmatched, candidates, bounds))
    return candidates.join(
        initial_matches.union(remaining_matches), "rank", "left_semi"
    ).select(*_PLACE)


def _likeliest_pairs(candidates: DataFrame, bounds: _SimilarityBounds) -> DataFrame:
    """Pair each ``rank`` with the earliest and shortest preceding lines (``other``) per shingle."""
    posting = F.col("spot")
    salt = F.when(
        _unpack_may_be_hot(posting), F.col("rank") % _num_shuffle_partitions(candidates)
    )
    preceding = Window.partitionBy("run", salt).orderBy("rank")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    earliest = F.struct(
        F.first("rank").over(preceding), F.first(posting).over(preceding)
    )
    shortest = F.struct(
        F.min_by("rank", posting).over(preceding), F.min(posting).over(preceding)
    )
    return (
        candidates.select("rank", F.inline("hits"))
        .withColumn("likeliest", F.array(earliest, shortest))
        .select("rank", posting, F.inline("likeliest").alias("other", "other_spot"))
        .filter(bounds.lengths_and_positions_fit(posting, F.col("other_spot")))
        .groupBy("rank", "other", _unpack_size(posting).alias("size"))
        .count()
        .filter(F.col("count") > bounds.runs_needed(F.col("size")))
    )


def _remaining_pairs(
    unmatched: DataFrame, candidates: DataFrame, bounds: _SimilarityBounds
) -> DataFrame:
    """Pair each unmatched ``rank`` with every earlier line (``other``) that passes all filters.

    A hit is skipped if both lines also share the previous hit, which already covers the pair.
    """
    hits = F.transform(
        "hits", lambda hit, i: hit.withField("before", F.get("hits", i - 1)["run"])
    )
    a, b = (
        lines.select("rank", *_BITMAPS, F.inline(hits))
        for lines in (unmatched, candidates)
    )
    return (
        a.alias("a")
        .join(b.alias("b"), "run")
        .filter(F.col("b.rank") < F.col("a.rank"))
        .filter(F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True)))
        .filter(bounds.lengths_and_positions_fit(F.col("a.spot"), F.col("b.spot")))
        .filter(bounds.bitmaps_fit())
        .select("a.rank", F.col("b.rank").alias("other"))
        .distinct()
    )


def _kept_line_numbers(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` to keep per document, excluding exact and near duplicates."""
    first_numbers = first_occurrences.select(*_DOCUMENT, F.col("number").alias("first"))
    kept_numbers = F.array_except(
        F.collect_list("first"), F.collect_list("number")
    ).alias("numbers")
    return (
        first_numbers.unionByName(duplicates, allowMissingColumns=True)
        .groupBy(*_DOCUMENT)
        .agg(kept_numbers)
    )


def _rebuild_documents(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each document's text from its kept and blank lines."""
    kept_numbers = F.coalesce("numbers", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        def build_result(blank_numbers: Column) -> Column:
            output_numbers = F.array_union(kept_numbers, blank_numbers)
            text = F.concat_ws(
                "\n", F.transform(F.sort_array(output_numbers), lambda n: lines[n])
            )
            return F.struct(
                F.when(F.isnotnull("text"), text).alias("text"),
                (F.size(lines) - F.size(blank_numbers)).alias("n_lines"),
                (F.size(lines) - F.size(output_numbers)).alias("n_removed"),
            )

        def is_blank(number: Column) -> Column:
            return (lines[number] < "!") & (
                F.ltrim(lines[number], F.lit(_BLANKS)) == ""
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_blank), build_result
        )

    result_cols = ("text", "n_lines", "n_removed")
    passthrough = F.struct("*").dropFields(*result_cols).alias("others")
    joined = docs.select(*_document_key_columns(), "text", passthrough).join(
        kept_lines, _DOCUMENT, "left"
    )
    columns = {name.lower(): F.col("others")[name].alias(name) for name in docs.columns}
    columns |= {name: F.col("result")[name].alias(name) for name in result_cols}
    return joined.withColumn("result", let(_split_lines(), rebuild_text)).select(
        *columns.values()
    )
