"""Test source mixing against a reference that sorts each source's documents by hash."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.mixing import SourceMix, source_sizes, source_targets

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
BUDGETS = [0.2, 0.9, 1.7]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(0, [0, 0, 0]), (0.016, [10, 4, 2]), (1, [20, 180, 800]), (5, [20, 180, 1600])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 800, 1.0),
        ("d", 100, None),
        ("e", 0, 9.0),
    ]
    result = source_targets(
        make_df(spark, SOURCES_SCHEMA, rows), [budget], max_epochs=2
    )
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx(
        [*targets, 0, 0]
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Mix skewed data under two partitionings. The hot source forces boundary bucket refinement."""
    rng = random.Random(5)
    sources = ["hot"] * 30_000 + ["warm"] * 500 + [None] * 40 + ["single"]
    rows = [
        (doc_id, source, rng.choice([0, 1, 30, 900]))
        for doc_id, source in enumerate(sources)
    ]

    def run_mix(partitions):
        sizes_df = make_df(spark, DOCUMENT_SIZES_SCHEMA, rows, partitions)
        weights_df = source_sizes(sizes_df).withColumn(
            "weight", F.col("source_size") ** 0.98
        )
        copies_df = SourceMix(
            sizes_df, source_targets(weights_df, BUDGETS, 2)
        ).with_copies(sizes_df)
        sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
        return (
            copies_df.withColumn("lot", sampling_hash)
            .toPandas()
            .sort_values(["lot", "budget"])
        )

    return run_mix(1), run_mix(7)


def test_hash_thresholds_minimize_error_from_target(mixed):
    for _, group in (
        mixed[0].query("size > 0").groupby(["source", "budget"], dropna=False)
    ):
        target, total = group.target.iloc[0], group["size"].sum()
        candidate_sizes = [
            target // total * total + n for n in (0, *group["size"].cumsum())
        ]
        error = abs((group["size"] * group.copies).sum() - target)
        assert error == pytest.approx(
            min(abs(size - target) for size in candidate_sizes)
        )
        assert group.copies.is_monotonic_decreasing and group.copies.max() <= 2


def test_copy_counts_are_monotonic_in_budget_and_independent_of_partitioning(mixed):
    first, second = (
        pdf.pivot(index="doc_id", columns="budget", values="copies") for pdf in mixed
    )
    assert first.equals(second)
    assert (first.diff(axis=1).iloc[:, 1:] >= 0).all(axis=None)


def test_handles_edge_cases_and_conflicting_columns(spark):
    sources = ["Z", "a", "￿", "🐢", None]
    rows = [(*row, sources[i % 5]) for i, row in enumerate(corpus.edge_case_rows())]
    rows += [(None, "x y", "Z"), (None, "x y", "Z"), (99, "", "é")]
    docs = make_df(
        spark, f"{corpus.DOCUMENTS_SCHEMA}, source string", rows, partitions=3
    )
    docs = corpus.with_conflicting_columns(docs).withColumn("copies", F.lit("theirs"))
    sizes_df = queries.document_sizes(docs)
    assert sorted(row.size for row in sizes_df.collect()) == sorted(
        len((text or "").encode().split()) for _, text, _ in rows
    )

    mix = queries.build_weighted_mix(sizes_df)
    expected = Counter()
    copy_counts = mix.with_copies(docs).collect()
    for row in copy_counts:
        expected[row[:3]] += row.copies
    sampled = mix.take(docs, queries.MIX_BUDGET).collect()
    corpus.assert_columns_preserved(sampled + copy_counts)
    assert (
        len(copy_counts) == len(rows)
        and Counter(row[:3] for row in sampled) == expected
    )
    assert {row.copies for row in sampled} == {"theirs"}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sizes = {"Z": 500, "a": 200, "￿": 100, "🐢": 500, None: 200}
    sizes_df = make_df(
        spark,
        DOCUMENT_SIZES_SCHEMA,
        [(i, *source) for i, source in enumerate(sizes.items())],
    )
    result = queries.build_weighted_mix(sizes_df).with_copies(sizes_df).collect()
    assert {row.source: row.target / 1.5 for row in result} == pytest.approx(sizes)


def test_sample_corpus_mix_is_within_half_a_document_of_each_target(
    spark, sample_corpus
):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_corpus).collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert (
            rows[0].target
            <= 2 * rows[0].source_size
            == 2 * sum(row.size for row in rows)
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )


def test_empty_input_returns_no_rows(spark):
    sizes_df = make_df(spark, DOCUMENT_SIZES_SCHEMA, [])
    assert queries.build_weighted_mix(sizes_df).with_copies(sizes_df).collect() == []
