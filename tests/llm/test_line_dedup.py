"""Test line deduplication against a brute-force pairwise reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import final_plan, collect_sorted_rows, settings
from tillstar.llm import frames, line_dedup
from tillstar.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(rows, threshold):
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = []
    results = []
    for doc_id, text in sorted(rows):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in text.split("\n"):
            words = set(line.split())
            is_duplicate = words and any(
                len(words & seen) * min_jaccard.denominator
                >= len(words | seen) * min_jaccard.numerator
                for seen in seen_word_sets
            )
            if words:
                seen_word_sets.append(words)
                n_lines = n_lines + 1
                n_removed = n_removed + is_duplicate
            if not is_duplicate:
                retained_lines.append(line)
        results.append((doc_id, "\n".join(retained_lines), n_lines, n_removed))
    return results


@pytest.fixture(scope="module")
def variations():
    """Generate small-vocabulary lines of varied length, with variants on both sides of the threshold."""
    rng = random.Random(1)
    originals = [
        corpus.random_words(rng, size, 400)
        for size in [*range(1, 30), 60, 150, 400] * 2
    ]
    variants = [
        corpus.mutate_words(rng, words, rng.randint(0, len(words) // 4))
        for words in originals * 14
    ]
    lines = [rng.choice([" ", "  ", "\t"]).join(words) for words in variants]
    lines += ["", " \r"] * 20
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)]


@pytest.mark.parametrize(("threshold", "run_words"), [(0.8, 2), (0.5, 1), (0.85, 4)])
def test_removed_lines_match_brute_force(spark, variations, threshold, run_words):
    docs = corpus.documents(spark, variations)
    result = remove_repeated_lines(docs, threshold, run_words, count_bits=12)
    assert collect_sorted_rows(result) == brute_force_line_dedup(variations, threshold)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpus.edge_case_rows()
    chain = [(1, "a b c d\r\n\na b c d e\ne a b c d f"), (2, "one\nthe same row twice")]
    many_lines = (3, "\n".join(f"line{n % 20_000}" for n in range(30_000)))
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, *chain, many_lines])
    )
    result = remove_repeated_lines(
        docs.withColumn("n_removed", F.lit("stale"))
    ).collect()

    corpus.assert_columns_preserved(result)
    changed = {row.doc_id: (row.text, row.n_removed) for row in result if row.n_removed}
    assert changed == {
        1: ("a b c d\r\n", 2),
        2: ("", 2),
        3: ("\n".join(f"line{n}" for n in range(20_000)), 10_000),
    }
    unchanged = [(row.doc_id, row.text) for row in result if not row.n_removed]
    assert sorted(unchanged, key=repr) == sorted(rows, key=repr)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison would generate a billion pairs and not finish."""
    prefix = " ".join(f"w{n}" for n in range(20))
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id", f"concat('{prefix} own', id) AS text"
    )
    assert collect_sorted_rows(
        remove_repeated_lines(docs).filter("n_removed = 0").select("doc_id")
    ) == [(0,)]


def test_plans_have_no_python_udfs_and_self_join_reuses_exchange(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(final_plan(df))
        return frames.stage(df)

    monkeypatch.setattr(line_dedup, "stage", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        capture_plan(
            remove_repeated_lines(
                corpus.documents(spark, [(1, "a b\nb a")]), count_bits=4
            )
        )
    assert not [plan for plan in plans if "Python" in plan or "InArrow" in plan]
    assert "LeftSemi" in plans[1] and "ReusedExchange" in plans[1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "run_words"), [(0, 1), (1.1, 1), (0.5, 2), (0.8, 5)]
)
def test_rejects_parameters_that_would_miss_duplicates(spark, threshold, run_words):
    with pytest.raises(ValueError):
        remove_repeated_lines(corpus.documents(spark, []), threshold, run_words)
