"""Test the corpus pipeline by validating each stage's output against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.llm.test_packing import count_valid_sequences
from tests.support import make_df, collect_sorted_rows, sql_rows
from tillstar.llm.frames import stage

CORPUS_SCHEMA = f"{corpus.DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint"


def results_by_stage(spark, docs, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        input_df = docs
        docs = stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes or name == "best_fit_packing"
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, sample_corpus):
    docs = spark.read.parquet(f"{sample_corpus}/documents.parquet")
    return results_by_stage(spark, docs, sample_corpus)


def test_quality_filter_agrees_with_labels(results, sample_corpus):
    retained_ids = {row.doc_id for row in results["quality_classifier"]}
    labels = sql_rows(sample_corpus, "SELECT doc_id, quality FROM labels")
    confusion_matrix = Counter(
        (quality, doc_id in retained_ids) for doc_id, quality in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_line_dedup_removes_duplicates_and_updates_n_chars(results):
    lines = [
        line
        for row in results["line_dedup"]
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) > 0 for row in results["line_dedup"])


def test_near_dedup_keeps_one_document_per_cluster(results):
    expected = brute_force_near_duplicates(
        [row[:2] for row in results["line_dedup"]], 80
    )
    expected_ids = sorted(
        doc_id for doc_id, _, _, is_retained in expected if is_retained
    )
    assert sorted(row.doc_id for row in results["minhash_near_dedup"]) == expected_ids


def test_near_dedup_detects_duplicates_with_different_line_breaks(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, "\n".join(words[:-3])), (3, " ".join(words[:50]))]
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, corpus.documents(spark, rows), "unused"
    )
    assert collect_sorted_rows(deduped_df) == [rows[0], rows[2]]


def test_mix_meets_budget_and_all_copies_are_packed(results):
    words_before, words_after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("minhash_near_dedup", "source_mixing")
    )
    copies = Counter(row.doc_id for row in results["source_mixing"])
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and max(copies.values()) == 2
    )
    assert (
        Counter(row.doc_id for row in results["best_fit_packing"] if row.piece == 0)
        == copies
    )
    count_valid_sequences(results["best_fit_packing"], 2048)


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path):
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(*row, None, None, None) for row in corpus.edge_case_rows()]
    docs = corpus.with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMA, rows, partitions=3)
    )
    results = results_by_stage(
        spark, docs.withColumn("n_lines", docs["key"]), str(tmp_path)
    )
    corpus.assert_columns_preserved(results["source_mixing"])
    non_blank_ids = {doc_id for doc_id, text, *_ in rows if (text or "").strip()}
    assert {row.doc_id for row in results["best_fit_packing"]} == non_blank_ids


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for name, schema in {
        "documents": CORPUS_SCHEMA,
        "labels": "doc_id bigint, quality int",
    }.items():
        make_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
