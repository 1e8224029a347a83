"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables.
All but the last preserve the schema of ``docs``. Each output is written to the shared checkpoint
directory before the next stage reads it, so executor loss never recomputes an earlier stage.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and tolerates extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.frames import stage
from tillstar.llm.near_dedup import drop_near_duplicates
from tillstar.queries.inputs import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Texts that are null or have no words are dropped. Duplicate rows get the same prediction.
    """
    model = queries.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, queries.MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    Recomputes ``n_chars``. Null or blank texts and duplicate rows are retained.
    """
    all_lines_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_lines")
    )
    texts_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = queries.deduplicate_document_lines(texts_df)
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.col("n_chars"))
    )
    return (
        deduped_df.filter(~all_lines_removed).select(row.alias("row")).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle Jaccard >= 0.8).

    Rows with no words or a null ID are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share of words.

    Null counts as a separate source. Rows with the same source and ID get the same copy count.
    """
    return queries.build_weighted_mix(queries.document_sizes(docs)).take(
        docs, queries.MIX_BUDGET
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including upsampled copies, a sequence and an offset.

    A null or empty text yields a single chunk containing only the end-of-document token.
    """
    return queries.sequence_layout(docs)


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequence layout."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
