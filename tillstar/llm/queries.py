"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The directory contains ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``) and ``embeddings``
(``vec_id``, ``embedding``). Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import mixing, packing
from tillstar.llm.embedding_dedup import near_duplicate_vectors
from tillstar.llm.frames import stage
from tillstar.llm.language_id import fit_languages
from tillstar.llm.licenses import fit_licenses
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.near_dedup import near_duplicates
from tillstar.llm.quality import QualityModel, fit_quality
from tillstar.llm.token_counts import count_tokens
from tillstar.operators.ordering import with_row_number
from tillstar.queries.inputs import read_table

MIN_QUALITY = 0.3
NEAR_DUPLICATE_SIMILARITY = 0.85

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return deduplicate_document_lines(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = fit_languages(docs.filter(~F.col("held_out"))).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return fit_licenses(docs).scan(docs).select("doc_id", "licenses", "notices")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.95 and select one to keep per cluster."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    doc_sizes = document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = build_weighted_mix(doc_sizes).with_copies(doc_sizes)
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and select one to keep per cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those too long for a short context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), _tokenizer(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def deduplicate_document_lines(docs: DataFrame) -> DataFrame:
    """Apply ``remove_repeated_lines`` and recompute ``n_chars``."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, excluding the 20% of labels in the holdout set."""
    return fit_quality(docs, labels.filter(~_in_fold(0, 5)))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise each document's ``source`` and ``size`` in words, so words are counted only once."""
    return stage(docs.select("doc_id", "source", mixing.word_count().alias("size")))


def build_weighted_mix(doc_sizes: DataFrame) -> mixing.SourceMix:
    """Build a mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name, nulls last."""
    sources = stage(mixing.source_sizes(doc_sizes))
    ranked = with_row_number(sources, [F.col("source").isNull(), "source"], "rank")
    weight_index = ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weighted = ranked.withColumn(
        "weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index)
    )
    return mixing.SourceMix(
        doc_sizes, mixing.source_targets(weighted, [MIX_BUDGET], MAX_EPOCHS)
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = _tokenizer(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    piece_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(piece_checksums, SEQUENCE_TOKENS)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _tokenizer(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
