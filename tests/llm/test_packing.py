"""Test sequence packing with a tokenizer round trip, and the genetic algorithm on hard cases."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import make_df, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.island import Island
from tillstar.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)

# These sizes fill exactly nine bins of capacity 100, but best-fit decreasing needs eleven.
HARD_SIZES = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer_path):
    rows = corpus.edge_case_rows()
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    rows += [(n, "a " * n) for n in (510, 511, 512)]
    expected = Counter(expected_pieces(rows, path, 512))
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    packed_df = pack_pieces(
        corpus.with_conflicting_columns(tokenize_and_split(docs, path, 512, 0)), 512
    )

    packed_rows = packed_df.collect()
    corpus.assert_columns_preserved(packed_rows)
    count_valid_sequences(packed_rows, 512)
    assert Counter((*row[:4], bytes(row.token_ids)) for row in packed_rows) == expected
    unpacked_chunks = Counter(
        (
            span.doc_id,
            bytes(row.token_ids[4 * span.offset : 4 * (span.offset + span.length)]),
        )
        for row in assemble_sequences(packed_df).collect()
        for span in row.spans
    )
    assert unpacked_chunks == Counter(
        (chunk[0], chunk[4]) for chunk in expected.elements()
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_corpus, tokenizer_path):
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    expected = expected_pieces(corpus.sample_rows(sample_corpus), path, 2048)
    packed_rows = queries.packed_sequences(spark, sample_corpus).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in expected
    ]
    assert (
        count_valid_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    config = EvolutionConfig(shard_size=len(HARD_SIZES), children=150)
    input_dfs = (
        make_df(spark, "length long", zip(HARD_SIZES * 3), partitions)
        for partitions in (1, 5)
    )
    first, second = (pack_pieces(df, 100, config) for df in input_dfs)
    assert count_valid_sequences(first.collect(), 100) <= 3 * 10
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_population_is_seeded_with_best_fit_decreasing_and_selects_fitter_migrant():
    island = Island(np.array(HARD_SIZES), 100, [0])
    (greedy,) = island.evolve([], size=1, children=0)
    optimal = np.array(
        [*range(6), *[6, 7, 8] * 2, *range(6), *range(6), *[6, 7, 8] * 2]
    )
    assert island.cost(greedy)[0] == 11
    assert island.evolve([greedy, optimal], size=1, children=0)[0] is optimal


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40), st.integers(0, 9))
def test_crossover_assigns_each_item_once_within_bin_capacity(sizes, seed):
    island = Island(np.array(sizes), 30, [seed])
    one_per_bin, (greedy,) = np.arange(len(sizes)), island.evolve(
        [], size=1, children=0
    )
    for parents in ((one_per_bin, greedy), (greedy, one_per_bin), (greedy, greedy)):
        loads = np.bincount(island.crossover(*parents), sizes)
        assert 0 < loads.min() and loads.max() <= 30 and loads.sum() == sum(sizes)


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert queries.sequence_layout(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="does not fit"):
        pack_pieces(make_df(spark, "length long", [(length,)], 1), 100)
