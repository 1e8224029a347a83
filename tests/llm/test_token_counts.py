"""Tests that token counts match those from encoding each full text directly."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import collect_rows, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.text import split_pretokens
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.tokenizing import PretokenEncoder

FRAGMENTS = [*"aZé.,!?' \t\n\r1-<|>  \u0085\x1ćΣ日🐢", "'s", "'ll", "<|endoftext|>"]
FRAGMENTS += [" a", " Ñ", "İ", "ß", "ǅ", "ª"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
    "".join
)


def expected_token_counts(rows, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len((text or "").encode()), len(ids)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def whole_and_in_parts(request, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, PretokenEncoder(tokenizer.to_str(), memory_bytes=4000)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_pretoken_encoding_matches_full_text_encoding(whole_and_in_parts, texts):
    tokenizer, encoder = whole_and_in_parts
    vocabulary, codes, row_indices = split_pretokens(pa.array(["skipped", *texts])[1:])
    encoded = encoder.encode_or_recall(vocabulary)
    for i, text in enumerate(texts):
        ids = np.frombuffer(
            b"".join(encoded.take(codes[row_indices == i]).to_pylist()), "<u4"
        )
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pretoken_boundaries_preserve_encoding_across_unicode_ranges(
    whole_and_in_parts,
):
    tokenizer, encoder = whole_and_in_parts
    characters = map(
        chr, [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x10000)]
    )
    text = "".join(f" a{char}.{char}  b" for char in characters)
    vocabulary, codes, _ = split_pretokens(pa.array([text]))
    ids = np.frombuffer(
        b"".join(encoder.encode(vocabulary).take(codes).to_pylist()), "<u4"
    )
    assert np.array_equal(ids, tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("max_common", [0, 500])
def test_edge_case_counts_are_independent_of_join_split(
    spark, tokenizer_path, max_common
):
    rows = corpus.edge_case_rows()
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = collect_rows(count_tokens(docs, path, max_common))
    assert Counter(actual) == Counter(expected_token_counts(rows, path))


def test_sample_corpus_counts_match_reference(spark, sample_corpus, tokenizer_path):
    rows = corpus.sample_rows(sample_corpus)
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    expected = [(*row, row[2] > 512) for row in expected_token_counts(rows, path)]
    assert collect_sorted_rows(queries.token_counts(spark, sample_corpus)) == expected


@pytest.mark.parametrize(("rows", "counts"), [([], []), ([(1, None)], [(1, 0, 0)])])
def test_handles_empty_corpus_and_null_text(spark, tokenizer_path, rows, counts):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    assert (
        collect_sorted_rows(count_tokens(corpus.documents(spark, rows), path)) == counts
    )
