"""Convert a chunk of non-null texts into arrays of bytes, characters or words."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import lengths_to_offsets

CHAR_CLASSES = LETTER, CAPITAL, DIGIT, STOP, SYMBOL, SPACE, NEWLINE, RARE_SPACE = range(
    8
)


def _classify_char(character: str) -> int:
    # A few letters, such as U+0130, end in a combining mark after normalisation, which tokenizers
    # group with any punctuation that follows.
    if (character + unicodedata.normalize("NFKC", character).lower()).isalpha():
        return CAPITAL if character.isupper() else LETTER
    if character == "\n":
        return NEWLINE
    if character.isspace():
        return SPACE if character in " \t\v\f\r" else RARE_SPACE
    if character.isdigit():
        return DIGIT
    return STOP if character in ".,;:!?" else SYMBOL


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


class Words(NamedTuple):
    """Dictionary-encoded words in order, each with a ``vocabulary`` index and a source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offset of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def classify_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and each text's offset. Code points above U+FFFF are symbols."""
    data, _ = raw_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return _CHAR_CLASS_TABLE.take(code_points, mode="clip"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        row_indices[is_non_empty],
    )


def split_pretokens(texts: pa.Array) -> Words:
    """Split texts before whitespace that follows a word, and between a letter and ``.,;:!?``.

    BPE pre-tokenizer regexes also split at these boundaries, so the segments can be encoded
    independently. In prose, they match the tokenizer's own pre-tokens. In other text, a segment may
    contain several, and the tokenizer splits it further using its Unicode tables and special tokens.
    """
    data, _ = raw_bytes(texts)
    char_classes, offsets = classify_characters(texts)
    prev_class = char_classes[:-1]
    next_class = char_classes[1:]
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[1:-1] = (prev_class <= SYMBOL) & (
        (next_class == SPACE) | (next_class == NEWLINE)
    )
    is_boundary[1:-1] |= (prev_class <= CAPITAL) & (next_class == STOP)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    is_char_start = np.append((data & 0xC0) != 0x80, True)
    pretokens = slice_by_offsets(
        data, np.flatnonzero(is_char_start)[boundaries], pa.string()
    )
    encoded = pretokens.dictionary_encode()
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def count_term_frequencies(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, 32-bit term code) pairs and their counts."""
    pairs, counts = np.unique((row_indices << 32) | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
