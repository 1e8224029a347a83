"""Encode pre-tokens with a BPE tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstar.llm.text import slice_by_offsets

ID_TYPE = np.dtype("<u4")

# Unicode normalisation never composes these letters with one another.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class PretokenEncoder:
    """Encodes pre-tokens independently, without adding special tokens, truncating or padding.

    The tokenizer must split wherever ``split_pretokens`` does, and must not add a prefix space.
    """

    def __init__(self, definition: str, memory_bytes: int = 48 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._learn_spellings()
        self._memory_bytes = memory_bytes
        self._memory = pa.schema(
            {"pretoken": pa.string(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token as binary-packed ``ID_TYPE`` values.

        The tokenizer treats a space followed by Latin letters as a single word. These words take a
        fast path: they are translated to the tokenizer's internal representation and passed
        directly to its BPE model, which takes a third of the time.
        """
        translation_table = self._spellings
        bpe_tokenize = self._tokenizer.model.tokenize
        letters = "".join(map(chr, translation_table)).replace(" ", "")
        is_word = pc.match_substring_regex(
            pretokens, f"^ [{letters}]+$" if letters else "^$"
        )
        token_ids, offsets = [], [0]
        for pretoken, use_fast_path in zip(
            pretokens.to_numpy(False), is_word.to_numpy(False).tolist()
        ):
            if use_fast_path:
                token_ids += [
                    token.id
                    for token in bpe_tokenize(pretoken.translate(translation_table))
                ]
            else:
                token_ids += self._tokenizer.encode(
                    pretoken, add_special_tokens=False
                ).ids
            offsets.append(len(token_ids))
        return slice_by_offsets(
            np.array(token_ids, ID_TYPE),
            np.array(offsets) * ID_TYPE.itemsize,
            pa.binary(),
        )

    def encode_or_recall(self, vocabulary: pa.Array) -> pa.Array:
        """Encode distinct pre-tokens, reusing cached results. A full cache evicts its newer half."""
        vocab_indices = pc.index_in(self._memory["pretoken"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_entries = {
            "pretoken": vocabulary.take(miss_indices),
            "ids": self.encode(vocabulary.take(miss_indices)),
        }
        cached_ids = self._memory["ids"].filter(vocab_indices.is_valid())

        self._memory = pa.concat_tables([self._memory, pa.table(new_entries)])
        if self._memory.nbytes > self._memory_bytes:
            self._memory = self._memory.slice(0, len(self._memory) // 2)
        token_ids = pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]])
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn_spellings(self) -> dict[int, str]:
        """Map the leading space and each letter to the tokenizer's representation before BPE merges."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.strip().isalpha() for token in added_tokens):
            return {}
        (prefix,) = pre_tokenize(" a")
        pretokens_by_code = {
            ord(letter): pre_tokenize(" a" + letter) for letter in _LATIN_LETTERS
        }
        letter_map = {
            code: pretokens[0].removeprefix(prefix)
            for code, pretokens in pretokens_by_code.items()
            if len(pretokens) == 1
        }
        return {ord(" "): prefix.removesuffix(letter_map[ord("a")]), **letter_map}


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], PretokenEncoder]:
    """Broadcast a tokenizer's JSON file (a few MB) and return an encoder getter for tasks to call.

    A Python worker retains broadcast values across the tasks of a job. The encoder is stored in the
    broadcast value, so it is built once per worker and its cache lasts for the whole job.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> PretokenEncoder:
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PretokenEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
