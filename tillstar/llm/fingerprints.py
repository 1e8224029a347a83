"""I-Match document fingerprinting in Spark SQL.

Each document is reduced to its terms with mid-range inverse document frequency (IDF), since the
most common terms carry no signal and the rarest are typos, dates and ids. The sorted distinct terms
are hashed (Chowdhury, Frieder, Grossman and McCabe, 2002). Changing one term changes that hash, so
random subsets of the lexicon are hashed as well (Kołcz, Chowdhury and Alspector, 2004). Large
subsets tolerate edits of a term or two; smaller subsets let some hashes match after larger edits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import (
    build_hash_table,
    let,
    hash_lookup,
    stage,
    text_or_empty,
    with_broadcast_lookup,
)

SUBSET_SHARES = (2 / 3, 1 / 8, 1 / 16, 1 / 32, 1 / 64, 1 / 128, 1 / 256, 1 / 512)
SUBSETS_PER_SHARE = 8

_SEPARATOR = "-"
_HASH_RING_SIZE = 1 << 24


@dataclass(frozen=True)
class Lexicon:
    """A broadcast lookup table of the ``size`` terms within the selected IDF range."""

    table: DataFrame
    size: int

    def fingerprint(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
        fractions: Sequence[float] = SUBSET_SHARES,
        min_terms: int = 5,
        seed: int = 0,
    ) -> DataFrame:
        """Add a fingerprint column of dash-separated hex hashes, without shuffling the documents.

        The first hash covers the whole lexicon. It is followed by ``SUBSETS_PER_SHARE`` hashes for
        each of ``fractions``, empty where the subset contains none of the text's terms. Identical
        texts get identical fingerprints, and null is treated as an empty string. A text with fewer
        than ``min_terms`` lexicon terms uses all its terms instead, to avoid false matches between
        unrelated short texts. Other columns pass through, and empty input produces empty output.
        """

        def select_terms(table: Column, terms: Column) -> Column:
            lexicon_terms = F.filter(
                terms, lambda term: hash_lookup(table, term).isNotNull()
            )
            return let(
                lexicon_terms,
                lambda t: F.when(F.size(t) >= min_terms, t).otherwise(terms),
            )

        def hash_terms(terms: Column) -> Column:
            subsets = [
                _subset_hashes(terms, fraction, f"{seed} {n}")
                for n, fraction in enumerate(fractions)
            ]
            return F.concat_ws(_SEPARATOR, _hash(terms), *subsets)

        def compute_fingerprint(table: Column) -> Column:
            return let(
                F.sort_array(
                    let(_term_hashes(text_col), lambda t: select_terms(table, t))
                ),
                hash_terms,
            )

        return with_broadcast_lookup(docs, output_col, self.table, compute_fingerprint)


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(2000),
    max_terms: int = 2_000_000,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ``ln(document count / document frequency)``, computed over all rows. Terms are lowercased
    runs of letters and digits; terms that appear in only one document are always excluded.
    Regardless of corpus size, the lexicon is bounded by ``exp(max_idf)`` times the mean number of
    distinct terms per document. Exceeding ``max_terms`` raises ``ValueError``; narrow the IDF range.
    """
    num_docs = max(docs.count(), 1)
    doc_freqs = (
        docs.select(F.explode(_term_hashes("text")).alias("key")).groupBy("key").count()
    )
    in_idf_range = F.log(num_docs / F.col("count")).between(min_idf, max_idf) & (
        F.col("count") > 1
    )
    terms = stage(
        doc_freqs.filter(in_idf_range).select("key", F.lit(True).alias("value"))
    )
    size = terms.count()
    if size > max_terms:
        raise ValueError(
            f"the band holds {size} terms, more than {max_terms}; lower max_idf"
        )
    return Lexicon(stage(build_hash_table(terms, size // 2)), size)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring positions empty in both fingerprints."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return let(
        F.array_compact(matches), lambda m: F.size(F.array_remove(m, False)) / F.size(m)
    )


def _term_hashes(text_col: str) -> Column:
    """Return the 64-bit hashes of a text's distinct terms."""
    words = F.array_remove(
        F.split(F.lower(text_or_empty(text_col)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _hash(terms: Column) -> Column:
    return F.lower(F.hex(F.xxhash64(terms)))


def _subset_hashes(terms: Column, fraction: float, salt: str) -> Column:
    """Map terms onto a hash ring and return one hash per subset, each an arc of the ring."""
    arc_length = round(fraction * _HASH_RING_SIZE)
    step = min(arc_length, _HASH_RING_SIZE // SUBSETS_PER_SHARE)

    def filter_by_arc(candidates: Column, start: Column | int, length: int) -> Column:
        def get_offset(term: Column) -> Column:
            return (F.hash(term, F.lit(salt)).cast("bigint") - start).bitwiseAND(
                _HASH_RING_SIZE - 1
            )

        return F.filter(candidates, lambda term: get_offset(term) < length)

    def hash_subsets(candidates: Column) -> Column:
        starts = F.lit([i * step for i in range(SUBSETS_PER_SHARE)])
        subsets = F.transform(
            starts, lambda start: filter_by_arc(candidates, start, arc_length)
        )
        return F.transform(
            subsets, lambda s: F.when(F.size(s) > 0, _hash(s)).otherwise("")
        )

    return let(
        filter_by_arc(terms, 0, (SUBSETS_PER_SHARE - 1) * step + arc_length),
        hash_subsets,
    )
