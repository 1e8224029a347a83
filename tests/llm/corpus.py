"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random

from pyspark.sql import functions as F

from tests.support import make_df, sql_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "12 34 !!",
    "It's 'tis they'LL, don't. a.b,c!?  x \n\n y\t\tz  ",
    "Żółw 🐢🐢 ΣΑΣ. İstanbul é. 日本語の文。  x  y\u0085 z\x1c w\x00 \U00031350. �",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>. <|ENDOFTEXT|> J\u030cA İi ǅa ßẞ ªº",
]

# Internal column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "_fields _fingerprint_table _notices_table count digest document group key line lot node"
    " numbers others payload place rank result row sketch summary tie version words a.b"
).split()


def documents(spark, rows, partitions=3):
    return make_df(spark, DOCUMENTS_SCHEMA, rows, partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}


def random_words(rng, count, vocab_size=5000):
    """Generate words with a Zipf-like frequency distribution, as in natural language."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def mutate_words(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        new = f"x{rng.randrange(10**6)}"
        words[i : i + 1] = rng.choice(
            [[new], [words[i], new], [] if len(words) > 1 else [new]]
        )
    return words


def edge_case_rows():
    """Return edge-case texts plus a very long text, a duplicate row, a duplicate ID and null IDs."""
    long_text = " ".join(random_words(random.Random(0), 300_000, 10**6))
    duplicate_rows = [(-2, "the same row twice")] * 2 + [
        (-2, "another text under that id")
    ]
    null_id_rows = [(None, "a text without an id"), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS, -20),
        (-1, long_text),
        *duplicate_rows,
        *null_id_rows,
    ]


def sample_rows(data_dir):
    return sql_rows(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")


def expected_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. Edges are index pairs."""
    components = {i: {i} for i in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [min(ids[member] for member in components[i]) for i in range(len(ids))]
