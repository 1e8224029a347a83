"""Synthetic data for a small shop, covering edge cases.

All names, addresses and social security numbers are fictitious test data, and the malformed
values are intentional.
"""

import datetime as dt
import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
NEXT_USERS_SCHEMA = (
    "line_no bigint, id bigint, name string, email string, signup_date string,"
    " social_security_number string"
)
RAW_USERS_SCHEMA = f"{NEXT_USERS_SCHEMA}, location string"
RAW_BOOKS_SCHEMA = (
    "line_no bigint, book_id bigint, title string, author string, category string,"
    " base_price double, isbn string, publication_year bigint, pages bigint, publisher string"
)
RAW_TRANSACTIONS_SCHEMA = (
    "line_no bigint, transaction_id bigint, user_id string, book_id string, amount double,"
    " timestamp string"
)
OLTP_USERS_SCHEMA = (
    "id bigint, name string, email string, location string, signup_date date,"
    " social_security_number bigint"
)
OLTP_BOOKS_SCHEMA = (
    "book_id bigint, title string, category string, base_price decimal(12,2), author string,"
    " isbn string, publication_year int, pages int, publisher string"
)
OLTP_TRANSACTIONS_SCHEMA = (
    "transaction_id bigint, user_id bigint, book_id bigint, amount decimal(12,2),"
    " timestamp timestamp_ntz"
)
KEY_REQUESTS_SCHEMA = (
    "request_id bigint, request_type string, user_id bigint, new_user_id bigint, book_id bigint,"
    " new_book_id bigint"
)
SNAPSHOTS_SCHEMA = "shop_id bigint, dataset string, run_date date, name string, type string, nullable boolean"
TABLE_SCHEMAS = {
    "raw_users": RAW_USERS_SCHEMA,
    "raw_books": RAW_BOOKS_SCHEMA,
    "raw_transactions": RAW_TRANSACTIONS_SCHEMA,
    "next_users": NEXT_USERS_SCHEMA,
    "next_books": RAW_BOOKS_SCHEMA.replace("pages bigint", "pages double"),
    "next_transactions": f"{RAW_TRANSACTIONS_SCHEMA}, channel string",
    "oltp_users": OLTP_USERS_SCHEMA,
    "oltp_books": OLTP_BOOKS_SCHEMA,
    "oltp_transactions": OLTP_TRANSACTIONS_SCHEMA,
    "key_requests": KEY_REQUESTS_SCHEMA,
    "csv_files": "file_id bigint, shop_id bigint, delivered_at timestamp_ntz, content string",
    "schema_snapshots": SNAPSHOTS_SCHEMA,
}

TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    'a "b", c',
    "two\r\nlines",
    "back\\",
    "Żółw 🐢",
    "x" * 9000,
]
CATEGORIES = [None, "", "Crime", "crime", "Crime ", "Café"]
NUMBERS = [
    None,
    0.0,
    -0.0,
    1e-9,
    2e-9,
    -3.5,
    0.005,
    1.005,
    2.675,
    0.0000005,
    19.99995,
    -0.004,
]
EXTREME_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    9999999999.995,
    9999999999.99,
    3e12,
    2147483647.5,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-12-30 0:0:0",
    " \t2024-11-29 23:59:59\u3000\n",
    "1500-02-28 12:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01  10:00:00",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00.5",
    "2024-01-01 10:00:00Z",
    "2024-01-01",
    "٢٠٢٤-01-01 10:00:00",
]
PARSEABLE_VALUES = {
    "date": [None, "", "2024-13-45", "2024-02-29", "0001-01-01"],
    "number": [
        None,
        "",
        "123-45-INVALID",
        "123-45-INVALID7",
        "000-00-0001",
        "-9-",
        str(2**63 - 1),
    ],
    "user": [None, "", "3", "USER_+4", "USER_0005", "-USER_2", "1USER_1", "USER_999"],
    "book": [
        None,
        "",
        "0",
        "0.9",
        "-0.0",
        "3.99",
        "+4.",
        ".5e1",
        "-2.5",
        "1E1",
        "999.0",
    ],
}
MALFORMED_VALUES = {
    "date": ["2024", "2024-2-01", "2023-02-29", " 2024-01-01", "2024-01-01\n", "soon"],
    "number": ["-", "12 34", "+12", "123-45-invalid", str(2**63), "12\n", "１２"],
    "user": [
        "USER_",
        "user_1",
        "USER_USER_1",
        "USER_1 ",
        "USER_1\n",
        "1.0",
        f"USER_{2**63}",
    ],
    "book": ["1,0", " 1", "1d", "NaN", "Infinity", "0x1", ".", "1e400", f"{2**63}.0"],
}


def write(data_dir, tables):
    """Write all twelve tables as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=1):
    """Generate shuffled rows for every table except `csv_files`."""
    rng = random.Random(seed)
    tables = {
        "raw_users": _with_line_numbers(
            rng, [(*_make_raw_user(rng, False), rng.choice(TEXTS)) for _ in range(90)]
        ),
        "raw_books": _with_line_numbers(
            rng, [_make_raw_book(rng, [None, 100, -1, 2**31]) for _ in range(40)]
        ),
        "raw_transactions": _with_line_numbers(
            rng, [_make_raw_transaction(rng, False, i) for i in range(700)]
        ),
        "next_users": _with_line_numbers(
            rng, [_make_raw_user(rng, True) for _ in range(90)]
        ),
        "next_books": _with_line_numbers(
            rng,
            [_make_raw_book(rng, [*NUMBERS, *EXTREME_NUMBERS, 2.5]) for _ in range(60)],
        ),
        "next_transactions": _with_line_numbers(
            rng, [(*_make_raw_transaction(rng, True, i), "web") for i in range(400)]
        ),
        "oltp_users": [_make_oltp_user(rng, user_id) for user_id in range(-2, 25)],
        "oltp_books": [_make_oltp_book(rng, book_id) for book_id in range(-2, 22)],
        "oltp_transactions": [
            _make_oltp_transaction(rng, transaction_id)
            for transaction_id in rng.sample(range(900), 600)
        ],
        "key_requests": _with_duplicates(
            rng, [_make_key_request(rng, request_id) for request_id in range(150)]
        ),
        "schema_snapshots": _with_duplicates(rng, list(_generate_snapshots(rng))),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.25 else default


def _dirty_values(kind, include_malformed):
    return PARSEABLE_VALUES[kind] + (
        MALFORMED_VALUES[kind] if include_malformed else []
    )


def _skewed_key(rng, max_key):
    return 1 if rng.random() < 1 / 3 else rng.randint(-2, max_key)


def _with_line_numbers(rng, rows):
    """Prepend increasing, non-contiguous line numbers ranging from -2**62 to 2**62."""
    line_numbers = [
        -(2**62),
        *sorted(rng.sample(range(10 * len(rows)), len(rows) - 2)),
        2**62,
    ]
    return [(line_no, *row) for line_no, row in zip(line_numbers, rows)]


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)


def _make_raw_user(rng, include_malformed):
    return (
        _maybe_edge_case(rng, _skewed_key(rng, 30), [None, 2**63 - 1, 3, 4]),
        rng.choice(TEXTS),
        _maybe_edge_case(
            rng, "someone@shop.example", [None, "", "@", "no＠shop.example"]
        ),
        _maybe_edge_case(rng, "2023-05-17", _dirty_values("date", include_malformed)),
        _maybe_edge_case(
            rng, "900-00-1234", _dirty_values("number", include_malformed)
        ),
    )


def _make_raw_book(rng, edge_case_pages):
    return (
        _maybe_edge_case(rng, _skewed_key(rng, 26), [None, 2, 3, 4]),
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        rng.choice(CATEGORIES),
        _maybe_edge_case(rng, rng.choice(NUMBERS), EXTREME_NUMBERS),
        _maybe_edge_case(rng, f"00{rng.randrange(60)}", [None, ""]),
        _maybe_edge_case(rng, 1999, [None, -(2**31), 2**31]),
        _maybe_edge_case(rng, 320, edge_case_pages),
        rng.choice(TEXTS),
    )


def _make_raw_transaction(rng, include_malformed, row_index):
    timestamp = dt.datetime(2024, 11, 1) + dt.timedelta(
        hours=3 * row_index - rng.choice([0, 0, 4, 90])
    )
    in_outage = row_index < 12 or 200 <= row_index < 290
    return (
        _maybe_edge_case(rng, rng.randrange(700, 1300), [None, 7, 7, 7]),
        _maybe_edge_case(
            rng,
            f"USER_{_skewed_key(rng, 33)}",
            _dirty_values("user", include_malformed),
        ),
        _maybe_edge_case(
            rng, f"{_skewed_key(rng, 29)}.0", _dirty_values("book", include_malformed)
        ),
        _maybe_edge_case(
            rng, rng.randrange(1, 90_000) / 1000, NUMBERS + EXTREME_NUMBERS
        ),
        (
            None
            if in_outage
            else _maybe_edge_case(rng, str(timestamp), EDGE_CASE_TIMESTAMPS)
        ),
    )


def _make_oltp_user(rng, user_id):
    emails = [
        None,
        "none",
        "a@x.example",
        " A@X.example ",
        "\ta@x.example",
        "é@x",
        "É@x",
    ]
    return (
        user_id,
        "Ann",
        _maybe_edge_case(rng, f"u{rng.randrange(40)}@x.example", emails),
        rng.choice([None, "", "Town", "town"]),
        _maybe_edge_case(
            rng, dt.date(2023, rng.randint(9, 12), 28), [None, dt.date(2024, 2, 1)]
        ),
        _maybe_edge_case(rng, rng.randrange(40), [None, 0]),
    )


def _make_oltp_book(rng, book_id):
    price = _maybe_edge_case(
        rng, Decimal(rng.randrange(300, 2000)) / 100, [None, Decimal(0), Decimal(-1)]
    )
    category = rng.choice(CATEGORIES)
    isbn = f"00{book_id}"
    return (
        book_id,
        rng.choice(TEXTS[1:]),
        category,
        price,
        rng.choice(TEXTS),
        isbn,
        1999,
        320,
        None,
    )


def _make_oltp_transaction(rng, transaction_id):
    base_time = dt.datetime(2023, 12, 31, 23, 30) + dt.timedelta(
        days=rng.randrange(-120, 91, 5)
    )
    base_time = _maybe_edge_case(
        rng, base_time, [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 2, 26)]
    )
    seconds = rng.choice([0, 0, 0, 60, 120.000001, 1800, 1920.000001, 3720.000002])
    amount = Decimal(
        _maybe_edge_case(rng, "9.99", ["0", "-4", "0.01", "12.5", "9999999999.99"])
    )
    return (
        transaction_id,
        _skewed_key(rng, 27),
        _skewed_key(rng, 24),
        amount,
        base_time + dt.timedelta(seconds=seconds),
    )


def _make_key_request(rng, request_id):
    ids = [rng.choice([None, rng.randrange(45), rng.randrange(45)]) for _ in range(4)]
    return request_id, rng.choice(["rekey", "rekey", "delete", "Rekey"]), *ids


def _generate_snapshots(rng):
    for shop_id in range(3):
        for dataset in ("users", "Users", "books"):
            for day in rng.sample(range(1, 8), 4):
                for name in ("id", "ID", "id ", "a.b", "", "\ufffd", "🐢"):
                    if rng.random() < 0.93:
                        dtype = "Utf8" if rng.random() < 0.05 else "String"
                        nullable = (
                            True if rng.random() < 0.05 else rng.choice([None, False])
                        )
                        yield shop_id, dataset, dt.date(
                            2025, 1, day
                        ), name, dtype, nullable
