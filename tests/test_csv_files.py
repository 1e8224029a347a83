"""Tests for reading and writing CSV files. Edge-case and malformed inputs are synthetic."""

import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    collect_sorted_rows,
    settings,
)
from tillstar.errors import MalformedDeliveryError
from tillstar.sources import csv_files
from tillstar.sources.csv_files import add_header_file, read_csv, write_csv

SPECIAL_FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "#",
    "a",
    "🐢",
    "\0",
    "\ufeff",
    "null",
]


def write_files(path, **files):
    for name, text in files.items():
        (path / f"{name}.csv").write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize(("files", "split"), [(1, "128m"), (12, "128m"), (2, "2000")])
def test_round_trip_preserves_values_and_order(spark, tmp_path, files, split):
    rng = random.Random(files)

    def make_text():
        return rng.choice(
            [
                None,
                *[
                    "".join(rng.choices(SPECIAL_FRAGMENTS, k=length))
                    for length in range(6)
                ],
            ]
        )

    numbers = [None, -0.0, 1e-300, 0.1 + 0.2, math.nan, -math.inf]
    records = [(make_text(), rng.choice(numbers), make_text()) for _ in range(1500)] + [
        ("x" * 200_000, None, None)
    ]
    rows = [(7 * i, *record) for i, record in enumerate(records)]
    input_df = make_df(
        spark,
        "line_no bigint, first string, number double, last string",
        rows,
        partitions=5,
    )

    path = str(tmp_path / "out")
    write_csv(input_df, path, files)
    add_header_file(input_df, path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        result_df = read_csv(spark, path, {"first": "string", "last": "string"})
    assert_same_rows(
        collect_rows(result_df),
        [(line_no, *record) for line_no, record in enumerate(records, 1)],
    )


def test_uses_compatible_declared_types_and_infers_the_rest(spark, tmp_path):
    path = write_files(
        tmp_path,
        a="isbn,price,pages,year,copies,gift,a.b,unused\n007,1,10,,1,true,1,\n",
        b='isbn,price,pages,year,copies,gift,a.b,unused\n008,2,2.5,,"",FALSE,true,\n',
    )
    df = read_csv(
        spark,
        path,
        {"isbn": "string", "price": "double", "pages": "bigint", "year": "bigint"},
    )
    expected_types = [
        "bigint",
        "string",
        "double",
        "double",
        "bigint",
        "bigint",
        "boolean",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert collect_sorted_rows(df)[1] == (
        2,
        "008",
        2.0,
        2.5,
        None,
        None,
        False,
        "true",
        None,
    )


def test_reads_files_in_natural_sort_order(spark, tmp_path):
    path = write_files(
        tmp_path, part10="\ufeffn\r\n3\r\n\r\n4\r\n", part9="n\n1\n2", part1="n\n"
    )
    assert collect_sorted_rows(read_csv(spark, path)) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("broadcast_up_to", [0, csv_files.MAX_BROADCAST_SPLITS])
def test_multi_split_read_preserves_row_order(
    spark, tmp_path, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_SPLITS", broadcast_up_to)
    path = write_files(
        tmp_path, large="n\n" + "".join(f"{n}\n" for n in range(1, 20_001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        df = read_csv(spark, f"{path}/large.csv")
    assert len(df.inputFiles()) > 10
    assert collect_sorted_rows(df) == [(n, n) for n in range(1, 20_001)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_split_read_handles_values_spanning_splits(spark, tmp_path, line_end):
    notes = [
        '5" wide',
        "two\nlines",
        "\n",
        '"\n"\n',
        "1,looks like\n" * 60,
        "a\n\n \nb",
        "x",
    ] * 3
    fields = [n if "\n" not in n else '"' + n.replace('"', '""') + '"' for n in notes]
    lines = [
        '\ufeffn,"a ""note""",again',
        *(f"{n},{f},{f}" for n, f in enumerate(fields, 1)),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = read_csv(spark, write_files(tmp_path, large=line_end.join(lines)))
    assert len(df.inputFiles()) > 3 and df.columns[2] == 'a "note"'
    assert collect_sorted_rows(df) == [
        (n, n, note, note) for n, note in enumerate(notes, 1)
    ]


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ('1,"open', "left open"),
        ('1,"closed"too soon', "misplaced quote"),
        ('1,"a\nb",3', "longer"),
    ],
)
def test_multi_split_read_rejects_malformed_records(spark, tmp_path, record, fault):
    path = write_files(tmp_path, large="x,y\n" + "1,2\n" * 100 + record + "\n1,2" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        with pytest.raises(MalformedDeliveryError, match=fault):
            read_csv(spark, path)


def test_header_only_file_returns_no_rows(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, idle="id,name\n"), {"id": "bigint"})
    assert (df.count(), df.dtypes[1:]) == (0, [("id", "bigint"), ("name", "string")])


def test_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    assert collect_sorted_rows(
        read_csv(spark, write_files(tmp_path, a='x,y\n"1,2,3"\n'))
    ) == [(1, "1,2,3", None)]
    with pytest.raises(MalformedDeliveryError, match="1 records"):
        read_csv(spark, write_files(tmp_path, b="x,y\n1,2\n1,,3\n4,5\n"))


def test_rejects_unterminated_quote(spark, tmp_path):
    valid_path = write_files(tmp_path, **{"a shop": 'x,y\n1,"two ""\nlines\n"'})
    assert collect_sorted_rows(read_csv(spark, valid_path)) == [
        (1, 1, 'two "\nlines\n')
    ]
    with pytest.raises(MalformedDeliveryError, match="b.csv has a quote"):
        read_csv(spark, write_files(tmp_path, b='x,y\n1,"open\n2,lost\n3,lost\n'))


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('x,y\n1,"open\n2,lost\n3,"quoted"\n4,kept\n', "misplaced quote"),
        ("", "no header"),
        ("line_no,y\n1,2\n", "reserved"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, text, fault):
    with pytest.raises(MalformedDeliveryError, match=fault):
        read_csv(spark, write_files(tmp_path, a=text))


@pytest.mark.parametrize("other", ["y,x\n2,1\n", "x\n1\n"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, other):
    with pytest.raises(MalformedDeliveryError, match="different headers"):
        read_csv(spark, write_files(tmp_path, a="x,y\n1,2\n", b=other))


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, str(path))
