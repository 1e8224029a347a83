"""Tests for shop CSV parsing against a reference state machine. Malformed files are synthetic."""

import random
import re

import pytest

from tests.support import collect_sorted_rows, sql_rows
from tillstar.queries import files

COLUMN_NAMES = ["transaction_id", "user_id", "book_id", "amount", "timestamp"]


def reference_parse_csv(content):
    """Parse CSV content into records, or return an error code if it is malformed."""
    text = (content or "").removeprefix("\ufeff")
    records, record, field, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return "bad_quote"
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif token in (",", "\n", "\r\n", None):
            if token == "," or record or state != "start":
                record.append(field or None)
            if token != "," and record:
                records.append(record)
                record = []
            field, state = "", "start"
        elif token == '"' or state == "closed":
            return "bad_quote"
        else:
            state, field = "plain", field + token
    return (
        "overlong_record"
        if any(len(record) > len(records[0]) for record in records)
        else records
    )


def accepted_files(contents):
    for file_id, content in sorted(contents):
        records = reference_parse_csv(content)
        if isinstance(records, list) and records:
            header, *data_records = records
            yield file_id, header, [
                record + [None] * (len(header) - len(record)) for record in data_records
            ]


def expected_records(contents):
    parsed_records = [
        (
            file_id,
            record_no,
            [
                record[header.index(name)] if name in header else None
                for name in COLUMN_NAMES
            ],
        )
        for file_id, header, records in accepted_files(contents)
        for record_no, record in enumerate(records, 1)
    ]
    return [
        (file_id, record_no, row_no, *values)
        for row_no, (file_id, record_no, values) in enumerate(parsed_records, 1)
    ]


def infer_type(values):
    type_checks = {
        "bigint": lambda text: re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        ),
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    non_null = [value for value in values if value is not None]
    return next(
        (
            name
            for name, check in type_checks.items()
            if non_null and all(map(check, non_null))
        ),
        "string",
    )


def expected_schemas(contents):
    return [
        (
            file_id,
            i + 1,
            name,
            infer_type(values := [record[i] for record in records]),
            None in values,
        )
        for file_id, header, records in accepted_files(contents)
        for i, name in enumerate(header)
    ]


def expected_problems(contents):
    results = (
        (file_id, reference_parse_csv(content)) for file_id, content in sorted(contents)
    )
    return [(file_id, result) for file_id, result in results if isinstance(result, str)]


@pytest.fixture(scope="module")
def odd_contents():
    rng = random.Random(11)
    headers = [*COLUMN_NAMES, "Amount", '"amount"', "", '""', " amount"]
    values = [
        "",
        '""',
        "1",
        "-7",
        '"2"',
        "2.5",
        "1e3",
        str(2**63),
        "true",
        "FALSE",
        " 1",
        "a\rb",
        "\\",
    ]
    values += ['"a,b"', '"say ""hi"""', '"two\r\n\nlines"', '""""', "🐢"]
    malformed_values = ['a"b', '"a"b', '"open', ' "a"', '"a"\r', "x,y,z"]

    def make_line(choices, num_fields):
        return ",".join(
            rng.choice(malformed_values if rng.random() < 0.02 else choices)
            for _ in range(num_fields)
        )

    def make_content():
        num_fields = rng.randint(1, 5)
        sampled_values = rng.sample(values, 3)
        lines = [
            make_line(headers, num_fields),
            *(
                make_line(sampled_values, rng.randint(0, num_fields))
                for _ in range(rng.randrange(6))
            ),
        ]
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        return (
            rng.choice(["", "", "\ufeff", line_end])
            + line_end.join(lines)
            + rng.choice(["", line_end])
        )

    return list(
        enumerate([None, "", "\n", "\ufeff", *(make_content() for _ in range(1500))])
    )


def test_sample_files_match_reference_parser(spark, sample_shop):
    contents = sql_rows(sample_shop, "SELECT file_id, content FROM csv_files")
    assert collect_sorted_rows(
        files.scan_csv_files(spark, sample_shop)
    ) == expected_records(contents)
    assert collect_sorted_rows(
        files.infer_csv_schemas(spark, sample_shop)
    ) == expected_schemas(contents)
    rejected_df = files.refused_csv_files(spark, sample_shop).select(
        "file_id", "problem"
    )
    assert collect_sorted_rows(rejected_df) == expected_problems(contents)
