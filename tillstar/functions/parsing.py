"""Strict string parsers that return null for invalid input and never raise.

Spark's casts are lenient: they trim whitespace and accept "2024" as a date and "1d" as a number.
Each parser therefore validates the format with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]++\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NOT_FINITE = r"\A(?i:nan|[+-]?inf(?:inity)?)\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_PART = r"[0-9]{1,2}"
_SPACE = r"\p{IsWhite_Space}*+"
_TIMESTAMP = rf"\A{_SPACE}({_YEAR}-{_PART}-{_PART} {_PART}:{_PART}:{_PART}){_SPACE}\z"

# Bit flags for type inference, narrowest type first. A value with no bits set is a string.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of a literal."""
    start = F.instr(text, old)
    return F.when(start > 0, F.overlay(text, F.lit(new), start, len(old))).otherwise(
        text
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return F.nullif(text, F.lit(""))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return whether a non-null, non-empty string failed to parse."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def parse_digits(text: Column) -> Column:
    """Parse unsigned ASCII digits as a bigint."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_whole_part(text: Column) -> Column:
    """Parse a decimal number such as "101.0" or "1e2" and truncate it toward zero to a bigint."""
    # The cast clamps 2**63 to the maximum bigint. Adding 1 overflows to null for that value only.
    return F.try_add(parse_decimal(text).try_cast("bigint"), F.lit(1)) - 1


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-mm-dd format."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-m-d h:m:s timestamp as TIMESTAMP_NTZ, ignoring surrounding whitespace."""
    return empty_to_null(F.regexp_extract(text, _TIMESTAMP, 1)).try_cast(
        "timestamp_ntz"
    )


def type_bits(text: Column, *, allow_not_finite: bool = False) -> Column:
    """Return the ``TYPE_BITS`` mask of types the string parses as; null for null or empty input.

    Aggregating the masks with ``bit_and`` gives the types compatible with every value in a column.
    """
    is_number = text.rlike(
        f"{_DECIMAL}|{_NOT_FINITE}" if allow_not_finite else _DECIMAL
    )
    return (
        F.when(
            parse_integer(text).isNotNull(), TYPE_BITS["bigint"] | TYPE_BITS["double"]
        )
        .when(is_number, TYPE_BITS["double"])
        .when(text.rlike(_BOOLEAN), TYPE_BITS["boolean"])
        .when(text != "", 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a ``TYPE_BITS`` mask, falling back to "string"."""
    candidates = [
        F.when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
