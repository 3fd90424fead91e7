"""Numeric type coercion for the fields of a JSON reading.

Ingest parses strings leniently because they are entered by hand; the topic consumer is strict. Each function
takes a field's text and a flag for whether it was a JSON number, and returns null if it cannot be coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from carbontally.functions.numbers import as_int32, is_finite, truncate_toward_zero

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LEADING_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_json_number(text: Column, is_number: Column) -> Column:
    """Parse a finite JSON number, returning null for JSON strings."""
    return _finite_or_null(when(is_number, text).try_cast("double"))


def parse_lenient_integer(text: Column, is_number: Column) -> Column:
    """Truncate a number toward zero, or parse a string's leading integer: ``"12 kg"`` returns 12."""
    digits = when(is_number, text).otherwise(
        regexp_extract(text, _LEADING_INTEGER_PATTERN, 1)
    )
    return _finite_or_null(truncate_toward_zero(digits.try_cast("double")))


def parse_strict_int32(text: Column, is_number: Column) -> Column:
    """Truncate a number toward zero, or parse an optionally signed integer string; null outside the int32 range."""
    return as_int32(
        truncate_toward_zero(
            when(is_number | text.rlike(_INTEGER_PATTERN), text).try_cast("double")
        )
    )


def parse_strict_double(text: Column, is_number: Column) -> Column:
    """Parse a finite double from a JSON number or a string containing only a JSON number."""
    return parse_json_number(
        text, is_number | text.rlike(rf"\A{JSON_NUMBER_PATTERN}\z")
    )
