"""Casts from strings to column types. Invalid values become null.

The accepted formats match those of a relational bulk load, which is stricter than Spark's casts
in some cases (``1f``, ``NaN``, ``2023-1``) and more lenient in others (``on``, ``off``).
"""

from __future__ import annotations

from bibliolake.functions.json_text import is_json
from bibliolake.model.layouts import Kind

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TRUE_PATTERN = "(?i:true|t|yes|y|on|1)"
_FALSE_PATTERN = "(?i:false|f|no|n|off|0)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def _full_match_literal(pattern: str) -> str:
    """Return a SQL regex literal that matches the entire string, ignoring surrounding spaces."""
    return rf"r'\A *{pattern} *\z'"


def _cast_integer(text: str, sql_type: str) -> str:
    return f"(CASE WHEN {text} RLIKE {_full_match_literal(_INTEGER_PATTERN)} THEN try_cast({text} AS {sql_type}) END)"


def _cast_decimal(text: str, sql_type: str) -> str:
    number = f"try_cast({text} AS {sql_type})"
    is_finite = f"abs({number}) < {sql_type}('Infinity')"
    return f"(CASE WHEN {text} RLIKE {_full_match_literal(_DECIMAL_PATTERN)} AND {is_finite} THEN {number} END)"


def to_int(text: str) -> str:
    return _cast_integer(text, "int")


def to_bigint(text: str) -> str:
    return _cast_integer(text, "bigint")


def to_float(text: str) -> str:
    return _cast_decimal(text, "float")


def to_double(text: str) -> str:
    return _cast_decimal(text, "double")


def to_boolean(text: str) -> str:
    return (
        f"(CASE WHEN {text} RLIKE {_full_match_literal(_FALSE_PATTERN)} THEN false"
        f" WHEN {text} RLIKE {_full_match_literal(_TRUE_PATTERN)} THEN true END)"
    )


def to_timestamp(text: str) -> str:
    """Parse a date with an optional time. A time zone suffix is dropped, not applied."""
    pattern = _full_match_literal(
        f"({_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?)(?:{_TIMEZONE_PATTERN})?"
    )
    return f"try_cast(regexp_extract({text}, {pattern}, 1) AS timestamp_ntz)"


_CONVERTERS = {
    Kind.INT: to_int,
    Kind.BIGINT: to_bigint,
    Kind.FLOAT: to_float,
    Kind.BOOLEAN: to_boolean,
    Kind.TIMESTAMP: to_timestamp,
}


def convert(text: str, kind: Kind) -> str:
    """Cast ``text`` to the Spark type of ``kind``. Text and JSON pass through unchanged."""
    return _CONVERTERS[kind](text) if kind in _CONVERTERS else text


def is_convertible(text: str, kind: Kind) -> str:
    """Check whether non-null ``text`` is a valid value of ``kind``."""
    return is_json(text) if kind.is_json else f"({convert(text, kind)} IS NOT NULL)"


def cell_error_code(text: str, is_required: str, is_valid: str) -> str:
    """Return a cell's validation error code: ``missing``, ``bad_value``, or null if it is valid."""
    return (
        f"(CASE WHEN {text} IS NULL THEN if({is_required}, 'missing', NULL)"
        f" WHEN NOT {is_valid} THEN 'bad_value' END)"
    )
