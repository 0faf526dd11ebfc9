"""Helpers for blank values, id arrays and SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping Spark's ``${...}`` variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{quoted(name)}, {sql}' for name, sql in fields.items())})"


def non_blank(text: str) -> str:
    """Convert the empty string to null. Whitespace does not count as blank."""
    return f"(CASE WHEN {text} != '' THEN {text} END)"


def is_whitespace(text: str) -> str:
    """Check whether ``text`` is empty or contains only ASCII whitespace."""
    return rf"({text} NOT RLIKE r'\S')"


def coalesce_empty_array(items: str) -> str:
    """Replace a null array with an empty one."""
    return f"coalesce({items}, array())"


def non_blank_ids(ids: str) -> str:
    """Return the non-blank elements of an array, preserving order and duplicates; never null."""
    return f"filter({coalesce_empty_array(ids)}, one_id -> one_id != '')"


def distinct_ids(ids: str) -> str:
    """Return the distinct non-blank elements of an array in first-seen order; never null."""
    return f"array_distinct({non_blank_ids(ids)})"


def ids_or_null(ids: str) -> str:
    """Return the non-blank elements of an array, or an array of one null if there are none."""
    filtered_ids = non_blank_ids(ids)
    return f"if(exists({ids}, one_id -> one_id != ''), {filtered_ids}, array(CAST(NULL AS STRING)))"
