"""From raw lines to records: each line is parsed once, strictly, against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bibliolake.functions.json_text import (
    is_json,
    extract_raw_array,
    extract_raw_object,
    parse_enveloped,
    is_parse_valid,
    get_parsed_value,
    quote_lossy_numbers,
)
from bibliolake.functions.text import is_whitespace, quoted, quoted_list
from bibliolake.model.entities import CANONICAL_ID_KEY, Entity, record_keys
from bibliolake.model.layouts import LAYOUTS

# The innermost keys of the values that reach a column.
_VALUE_KEYS = sorted(
    {
        field.path.rpartition(".")[2]
        for layout in LAYOUTS.values()
        for field in layout.fields
    }
)

_IS_RECORD_SQL = (
    f"({is_parse_valid('parsed')} AND {get_parsed_value('parsed')} IS NOT NULL)"
)

_MALFORMED_REASON_SQL = rf"""
    CASE WHEN {_IS_RECORD_SQL} OR {is_whitespace("line")} THEN NULL
         WHEN NOT {is_json("line")} THEN 'not_json'
         WHEN line RLIKE r'\A\s*\{{' THEN 'wrong_shape'
         ELSE 'not_object' END"""


class MalformedLineError(ValueError):
    """A snapshot holds a line that is neither blank nor a record."""


def _with_parsed(lines: DataFrame, value_type: str, text: str = "line") -> DataFrame:
    # Behind a generator, the parse is not copied into every filter that looks at its result.
    return lines.selectExpr(
        "*", f"explode(array({parse_enveloped(text, value_type)})) AS parsed"
    )


def _get_passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]


def _raw_value_sql(entity: Entity, key: str, spelling: str) -> str:
    """The value read at ``spelling``; objects and lists that a column takes whole are restored."""
    value = f"{get_parsed_value('parsed')}.{spelling}"
    for root in entity.layouts[:1]:
        if key == root.maybe_object:
            return extract_raw_object(value, "line", [spelling])
        if key in root.json_columns:
            return extract_raw_array(value, "line", [spelling])
    cases = " ".join(
        f"WHEN '{name}' THEN {extract_raw_array('member', 'line', [spelling, name])}"
        for layout in entity.layouts
        if layout.source == key
        for name in layout.json_columns
    )
    if not cases:
        return value
    return f"transform_values({value}, (name, member) -> CASE name {cases} ELSE member END)"


def _top_level_value_sql(entity: Entity, key: str) -> str:
    """A top-level value. A former spelling counts only if the key is absent, not merely null."""
    value = _raw_value_sql(entity, key, key)
    if key == "ids" and entity.id_key != CANONICAL_ID_KEY:
        return _rename_id_key_sql(value, entity)
    if key not in entity.former_keys:
        return value
    former = _raw_value_sql(entity, key, entity.former_keys[key])
    is_absent = f"NOT array_contains(json_object_keys(line), '{key}')"
    return f"if({former} IS NOT NULL AND {is_absent}, {former}, {value})"


def _rename_id_key_sql(ids: str, entity: Entity) -> str:
    """The map ``ids`` with the entity's id key under the name of its column."""
    has_column = entity.id_key in LAYOUTS[f"{entity.name}_ids"].header
    replaced = quoted_list(
        [CANONICAL_ID_KEY] if has_column else [CANONICAL_ID_KEY, entity.id_key]
    )
    others = f"map_filter({ids}, (key, value) -> key NOT IN ({replaced}))"
    own = f"map('{CANONICAL_ID_KEY}', {ids}[{quoted(entity.id_key)}])"
    return f"if(size({ids}) > 0, map_concat({others}, {own}), {ids})"


def parse_lines(
    lines: DataFrame, entity: Entity, keys: Sequence[str] | None = None
) -> DataFrame:
    """One row per line, with a column for ``id`` and each of the top-level ``keys``.

    ``keys`` defaults to all that the entity's tables need; fewer make the parse cheaper. Columns
    other than ``line`` are carried along. ``is_record`` marks the lines that hold one JSON object.
    Malformed lines keep their ``line`` and get a ``reason``: ``not_json``, ``not_object``, or
    ``wrong_shape`` if one of the keys read holds, say, a list where an object belongs. Blank lines
    are neither.
    """
    keys = list(
        dict.fromkeys(["id", *(record_keys(entity.layouts) if keys is None else keys)])
    )
    types = {key: entity.type_of(key) for key in keys}
    types |= {
        former: types[key] for key, former in entity.former_keys.items() if key in keys
    }
    members = ", ".join(f"{key}: {sql_type}" for key, sql_type in types.items())
    id_lists = [key for key in keys if types[key] == "array<string>"]
    text = quote_lossy_numbers("line", [*_VALUE_KEYS, entity.id_key], id_lists)
    return _with_parsed(lines, f"struct<{members}>", text).selectExpr(
        *_get_passthrough_columns(lines),
        f"{_IS_RECORD_SQL} AS is_record",
        f"{_MALFORMED_REASON_SQL} AS reason",
        f"if({_IS_RECORD_SQL}, NULL, line) AS line",
        *(f"{_top_level_value_sql(entity, key)} AS {key}" for key in keys),
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """The records among the rows of `parse_lines`."""
    return parsed.where("is_record").drop("is_record", "reason", "line")


def filter_malformed_lines(parsed: DataFrame, *carried: str) -> DataFrame:
    """The malformed lines among the rows of `parse_lines`, with their place and reason."""
    malformed = parsed.where("reason IS NOT NULL")
    return malformed.selectExpr(*carried, "file_path", "line_no", "reason", "line")


def parse_records(
    lines: DataFrame, entity: Entity, keys: Sequence[str] | None = None
) -> DataFrame:
    """The records in ``lines``; blank and malformed lines are skipped."""
    return filter_valid_records(parse_lines(lines, entity, keys))


def parse_members(lines: DataFrame) -> DataFrame:
    """The records in ``lines``, each as a map ``members`` of all its top-level keys."""
    parsed = _with_parsed(lines, "map<string, string>").where(_IS_RECORD_SQL)
    return parsed.selectExpr(
        *_get_passthrough_columns(lines), f"{get_parsed_value('parsed')} AS members"
    )


def raise_on_malformed(malformed: DataFrame) -> None:
    """Raise `MalformedLineError` for the first of the rows of `malformed_of`, if there are any."""
    first = malformed.orderBy("file_path", "line_no").drop("line").first()
    if first:
        raise MalformedLineError(
            f"{first.file_path}, line {first.line_no}: {first.reason}"
        )
