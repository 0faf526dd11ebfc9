"""Count the paths and types of all values in JSON objects, at any depth and without a schema.

Each line is parsed as a VARIANT and traversed level by level within its own row, so only counts
are shuffled. One scan expands a fixed number of levels. The rare records that are nested deeper
are staged partially expanded, and the process repeats on those alone until none remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliolake.functions.json_text import is_json, mask_oversized_integers
from bibliolake.runtime.frames import union_all
from bibliolake.runtime.scratch import stage, stage_measured

ROOT_PATH = "$"

LEVELS_PER_SCAN = 6

_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"


def count_json_paths(lines: DataFrame, is_dictionary: str = "false") -> DataFrame:
    """Return ``n_values`` and ``n_records`` per ``json_path``, ``json_type`` and all other columns.

    A ``line`` is counted only if it is a single JSON object, which is itself a value at
    `ROOT_PATH`. Nested paths append ``.key`` or ``[]``. If the SQL predicate ``is_dictionary`` is
    true for the object at ``node.path``, its keys are treated as data and collapsed to ``*``.

    Types are object, list, string, boolean, null, integer and decimal; a number with a decimal
    point or an exponent is a decimal. A record that VARIANT cannot represent, such as one with a
    duplicate key, is reported with the type ``unreadable`` at ``$.*``.
    """
    group_cols = [name for name in lines.columns if name != "line"]
    records = lines.where(rf"line RLIKE r'\A\s*\{{' AND {is_json('line')}").selectExpr(
        *group_cols,
        f"explode(array(try_parse_json({mask_oversized_integers('line')}))) AS root",
    )
    records = records.selectExpr(
        *group_cols,
        f"array_compact(array('object {ROOT_PATH}', nvl2(root, NULL, 'unreadable {ROOT_PATH}.*'))) AS found",
        f"""array(named_struct('path', '{ROOT_PATH}', 'members', CAST(root AS {_MEMBERS}),
                               'elements', CAST(NULL AS {_ELEMENTS}))) AS unopened""",
    )
    scan_counts = []
    while True:
        for _ in range(LEVELS_PER_SCAN):
            records = _expand_next_level(records, group_cols, is_dictionary)
        counts = _aggregate_path_counts(records, group_cols)
        counts, metrics = stage_measured(counts, n_deeper="count_if(value IS NULL)")
        scan_counts.append(counts.where("value IS NOT NULL"))
        if not metrics["n_deeper"]:
            break
        records = stage(records.where("size(unopened) > 0"))
    return (
        union_all(scan_counts)
        .withColumn("json_path", expr("substr(value, instr(value, ' ') + 1)"))
        .groupBy(
            *group_cols,
            "json_path",
            expr("substring_index(value, ' ', 1) AS json_type"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n_values", "n_records")))
    )


def _expand_next_level(
    records: DataFrame, group_cols: list[str], is_dictionary: str
) -> DataFrame:
    """Expand each record's ``unopened`` containers and append their children to ``found``.

    Each value is encoded as the string ``"<type> <path>"``, because Spark deduplicates an array of
    strings by hashing but an array of structs by pairwise comparison.
    """
    key_sql = f"if({is_dictionary}, '*', member.key)"
    children_sql = f"""flatten(transform(unopened, node -> coalesce(
        transform(map_entries(node.members),
                  member -> named_struct('path', node.path || '.' || {key_sql}, 'value', member.value)),
        transform(node.elements, value -> named_struct('path', node.path || '[]', 'value', value)),
        array())))"""
    nodes_sql = f"""transform({children_sql}, child -> named_struct(
        'path', child.path,
        'members', try_cast(child.value AS {_MEMBERS}),
        'elements', try_cast(child.value AS {_ELEMENTS}),
        'value', child.value))"""
    type_sql = """CASE WHEN node.members IS NOT NULL THEN 'object'
                   WHEN node.elements IS NOT NULL THEN 'list'
                   ELSE coalesce(map('STRING', 'string', 'BIGINT', 'integer', 'BOOLEAN', 'boolean',
                       'VOID', 'null')[nvl(schema_of_variant(node.value), 'VOID')], 'decimal')
              END"""
    # explode(array(...)) evaluates the level once; otherwise Spark inlines it at every reference.
    return records.selectExpr(
        *group_cols, "found", f"explode(array({nodes_sql})) AS nodes"
    ).selectExpr(
        *group_cols,
        f"concat(found, transform(nodes, node -> {type_sql} || ' ' || node.path)) AS found",
        """transform(filter(nodes, node -> node.members IS NOT NULL OR node.elements IS NOT NULL),
                     node -> struct(node.path, node.members, node.elements)) AS unopened""",
    )


def _aggregate_path_counts(records: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the paths of fully expanded records. Other records are grouped under a null value."""
    with_distinct = records.selectExpr("*", "array_distinct(found) AS kinds")
    entries_sql = "if(size(unopened) = 0, concat(kinds, found), NULL)"
    return (
        with_distinct.selectExpr(
            *group_cols, "size(kinds) AS n_kinds", f"{entries_sql} AS listed"
        )
        .selectExpr(
            *group_cols, "n_kinds", "posexplode_outer(listed) AS (place, value)"
        )
        .groupBy(*group_cols, "value")
        .agg(
            expr("count_if(place >= n_kinds) AS n_values"),
            expr("count_if(place < n_kinds) AS n_records"),
        )
    )
