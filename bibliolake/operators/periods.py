"""Collapse timestamped observations into validity periods in which a value is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bibliolake.runtime.scratch import stage


def _merge_adjacent_runs(
    runs: DataFrame, partition_cols: list[str], value_col: str
) -> DataFrame:
    """Merge consecutive equal-valued runs per partition, and end each run where the next begins.

    A run that already has a ``valid_to`` is known to be followed by a different value.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY valid_from)"
    is_same_run = (
        f"{value_col} <=> lag({value_col}) {window} AND lag(valid_to) {window} IS NULL"
    )
    return (
        runs.selectExpr("*", f"if({is_same_run}, 0, 1) AS starts")
        .selectExpr("*", f"sum(starts) {window} AS run_no")
        .groupBy(*partition_cols, "run_no", value_col)
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max(valid_to) AS valid_to"),
            expr("sum(n_versions) AS n_versions"),
        )
        .selectExpr(
            *partition_cols,
            "valid_from",
            f"coalesce(valid_to, lead(valid_from) {window}) AS valid_to",
            value_col,
            "n_versions",
            f"row_number() {window} = 1 AS is_first",
        )
    )


def build_validity_periods(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return one row per key and consecutive run of equal values, using null-safe equality.

    A run lasts from ``valid_from`` until ``valid_to``, which is null for the last one, and covers
    ``n_versions`` observations. ``time_col`` must be unique within a key.

    Runs are first computed within each hour. Only an hour's first and last run can extend into
    another hour, so even for a hot key the final merge processes at most two rows per hour.
    """
    initial_runs = observations.selectExpr(
        key_col,
        f"struct(date({time_col}) AS day, hour({time_col}) AS of_day) AS hour",
        f"{time_col} AS valid_from",
        f"if(false, {time_col}, NULL) AS valid_to",
        value_col,
        "1L AS n_versions",
    )
    hourly_runs = stage(
        _merge_adjacent_runs(initial_runs, [key_col, "hour"], value_col).drop("hour")
    )
    is_boundary = "(is_first OR valid_to IS NULL)"
    boundary_runs = _merge_adjacent_runs(
        hourly_runs.where(is_boundary), [key_col], value_col
    )
    return (
        hourly_runs.where(f"NOT {is_boundary}")
        .unionByName(boundary_runs)
        .drop("is_first")
    )
