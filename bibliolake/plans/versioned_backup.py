"""Incremental, versioned backups of a namespace into a single directory.

Each row is assigned to one of its table's buckets by a hash of the whole row. A bucket's digest is
its row count plus the sums of two row hashes, so it is independent of row order and file layout.
A version stores only the buckets whose digest has changed::

    _versions/<n>.json            schemas and totals; written last
    version=<n>/buckets/          each bucket's digest and the version that stores its rows
    version=<n>/tables/<table>/   rows of the changed buckets

A backup shuffles only digests, a restore needs no shuffle, and earlier versions are never modified.
The hashes detect accidental corruption but do not protect against deliberate collisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit
from pyspark.sql.types import StructType

from bibliolake.functions.text import quoted, quoted_list
from bibliolake.model.layouts import LAYOUTS
from bibliolake.plans.backup import get_committed_state, restoring
from bibliolake.quality.comparison import compare_tables
from bibliolake.runtime.frames import create_literal_df, union_all
from bibliolake.runtime.journal import Journal
from bibliolake.runtime.parallel import map_concurrently
from bibliolake.runtime.scratch import read_parquet, stage_measured, store
from bibliolake.sinks.warehouse import Warehouse, identifier

# Caps the broadcast of a table's bucket ids at 32 MB.
MAX_BUCKETS = 1 << 22

# A table is rebucketed, and therefore rewritten in full, once it needs this many times the buckets.
_REBUCKET_FACTOR = 8

_DIGEST_COLUMNS = ["n_rows", "sum_0", "sum_1"]
_BUCKETS_SCHEMA = (
    "table_name string, bucket bigint, n_rows bigint, sum_0 decimal(30), sum_1 decimal(30),"
    " stored_in int"
)
_CHANGES_SCHEMA = "table_name string, entity_id string, row_text string, n_added bigint"


@dataclass
class _TableVersion:
    """Table metadata for one version. ``stored`` maps each source version to its row count."""

    schema: dict
    n_buckets: int
    digest: list[int] = field(default_factory=lambda: [0] * len(_DIGEST_COLUMNS))
    stored: dict[str, int] = field(default_factory=dict)
    is_changed: bool = True


def back_up_warehouse(
    spark: SparkSession,
    namespace: str,
    backup_dir: str,
    *,
    rows_per_bucket: int = 32,
    full: bool = False,
) -> int:
    """Back up the namespace's tables as a new version and return its number, starting at 1.

    One changed row rewrites about ``rows_per_bucket`` rows, or more in tables capped by
    `MAX_BUCKETS`. With ``full``, all rows are written, so the version is self-contained. An
    interrupted backup commits no version, and the next run reuses its number.
    """
    journal = _journal(spark, backup_dir)
    version = max(journal.next_number(), 1)
    previous = _parse_table_versions(journal.latest() or {"tables": {}})
    table_dfs, settings = get_committed_state(Warehouse(spark, namespace))
    tables = _choose_bucket_counts(table_dfs, previous, rows_per_bucket)
    incremental_tables = [
        name
        for name in previous.keys() & tables.keys()
        if (previous[name].schema, previous[name].n_buckets)
        == (tables[name].schema, tables[name].n_buckets)
    ]
    buckets = _store_buckets(
        table_dfs, tables, backup_dir, version, [] if full else incremental_tables
    )

    totals = buckets.groupBy("table_name", "stored_in").sum(*_DIGEST_COLUMNS).collect()
    new_digests = {
        name: digest for name, stored_in, *digest in totals if stored_in == version
    }
    for name, stored_in, *digest in totals:
        tables[name].stored[str(stored_in)] = digest[0]
        tables[name].digest = [
            acc + int(x) for acc, x in zip(tables[name].digest, digest)
        ]
    for name in previous.keys() & tables.keys():
        old, new = previous[name], tables[name]
        new.is_changed = (old.schema, old.digest) != (new.schema, new.digest)

    def write_changed_rows(name: str) -> None:
        changed_df = table_dfs[name]
        if len(tables[name].stored) > 1:
            changed_df = _filter_rows_by_buckets(
                changed_df,
                tables[name],
                _filter_buckets_by_version(buckets, name, version),
            )
        changed_df, observation = _observe_digest(changed_df)
        table_dir = _table_version_dir(backup_dir, version, name)
        changed_df.write.mode("overwrite").parquet(table_dir, compression="zstd")
        if [observation.get[column] for column in _DIGEST_COLUMNS] != new_digests[name]:
            raise RuntimeError(f"{name} has changed while it was being backed up")

    map_concurrently(spark, write_changed_rows, new_digests)
    table_metadata = {name: asdict(table) for name, table in tables.items()}
    journal.record(version, {"tables": table_metadata, **settings})
    return version


def restore_version(
    spark: SparkSession, backup_dir: str, version: int, namespace: str
) -> None:
    """Restore a version's tables into a new or empty namespace, raising on a digest mismatch."""
    journal = _journal(spark, backup_dir)
    entry = _get_journal_entry(journal, backup_dir, version)
    buckets = _read_buckets(spark, backup_dir, version)
    tables = _parse_table_versions(entry)
    source_versions = {source for table in tables.values() for source in table.stored}
    source_tables = {
        source: _parse_table_versions(journal.entry(int(source)))
        for source in source_versions
    }

    def read_source_rows(source: str, name: str) -> DataFrame:
        table = tables[name]
        table_dir = _table_version_dir(backup_dir, source, name)
        df = read_parquet(spark, StructType.fromJson(table.schema), table_dir)
        if table.stored[source] == source_tables[source][name].stored[source]:
            return df
        return _filter_rows_by_buckets(
            df, table, _filter_buckets_by_version(buckets, name, source)
        )

    def restore_table(name: str) -> None:
        source_dfs = [read_source_rows(source, name) for source in tables[name].stored]
        schema = StructType.fromJson(tables[name].schema)
        df = union_all(source_dfs or [create_literal_df(spark, [], schema.toDDL())])
        digest = warehouse.create_as(
            name,
            df,
            *_build_digest_aggregates(_row_hash_sql(df, 0), _row_hash_sql(df, 1)),
        )
        if [digest[column] for column in _DIGEST_COLUMNS] != tables[name].digest:
            raise OSError(
                f"damaged backup: {name} is not as it was in version {version}"
            )

    with restoring(spark, namespace, entry) as warehouse:
        map_concurrently(spark, restore_table, tables)


def list_versions(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Return the row count, change flag and number of rows written per version and table."""
    journal = _journal(spark, backup_dir)
    rows = [
        (
            version,
            name,
            table.digest[0],
            table.is_changed,
            table.stored.get(str(version), 0),
        )
        for version in journal.numbers()
        for name, table in _parse_table_versions(journal.entry(version)).items()
    ]
    schema = "version int, table_name string, n_rows bigint, is_changed boolean, n_written bigint"
    return create_literal_df(spark, rows, schema)


def diff_versions(
    spark: SparkSession, backup_dir: str, from_version: int, to_version: int
) -> DataFrame:
    """Return the distinct rows of the 31 tables whose counts differ between two versions.

    Rows are compared and formatted as in `compare_namespaces`. ``n_added`` is the net number of
    copies added in ``to_version``, and is negative for removed rows. Neither version is restored or
    verified: unchanged tables are not read, and only buckets with differing digests are shuffled.
    """
    journal = _journal(spark, backup_dir)
    tables = {
        v: _parse_table_versions(_get_journal_entry(journal, backup_dir, v))
        for v in (from_version, to_version)
    }

    def diff_buckets(
        version: int, other_version: int
    ) -> tuple[set[str], Callable[[str], DataFrame]]:
        """Return the tables with buckets not in ``other_version``, and a reader for those rows."""
        version_buckets, other_buckets = (
            _read_buckets(spark, backup_dir, v) for v in (version, other_version)
        )
        unmatched_buckets, metrics = stage_measured(
            version_buckets.join(
                other_buckets, ["table_name", "bucket", *_DIGEST_COLUMNS], "left_anti"
            ),
            places="collect_set(struct(table_name, stored_in))",
        )

        def read_changed_rows(name: str) -> DataFrame:
            table = tables[version].get(name) or tables[other_version][name]
            schema = StructType.fromJson(table.schema)
            source_dfs = [create_literal_df(spark, [], schema.toDDL())]
            for source in (
                source for table_name, source in metrics["places"] if table_name == name
            ):
                df = read_parquet(
                    spark, schema, _table_version_dir(backup_dir, source, name)
                )
                source_dfs.append(
                    _filter_rows_by_buckets(
                        df,
                        table,
                        _filter_buckets_by_version(unmatched_buckets, name, source),
                    )
                )
            return union_all(source_dfs)

        return {name for name, _ in metrics["places"]}, read_changed_rows

    (old_tables, read_old), (new_tables, read_new) = diff_buckets(
        from_version, to_version
    ), diff_buckets(to_version, from_version)
    if not (
        changed_layouts := [
            layout
            for name, layout in LAYOUTS.items()
            if name in old_tables | new_tables
        ]
    ):
        return create_literal_df(spark, [], _CHANGES_SCHEMA)
    return compare_tables(spark, changed_layouts, read_old, read_new).selectExpr(
        "table_name", "entity_id", "row_text", "n_migrated - n_original AS n_added"
    )


def _choose_bucket_counts(
    table_dfs: Mapping[str, DataFrame],
    previous: Mapping[str, _TableVersion],
    rows_per_bucket: int,
) -> dict[str, _TableVersion]:
    """Choose each table's bucket count, reusing the previous one unless the table outgrew it."""
    names_df = union_all(
        df.select(lit(name).alias("name")) for name, df in table_dfs.items()
    )
    row_counts = dict(names_df.groupBy("name").count().collect())
    tables = {}
    for name, df in table_dfs.items():
        n_buckets = min(
            math.ceil(row_counts.get(name, 1) / rows_per_bucket), MAX_BUCKETS
        )
        if name in previous and n_buckets < _REBUCKET_FACTOR * previous[name].n_buckets:
            n_buckets = previous[name].n_buckets
        tables[name] = _TableVersion(df.schema.jsonValue(), n_buckets)
    return tables


def _store_buckets(
    table_dfs: Mapping[str, DataFrame],
    tables: Mapping[str, _TableVersion],
    backup_dir: str,
    version: int,
    incremental_tables: list[str],
) -> DataFrame:
    """Compute and store the bucket digests of all tables in one job.

    Unchanged buckets of ``incremental_tables`` keep pointing to the version that stores them.
    """
    hashes = union_all(
        df.selectExpr(
            f"{quoted(name)} AS table_name",
            f"{_bucket_id_sql(df, tables[name])} AS bucket",
            *(f"{_row_hash_sql(df, seed)} AS hash_{seed}" for seed in (0, 1)),
        )
        for name, df in table_dfs.items()
    )
    digests = hashes.groupBy("table_name", "bucket").agg(
        *_build_digest_aggregates("hash_0", "hash_1")
    )
    stored_in = lit(version)
    if incremental_tables:
        previous_buckets = _read_buckets(digests.sparkSession, backup_dir, version - 1)
        previous_buckets = previous_buckets.where(
            f"table_name IN ({quoted_list(incremental_tables)})"
        )
        digests = digests.join(previous_buckets, digests.columns, "left")
        stored_in = coalesce("stored_in", stored_in)
    buckets = digests.withColumn("stored_in", stored_in).sortWithinPartitions(
        "table_name"
    )
    return store(buckets, f"{backup_dir}/version={version}/buckets")


def _row_hash_sql(df: DataFrame, seed: int) -> str:
    """Build SQL that hashes a row, with a null flag per column because Spark's hash skips nulls."""
    hash_inputs = (f"{name}, {name} IS NULL" for name in map(identifier, df.columns))
    return f"xxhash64({seed}, {', '.join(hash_inputs)})"


def _bucket_id_sql(df: DataFrame, table: _TableVersion) -> str:
    return f"pmod({_row_hash_sql(df, 0)}, {table.n_buckets})"


def _build_digest_aggregates(*hash_exprs: str) -> list[Column]:
    sums = (f"coalesce(sum(CAST({expr} AS decimal(20))), 0)" for expr in hash_exprs)
    return [
        F.expr(sql).alias(name)
        for name, sql in zip(_DIGEST_COLUMNS, ["count(*)", *sums])
    ]


def _observe_digest(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation,
            *_build_digest_aggregates(_row_hash_sql(df, 0), _row_hash_sql(df, 1)),
        ),
        observation,
    )


def _filter_buckets_by_version(
    buckets: DataFrame, table_name: str, version: int | str
) -> DataFrame:
    return buckets.where(f"table_name = {quoted(table_name)} AND stored_in = {version}")


def _filter_rows_by_buckets(
    df: DataFrame, table: _TableVersion, buckets: DataFrame
) -> DataFrame:
    bucket_ids = broadcast(buckets.selectExpr("bucket AS _wanted_bucket"))
    return df.join(
        bucket_ids, F.expr(f"{_bucket_id_sql(df, table)} = _wanted_bucket"), "left_semi"
    )


def _get_journal_entry(journal: Journal, backup_dir: str, version: int) -> dict:
    if version not in journal.numbers():
        raise ValueError(
            f"{backup_dir} has no version {version}, only {journal.numbers()}"
        )
    return journal.entry(version)


def _parse_table_versions(entry: Mapping) -> dict[str, _TableVersion]:
    return {name: _TableVersion(**table) for name, table in entry["tables"].items()}


def _read_buckets(spark: SparkSession, backup_dir: str, version: int) -> DataFrame:
    return read_parquet(
        spark, _BUCKETS_SCHEMA, f"{backup_dir}/version={version}/buckets"
    )


def _table_version_dir(backup_dir: str, version: int | str, table_name: str) -> str:
    return f"{backup_dir}/version={version}/tables/{table_name}"


def _journal(spark: SparkSession, backup_dir: str) -> Journal:
    return Journal(spark, f"{backup_dir}/_versions")
