"""Flatten, load, validate and analyse snapshots of a scholarly catalogue."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bibliolake.model.entities import ENTITIES, OTHER_ENTITIES, CANONICAL_ID_KEY, WORKS
from bibliolake.model.layouts import LAYOUTS
from bibliolake.plans import (
    archiving,
    backup,
    build,
    export,
    extracts,
    indexes,
    load,
    nesting,
    salvage,
    versioned_backup,
)
from bibliolake.plans.screening import REJECTED
from bibliolake.quality.comparison import compare_namespaces
from bibliolake.quality.csv_files import find_csv_folder_violations
from bibliolake.quality.keys import UNKEYED_TABLES, find_candidate_keys
from bibliolake.quality.lines import count_snapshot_lines
from bibliolake.reports import REPORTS
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.session import build_session
from bibliolake.sinks.database import DIALECTS, schema_statements
from bibliolake.sinks.warehouse import Warehouse
from bibliolake.sources.archive import Archive
from bibliolake.sources.manifest import verify_export
from bibliolake.streaming import ingest, live_tables
from bibliolake.updates.merges import apply_merges
from bibliolake.updates.releases import earlier_release_predicate
from bibliolake.updates.repair import repair_warehouse
from bibliolake.updates.works import WorksStore

# Exit codes: 1 if the input was invalid, 3 if a load completed but rejected some files.
FAILED, SOME_REJECTED = 1, 3

_MAX_SHOW_ROWS = 50

# Maps JDBC connection properties to the environment variables that supply them.
_CREDENTIAL_ENV_VARS = {
    "user": "BIBLIOLAKE_DB_USER",
    "password": "BIBLIOLAKE_DB_PASSWORD",
}

_STREAM_STARTERS = {
    "works": ingest.start_works_flatten,
    "first-seen": ingest.start_first_seen,
    "authors": live_tables.start_author_upserts,
    "daily-updates": live_tables.start_daily_updates,
    "source-totals": live_tables.start_source_totals,
}

_ARGUMENTS = {
    "snapshot_dir": {"help": "folder with data/<entity>/*/*.gz"},
    "csv_dir": {"help": "folder of gzip CSV"},
    "archive_dir": {"help": "folder of raw lines as Parquet"},
    "dump_dir": {"help": "folder of a dump"},
    "backup_dir": {"help": "folder of the versions of a backup"},
    "version": {"type": int, "help": "see list-versions"},
    "later_version": {"type": int, "help": "the version to compare it with"},
    "table": {
        "choices": list(LAYOUTS),
        "metavar": "table",
        "help": "one of the 31 tables",
    },
    "column": {"help": "a text column of that table"},
    "keys": {"nargs": "+", "help": "the values to look for"},
    "tables_dir": {"help": "folder of the tables to keep current"},
    "extracts_dir": {"help": "folder for the extracts"},
    "notices": {"help": "Parquet table of entity, id, merged_into_id and merge_date"},
    "namespace": {"help": "namespace in Spark's catalog"},
    "other_namespace": {"help": "a second namespace"},
    "url": {
        "help": f"JDBC URL; credentials come from {' and '.join(_CREDENTIAL_ENV_VARS.values())}"
    },
    "statement": {"help": "Spark SQL"},
    "dialect": {"choices": list(DIALECTS)},
    "stream": {"choices": list(_STREAM_STARTERS)},
    "name": {"choices": list(REPORTS), "metavar": "name", "help": "see list-reports"},
    "--location": {
        "help": "folder for the namespace's files, if the catalog does not know it yet"
    },
    "--other-location": {"help": "the same for the other namespace"},
    "--buckets": {
        "type": int,
        "help": "bucket new tables by parent id into so many parts",
    },
    "--full": {
        "action": "store_true",
        "help": "store all rows, not only the changed parts",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set malformed lines aside and go on",
    },
    "--strict-fields": {
        "action": "store_true",
        "help": "fail on keys that no column takes",
    },
    "--file-cap": {
        "type": int,
        "default": 0,
        "help": "files to read per entity; 0 means all",
    },
    "--entity": {
        "action": "append",
        "choices": [entity.name for entity in OTHER_ENTITIES],
    },
    "--resume": {
        "action": "store_true",
        "help": "keep what a stopped run has finished",
    },
    "--id-key": {
        "default": CANONICAL_ID_KEY,
        "help": "key inside ids that holds the catalogue's own id",
    },
    "--stop-after": {"type": int, "help": "end this run after so many files"},
    "--table": {"action": "append", "choices": list(LAYOUTS), "metavar": "TABLE"},
    "--replace": {
        "action": "store_true",
        "help": "replace the tables' rows instead of adding",
    },
    "--retry-rejected": {"action": "store_true", "help": "offer rejected files again"},
    "--csv-dir": {
        "help": "go by way of CSV in this folder, rejecting units with bad values"
    },
    "--since": {"help": "merge only the folders from this day on, as YYYY-MM-DD"},
    "--rewrite": {
        "action": argparse.BooleanOptionalAction,
        "help": "compact the tables now",
    },
    "--interval": {"help": "keep running and look this often, such as '5 minutes'"},
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "keyword arguments, as JSON",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}

SparkFactory = Callable[[], SparkSession]
Handler = Callable[[SparkFactory, Namespace], int | None]
_COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def _register_command(name: str, arguments: str = "") -> Callable[[Handler], Handler]:
    """Register a command handler, which takes a SparkSession factory and may return an exit code."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments.split()
        return handler

    return register


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_SHOW_ROWS, truncate=False)


def _output_load_report(report: DataFrame, args: Namespace) -> int:
    _output_result(report.orderBy(report.reason.isNull(), "file_name"), args)
    return 0 if report.where(report.status == REJECTED).isEmpty() else SOME_REJECTED


def _use_namespace(session: SparkFactory, args: Namespace) -> SparkSession:
    warehouse = Warehouse(session(), args.namespace).create_namespace(args.location)
    if getattr(args, "buckets", None):
        warehouse.create_tables([], warehouse.is_batched, args.buckets)
    return warehouse.spark


@_register_command("scan", "snapshot_dir --output")
def _scan(session: SparkFactory, args: Namespace) -> None:
    """Count the records, blank lines and malformed lines of each data file."""
    _output_result(
        count_snapshot_lines(session(), args.snapshot_dir).orderBy("file_path"), args
    )


@_register_command(
    "export-works", "snapshot_dir csv_dir --quarantine --resume --stop-after --id-key"
)
def _export_works(session: SparkFactory, args: Namespace) -> None:
    """Flatten works into twelve tables of gzip CSV."""
    export.export_works(
        session(),
        args.snapshot_dir,
        args.csv_dir,
        quarantine=args.quarantine,
        resume=args.resume,
        stop_after=args.stop_after,
        id_key=args.id_key,
    )


@_register_command(
    "export-entities",
    "snapshot_dir csv_dir --entity --file-cap --quarantine --strict-fields --resume --stop-after"
    " --id-key",
)
def _export_entities(session: SparkFactory, args: Namespace) -> None:
    """Flatten the other five entities into nineteen tables of gzip CSV."""
    export.export_entities(
        session(),
        args.snapshot_dir,
        args.csv_dir,
        args.file_cap,
        quarantine=args.quarantine,
        strict_fields=args.strict_fields,
        entities=[
            e for e in OTHER_ENTITIES if not args.entity or e.name in args.entity
        ],
        resume=args.resume,
        stop_after=args.stop_after,
        id_key=args.id_key,
    )


@_register_command("export-flat", "snapshot_dir csv_dir --quarantine --id-key")
def _export_flat(session: SparkFactory, args: Namespace) -> None:
    """Flatten all entities into a single directory of named gzip CSV files."""
    export.export_flat_csv(
        session(),
        args.snapshot_dir,
        args.csv_dir,
        args.id_key,
        quarantine=args.quarantine,
    )


@_register_command("verify-flat", "csv_dir --output")
def _verify_flat(session: SparkFactory, args: Namespace) -> int:
    """List the files of a flat export that do not match its manifest."""
    _output_result(mismatches_df := verify_export(session(), args.csv_dir), args)
    return 0 if mismatches_df.isEmpty() else FAILED


@_register_command("check-csv", "csv_dir --output")
def _check_csv(session: SparkFactory, args: Namespace) -> None:
    """List every record and field that would cause a load to reject its file."""
    _output_result(find_csv_folder_violations(session(), args.csv_dir), args)


@_register_command(
    "load", "csv_dir namespace --location --buckets --table --replace --output"
)
def _load(session: SparkFactory, args: Namespace) -> int:
    """Load CSV into typed tables, accepting or rejecting each file as a whole."""
    spark = _use_namespace(session, args)
    report = load.load_csv(
        spark, args.csv_dir, args.namespace, tables=args.table, replace=args.replace
    )
    return _output_load_report(report, args)


@_register_command(
    "resume-load",
    "csv_dir namespace --location --buckets --stop-after --retry-rejected --output",
)
def _resume_load(session: SparkFactory, args: Namespace) -> int:
    """Load only the files not yet processed for the namespace."""
    report = load.resume_load(
        _use_namespace(session, args),
        args.csv_dir,
        args.namespace,
        stop_after=args.stop_after,
        retry_rejected=args.retry_rejected,
    )
    return _output_load_report(report, args)


@_register_command(
    "build",
    "snapshot_dir namespace --location --buckets --csv-dir --quarantine --resume --id-key --output",
)
def _build(session: SparkFactory, args: Namespace) -> int:
    """Build the 31 typed tables from a snapshot in one run."""
    spark = _use_namespace(session, args)
    options = {"resume": args.resume, "id_key": args.id_key}
    if args.csv_dir:
        report = build.build_through_csv(
            spark, args.snapshot_dir, args.csv_dir, args.namespace, **options
        )
        return _output_load_report(report, args)
    errors_df = build.build_directly(
        spark, args.snapshot_dir, args.namespace, quarantine=args.quarantine, **options
    )
    _output_result(errors_df, args)
    return 0


@_register_command("schema", "dialect")
def _print_schema(_session: SparkFactory, args: Namespace) -> None:
    """Print the DDL that creates the tables in a relational database."""
    print(*schema_statements(DIALECTS[args.dialect]), sep=";\n", end=";\n")


@_register_command("deliver", "csv_dir url --resume --output")
def _load_database(session: SparkFactory, args: Namespace) -> int:
    """Load CSV into a relational database."""
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    report = load.deliver_csv(
        session(), args.csv_dir, args.url, credentials, resume=args.resume
    )
    return _output_load_report(report, args)


@_register_command("sql", "namespace statement --location --output")
def _run_sql(session: SparkFactory, args: Namespace) -> None:
    """Run a SQL statement on the tables of a namespace."""
    spark = _use_namespace(session, args)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(args.namespace)
    try:
        _output_result(spark.sql(args.statement), args)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


@_register_command("dump", "namespace dump_dir --location")
def _dump(session: SparkFactory, args: Namespace) -> None:
    """Copy all tables of a namespace to a directory."""
    backup.dump_warehouse(_use_namespace(session, args), args.namespace, args.dump_dir)


@_register_command("restore", "dump_dir namespace --location")
def _restore(session: SparkFactory, args: Namespace) -> None:
    """Restore the tables of a dump into an empty namespace."""
    backup.restore_warehouse(
        _use_namespace(session, args), args.dump_dir, args.namespace
    )


@_register_command("backup", "namespace backup_dir --location --full")
def _backup(session: SparkFactory, args: Namespace) -> None:
    """Write a new backup version of the tables, incrementally by default."""
    spark = _use_namespace(session, args)
    back_up = partial(versioned_backup.back_up_warehouse, full=args.full)
    print(f"version {back_up(spark, args.namespace, args.backup_dir)}")


@_register_command("list-versions", "backup_dir --output")
def _list_versions(session: SparkFactory, args: Namespace) -> None:
    """Show what each backup version contains and how much it wrote."""
    _output_result(versioned_backup.list_versions(session(), args.backup_dir), args)


@_register_command("restore-version", "backup_dir version namespace --location")
def _restore_version(session: SparkFactory, args: Namespace) -> None:
    """Restore one backup version into an empty namespace."""
    spark = _use_namespace(session, args)
    versioned_backup.restore_version(
        spark, args.backup_dir, args.version, args.namespace
    )


@_register_command("diff-versions", "backup_dir version later_version --output")
def _diff_versions(session: SparkFactory, args: Namespace) -> None:
    """List the rows that were added and removed between two versions of a backup."""
    versions = args.version, args.later_version
    _output_result(
        versioned_backup.diff_versions(session(), args.backup_dir, *versions), args
    )


@_register_command("index", "namespace --location --output")
def _update_indexes(session: SparkFactory, args: Namespace) -> None:
    """Update the six indexes with the rows loaded since the last refresh."""
    _output_result(
        indexes.refresh_indexes(_use_namespace(session, args), args.namespace), args
    )


@_register_command("find", "namespace table column keys --location --output")
def _find_rows(session: SparkFactory, args: Namespace) -> None:
    """Look up rows by key, using the column's index where available."""
    warehouse = Warehouse(_use_namespace(session, args), args.namespace)
    index = indexes.SecondaryIndex(warehouse, args.table, args.column)
    keys_df = create_literal_df(
        warehouse.spark, zip(set(args.keys)), f"{args.column} string"
    )
    _output_result(index.find(keys_df), args)


@_register_command("salvage", "csv_dir namespace --location --output")
def _salvage(session: SparkFactory, args: Namespace) -> None:
    """Load the valid and repairable records from rejected files."""
    _output_result(
        salvage.salvage_csv(
            _use_namespace(session, args), args.csv_dir, args.namespace
        ),
        args,
    )


@_register_command(
    "repair", "namespace other_namespace --location --other-location --output"
)
def _repair(session: SparkFactory, args: Namespace) -> None:
    """Copy the tables to an empty namespace, removing orphans, key conflicts and duplicates."""
    spark = _use_namespace(session, args)
    Warehouse(spark, args.other_namespace).create_namespace(args.other_location)
    _output_result(repair_warehouse(spark, args.namespace, args.other_namespace), args)


@_register_command("find-keys", "namespace --location --table --output")
def _find_keys(session: SparkFactory, args: Namespace) -> None:
    """List the candidate keys of tables without a declared key."""
    warehouse = Warehouse(_use_namespace(session, args), args.namespace)
    tables = {name: warehouse.table(name) for name in args.table or UNKEYED_TABLES}
    _output_result(find_candidate_keys(warehouse.spark, tables), args)


@_register_command("nest", "namespace snapshot_dir --location")
def _export_nested(session: SparkFactory, args: Namespace) -> None:
    """Write the works tables as a snapshot with one JSON document per work."""
    nesting.nest_works(_use_namespace(session, args), args.namespace, args.snapshot_dir)


@_register_command(
    "compare", "namespace other_namespace --location --other-location --output"
)
def _compare(session: SparkFactory, args: Namespace) -> None:
    """List the rows that differ between the tables of two namespaces."""
    spark = _use_namespace(session, args)
    Warehouse(spark, args.other_namespace).create_namespace(args.other_location)
    _output_result(
        compare_namespaces(spark, args.namespace, args.other_namespace), args
    )


@_register_command("apply-merges", "namespace notices --location --output")
def _apply_merges(session: SparkFactory, args: Namespace) -> None:
    """Delete the rows of merged and deleted ids, and remap references to merged ids."""
    spark = _use_namespace(session, args)
    report = apply_merges(spark, args.namespace, spark.read.parquet(args.notices))
    _output_result(report.changes, args)
    print(
        f"{report.unmerged.count()} ids stay unmerged because their merges lead into a cycle"
    )


@_register_command("extract-countries", "namespace extracts_dir --location")
def _extract_countries(session: SparkFactory, args: Namespace) -> None:
    """Split the tables into one extract per country."""
    spark = _use_namespace(session, args)
    extracts.write_country_extracts(spark, args.namespace, args.extracts_dir)


@_register_command("archive", "snapshot_dir archive_dir")
def _archive(session: SparkFactory, args: Namespace) -> None:
    """Copy a snapshot's raw lines into an archive, for reports and merges."""
    archiving.archive_snapshot(session(), args.snapshot_dir, args.archive_dir)


@_register_command("unpack", "archive_dir snapshot_dir")
def _unpack(session: SparkFactory, args: Namespace) -> None:
    """Write an archive's lines back out as snapshot files."""
    archiving.unpack_snapshot(session(), args.archive_dir, args.snapshot_dir)


@_register_command("merge-works", "archive_dir tables_dir --since --rewrite")
def _merge_works(session: SparkFactory, args: Namespace) -> None:
    """Upsert works into tables that hold one version per work."""
    lines = Archive(session(), args.archive_dir).lines(WORKS)
    if args.since:
        lines = lines.where(f"NOT {earlier_release_predicate(args.since)}")
    n_merged = WorksStore(session(), args.tables_dir).merge(lines, args.rewrite)
    print(f"{n_merged} works added or replaced")


@_register_command("follow-snapshot", "snapshot_dir archive_dir --interval")
def _stream_snapshot(session: SparkFactory, args: Namespace) -> None:
    """Stream new snapshot files into an archive."""
    spark = session()
    queries = [
        ingest.start_archiving(
            spark, args.snapshot_dir, args.archive_dir, entity, args.interval
        )
        for entity in ENTITIES.values()
    ]
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


@_register_command("follow-archive", "stream archive_dir tables_dir --interval")
def _stream_archive(session: SparkFactory, args: Namespace) -> None:
    """Update tables incrementally as new lines arrive in an archive."""
    start_stream = _STREAM_STARTERS[args.stream]
    start_stream(
        session(), args.archive_dir, args.tables_dir, args.interval
    ).awaitTermination()


@_register_command("follow-csv", "csv_dir namespace --location --interval")
def _stream_csv(session: SparkFactory, args: Namespace) -> None:
    """Load CSV files as they land."""
    spark = _use_namespace(session, args)
    ingest.start_csv_load(
        spark, args.csv_dir, args.namespace, args.interval
    ).awaitTermination()


@_register_command("list-reports")
def _list_reports(_session: SparkFactory, _args: Namespace) -> None:
    """List the audits, analyses and models that run on an archive."""
    for name, report in REPORTS.items():
        print(f"{name:30} {inspect.getdoc(report).splitlines()[0].replace('`', '')}")


@_register_command("report", "name archive_dir --parameters --output")
def _run_report(session: SparkFactory, args: Namespace) -> None:
    """Run an audit, an analysis or a model on an archive."""
    _output_result(
        REPORTS[args.name](session(), args.archive_dir, **args.parameters), args
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bibliolake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    try:
        return args.handler(partial(build_session, args.master, spark_conf), args) or 0
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"bibliolake: {error}", file=sys.stderr)
        return FAILED
