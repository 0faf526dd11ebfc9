"""Write tables as directories of gzip CSV part files, each starting with a header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bibliolake.model.layouts import TableLayout
from bibliolake.runtime.frames import coalesce_if_small, create_literal_df
from bibliolake.sinks.text_files import FAST_GZIP_OPTIONS

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_WRITE_OPTIONS = FAST_GZIP_OPTIONS | {
    "header": "true",
    "compression": "gzip",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` as CSV. An empty table produces a header-only file."""
    rows.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(folder)


def create_shard_writer(rows: DataFrame, keep_other_shards: bool) -> DataFrameWriter:
    """Create a writer that overwrites all ``shard=<n>`` partitions, or only those in ``rows``."""
    overwrite_mode = "dynamic" if keep_other_shards else "static"
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy("shard")
    )


def write_csv_shards(rows: DataFrame, folder: str, keep_other_shards: bool) -> None:
    """Write ``rows`` to ``folder`` as CSV, partitioned by ``shard``."""
    create_shard_writer(rows, keep_other_shards).options(**_CSV_WRITE_OPTIONS).csv(
        folder
    )


def write_empty_shards(
    spark: SparkSession, layout: TableLayout, folder: str, shards: Iterable[int]
) -> None:
    """Overwrite ``shards`` with header-only files to distinguish empty shards from missing ones."""
    schema = ", ".join(f"{name} string" for name in layout.header) + ", shard int"
    if headers := [(*layout.header, shard) for shard in shards]:
        headers_df = coalesce_if_small(
            create_literal_df(spark, headers, schema), len(headers)
        )
        create_shard_writer(headers_df, keep_other_shards=True).options(
            **_CSV_WRITE_OPTIONS
        ).csv(folder, header=False)


def write_headerless_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` partitioned by ``shard``, without headers so the parts can be concatenated."""
    rows.write.partitionBy("shard").options(**_CSV_WRITE_OPTIONS).csv(
        folder, header=False
    )
