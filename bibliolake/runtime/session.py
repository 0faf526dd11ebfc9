"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults for settings the deployment leaves unset. No job relies on them for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # 1 MB of input decompresses to about 10 MB of JSON, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    builder = SparkSession.builder.appName("bibliolake").config(
        map=dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    current_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark
