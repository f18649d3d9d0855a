"""Spark session creation and configuration for the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.locations import unique_name

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Avoid formatting the full query plan for the Spark UI after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on ingest time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One update generates more classes than the default cache size of 100, and the next update reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum file split size. A split at the 4 MB default holds over half a million lines.
    "spark.sql.files.openCostInBytes": "1m",
    # With an isolated class loader, every streaming run would recompile all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for the warehouse. If `master` is omitted, spark-submit determines it.

    Jobs produce the same results in any other session and never modify its configuration.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(LISTING_PARALLELISM_CONF, None) is None:
        # Use one task per core for parallel file listing rather than one task per file.
        spark.conf.set(LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    """Clone the session with step-specific config overrides, leaving the original unchanged."""
    # Unlike `newSession`, cloning preserves runtime configuration, such as storage account keys.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> dict[str, int]:
    """Return the size settings in bytes, each capped at the session's current value."""

    def parse_bytes(size: str) -> int:
        number, unit = re.fullmatch(
            r"(\d+)([kmgtp]?)i?b?", size.strip().lower()
        ).groups()
        return int(number) << 10 * " kmgtp".index(unit)

    return {
        key: min(size, parse_bytes(spark.conf.get(key))) for key, size in sizes.items()
    }


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to `spark`. File listing and splitting still use the original session."""
    view_name = f"tillhouse_{unique_name()}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
