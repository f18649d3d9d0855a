"""File streams whose task count scales with data volume, regardless of file count and size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from tillhouse.session import (
    LISTING_PARALLELISM_CONF,
    cap_size_settings,
    clone_session,
    rebind_to_session,
)
from tillhouse.storage.locations import Location

SPLIT_BYTES = 16 << 20
_SPLIT_SETTINGS = {
    # The 4 MB default limits a task to 32 input files, however small, which produces small output files too.
    "spark.sql.files.openCostInBytes": 16 << 10,
    # A task may need to sort its rows, which expand to roughly 20x their Parquet size in memory.
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
}


def file_stream(
    folder: Location, read_stream: Callable[[DataStreamReader], DataFrame]
) -> DataFrame:
    """Open a file stream with `read_stream`. It runs in the session of `folder` without changing that session's config.

    Spark lists each file in a micro-batch a second time, by default with one task per file. This uses one task
    per core instead, or the driver for mounted directories, where a lookup is cheaper than sending its result.
    """
    spark = folder.spark
    settings = cap_size_settings(spark, _SPLIT_SETTINGS) | {
        LISTING_PARALLELISM_CONF: spark.sparkContext.defaultParallelism
    }
    if folder.uri.startswith("file:"):
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 2**31 - 1
    return rebind_to_session(
        read_stream(clone_session(spark, settings).readStream), spark
    )
