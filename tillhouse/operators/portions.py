"""Task size limits for memory-intensive aggregations that hold many entries per input row."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.session import cap_size_settings, clone_session, rebind_to_session
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize

TASK_BYTES = 8 << 20
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def materialize_with_small_tasks(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize `aggregate(rows)` with about `TASK_BYTES` of input per task.

    Spark sizes tasks by compressed input. Distinct counts and pair generation expand the usual 64 MB into
    a 1 GB hash table, and a hot join key is not split below 256 MB. This scales the number of
    tasks with the input size instead, while partial aggregation still handles skewed groups.
    """
    return rebind_to_session(
        materialize(aggregate(with_small_tasks(rows))), rows.sparkSession
    )


def with_small_tasks(rows: DataFrame, input_bytes: int | None = None) -> DataFrame:
    """Rebind `rows` to a session that targets `TASK_BYTES` per shuffle partition, regardless of input size.

    `input_bytes` defaults to the total size of the DataFrame's input files.
    """
    spark = rows.sparkSession
    if input_bytes is None:
        input_bytes = sum(
            Location(spark, unquote(file)).size_bytes() for file in rows.inputFiles()
        )
    partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
    }
    settings = cap_size_settings(spark, size_limits) | {
        _INITIAL_PARTITIONS_CONF: max(partitions, 2 * input_bytes // TASK_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    return rebind_to_session(rows, clone_session(spark, settings))
