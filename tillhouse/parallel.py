"""Run independent Spark actions concurrently, so small tables are not blocked by large ones."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 16
_ROWS_PER_BLOCK = 4_000_000


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently and return the results keyed by item.

    All actions finish before the first error is raised, so one failing table does not
    interrupt the others.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run distinct Spark actions concurrently and return their results in input order."""
    return list(parallel_map(spark, lambda action: action(), actions).values())


def block_count(df: DataFrame) -> int:
    """Return the minimum number of blocks that uses all cores while keeping each block within task memory.

    Expects a narrow, materialized table. When blocks exchange per-product aggregates, fewer blocks reduce shuffle size.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / _ROWS_PER_BLOCK),
    )
