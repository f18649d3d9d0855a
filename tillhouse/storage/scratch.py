"""Scratch directories and intermediate results on the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.parallel import Item, parallel_map
from tillhouse.storage.locations import Location, TemporaryFolder

_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return TemporaryFolder(Location(spark, root), prefix)


def output_folder(spark: SparkSession, target: str | None) -> Location:
    """Return a job's output directory: `target`, which persists across runs, or a scratch directory if unset."""
    return Location(spark, target) if target else scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage, tolerates executor loss, and gives downstream steps column pruning
    and accurate size statistics for broadcast join planning.
    """
    folder = scratch_folder(rows.sparkSession, "step")
    path = (folder / "rows").path
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def discard_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results. Call only after all their dependents are materialized."""
    for df in materialized_dfs:
        _scratch_folders.pop(df).remove()


def materialize_each(
    spark: SparkSession, build_df: Callable[[Item], DataFrame], items: Iterable[Item]
) -> dict[Item, DataFrame]:
    """Build and materialize one DataFrame per item, in parallel."""
    return parallel_map(spark, lambda item: materialize(build_df(item)), items)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
