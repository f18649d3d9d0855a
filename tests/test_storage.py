"""Tests that table writes are atomic and idempotent."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.parallel import parallel_map
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import discard_materialized, materialize, scratch_folder
from tillhouse.storage.versions import VersionedStore


def test_append_is_idempotent_per_label(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    table.append(spark.range(2, 4), 1)
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2, 3]
    assert collect_sorted_values(table.read([1]), "id") == [2, 3]


def test_failed_append_exposes_no_partial_data(spark, folder):
    table = AppendTable.create(folder, "id bigint", "Numbers.")
    with pytest.raises(Exception, match="lost task"):
        table.append(spark.range(10).filter("id < 9 OR raise_error('lost task')"), 0)
    assert table.read().isEmpty()
    table.append(spark.range(1), 0)
    assert collect_sorted_values(table.read(), "id") == [0]


def test_new_columns_are_null_for_existing_rows(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(1), 0)
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")), 1)
    assert collect_sorted_rows(AppendTable(folder).read()) == [(0, None), (1, "new")]


def test_staged_tables_are_published_atomically(spark, folder):
    store = VersionedStore(folder)
    old_table = store.replace("a", spark.range(1))
    base_version = store.current()
    staged_tables = {name: store.stage(name, spark.range(5, 6)) for name in ("a", "b")}
    assert list(store.current().tables) == ["a"]

    store.publish(base_version, staged_tables)
    assert [
        collect_sorted_values(table.read(), "id")
        for table in store.current().tables.values()
    ] == [[5], [5]]
    assert collect_sorted_values(old_table.read(), "id") == [0]


def test_publish_fails_on_concurrent_write_conflict(spark, folder):
    store = VersionedStore(folder)
    base_version = store.current()
    store.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        store.publish(base_version, {"a": store.stage("a", spark.range(9))})
    assert store.current().tables["a"].read().count() == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, folder):
    store = VersionedStore(folder)
    partition_expr = F.col("id") % 2
    table = store.stage("a", spark.range(10), partition_expr).extended(
        store.stage("a", spark.range(10, 20, 2), partition_expr)
    )
    compacted = store.compact("a", table)
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(table.read())
    assert compacted.only(["0"]).file_count() == 1
    assert compacted.parts["1"] == table.parts["1"]


def add_up(stored, changes):
    assert stored.join(
        changes, stored.key.eqNullSafe(changes.key), "left_anti"
    ).isEmpty()
    return stored.union(changes).groupBy("key").agg(F.sum("total").alias("total"))


TOTALS_SCHEMA = "key bigint, total bigint"


def test_small_merge_preserves_existing_files_and_is_idempotent(
    spark, folder, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 8})
    table = KeyedTable(folder, "key", TOTALS_SCHEMA)
    table.merge(
        spark.range(100_000).selectExpr("nullif(id, 0) AS key", "1L AS total"),
        add_up,
        0,
    )
    base_files = set(table.read().inputFiles())

    for _ in range(2):
        changes = spark.range(0, 100_000, 1000).selectExpr(
            "nullif(id, 0) AS key", "5L AS total"
        )
        KeyedTable(folder, "key", TOTALS_SCHEMA).merge(changes, add_up, 1)
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (1, 99_900),
        (6, 100),
    ]
    assert table.read().filter("key IS NULL").first().total == 6
    new_files = set(table.read().inputFiles()) - base_files
    assert (
        base_files <= set(table.read().inputFiles())
        and len(new_files) <= 2 * len(base_files) == 16
    )
    assert (
        spark.read.parquet(*new_files).count() == 200
        and table.store.current().number == 2
    )


def test_merge_supports_deletes_and_compacts_when_deltas_exceed_base(spark, folder):
    table = KeyedTable(folder, "key", TOTALS_SCHEMA)
    expected = Counter()
    had_deltas = []
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {1: -1}, {2: 1, 3: 3}, {1: 4}, {3: -3}]
    ):
        changes_df = create_local_dataframe(spark, changes.items(), TOTALS_SCHEMA)
        table.merge(
            changes_df,
            lambda stored, incoming: add_up(stored, incoming).filter("total != 0"),
            batch_id,
        )
        expected += changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        had_deltas.append(bool(table.store.current().tables["deltas"].parts))
    assert had_deltas[1] and not all(had_deltas[1:])


def test_discard_materialized_deletes_files(spark):
    df = materialize(spark.range(3))
    folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
    discard_materialized(df)
    assert not folder.exists()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "step")


def test_parallel_map_completes_other_actions_when_one_fails(spark):
    results = []

    def append_reciprocal(number):
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, append_reciprocal, range(3))
    assert sorted(results) == [0.5, 1]
