"""Tests for how layers store files and how streaming reads split them into tasks. All file contents are synthetic."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import collect_sorted_values
from tillhouse.model.entities import CUSTOMERS, ORDERS
from tillhouse.session import LISTING_PARALLELISM_CONF
from tillhouse.sources.exports import BronzeExport
from tillhouse.sources.formats import file_format
from tillhouse.sources.replay import replay
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location
from tillhouse.storage.versions import VersionedStore
from tillhouse.streaming.runner import process_available_batches

FILE_COUNT = 300
# This many random 64-bit keys take 48 MB regardless of the compression codec.
ROW_COUNT = 6_000_000


@pytest.fixture
def small_files(spark, tmp_path, configure):
    """Create a directory of many small files, and use Spark's default listing parallelism and file open cost."""
    configure(
        {LISTING_PARALLELISM_CONF: 10_000, "spark.sql.files.openCostInBytes": "4m"}
    )
    (tmp_path / "files").mkdir()
    for i in range(FILE_COUNT):
        (tmp_path / "files" / str(i)).write_text("[]")
    return Location(spark, tmp_path / "files")


@pytest.fixture
def tasks_to_read(spark, tmp_path):
    """Provide a function that runs a stream with one row per file and returns the task count of each stage."""

    def get_task_counts(stream_df):
        writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == FILE_COUNT
        )
        spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
        return [
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        ]

    return get_task_counts


def read_landing_stream(entity, folder):
    return file_format(entity).stream(folder, 1 << 30)


def test_landing_stream_avoids_per_file_listing_tasks(small_files, tasks_to_read):
    assert len(tasks_to_read(read_landing_stream(ORDERS, small_files))) == 1


def test_table_stream_avoids_per_file_listing_tasks(folder, tmp_path, tasks_to_read):
    table = AppendTable.create(folder / "table", "id bigint", "Many small files.")
    (tmp_path / "table" / "batch=0").mkdir()
    for i in range(FILE_COUNT):
        pq.write_table(
            pa.table({"id": [i]}), tmp_path / "table" / "batch=0" / f"{i}.parquet"
        )
    assert len(tasks_to_read(table.stream())) == 1


def test_non_local_file_listing_uses_one_task_per_core(
    spark, small_files, tasks_to_read
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.streams.link./files", small_files.uri
    )
    task_counts = tasks_to_read(
        read_landing_stream(ORDERS, Location(spark, "viewfs://streams/files"))
    )
    assert (
        len(task_counts) == 2
        and min(task_counts) == spark.sparkContext.defaultParallelism
        and max(task_counts) < FILE_COUNT / 10
    )


def test_csv_stream_skips_listing_stage_and_preserves_session_config(
    spark, small_files, tasks_to_read
):
    original_conf = spark.conf.getAll
    stream_df = read_landing_stream(CUSTOMERS, small_files)
    assert stream_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert len(tasks_to_read(stream_df)) == 1


def test_small_csv_files_are_packed_into_one_task_per_core(
    spark, small_files, tasks_to_read
):
    assert tasks_to_read(read_landing_stream(CUSTOMERS, small_files)) == [
        spark.sparkContext.defaultParallelism
    ]


def test_small_json_files_are_packed_into_one_task_per_core(
    spark, small_files, tasks_to_read
):
    assert tasks_to_read(read_landing_stream(ORDERS, small_files)) == [
        spark.sparkContext.defaultParallelism
    ]


def test_layers_use_zstd_compression(spark, folder, tmp_path):
    AppendTable(folder / "silver").append(spark.range(10), 0)
    VersionedStore(folder / "gold").replace("facts", spark.range(10))
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


def get_max_task_share(stream_df, folder):
    """Return the fraction of the stream's `ROW_COUNT` rows read by its largest task."""
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            collect_sorted_values(
                batch_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )

    process_available_batches(stream_df, folder / "checkpoint", record_partition_sizes)
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def test_export_stream_bounds_task_size_regardless_of_core_count(
    spark, folder, tmp_path
):
    keys = pa.table(
        {"order_id": np.random.default_rng(0).integers(2**63, size=ROW_COUNT)}
    )
    pq.write_table(
        keys,
        tmp_path / f"{ORDERS.bronze_name}.parquet",
        row_group_size=100_000,
        use_dictionary=False,
    )
    assert (
        get_max_task_share(BronzeExport(spark, folder).bronze_stream(ORDERS), folder)
        < 0.4
    )


def test_replay_splits_single_partition_input_across_tasks(spark, folder):
    (stream_df,) = replay(
        spark.range(0, ROW_COUNT, 1, 1).select(F.xxhash64("id").alias("order_id")), []
    )
    assert get_max_task_share(stream_df, folder) < 0.5


def test_replay_batches_by_period_without_partitioned_write(spark, folder, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("Each task would sort all its rows"),
    )
    history_df = spark.range(6).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS ingest_timestamp"
    )
    batches = []
    for stream_df in replay(history_df, [date(1970, 1, day) for day in (5, 1, 3)]):
        process_available_batches(
            stream_df,
            folder / "checkpoint",
            lambda batch_df, _: batches.append(collect_sorted_values(batch_df, "id")),
        )
    assert batches == [[0, 1], [2, 3], [4, 5]]
