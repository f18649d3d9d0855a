"""Tests that memory-intensive reports scale their task count, not their task size, as the input grows."""

import pytest

from tests.compare import assert_matches_definition, collect_sorted_values
from tests.samples import create_bronze_df, load, record
from tillhouse.jobs import all_jobs
from tillhouse.model.entities import ORDERS
from tillhouse.operators import portions
from tillhouse.storage.locations import unique_name
from tillhouse.streaming import arrivals


@pytest.mark.parametrize("name", ["sales_rollup_products", "supplier_scorecard"])
def test_task_count_scales_with_input_size(spark, small_export, monkeypatch, name):
    monkeypatch.setattr(portions, "TASK_BYTES", 4096)
    sc = spark.sparkContext
    job_group = unique_name()
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_matches_definition(
            all_jobs()[name](spark, str(small_export)), name, small_export
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        > 2 * sc.defaultParallelism
    )
    assert spark.conf.getAll == original_conf


def test_streaming_deduplication_scales_beyond_session_shuffle_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(portions, "TASK_BYTES", 1024)
    monkeypatch.setattr(arrivals, "SPLIT_BYTES", 8192)
    batch_df = create_bronze_df(
        spark, ORDERS, load(0, *(record(ORDERS, key % 1000) for key in range(2000)))
    )
    deduplicated_df = arrivals.FirstArrivalLog(ORDERS, folder).record(batch_df, 0)
    assert collect_sorted_values(deduplicated_df, "order_id") == list(range(1000))
    assert (
        max(
            collect_sorted_values(
                deduplicated_df.groupBy("_metadata.file_path").count(), "count"
            )
        )
        < 200
    )
