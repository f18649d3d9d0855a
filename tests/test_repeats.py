"""Tests that deduplication sorts and shuffles only rows with potentially duplicate keys."""

from collections import Counter

import pytest

from tests.compare import collect_sorted_values
from tests.samples import create_bronze_df, load, record
from tillhouse.jobs import all_jobs
from tillhouse.model.entities import ORDER_LINES, ORDERS
from tillhouse.operators.keysets import split_by_key_set, find_duplicate_key_candidates
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.sources import exports
from tillhouse.streaming import arrivals


@pytest.mark.parametrize("max_words", [1, 1000])
def test_candidates_include_all_rows_with_duplicate_keys(spark, max_words):
    key_counts = {
        None: 2,
        -1: 2,
        -(2**63): 3,
        2**63 - 1: 4,
        70: 5,
        71: 1,
        200: 2,
        201: 1,
        300: 1,
    }
    df = create_local_dataframe(
        spark, [(key,) for key in Counter(key_counts).elements()], "key bigint"
    )
    split_dfs = split_by_key_set(
        df, find_duplicate_key_candidates(df, "key"), "key", max_words
    )
    candidate_keys, unique_keys = (
        collect_sorted_values(split_df, "key") for split_df in split_dfs
    )
    assert unique_keys == [201, 300]
    assert Counter(candidate_keys + unique_keys) == key_counts


def test_stream_sorts_only_rows_with_duplicate_or_existing_keys(
    spark, folder, monkeypatch
):
    sort_inputs = []
    deduplicate = arrivals.first_arrivals
    monkeypatch.setattr(
        arrivals,
        "first_arrivals",
        lambda df, *keys: sort_inputs.append(df) or deduplicate(df, *keys),
    )
    log = arrivals.FirstArrivalLog(ORDERS, folder)
    for batch_id, keys in enumerate([(None, 1, 2, 2), (None, 1, 3, 4, 4), (0, 5)]):
        log.record(
            create_bronze_df(
                spark, ORDERS, load(batch_id, *(record(ORDERS, key) for key in keys))
            ),
            batch_id,
        )
    assert [collect_sorted_values(df, "order_id") for df in sort_inputs] == [
        [2, 2],
        [None, 1, 4, 4],
        [],
    ]
    assert collect_sorted_values(log.table.read(), "order_id") == [
        None,
        0,
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "name", ["stream_fact_join", "silver_fail_gate", "expectation_metrics_by_load"]
)
def test_streaming_job_sorts_only_subset_of_order_lines(
    spark, small_export, monkeypatch, name
):
    sorted_line_counts = []
    deduplicate = arrivals.first_arrivals

    def spy_first_arrivals(df, *keys):
        if ORDER_LINES.key in df.columns:
            sorted_line_counts.append(df.count())
        return deduplicate(df, *keys)

    monkeypatch.setattr(arrivals, "first_arrivals", spy_first_arrivals)
    all_jobs()[name](spark, str(small_export))
    assert (
        0
        < sum(sorted_line_counts)
        < exports.BronzeExport(spark, small_export).bronze(ORDER_LINES).count() / 2
    )


@pytest.mark.parametrize("key", [3, 63, -9])
def test_key_occurring_three_times_adds_only_seven_false_positives(spark, key):
    df = create_local_dataframe(
        spark, [(value,) for value in [*range(-64, 64), key, key, 20]], "key bigint"
    )
    candidates_df, _ = split_by_key_set(
        df, find_duplicate_key_candidates(df, "key"), "key"
    )
    assert collect_sorted_values(candidates_df, "key") == sorted(
        [*range(key // 8 * 8, key // 8 * 8 + 8), key, key, 20, 20]
    )
