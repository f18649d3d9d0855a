"""Tests for sketches and sampling against exact results computed from the fact rows in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import get_expected_rows, collect_sorted_rows, collect_sorted_values
from tillhouse.analytics.estimates import (
    approx_amount_percentiles,
    approx_distinct_buyers,
    sample_orders,
    stratified_order_sample,
)
from tillhouse.plans.warehouse import open_star


@pytest.fixture(params=["medium_export", "odd_export", "empty_export"])
def export(request):
    return str(request.getfixturevalue(request.param))


def test_merged_sketches_count_repeat_buyers_once(spark, export):
    facts_by_period = defaultdict(list)
    for fact in get_expected_rows("facts", export):
        for year, month in (
            (fact["anio"], fact["mes"]),
            (fact["anio"], None),
            (None, None),
        ):
            facts_by_period[fact["canal_venta"], year, month].append(fact)

    actual = approx_distinct_buyers(spark, export).collect()
    assert len(actual) == len(facts_by_period)
    for *period, line_count, approx_buyers, approx_orders in actual:
        facts = facts_by_period[tuple(period)]
        exact_counts = [
            len({fact[key] for fact in facts}) for key in ("customer_key", "order_id")
        ]
        assert line_count == len(facts)
        assert [approx_buyers, approx_orders] == pytest.approx(
            exact_counts, rel=0.03, abs=1
        )


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, export):
    amounts = defaultdict(list)
    for fact in sorted(
        get_expected_rows("catalogued_facts", export),
        key=lambda fact: fact["monto_total"],
    ):
        amounts[fact["categoria"]].append(fact["monto_total"])

    actual = approx_amount_percentiles(spark, export).collect()
    assert len(actual) == 5 * len(amounts)
    for category, percentile, line_count, amount in actual:
        min_rank = bisect_left(amounts[category], amount) + 1
        max_rank = bisect_right(amounts[category], amount)
        tolerance = line_count / 1000 + 1
        assert line_count == len(amounts[category])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= line_count * percentile / 100
            <= max_rank + tolerance
        )


def test_stratified_sample_is_deterministic_ten_percent_of_complete_orders(
    spark, export
):
    facts = get_expected_rows("facts", export)
    sample_df = sample_orders(open_star(spark, export).facts.repartition(5))
    sampled_order_ids = set(collect_sorted_values(sample_df, "order_id"))
    expected_line_ids = sorted(
        fact["order_item_id"] for fact in facts if fact["order_id"] in sampled_order_ids
    )
    assert collect_sorted_values(sample_df, "order_item_id") == expected_line_ids

    strata = defaultdict(lambda: defaultdict(int))
    for fact in facts:
        strata[fact["anio"], fact["mes"], fact["canal_venta"]][
            fact["order_id"]
        ] += fact["monto_total"]
    report = collect_sorted_rows(stratified_order_sample(spark, export))
    assert len(report) == len(strata)
    for *stratum, order_count, sample_size, total, estimated_total in report:
        order_totals = strata[tuple(stratum)]
        sampled_totals = [
            amount
            for order_id, amount in order_totals.items()
            if order_id in sampled_order_ids
        ]
        assert (order_count, total) == (len(order_totals), sum(order_totals.values()))
        assert sample_size == len(sampled_totals) == math.ceil(order_count / 10)
        assert estimated_total == pytest.approx(
            float(sum(sampled_totals)) * order_count / sample_size
        )
