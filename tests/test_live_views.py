"""Tests for live views: exact time window boundaries and consistent results across restarts and replays."""

from datetime import date

import pytest

from tests.compare import (
    assert_matches_definition,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.samples import create_bronze_df, day, load, record, write_export
from tillhouse.maintenance.customers import CurrentCustomers
from tillhouse.maintenance.prices import PriceHistory
from tillhouse.model.entities import ORDER_LINES, ORDERS
from tillhouse.parallel import parallel_map
from tillhouse.sources.exports import BronzeExport
from tillhouse.streaming.lines import HeavyProducts, HorizonDedup
from tillhouse.streaming.orders import DailyClose, PurchaseSessions, StuckOrders
from tillhouse.streaming.sales import CategoryTotals, FactJoin

SQL_DEFINITIONS = {
    CategoryTotals: "stream_category_totals",
    CurrentCustomers: "customers_upsert_latest",
    DailyClose: "stream_daily_close",
    FactJoin: "stream_fact_join",
    HorizonDedup: "stream_dedup_horizon",
    PriceHistory: "product_price_history",
    PurchaseSessions: "stream_purchase_sessions",
    StuckOrders: "stream_stuck_orders",
}


@pytest.fixture(scope="module")
def replayed(spark, odd_export):
    """Backfill each view, restarting between closely spaced loads and processing every micro-batch twice."""
    export = BronzeExport(spark, odd_export)

    def backfill(view_cls):
        class Replaying(view_cls):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                super().process(batch_df, batch_id)

        return Replaying.in_scratch(export).backfill(
            export, [date(2020, 1, 1), day(-155), day(-148), day(50)]
        )

    return parallel_map(spark, backfill, SQL_DEFINITIONS)


@pytest.mark.parametrize("kind", SQL_DEFINITIONS)
def test_view_is_idempotent_across_restarts_and_replays(replayed, odd_export, kind):
    assert_matches_definition(replayed[kind], SQL_DEFINITIONS[kind], odd_export)


def test_dedup_state_retains_keys_for_exactly_seven_days(spark, folder):
    view = HorizonDedup(folder)
    for load_day, keys in {0: (1, 2, 3), 7: (1,), 8: (1, 2)}.items():
        lines = load(load_day, *(record(ORDER_LINES, key) for key in keys))
        view.process(create_bronze_df(spark, ORDER_LINES, lines), load_day)
    repeats_df = view.read().filter("is_repeat")
    assert collect_sorted_rows(repeats_df, "order_item_id", "load_day") == [
        (1, day(8)),
        (2, day(8)),
    ]
    assert collect_sorted_values(view.memory.read(), "order_item_id") == [1, 2]


def test_late_orders_do_not_change_on_time_counts_of_closed_day(spark, folder):
    view = DailyClose(folder)
    for batch_id, order_days in enumerate([{1: 0, 2: 8}, {3: 0, 4: 1}]):
        orders = (
            record(ORDERS, key, fecha_pedido=str(day(order_day)))
            for key, order_day in order_days.items()
        )
        view.process(
            create_bronze_df(spark, ORDERS, load(10 + batch_id, *orders)), batch_id
        )
    daily_counts = collect_sorted_rows(
        view.read(), "fecha_pedido", "on_time_orders", "late_orders"
    )
    assert daily_counts == [(day(0), 1, 1), (day(1), 1, 0), (day(8), 1, 0)]
    assert collect_sorted_values(view.late.read(), "order_id") == [3]


def test_stuck_order_without_updates_alerts_once(spark, folder):
    def process_and_get_alerts(load_day, *orders):
        view = StuckOrders(folder)
        view.process(create_bronze_df(spark, ORDERS, load(load_day, *orders)), load_day)
        return collect_sorted_rows(view.read(), "order_id", "resolved_on", "days_open")

    assert (
        process_and_get_alerts(
            0, *(record(ORDERS, key, estado_pedido="en_proceso") for key in (1, 2, 3))
        )
        == []
    )
    assert process_and_get_alerts(7, record(ORDERS, 1)) == []
    assert process_and_get_alerts(8, record(ORDERS, 9)) == [(2, None, 8), (3, None, 8)]
    assert process_and_get_alerts(
        20, record(ORDERS, 2, estado_pedido=" cancelado")
    ) == [(2, day(20), 20), (3, None, 20)]
    assert collect_sorted_values(StuckOrders(folder).open.read(), "order_id") == [3]


def test_late_order_merges_two_sessions(spark, folder):
    def process_and_get_sessions(load_day, *order_days):
        view = PurchaseSessions(folder)
        orders = (
            record(ORDERS, order_day, fecha_pedido=str(day(order_day)))
            for order_day in order_days
        )
        view.process(create_bronze_df(spark, ORDERS, load(load_day, *orders)), load_day)
        return collect_sorted_rows(
            view.read(), "session_start", "session_end", "order_count"
        )

    assert len(process_and_get_sessions(30, 0, 14, 22)) == 3
    assert process_and_get_sessions(300, 7) == [
        (day(0), day(14), 3),
        (day(22), day(22), 1),
    ]


def test_fact_join_buffers_both_sides_for_exactly_thirty_days(spark, tmp_path):
    order_load_days = {1: 0, 2: 0, 3: 30, 4: 31}
    line_load_days = {1: 30, 2: 31, 3: 0, 4: 0}
    bronze = {
        ORDERS: [
            load(load_day, record(ORDERS, key))[0]
            for key, load_day in order_load_days.items()
        ],
        ORDER_LINES: [
            load(load_day, record(ORDER_LINES, key, order_id=key))[0]
            for key, load_day in line_load_days.items()
        ],
    }
    export = BronzeExport(spark, write_export(tmp_path, bronze))
    facts_df = FactJoin.in_scratch(export).backfill(export, [day(1)])
    assert collect_sorted_rows(facts_df, "order_id", "wait_days") == [(1, -30), (3, 30)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    heavy_hitters = {1: 20_000, 2: 600, -3: 300}
    product_ids = [
        *(
            key
            for key, row_count in (heavy_hitters | {4: 239}).items()
            for _ in range(row_count)
        ),
        *[None] * 500,
    ]
    product_ids += range(100, 100 + 60_500 - len(product_ids))
    lines = [record(ORDER_LINES, None, product_id=key) for key in product_ids]
    export = BronzeExport(
        spark,
        write_export(
            tmp_path, {ORDER_LINES: load(0, *lines[::2]) + load(1, *lines[1::2])}
        ),
    )

    result_df = HeavyProducts.in_scratch(export).backfill(export, [day(1)])
    assert dict(
        collect_sorted_rows(result_df, "product_id", "approx_rows")
    ) == pytest.approx(heavy_hitters, abs=60)
    assert set(collect_sorted_values(result_df, "total_rows")) == {60_000}
