"""Tests for publishing the star schema: pre-publish validation and incremental refreshes."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import create_bronze_df, load, record
from tillhouse.analytics.dashboard import (
    Dashboard,
    get_top_customers,
    aggregate_daily_totals,
    compute_kpis,
)
from tillhouse.model.entities import CUSTOMERS, ENTITIES, ORDER_LINES, ORDERS
from tillhouse.model.rules import OnBreach, RuleBreach
from tillhouse.model.star import DIM_DATE, FACT_SALES, GOLD_TABLES, StarSchema
from tillhouse.operators.refining import clean_rows
from tillhouse.plans.gold import Gold
from tillhouse.storage.appends import AppendTable


class SilverTables(dict):
    """The four silver tables, keyed by entity and populated directly with test records."""

    def __init__(self, folder):
        super().__init__(
            {entity: AppendTable(folder / entity.name) for entity in ENTITIES}
        )
        self._spark = folder.spark
        for entity, table in self.items():
            table.declare(self._rows(entity, []).schema)

    def _rows(self, entity, records):
        return clean_rows(
            create_bronze_df(self._spark, entity, load(0, *records)), entity
        ).select(*entity.columns)

    def add(self, entity, *records):
        self[entity].append(self._rows(entity, records), len(self[entity].labels()))

    def star(self):
        return StarSchema.from_silver(lambda entity: self[entity].read())


@pytest.fixture
def silver(folder):
    return SilverTables(folder)


@pytest.fixture
def gold(folder):
    return Gold(folder / "gold", folders_per_month=2)


def make_order(key, fecha="2024-03-01", **overrides):
    return record(ORDERS, key, fecha_pedido=fecha, **overrides)


def make_order_line(key, order_id, **overrides):
    return record(ORDER_LINES, key, order_id=order_id, **overrides)


def test_date_dimension_has_one_row_per_order_date(silver):
    silver.add(
        ORDERS,
        make_order(1, "2024-02-29"),
        make_order(2, "2024-02-29"),
        make_order(3, "2023-12-31"),
        make_order(4, "2024-01-06"),
    )
    assert collect_sorted_rows(silver.star().dates) == [
        (date(2023, 12, 31), 20231231, 2023, 12, 31, 4, "December", "Sunday", True),
        (date(2024, 1, 6), 20240106, 2024, 1, 6, 1, "January", "Saturday", True),
        (date(2024, 2, 29), 20240229, 2024, 2, 29, 1, "February", "Thursday", False),
    ]


def test_unmatched_rows_do_not_violate_fact_rules(silver, gold):
    silver.add(ORDERS, make_order(1), make_order(2, customer_id=None))
    silver.add(
        ORDER_LINES,
        make_order_line(1, 1, descuento=1.0),
        make_order_line(2, 1, descuento=1.01),
        make_order_line(3, 99),
    )
    gold.publish(gold.stage_changes(silver, [FACT_SALES]))
    assert collect_sorted_rows(gold.star().facts, "order_item_id", "monto_total") == [
        (1, 0)
    ]
    assert collect_sorted_rows(
        gold.quarantine(FACT_SALES), "order_item_id", "broken_rules"
    ) == [(2, ["monto_total_no_negativo"])]
    failed_rules = collect_sorted_rows(
        gold.metrics.read().filter("failed > 0"), "rule_name", "checked", "failed"
    )
    assert failed_rules == [("monto_total_no_negativo", 2, 1)]


def test_rule_violation_keeps_all_tables_at_last_valid_version(silver, gold):
    def get_row_counts():
        return [gold.star().table(table).count() for table in GOLD_TABLES]

    silver.add(ORDERS, make_order(1))
    silver.add(ORDER_LINES, make_order_line(1, 1))
    gold.publish(gold.stage_changes(silver))

    silver.add(CUSTOMERS, record(CUSTOMERS, 1))
    silver.add(ORDERS, make_order(2, fecha=None))
    silver.add(ORDER_LINES, make_order_line(2, 1))
    with pytest.raises(RuleBreach, match="dim_fecha.*date_key_not_null"):
        gold.publish(gold.stage_changes(silver))
    assert get_row_counts() == [0, 0, 1, 1]

    gold.publish(gold.stage_changes(silver), OnBreach.QUARANTINE)
    assert get_row_counts() == [1, 0, 1, 2]


def test_late_arriving_rows_update_only_affected_month_partitions(silver, gold):
    def refresh():
        gold.publish(gold.stage_changes(silver, [FACT_SALES]))
        assert collect_sorted_rows(gold.star().facts) == collect_sorted_rows(
            silver.star().facts
        )
        return gold.store.current().tables[FACT_SALES.name].parts

    silver.add(ORDERS, make_order(1, "2024-01-31"), make_order(2, "2024-02-01"))
    silver.add(
        ORDER_LINES, make_order_line(1, 1), make_order_line(2, 2), make_order_line(3, 3)
    )
    partitions_v1 = refresh()

    silver.add(ORDERS, make_order(3, "2024-02-15"))
    silver.add(ORDER_LINES, make_order_line(4, 3))
    partitions_v2 = refresh()
    assert (
        partitions_v2["202401"] == partitions_v1["202401"]
        and len(partitions_v2["202402"]) == 2
    )

    silver.add(ORDER_LINES, make_order_line(5, 2))
    partitions_v3 = refresh()
    assert (
        partitions_v3["202401"] == partitions_v1["202401"]
        and len(partitions_v3["202402"]) == 1
    )

    assert refresh() == partitions_v3
    assert gold.store.current().number == 3
    assert collect_sorted_values(gold.star().facts, "order_item_id") == [1, 2, 3, 4, 5]


def test_refresh_appends_to_dimensions_and_reads_only_new_order_lines(
    silver, gold, monkeypatch
):
    def publish_daily_batch(key, fecha):
        silver.add(CUSTOMERS, record(CUSTOMERS, key))
        silver.add(ORDERS, make_order(key, fecha), make_order(key + 10, "2024-03-01"))
        silver.add(
            ORDER_LINES,
            make_order_line(key, key),
            make_order_line(key + 10, key + 1),
            make_order_line(key + 20, 99),
        )
        gold.publish(gold.stage_changes(silver))
        return {
            file
            for table in GOLD_TABLES
            for file in gold.star().table(table).inputFiles()
        }

    initial_files = publish_daily_batch(1, "2024-03-01")
    labels_read = []
    original_read = silver[ORDER_LINES].read
    with monkeypatch.context() as patch:
        patch.setattr(
            silver[ORDER_LINES],
            "read",
            lambda labels: labels_read.extend(labels) or original_read(labels),
        )
        assert initial_files < publish_daily_batch(2, "2024-03-02")
    assert labels_read == ["1"]
    assert all(
        collect_sorted_rows(gold.star().table(table))
        == collect_sorted_rows(silver.star().table(table))
        for table in GOLD_TABLES
    )
    assert collect_sorted_values(
        gold.store.current().tables["waiting_lines"].read(), "order_item_id"
    ) == [12, 21, 22]


def test_month_filter_prunes_partitions_after_compaction(silver, gold, capsys):
    silver.add(ORDERS, make_order(1, "2024-01-31"), make_order(2, "2024-02-01"))
    for key in range(4):
        silver.add(ORDER_LINES, make_order_line(key, 1), make_order_line(key + 10, 2))
        gold.publish(gold.stage_changes(silver, [FACT_SALES]))
    january_df = gold.star().facts_by_month().filter("order_month = 202401")
    january_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*202401", capsys.readouterr().out)
    assert collect_sorted_values(january_df, "order_item_id") == [0, 1, 2, 3]


def test_invalid_staged_changes_are_reused_until_silver_changes(silver, gold):
    silver.add(ORDERS, make_order(1, fecha=None))
    invalid_changes = gold.stage_changes(silver, [DIM_DATE])
    assert gold.stage_changes(silver, [DIM_DATE]) is invalid_changes
    silver.add(ORDERS, make_order(2))
    assert gold.stage_changes(silver, [DIM_DATE]).tables[DIM_DATE].candidate_rows == 2


def test_skipped_tables_are_staged_in_next_refresh(silver, gold):
    silver.add(ORDERS, make_order(1))
    gold.publish(gold.stage_changes(silver, [FACT_SALES]))
    assert set(gold.stage_changes(silver).tables) == set(GOLD_TABLES) - {FACT_SALES}


def test_dashboard_refresh_aggregates_only_changed_months(silver, gold, folder):
    def refresh():
        gold.publish(gold.stage_changes(silver))
        dashboard = Dashboard(folder / "dashboard")
        kpis = dashboard.refresh(gold.star()).tables["kpi_summary"].read().first()
        (summary_table,) = dashboard.summaries.current().tables.values()
        return kpis, summary_table.parts

    silver.add(ORDERS, make_order(1, "2024-01-31"), make_order(2, "2024-02-01"))
    silver.add(ORDER_LINES, make_order_line(1, 1), make_order_line(2, 2))
    _, partitions_before = refresh()
    silver.add(ORDER_LINES, make_order_line(3, 2))
    kpis, partitions_after = refresh()
    assert kpis == (2, 60, 20)
    assert [
        month
        for month in partitions_after
        if partitions_after[month] != partitions_before[month]
    ] == ["202402"]


def test_dashboard_includes_all_statuses_and_groups_customers_by_name_by_default(
    silver,
):
    silver.add(CUSTOMERS, record(CUSTOMERS, 1), record(CUSTOMERS, 2))
    silver.add(
        ORDERS, make_order(1), make_order(2, customer_id=2, estado_pedido="cancelado")
    )
    silver.add(
        ORDER_LINES,
        make_order_line(1, 1),
        make_order_line(2, 1),
        make_order_line(3, 2, cantidad=1),
    )
    star = silver.star()
    assert compute_kpis(aggregate_daily_totals(star.orders)).first() == (
        2,
        50,
        Decimal("16.67"),
    )
    assert compute_kpis(
        aggregate_daily_totals(star.with_statuses(["completado"]).orders)
    ).first() == (1, 40, 20)
    assert collect_sorted_values(get_top_customers(star), "monto_total") == [50]
    assert collect_sorted_values(
        get_top_customers(star, by_key=True), "monto_total"
    ) == [10, 40]
