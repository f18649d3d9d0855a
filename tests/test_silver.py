"""Tests for bronze-to-silver streaming: deduplication, the three rule severities, failures and restarts."""

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_definition,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.samples import create_bronze_df, day, load, record
from tillhouse.model.entities import ORDER_LINES, ORDERS
from tillhouse.model.rules import OnBreach, RuleBreach
from tillhouse.plans.refine import interrupt_update, silver_orders
from tillhouse.storage.appends import AppendTable
from tillhouse.streaming.silver import SilverTable


class BronzeSilverHarness:
    """A bronze and silver table pair. The silver table is reopened on each access to simulate a process restart."""

    def __init__(self, folder, entity):
        self._folder = folder
        self._entity = entity
        self.bronze = AppendTable(folder / "bronze")

    @property
    def silver(self):
        return SilverTable(self._entity, self._folder / "silver")

    def ingest(self, rows, **extra_columns):
        df = create_bronze_df(self._folder.spark, self._entity, rows).withColumns(
            extra_columns
        )
        self.bronze.append(df, len(self.bronze.labels()))

    def update(self, on_breach=OnBreach.STOP):
        self.silver.update(self.bronze.stream(), on_breach)

    def keys(self):
        return collect_sorted_values(self.silver.rows.read(), self._entity.key)

    def counts(self):
        rule_counts_df = (
            self.silver.metrics.read().groupBy("rule_name").sum("checked", "failed")
        )
        return {
            rule: (checked, failed)
            for rule, checked, failed in rule_counts_df.collect()
        }


@pytest.fixture
def orders(folder):
    return BronzeSilverHarness(folder, ORDERS)


@pytest.fixture
def lines(folder):
    return BronzeSilverHarness(folder, ORDER_LINES)


def test_ignores_later_duplicates_even_if_first_record_was_dropped(orders):
    first_load = load(
        0,
        record(ORDERS, 1),
        record(ORDERS, 1, canal_venta="same file"),
        record(ORDERS, 2, total_pedido=-1),
    )
    orders.ingest(
        [*load(1, record(ORDERS, 1, canal_venta="next day")), *reversed(first_load)]
    )
    orders.update()
    orders.ingest(
        load(
            400,
            record(ORDERS, 1, canal_venta="next year"),
            record(ORDERS, 2),
            record(ORDERS, 3),
        )
    )
    orders.update()
    orders.update()
    assert orders.silver.rows.read().columns == ORDERS.columns
    assert collect_sorted_rows(
        orders.silver.rows.read(), "order_id", "canal_venta"
    ) == [(1, "portal"), (3, "portal")]
    assert orders.counts()["total_pedido_no_negativo"] == (3, 1)


def test_warn_rule_counts_violation_and_keeps_row(orders):
    orders.ingest(
        load(
            0,
            record(ORDERS, 1, estado_pedido="devuelto"),
            record(ORDERS, 2, estado_pedido=" cancelado "),
        )
    )
    orders.update()
    assert orders.keys() == [1, 2]
    assert orders.counts()["estado_pedido_valido"] == (2, 1)


def test_fail_rule_blocks_updates_until_rows_are_quarantined(lines):
    lines.ingest(
        load(
            0, record(ORDER_LINES, 1), record(ORDER_LINES, 2, order_id=None, cantidad=0)
        )
    )
    for _ in range(2):
        with pytest.raises(RuleBreach, match="fk_order_product_not_null"):
            lines.update()
        assert lines.keys() == []

    lines.update(OnBreach.QUARANTINE)
    assert lines.keys() == [1]
    quarantined = collect_sorted_rows(
        lines.silver.quarantine.read(), "order_item_id", "source_file", "broken_rules"
    )
    assert quarantined == [
        (2, "load-0", ["fk_order_product_not_null", "cantidad_valida"])
    ]
    assert lines.counts()["fk_order_product_not_null"] == (2, 1)


def test_null_keys_are_deduplicated_and_distinct_from_zero(orders):
    orders.ingest(load(0, record(ORDERS, None), record(ORDERS, None)))
    orders.update(OnBreach.QUARANTINE)
    orders.ingest(load(1, record(ORDERS, None), record(ORDERS, 0)))
    orders.update(OnBreach.STOP)
    assert orders.keys() == [0]
    assert orders.counts()["pk_order_id_not_null"] == (2, 1)


def test_stop_at_load_publishes_earlier_loads_exactly_once(orders):
    earlier_order, blocked_order, later_order = (
        record(ORDERS, key) for key in (1, 2, 3)
    )
    orders.ingest(
        [
            *load(0, earlier_order),
            *load(1, blocked_order, record(ORDERS, None)),
            *load(2, later_order),
        ]
    )
    for _ in range(2):
        with pytest.raises(RuleBreach) as exc_info:
            orders.update(OnBreach.STOP_AT_LOAD)
        assert (
            exc_info.value.load_day,
            exc_info.value.offending_rows,
            orders.keys(),
        ) == (day(1), 1, [1])

    orders.update(OnBreach.QUARANTINE)
    assert orders.keys() == [1, 2, 3]


def test_crash_between_write_and_commit_creates_no_duplicates(orders):
    orders.ingest(load(0, record(ORDERS, 1), record(ORDERS, 2, total_pedido=None)))
    interrupt_update(orders.silver, orders.bronze.stream())
    assert orders.keys() == [1]
    assert (orders.silver.checkpoint / "commits").names("*") == []

    orders.ingest(load(1, record(ORDERS, 1), record(ORDERS, 3)))
    orders.update()
    assert orders.keys() == [1, 3]
    assert orders.counts()["total_pedido_no_negativo"] == (3, 1)
    assert collect_sorted_values(orders.silver.quarantine.read(), "order_id") == [2]


def test_schema_evolution_adds_column_and_preserves_deduplication_state(orders):
    orders.ingest(load(0, record(ORDERS, 1)))
    orders.update()
    orders.ingest(load(1, record(ORDERS, 1), record(ORDERS, 2)), cupon=F.lit(" 007 "))
    orders.update()
    assert collect_sorted_rows(orders.silver.rows.read(), "order_id", "cupon") == [
        (1, None),
        (2, " 007 "),
    ]


def test_rerunning_job_on_same_target_is_idempotent(spark, odd_export, tmp_path):
    first_df, second_df = (
        silver_orders(spark, str(odd_export), str(tmp_path)) for _ in range(2)
    )
    assert first_df.inputFiles() == second_df.inputFiles()
    assert_matches_definition(second_df, "silver_orders", odd_export)
