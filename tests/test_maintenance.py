"""Tests that merges, exports and compaction are idempotent and preserve unaffected data."""

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import create_bronze_df, day, load, record, write_export
from tillhouse.maintenance.customers import CurrentCustomers
from tillhouse.maintenance.inventory import InventoryFact
from tillhouse.maintenance.members import ProductDimension
from tillhouse.maintenance.prices import PriceHistory
from tillhouse.maintenance.statuses import LiveSales, latest_statuses
from tillhouse.model.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.model.star import product_dimension
from tillhouse.operators.refining import clean_rows
from tillhouse.sources.exports import BronzeExport


def test_reprocessed_load_adds_no_customer_version(spark, folder):
    customers = CurrentCustomers(folder)
    versions = (
        record(CUSTOMERS, 1),
        record(CUSTOMERS, 1, ciudad=None),
        record(CUSTOMERS, 1, email="invalid"),
    )
    for batch_id in range(2):
        customers.process(
            create_bronze_df(spark, CUSTOMERS, load(0, *versions)), batch_id
        )
    assert collect_sorted_rows(
        customers.read(), "ciudad", "versions", "updated_on"
    ) == [(None, 2, day(0))]


def test_price_change_reverted_on_same_day_adds_no_version(spark, folder):
    history = PriceHistory(folder)
    for batch_id, (load_day, price) in enumerate(
        [(0, 10.0), (5, 12.0), (5, 10.0), (9, 8.0)]
    ):
        records = load(load_day, record(PRODUCTS, 1, precio_unitario=price))
        history.process(create_bronze_df(spark, PRODUCTS, records), batch_id)
    assert collect_sorted_rows(history.read()) == [
        (1, 1, 10, day(0), day(9), False),
        (1, 2, 8, day(9), None, True),
    ]


def test_inferred_member_is_replaced_by_product_and_never_overwrites_one(spark, folder):
    dimension = ProductDimension(folder)
    for batch_id in range(2):
        products_df = clean_rows(
            create_bronze_df(
                spark, PRODUCTS, load(batch_id, record(PRODUCTS, batch_id))
            ),
            PRODUCTS,
        )
        dimension.update(
            product_dimension(products_df), spark.range(3).toDF("product_key"), batch_id
        )
    actual = collect_sorted_rows(
        dimension.read(), "product_key", "categoria", "is_inferred", "inferred_in"
    )
    assert actual == [
        (0, "Hogar", False, None),
        (1, "Hogar", False, 0),
        (2, None, True, 0),
    ]


def test_status_merge_is_idempotent_and_rewrites_only_changed_months(
    spark, folder, tmp_path
):
    open_orders = [
        record(ORDERS, key, fecha_pedido=f"2024-0{key}-15", estado_pedido="en_proceso")
        for key in (1, 2, 3)
    ]
    lines = [record(ORDER_LINES, key, order_id=key) for key in (1, 2, 3)]
    export_path = write_export(
        tmp_path / "export",
        {ORDERS: load(0, *open_orders), ORDER_LINES: load(0, *lines)},
    )
    sales = LiveSales(folder)
    sales.copy(BronzeExport(spark, export_path).star().facts)
    initial_files = set(sales.read().inputFiles())

    statuses = {
        1: ["cancelado", "completado", "perdido"],
        2: ["cancelado"],
        3: ["en_proceso"],
        4: ["cancelado"],
    }
    updates = [
        record(ORDERS, key, estado_pedido=status)
        for key in statuses
        for status in statuses[key]
    ]
    updates_df = create_bronze_df(spark, ORDERS, load(1, *updates))
    for _ in range(2):
        sales.merge(latest_statuses(updates_df))
    actual = collect_sorted_rows(sales.read(), "order_id", "estado_pedido", "updated")
    assert actual == [(1, "completado", True), (3, "en_proceso", False)]
    assert len(initial_files & set(sales.read().inputFiles())) == 1
    assert sales.store.current().number == 2


def test_inventory_fact_forward_fills_gaps_and_preserves_closed_months(spark, folder):
    stock_by_day = {0: 5, 40: -1, 45: 7, 100: None}
    records = [
        load(load_day, record(PRODUCTS, 1, stock_actual=stock))[0]
        for load_day, stock in stock_by_day.items()
    ]
    inventory = InventoryFact(folder)
    inventory.refresh(create_bronze_df(spark, PRODUCTS, records[:2]))
    assert collect_sorted_values(inventory.read(), "stock_value") == [None, 50]
    initial_files = set(inventory.read().inputFiles())

    for _ in range(2):
        inventory.refresh(create_bronze_df(spark, PRODUCTS, records))
    actual = collect_sorted_rows(
        inventory.read(), "snapshot_month", "reported_on", "stock_value"
    )
    assert actual == [
        (day(0), day(0), 50),
        (day(31), day(45), 70),
        (day(61), day(45), 70),
        (day(92), day(100), None),
    ]
    assert (
        len(initial_files & set(inventory.read().inputFiles())) == 1
        and inventory.store.current().number == 2
    )
