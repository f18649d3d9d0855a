"""Tests that erasure removes PII from every output file and preserves all other data. All people are fictional."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import create_bronze_df, day, load, record
from tillhouse.maintenance.erasure import CustomerLayers, find_inactive_customers
from tillhouse.model.entities import CUSTOMERS, ORDERS
from tillhouse.operators.stacking import create_local_dataframe

PII_VALUES = {
    "nombre": "zyx",
    "apellido": "zyx",
    "ciudad": "zyx",
    "rescued_data": '{"tel": "zyx"}',
}


def ids_of(spark, *customer_ids):
    return create_local_dataframe(
        spark, [(customer_id,) for customer_id in customer_ids], "customer_id bigint"
    )


def find_files_containing(folder, text):
    def read_content(path):
        return (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )

    return [
        path
        for path in Path(folder.path).rglob("*")
        if path.is_file() and text in str(read_content(path))
    ]


def test_customer_with_any_recent_row_is_active(spark):
    initial_customers = load(0, *(record(CUSTOMERS, key) for key in (1, 1, 2, 3, None)))
    customers_df = create_bronze_df(
        spark,
        CUSTOMERS,
        initial_customers + load(5, record(CUSTOMERS, 2, email="invalid")),
    )
    recent_orders = load(
        5, record(ORDERS, None, customer_id=3), record(ORDERS, 2, customer_id=None)
    )
    orders_df = create_bronze_df(
        spark, ORDERS, load(4, record(ORDERS, 1, customer_id=1)) + recent_orders
    )
    assert collect_sorted_values(
        find_inactive_customers(customers_df, orders_df, day(5)), "customer_id"
    ) == [1]


def test_erasure_removes_pii_from_all_files_and_allows_incremental_updates(
    spark, folder
):
    layers = CustomerLayers(folder / "old")
    valid_record = record(CUSTOMERS, 1, email="zyx@shop.example", **PII_VALUES)
    quarantined_record = record(CUSTOMERS, 2, email="zyx", **PII_VALUES)
    first_batch = load(
        0,
        valid_record,
        quarantined_record,
        record(CUSTOMERS, 3),
        record(CUSTOMERS, None),
    )
    layers.bronze.append(create_bronze_df(spark, CUSTOMERS, first_batch), 0)
    layers.update()
    layers.bronze.append(
        create_bronze_df(
            spark, CUSTOMERS, load(1, valid_record, {**valid_record, "customer_id": 4})
        ),
        1,
    )

    erased_layers = layers.erase_into(folder / "new", ids_of(spark, 1, 2, 4))
    assert find_files_containing(folder / "old", "zyx") and not find_files_containing(
        folder / "new", "zyx"
    )
    preserved_columns = ("layer", "customer_id", "pais", "segmento")
    assert collect_sorted_rows(
        erased_layers.read(), *preserved_columns
    ) == collect_sorted_rows(layers.read(), *preserved_columns)
    assert collect_sorted_values(
        erased_layers.silver.quarantine.read(), "customer_id"
    ) == [None, 2]
    assert collect_sorted_rows(
        erased_layers.silver.metrics.read()
    ) == collect_sorted_rows(layers.silver.metrics.read())

    rows_before_rerun = collect_sorted_rows(erased_layers.read())
    rerun_layers = erased_layers.erase_into(folder / "newer", ids_of(spark, 1, 2, 4))
    assert (
        collect_sorted_rows(rerun_layers.read())
        == collect_sorted_rows(erased_layers.read())
        == rows_before_rerun
    )
    with pytest.raises(ValueError, match="erase into a new folder"):
        layers.erase_into(folder / "new", ids_of(spark, 3))

    erased_layers.bronze.append(
        create_bronze_df(
            spark, CUSTOMERS, load(2, record(CUSTOMERS, 1), record(CUSTOMERS, 5))
        ),
        2,
    )
    erased_layers.update()
    customer_names = collect_sorted_rows(
        erased_layers.gold.star().customers, "customer_key", "nombre"
    )
    assert customer_names == [(1, None), (3, "Ana"), (4, None), (5, "Ana")]
