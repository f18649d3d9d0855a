"""Tests for reports and audits on a synthetic dataset small enough to calculate expected results by hand.

The five fact rows have amounts of 20 in March 2023, and 36, 5, 50 and 9 in March 2024. Day 0 is 2024-03-01.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import day, load, record, write_export
from tillhouse.audits.drift import column_drift_monitor
from tillhouse.audits.integrity import duplicate_order_detection
from tillhouse.jobs import all_jobs
from tillhouse.maintenance.prices import price_change_impact
from tillhouse.model.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.parallel import parallel_map


def make_customer(key, full_name, email, **overrides):
    return record(
        CUSTOMERS,
        key,
        **dict(zip(("nombre", "apellido"), full_name.split())),
        email=email,
        **overrides
    )


def make_order(
    key, customer_id, fecha, channel="portal", status="completado", total=20.0
):
    return dict(
        zip(ORDERS.columns, (key, customer_id, str(fecha), channel, status, total))
    )


def make_order_line(
    key, order_id, product_id, quantity, price, discount=0.0, **overrides
):
    return dict(
        zip(
            ORDER_LINES.columns, (key, order_id, product_id, quantity, price, discount)
        ),
        **overrides
    )


ANA = make_customer(1, "Ana Ruiz", "ana@shop.example", fecha_registro="2023-01-10")
SAMPLE_TABLES = {
    CUSTOMERS: load(
        0,
        ANA,
        make_customer(
            2,
            "Luis Paz",
            "luis@shop.example",
            fecha_registro="2023-01-20",
            segmento="Premium",
        ),
        make_customer(3, "Eva Sol", "eva@shop.example", pais="Surland"),
        make_customer(4, "Noa Mar", "a@localhost"),
        make_customer(5, "Otra Cuenta", "ana@shop.example"),
    )
    + load(
        2,
        ANA | {"segmento": "Premium"},
        make_customer(4, "Noa Mar", "noa@shop.example"),
    ),
    PRODUCTS: load(
        0,
        record(PRODUCTS, 1, stock_actual=90),
        record(
            PRODUCTS,
            2,
            categoria="Audio",
            precio_unitario=5.0,
            proveedor="Volt",
            stock_actual=4,
        ),
        record(PRODUCTS, 3, categoria="HOGAR"),
        record(PRODUCTS, 4),
    )
    + load(2, record(PRODUCTS, 1, precio_unitario=12.0)),
    ORDERS: load(0, make_order(1, 1, "2023-03-06"))
    + load(
        4,
        make_order(2, 1, "2024-03-04", total=40.0),
        make_order(3, 2, "2024-03-02", "sucursal", "cancelado", 50.0),
        make_order(4, 4, "2024-03-02", "sucursal", "en_proceso", 9.0),
        make_order(5, 3, "03/03/2024", total=10.0),
        make_order(6, 3, "2024-03-02", total=-1.0),
    )
    + load(5, make_order(6, 3, "2024-03-02", total=5.0)),
    ORDER_LINES: load(0, make_order_line(1, 1, 1, 2, 10.0))
    + load(
        4,
        make_order_line(2, 2, 1, 3, 12.0),
        make_order_line(3, 2, 2, 2, 5.0, 0.5),
        make_order_line(4, 3, 2, 10, 5.0),
        make_order_line(5, 4, 1, 1, 9.0),
        make_order_line(6, 5, 1, 1, 10.0),
        make_order_line(7, 6, 2, 1, 5.0),
        make_order_line(8, 99, 9, 1, 7.0),
        make_order_line(9, 3, 2, 0, 5.0),
        make_order_line(
            10, 3, 2, 2, None, rescued_data='{"precio_unitario": "$ 4,50"}'
        ),
    )
    + load(5, make_order_line(2, 2, 1, 3, 12.0)),
}

EXPECTED_ORDERED_ROWS = {
    "sales_by_category": [("Hogar", 65), ("Audio", 55)],
    "sales_by_month": [(2023, 3, 20), (2024, 3, 100)],
    "sales_by_channel": [("portal", 61), ("sucursal", 59)],
    "top_customers": [("Ana", "Ruiz", "Retail", 61), ("Luis", "Paz", "Premium", 50)],
    "kpi_summary": [(4, 120, 24)],
}
# For large results, expected values cover only the rows matching these filters.
RESULT_FILTERS = {
    "bronze_column_profile": "column_name = 'categoria'",
    "customer_order_sequence": "customer_key = 1",
    "daily_sales_calendar": "fecha = '2024-03-04'",
    "gold_fact_inventory": "product_key < 3",
    "load_volume_monitor": "entity = 'clientes'",
    "sales_cube_markets": "rolled_up >= 6",
    "sales_rollup_products": "depth < 2",
    "source_file_lineage": "entity = 'pedidos'",
    "stock_coverage": "product_key < 4",
}
EXPECTED_ROWS = {
    "bronze_column_profile": [("productos_raw", "categoria", 5, 0, 3, 3, 0, 5)],
    "cohort_retention": [
        (date(2023, 1, 1), 2, 2, 1, 20, 0.5),
        (date(2023, 1, 1), 14, 2, 2, 91, 1),
    ],
    "corrected_sales_restatement": [(2023, 3, 1, 20, 0, 0), (2024, 3, 4, 100, 1, 5)],
    "customer_identity_clusters": [(1, 1, 2), (2, 2, 1), (3, 3, 1), (5, 1, 2)],
    "customer_order_sequence": [
        (1, 1, date(2023, 3, 6), 20, 1, None, 20),
        (2, 1, day(3), 41, 2, 364, 61),
    ],
    "customer_rfm_scores": [
        (1, 0, 2, 61, 4, 4, 4),
        (2, 2, 1, 50, 1, 1, 2),
        (4, 2, 1, 9, 1, 1, 1),
    ],
    "daily_sales_calendar": [
        ("portal", day(3), 41, 41, 41),
        ("sucursal", day(3), 0, 59, 59),
    ],
    "discount_impact": [
        ("Audio", 0, 1, 10, 50, 0, 50),
        ("Audio", 0.5, 1, 2, 10, 5, 5),
        ("Hogar", 0, 3, 6, 65, 0, 65),
    ],
    "dropped_customer_sales": [(4, "a@localhost", True, "noa@shop.example", 1, 9)],
    "duplicate_key_audit": [
        ("clientes", 1, 2, 2, day(0), day(2), False),
        ("clientes", 4, 2, 2, day(0), day(2), True),
        ("detalle_pedidos", 2, 2, 1, day(4), day(5), False),
        ("pedidos", 6, 2, 2, day(4), day(5), True),
        ("productos", 1, 2, 2, day(0), day(2), False),
    ],
    "gold_fact_inventory": [
        (1, day(0), 5, 12, day(2), 60),
        (2, day(0), 4, 5, day(0), 20),
    ],
    "late_arrival_profile": [
        (1, 2, 41, 0, 0.4),
        (3, 2, 59, 0, 0.8),
        (361, 1, 20, 0, 1),
    ],
    "load_volume_monitor": [
        ("clientes", day(0), 5, 1, None, None),
        ("clientes", day(1), 0, 0, None, "missing"),
        ("clientes", day(2), 2, 1, None, None),
    ],
    "monthly_growth_by_category": [
        ("Audio", 2024, 3, 55, None, None, None, None),
        ("Hogar", 2023, 3, 20, None, None, None, None),
        ("Hogar", 2024, 3, 45, None, 20, None, 2.25),
    ],
    "order_date_recovery": [(5, "03/03/2024", day(2), 1, 10)],
    "order_line_funnel": [
        (day(0), "dropped_in_gold", 1, 0),
        (day(0), "dropped_in_silver", 1, 0),
        (day(0), "fact", 5, 120),
        (day(0), "failed_in_gold", 1, 10),
        (day(0), "order_missing", 1, 7),
        (day(0), "order_removed", 1, 5),
        (day(0), "repeated", 1, 36),
    ],
    "order_ticket_stats": [
        ("portal", 2, 30.5, 20, 41, 41, 1.5),
        ("sucursal", 2, 29.5, 9, 50, 50, 1),
    ],
    "order_total_reconciliation": [
        (1, 20, 1, 20, 0, "match"),
        (2, 40, 2, 41, -1, "mismatch"),
        (3, 50, 1, 50, 0, "match"),
        (4, 9, 1, 9, 0, "match"),
        (5, 10, 0, 0, 10, "no_lines"),
    ],
    "price_change_impact": [(1, day(2), 10, 12, 2, 2, 1, 3, 5.5)],
    "price_volume_bridge": [
        ("Audio", 2024, 0, 55, 0, 0, 55, 0),
        ("Hogar", 2024, 20, 45, 20, 5, 0, 0),
    ],
    "product_abc_classes": [
        (1, 65, 1, 65, "A"),
        (2, 55, 2, 120, "A"),
        (3, 0, 3, 120, "C"),
        (4, 0, 4, 120, "C"),
    ],
    "referential_integrity_audit": [
        ("line_order", 6, 1, "removed"),
        ("line_order", 99, 1, "never_arrived"),
        ("line_product", 9, 1, "never_arrived"),
        ("order_customer", 4, 1, "removed"),
    ],
    "repeat_purchase_curve": [("portal", 364, 1, 1, 1)],
    "rescued_price_recovery": [(10, "$ 4,50", 4.5, 9)],
    "sales_at_list_price": [(1, 3, 1, 1, 0, 1), (2, 2, 0, 0, 0, 0)],
    "sales_by_segment_at_order": [
        (2023, "Retail", "Retail", 1, 20),
        (2024, "Premium", "Premium", 1, 50),
        (2024, "Retail", "Premium", 1, 41),
    ],
    "sales_by_status": [
        (2023, 3, "portal", 20, 0, 0, 0, 0),
        (2024, 3, "portal", 41, 0, 0, 0, 0),
        (2024, 3, "sucursal", 0, 9, 50, 0, 0.5),
    ],
    "sales_cube_markets": [
        (6, None, None, "portal", 2, 1, 61),
        (6, None, None, "sucursal", 1, 1, 50),
        (7, None, None, None, 3, 2, 111),
    ],
    "sales_rollup_products": [
        (0, None, None, None, 4, 18, 120),
        (1, "Audio", None, None, 2, 12, 55),
        (1, "Hogar", None, None, 3, 6, 65),
    ],
    "source_file_lineage": [
        ("pedidos", "load-0", 1, 0, 0, 0, 1, 1, 20),
        ("pedidos", "load-4", 5, 0, 0, 1, 4, 4, 100),
        ("pedidos", "load-5", 1, 1, 0, 0, 0, 0, 0),
    ],
    "spelling_variant_audit": [("categoria", "HOGAR", 1, "Hogar", 2)],
    "stock_coverage": [
        (1, 90, 4, day(3), 2025, 900),
        (2, 4, 12, day(3), 30, 20),
        (3, 5, 0, None, None, 50),
    ],
    "supplier_scorecard": [("Acme", 3, 1, 3, 2, 65, 0), ("Volt", 1, 1, 2, 2, 55, 50)],
    "top_customers_by_country": [
        ("Norland", 1, 1, "Ana", "Ruiz", 2, 61),
        ("Norland", 2, 2, "Luis", "Paz", 1, 50),
    ],
    "top_products_by_category": [
        (2023, 1, "Hogar", 1, 1, "Lampara Luma", 2, 20, 1),
        (2024, 1, "Audio", 1, 2, "Lampara Luma", 12, 55, 1),
        (2024, 1, "Hogar", 1, 1, "Lampara Luma", 4, 45, 1),
    ],
}


def round_numeric_values(rows):
    return [
        tuple(round(float(v), 9) if isinstance(v, (float, Decimal)) else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    export_path = str(write_export(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES))

    def run_job(name):
        result_df = all_jobs()[name](spark, export_path)
        return round_numeric_values(
            result_df.collect()
            if name in EXPECTED_ORDERED_ROWS
            else collect_sorted_rows(result_df.filter(RESULT_FILTERS.get(name, "true")))
        )

    return parallel_map(spark, run_job, EXPECTED_ORDERED_ROWS | EXPECTED_ROWS)


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS | EXPECTED_ROWS)
def test_job_returns_expected_rows(results, name):
    assert results[name] == (EXPECTED_ORDERED_ROWS | EXPECTED_ROWS)[name]


@pytest.mark.parametrize(
    "name", ["sales_by_category", "sales_by_month", "sales_by_channel", "top_customers"]
)
def test_dashboard_rows_are_sorted(spark, small_export, name):
    rows = all_jobs()[name](spark, str(small_export)).collect()
    sort_keys = [
        (row.anio, row.mes) if name == "sales_by_month" else -row.monto_total
        for row in rows
    ]
    assert len(sort_keys) >= 5 and sort_keys == sorted(sort_keys)


def test_detects_duplicate_order_and_ignores_partial_matches(spark, tmp_path):
    base_items = [(1, 2), (2, 1)]
    baskets = {
        1: base_items,
        2: base_items[::-1],
        3: [(1, 1), (2, 2)],
        4: base_items,
        5: base_items,
        6: base_items,
    }
    orders = [
        *(make_order(key, 1, day(0)) for key in (1, 2, 3)),
        make_order(4, 2, day(0)),
        make_order(5, 1, day(1)),
    ]
    orders.append(make_order(6, 1, day(0), "sucursal"))
    lines = [
        make_order_line(10 * key + n, key, *item, 10.0)
        for key, items in baskets.items()
        for n, item in enumerate(items)
    ]
    export_path = write_export(
        tmp_path, {ORDERS: load(2, *orders), ORDER_LINES: load(2, *lines)}
    )
    assert collect_sorted_rows(duplicate_order_detection(spark, str(export_path))) == [
        (2, 1, 1, 20240301, "portal", 2, 30, 4)
    ]


def test_constant_sales_have_zero_elasticity_regardless_of_window_length(
    spark, tmp_path
):
    prices = {-9: 10.0, 5: 11.0, 50: 12.0, 57: 9.0, 60: 8.0}
    bronze_tables = {
        PRODUCTS: [
            load(load_day, record(PRODUCTS, 1, precio_unitario=price))[0]
            for load_day, price in prices.items()
        ],
        ORDERS: load(60, *(make_order(i, 1, day(i)) for i in (*range(60), 5000))),
        ORDER_LINES: load(
            60, *(make_order_line(i, i, 1, 2, 10.0) for i in (*range(60), 5000))
        ),
    }
    result_df = price_change_impact(spark, str(write_export(tmp_path, bronze_tables)))
    assert collect_sorted_rows(
        result_df,
        "changed_on",
        "days_before",
        "days_after",
        "units_before",
        "units_after",
        "elasticity",
    ) == [
        (day(5), 5, 28, 10, 56, 0),
        (day(50), 28, 7, 56, 14, 0),
        (day(57), 7, 3, 14, 6, 0),
        (day(60), 3, 0, 6, 0, None),
    ]


def test_drift_measures_change_in_value_distribution(spark, tmp_path):
    channels_by_day = {
        0: ["portal", "portal", "sucursal", "sucursal"],
        31: ["portal", "portal", "portal", "teléfono"],
    }
    orders = [
        row
        for load_day, channels in channels_by_day.items()
        for row in load(
            load_day, *(make_order(1, 1, day(0), channel) for channel in channels)
        )
    ]
    export_path = write_export(tmp_path, {ORDERS: orders})
    result_df = column_drift_monitor(spark, str(export_path)).filter(
        "column_name = 'canal_venta'"
    )
    assert collect_sorted_rows(result_df, "load_month", "drift", "unseen_share") == [
        (day(0), None, None),
        (day(31), 0.5, 0.25),
    ]
