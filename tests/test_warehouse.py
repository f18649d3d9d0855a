"""End-to-end warehouse lifecycle tests that invoke the CLI as a scheduler would. All landing files are synthetic."""

from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import serialize_records, record
from tillhouse import cli, jobs
from tillhouse.analytics.dashboard import Dashboard
from tillhouse.model.entities import CUSTOMERS, ENTITIES, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.plans.catalog import database_names
from tillhouse.plans.warehouse import Settings, Warehouse
from tillhouse.sources.exports import BronzeExport
from tillhouse.sources.landing import split_into_deliveries


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on `tmp_path` in the shared session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda name, *arguments: cli.main(
        [name, str(tmp_path), *map(str, arguments)]
    )


def write_landing_file(warehouse, entity, name, *records):
    path = Path(warehouse.landing.folder(entity).path) / f"{name}.{entity.file_format}"
    path.write_text(serialize_records(entity, records), encoding="utf-8")


def test_invalid_landing_file_blocks_updates_until_quarantined_or_corrected(
    spark, tmp_path, command, capsys
):
    def get_fact_ids():
        return collect_sorted_values(
            Warehouse(spark, tmp_path).star().facts, "order_item_id"
        )

    assert (
        command("setup", "--landing", tmp_path / "inbox", "--gold", tmp_path / "marts")
        == 0
    )
    warehouse = Warehouse(spark, tmp_path)
    assert all((tmp_path / "inbox" / entity.name).is_dir() for entity in ENTITIES)
    for entity in (ORDERS, ORDER_LINES):
        write_landing_file(warehouse, entity, "monday", record(entity, 1))
    assert command("update") == 0
    assert warehouse.rule_counts().filter("table_name = 'fact_ventas'").count() == 6

    write_landing_file(
        warehouse,
        ORDER_LINES,
        "tuesday",
        record(ORDER_LINES, 2),
        record(ORDER_LINES, 3, product_id=None),
    )
    assert command("update") == cli.EXIT_RULE_VIOLATION
    assert "fk_order_product_not_null" in capsys.readouterr().err
    assert get_fact_ids() == [1]

    assert (
        command("update", "--on-breach", "quarantine")
        == command("quarantine", "detalle_pedidos")
        == 0
    )
    assert "tuesday.json" in capsys.readouterr().out
    assert get_fact_ids() == [1, 2]

    write_landing_file(
        warehouse,
        ORDER_LINES,
        "tuesday",
        record(ORDER_LINES, 2),
        record(ORDER_LINES, 3),
    )
    assert command("update") == 0
    assert warehouse.gold.store.current().number == 2

    assert command("update", "--full-refresh") == 0
    assert get_fact_ids() == [1, 2, 3]
    assert all("/marts/" in file for file in warehouse.star().facts.inputFiles())


def test_updates_propagate_to_catalog_dashboard_and_live_views(
    spark, tmp_path, command, capsys
):
    warehouse = Warehouse.set_up(spark, tmp_path)
    for entity in ENTITIES:
        write_landing_file(warehouse, entity, "monday", record(entity, 1))
    publish_args = "--dashboard", "--register", "--database-prefix", "shop_"
    assert (
        command("update", *publish_args) == command("follow", "current-customers") == 0
    )

    write_landing_file(
        warehouse, CUSTOMERS, "tuesday", record(CUSTOMERS, 1, ciudad="Villa Nueva")
    )
    write_landing_file(
        warehouse, ORDER_LINES, "tuesday", record(ORDER_LINES, 2, bodega="norte")
    )
    assert (
        command("update", "--dashboard") == command("follow", "current-customers") == 0
    )
    assert "Villa Nueva" in capsys.readouterr().out
    assert spark.table("shop_gold.fact_ventas").count() == 2

    assert collect_sorted_values(
        spark.table("shop_silver.detalle_pedidos"), "bodega"
    ) == [None, "norte"]
    datasets = Dashboard(warehouse.root / "dashboard").datasets.current().tables
    assert collect_sorted_rows(datasets["sales_by_category"].read()) == [("Hogar", 40)]

    query = "SELECT sum(monto_total) FROM shop_gold.fact_ventas JOIN shop_gold.dim_fecha USING (date_key)"
    assert command("sql", query, "--database-prefix", "shop_") == command("status") == 0
    assert capsys.readouterr().out.count("40.0000") == 2

    assert (
        command(
            "run",
            "kpi_summary",
            "--option",
            "statuses=cancelado",
            "--output",
            tmp_path / "kpi",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "kpi"))) == [
        (0, None, None)
    ]


def test_register_does_not_overwrite_unowned_tables(spark, folder):
    spark.sql("CREATE DATABASE taken_silver")
    spark.sql(f"CREATE VIEW taken_silver.{PRODUCTS.name} AS SELECT 'mine' AS owner")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse.set_up(spark, folder).register(database_names("taken_"))
    assert collect_sorted_rows(spark.table(f"taken_silver.{PRODUCTS.name}")) == [
        ("mine",)
    ]


def test_warehouse_preserves_initial_settings(spark, tmp_path, command):
    assert command("setup", "--added-as-text", "--reader-option", "clientes.sep=;") == 0
    assert command("setup") == cli.EXIT_BAD_REQUEST
    assert Warehouse.set_up(spark, tmp_path).settings == Settings(
        {}, False, {"clientes": {"sep": ";"}}
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["status"], "No warehouse"),
        (["setup", "--reader-option", "clients.sep=;"], "not clients"),
        (["setup", "--reader-option", "clientes.header=false"], "cannot be honoured"),
        (
            ["run", "top_customers", "--option", "by_key=maybe"],
            "its options are: statuses, by_key",
        ),
    ],
)
def test_invalid_requests_exit_with_error_message(command, capsys, arguments, message):
    assert command(*arguments) == cli.EXIT_BAD_REQUEST
    assert message in capsys.readouterr().err


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(jobs.all_jobs())
