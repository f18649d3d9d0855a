"""Set up, update and query a retail sales warehouse on Spark."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import jobs
from tillhouse.analytics.dashboard import Dashboard
from tillhouse.maintenance.customers import CurrentCustomers
from tillhouse.maintenance.prices import PriceHistory
from tillhouse.model.entities import ENTITIES
from tillhouse.model.rules import OnBreach, RuleBreach
from tillhouse.model.star import GOLD_TABLES
from tillhouse.plans.catalog import database_names, register_tables
from tillhouse.plans.medallion import table_sizes
from tillhouse.plans.warehouse import LAYERS, Settings, Warehouse, open_tables
from tillhouse.session import build_session
from tillhouse.streaming.lines import HeavyProducts, HorizonDedup
from tillhouse.streaming.orders import DailyClose, PurchaseSessions, StuckOrders
from tillhouse.streaming.sales import CategoryTotals, FactJoin

EXIT_BAD_REQUEST = 2
EXIT_RULE_VIOLATION = 3

CHECKED_TABLES = {table.name: table for table in (*ENTITIES, *GOLD_TABLES)}
LIVE_VIEWS = {
    "category-totals": CategoryTotals,
    "current-customers": CurrentCustomers,
    "daily-close": DailyClose,
    "fact-join": FactJoin,
    "heavy-products": HeavyProducts,
    "horizon-dedup": HorizonDedup,
    "price-history": PriceHistory,
    "purchase-sessions": PurchaseSessions,
    "stuck-orders": StuckOrders,
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the landing folders and the empty layers of a warehouse."""
    reader_options: dict[str, dict[str, str]] = {}
    for name, value in args.reader_option:
        entity, _, option = name.partition(".")
        reader_options.setdefault(entity, {})[option] = value
    locations = {
        layer: getattr(args, layer) for layer in LAYERS if getattr(args, layer)
    }
    warehouse = Warehouse.set_up(
        spark, args.root, Settings(locations, not args.added_as_text, reader_options)
    )
    if args.history:
        warehouse.import_history(open_tables(spark, args.history))
    print(f"Deliver files to {warehouse.landing.location}/<entity>/")


def update(spark: SparkSession, args: Namespace) -> None:
    """Take newly landed files through bronze and silver, and publish gold."""
    warehouse = Warehouse.set_up(spark, args.root)
    if args.full_refresh:
        warehouse.reset()
    if args.history:
        warehouse.import_history(open_tables(spark, args.history))
    warehouse.update(OnBreach(args.on_breach))
    if args.dashboard:
        Dashboard(warehouse.root / "dashboard").refresh(warehouse.star())
    if args.register:
        warehouse.register(database_names(args.database_prefix))
    print(f"Gold is at version {warehouse.gold.store.current().number}")


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the size of each table and the rules that rows have broken."""
    warehouse = Warehouse(spark, args.root)
    table_sizes(warehouse).show(truncate=False)
    warehouse.rule_counts().filter("failed > 0").orderBy(
        "failed", ascending=False
    ).show(args.rows, truncate=False)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Show the rows that the rules have removed from a table, with the rules that they break."""
    _write_or_show(
        Warehouse(spark, args.root).quarantine(CHECKED_TABLES[args.table]), args
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Bring a live view up to date with bronze. It keeps its state in the warehouse's views folder."""
    warehouse = Warehouse(spark, args.root)
    view = LIVE_VIEWS[args.view].open(warehouse.root / "views" / args.view, warehouse)
    _write_or_show(view.follow(warehouse), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the databases bronze, silver and gold."""
    warehouse = Warehouse(spark, args.root)
    register_tables(
        warehouse.root / "catalog",
        warehouse.snapshot(),
        database_names(args.database_prefix),
    )
    _write_or_show(spark.sql(args.query), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a warehouse or on exported tables."""
    job = jobs.all_jobs()[args.job]
    _write_or_show(
        job(spark, args.root, **jobs.parse_options(job, dict(args.option))), args
    )


def list_jobs() -> None:
    """List the jobs that `run` knows."""
    for name, job in jobs.all_jobs().items():
        options = "".join(f" [{option}=]" for option in jobs.get_option_parsers(job))
        print(f"{name}{options}\n    {jobs.get_job_description(job)}")


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--log-level", default="ERROR", help="of Spark's own log")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help=list_jobs.__doc__)

    def command(
        action: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            parents=parents,
        )
        added.add_argument(
            "root",
            help="the warehouse's folder, on any file system that Spark can reach",
        )
        added.set_defaults(action=action)
        return added

    shown, delivered, named, imported = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    delivered.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    named.add_argument(
        "--database-prefix",
        default="",
        metavar="PREFIX",
        help="such as dev_ for dev_gold",
    )
    imported.add_argument(
        "--history",
        metavar="EXPORT",
        help="start an empty bronze from these exported tables",
    )
    assignments = {"type": _assignment, "action": "append", "default": []}

    options = command(setup, imported)
    for layer in LAYERS:
        options.add_argument(
            f"--{layer}", metavar="FOLDER", help=f"instead of ROOT/{layer}"
        )
    options.add_argument(
        "--added-as-text",
        action="store_true",
        help="keep added columns as text, without types",
    )
    options.add_argument(
        "--reader-option",
        metavar="ENTITY.NAME=VALUE",
        help="such as clientes.sep=;",
        **assignments,
    )

    options = command(update, named, imported)
    options.add_argument(
        "--on-breach",
        choices=[choice.value for choice in OnBreach],
        default=OnBreach.STOP.value,
    )
    options.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild all layers from the landing zone",
    )
    options.add_argument(
        "--dashboard",
        action="store_true",
        help="also write the five dashboard datasets",
    )
    options.add_argument(
        "--register", action="store_true", help="keep the catalog current from now on"
    )

    command(status, shown)
    command(quarantine, shown, delivered).add_argument("table", choices=CHECKED_TABLES)
    command(follow, shown, delivered).add_argument("view", choices=LIVE_VIEWS)
    command(sql, shown, delivered, named).add_argument("query")

    options = command(run, shown, delivered)
    options.add_argument(
        "job",
        choices=jobs.all_jobs(),
        metavar="job",
        help="a name from `tillhouse jobs`",
    )
    options.add_argument(
        "--option", metavar="NAME=VALUE", help="such as day=2025-01-01", **assignments
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A scheduler can tell a broken fail rule from other errors by the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        list_jobs()
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.action(
            build_session(args.master, {"spark.log.level": args.log_level}), args
        )
    except RuleBreach as breach:
        print(
            f"Update stopped. {breach}. Run it with --on-breach quarantine to set them aside.",
            file=sys.stderr,
        )
        return EXIT_RULE_VIOLATION
    except (FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_REQUEST
    return 0
