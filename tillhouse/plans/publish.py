"""Standalone gold jobs that run outside a warehouse update."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.dates import ingested_before, order_month, order_year
from tillhouse.model.entities import ENTITIES, Entity
from tillhouse.model.rules import RuleBreach, run_with_quarantine_fallback
from tillhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    GOLD_TABLES,
    GoldTable,
)
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.parallel import parallel_map
from tillhouse.plans.gold import Gold, PublishedStar
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize_each, output_folder, scratch_folder
from tillhouse.storage.versions import StoredTable

log = logging.getLogger(__name__)

_GATE_SCHEMA = """
    cutoff date, table_name string, candidate_rows bigint, offending_rows bigint, published boolean, visible_rows bigint
"""


def publish_star(
    source: Tables, location: Location, tables: Sequence[GoldTable] = GOLD_TABLES
) -> PublishedStar:
    """Build, validate and publish gold tables, quarantining invalid rows if a fail rule blocks publishing."""
    gold = Gold(location)
    run_with_quarantine_fallback(
        partial(gold.publish, gold.stage(source.silver, tables))
    )
    return gold.star()


def gold_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension and return it."""
    return publish_star(
        open_tables(spark, data_dir), output_folder(spark, target), [DIM_CUSTOMER]
    ).customers


def gold_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the product dimension and return it."""
    return publish_star(
        open_tables(spark, data_dir), output_folder(spark, target), [DIM_PRODUCT]
    ).products


def gold_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the date dimension, which contains only dates with orders, and return it."""
    return publish_star(
        open_tables(spark, data_dir), output_folder(spark, target), [DIM_DATE]
    ).dates


def gold_fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the sales fact table and return it. The grain is one row per valid line with a matching order."""
    return publish_star(
        open_tables(spark, data_dir), output_folder(spark, target), [FACT_SALES]
    ).facts


class SilverHistory:
    """Silver rows with their ingest timestamps, materialized once for point-in-time queries.

    A key's first arrival never changes, so any past snapshot can be derived by filtering current silver.
    """

    def __init__(self, source: Tables, entities: Sequence[Entity] = ENTITIES):
        def read_with_ingest_time(entity: Entity) -> DataFrame:
            return source.silver(entity).select(*entity.columns, "ingest_timestamp")

        self._rows = materialize_each(source.spark, read_with_ingest_time, entities)

    def before(self, cutoff: date, entity: Entity) -> DataFrame:
        return (
            self._rows[entity].filter(ingested_before(cutoff)).select(*entity.columns)
        )

    def since(self, cutoff: date, entity: Entity) -> DataFrame:
        return (
            self._rows[entity].filter(~ingested_before(cutoff)).select(*entity.columns)
        )


def gold_fail_gate(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)),
) -> DataFrame:
    """Refresh gold as of each cutoff without quarantine, and report validation results and visible row counts.

    A single fail rule violation in any table rejects the whole refresh, leaving the last published version in place.
    """
    history = SilverHistory(open_tables(spark, data_dir))
    gold = Gold(scratch_folder(spark, "gold"))
    report_rows = []
    visible_counts = dict.fromkeys(GOLD_TABLES, 0)
    for cutoff in cutoffs:
        refresh = gold.stage(partial(history.before, cutoff))
        try:
            gold.publish(refresh)
        except RuleBreach as error:
            log.warning("Refresh as of %s refused: %s", cutoff, error)
        is_published = gold.store.current().number > refresh.base.number
        if is_published:
            visible_counts = parallel_map(
                spark, lambda table: gold.star().table(table).count(), GOLD_TABLES
            )
        for table, checked in refresh.tables.items():
            validation_counts = checked.candidate_rows, checked.offending_rows
            report_rows.append(
                (
                    cutoff,
                    table.name,
                    *validation_counts,
                    is_published,
                    visible_counts[table],
                )
            )
    return create_local_dataframe(spark, report_rows, _GATE_SCHEMA)


def compare_months(before: StoredTable, after: StoredTable) -> DataFrame:
    """Compare monthly row counts and amounts between two fact table versions, and flag rewritten partitions."""

    def aggregate_by_month(version: StoredTable, suffix: str) -> DataFrame:
        by_month = version.read().groupBy(
            order_year().alias("anio"), order_month().alias("mes")
        )
        return by_month.agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("monto_total").alias(f"monto_{suffix}"),
        )

    rewritten_months = [
        int(month)
        for month, folders in after.parts.items()
        if before.parts.get(month) != folders
    ]
    return (
        aggregate_by_month(after, "after")
        .join(aggregate_by_month(before, "before"), ["anio", "mes"], "left")
        .select(
            "anio",
            "mes",
            zero_if_null("rows_before").alias("rows_before"),
            zero_if_null("monto_before").alias("monto_before"),
            "rows_after",
            "monto_after",
            (F.col("anio") * 100 + F.col("mes"))
            .isin(rewritten_months)
            .alias("rewritten"),
        )
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Publish the fact table as of `cutoff`, then load later rows by rewriting only the affected monthly partitions."""
    history = SilverHistory(open_tables(spark, data_dir), FACT_SALES.sources)
    folder = scratch_folder(spark, "gold")
    silver = {
        entity: AppendTable(folder / entity.name) for entity in FACT_SALES.sources
    }
    gold = Gold(folder / "gold", folders_per_month=1)

    versions = []
    for label, read_period in (("before", history.before), ("since", history.since)):
        parallel_map(
            spark,
            lambda entity: silver[entity].append(read_period(cutoff, entity), label),
            silver,
        )
        run_with_quarantine_fallback(
            partial(gold.publish, gold.stage_changes(silver, [FACT_SALES]))
        )
        versions.append(gold.store.current().tables[FACT_SALES.name])
    return compare_months(*versions)
