"""Standalone silver jobs that run outside a warehouse update."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import ingested_before
from tillhouse.model.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.model.rules import OnBreach, RuleBreach, run_with_quarantine_fallback
from tillhouse.operators.stacking import union_per_entity, create_local_dataframe
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.replay import replay
from tillhouse.sources.tables import Tables
from tillhouse.storage.scratch import output_folder, scratch_folder
from tillhouse.streaming.runner import process_available_batches
from tillhouse.streaming.silver import SilverTable


def _refine_entity(source: Tables, entity: Entity, target: str | None) -> DataFrame:
    table = SilverTable(entity, output_folder(source.spark, target) / entity.name)
    run_with_quarantine_fallback(partial(table.update, source.bronze_stream(entity)))
    return table.rows.read()


def silver_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream customers into silver, keeping the first record per ID if its email is valid."""
    return _refine_entity(open_tables(spark, data_dir), CUSTOMERS, target)


def silver_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream products into silver, keeping the first record per ID if its price is positive."""
    return _refine_entity(open_tables(spark, data_dir), PRODUCTS, target)


def silver_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream orders into silver, keeping the first record per ID if its total is not negative."""
    return _refine_entity(open_tables(spark, data_dir), ORDERS, target)


def silver_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream order lines into silver, keeping the first record per ID if it has an order, a product and a quantity."""
    return _refine_entity(open_tables(spark, data_dir), ORDER_LINES, target)


def publish_until_violation(
    table: SilverTable, bronze: DataFrame, max_attempts: int
) -> RuleBreach | None:
    """Publish loads until one violates a fail rule, simulating scheduler retries. Return the violation, if any."""
    last_error = None
    for _ in range(max_attempts):
        try:
            table.update(bronze, OnBreach.STOP_AT_LOAD)
            return None
        except RuleBreach as error:
            last_error = error
    return last_error


def silver_fail_gate(
    spark: SparkSession, data_dir: str, max_attempts: int = 2
) -> DataFrame:
    """Run the four silver streams without quarantine, and report where each stops and how many rows it published."""
    tables = open_tables(spark, data_dir)

    def run_stream(entity: Entity) -> tuple:
        table = SilverTable(entity, scratch_folder(spark, entity.name))
        error = publish_until_violation(
            table, tables.bronze_stream(entity), max_attempts
        )
        failure_details = (
            (error.load_day, ",".join(error.rules), error.offending_rows)
            if error
            else (None, None, 0)
        )
        return entity.name, *failure_details, table.rows.read().count()

    schema = "table_name string, stopped_on date, broken_rules string, offending_rows bigint, published_rows bigint"
    return create_local_dataframe(
        spark, parallel_map(spark, run_stream, ENTITIES).values(), schema
    )


class SimulatedCrash(Exception):
    """Raised to interrupt an update during a recovery test."""


def interrupt_update(table: SilverTable, bronze: DataFrame) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""

    def write_then_crash(batch_df: DataFrame, batch_id: int) -> None:
        table.process(batch_df, batch_id, OnBreach.QUARANTINE)
        raise SimulatedCrash(f"{table.entity.name} stopped in micro-batch {batch_id}")

    table.set_up(bronze)
    with suppress(SimulatedCrash):
        process_available_batches(bronze, table.checkpoint, write_then_crash)


def summarize_key_counts(table: SilverTable, cutoff: date) -> DataFrame:
    """Compute metrics that detect missing or duplicate silver rows, and count rows ingested before the cutoff."""
    key = table.entity.key
    early_keys = (
        table.arrivals.table.read()
        .filter(ingested_before(cutoff))
        .select(key, F.lit(True).alias("early"))
    )
    key_counts = table.rows.read().groupBy(key).agg(F.count("*").alias("copies"))
    return key_counts.join(early_keys, key, "left").agg(
        sum_or_zero("copies").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        sum_or_zero(F.col(key).cast("decimal(38,0)") * F.col("copies")).alias(
            "key_sum"
        ),
        sum_or_zero("copies", where=F.col("early")).alias("early_rows"),
    )


def silver_restart_after_stop(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Test recovery by crashing each silver stream on the loads before `cutoff`, then restarting with all loads."""
    tables = open_tables(spark, data_dir)

    def crash_and_restart(entity: Entity) -> DataFrame:
        table = SilverTable(entity, scratch_folder(spark, entity.name))
        loads = replay(tables.bronze(entity), [cutoff])
        interrupt_update(table, next(loads))
        table.update(next(loads), OnBreach.QUARANTINE)
        return summarize_key_counts(table, cutoff)

    return union_per_entity(parallel_map(spark, crash_and_restart, ENTITIES).get)
