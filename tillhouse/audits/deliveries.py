"""Source data audits: column profiles, daily load volumes, arrival lag and file lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    zero_if_null,
    safe_divide,
    sum_or_zero,
    total_amount,
)
from tillhouse.functions.dates import load_day, order_day
from tillhouse.model.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.model.star import sales_facts, facts_with_availability
from tillhouse.operators.expectations import is_accepted, violates_fail_rule
from tillhouse.operators.stacking import (
    with_label_columns,
    union_per_entity,
    create_local_dataframe,
    union_all,
)
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.scratch import materialize, materialize_each

_BRONZE_TYPES = ("string", "bigint", "double")
_DAYS_PER_WEEK = 7


def profile_columns(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Profile each source column: null count, exact cardinality, top value frequency, space padding and max length.

    All columns share a single scan and value-count aggregation. Values are unpivoted into one
    struct field per data type, so numbers are compared numerically.
    """
    value_structs = []
    for index, field in enumerate(entity.fields):
        typed_cols = {dtype: F.lit(None).cast(dtype) for dtype in _BRONZE_TYPES} | {
            field.bronze_type: F.col(field.name)
        }
        value_structs.append(
            F.struct(
                F.lit(index).alias("column_number"),
                *(typed_cols[dtype].alias(dtype) for dtype in typed_cols),
            )
        )
    value_counts = (
        bronze.select(F.inline(F.array(*value_structs)))
        .groupBy("column_number", *_BRONZE_TYPES)
        .count()
    )

    text, count = F.col("string"), F.col("count")
    has_value = text.isNotNull() | F.isnotnull("bigint") | F.isnotnull("double")
    column_stats = value_counts.groupBy("column_number").agg(
        F.sum(count).alias("row_count"),
        sum_or_zero(count, where=~has_value).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, count)).alias("top_count"),
        sum_or_zero(count, where=text.startswith(" ") | text.endswith(" ")).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    )
    columns = [
        (index, field.name, field.bronze_type == "string")
        for index, field in enumerate(entity.fields)
    ]
    columns_df = create_local_dataframe(
        bronze.sparkSession,
        columns,
        "column_number int, column_name string, is_text boolean",
    )
    return columns_df.join(column_stats, "column_number", "left").select(
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        F.when(F.col("is_text"), zero_if_null("padded_count")).alias("padded_count"),
        "max_length",
    )


def check_load_volumes(bronze: DataFrame) -> DataFrame:
    """Count rows and files per load day and flag volume anomalies.

    A day is `missing` with no rows, `low` below half the previous week's daily mean, and `high` above twice that mean.
    `bronze` may contain several tables, identified by `entity`. Window functions run on one row per entity and day.
    """
    day_window = Window.partitionBy("entity").orderBy("load_day")
    loads = bronze.groupBy("entity", load_day().alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    dates_until_next_load = F.sequence(
        "load_day",
        F.coalesce(F.date_sub(F.lead("load_day").over(day_window), 1), "load_day"),
    )
    exploded = loads.withColumn("days", dates_until_next_load).select(
        "*", F.posexplode("days").alias("days_after", "day")
    )
    is_load_day = F.col("days_after") == 0
    daily_counts = exploded.select(
        "entity",
        F.col("day").alias("load_day"),
        *(
            F.when(is_load_day, F.col(name)).otherwise(0).alias(name)
            for name in ("row_count", "file_count")
        ),
    )

    row_count = F.col("row_count")
    week_total = F.col("previous_week")
    previous_week = F.when(
        F.row_number().over(day_window) > _DAYS_PER_WEEK,
        F.sum(row_count).over(day_window.rowsBetween(-_DAYS_PER_WEEK, -1)),
    )
    alert = (
        F.when(row_count == 0, "missing")
        .when(2 * _DAYS_PER_WEEK * row_count < week_total, "low")
        .when(_DAYS_PER_WEEK * row_count > 2 * week_total, "high")
    )
    return daily_counts.withColumn("previous_week", previous_week).withColumn(
        "alert", alert
    )


def compute_arrival_lags(facts: DataFrame) -> DataFrame:
    """Aggregate `facts_with_availability` output by days from the order date to the load that completed each fact row."""
    lags = facts.groupBy(F.datediff("available_on", order_day()).alias("lag_days")).agg(
        F.count("*").alias("fact_rows"),
        total_amount(),
        F.count_if(F.col("wait_days") > 0).alias("waited_for_order"),
    )
    # An unpartitioned window is safe: there is one row per lag value, so its size is bounded by the date range.
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("fact_rows")
    return lags.withColumn(
        "cumulative_share",
        safe_divide(row_count.over(cumulative_window), row_count.over(total_window)),
    )


def build_file_lineage(tables: Tables) -> DataFrame:
    """Count each source file's duplicate, failed, dropped and published rows, and the fact rows that depend on it."""

    def select_with_source_file(entity: Entity) -> DataFrame:
        return tables.candidates(entity).select(*entity.columns, "source_file")

    candidates = materialize_each(tables.spark, select_with_source_file, ENTITIES)
    silver = {
        entity: df.filter(is_accepted(entity.rules))
        for entity, df in candidates.items()
    }
    lines = silver[ORDER_LINES].withColumnRenamed("source_file", "line_file")
    orders = silver[ORDERS].withColumnRenamed("source_file", "order_file")
    join_keys = {
        CUSTOMERS: "customer_key",
        PRODUCTS: "product_key",
        ORDERS: "order_file",
        ORDER_LINES: "line_file",
    }
    facts = materialize(
        sales_facts(lines, orders, "line_file", "order_file").select(
            *join_keys.values(), "monto_total"
        )
    )

    def aggregate_sales_by_file(entity: Entity) -> DataFrame:
        key_totals = facts.groupBy(join_keys[entity]).agg(
            F.count("*").alias("fact_rows"), total_amount()
        )
        if entity in (ORDERS, ORDER_LINES):
            return key_totals.withColumnRenamed(join_keys[entity], "source_file")
        with_source_file = key_totals.withColumnRenamed(
            join_keys[entity], entity.key
        ).join(silver[entity], entity.key)
        return with_source_file.groupBy("source_file").agg(
            F.sum("fact_rows").alias("fact_rows"), total_amount()
        )

    def compute_file_metrics(entity: Entity) -> DataFrame:
        bronze_counts = (
            tables.bronze(entity)
            .groupBy("source_file")
            .agg(F.count("*").alias("bronze_rows"))
        )
        is_failed = violates_fail_rule(entity.rules)
        is_published = is_accepted(entity.rules)
        validation_counts = (
            candidates[entity]
            .groupBy("source_file")
            .agg(
                F.count("*").alias("first_rows"),
                F.count_if(is_failed).alias("failed_rows"),
                F.count_if(~is_failed & ~is_published).alias("dropped_rows"),
                F.count_if(is_published).alias("silver_rows"),
            )
        )
        metric_cols = (
            "failed_rows",
            "dropped_rows",
            "silver_rows",
            "fact_rows",
            "monto_total",
        )
        joined = bronze_counts.join(validation_counts, "source_file", "left").join(
            aggregate_sales_by_file(entity), "source_file", "left"
        )
        duplicate_count = (F.col("bronze_rows") - zero_if_null("first_rows")).alias(
            "repeated_rows"
        )
        return joined.select(
            "source_file",
            "bronze_rows",
            duplicate_count,
            *(zero_if_null(name).alias(name) for name in metric_cols),
        )

    return union_per_entity(compute_file_metrics)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 27 raw source columns to help decide which data quality rules they need."""
    tables = open_tables(spark, data_dir)
    return union_all(
        with_label_columns(
            profile_columns(tables.bronze(entity), entity),
            table_name=entity.bronze_name,
        )
        for entity in ENTITIES
    )


def load_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load volumes per entity, flagging missing and unusually small or large loads."""
    tables = open_tables(spark, data_dir)
    return check_load_volumes(
        union_per_entity(
            lambda entity: tables.bronze(entity).select(
                "ingest_timestamp", "source_file"
            )
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long sales take to reach the gold layer, to show when daily metrics are stable."""
    tables = open_tables(spark, data_dir)
    return compute_arrival_lags(
        facts_with_availability(tables.silver(ORDER_LINES), tables.silver(ORDERS))
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's row counts by outcome and the downstream sales that depend on it."""
    return build_file_lineage(open_tables(spark, data_dir))
