"""Audit data excluded from reports by deduplication, email validation and malformed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.grains import aggregate_order_totals
from tillhouse.functions.amounts import (
    net_amount,
    zero_if_null,
    sum_or_zero,
    total_amount,
)
from tillhouse.functions.dates import load_day, order_month, order_year
from tillhouse.model.entities import (
    CUSTOMERS,
    EMAIL_PATTERN,
    ORDER_LINES,
    ORDERS,
    Entity,
)
from tillhouse.model.star import sales_facts
from tillhouse.operators.expectations import is_accepted
from tillhouse.operators.joins import lookup_join, prune_by_keys
from tillhouse.operators.refining import arrival_sort_key, clean_rows, silver_candidates
from tillhouse.operators.stacking import union_per_entity
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.scratch import materialize

# The email pattern as it behaves when its dot is left unescaped, as happens in a plain SQL literal.
_LOOSE_EMAIL_PATTERN = EMAIL_PATTERN.replace(r"\.", r"[^\r\n]")
_PRICE_PATTERN = r"^[0-9]{1,8}([.,][0-9]{1,2})?\z"
_DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"^([1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2})([ T][0-9:]+)?\z"


def find_duplicate_keys(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each duplicate key with its row count, number of distinct cleaned versions, and first and last load dates.

    `lost_valid` flags keys whose earliest record is rejected even though a later one is valid.
    Duplicates are detected on the key alone, so only their rows need to be cleaned and compared.
    """
    duplicate_keys_df = bronze_df.groupBy(entity.key).count().filter(F.col("count") > 1)
    duplicates_df = clean_rows(
        lookup_join(bronze_df, duplicate_keys_df, entity.key, "left_semi"), entity
    )
    is_valid = is_accepted(entity.rules)
    return duplicates_df.groupBy(F.col(entity.key).alias("record_key")).agg(
        F.count("*").alias("arrivals"),
        F.count_distinct(F.struct(*entity.columns)).alias("variants"),
        F.min(load_day()).alias("first_load"),
        F.max(load_day()).alias("last_load"),
        (F.bool_or(is_valid) & ~F.min_by(is_valid, arrival_sort_key(bronze_df))).alias(
            "lost_valid"
        ),
    )


def get_earliest_valid_records(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the earliest valid record per key. `corrected` flags records preceded by an invalid one."""
    cleaned_df = clean_rows(bronze_df, entity)
    is_valid = is_accepted(entity.rules)
    earliest_df = cleaned_df.groupBy(entity.key).agg(
        F.min_by(
            F.struct(*entity.columns), F.when(is_valid, arrival_sort_key(cleaned_df))
        ).alias("row"),
        (~F.min_by(is_valid, arrival_sort_key(cleaned_df))).alias("corrected"),
    )
    return earliest_df.dropna(subset="row").select("row.*", "corrected")


def compute_restated_sales(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Aggregate published sales and sales recoverable from corrected bronze lines or orders, by order month."""
    lines_df = get_earliest_valid_records(lines_df, ORDER_LINES).withColumnRenamed(
        "corrected", "line_corrected"
    )
    orders_df = get_earliest_valid_records(orders_df, ORDERS).withColumnRenamed(
        "corrected", "order_corrected"
    )
    facts_df = sales_facts(lines_df, orders_df, "line_corrected", "order_corrected")
    is_recovered = F.col("line_corrected") | F.col("order_corrected")
    return facts_df.groupBy(order_year().alias("anio"), order_month().alias("mes")).agg(
        F.count_if(~is_recovered).alias("published_rows"),
        sum_or_zero("monto_total", where=~is_recovered).alias("monto_published"),
        F.count_if(is_recovered).alias("recovered_rows"),
        sum_or_zero("monto_total", where=is_recovered).alias("monto_recovered"),
    )


def find_dropped_customers(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return bronze customers whose earliest email is invalid, with their sales and any later valid email."""
    cleaned_df = (
        clean_rows(customers_df, CUSTOMERS)
        .dropna(subset="customer_id")
        .withColumn("valid", is_accepted(CUSTOMERS.rules))
    )
    emails_df = cleaned_df.groupBy("customer_id").agg(
        F.min_by(F.struct("email", "valid"), arrival_sort_key(cleaned_df)).alias(
            "first"
        ),
        F.min_by("email", F.when(F.col("valid"), arrival_sort_key(cleaned_df))).alias(
            "later_valid_email"
        ),
    )
    orders_by_customer = orders_df.groupBy(F.col("customer_key").alias("customer_id"))
    customer_sales_df = orders_by_customer.agg(
        F.sum("line_count").alias("fact_rows"), total_amount()
    )
    return (
        emails_df.filter(~F.col("first.valid"))
        .join(customer_sales_df, "customer_id", "left")
        .select(
            "customer_id",
            "first.email",
            F.coalesce(
                F.col("first.email").rlike(rf"^{_LOOSE_EMAIL_PATTERN}\z"), F.lit(False)
            ).alias("passes_loose"),
            "later_valid_email",
            zero_if_null("fact_rows").alias("fact_rows"),
            zero_if_null("monto_total").alias("monto_total"),
        )
    )


def parse_price(text: Column) -> Column:
    """Parse a price such as "$ 12.50" or "12,5" as a decimal. Return null if it is ambiguous or malformed."""
    numeric_text = F.translate(text, " $", "")
    return F.when(
        numeric_text.rlike(_PRICE_PATTERN),
        F.translate(numeric_text, ",", ".").try_cast("decimal(10,2)"),
    )


def recover_prices(lines_df: DataFrame) -> DataFrame:
    """Recover the price and net amount of bronze lines that reach silver with their price as a string in `rescued_data`.

    Few lines have rescued values, so the table is pruned to their keys before deduplication.
    """
    rescued_keys_df = materialize(
        lines_df.dropna(subset="rescued_data")
        .select(ORDER_LINES.key)
        .dropna()
        .distinct()
    )
    rescued_price = F.try_variant_get(
        F.try_parse_json("rescued_data"), "$.precio_unitario", "variant"
    )
    return (
        silver_candidates(
            prune_by_keys(lines_df, rescued_keys_df, ORDER_LINES.key), ORDER_LINES
        )
        .filter(
            is_accepted(ORDER_LINES.rules)
            & F.isnull("precio_unitario")
            & (F.schema_of_variant(rescued_price) == "STRING")
        )
        .withColumn("raw_value", rescued_price.cast("string"))
        .withColumn("precio_unitario", parse_price(F.col("raw_value")))
        .select(
            "order_item_id",
            "raw_value",
            "precio_unitario",
            net_amount().alias("monto_total"),
        )
    )


def parse_lenient_date(text: Column) -> Column:
    """Parse a date such as "2024-3-7", "2024-03-07 10:30" or day-first "07/03/2024". Return null if it is invalid."""
    year_first = F.regexp_replace(F.trim(text), _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.regexp_extract(year_first, _YEAR_FIRST_PATTERN, 1).try_cast("date")


def recover_dates(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Reparse the raw date of bronze orders that reach silver with a null date, and total the recoverable facts."""
    candidates_df = silver_candidates(
        orders_df.withColumn("raw_value", F.col("fecha_pedido")), ORDERS
    )
    missing_date_df = candidates_df.filter(
        is_accepted(ORDERS.rules) & F.isnull("fecha_pedido")
    )
    reparsed_df = materialize(missing_date_df.select(*ORDERS.columns, "raw_value"))
    reparsed_df = reparsed_df.withColumn(
        "fecha_pedido", parse_lenient_date(F.col("raw_value"))
    )
    return reparsed_df.join(
        aggregate_order_totals(sales_facts(lines_df, reparsed_df)), "order_id", "left"
    ).select(
        "order_id",
        "raw_value",
        "fecha_pedido",
        zero_if_null("line_count").alias("fact_rows"),
        zero_if_null("monto_total").alias("monto_total"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what keep-first deduplication discards: exact duplicates, conflicting versions and corrections."""
    tables = open_tables(spark, data_dir)
    return union_per_entity(
        lambda entity: find_duplicate_keys(tables.bronze(entity), entity)
    )


def corrected_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly sales would rise if later valid records replaced the originals that silver rejected."""
    tables = open_tables(spark, data_dir)
    return compute_restated_sales(tables.bronze(ORDER_LINES), tables.bronze(ORDERS))


def dropped_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales missing from customer reports because the email rule dropped the customer."""
    tables = open_tables(spark, data_dir)
    return find_dropped_customers(tables.bronze(CUSTOMERS), tables.star().orders)


def rescued_price_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line prices that can be parsed from rescued data, and the sales they would recover."""
    return recover_prices(open_tables(spark, data_dir).bronze(ORDER_LINES))


def order_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders excluded from gold because of their date format, and the sales lenient parsing would recover."""
    tables = open_tables(spark, data_dir)
    return recover_dates(tables.bronze(ORDERS), tables.silver(ORDER_LINES))
