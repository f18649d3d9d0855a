"""Tests for physical plan properties that matter at scale but are not visible in the results on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import record
from tillhouse.analytics.dashboard import aggregate_sales_by_category, top_customers
from tillhouse.audits.losses import rescued_price_recovery
from tillhouse.learning.regression import add_target_encoding
from tillhouse.model.entities import ORDER_LINES, ORDERS
from tillhouse.model.star import StarSchema
from tillhouse.operators.joins import lookup_join, prune_by_keys
from tillhouse.operators.ranking import with_running_totals
from tillhouse.plans.publish import publish_star
from tillhouse.sources.exports import BronzeExport
from tillhouse.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a query and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


def test_report_prunes_unused_gold_columns(spark, small_export, folder, plan_of):
    plan = plan_of(
        aggregate_sales_by_category(
            publish_star(BronzeExport(spark, small_export), folder)
        )
    )
    columns = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }
    assert columns == {("product_key", "monto_total"), ("product_key", "categoria")}


def test_top_n_avoids_global_sort(spark, small_export, plan_of):
    plan = plan_of(top_customers(spark, str(small_export)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_silver_partially_deduplicates_before_single_shuffle(
    spark, small_export, plan_of
):
    plan = plan_of(BronzeExport(spark, small_export).silver(ORDER_LINES))
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\) ShuffleQueryStage", plan)) == 1


def test_price_recovery_partially_deduplicates_before_shuffle(
    spark, small_export, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(rescued_price_recovery(spark, str(small_export)))
    assert "row_number(), 1, Partial" in plan and "SortMergeJoin" not in plan


def test_prune_by_keys_pushes_key_range_down_to_scan(spark, plan_of):
    plan = plan_of(
        prune_by_keys(materialize(spark.range(100)), spark.range(90, 95), "id")
    )
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in plan


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.shuffle.partitions": 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    lines_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    orders_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    assert "skew=true" in plan_of(
        lookup_join(lines_df, orders_df, "key").groupBy("key").max("payload", "count")
    )


@pytest.fixture
def hot_order(spark, configure):
    """Disable automatic broadcast joins and build a star schema where order 0 has a third of 60,000 silver lines."""
    configure(
        {
            "spark.sql.shuffle.partitions": 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    line_exprs = "id", "if(id % 3 = 0, 0, 1 + id % 1000)", "1L", "1", "2.50", "0.00"
    order_exprs = "id", "1L", "date '2024-03-01'", "'portal'", "'completado'", "2.50"
    silver_tables = {
        ORDER_LINES: spark.range(0, 60_000, 1, 6)
        .selectExpr(*line_exprs)
        .toDF(*ORDER_LINES.columns),
        ORDERS: spark.range(1001).selectExpr(*order_exprs).toDF(*ORDERS.columns),
    }
    return StarSchema.from_silver(silver_tables.get)


def test_line_level_facts_use_skew_join(hot_order, plan_of):
    assert "skew=true" in plan_of(
        hot_order.facts.selectExpr("count(*)", "max(xxhash64(*))")
    )


def test_order_totals_preaggregate_skewed_lines_before_shuffle(hot_order, plan_of):
    plan = plan_of(hot_order.orders)
    assert plan.index("partial_count") < plan.index("Join type")
    totals_df = hot_order.orders.selectExpr(
        "count(*)", "max(line_count)", "sum(monto_total)"
    )
    assert totals_df.first() == (1001, 20_000, 150_000)


def test_running_totals_split_single_group_across_range_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    totals_df = with_running_totals(
        spark.range(8000).withColumn("group", F.lit("hot")), ["group"], ["id"]
    )
    range_counts_df = (
        spark.read.parquet(*totals_df.inputFiles()).groupBy("_range").count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 2000


def test_target_encoding_avoids_shuffle_join_on_low_cardinality_column(
    spark, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    orders_df = spark.range(10_000).selectExpr(
        "string(id % 3) AS channel", "id % 5 = 0 AS cancelled"
    )
    assert "SortMergeJoin" not in plan_of(
        add_target_encoding(orders_df, orders_df, "channel", "cancelled")
    )
