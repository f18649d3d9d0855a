"""Bounded-state views of the raw order line stream: deduplication and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import ORDER_LINES
from tillhouse.operators.refining import first_arrivals
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location
from tillhouse.streaming.runner import process_available_batches
from tillhouse.streaming.state import PendingRowState
from tillhouse.streaming.views import IncrementalView

_KEY = ORDER_LINES.key
_STATE_SCHEMA = f"{_KEY} bigint, load_day date"
_KEPT_SCHEMA = f"{_STATE_SCHEMA}, source_file string, source_row bigint"


def deduplicate_within_horizon(
    lines_df: DataFrame, state_df: DataFrame, horizon_days: int
) -> DataFrame:
    """Keep each key's first line and any line arriving more than `horizon_days` after its last emitted row.

    `state_df` holds the `load_day` on which each recent key was last emitted. Whether a row is emitted
    depends on the rows emitted before it, so each key's days are processed in order. Rows are first
    deduplicated per key and day, which bounds the aggregated array by the number of days.
    """
    daily_df = first_arrivals(
        lines_df.dropna(subset=_KEY).withColumn("load_day", load_day()),
        _KEY,
        "load_day",
    )
    arrival_struct = F.struct("load_day", "source_file", "source_row")
    arrivals_df = daily_df.groupBy(_KEY).agg(
        F.sort_array(F.collect_list(arrival_struct)).alias("days")
    )

    def append_unless_duplicate(acc: Column, row: Column) -> Column:
        last_emitted_day = F.coalesce(
            F.try_element_at(acc, F.lit(-1)).load_day, "remembered_on"
        )
        return F.when(
            F.datediff(row.load_day, last_emitted_day) <= horizon_days, acc
        ).otherwise(F.array_append(acc, row))

    empty_array = F.array().cast(
        "array<struct<load_day date, source_file string, source_row bigint>>"
    )
    joined_df = arrivals_df.join(
        state_df.withColumnRenamed("load_day", "remembered_on"), _KEY, "left"
    )
    return joined_df.select(
        _KEY, F.inline(F.aggregate("days", empty_array, append_unless_duplicate))
    )


class HorizonDedup(IncrementalView):
    """Deduplicates order lines, retaining each key in state for only `horizon_days`.

    `dropDuplicatesWithinWatermark` only guarantees a minimum retention time, so its output
    depends on micro-batch boundaries. The output of this view does not.
    """

    sources = (ORDER_LINES,)

    def __init__(self, location: Location, horizon_days: int = 7):
        super().__init__(location)
        self.kept = AppendTable.create(
            location / "kept",
            _KEPT_SCHEMA,
            "The order lines that passed deduplication.",
        )
        self.memory = PendingRowState(location / "memory", _STATE_SCHEMA)
        self._horizon_days = horizon_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.memory.done(batch_id):
            return
        state_df = self.memory.read()
        current_day = self.memory.clock_after(batch_df)
        self.kept.append(
            deduplicate_within_horizon(batch_df, state_df, self._horizon_days), batch_id
        )
        # Emitted rows for a key are more than one horizon apart, so at most one remains after eviction.
        updated_state_df = state_df.unionByName(
            self.kept.read([batch_id]).select(*state_df.columns)
        )
        is_within_horizon = F.col("load_day") >= F.date_sub(
            F.lit(current_day), self._horizon_days
        )
        self.memory.save(
            updated_state_df.filter(is_within_horizon), batch_id, current_day
        )

    def read(self) -> DataFrame:
        """Return all emitted rows. `is_repeat` flags duplicates emitted after their key expired from state."""
        first_day = F.min("load_day").over(Window.partitionBy(_KEY))
        return self.kept.read().withColumn("is_repeat", F.col("load_day") > first_day)


class HeavyProducts(IncrementalView):
    """Tracks products that account for at least `min_share` of all ingested order lines.

    The only state is one frequent-items sketch in Spark's state store. It is sized so that
    the error in each count is at most `min_share / 10` of the total row count.
    """

    sources = (ORDER_LINES,)

    def __init__(self, location: Location, min_share: float = 0.005):
        super().__init__(location)
        self._report = PendingRowState(
            location / "report",
            "product_id bigint, approx_rows bigint, total_rows bigint",
        )
        self._error = min_share / 10
        self._threshold = min_share - self._error

    def update(self, bronze_stream: DataFrame) -> None:
        """Add new lines to the sketch. Each output micro-batch is a single row summarizing all lines so far."""
        # The sketch's count error is at most 3.5 / max_items_tracked of the total row count.
        max_items_tracked = round(3.5 / self._error)
        top_k = round(2 / self._threshold)
        summary_df = bronze_stream.dropna(subset="product_id").agg(
            F.expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
            F.count("*").alias("total_rows"),
        )
        process_available_batches(
            summary_df, self.checkpoint, self.process, output_mode="complete"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        top_k_df = batch_df.select(
            F.inline("top").alias("product_id", "approx_rows"), "total_rows"
        )
        self._report.save(
            top_k_df.filter(
                F.col("approx_rows") >= self._threshold * F.col("total_rows")
            ),
            batch_id,
            None,
        )

    def read(self) -> DataFrame:
        return self._report.read()


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order line stream over several runs with a seven-day horizon, flagging remaining duplicates."""
    tables = open_tables(spark, data_dir)
    return HorizonDedup.in_scratch(tables).backfill(tables)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for about 0.5% or more of order lines, estimated with a streaming sketch."""
    tables = open_tables(spark, data_dir)
    return HeavyProducts.in_scratch(tables).follow(tables)
