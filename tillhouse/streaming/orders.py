"""Live views of the order stream: daily close totals, stuck orders and purchase sessions.

Time is measured in load days derived from the data. Spark's watermark only advances between
micro-batches, so using it would classify late data differently in backfills and daily runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import load_day
from tillhouse.model.entities import CANCELLED, COMPLETED, OPEN, ORDERS
from tillhouse.operators.refining import clean_rows
from tillhouse.parallel import run_concurrently
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import cached
from tillhouse.streaming.arrivals import FirstArrivalLog
from tillhouse.streaming.state import PendingRowState
from tillhouse.streaming.views import IncrementalView

_DAY_CHANNEL = ["fecha_pedido", "canal_venta"]
_ON_TIME_SCHEMA = """
    load_day date, fecha_pedido date, canal_venta string, on_time_orders bigint, on_time_total decimal(38,2)
"""
_LATE_SCHEMA = "load_day date, fecha_pedido date, canal_venta string, order_id bigint, total_pedido decimal(10,2)"
_ALERT_SCHEMA = (
    "order_id bigint, customer_id bigint, total_pedido decimal(10,2), opened_on date"
)
_SESSION_SCHEMA = """
    customer_id bigint, session_start date, session_end date, order_count bigint, total_pedido decimal(38,2)
"""


def _order_aggregates(prefix: str) -> list[Column]:
    total = F.sum("total_pedido").cast("decimal(38,2)")
    return [F.count("*").alias(f"{prefix}_orders"), total.alias(f"{prefix}_total")]


class DailyClose(IncrementalView):
    """Order totals per day and channel, finalized once the allowed lateness has passed.

    A day is closed once a previous load contains an order dated more than `allowed_lateness_days`
    after it. `on_time` stores each load's increments for days that are still open. Orders for
    closed days are routed to `late`, so finalized totals never change.
    """

    sources = (ORDERS,)

    def __init__(self, location: Location, allowed_lateness_days: int = 7):
        super().__init__(location)
        self.on_time = AppendTable.create(
            location / "on_time", _ON_TIME_SCHEMA, "What each load added to open days."
        )
        self.late = AppendTable.create(
            location / "late",
            _LATE_SCHEMA,
            "Orders that came after their day had closed.",
        )
        self._arrivals = FirstArrivalLog(ORDERS, location / "arrivals")
        self._allowance_days = allowed_lateness_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = self._arrivals.admit(batch_df, batch_id).dropna(
            subset="fecha_pedido"
        )
        with_cutoff_df = orders_df.join(
            self._oldest_open_days(orders_df, batch_id), "load_day"
        )
        is_late = F.coalesce(F.col("fecha_pedido") < F.col("oldest_open"), F.lit(False))
        on_time_df = (
            with_cutoff_df.filter(~is_late)
            .groupBy("load_day", *_DAY_CHANNEL)
            .agg(*_order_aggregates("on_time"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.on_time.append(on_time_df, batch_id),
            lambda: self.late.append(
                with_cutoff_df.filter(is_late).select(*self.late.schema.names), batch_id
            ),
        )

    def _oldest_open_days(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the oldest open order date for each load. The unpartitioned window only sees one row per day."""
        columns = ["load_day", "fecha_pedido"]
        dates_df = orders_df.select(*columns).union(
            self.on_time.read(self.on_time.labels_except(batch_id)).select(*columns)
        )
        loads_df = dates_df.groupBy("load_day").agg(
            F.max("fecha_pedido").alias("newest")
        )
        prev_max_date = F.max("newest").over(
            Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
        )
        return loads_df.select(
            "load_day",
            F.date_sub(prev_max_date, self._allowance_days).alias("oldest_open"),
        )

    def read(self) -> DataFrame:
        """Return on-time and late order counts and totals per day and channel, including open days."""
        late_df = (
            self.late.read().groupBy(*_DAY_CHANNEL).agg(*_order_aggregates("late"))
        )
        combined_df = self.on_time.read().unionByName(late_df, allowMissingColumns=True)
        metric_cols = ("on_time_orders", "on_time_total", "late_orders", "late_total")
        return combined_df.groupBy(*_DAY_CHANNEL).agg(
            *(sum_or_zero(name).alias(name) for name in metric_cols)
        )


class StuckOrders(IncrementalView):
    """Emits one alert for each open order that has no final status after `timeout_days`.

    Every load advances the clock for all `open` orders, so an order times out even if it receives
    no further updates. `resolutions` records when an alerted order reaches a final status.
    """

    sources = (ORDERS,)

    def __init__(self, location: Location, timeout_days: int = 7):
        super().__init__(location)
        self.alerts = AppendTable.create(
            location / "alerts", _ALERT_SCHEMA, "Orders that stayed open too long."
        )
        self.resolutions = AppendTable.create(
            location / "resolutions",
            "order_id bigint, resolved_on date",
            "When alerted orders got a final status.",
        )
        self.open = PendingRowState(
            location / "open", f"{_ALERT_SCHEMA}, alerted boolean"
        )
        self._arrivals = FirstArrivalLog(ORDERS, location / "arrivals")
        self._patience_days = timeout_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.open.done(batch_id):
            return
        current_day = self.open.clock_after(batch_df)
        opened_df = (
            self._arrivals.admit(batch_df, batch_id)
            .filter(F.col("estado_pedido") == OPEN)
            .selectExpr(
                "order_id",
                "customer_id",
                "total_pedido",
                "load_day AS opened_on",
                "false AS alerted",
            )
        )
        resolved_df = (
            clean_rows(batch_df, ORDERS)
            .filter(F.col("estado_pedido").isin(COMPLETED, CANCELLED))
            .groupBy("order_id")
            .agg(F.min(load_day()).alias("resolved_on"))
        )
        is_overdue = (
            F.datediff(F.coalesce("resolved_on", F.lit(current_day)), "opened_on")
            > self._patience_days
        )
        is_resolved = F.isnotnull("resolved_on")
        tracked_df = (
            self.open.read()
            .unionByName(opened_df)
            .join(resolved_df, "order_id", "left")
        )
        with cached(tracked_df.filter(is_overdue | ~is_resolved)) as orders_df:
            alerts_df = orders_df.filter(is_overdue & ~F.col("alerted")).select(
                *self.alerts.schema.names
            )
            resolutions_df = orders_df.filter(is_overdue & is_resolved).select(
                "order_id", "resolved_on"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.alerts.append(alerts_df, batch_id),
                lambda: self.resolutions.append(resolutions_df, batch_id),
            )
            self.open.save(
                orders_df.filter(~is_resolved).withColumn("alerted", is_overdue),
                batch_id,
                current_day,
            )

    def read(self) -> DataFrame:
        """Return all alerts with `days_open`, counted up to resolution or, if unresolved, the latest load day."""
        end_date = F.coalesce("resolved_on", F.lit(self.open.clock()))
        alerts_df = self.alerts.read().join(self.resolutions.read(), "order_id", "left")
        return alerts_df.withColumn("days_open", F.datediff(end_date, "opened_on"))


def merge_sessions(sessions_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end"
    )
    prev_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.datediff("session_start", prev_max_end) > gap_days, F.lit(True)
    )
    return (
        sessions_df.withColumn("starts", is_new_session)
        .withColumn("session", F.count_if("starts").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_pedido").alias("total_pedido"),
        )
        .drop("session")
    )


class PurchaseSessions(IncrementalView):
    """Sessionizes each customer's orders, allowing at most `gap_days` between consecutive orders in a session.

    There is no lateness limit. A late order can extend a stored session or merge two, replacing them.
    Orders are pre-aggregated by day, so even the busiest customer contributes only one row per day.
    """

    sources = (ORDERS,)

    def __init__(self, location: Location, gap_days: int = 7):
        super().__init__(location)
        self.sessions = KeyedTable(
            location / "sessions", "customer_id", _SESSION_SCHEMA
        )
        self._arrivals = FirstArrivalLog(ORDERS, location / "arrivals")
        self._gap_days = gap_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            self._arrivals.admit(batch_df, batch_id)
            .dropna(subset=["customer_id", "fecha_pedido"])
            .groupBy("customer_id", F.col("fecha_pedido").alias("session_start"))
            .agg(
                F.count("*").alias("order_count"),
                F.sum("total_pedido").alias("total_pedido"),
            )
            .withColumn("session_end", F.col("session_start"))
        )
        self.sessions.merge(
            daily_df,
            lambda existing, updates: merge_sessions(
                existing.unionByName(updates), self._gap_days
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into daily totals finalized after seven days, reporting late orders separately."""
    tables = open_tables(spark, data_dir)
    return DailyClose.in_scratch(tables).follow(tables)


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order stream and return alerts for orders that stayed open for more than seven days."""
    tables = open_tables(spark, data_dir)
    return StuckOrders.in_scratch(tables).backfill(tables)


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the order stream into purchase sessions with a seven-day inactivity gap."""
    tables = open_tables(spark, data_dir)
    return PurchaseSessions.in_scratch(tables).backfill(tables)
