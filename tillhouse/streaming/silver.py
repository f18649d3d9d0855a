"""Silver layer: cleaned, typed, deduplicated and validated rows, appended incrementally from bronze."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import Entity
from tillhouse.model.rules import OnBreach, RuleBreach
from tillhouse.operators.expectations import (
    is_accepted,
    violation_counts,
    fail_rules,
    violates_fail_rule,
    get_rejected_rows,
    rule_counts,
)
from tillhouse.operators.refining import INGEST_COLUMNS, clean_rows
from tillhouse.operators.stacking import with_label_columns
from tillhouse.parallel import run_concurrently
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Journal, Location
from tillhouse.streaming.arrivals import FirstArrivalLog
from tillhouse.streaming.runner import process_available_batches

_METRICS_SCHEMA = """
    run_id string, table_name string, load_day date, rule_name string, severity string, checked bigint, failed bigint
"""


class RuleMonitor:
    """Deduplicates an entity's bronze stream and records data quality `metrics` per rule and load day.

    Used by `SilverTable`. When run standalone, it publishes no silver rows and never fails on a rule violation.
    """

    def __init__(self, entity: Entity, location: Location):
        self.entity = entity
        self.arrivals = FirstArrivalLog(entity, location / "arrivals")
        self.metrics = AppendTable(
            location / "metrics", "Checked and failed rows per rule and load day."
        )
        self.checkpoint = location / "checkpoint"

    def set_up(self) -> None:
        self.metrics.declare(StructType.fromDDL(_METRICS_SCHEMA))

    def update(self, bronze_df: DataFrame) -> None:
        """Record rule metrics for new rows in the bronze stream."""
        self.set_up()
        process_available_batches(bronze_df, self.checkpoint, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.count(self.arrivals.record(batch_df, batch_id), batch_id)

    def count(self, deduplicated_df: DataFrame, batch_id: int) -> None:
        counts_df = rule_counts(deduplicated_df, self.entity.rules, "load_day")
        self.metrics.append(
            with_label_columns(
                counts_df, run_id=f"batch-{batch_id}", table_name=self.entity.name
            ),
            batch_id,
        )


class SilverTable:
    """An entity's silver table.

    `rows` holds accepted rows without ingest columns, `quarantine` holds rejected rows with the
    rules they violate, and `metrics` holds counts per rule and load day. Writes are keyed by
    micro-batch to make them idempotent, so rerunning recovers from a crash at any point.
    """

    def __init__(self, entity: Entity, location: Location):
        self.entity = entity
        self.rows = AppendTable(
            location / "rows",
            f"{entity.subject}, cleaned: each key's first arrival, if valid.",
        )
        self.quarantine = AppendTable(
            location / "quarantine", "Rows removed by a fail or drop rule."
        )
        self._monitor = RuleMonitor(entity, location)
        self.arrivals = self._monitor.arrivals
        self.metrics = self._monitor.metrics
        self.checkpoint = self._monitor.checkpoint
        self._stops = Journal(location / "stops")

    def set_up(self, bronze_df: DataFrame) -> None:
        """Create the tables, or evolve their schemas to include new bronze columns."""
        cleaned_df = clean_rows(bronze_df, self.entity).withColumn(
            "load_day", load_day()
        )
        self.arrivals.table.declare(cleaned_df.schema)
        self.rows.declare(cleaned_df.drop("load_day", *INGEST_COLUMNS).schema)
        self.quarantine.declare(get_rejected_rows(cleaned_df, self.entity.rules).schema)
        self._monitor.set_up()

    def update(self, bronze_df: DataFrame, on_breach: OnBreach = OnBreach.STOP) -> None:
        """Process new rows in the bronze stream.

        Raises `RuleBreach` if a fail rule is violated, unless `on_breach` is `QUARANTINE`.
        """
        self.set_up(bronze_df)
        process_available_batches(
            bronze_df, self.checkpoint, partial(self.process, on_breach=on_breach)
        )

    def process(self, batch_df: DataFrame, batch_id: int, on_breach: OnBreach) -> None:
        """Deduplicate one micro-batch, record its rule metrics and publish it."""
        deduplicated_df = self.arrivals.record(batch_df, batch_id)
        _, violation = run_concurrently(
            batch_df.sparkSession,
            lambda: self._monitor.count(deduplicated_df, batch_id),
            lambda: (
                None
                if on_breach is OnBreach.QUARANTINE
                else self._first_breach(deduplicated_df)
            ),
        )
        if violation and on_breach is OnBreach.STOP_AT_LOAD:
            self._note_stop(batch_id, violation.load_day)

        stop_day = self._noted_stop(batch_id)
        if stop_day:
            self._publish(
                deduplicated_df.filter(F.col("load_day") < stop_day),
                f"{batch_id}-before-{stop_day}",
            )
            deduplicated_df = deduplicated_df.filter(F.col("load_day") >= stop_day)
        if violation:
            raise violation
        self._publish(deduplicated_df, batch_id)

    def _first_breach(self, deduplicated_df: DataFrame) -> RuleBreach | None:
        """Return an error for the earliest load day that violates a fail rule, or None if all pass."""
        rules = fail_rules(self.entity.rules)
        violations_by_day = deduplicated_df.filter(violates_fail_rule(rules)).groupBy(
            "load_day"
        )
        first_failed_load = (
            violations_by_day.agg(F.count("*").alias("rows"), *violation_counts(rules))
            .orderBy("load_day")
            .first()
        )
        if first_failed_load is None:
            return None
        violated_rule_names = [
            rule.name for rule in rules if first_failed_load[rule.name]
        ]
        return RuleBreach(
            self.entity.name,
            violated_rule_names,
            first_failed_load["rows"],
            first_failed_load["load_day"],
        )

    def _note_stop(self, batch_id: int, stop_day: date) -> None:
        """Persist the load day at which a micro-batch is split, so retries use the same boundary."""
        entry_number, entry = self._stops.latest()
        if entry.get("batch_id") != batch_id:
            self._stops.add(
                entry_number + 1,
                {"batch_id": batch_id, "load_day": stop_day.isoformat()},
            )

    def _noted_stop(self, batch_id: int) -> date | None:
        _, entry = self._stops.latest()
        return (
            date.fromisoformat(entry["load_day"])
            if entry.get("batch_id") == batch_id
            else None
        )

    def _publish(self, deduplicated_df: DataFrame, idempotency_key: object) -> None:
        rules = self.entity.rules
        run_concurrently(
            deduplicated_df.sparkSession,
            lambda: self.rows.append(
                deduplicated_df.filter(is_accepted(rules)).drop(
                    "load_day", *INGEST_COLUMNS
                ),
                idempotency_key,
            ),
            lambda: self.quarantine.append(
                get_rejected_rows(deduplicated_df, rules), idempotency_key
            ),
        )
