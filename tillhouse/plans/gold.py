"""Gold layer: stage the star schema, validate it, and publish its tables atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import order_year_month
from tillhouse.model.entities import ORDER_LINES, ORDERS, Entity
from tillhouse.model.rules import OnBreach, RuleBreach
from tillhouse.model.star import (
    DIM_DATE,
    FACT_SALES,
    GOLD_TABLES,
    GoldTable,
    StarSchema,
    sales_candidates,
)
from tillhouse.operators.expectations import (
    is_accepted,
    violation_counts,
    fail_rules,
    violates_fail_rule,
    get_rejected_rows,
)
from tillhouse.operators.joins import prune_by_keys
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.parallel import parallel_map
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location, unique_name
from tillhouse.storage.versions import (
    UNPARTITIONED,
    StoredTable,
    Version,
    VersionedStore,
    repartition_for_write,
)

# Labels of the appends already processed into a gold table, keyed by silver table location.
Appends = Mapping[str, list[str]]

_REMOVED, _WAITING = "removed", "waiting"
_PENDING_LINES = "waiting_lines"
_FOLDERS_PER_DIMENSION = 100
_METRICS_SCHEMA = "run_id string, table_name string, rule_name string, severity string, checked bigint, failed bigint"


@dataclass(frozen=True)
class CheckedTable:
    """A staged gold table with its rejected rows, pending rows and validation counts for this refresh."""

    rows: StoredTable
    removed: StoredTable
    waiting: StoredTable
    candidate_rows: int
    offending_rows: int
    failed: Mapping[str, int]


@dataclass(frozen=True)
class StagedRefresh:
    """A refresh that has been written and checked against the rules, but not yet published."""

    base: Version
    tables: Mapping[GoldTable, CheckedTable]
    inputs: Mapping[str, Appends]


class PublishedStar(StarSchema):
    """A published version of the star schema. `fact_months` tracks the folders for each order month."""

    def __init__(self, tables: Mapping[str, StoredTable]):
        super().__init__(lambda table: tables[table.name].read())
        self._tables = tables

    @property
    def fact_months(self) -> StoredTable:
        return self._tables[FACT_SALES.name]

    def facts_by_month(self) -> DataFrame:
        """Read the fact table with the partition column `order_month` (yyyyMM), which supports partition pruning."""
        return self.fact_months.read_by_part("order_month", "int")


class Gold:
    """Manages the published star schema. The fact table is partitioned by order month.

    Late-arriving rows affect several months every day, and rewriting those partitions would cost far
    more than writing the new rows. New facts are therefore appended to a partition as a new folder, and
    the partition is compacted once it exceeds `folders_per_month`. Lines whose order has not arrived
    are stored in a separate table, so a late order does not require scanning all order lines.
    """

    def __init__(self, location: Location, folders_per_month: int = 16):
        self.store = VersionedStore(location)
        self.metrics = AppendTable(
            location / "metrics", "Checked and failed rows per rule and refresh."
        )
        self._spark = location.spark
        self._folders_per_month = folders_per_month
        self._last_draft: StagedRefresh | None = None

    def set_up(self) -> None:
        """Create the metrics table so that it can be read before the first refresh."""
        self.metrics.declare(StructType.fromDDL(_METRICS_SCHEMA))

    def star(self) -> PublishedStar:
        """Return a snapshot of the current version, unaffected by later publishes."""
        tables = self.store.current().tables
        if not tables:
            raise FileNotFoundError(
                f"No star schema has been published at {self.store.location}"
            )
        return PublishedStar(tables)

    def quarantine(self, table: GoldTable) -> DataFrame:
        """Return the rows rejected from the current version, with their `broken_rules`."""
        return get_rejected_rows(
            self.store.current().tables[_quarantine_name(table)].read().distinct(),
            table.rules,
        )

    def stage(
        self,
        read_silver: Callable[[Entity], DataFrame],
        tables: Sequence[GoldTable] = GOLD_TABLES,
    ) -> StagedRefresh:
        """Stage a full refresh of the given tables."""
        empty_inputs = {table: {} for table in tables}
        return self._draft(
            self.store.current(),
            empty_inputs,
            lambda table: self._check(table, table.candidates(read_silver)),
        )

    def stage_changes(
        self,
        silver: Mapping[Entity, AppendTable],
        tables: Sequence[GoldTable] = GOLD_TABLES,
    ) -> StagedRefresh:
        """Stage an incremental refresh from the silver appends not yet in the current version.

        Silver is append-only with one row per key, so existing gold rows never change. Only new
        rows are computed and validated. With no new input the staged refresh is empty, and a
        rejected refresh is reused as long as its inputs are unchanged.
        """
        base = self.store.current()
        labels = {entity: table.labels() for entity, table in silver.items()}
        uris = {entity: table.location.uri for entity, table in silver.items()}

        def stage_table(table: GoldTable) -> CheckedTable:
            processed = base.notes.get(table.name, {})
            is_incremental = all(uris[entity] in processed for entity in table.sources)

            def read_new(entity: Entity) -> DataFrame:
                return silver[entity].read(
                    sorted(
                        set(labels[entity])
                        - set(processed[uris[entity]] if is_incremental else ())
                    )
                )

            if not is_incremental:
                full_df = (
                    _join_orders(read_new(ORDER_LINES), read_new(ORDERS))
                    if table is FACT_SALES
                    else table.candidates(read_new)
                )
                return self._check(table, full_df)
            if table is FACT_SALES:
                pending_facts = base.tables[_PENDING_LINES].read()
                orders = silver[ORDERS].read(labels[ORDERS])
                incremental_df = join_incremental_sales(
                    read_new(ORDER_LINES), pending_facts, read_new(ORDERS), orders
                )
            elif table is DIM_DATE:
                incremental_df = table.candidates(read_new).subtract(
                    base.tables[table.name].read()
                )
            else:
                incremental_df = table.candidates(read_new)
            return self._added_to(base, table, self._check(table, incremental_df))

        inputs = {
            table: {uris[entity]: labels[entity] for entity in table.sources}
            for table in tables
        }
        changed_inputs = {
            table: appends
            for table, appends in inputs.items()
            if appends != base.notes.get(table.name)
        }
        cached = self._last_draft
        if not (
            cached
            and cached.base.number == base.number
            and cached.inputs == _merge_input_notes(base, changed_inputs)
        ):
            self._last_draft = self._draft(base, changed_inputs, stage_table)
        return self._last_draft

    def publish(
        self, refresh: StagedRefresh, on_breach: OnBreach = OnBreach.STOP
    ) -> None:
        """Publish a staged refresh. Raise if it violates a fail rule, unless the policy is to quarantine."""
        tables = {}
        for table, checked in refresh.tables.items():
            if checked.offending_rows and on_breach is not OnBreach.QUARANTINE:
                violated_rules = [
                    rule.name
                    for rule in fail_rules(table.rules)
                    if checked.failed[rule.name]
                ]
                raise RuleBreach(table.name, violated_rules, checked.offending_rows)
            tables.update(
                {table.name: checked.rows, _quarantine_name(table): checked.removed}
            )
            if table is FACT_SALES:
                tables[_PENDING_LINES] = checked.waiting
        if tables:
            self.store.publish(refresh.base, tables, **refresh.inputs)

    def _draft(
        self,
        base: Version,
        inputs: Mapping[GoldTable, Appends],
        stage_table: Callable[[GoldTable], CheckedTable],
    ) -> StagedRefresh:
        """Stage and validate the tables in parallel, recording their metrics whether or not they are published."""
        checked_tables = parallel_map(self._spark, stage_table, inputs)
        run_id = f"version-{base.number + 1}-{unique_name()}"
        metric_rows = [
            (
                run_id,
                table.name,
                rule.name,
                rule.severity.value,
                checked.candidate_rows,
                checked.failed[rule.name],
            )
            for table, checked in checked_tables.items()
            for rule in table.rules
        ]
        if metric_rows:
            self.metrics.append(
                create_local_dataframe(
                    self._spark, metric_rows, _METRICS_SCHEMA
                ).coalesce(1),
                run_id,
            )
        return StagedRefresh(base, checked_tables, _merge_input_notes(base, inputs))

    def _check(self, table: GoldTable, candidates: DataFrame) -> CheckedTable:
        """Write accepted, rejected and pending rows to separate partitions in one pass, then audit the staged files."""
        partition_by_month = table is FACT_SALES
        valid_partition = (
            order_year_month().cast("string")
            if partition_by_month
            else F.lit(UNPARTITIONED)
        )
        is_pending = (
            F.isnull("has_order") if "has_order" in candidates.columns else F.lit(False)
        )
        partition = (
            F.when(is_pending, _WAITING)
            .when(is_accepted(table.rules), valid_partition)
            .otherwise(_REMOVED)
        )
        output_df = (
            repartition_for_write(candidates, partition)
            if partition_by_month
            else candidates
        )
        staged = self.store.stage(
            table.name, output_df, partition, without=["has_order"]
        )

        agg_exprs = (
            F.count("*"),
            F.count_if(violates_fail_rule(table.rules)),
            *violation_counts(table.rules),
        )
        candidate_rows, offending_rows, *failure_counts = (
            staged.without([_WAITING]).read().agg(*agg_exprs).first()
        )
        return CheckedTable(
            rows=replace(
                staged.without([_REMOVED, _WAITING]), description=table.description
            ),
            removed=staged.only([_REMOVED]),
            waiting=staged.only([_WAITING]),
            candidate_rows=candidate_rows,
            offending_rows=offending_rows,
            failed={
                rule.name: count for rule, count in zip(table.rules, failure_counts)
            },
        )

    def _added_to(
        self, base: Version, table: GoldTable, increment: CheckedTable
    ) -> CheckedTable:
        """Append new rows to the table and its quarantine, reusing existing files until their partition is compacted."""
        combined = base.tables[table.name].extended(increment.rows)
        max_folders = (
            self._folders_per_month if table is FACT_SALES else _FOLDERS_PER_DIMENSION
        )
        return replace(
            increment,
            rows=self.store.compact(table.name, combined, max_folders),
            removed=base.tables[_quarantine_name(table)].extended(increment.removed),
        )


def join_incremental_sales(
    new_lines: DataFrame,
    pending_facts: DataFrame,
    new_orders: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Join new lines to all orders and pending lines to new orders. `has_order` is null for unmatched lines."""
    pending_lines = pending_facts.withColumnRenamed("product_key", "product_id")
    new_sales = _join_orders(new_lines, prune_by_keys(orders, new_lines, "order_id"))
    return new_sales.unionByName(_join_orders(pending_lines, new_orders))


def _join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    flagged_orders = orders.select(*ORDERS.columns, F.lit(True).alias("has_order"))
    return sales_candidates(
        lines.select(*ORDER_LINES.columns), flagged_orders, "has_order", how="left"
    )


def _merge_input_notes(
    base: Version, inputs: Mapping[GoldTable, Appends]
) -> dict[str, Appends]:
    return {**base.notes, **{table.name: appends for table, appends in inputs.items()}}


def _quarantine_name(table: GoldTable) -> str:
    return f"{table.name}_quarantine"
