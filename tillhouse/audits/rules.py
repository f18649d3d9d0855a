"""Report on the 21 data quality rules: overall metrics, per-load metrics and violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import ENTITIES, Entity
from tillhouse.model.star import GOLD_TABLES, GoldTable
from tillhouse.operators.expectations import (
    is_accepted,
    violates_any_rule,
    broken_rules,
    rule_counts,
)
from tillhouse.operators.stacking import with_label_columns, union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import unique_name
from tillhouse.storage.scratch import materialize_each, output_folder
from tillhouse.storage.versions import VersionedStore
from tillhouse.streaming.silver import RuleMonitor


def build_all_candidates(tables: Tables) -> dict[Entity | GoldTable, DataFrame]:
    """Build the rows to validate for each silver and gold table, deduplicating each bronze table only once."""
    deduped_by_entity = materialize_each(
        tables.spark,
        lambda entity: tables.candidates(entity).select(*entity.columns, "source_file"),
        ENTITIES,
    )

    def get_silver(entity: Entity) -> DataFrame:
        return deduped_by_entity[entity].filter(is_accepted(entity.rules))

    return {
        **deduped_by_entity,
        **{table: table.candidates(get_silver) for table in GOLD_TABLES},
    }


def find_violating_rows(
    candidates_df: DataFrame, table: Entity | GoldTable
) -> DataFrame:
    """Return rows that violate any rule, in a schema common to all tables. `record` holds the row as JSON."""
    source_file = (
        F.col("source_file")
        if isinstance(table, Entity)
        else F.lit(None).cast("string")
    )
    return candidates_df.filter(violates_any_rule(*table.rules)).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("bigint").alias("record_key"),
        source_file.alias("source_file"),
        F.to_json(
            F.struct(*candidates_df.drop("source_file").columns),
            {"ignoreNullFields": "false"},
        ).alias("record"),
        broken_rules(table.rules).alias("broken_rules"),
        is_accepted(table.rules).alias("published"),
    )


def expectation_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count checked and failed rows for every silver and gold rule, and log the counts under a run ID."""
    candidates_by_table = build_all_candidates(open_tables(spark, data_dir))
    counts_df = union_all(
        with_label_columns(
            rule_counts(candidates_by_table[table], table.rules), table_name=table.name
        )
        for table in candidates_by_table
    )
    metrics_table = AppendTable(
        output_folder(spark, target), "Checked and failed rows per rule and run."
    )
    run_id = unique_name()
    metrics_table.append(with_label_columns(counts_df, run_id=run_id), run_id)
    return metrics_table.read([run_id]).drop("run_id")


def expectation_metrics_by_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream bronze through the twelve silver rules and report counts per load day to show when quality degraded."""
    tables = open_tables(spark, data_dir)

    def run_monitor(entity: Entity) -> DataFrame:
        monitor = RuleMonitor(entity, output_folder(spark, target) / entity.name)
        monitor.update(tables.bronze_stream(entity))
        return monitor.metrics.read()

    counts_df = union_all(parallel_map(spark, run_monitor, ENTITIES).values())
    return counts_df.select(
        "table_name", "rule_name", "load_day", "severity", "checked", "failed"
    )


def expectation_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine rejected rows, store rows with warnings separately, and list each violation for the data producer."""
    candidates_by_table = build_all_candidates(open_tables(spark, data_dir))
    violations_df = union_all(
        find_violating_rows(df, table) for table, df in candidates_by_table.items()
    )
    partition_expr = F.when(F.col("published"), "warnings").otherwise("quarantine")
    stored_violations = VersionedStore(output_folder(spark, target)).replace(
        "violations", violations_df, partition_expr
    )

    severity_by_rule = {
        rule.name: rule.severity.value
        for table in candidates_by_table
        for rule in table.rules
    }
    severity = F.map_from_arrays(
        F.lit(list(severity_by_rule)), F.lit(list(severity_by_rule.values()))
    )[F.col("rule_name")]
    return (
        stored_violations.read()
        .withColumn("rule_name", F.explode("broken_rules"))
        .select(
            "table_name",
            "rule_name",
            "record_key",
            severity.alias("severity"),
            "source_file",
            "published",
        )
    )
