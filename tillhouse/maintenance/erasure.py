"""Erase the personal data (PII) of inactive customers from bronze, silver and gold.

Parquet files are immutable, and the quarantine, the first-arrival log and earlier gold versions all
hold copies. Erasure therefore rewrites the same rows to a new folder, with PII set to null and no
version history. It is only complete once the old folder is deleted, which is up to that folder's owner.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import ingested_before
from tillhouse.model.entities import CUSTOMERS, ORDERS
from tillhouse.model.rules import OnBreach
from tillhouse.model.star import DIM_CUSTOMER
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stacking import with_label_columns, union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.gold import Gold
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize, output_folder, scratch_folder
from tillhouse.streaming.silver import SilverTable

PERSONAL_COLUMNS = ("nombre", "apellido", "email", "ciudad", "rescued_data")
_REPORTED_COLUMNS = (
    "customer_id",
    "nombre",
    "apellido",
    "email",
    "ciudad",
    "pais",
    "segmento",
)
_CARRIED_OVER = "carried-over"


def find_inactive_customers(
    customers: DataFrame, orders: DataFrame, active_since: date
) -> DataFrame:
    """Return the ids in bronze `customers` with no row, valid or not, ingested in either table since that UTC date."""
    active = union_all(
        df.filter(~ingested_before(active_since)).select("customer_id")
        for df in (customers, orders)
    )
    return (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(active.distinct(), "customer_id", "left_anti")
    )


class CustomerLayers:
    """The bronze, silver and gold customer tables and their checkpoints, in one folder."""

    def __init__(self, location: Location):
        self.bronze = AppendTable(
            location / "bronze", f"{CUSTOMERS.subject} as delivered."
        )
        self.silver = SilverTable(CUSTOMERS, location / "silver")
        self.gold = Gold(location / "gold")
        self._personal = (
            self.bronze,
            self.silver.arrivals.table,
            self.silver.rows,
            self.silver.quarantine,
        )

    def update(self) -> None:
        """Propagate new bronze rows through silver to the customer dimension."""
        self.silver.update(self.bronze.stream(), OnBreach.QUARANTINE)
        self.gold.publish(
            self.gold.stage_changes({CUSTOMERS: self.silver.rows}, [DIM_CUSTOMER])
        )

    def erase_into(self, target: Location, ids: DataFrame) -> CustomerLayers:
        """Rewrite the layers to `target` without the personal data of the distinct `ids`. Rerun to recover from a crash.

        No rows are dropped. Silver validates each key before its email is erased, and the processed
        keys are carried over, so later updates do not revalidate them. Raises `ValueError` if `target`
        was written for other ids and therefore still contains data that should be erased.
        """
        self.update()
        erased = CustomerLayers(target)
        table_dfs = {
            new: _erase_personal_data(old.read(), ids)
            for old, new in zip(self._personal, erased._personal)
        }
        table_dfs[erased.silver.metrics] = self.silver.metrics.read()
        parallel_map(
            target.spark,
            lambda table: table.append(table_dfs[table], _CARRIED_OVER),
            table_dfs,
        )
        erased.update()
        if erased.holds_data_of(ids):
            raise ValueError(
                f"{target} holds data that was to be erased; erase into a new folder"
            )
        return erased

    def holds_data_of(self, ids: DataFrame) -> bool:
        """Return whether any current table contains personal data for any of the given customers."""
        dfs = [*(table.read() for table in self._personal), self.gold.star().customers]
        ids_with_pii = union_all(
            df.dropna("all", subset=_personal_columns(df)).select("customer_id")
            for df in dfs
        )
        return not lookup_join(ids_with_pii, ids, "customer_id", "left_semi").isEmpty()

    def read(self) -> DataFrame:
        """Return the union of the bronze, silver and gold rows, labelled by `layer`."""
        layers = {
            "bronze": self.bronze.read(),
            "silver": self.silver.rows.read(),
            "gold": self.gold.star().customers,
        }
        return union_all(
            with_label_columns(df.select(*_REPORTED_COLUMNS), layer=layer)
            for layer, df in layers.items()
        )


def customer_data_erasure(
    spark: SparkSession,
    data_dir: str,
    active_since: date = date(2024, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Write the customer layers without inactive customers' personal data, keeping their keys so that sales still join.

    The job runs on a temporary copy, which it deletes afterwards. The tables in `data_dir` are not modified.
    """
    tables = open_tables(spark, data_dir)
    inactive = materialize(
        find_inactive_customers(
            tables.bronze(CUSTOMERS), tables.bronze(ORDERS), active_since
        )
    )
    working_copy = scratch_folder(spark, "customers")
    try:
        layers = CustomerLayers(working_copy)
        layers.bronze.append(tables.bronze(CUSTOMERS), "history")
        erased = layers.erase_into(output_folder(spark, target), inactive)
    finally:
        working_copy.remove()
    return _flag_erased_rows(erased.read(), inactive).select(
        "layer", *_REPORTED_COLUMNS, F.col("_erased").alias("erased")
    )


def _personal_columns(df: DataFrame) -> list[str]:
    return [name for name in PERSONAL_COLUMNS if name in df.columns]


def _flag_erased_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(
        df, ids.withColumn("_erased", F.lit(True)), "customer_id", "left"
    ).fillna(False, "_erased")


def _erase_personal_data(df: DataFrame, ids: DataFrame) -> DataFrame:
    masked_cols = {
        name: F.when(~F.col("_erased"), F.col(name)) for name in _personal_columns(df)
    }
    return _flag_erased_rows(df, ids).withColumns(masked_cols).select(*df.columns)
