"""SCD Type 2 history tables and point-in-time joins.

Each key has at most one snapshot per load date, so the number of days bounds every window and join here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import Entity
from tillhouse.operators.joins import prepare_skew_join
from tillhouse.operators.refining import get_latest_arrivals, get_valid_arrivals


def daily_snapshots(bronze: DataFrame, entity: Entity, *attributes: str) -> DataFrame:
    """Return the attributes of the latest valid record per key and load date (`valid_from`)."""
    valid_df = get_valid_arrivals(bronze, entity).withColumn("valid_from", load_day())
    return get_latest_arrivals(valid_df, entity.key, "valid_from").select(
        entity.key, "valid_from", *attributes
    )


def versions(states: DataFrame, key: str) -> DataFrame:
    """Build one numbered `version` per change in `daily_snapshots`. `valid_to` is the next version's start date."""
    attributes = states.drop(key, "valid_from").columns
    window = Window.partitionBy(key).orderBy("valid_from")
    snapshot = F.struct(*attributes)
    changes = states.withColumn(
        "_unchanged", F.lag(snapshot).over(window).eqNullSafe(snapshot)
    ).filter("NOT _unchanged")
    versioned_df = changes.select(
        key,
        F.row_number().over(window).alias("version"),
        *attributes,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )
    return versioned_df.withColumn("is_current", F.isnull("valid_to"))


def extend_history(history: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Upsert newer `daily_snapshots` into the history by key and date, closing and adding versions as needed."""
    retained_df = history.select(*states.columns).join(
        states, [key, "valid_from"], "left_anti"
    )
    return versions(retained_df.unionByName(states), key)


def as_of_join(df: DataFrame, history: DataFrame, key: str, date_col: str) -> DataFrame:
    """Left join each row to the version of its key valid on `date_col`, with nulls if none existed yet."""
    condition = F.expr(
        f"{key} = _key AND valid_from <= {date_col} AND (valid_to IS NULL OR {date_col} < valid_to)"
    )
    return df.join(
        prepare_skew_join(history, key).withColumnRenamed(key, "_key"),
        condition,
        "left",
    ).drop("_key")
