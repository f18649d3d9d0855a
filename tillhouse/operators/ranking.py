"""Ranks, running totals and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.joins import null_safe_join
from tillhouse.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark plans this filter as a window group limit, which also runs before the shuffle: each
    map task emits at most `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. As in `top_per_group`, skewed groups are reduced before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers and running totals within each group, ordered by `order_by`, which must have no ties.

    Adds `position` (1-based) and `group_size`; for each column in `sums`, the inclusive running total
    `<name>_running` and the group total `<name>_overall`; and for each column in `previous`, the lagged
    value `<name>_previous`. Columns in `previous` must be non-decreasing in the sort order.

    Rows are range-partitioned into similarly sized partitions, so a large group spans many of them.
    Running totals are computed per partition, then offset by the totals of the preceding partitions.
    Only those totals, one row per partition, are ever combined in a single task.
    """
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    ranged = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy("_range", *group_cols)
        .agg(
            F.count("*").alias("_rows"),
            *(F.sum(name).alias(f"_sum_{name}") for name in sums),
            *(F.max(name).alias(f"_last_{name}") for name in previous),
        )
        .select(
            "_range",
            *group_cols,
            F.sum("_rows").over(group_window).alias("group_size"),
            zero_if_null(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            *(
                F.sum(f"_sum_{name}").over(group_window).alias(f"{name}_overall")
                for name in sums
            ),
            *(
                zero_if_null(F.sum(f"_sum_{name}").over(preceding_window)).alias(
                    f"_sum_before_{name}"
                )
                for name in sums
            ),
            *(
                F.max(f"_last_{name}")
                .over(preceding_window)
                .alias(f"_last_before_{name}")
                for name in previous
            ),
        )
    )

    range_window = Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exprs = {
        "position": F.col("_rows_before") + F.row_number().over(range_window),
        "group_size": F.col("group_size"),
    }
    for name in sums:
        exprs[f"{name}_running"] = F.col(f"_sum_before_{name}") + zero_if_null(
            F.sum(name).over(running_window)
        )
        exprs[f"{name}_overall"] = F.col(f"{name}_overall")
    for name in previous:
        exprs[f"{name}_previous"] = F.coalesce(
            F.lag(name).over(range_window), f"_last_before_{name}"
        )
    return (
        null_safe_join(ranged, offsets, ["_range", *group_cols])
        .withColumns(exprs)
        .select(*df.columns, *exprs)
    )


def quantile_position(quantile: Fraction) -> Column:
    """Return `ceil(quantile * group_size)` using integer arithmetic, for rows from `with_running_totals`."""
    return F.expr(
        f"(group_size * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
    )


def quantiles(
    value_col: str, quantiles_by_name: Mapping[str, Fraction]
) -> list[Column]:
    """Return exact quantile aggregates for rows that `with_running_totals` ordered by `value_col`."""
    return [
        F.max(
            F.when(F.col("position") == quantile_position(quantile), F.col(value_col))
        ).alias(name)
        for name, quantile in quantiles_by_name.items()
    ]
