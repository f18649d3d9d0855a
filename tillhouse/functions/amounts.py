"""Exact decimal arithmetic on sales amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_SUM_TYPE = "decimal(38,4)"


def net_amount() -> Column:
    """What a line sells for after its discount, as decimal(28,4). Null if a factor is null."""
    return F.expr("cast(cantidad * precio_unitario * (1 - descuento) as decimal(28,4))")


def total_amount() -> Column:
    """Sum `monto_total`, keeping the column name."""
    return F.sum("monto_total").alias("monto_total")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning zero if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else F.when(where, value)))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is null or zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def mean_to_cent(total: Column, count: Column) -> Column:
    """Compute `total / count` for non-negative amounts, rounded half up to cents.

    Decimal division rounds before `round` does, and this double rounding can be off by a cent on
    large tables. Subtracting the remainder first keeps every step exact.
    """
    half_cents = total * 200 + count
    truncated_half_cents = half_cents - F.try_mod(half_cents, count * 2)
    return F.try_divide(truncated_half_cents, count * 200).cast("decimal(27,2)")
