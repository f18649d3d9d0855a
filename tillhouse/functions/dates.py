"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def load_day() -> Column:
    """Return the UTC ingestion date of a bronze row."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds("ingest_timestamp") / _SECONDS_PER_DAY).cast("int")
    )


def load_month() -> Column:
    """Return the UTC ingestion date of a bronze row, truncated to the month."""
    return F.trunc(load_day(), "month")


def ingested_before(day: date) -> Column:
    """Return a filter for rows ingested before the given UTC date. Supports Parquet predicate pushdown."""
    return F.col("ingest_timestamp") < F.lit(
        datetime.combine(day, time.min, timezone.utc)
    )


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def order_year() -> Column:
    """Extract the year from a fact's `date_key`."""
    return F.expr("int(date_key div 10000)")


def order_quarter() -> Column:
    """Extract the quarter (1-4) from a fact's `date_key`."""
    return F.expr("int((date_key div 100 % 100 + 2) div 3)")


def order_month() -> Column:
    """Extract the month (1-12) from a fact's `date_key`."""
    return F.expr("int(date_key div 100 % 100)")


def order_year_month() -> Column:
    """Extract the year and month from a fact's `date_key` as a yyyyMM integer."""
    return F.expr("int(date_key div 100)")


def order_day() -> Column:
    """Convert a fact's `date_key` to a date without joining the date dimension."""
    return F.make_date(order_year(), order_month(), F.col("date_key") % 100)


def month_number(year: Column, month: Column) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return year * 12 + month
