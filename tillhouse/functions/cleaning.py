"""Clean and cast raw values for the silver layer. Values that cannot be converted become null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict yyyy-MM-dd, excluding the invalid year 0000.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trimmed(text: Column) -> Column:
    """Trim leading and trailing spaces. Tabs and empty strings are preserved."""
    return F.trim(text)


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(text))


def iso_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def money(number: Column) -> Column:
    """Round to cents, half away from zero, using the shortest decimal representation: 1.005 becomes 1.01."""
    return _round_to_hundredths(number).try_cast("decimal(10,2)")


def rate(number: Column) -> Column:
    """Round a fraction to two decimal places, using the same rounding as `money`."""
    return _round_to_hundredths(number).try_cast("decimal(5,2)")


def _round_to_hundredths(number: Column) -> Column:
    """Round a double to two decimal places as a decimal cast would, but without the cast's slow string conversion.

    A number's shortest decimal representation reaches a rounding midpoint if and only if the number
    reaches the double nearest that midpoint, and floating-point division yields exactly that double.
    """
    magnitude = F.abs(number)
    midpoint = F.floor(magnitude * 100) + 0.5
    hundredths = midpoint + F.when(magnitude >= midpoint / 100, 0.5).otherwise(-0.5)
    return (F.signum(number) * hundredths).try_cast("bigint") * Decimal("0.01")


def units(number: Column) -> Column:
    """Cast a count to a 32-bit integer, returning null on overflow."""
    return number.try_cast("int")
