"""Tests for column expressions: cleaning, amounts, dates, and casting and type inference for raw values."""

import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.functions import cleaning, dates
from tillhouse.functions.amounts import mean_to_cent, net_amount
from tillhouse.functions.delivered import RawValue
from tillhouse.operators.stacking import create_local_dataframe


def apply_column_function(spark, function, data_type, values):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_trimming_removes_only_spaces(spark):
    cases = {
        "  Ana ": "Ana",
        "\tAna": "\tAna",
        "Ana\xa0": "Ana\xa0",
        "   ": "",
        None: None,
    }
    assert apply_column_function(spark, cleaning.trimmed, "string", cases) == list(
        cases.values()
    )


def test_email_is_trimmed_and_lowercased(spark):
    assert apply_column_function(
        spark, cleaning.email_address, "string", [" ÑA.B@Shop.EXAMPLE "]
    ) == ["ña.b@shop.example"]


def test_parses_only_valid_strict_iso_dates(spark):
    assert apply_column_function(spark, cleaning.iso_day, "string", ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T10:00",
        "0000-01-01",
        "",
    ]
    assert set(
        apply_column_function(spark, cleaning.iso_day, "string", invalid_dates)
    ) == {None}


def test_units_outside_int32_range_become_null(spark):
    cases = {2**31 - 1: 2**31 - 1, 2**31: None, -(2**31): -(2**31), None: None}
    assert apply_column_function(spark, cleaning.units, "bigint", cases) == list(
        cases.values()
    )


def round_to_cents(number, integer_digits):
    if not math.isfinite(number) or abs(number) > 10**integer_digits:
        return None
    rounded = Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**integer_digits else None


HALFWAY = st.integers(-(10**10), 10**10).map(lambda cents: (2 * cents + 1) / 200)
NEXT_TO_HALFWAY = st.builds(
    math.nextafter, HALFWAY, st.sampled_from([-math.inf, math.inf])
)


@pytest.mark.parametrize("function, digits", [(cleaning.money, 8), (cleaning.rate, 3)])
@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(HALFWAY | NEXT_TO_HALFWAY | st.floats(), min_size=100))
@example(
    [
        1.005,
        -1.005,
        2.675,
        0.004,
        -0.0,
        999.995,
        99999999.994,
        99999999.995,
        1e300,
        math.inf,
        math.nan,
    ]
)
@example([thousandths / 1000 for thousandths in range(-20_000, 20_000)])
def test_doubles_round_half_up_from_shortest_repr(spark, function, digits, numbers):
    assert apply_column_function(spark, function, "double", numbers) == [
        round_to_cents(number, digits) for number in numbers
    ]


def test_net_amount_is_exact_for_boundary_values(spark):
    lines = [
        (3, Decimal("9.99"), Decimal("0.15")),
        (2**31 - 1, Decimal("99999999.99"), Decimal("-999.99")),
    ]
    schema = "cantidad int, precio_unitario decimal(10,2), descuento decimal(5,2)"
    amounts_df = create_local_dataframe(
        spark, [*lines, (1, Decimal(1), None)], schema
    ).select(net_amount())
    assert amounts_df.dtypes[0][1] == "decimal(28,4)"
    assert [row[0] for row in amounts_df.collect()] == [
        *(units * price * (1 - discount) for units, price, discount in lines),
        None,
    ]


@pytest.mark.parametrize(
    "total, count, mean",
    [
        ("0.0100", 2, "0.01"),
        ("0.0099", 2, "0.00"),
        ("4999999999.9999", 10**12, "0.00"),
        ("10", 3, "3.33"),
    ],
)
def test_mean_avoids_double_rounding(spark, total, count, mean):
    totals_df = create_local_dataframe(
        spark, [(Decimal(total), count)], "total decimal(38,4), count bigint"
    )
    assert totals_df.select(mean_to_cent(F.col("total"), F.col("count"))).first()[
        0
    ] == Decimal(mean)


def test_load_dates_use_utc(spark):
    timestamps = [
        datetime(2024, 6, 30, 23, 59, 59, 999999),
        datetime(2024, 7, 1),
        datetime(1969, 12, 31, 23),
    ]
    loads_df = create_local_dataframe(
        spark,
        [(ts.replace(tzinfo=timezone.utc),) for ts in timestamps],
        "ingest_timestamp timestamp",
    )
    actual = loads_df.select(
        dates.load_day(), dates.ingested_before(date(2024, 7, 1))
    ).collect()
    assert actual == [
        (date(2024, 6, 30), True),
        (date(2024, 7, 1), False),
        (date(1969, 12, 31), True),
    ]


def test_date_keys_round_trip(spark):
    days_df = spark.range(800).select(
        F.date_add(F.lit(date(2023, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    keyed_df = days_df.withColumn("date_key", dates.to_date_key("day"))
    for day, date_key, parsed_day, quarter in keyed_df.select(
        "*", dates.order_day(), dates.order_quarter()
    ).collect():
        assert (date_key, parsed_day, quarter) == (
            int(f"{day:%Y%m%d}"),
            day,
            math.ceil(day.month / 3),
        )


@pytest.mark.parametrize(
    "text, quoted, as_bigint, as_double, as_string",
    [
        ("-12", None, -12, -12.0, "-12"),
        ("007", None, 7, 7.0, "007"),
        ("1e3", None, None, 1000.0, "1e3"),
        ("9223372036854775808", None, None, 2.0**63, "9223372036854775808"),
        (" 12", None, None, None, " 12"),
        ("+12", None, None, None, "+12"),
        ("12,50", None, None, None, "12,50"),
        ("NaN", None, None, None, "NaN"),
        ("12", True, None, None, "12"),
        ("12", False, 12, 12.0, None),
        ("2.0", False, None, 2.0, None),
    ],
)
def test_raw_values_cast_only_to_compatible_types(
    spark, text, quoted, as_bigint, as_double, as_string
):
    raw_value = RawValue("text", "quoted")
    raw_df = create_local_dataframe(
        spark, [(text, quoted)], "text string, quoted boolean"
    )
    typed_df = raw_df.selectExpr(
        *map(raw_value.as_type, ("bigint", "double", "string"))
    )
    assert typed_df.first() == (as_bigint, as_double, as_string)


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = {
        "whole": ([("1", None), ("-20", None), (None, None)], "bigint"),
        "mixed": ([("1", False), ("0.5", False)], "double"),
        "postal": ([("701", None), ("00701", None)], "string"),
        "quoted": ([("1", True)], "string"),
        "flag": ([("true", False), ("false", False)], "boolean"),
        "word": ([("true", None)], "string"),
        "unused": ([(None, None)], None),
    }
    rows = [(name, *value) for name, (values, _) in cases.items() for value in values]
    by_column = create_local_dataframe(
        spark, rows, "name string, text string, quoted boolean"
    ).groupBy("name")
    inferred_types_df = by_column.agg(RawValue("text", "quoted").narrowest_type())
    assert dict(inferred_types_df.collect()) == {
        name: data_type for name, (_, data_type) in cases.items()
    }
