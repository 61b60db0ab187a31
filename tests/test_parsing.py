"""Typing of the ledger's text fields: dates, amounts, ISO dates, types, text limits, CSV lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    MONTH_FIRST,
    coerce_iso_date,
    field_count,
    field_value,
    is_overlong,
    lower_type,
    parse_amount,
    parse_ledger_date,
    pattern_shape,
    split_fields,
)

DATES = [
    ("1/2/2023", dt.date(2023, 2, 1)),
    ("05/06/2023", dt.date(2023, 6, 5)),
    ("29/2/2024", dt.date(2024, 2, 29)),
    ("13/12/2023", dt.date(2023, 12, 13)),
    ("31/2/2023", None),
    ("15/13/2022", None),
    ("29/2/2023", None),
    ("1/2/23", None),
    ("2023-06-05", None),
    (" 1/2/2023 ", None),
    ("1/2/2023\n", None),
    ("n/a", None),
    ("", None),
    (None, None),
]

AMOUNTS = [
    ("100", Decimal("100.00")),
    ("30.25", Decimal("30.25")),
    ("10.005", Decimal("10.01")),
    ("-10.005", Decimal("-10.01")),
    ("-12.50", Decimal("-12.50")),
    ("+40", Decimal("40.00")),
    (" 75 ", Decimal("75.00")),
    ("2147483647", Decimal("2147483647.00")),
    ("1,250.00", None),
    ("12.5 EUR", None),
    ("$40", None),
    ("--5", None),
    ("1.2.3", None),
    ("NaN?", None),
    ("abc", None),
    ("n/a", None),
    ("", None),
    ("75\n", None),
    ("99999999999999999999", None),
    (None, None),
]

ISO = [
    ("2023-06-05", dt.date(2023, 6, 5)),
    ("2023-6-5", dt.date(2023, 6, 5)),
    (" 2023-06-05 ", dt.date(2023, 6, 5)),
    ("2023-06-05T12:30:00", dt.date(2023, 6, 5)),
    ("2023-06-05 anything", dt.date(2023, 6, 5)),
    ("2023", dt.date(2023, 1, 1)),
    ("2023-06", dt.date(2023, 6, 1)),
    ("2023-02-30", None),
    ("1/2/2023", None),
    ("+2023-01-01", None),
    ("12023-01-01", None),
    ("2023/06/05", None),
    ("", None),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_day_first_dates(spark):
    got = _apply(spark, [v for v, _ in DATES], parse_ledger_date)
    assert got == [e for _, e in DATES]


def test_month_first_pattern_is_a_parameter(spark):
    got = _apply(spark, ["12/31/2023", "31/12/2023"], lambda c: parse_ledger_date(c, MONTH_FIRST))
    assert got == [dt.date(2023, 12, 31), None]


def test_amounts(spark):
    got = _apply(spark, [v for v, _ in AMOUNTS], parse_amount)
    assert got == [e for _, e in AMOUNTS]


def test_iso_dates(spark):
    got = _apply(spark, [v for v, _ in ISO], coerce_iso_date)
    assert got == [e for _, e in ISO]


def test_lower_type_keeps_blanks_and_unknown_values(spark):
    values = ["OUTGOING", "Incoming", " outgoing", "incoming ", "unknown", "refund", None]
    assert _apply(spark, values, lower_type) == ["outgoing", "incoming", " outgoing", "incoming ", "unknown", "refund", None]


def test_overlong_counts_characters_not_bytes(spark):
    values = ["ü" * 255, "ü" * 256, "a" * 256, None]
    assert _apply(spark, values, is_overlong) == [False, True, True, False]


@pytest.mark.parametrize(
    "pattern, shape",
    [("d/M/yyyy", r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), ("yyyy-MM-dd", r"\A[0-9]{4}\-[0-9]{1,2}\-[0-9]{1,2}\z")],
)
def test_pattern_shape(pattern, shape):
    assert pattern_shape(pattern) == shape


def test_csv_line_fields(spark):
    lines = ['a,"b,c",,d', "x,y,", 'u1,u1a1,u2,outgoing,1/2/2023,"1,250.00"', "one"]
    df = spark.createDataFrame([(v,) for v in lines], "line string").withColumn("f", split_fields("line"))
    rows = df.select(
        field_count("line").alias("n"), field_value(F.col("f"), 2).alias("second"), field_value(F.col("f"), 6).alias("sixth")
    ).collect()
    assert [tuple(r) for r in rows] == [(4, "b,c", None), (3, "y", None), (6, "u1a1", "1,250.00"), (1, None, None)]


def test_utc_days_ignore_the_session_time_zone(spark):
    from ledgerflow.functions import utc_day, utc_midnight

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 1, 30, tzinfo=dt.UTC),)], "ts timestamp")
        row = df.select(
            utc_day("ts").alias("day"),
            (F.col("ts") < utc_midnight(F.lit(dt.date(2024, 3, 2)), plus_days=1)).alias("before_next"),
            (F.col("ts") < utc_midnight(F.lit(dt.date(2024, 3, 2)))).alias("before_same"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.day == dt.date(2024, 3, 2)
    assert row.before_next and not row.before_same


def test_sizing_conf_scales_with_the_input():
    from ledgerflow.session import sizing_conf

    big = sizing_conf(100 * 10**12, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 << 20))
    assert sizing_conf(10**6, 8)["spark.sql.shuffle.partitions"] == "16"
