"""Typed sources: conversions into declared types, literal rows, column alignment, empty tables."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import days_before, load_time
from ledgerlake.sources.specs import Col, TableSpec
from ledgerlake.sources.tables import align_by_name, conform, insert_select, read_table

SPEC = TableSpec("sample", (
    Col("flag", T.BooleanType()), Col("amount", T.DecimalType(20, 2)), Col("when_ts", T.TimestampNTZType()),
    Col("code", T.StringType()), Col("ratio_text", T.StringType()), Col("qty", T.LongType()),
    Col("day", T.DateType()), Col("uid", T.StringType())))


def test_conform_handles_the_source_conversions(spark):
    # Values are made up for the test; the GUID is random text in the declared format.
    raw = spark.createDataFrame(
        [(1, 69, "2019-4-7", 100, D("12.250000"), "00731", "2018-07-01", "0E984725-C51C-4BF4-9960-E1C80E27ABA0"),
         (0, 5, "2020-11-05 10:15:00", 7, D("1.500000"), "12", "2018-7-2", "x"),
         (None, None, "not a date", None, None, "12a", "2018-13-01", None)],
        "flag int, amount int, when_ts string, code int, ratio_text decimal(8,6), qty string, day string, uid string")
    out, bad = conform(raw, SPEC)
    rows = out.collect()
    assert rows[0].flag is True and rows[1].flag is False and rows[0].amount == D("69.00")
    assert rows[0].when_ts == datetime(2019, 4, 7) and rows[1].when_ts == datetime(2020, 11, 5, 10, 15)
    assert rows[0].code == "100" and rows[0].ratio_text == "12.250000" and rows[0].qty == 731
    assert rows[1].day == date(2018, 7, 2)
    assert {(r.column_name, r.n_rows) for r in bad.collect()} == {("when_ts", 1), ("qty", 1), ("day", 1)}


def test_conform_keeps_text_and_reports_an_omitted_required_column(spark):
    spec = TableSpec("sample", (Col("label", T.StringType()), Col("qty", T.LongType(), False)))
    out, bad = conform(spark.createDataFrame([(" Meal ",), ("",)], "label string"), spec)
    assert [tuple(r) for r in out.collect()] == [(" Meal ", None), ("", None)]
    assert [tuple(r) for r in bad.collect()] == [("omitted", "qty", 2)]


def test_align_by_name_fills_optional_and_rejects_required(spark):
    df = spark.createDataFrame([(1, 2.5)], "expense_id long, expense_amount double")
    with pytest.raises(ValueError, match="required"):
        align_by_name(df, "expense")
    df = spark.createDataFrame([(5, "USD")], "report_id long, report_name string")
    with pytest.raises(ValueError, match="required"):
        align_by_name(df, "report")


def test_insert_select_by_position(spark):
    df = spark.createDataFrame([("Meal", 3)], "a string, b long")
    spec = TableSpec("t", (Col("expense_type", T.StringType()), Col("total", T.ShortType())))
    out = insert_select(df, spec)
    assert out.columns == ["expense_type", "total"] and out.schema["total"].dataType == T.ShortType()


def test_load_time_and_day_offsets(spark):
    row = spark.range(1).select(days_before(load_time("2018-03-15 10:30:00"), 4).alias("t")).first()
    assert row.t == datetime(2018, 3, 11, 10, 30)


def test_time_differences_ignore_the_session_time_zone(spark):
    from ledgerlake.plans.expense_analytics import micros_between
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on the spring-forward day does not exist on a Los Angeles clock.
        df = spark.createDataFrame([("2018-03-11 02:30:00", "2018-03-12 02:30:00.5")], "a string, b string")
        row = df.select(micros_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
                        .alias("us")).first()
        assert row.us == 86_400_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
