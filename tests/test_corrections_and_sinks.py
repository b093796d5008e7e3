"""Correction merge laws, versioned tables, append by name and checks against stored rows."""

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.plans.corrections import merge_report_corrections, merge_reports, resolve_reports
from ledgerlake.sources.models import EXPENSE
from ledgerlake.sources.sinks import append_by_name, current_path
from ledgerlake.sources.tables import from_rows, read_table


def _report(rid, approve_by=None, approve_date=None, purpose="p", amount="1.00"):
    return (rid, f"r{rid}", purpose, 1, datetime(2018, 1, 1), None, approve_date, 0, None, True, approve_by,
            D(amount), 10)


def test_most_complete_approval_wins_then_greatest_row(spark):
    rows = [_report(1), _report(1, "A", datetime(2018, 1, 3)), _report(1, "A"),           # approval fields decide
            _report(2, purpose="a"), _report(2, purpose="b"), _report(2, purpose=None),  # then the greatest row
            _report(3), _report(3)]                                                      # copies collapse
    out = {r.report_id: r for r in resolve_reports(from_rows(spark, "report", rows)).collect()}
    assert out[1].approve_date == datetime(2018, 1, 3) and out[1].approve_by == "A"
    assert out[2].report_purpose == "b" and len(out) == 3


def test_merge_is_idempotent_and_order_free(spark, small_root, scratch):
    feed = read_table(spark, small_root, "report")
    first, second = feed.where(F.col("report_id") % 2 == 0), feed.where(F.col("report_id") % 2 == 1)
    whole = bag(merge_reports(None, feed).collect())
    assert bag(merge_reports(merge_reports(None, first), second).collect()) == whole
    assert bag(merge_reports(merge_reports(None, second), first).collect()) == whole
    once = merge_report_corrections(spark, feed, f"{scratch}/keyed")
    path = current_path(spark, f"{scratch}/keyed")
    twice = merge_report_corrections(spark, feed, f"{scratch}/keyed")
    assert bag(once.collect()) == bag(twice.collect()) == whole
    assert current_path(spark, f"{scratch}/keyed") != path


def test_append_by_name_round_trip(spark, scratch):
    path = f"{scratch}/expense"
    first = spark.createDataFrame([(1, "Meal", 1, D("2.50"), "USD", True, datetime(2018, 1, 1))],
                                  "expense_id long, expense_category string, attendees_count int, "
                                  "expense_amount decimal(20,2), expense_currency string, receipt_attach boolean, "
                                  "transaction_date timestamp_ntz")
    append_by_name(first.select(*reversed(first.columns)), path, EXPENSE)
    append_by_name(first.withColumn("expense_id", F.lit(2).cast("long")), path, EXPENSE)
    stored = spark.read.schema(EXPENSE.schema).parquet(path)
    rows = sorted(stored.collect(), key=lambda r: r.expense_id)
    assert [r.expense_id for r in rows] == [1, 2] and all(r.is_deleted_flag is None for r in rows)
    assert rows[0].expense_amount == D("2.50") and stored.columns == EXPENSE.names
