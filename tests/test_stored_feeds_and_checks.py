"""Streams over tables of part files, camp checks, reconciliation and narrowing, with rows worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import approval_model, expense_reports, integrity_checks
from ledgerlake.sources.models import ALL_SPECS, CAMP_FEED, EXPENSE_MODEL
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs

NOW = dt.datetime(2018, 1, 1)


def test_streams_read_a_folder_of_part_files_like_one_file(spark, small_root, scratch):
    for name in ("expense_exception", "student_schedule"):
        read_table(spark, small_root, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_exception_counts_job, jobs.stream_session_enrolments_job):
        one, many = (sorted(job(spark, root).collect(), key=str) for root in (small_root, scratch))
        assert one == many and one


def _frames(spark, **rows):
    return {t.name: spark.createDataFrame(rows.get(t.name, []), t.schema) for t in CAMP_FEED.tables}


def test_camp_formats_and_session_key(spark):
    def session(i, start):
        return (i, 5, None, None, dt.date(2017, 6, 1), start, "11:00:00", True, NOW, NOW)
    guid = "0A1B2C3D-0000-1111-2222-333344445555"
    users = [(i, "pw", uid, "A", "B", True, NOW, NOW) for i, uid in enumerate([guid, guid.lower(), "no-guid"])]
    payments = [(1, 1, None, dt.date(2017, 5, 1), year, NOW, NOW) for year in ("2017", "2017 ", " 17")]
    frames = _frames(spark, camp_user=users, student_payment=payments,
                     schedule=[session(1, "9:30:00"), session(2, "09:30:00"), session(3, "9:31:00"), session(4, "25:00:00")])
    found = {(r.table_name, r.rule, r.column_name): r.n_rows for r in integrity_checks.camp_domain_violations(frames).collect()}
    assert found == {("camp_user", "format", "uid"): 1, ("student_payment", "format", "camp_year"): 1,
                     ("schedule", "format", "start_time"): 1}
    keys = {(r.table_name, r.rule): r.n_rows for r in integrity_checks.camp_key_violations(frames).collect()}
    assert keys["schedule", "unique"] == 2


def test_a_table_without_key_has_as_many_keys_as_distinct_rows(spark):
    frames = {t.name: spark.createDataFrame([], t.schema) for t in EXPENSE_MODEL.tables}
    rows = [("A", "m", "low", None), ("A", "m", "low", None), ("A", "m", "low", 1)]
    frames["expense_exception"] = spark.createDataFrame(rows, ALL_SPECS["expense_exception"].schema)
    found = {r.table_name: tuple(r)[1:] for r in integrity_checks.reconcile_counts(frames, EXPENSE_MODEL).collect()}
    assert found["expense_exception"] == (3, 2, 2, False)


def test_narrowing_fails_whatever_is_read_of_the_result(spark):
    wide = spark.createDataFrame([(1, "a category far too wide for its column")] * 2, "expense_id long, expense_category string")
    with pytest.raises(Exception, match="expense_type longer than 20"):
        expense_reports.frequent_categories_strict(wide).count()


def test_every_report_without_an_approval_date_is_scored(spark, small_root):
    report = read_table(spark, small_root, "report")
    scored = approval_model.approval_likelihood_model_job(spark, small_root)
    pending = approval_model.resolve_reports(report).where(F.col("approve_date").isNull())
    assert scored.count() == pending.count() == scored.select("report_id").distinct().count() > 0


def _exchanged_columns(spark, query):
    """All columns that a query's shuffles carry when no side of a join is small enough to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = query()._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(setting, before)
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan))))


def test_rule_checks_shuffle_keys_and_findings_only(spark):
    frames = {t.name: spark.createDataFrame([], t.schema) for t in EXPENSE_MODEL.tables}
    carried = _exchanged_columns(spark, lambda: integrity_checks.expense_integrity_violations(frames))
    assert {"report_id", "expense_id"} <= carried and not carried & {"report_name", "report_purpose", "exception_message", "approve_by"}
