"""Stored layouts: periods read few files, changes rewrite few buckets, bucketed tables join without an exchange."""

import uuid

from pyspark.sql import functions as F

from ledgerlake.plans.expense_reports import spend_by_cost_center
from ledgerlake.plans.governance import update_stored_employees
from ledgerlake.sources import layouts
from ledgerlake.sources.tables import read_table

START, END = "2017-01-01 00:00:00", "2018-01-01 00:00:00"


def test_a_period_is_read_from_its_months(spark, small_root, scratch):
    report, employee = (read_table(spark, small_root, t) for t in ("report", "employee"))
    layouts.write_by_month(report, f"{scratch}/report", "creation_date")
    period = layouts.read_period(spark, f"{scratch}/report", "report", "creation_date", START, END)
    found = spend_by_cost_center(period, employee, START, END)
    assert sorted(found.collect()) == sorted(spend_by_cost_center(report, employee, START, END).collect())
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if layouts.MONTH in line)
    assert f"PartitionFilters: [isnotnull({layouts.MONTH}" in scan
    months = period.select(F.input_file_name().alias("f")).distinct().collect()
    assert {m.f.split(f"{layouts.MONTH}=")[1][:4] for m in months} <= {"2017", "2018"}


def test_a_change_rewrites_only_its_buckets(spark, small_root, scratch):
    employee, report, store = read_table(spark, small_root, "employee"), read_table(spark, small_root, "report"), f"{scratch}/employee"
    layouts.write_by_key(employee, store, "employee", n_buckets=16)
    files = lambda: {r.f for r in spark.read.parquet(store).select(F.input_file_name().alias("f")).distinct().collect()}
    before, few = files(), F.col("employee_id").isin(1, 2, 3)
    decision, rewritten = update_stored_employees(spark, store, report, few, {"cost_center": F.lit(77)})
    assert decision.accepted and 1 <= rewritten <= 3 and len(before - files()) == rewritten
    want = employee.withColumn("cost_center", F.when(few, 77).otherwise(F.col("cost_center")))
    assert sorted(layouts.read_by_key(spark, store, "employee").collect(), key=str) == sorted(want.collect(), key=str)

    after = files()
    for refused in ({"employee_given_budget": F.lit(1)}, {"employee_id": F.lit(5)}, {"last_name": F.lit(None)}):
        assert not update_stored_employees(spark, store, report, few, refused)[0].accepted
    assert update_stored_employees(spark, store, report, F.lit(False), {"cost_center": F.lit(1)})[1] == 0 and files() == after


def test_bucketed_tables_join_without_an_exchange(spark, small_root, scratch):
    plain = {name: read_table(spark, small_root, name) for name in ("report", "expense")}
    names = {name: f"{name}_{uuid.uuid4().hex}" for name in plain}
    stored = {name: layouts.save_bucketed(rows, names[name], f"{scratch}/{name}", "expense_id", 8) for name, rows in plain.items()}

    def joined(tables):
        return tables["report"].join(tables["expense"].hint("merge"), "expense_id").select("report_id", "expense_amount")

    plans = [joined(tables)._jdf.queryExecution().executedPlan().toString() for tables in (stored, plain)]
    assert ["Exchange" in plan for plan in plans] == [False, True]
    assert sorted(joined(stored).collect(), key=str) == sorted(joined(plain).collect(), key=str)
    for table in names.values():
        spark.sql(f"DROP TABLE {table}")
