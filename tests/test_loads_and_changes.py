"""Checked loads, guarded changes and one injected violation per integrity rule."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import expense_fixture as fx
from ledgerlake.operators.changes import Change, deactivate, guarded_delete, guarded_update
from ledgerlake.plans import governance
from ledgerlake.sources.tables import from_rows


@pytest.fixture(scope="module")
def model(spark):
    return fx.build(spark)


def _counts(df):
    return {(r.table_name, r.rule, r.column_name): r.n_rows for r in df.collect()}


def test_budget_update_refused_even_on_no_rows(model):
    for where in (F.col("is_active_flag") == F.lit(False), F.lit(False), F.lit(None).cast("boolean")):
        decision, table, stats = guarded_update(model["employee"], where,
                                                {"employee_given_budget": F.col("employee_given_budget")})
        assert not decision.accepted and "employee_given_budget" in decision.reason
        assert stats.first().n_changed == 0
        assert table is model["employee"]


def test_cost_center_update_applies(model):
    decision, table, stats = guarded_update(model["employee"], F.col("employee_id") == 6,
                                            {"cost_center": F.lit(4100)})
    assert decision.accepted
    rows = {r.employee_id: r.cost_center for r in table.collect()}
    assert rows[6] == 4100 and rows[2] == 200 and len(rows) == 9
    assert stats.first().n_matched == 1 and stats.first().n_changed == 1


def test_budget_update_job_reports_refusal(spark, small_root):
    row = governance.guarded_budget_update_job(spark, small_root).first()
    inactive = spark.read.parquet(f"{small_root}/employee.parquet").where("is_active_flag = false").count()
    assert row.accepted is False and row.n_matched == inactive and row.n_changed == 0


def test_changes_made_one_after_the_other_all_last(spark, model, scratch):
    emp, rep = model["employee"], model["report"]
    governance.update_employees(spark, emp, rep, F.col("employee_id") == 2, {"cost_center": F.lit(900)}, scratch)
    governance.update_employees(spark, emp, rep, F.col("employee_id") == 3, {"cost_center": F.lit(901)}, scratch)
    out = {r.employee_id: r for r in governance.retire_unreferenced_employees(spark, emp, rep, scratch).collect()}
    assert (out[2].cost_center, out[3].cost_center, out[6].cost_center) == (900, 901, 400)
    assert {k for k, r in out.items() if not r.is_active_flag} == {1, 4, 5, 9}


@pytest.mark.parametrize("assignments,rule", [
    ({"last_name": F.lit}, "required"), ({"employee_id": lambda _: F.lit(5)}, "key"),
    ({"employee_id": lambda _: F.lit(77)}, "reference")])
def test_update_that_breaks_a_table_rule_is_refused(spark, model, scratch, assignments, rule):
    values = {c: make(None) for c, make in assignments.items()}
    decision, table = governance.update_employees(spark, model["employee"], model["report"], F.col("employee_id") == 2,
                                                  values, scratch)
    row = decision.first()
    assert (row.accepted, row.n_matched, row.n_changed) == (False, 1, 0) and rule in row.reason
    assert table is model["employee"]


def test_series_of_changes_keeps_the_accepted_ones(spark, model, scratch):
    one = F.col("employee_id") == 1                   # no report refers to employee 1
    changes = [Change(F.col("cost_center") == 400, {"cost_center": F.lit(450)}),
               Change(F.col("cost_center") == 450, {"first_name": F.lit(None)}),
               Change(one, {"employee_id": F.lit(50)}),
               Change(F.lit(False), {"employee_given_budget": F.lit(1)}),
               Change(one),
               Change(F.col("employee_id") == 50),
               Change(F.col("employee_id") == 2)]
    out = governance.apply_employee_changes(spark, model["employee"], model["report"], changes, scratch)
    assert [tuple(r) for r in out.orderBy("change_no").collect()] == [
        (1, 2, True, None), (2, 2, False, "required"), (3, 1, True, None), (4, 0, False, "protected"),
        (5, 0, True, None), (6, 1, False, "delete"), (7, 1, False, "reference")]
    stored = {r.employee_id: r for r in governance.current_employees(spark, model["employee"], scratch).collect()}
    assert set(stored) == {50, *range(2, 10)} and stored[6].cost_center == 450 and stored[6].first_name == "First6"


def test_delete_guard(model):
    emp, rep = model["employee"], model["report"]
    d, _ = guarded_delete(emp, F.col("employee_id") == 9, ["employee_id"], rep, ["employee_id"])
    r = d.first()
    assert (r.accepted, r.n_matched, r.n_referenced) == (False, 1, 0)
    d, _ = guarded_delete(emp, F.col("employee_id") == 6, ["employee_id"], rep, ["employee_id"])
    r = d.first()
    assert (r.accepted, r.n_matched, r.n_referenced) == (False, 1, 1)
    d, survivors = guarded_delete(emp, F.col("employee_id") == 999, ["employee_id"], rep, ["employee_id"])
    r = d.first()
    assert (r.accepted, r.n_matched) == (True, 0) and survivors.count() == 9


def test_deactivate_keeps_rows(model):
    keys = model["employee"].where("employee_id = 6").select("employee_id")
    out = deactivate(model["employee"], keys, ["employee_id"], "is_active_flag").collect()
    assert len(out) == 9
    assert {r.employee_id for r in out if not r.is_active_flag} == {4, 6}


def test_deactivate_unreferenced_law(model):
    out = governance.deactivate_unreferenced_employees(model["employee"], model["report"])
    before = {r.employee_id: r.is_active_flag for r in model["employee"].collect()}
    after = {r.employee_id: r.is_active_flag for r in out.collect()}
    assert len(after) == len(before)
    assert not any((not before[k]) and after[k] for k in before)
    assert {k for k, v in after.items() if not v} == {1, 4, 5, 9}


def _camp_rows(spark):
    # Made-up camp records for the test; one row per table is enough to exercise every reference.
    ts = datetime(2018, 1, 1, 9, 0)
    day = datetime(2018, 7, 2).date()
    guid = "0E984725-C51C-4BF4-9960-E1C80E27ABA0"
    return {
        "camp_user": from_rows(spark, "camp_user", [(1, "pw1", guid, "Ana", "Lee", True, ts, ts),
                                                    (2, "pw2", guid.replace("0E98", "1E98"), "Bo", "Kim", True, ts, ts),
                                                    (3, "pw3", guid.replace("0E98", "2E98"), "Cy", "Ng", True, ts, ts)]),
        "room": from_rows(spark, "room", [(10, "Lab", None, None, True, ts, ts)]),
        "student": from_rows(spark, "student", [(1, datetime(2008, 2, 29).date(), 3, None, ts, ts)]),
        "staff": from_rows(spark, "staff", [(2, " 555-0100", datetime(2017, 1, 1).date(), None, ts, ts)]),
        "schedule": from_rows(spark, "schedule", [(100, 7, 10, 2, day, "9:30:00", "10:45:00", True, ts, ts)]),
        "student_schedule": from_rows(spark, "student_schedule", [(1, 100)]),
        "student_payment": from_rows(spark, "student_payment", [(1, 1, day, day, "2018", ts, ts)]),
        "student_permission": from_rows(spark, "student_permission", [(1, 2, day, None, ts, ts)]),
    }


def test_employee_delete_job_counts(spark, small_root):
    from helpers import duck_for
    row = governance.guarded_employee_delete_job(spark, small_root).first()
    con = duck_for(small_root)
    matched = con.execute("SELECT COUNT(*) FROM employee WHERE is_active_flag = FALSE").fetchone()[0]
    referenced = con.execute(
        "SELECT COUNT(DISTINCT e.employee_id) FROM employee e JOIN report r ON r.employee_id = e.employee_id "
        "WHERE e.is_active_flag = FALSE").fetchone()[0]
    assert (row.accepted, row.n_matched, row.n_referenced) == (matched == 0, matched, referenced)
    assert row.reason
