"""Hand-worked results of the five reports on the small expense fixture."""

from datetime import timedelta
from decimal import Decimal as D

import pytest

import expense_fixture as fx
from ledgerlake.plans import expense_reports as er


@pytest.fixture(scope="module")
def model(spark):
    return fx.build(spark)


def test_spend_by_cost_center_window(model):
    out = er.spend_by_cost_center(model["report"], model["employee"], fx.T - timedelta(days=5), fx.T)
    assert {(r.cost_center, r.spent) for r in out.collect()} == {
        (200, D("332.00")), (300, D("275.50")), (400, D("69.60"))}


def test_spend_by_cost_center_single_instant(model):
    t = fx.T - timedelta(days=2)
    out = er.spend_by_cost_center(model["report"], model["employee"], t, t)
    assert {(r.cost_center, r.spent) for r in out.collect()} == {(300, D("275.50")), (400, D("69.60"))}


def test_spend_by_cost_center_reversed_and_null(model):
    assert er.spend_by_cost_center(model["report"], model["employee"], fx.T, fx.T - timedelta(days=5)).count() == 0
    with pytest.raises(ValueError):
        er.spend_by_cost_center(model["report"], model["employee"], None, fx.T)


def test_spend_total_equals_sum_of_qualifying_reports(model):
    out = er.spend_by_cost_center(model["report"], model["employee"], fx.T - timedelta(days=9), fx.T)
    total = sum(r.spent for r in out.collect())
    expected = sum(D(a) for _, _, _, approved, a, _ in fx.REPORTS if approved)
    assert total == expected


def test_convert_currency(model):
    rows = {r.expense_id: r.expense_amount for r in er.convert_currency(model["expense"]).collect()}
    assert len(rows) == 10
    assert rows[2] == D("25.5200") and rows[3] == D("359.6000")
    assert rows[4] == D("0.5760") and rows[8] == D("0.4350")
    assert rows[6] == D("64.0000") and rows[1] == D("18.4000")


def test_unapproved_expenses(model):
    out = er.unapproved_expenses(model["expense"], model["report"], model["employee"]).collect()
    assert len(out) == 3
    assert {r.report_name for r in out} == {f"report {i}" for i in (1, 7, 9)}
    assert all(r.employee.startswith("First") and " Last" in r.employee for r in out)


def test_frequent_categories(model):
    out = {(r.expense_type, r.total) for r in er.frequent_categories(model["expense"]).collect()}
    assert out == {("Taxi", 3), ("Lodging", 2)}


def test_frequent_categories_strict_pads(model):
    out = {(r.expense_type, r.total) for r in er.frequent_categories_strict(model["expense"]).collect()}
    assert out == {("Taxi".ljust(20), 3), ("Lodging".ljust(20), 2)}


def test_employee_reimbursements(model):
    rep, emp = model["report"], model["employee"]
    two = er.employee_reimbursements(rep, emp, fx.T - timedelta(days=5), fx.T, 2).collect()
    assert sorted(r.reimbursement for r in two) == [D("0.00"), D("22.00")]
    six = er.employee_reimbursements(rep, emp, fx.T - timedelta(days=9), fx.T, 6).collect()
    assert sorted(r.reimbursement for r in six) == [D("0.00"), D("0.00"), D("60.00")]
    assert er.employee_reimbursements(rep, emp, None, fx.T, 2).count() == 0


def test_employee_reimbursements_strict(model):
    rep, emp = model["report"], model["employee"]
    two = er.employee_reimbursements_strict(rep, emp, fx.T - timedelta(days=5), fx.T, 2).collect()
    assert {r.employee_id for r in two} == {"2    "} and all(len(r.report_purpose) == 25 for r in two)
    with pytest.raises(Exception, match="report_purpose longer than 25"):
        er.employee_reimbursements_strict(rep, emp, fx.T - timedelta(days=5), fx.T, 6).collect()


def test_strict_categories_fail_on_wide_label(spark):
    from ledgerlake.sources.tables import from_rows
    from datetime import datetime
    wide = "A category name wider than twenty"
    df = from_rows(spark, "expense", [(i, False, wide, 1, D("1.00"), "USD", True, datetime(2018, 1, 1))
                                      for i in range(2)])
    with pytest.raises(Exception, match="expense_type longer than 20"):
        er.frequent_categories_strict(df).collect()


def test_folded_categories_merge_case_and_trailing_blanks(spark):
    from ledgerlake.sources.tables import from_rows
    from datetime import datetime
    cats = ["Meal", "meal", "Meal ", " Meal", "Meals", None, None]
    df = from_rows(spark, "expense", [(i, False, c, 1, D("1.00"), "USD", True, datetime(2018, 1, 1))
                                      for i, c in enumerate(cats)])
    out = {(r.expense_type, r.total) for r in er.frequent_categories_folded(df).collect()}
    assert out == {("Meal", 3)}
    exact = {(r.expense_type, r.total) for r in er.frequent_categories(df).collect()}
    assert exact == set()
