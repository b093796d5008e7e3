"""A small expense model made up for the tests: 9 employees, 10 expenses, 4 exceptions, 9 reports.

It holds one case of each kind the reports tell apart: converted and unknown currencies, an empty category,
categories that occur once and more often, an inactive employee, purposes wider than their strict width.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

from ledgerlake.sources.tables import from_rows

T = datetime(2021, 9, 8, 14, 5, 0)

INACTIVE = 4
COST_CENTERS = [100, 200, 200, 300, 300, 400, 400, 100, 500]

EXPENSES = [
    ("Taxi", "18.40", "USD"), ("Taxi", "22.00", "EUR"), ("Lodging", "310.00", "EUR"), ("Taxi", "9.60", "INR"),
    ("Lodging", "275.50", "USD"), ("Books", "64.00", "GBP"), ("", "15.00", "USD"), ("Parking", "7.25", "INR"),
    ("Taxi fares", "33.00", "USD"), ("Visa fees", "120.00", "USD"),
]

# report_id: (employee_id, expense_id, days before T, approved, reimbursement, purpose length)
REPORTS = [
    (2, 1, 0, False, "0.00", 12), (3, 3, 1, True, "310.00", 20), (4, 5, 2, True, "275.50", 24),
    (6, 6, 2, True, "60.00", 25), (7, 4, 2, True, "9.60", 30), (2, 2, 3, True, "22.00", 18),
    (6, 8, 3, False, "0.00", 40), (8, 9, 6, True, "33.00", 10), (6, 7, 9, False, "0.00", 22),
]

EXCEPTION_EXPENSES = [3, 6, 6, 8]


def purpose(n: int, i: int) -> str:
    text = f"purpose {i} " + "x" * n
    return text[:n]


def build(spark):
    employee = from_rows(spark, "employee", [
        (i + 1, f"First{i + 1}", f"Last{i + 1}", f"p{i + 1}@example.test", i + 1 != INACTIVE, cc,
         D("10000.00"), None if i == 0 else 1)
        for i, cc in enumerate(COST_CENTERS)])
    expense = from_rows(spark, "expense", [
        (i + 1, i + 1 == 5, cat, 1, D(amount), cur, True, T - timedelta(days=30))
        for i, (cat, amount, cur) in enumerate(EXPENSES)])
    exception = from_rows(spark, "expense_exception", [
        ("E1", f"message {i}", "High" if i % 2 else "low", x) for i, x in enumerate(EXCEPTION_EXPENSES)])
    report = from_rows(spark, "report", [
        (i + 1, f"report {i + 1}", purpose(plen, i + 1), emp, T - timedelta(days=days), None,
         T if approved else None, 0, True, True, "A. Approver" if approved else None, D(amount), exp)
        for i, (emp, exp, days, approved, amount, plen) in enumerate(REPORTS)])
    return {"employee": employee, "expense": expense, "expense_exception": exception, "report": report}
