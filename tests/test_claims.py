"""Claim table, payment run, liability, repeated receipts and camp upkeep on a few made-up rows."""

from datetime import date, datetime
from decimal import Decimal as D

from ledgerlake.plans import camp_upkeep
from ledgerlake.sources.tables import from_rows

T = datetime(2018, 5, 10, 8, 0)


def _report(spark, rows):
    """Rows of (report_id, employee_id, expense_id, approved, paid, amount)."""
    return from_rows(spark, "report", [
        (i, f"r{i}", "p", emp, T, paid, approved, 0, True, True, "A. Approver" if approved else None,
         None if amount is None else D(amount), exp) for i, emp, exp, approved, paid, amount in rows])


def _employees(spark, n):
    return from_rows(spark, "employee", [(i, "F", "L", f"e{i}@example.test", True, 100 * i, D("1.00"), None)
                                         for i in range(1, n + 1)])


def _expenses(spark, rows):
    """Rows of (expense_id, amount, currency, deleted, transaction time)."""
    return from_rows(spark, "expense", [(i, deleted, "Taxi", 1, D(amount), cur, True, t)
                                        for i, amount, cur, deleted, t in rows])


def test_consent_coverage_needs_every_type(spark):
    day = date(2018, 7, 2)
    schedule = from_rows(spark, "schedule", [(i, cls, 1, 1, day, "9:00:00", "10:00:00", active, T, T)
                                             for i, cls, active in [(1, 5, True), (2, None, True), (3, 6, False)]])
    enrolled = from_rows(spark, "student_schedule", [(1, 1), (1, 1), (2, 1), (3, 2), (4, 3)])
    needs = from_rows(spark, "class_permission", [(5, 1), (5, 2), (5, 2)])
    held = from_rows(spark, "student_permission", [(1, 1, day, None, T, T), (1, 2, day, day, T, T),
                                                   (2, 1, day, None, T, T), (2, 2, date(2018, 7, 3), None, T, T)])
    out = camp_upkeep.session_consent_coverage(enrolled, schedule, needs, held).collect()
    assert [tuple(r) for r in out] == [(day, 3, 2, 2 / 3)]


def test_erasing_former_users_twice_changes_nothing(spark):
    old, new, cut = datetime(2016, 1, 1), datetime(2018, 2, 1), "2018-01-01"
    users = from_rows(spark, "camp_user", [(i, "pw", "u", "F", "L", True, new if i == 1 else old, None)
                                           for i in range(1, 7)])
    # 1 joined lately and is a child of 2; 3 attends a session and 4 teaches it; 5 is still employed; 6 left.
    student = from_rows(spark, "student", [(1, date(2008, 1, 1), 2, None, old, old)])
    staff = from_rows(spark, "staff", [(5, "1", date(2015, 1, 1), None, old, old), (6, "1", date(2015, 1, 1), date(2017, 12, 31), old, old)])
    schedule = from_rows(spark, "schedule", [(9, 1, 1, 4, date(2018, 1, 1), "9:00:00", "10:00:00", False, old, old)])
    others = (student, staff, schedule, from_rows(spark, "student_schedule", [(3, 9)]))
    once = camp_upkeep.erase_former_users(users, *others, cut)
    rows = {r.user_id: (r.pwd, r.first_name, r.last_name, r.is_active) for r in once.collect()}
    assert rows == {**{i: ("pw", "F", "L", True) for i in range(1, 6)}, 6: ("", "", "", False)}
    assert set(camp_upkeep.erase_former_users(once, *others, cut).collect()) == set(once.collect())


def test_missing_lookups_count_their_rows(spark):
    rooms = from_rows(spark, "room", [(i, "R", None, b, True, T, T) for i, b in enumerate([1, 7, 7, None])])
    known = spark.createDataFrame([(1,)], "building_id bigint")
    assert [tuple(r) for r in camp_upkeep.missing_lookups("room", rooms, "building_id", known).collect()] == [
        ("room", "building_id", 7, 2)]


def test_enrolment_without_a_student_has_no_consent(spark):
    from ledgerlake.plans.camp_reports import sessions_without_consent
    day = date(2018, 7, 2)
    schedule = from_rows(spark, "schedule", [(1, 5, 1, 1, day, "9:00:00", "10:00:00", True, T, T)])
    enrolled = from_rows(spark, "student_schedule", [(None, 1), (1, 1), (2, 1)])
    held = from_rows(spark, "student_permission", [(1, 1, day, None, T, T), (2, 1, None, None, T, T), (None, 1, day, None, T, T)])
    assert {tuple(r) for r in sessions_without_consent(enrolled, schedule, held).collect()} == {(None, 1, day), (2, 1, day)}
