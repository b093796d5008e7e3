"""Freeing students from clashing sessions, and loads that keep what is sound."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import norm
from ledgerlake.plans import occupancy
from ledgerlake.plans.camp_reports import bookable_sessions, student_double_bookings
from ledgerlake.sources.tables import read_table


def clashes(a, b):
    return a.class_date == b.class_date and a.start_seconds < b.end_seconds and b.start_seconds < a.end_seconds


@pytest.mark.parametrize("name", ["small_root", "odd_root"])
def test_clash_plan_equals_planning_one_by_one(spark, name, request):
    root = request.getfixturevalue(name)
    order = lambda s: (s.class_date, s.end_seconds, s.schedule_id)
    pairs, schedule = read_table(spark, root, "student_schedule"), read_table(spark, root, "schedule")
    sessions = {s.schedule_id: s for s in bookable_sessions(schedule).collect()}
    students, want = defaultdict(set), []
    for e in pairs.collect():
        students[e.student_id].add(e.schedule_id)
    for student, enrolled in students.items():
        held, left = [], []
        for s in sorted((sessions[i] for i in enrolled if i in sessions), key=order):
            (left if any(clashes(s, h) for h in held) else held).append(s)
        for s in left:
            fits = [o for o in sessions.values() if o.class_id == s.class_id is not None and o.class_date.year == s.class_date.year
                    and o.schedule_id not in enrolled and not any(clashes(o, h) for h in held)]
            new = min(fits, key=order, default=None)
            held += [new] if new else []
            want.append((student, s.schedule_id, new and new.schedule_id))
    plan = occupancy.student_clash_plan(pairs, schedule).checkpoint()
    assert Counter(map(tuple, plan.collect())) == Counter(want)
    assert student_double_bookings(occupancy.planned_enrolments(pairs, plan), schedule).isEmpty()


def test_students_move_to_the_first_session_they_have_time_for(spark):
    schedule = spark.createDataFrame(
        [(1, 5, "09:00:00", "10:00:00", 1), (2, 5, "9:30:00", "10:30:00", 1), (3, 5, "09:15:00", "11:00:00", 2),
         (4, 5, "10:00:00", "11:00:00", 1), (5, 6, "09:00:00", "10:00:00", 1), (6, 5, "09:45:00", "12:00:00", None)],
        "schedule_id long, day int, start_time string, end_time string, class_id long").select(
        "*", F.make_date(F.lit(2018), F.lit(7), "day").alias("class_date"), F.lit(True).alias("is_active"))
    pairs = spark.createDataFrame([(7, i) for i in (1, 2, 3, 6, 6)] + [(8, 1), (8, 99)], "student_id long, schedule_id long")
    assert sorted(map(tuple, occupancy.student_clash_plan(pairs, schedule).collect())) == [(7, 2, 4), (7, 3, None), (7, 6, None)]
