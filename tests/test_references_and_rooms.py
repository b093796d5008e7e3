"""Deletes that respect every reference, the repaired timetable and session notices."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for
from ledgerlake.operators.references import delete_unreferenced
from ledgerlake.plans import camp_upkeep
from ledgerlake.sources.models import ALL_SPECS
from ledgerlake.sources.tables import read_table


def _camp(spark, **rows):
    """Camp tables with only the named columns filled."""
    frames = {}
    for name in camp_upkeep.CAMP_TABLES:
        given = spark.createDataFrame(rows[name][1], rows[name][0]) if name in rows else spark.createDataFrame([], "x int")
        frames[name] = given.select(*[(F.col(c.name) if c.name in given.columns else F.lit(None)).cast(c.dtype).alias(c.name)
                                      for c in ALL_SPECS[name].columns])
    return frames


def test_rows_go_only_when_no_table_needs_them(spark):
    frames = _camp(spark, camp_user=("user_id int", [(i,) for i in range(1, 8)]),
                   student=("student_id int, primary_parent_id int, secondary_parent_id int", [(1, 2, 2), (3, None, 99)]),
                   staff=("staff_id int", [(4,)]), room=("room_id int, building_id int", [(10, 1), (11, 1), (12, 1)]),
                   schedule=("schedule_id int, room_id int, staff_id int", [(100, 10, 4), (101, 11, None)]))
    ids = {name: spark.createDataFrame([(i,) for i in values], f"{key} int") for name, key, values in (
        ("camp_user", "user_id", (1, 2, 4, 5)), ("room", "room_id", (10, 11, 12)), ("schedule", "schedule_id", (101,)))}
    remaining, decisions = delete_unreferenced(frames, ids)
    found = {(r.table_name, r.row_id): (r.n_references, r.deleted) for r in decisions.collect()}
    assert found == {("camp_user", 1): (1, False), ("camp_user", 2): (1, False), ("camp_user", 4): (1, False), ("camp_user", 5): (0, True),
                     ("room", 10): (1, False), ("room", 11): (0, True), ("room", 12): (0, True), ("schedule", 101): (0, True)}
    assert sorted(r.user_id for r in remaining["camp_user"].collect()) == [1, 2, 3, 4, 6, 7]
    assert [r.room_id for r in remaining["room"].collect()] == [10]


def test_a_second_purge_deletes_nothing(spark, small_root):
    remaining, decisions = camp_upkeep.purge_inactive({name: read_table(spark, small_root, name) for name in camp_upkeep.CAMP_TABLES})
    found = decisions.collect()
    again = camp_upkeep.purge_inactive({name: rows.checkpoint() for name, rows in remaining.items()})[1].collect()
    assert sorted(again) == sorted(r for r in found if not r.deleted) and any(r.deleted for r in found)


def test_notices_match_sql(spark, small_root):
    assert assert_same_rows(camp_upkeep.schedule_notifications_job(spark, small_root), duck_for(small_root), camp_upkeep.SCHEDULE_NOTIFICATIONS_SQL)


def test_a_later_load_time_changes_only_the_status(spark, small_root):
    tables = [read_table(spark, small_root, n) for n in ("schedule", "student_schedule", "student", "camp_user")]
    early, late = (camp_upkeep.schedule_notifications(*tables, now)[0] for now in ("2017-01-01 00:00:00", "2030-01-01 00:00:00"))
    assert sorted(early.drop("notify_status").collect()) == sorted(late.drop("notify_status").collect())
    assert late.where("notify_status").count() == late.count() > early.where("notify_status").count()
