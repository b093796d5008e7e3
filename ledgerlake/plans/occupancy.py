"""Who is where during camp: people in a building at once, and students booked in overlapping sessions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.camp_reports import _sec, bookable_sessions, enrolments
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir
from ledgerlake.sources.sinks import write_version
from ledgerlake.sources.tables import read_table

# ---------------------------------------------------------------- people in a building

def building_peak_occupancy(schedule: DataFrame, student_schedule: DataFrame, room: DataFrame) -> DataFrame:
    """The most people in each building at one moment of each day, and the earliest such moment.

    The students and staff of a session are present from its start until just before its end. Whoever has
    several sessions in the building at once counts there once: each of their sessions only adds the time
    after the ones that began before it. What remains to be sorted per building and day is one number for
    each second at which somebody comes or goes.
    """
    housed = room.where("building_id IS NOT NULL").select("room_id", "building_id")
    sessions = bookable_sessions(schedule, "room_id").join(housed, "room_id")
    span = ["building_id", "class_date", "start_seconds", "end_seconds"]
    people = (sessions.join(enrolments(student_schedule), "schedule_id").select(*span, F.col("student_id").alias("person"))
              .union(sessions.select(*span, "staff_id")).where("person IS NOT NULL").distinct())
    earlier = (Window.partitionBy("building_id", "class_date", "person").orderBy("start_seconds", "end_seconds")
               .rowsBetween(Window.unboundedPreceding, -1))
    stays = (people.withColumn("start_seconds", F.greatest("start_seconds", F.max("end_seconds").over(earlier)))
             .where("start_seconds < end_seconds"))
    moves = F.array(F.struct(F.col("start_seconds").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end_seconds").alias("at"), F.lit(-1).alias("n")))
    by_second = (stays.select("building_id", "class_date", F.inline(moves)).groupBy("building_id", "class_date", "at").agg(F.sum("n").alias("n")))
    present = F.sum("n").over(Window.partitionBy("building_id", "class_date").orderBy("at"))
    peak = F.max(F.struct("present", (-F.col("at")).alias("before")))
    return (by_second.withColumn("present", present).groupBy("building_id", "class_date").agg(peak.alias("peak"))
            .select("building_id", "class_date", F.col("peak.present").alias("peak_people"), (-F.col("peak.before")).alias("peak_start")))


def building_peak_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    return building_peak_occupancy(*[read_table(spark, root, t) for t in ("schedule", "student_schedule", "room")])


BUILDING_PEAK_OCCUPANCY_SQL = f"""
WITH s AS (
  SELECT x.schedule_id, x.staff_id, r.building_id, x.class_date, {_sec('start_time')} AS b, {_sec('end_time')} AS e
  FROM schedule x JOIN room r ON r.room_id = x.room_id WHERE x.is_active AND r.building_id IS NOT NULL),
p AS (
  SELECT building_id, class_date, b, e, student_id AS person FROM s JOIN student_schedule USING (schedule_id) WHERE b < e
  UNION SELECT building_id, class_date, b, e, staff_id FROM s WHERE b < e AND staff_id IS NOT NULL),
counted AS (
  SELECT t.building_id, t.class_date, t.b, COUNT(DISTINCT p.person) AS n
  FROM (SELECT DISTINCT building_id, class_date, b FROM p) t
  JOIN p ON p.building_id = t.building_id AND p.class_date = t.class_date AND p.b <= t.b AND t.b < p.e
  GROUP BY t.building_id, t.class_date, t.b)
SELECT building_id, class_date, n AS peak_people, b AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY building_id, class_date ORDER BY n DESC, b) = 1
"""

ORACLE_CASES = [(building_peak_occupancy_job, BUILDING_PEAK_OCCUPANCY_SQL)]


# ---------------------------------------------------------------- overlapping sessions of students

_PLACE = ["class_date", "end_seconds", "schedule_id"]


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark what each student keeps, from enrolments in order of student, day and end.

    No kept session ends after the one at hand, so only the latest end among them can reach into it.
    """
    day, busy_until = None, 0
    for rows in batches:
        kept = []
        for student, date, start, end in zip(rows["student_id"], rows["class_date"], rows["start_seconds"], rows["end_seconds"]):
            if day != (student, date):
                day, busy_until = (student, date), 0
            kept.append(start >= busy_until)
            busy_until = end if kept[-1] else busy_until
        yield rows.assign(kept=kept)


def _move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find another session for what a student can't keep, from rows in order of student, kept ones first."""
    student, held, enrolled = None, None, None
    for rows in batches:
        moved = []
        for r in rows.itertuples(index=False):
            if student != r.student_id:
                student, held, enrolled = r.student_id, defaultdict(list), set(r.enrolled)
            if r.kept:
                held[r.class_date].append((r.start_seconds, r.end_seconds))
                continue
            new = next((o for o in (r.others if r.others is not None else ()) if o["schedule_id"] not in enrolled
                        and all(o["end_seconds"] <= b or o["start_seconds"] >= e for b, e in held[o["class_date"]])), None)
            if new is not None:
                held[new["class_date"]].append((new["start_seconds"], new["end_seconds"]))
            moved.append((r.student_id, r.schedule_id, None if new is None else new["schedule_id"]))
        yield pd.DataFrame(moved, columns=["student_id", "schedule_id", "new_schedule_id"]).astype("Int64")


def student_clash_plan(student_schedule: DataFrame, schedule: DataFrame) -> DataFrame:
    """``student_id, schedule_id, new_schedule_id`` for every enrolment that clashes with a kept one.

    Taking a day's sessions by their end keeps as many as possible. The others are moved, one by one, to the
    first session of the same class and year that the student isn't enrolled in and has time for; where there
    is none, ``new_schedule_id`` is NULL. Students are read as a sorted stream. Only clashing enrolments carry
    their class's sessions of the year, of which there is at most one for each day and start.
    """
    ensure_checkpoint_dir(schedule.sparkSession)
    sessions = (bookable_sessions(schedule).withColumn("year", F.year("class_date"))
                .select("class_id", "year", *_PLACE, "start_seconds"))
    rows = enrolments(student_schedule).join(sessions, "schedule_id").select("student_id", "class_id", "year", *_PLACE, "start_seconds")
    decided = (rows.repartition("student_id").sortWithinPartitions("student_id", *_PLACE)
               .mapInPandas(_keep, rows.schema.add("kept", "boolean")).checkpoint())
    clashing = decided.where("NOT kept")
    others = (sessions.join(clashing.select("class_id", "year").distinct(), ["class_id", "year"], "left_semi").groupBy("class_id", "year")
              .agg(F.sort_array(F.collect_list(F.struct(*_PLACE, "start_seconds"))).alias("others")))
    concerned = decided.join(clashing.select("student_id").distinct(), "student_id", "left_semi")
    enrolled = concerned.groupBy("student_id").agg(F.collect_set("schedule_id").alias("enrolled"))
    asked = (concerned.where("kept").withColumn("others", F.lit(None).cast(others.schema["others"].dataType))
             .unionByName(clashing.join(others, ["class_id", "year"], "left")).join(enrolled, "student_id"))
    return (asked.repartition("student_id").sortWithinPartitions("student_id", F.desc("kept"), *_PLACE)
            .mapInPandas(_move, "student_id long, schedule_id long, new_schedule_id long"))


def planned_enrolments(student_schedule: DataFrame, plan: DataFrame) -> DataFrame:
    """The enrolments after a plan: clashing ones are replaced, or gone where no session fits."""
    moved = plan.where("new_schedule_id IS NOT NULL").select("student_id", F.col("new_schedule_id").alias("schedule_id"))
    return enrolments(student_schedule).join(plan, ["student_id", "schedule_id"], "left_anti").unionByName(moved)


def student_clash_plan_job(spark: SparkSession, root: str) -> DataFrame:
    student_schedule, schedule = (read_table(spark, root, t) for t in ("student_schedule", "schedule"))
    folder = new_run_dir(spark, "enrolment_plan")
    plan = student_clash_plan(student_schedule, schedule)
    plan = spark.read.schema(plan.schema).parquet(write_version(plan, f"{folder}/moves"))
    write_version(planned_enrolments(student_schedule, plan), f"{folder}/student_schedule")
    return plan
