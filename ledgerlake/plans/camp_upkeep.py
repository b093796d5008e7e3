"""Upkeep of the camp records: missing lookups, consents that sessions need, former users' data, inactive rows, notices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import days_before, load_time
from ledgerlake.functions.timeofday import is_valid_time, time_interval
from ledgerlake.operators.keys import assign_ids
from ledgerlake.operators.references import delete_unreferenced
from ledgerlake.plans.camp_reports import _sec, enrolments, uncovered_days
from ledgerlake.session import new_run_dir
from ledgerlake.sources.models import CAMP_USER, NOTIFICATIONS
from ledgerlake.sources.sinks import append_by_name, write_version
from ledgerlake.sources.tables import create_table, read_table

# Lookup values without a stored table: payments are 1 (paid) or 2 (not paid); there are consent types 1 to 5.
PAYMENT_STATUSES = (1, 2)
CONSENT_TYPES = (1, 2, 3, 4, 5)


def missing_lookups(name: str, rows: DataFrame, column: str, known: DataFrame | tuple[int, ...]) -> DataFrame:
    """Values of ``column`` that ``known`` (the lookup's ids) lacks, with the rows that carry them.

    Rows are counted per value first, so only distinct values meet the lookup table.
    """
    used = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    if isinstance(known, tuple):
        missing = used.where(~F.col("missing_id").isin(*known))
    else:
        missing = used.join(known.toDF("missing_id"), "missing_id", "left_anti")
    return missing.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "n_rows")


def missing_camp_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    """Buildings, classes, payment statuses and consent types that camp rows name but that do not exist."""
    lookups = [("room", "building_id", read_table(spark, root, "building").select("building_id")),
               ("schedule", "class_id", read_table(spark, root, "camp_class").select("class_id")),
               ("student_payment", "payment_status_id", PAYMENT_STATUSES),
               ("student_permission", "permission_type_id", CONSENT_TYPES)]
    return reduce(DataFrame.unionByName, [
        missing_lookups(name, read_table(spark, root, name), column, known) for name, column, known in lookups])


MISSING_CAMP_LOOKUPS_SQL = """
SELECT 'room' AS table_name, 'building_id' AS column_name, building_id AS missing_id, COUNT(*) AS n_rows
FROM room WHERE building_id NOT IN (SELECT building_id FROM building) GROUP BY building_id
UNION ALL SELECT 'schedule', 'class_id', class_id, COUNT(*)
FROM schedule WHERE class_id NOT IN (SELECT class_id FROM camp_class) GROUP BY class_id
UNION ALL SELECT 'student_payment', 'payment_status_id', payment_status_id, COUNT(*)
FROM student_payment WHERE payment_status_id NOT IN (1, 2) GROUP BY payment_status_id
UNION ALL SELECT 'student_permission', 'permission_type_id', permission_type_id, COUNT(*)
FROM student_permission WHERE permission_type_id NOT IN (1, 2, 3, 4, 5) GROUP BY permission_type_id
"""


def session_consent_coverage(student_schedule: DataFrame, schedule: DataFrame, class_permission: DataFrame,
                             student_permission: DataFrame) -> DataFrame:
    """Per day, the enrolled students and the share who hold every consent type their sessions need."""
    active = schedule.where("is_active").select("schedule_id", "class_date", "class_id").distinct()
    rows = enrolments(student_schedule).join(active, "schedule_id").select("student_id", "class_date", "class_id").distinct()
    needed = (rows.join(class_permission.distinct(), "class_id")
              .select("student_id", "permission_type_id", "class_date").distinct())
    lacking = (uncovered_days(needed, student_permission, keys=("student_id", "permission_type_id"))
               .select("student_id", "class_date", F.lit(True).alias("_lacks")).distinct())
    return (rows.select("student_id", "class_date").distinct().join(lacking, ["student_id", "class_date"], "left")
            .groupBy("class_date").agg(F.count(F.lit(1)).alias("n_students"),
                                       F.count_if(F.col("_lacks").isNull()).alias("n_covered"))
            .withColumn("share", F.col("n_covered") / F.col("n_students")))


def session_consent_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return session_consent_coverage(*[read_table(spark, root, t) for t in (
        "student_schedule", "schedule", "class_permission", "student_permission")])


SESSION_CONSENT_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT x.student_id, s.class_date, s.class_id
           FROM student_schedule x JOIN schedule s ON x.schedule_id = s.schedule_id WHERE s.is_active),
lacks AS (SELECT DISTINCT e.student_id, e.class_date FROM e JOIN class_permission c ON c.class_id = e.class_id
          WHERE NOT EXISTS (SELECT 1 FROM student_permission p WHERE p.student_id = e.student_id
            AND p.permission_type_id = c.permission_type_id AND p.permission_start_date <= e.class_date
            AND (p.permission_end_date IS NULL OR p.permission_end_date >= e.class_date)))
SELECT d.class_date, COUNT(*) AS n_students, COUNT(*) - COUNT(l.student_id) AS n_covered,
       CAST(COUNT(*) - COUNT(l.student_id) AS DOUBLE) / COUNT(*) AS share
FROM (SELECT DISTINCT student_id, class_date FROM e) d
LEFT JOIN lacks l ON l.student_id = d.student_id AND l.class_date = d.class_date GROUP BY d.class_date
"""


def erase_former_users(camp_user: DataFrame, student: DataFrame, staff: DataFrame, schedule: DataFrame,
                       student_schedule: DataFrame, cutoff: str) -> DataFrame:
    """The user table with the personal data of everyone who left before ``cutoff`` blanked.

    Users stay untouched when they joined since then, attend or teach a session since then, are still
    employed, or are a parent of such a user. No row goes, as others refer to them.
    """
    since = F.lit(cutoff).cast("date")
    recent = schedule.where(F.col("class_date") >= since).select("schedule_id", "staff_id")
    direct = reduce(DataFrame.union, [
        camp_user.where(F.col("created_date") >= since).select("user_id"),
        student_schedule.join(recent, "schedule_id", "left_semi").select("student_id"),
        recent.select("staff_id"),
        staff.where(F.col("end_date").isNull() | (F.col("end_date") >= since)).select("staff_id")]).distinct()
    parents = (student.join(direct, F.col("student_id") == F.col("user_id"), "left_semi")
               .select(F.explode(F.array("primary_parent_id", "secondary_parent_id")).alias("user_id")))
    kept = direct.union(parents).where("user_id IS NOT NULL").distinct().withColumn("_kept", F.lit(True))
    blank = {**{c: F.lit("") for c in ("pwd", "first_name", "last_name")}, "is_active": F.lit(False)}
    return camp_user.join(kept, "user_id", "left").select(*[
        F.when(F.col("_kept"), F.col(c)).otherwise(blank[c]).alias(c) if c in blank else F.col(c)
        for c in CAMP_USER.names])


def erase_former_camp_users_job(spark: SparkSession, root: str, cutoff: str = "2018-01-01") -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("camp_user", "student", "staff", "schedule", "student_schedule")]
    path = write_version(erase_former_users(*tables, cutoff), f"{new_run_dir(spark, 'user_versions')}/camp_user")
    return spark.read.schema(CAMP_USER.schema).parquet(path)


ERASE_FORMER_CAMP_USERS_SQL = """
WITH direct AS (
  SELECT user_id FROM camp_user WHERE created_date >= DATE '2018-01-01'
  UNION SELECT x.student_id FROM student_schedule x JOIN schedule s ON x.schedule_id = s.schedule_id
        WHERE s.class_date >= DATE '2018-01-01'
  UNION SELECT staff_id FROM schedule WHERE class_date >= DATE '2018-01-01'
  UNION SELECT staff_id FROM staff WHERE end_date IS NULL OR end_date >= DATE '2018-01-01'),
kept AS (SELECT user_id FROM direct
  UNION SELECT primary_parent_id FROM student WHERE student_id IN (SELECT user_id FROM direct WHERE user_id IS NOT NULL)
  UNION SELECT secondary_parent_id FROM student WHERE student_id IN (SELECT user_id FROM direct WHERE user_id IS NOT NULL))
SELECT u.user_id, CASE WHEN k.user_id IS NULL THEN '' ELSE pwd END AS pwd, uid,
       CASE WHEN k.user_id IS NULL THEN '' ELSE first_name END AS first_name,
       CASE WHEN k.user_id IS NULL THEN '' ELSE last_name END AS last_name,
       k.user_id IS NOT NULL AND is_active AS is_active, created_date, updated_date
FROM camp_user u LEFT JOIN kept k ON u.user_id = k.user_id
"""

ORACLE_CASES = [
    (missing_camp_lookups_job, MISSING_CAMP_LOOKUPS_SQL),
    (session_consent_coverage_job, SESSION_CONSENT_COVERAGE_SQL),
    (erase_former_camp_users_job, ERASE_FORMER_CAMP_USERS_SQL),
]


# ---------------------------------------------------------------- inactive rows

CAMP_TABLES = ("camp_user", "student", "staff", "building", "room", "camp_class", "schedule", "student_schedule",
               "student_payment", "student_permission", "class_permission")


def purge_inactive(frames: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The camp tables without inactive rows that nothing needs, and the decision on each inactive row.

    Users, buildings, rooms, classes and sessions have an active flag; students and staff are as inactive as
    the user that they are.
    """
    requested = {name: frames[name].where(~F.col("is_active")) for name in ("camp_user", "building", "room", "camp_class", "schedule")}
    for name, key in (("student", "student_id"), ("staff", "staff_id")):
        requested[name] = frames[name].join(requested["camp_user"].select(F.col("user_id").alias(key)), key, "left_semi")
    return delete_unreferenced(frames, requested)


def purge_inactive_camp_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the camp tables without their inactive rows, except those that a remaining row refers to."""
    remaining, decisions = purge_inactive({name: read_table(spark, root, name) for name in CAMP_TABLES})
    store = new_run_dir(spark, "purged_camp")
    for name, rows in remaining.items():
        write_version(rows, f"{store}/{name}")
    return decisions


# ---------------------------------------------------------------- notices of sessions

def schedule_notifications(schedule: DataFrame, student_schedule: DataFrame, student: DataFrame, camp_user: DataFrame,
                           now: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A notice for the day before each active session that has students, and the parents to contact.

    Returns ``notification_id, schedule_id, notify_status, created_date, n_contacts`` and ``notification_id,
    contact_id``. A student's contact is the first parent, or the second where the first is not a known user.
    ``notify_status`` tells whether the notice is due at the load time ``now`` (default: the current time).
    """
    known = camp_user.select("user_id").distinct()
    first, second = (known.select(F.col("user_id").alias(name)) for name in ("first_id", "second_id"))
    contacts = (student.join(first, F.col("primary_parent_id") == F.col("first_id"), "left")
                .join(second, F.col("secondary_parent_id") == F.col("second_id"), "left")
                .select("student_id", F.coalesce("first_id", "second_id").alias("contact_id")))
    due = days_before(F.col("class_date").cast("timestamp_ntz") + time_interval(F.col("start_time")), 1)
    sessions = schedule.where(F.col("is_active") & is_valid_time(F.col("start_time"))).select("schedule_id", due.alias("created_date"))
    reached = enrolments(student_schedule).join(contacts, "student_id").select("schedule_id", "contact_id").distinct()
    counted = sessions.join(reached.groupBy("schedule_id").agg(F.count("contact_id").alias("n_contacts")), "schedule_id")
    notices = (assign_ids(counted, ["created_date", "schedule_id"], "notification_id")
               .select(F.col("notification_id").cast("long").alias("notification_id"), "schedule_id",
                       (F.col("created_date") <= load_time(now)).alias("notify_status"), "created_date", "n_contacts"))
    return notices, notices.join(reached.where("contact_id is not null"), "schedule_id").select("notification_id", "contact_id")


def schedule_notifications_job(spark: SparkSession, root: str, now: str = "2018-07-15 12:00:00") -> DataFrame:
    """Create the notification table, fill it and store the contacts of each notice beside it."""
    tables = (read_table(spark, root, name) for name in ("schedule", "student_schedule", "student", "camp_user"))
    notices, contacts = schedule_notifications(*tables, now)
    store = new_run_dir(spark, "notifications")
    append_by_name(notices.drop("n_contacts"), create_table(spark, store, NOTIFICATIONS), NOTIFICATIONS)
    contacts.write.parquet(f"{store}/contacts")
    return notices


SCHEDULE_NOTIFICATIONS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM camp_user),
c AS (SELECT student_id, CASE WHEN primary_parent_id IN (SELECT user_id FROM u) THEN primary_parent_id
                              WHEN secondary_parent_id IN (SELECT user_id FROM u) THEN secondary_parent_id END AS contact_id
      FROM student),
n AS (SELECT schedule_id, COUNT(DISTINCT contact_id) AS n_contacts
      FROM student_schedule JOIN c USING (student_id) GROUP BY schedule_id),
s AS (SELECT schedule_id, CAST(class_date AS TIMESTAMP) + to_seconds({_sec('start_time')}) - INTERVAL 1 DAY AS created_date
      FROM schedule WHERE is_active AND {_sec('start_time')} IS NOT NULL)
SELECT row_number() OVER (ORDER BY created_date, schedule_id) AS notification_id, schedule_id,
       created_date <= TIMESTAMP '2018-07-15 12:00:00' AS notify_status, created_date, n_contacts
FROM s JOIN n USING (schedule_id)
"""
