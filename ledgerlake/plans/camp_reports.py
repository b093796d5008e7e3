"""Summer-camp reports: timetables, rosters, consents, payments, bookings and audit checks.

Enrolments (``student_schedule``) are the large table; sessions, students and staff are dimensions.
Enrolment rows are reduced to distinct (student_id, schedule_id) pairs before they are joined, and
session-time text is parsed once by ``sessions_with_seconds``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.timeofday import session_minutes, time_seconds
from ledgerlake.operators.intervals import count_overlapping_pairs, overlapping_pairs
from ledgerlake.operators.running import running_aggregate
from ledgerlake.plans.integrity_checks import validate_new_reference
from ledgerlake.sources.specs import ForeignKey
from ledgerlake.sources.tables import read_table

CAMP_AUDITED = ["camp_user", "student", "staff", "room", "schedule", "student_payment", "student_permission"]

# SQL fragments for session times in the checking SQL below: H:MM:SS or HH:MM:SS, hour 0-23.
_SQL_TIME_OK = "regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
_SQL_SECONDS = ("CASE WHEN " + _SQL_TIME_OK + " THEN CAST(split_part({c}, ':', 1) AS INTEGER) * 3600"
                " + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 + CAST(split_part({c}, ':', 3) AS INTEGER) END")


def _sec(c: str) -> str:
    return _SQL_SECONDS.format(c=c)


_SQL_VALID_SESSIONS = f"""
SELECT *, {_sec('start_time')} AS s, {_sec('end_time')} AS e FROM schedule
"""


def sessions_with_seconds(schedule: DataFrame) -> DataFrame:
    return (schedule.withColumn("start_seconds", time_seconds(F.col("start_time")))
            .withColumn("end_seconds", time_seconds(F.col("end_time"))))


def bookable_sessions(schedule: DataFrame, key: str | None = None) -> DataFrame:
    """Active sessions with valid times, start before end (and a non-NULL ``key`` if given)."""
    s = sessions_with_seconds(schedule)
    cond = (F.col("is_active") & F.col("start_seconds").isNotNull() & F.col("end_seconds").isNotNull()
            & (F.col("start_seconds") < F.col("end_seconds")))
    if key:
        cond = cond & F.col(key).isNotNull()
    return s.where(cond)


def enrolments(student_schedule: DataFrame) -> DataFrame:
    return student_schedule.select("student_id", "schedule_id").distinct()


# ---------------------------------------------------------------- session times

def conform_session_times(schedule: DataFrame) -> DataFrame:
    """Start and end text as seconds since midnight (NULL if invalid) and whether the session is valid."""
    s = sessions_with_seconds(schedule)
    ok = F.coalesce(F.col("end_seconds") > F.col("start_seconds"), F.lit(False))
    return s.select("schedule_id", "start_seconds", "end_seconds", ok.alias("ok"))


CONFORM_SESSION_TIMES_SQL = f"""
SELECT schedule_id, {_sec('start_time')} AS start_seconds, {_sec('end_time')} AS end_seconds,
       COALESCE({_sec('end_time')} > {_sec('start_time')}, FALSE) AS ok
FROM schedule
"""


# ---------------------------------------------------------------- timetables and rosters

def daily_student_timetable(student_schedule: DataFrame, schedule: DataFrame, on: str = "2018-07-16") -> DataFrame:
    """Every student's active sessions on one day, with stored times, room and staff."""
    day = schedule.where(F.col("is_active") & (F.col("class_date") == F.lit(on).cast("date"))).select(
        "schedule_id", "start_time", "end_time", "room_id", "staff_id")
    return (enrolments(student_schedule).join(day, "schedule_id")
            .select("student_id", "schedule_id", "start_time", "end_time", "room_id", "staff_id"))


DAILY_STUDENT_TIMETABLE_SQL = """
SELECT e.student_id, e.schedule_id, s.start_time, s.end_time, s.room_id, s.staff_id
FROM (SELECT DISTINCT student_id, schedule_id FROM student_schedule) e
JOIN schedule s ON e.schedule_id = s.schedule_id
WHERE s.is_active AND s.class_date = DATE '2018-07-16'
"""


def class_rosters(schedule: DataFrame, student_schedule: DataFrame, student: DataFrame) -> DataFrame:
    """Enrolled known students for every session; sessions without enrolments count 0."""
    known = enrolments(student_schedule).join(student.select("student_id").distinct(), "student_id", "left_semi")
    counts = known.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n_students"))
    return (schedule.select("schedule_id", "class_id", "room_id", "staff_id", "class_date")
            .join(counts, "schedule_id", "left")
            .select("schedule_id", "class_id", "room_id", "staff_id", "class_date",
                    F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint").alias("n_students")))


CLASS_ROSTERS_SQL = """
SELECT s.schedule_id, s.class_id, s.room_id, s.staff_id, s.class_date,
       (SELECT COUNT(DISTINCT ss.student_id) FROM student_schedule ss
        WHERE ss.schedule_id = s.schedule_id AND ss.student_id IN (SELECT student_id FROM student)) AS n_students
FROM schedule s
"""


def class_enrolment_by_year(schedule: DataFrame, student_schedule: DataFrame) -> DataFrame:
    """Distinct sessions and enrolled students per class and camp year (active or not)."""
    sessions = (schedule.where(F.col("class_id").isNotNull())
                .select("schedule_id", "class_id", F.year("class_date").alias("camp_year")))
    n_sessions = sessions.groupBy("class_id", "camp_year").agg(F.countDistinct("schedule_id").alias("n_sessions"))
    n_students = (enrolments(student_schedule).join(sessions, "schedule_id")
                  .select("class_id", "camp_year", "student_id").distinct()
                  .groupBy("class_id", "camp_year").agg(F.count(F.lit(1)).alias("n_students")))
    return (n_sessions.join(n_students, ["class_id", "camp_year"], "left")
            .select("class_id", "camp_year", "n_sessions",
                    F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint").alias("n_students")))


CLASS_ENROLMENT_BY_YEAR_SQL = """
SELECT s.class_id, CAST(year(s.class_date) AS INTEGER) AS camp_year, COUNT(DISTINCT s.schedule_id) AS n_sessions,
       COUNT(DISTINCT ss.student_id) AS n_students
FROM schedule s LEFT JOIN student_schedule ss ON ss.schedule_id = s.schedule_id
WHERE s.class_id IS NOT NULL
GROUP BY 1, 2
"""


def student_age_profile(student_schedule: DataFrame, schedule: DataFrame, student: DataFrame) -> DataFrame:
    """Distinct enrolled students per camp year and age on the session day.

    A birthday counts as reached when the session's (month, day) is at or after the birth
    (month, day), so a 29 February birthday is reached on 1 March in other years.
    """
    sessions = schedule.select("schedule_id", "class_date")
    people = student.select("student_id", "date_of_birth").distinct()
    rows = enrolments(student_schedule).join(sessions, "schedule_id").join(people, "student_id")
    c, b = F.col("class_date"), F.col("date_of_birth")
    before_birthday = (F.month(c) < F.month(b)) | ((F.month(c) == F.month(b)) & (F.dayofmonth(c) < F.dayofmonth(b)))
    age = F.year(c) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return (rows.select(F.year(c).alias("camp_year"), age.cast("int").alias("age"), "student_id").distinct()
            .groupBy("camp_year", "age").agg(F.count(F.lit(1)).alias("n_students")))


STUDENT_AGE_PROFILE_SQL = """
WITH r AS (
  SELECT DISTINCT e.student_id, s.class_date, st.date_of_birth
  FROM (SELECT DISTINCT student_id, schedule_id FROM student_schedule) e
  JOIN schedule s ON e.schedule_id = s.schedule_id
  JOIN student st ON e.student_id = st.student_id)
SELECT CAST(year(class_date) AS INTEGER) AS camp_year,
       CAST(year(class_date) - year(date_of_birth)
            - CASE WHEN month(class_date) < month(date_of_birth)
                     OR (month(class_date) = month(date_of_birth) AND day(class_date) < day(date_of_birth))
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       COUNT(DISTINCT student_id) AS n_students
FROM r GROUP BY 1, 2
"""


def children_per_parent(student: DataFrame) -> DataFrame:
    """Students listing each parent as primary or secondary parent, and how many as primary.

    A student naming the same person twice counts once for that parent.
    """
    links = (student.select("student_id", F.col("primary_parent_id").alias("parent_id"), F.lit(True).alias("primary"))
             .unionByName(student.select("student_id", F.col("secondary_parent_id").alias("parent_id"),
                                         F.lit(False).alias("primary")))
             .where(F.col("parent_id").isNotNull())
             .groupBy("parent_id", "student_id").agg(F.max("primary").alias("primary")))
    return (links.groupBy("parent_id")
            .agg(F.count(F.lit(1)).alias("n_children"),
                 F.sum(F.when(F.col("primary"), 1).otherwise(0)).cast("bigint").alias("n_primary")))


# ---------------------------------------------------------------- consents

def permissions_in_force(student_permission: DataFrame, on) -> DataFrame:
    day = F.lit(on).cast("date") if isinstance(on, str) else on
    return student_permission.where((F.col("permission_start_date") <= day)
                                    & (F.col("permission_end_date").isNull() | (F.col("permission_end_date") >= day)))


def consents_in_force(student_permission: DataFrame, on: str = "2018-07-15") -> DataFrame:
    """Consent types in force per student on a date, with the number of rows in force."""
    return (permissions_in_force(student_permission, on)
            .groupBy("student_id", "permission_type_id").agg(F.count(F.lit(1)).alias("n_rows")))


CONSENTS_IN_FORCE_SQL = """
SELECT student_id, permission_type_id, COUNT(*) AS n_rows FROM student_permission
WHERE permission_start_date <= DATE '2018-07-15'
  AND (permission_end_date IS NULL OR permission_end_date >= DATE '2018-07-15')
GROUP BY 1, 2
"""


def uncovered_days(days: DataFrame, student_permission: DataFrame,
                   keys: tuple[str, ...] = ("student_id",)) -> DataFrame:
    """The rows of ``days`` (distinct ``keys`` and class_date) without a consent of these keys in force.

    With the student as the only key a consent of any type covers the day; with the consent type as a
    second key each type is looked up on its own.

    An as-of lookup instead of a range join: consent starts and session days are merged per
    student in date order (a start on a day sorts before that day), and a day is covered exactly
    when the running maximum consent end (open-ended consents end never) reaches it. The running
    maximum is bucketed, so a student with very many rows is not handled in one task.
    """
    far = F.lit("9999-12-31").cast("date")
    starts = student_permission.dropna(subset=[*keys, "permission_start_date"]).select(
        *keys, F.col("permission_start_date").alias("_t"), F.lit(0).alias("_kind"),
        F.coalesce(F.col("permission_end_date"), far).alias("_end"))
    asks = days.select(*keys, F.col("class_date").alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("date").alias("_end"))
    swept = running_aggregate(starts.unionByName(asks), list(keys), ["_t", "_kind"], "_end", "_reach",
                              how="max")
    return (swept.where((F.col("_kind") == 1) & (F.col("_reach").isNull() | (F.col("_reach") < F.col("_t"))))
            .select(*keys, F.col("_t").alias("class_date")))


def sessions_without_consent(student_schedule: DataFrame, schedule: DataFrame,
                             student_permission: DataFrame) -> DataFrame:
    """Enrolments in active sessions on dates when the student holds no consent of any type.

    Coverage is decided once per distinct (student, day), not once per enrolment.
    """
    active = schedule.where(F.col("is_active")).select("schedule_id", "class_date")
    rows = enrolments(student_schedule).join(active, "schedule_id")
    days = rows.select("student_id", "class_date").distinct()
    uncovered = uncovered_days(days, student_permission).toDF("_student", "_day")
    # An enrolment without a student has no consent either, so students are matched NULL-safely.
    same = F.col("student_id").eqNullSafe(F.col("_student")) & (F.col("class_date") == F.col("_day"))
    return rows.join(uncovered, same, "left_semi").select("student_id", "schedule_id", "class_date")


SESSIONS_WITHOUT_CONSENT_SQL = """
SELECT e.student_id, e.schedule_id, s.class_date
FROM (SELECT DISTINCT student_id, schedule_id FROM student_schedule) e
JOIN schedule s ON e.schedule_id = s.schedule_id
WHERE s.is_active AND NOT EXISTS (
  SELECT 1 FROM student_permission p WHERE p.student_id = e.student_id
    AND p.permission_start_date <= s.class_date
    AND (p.permission_end_date IS NULL OR p.permission_end_date >= s.class_date))
"""


def permission_overlaps(student_permission: DataFrame) -> DataFrame:
    """Per student and consent type, the number of overlapping pairs of distinct consent rows."""
    rows = student_permission.distinct().where(
        F.col("permission_end_date").isNull() | (F.col("permission_end_date") >= F.col("permission_start_date")))
    return count_overlapping_pairs(rows, ["student_id", "permission_type_id"], "permission_start_date",
                                   "permission_end_date")


PERMISSION_OVERLAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM student_permission
           WHERE permission_end_date IS NULL OR permission_end_date >= permission_start_date),
n AS (SELECT *, row_number() OVER () AS rid FROM d)
SELECT a.student_id, a.permission_type_id, COUNT(*) AS n_pairs
FROM n a JOIN n b ON a.student_id = b.student_id AND a.permission_type_id = b.permission_type_id AND a.rid < b.rid
WHERE a.permission_start_date <= COALESCE(b.permission_end_date, DATE '9999-12-31')
  AND b.permission_start_date <= COALESCE(a.permission_end_date, DATE '9999-12-31')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- payments

def _payment_key(student_payment: DataFrame) -> DataFrame:
    return student_payment.withColumn("camp_year", F.trim(F.col("camp_year")))


def payment_status_conflicts(student_payment: DataFrame) -> DataFrame:
    """Student camp years recorded as both paid (status 1) and unpaid (status 2)."""
    return (_payment_key(student_payment).groupBy("student_id", "camp_year")
            .agg(F.sum(F.when(F.col("payment_status_id") == 1, 1).otherwise(0)).cast("bigint").alias("n_paid"),
                 F.sum(F.when(F.col("payment_status_id") == 2, 1).otherwise(0)).cast("bigint").alias("n_unpaid"))
            .where((F.col("n_paid") > 0) & (F.col("n_unpaid") > 0)))


PAYMENT_STATUS_CONFLICTS_SQL = """
SELECT student_id, trim(camp_year) AS camp_year,
       SUM(CASE WHEN payment_status_id = 1 THEN 1 ELSE 0 END) AS n_paid,
       SUM(CASE WHEN payment_status_id = 2 THEN 1 ELSE 0 END) AS n_unpaid
FROM student_payment GROUP BY 1, 2
HAVING SUM(CASE WHEN payment_status_id = 1 THEN 1 ELSE 0 END) > 0
   AND SUM(CASE WHEN payment_status_id = 2 THEN 1 ELSE 0 END) > 0
"""


def overdue_payments(student_payment: DataFrame, as_of: str = "2019-06-01") -> DataFrame:
    """Student camp years unpaid, never paid, with the earliest unpaid due date before ``as_of``."""
    day = F.lit(as_of).cast("date")
    per_year = (_payment_key(student_payment).groupBy("student_id", "camp_year")
                .agg(F.sum(F.when(F.col("payment_status_id") == 1, 1).otherwise(0)).alias("n_paid"),
                     F.min(F.when(F.col("payment_status_id") == 2, F.col("payment_due_date"))).alias("due_date")))
    return (per_year.where((F.col("n_paid") == 0) & F.col("due_date").isNotNull() & (F.col("due_date") < day))
            .select("student_id", "camp_year", "due_date", F.datediff(day, F.col("due_date")).alias("days_overdue")))


OVERDUE_PAYMENTS_SQL = """
SELECT student_id, camp_year, due_date, CAST(DATE '2019-06-01' - due_date AS INTEGER) AS days_overdue FROM (
  SELECT student_id, trim(camp_year) AS camp_year,
         SUM(CASE WHEN payment_status_id = 1 THEN 1 ELSE 0 END) AS n_paid,
         MIN(CASE WHEN payment_status_id = 2 THEN payment_due_date END) AS due_date
  FROM student_payment GROUP BY 1, 2) x
WHERE n_paid = 0 AND due_date IS NOT NULL AND due_date < DATE '2019-06-01'
"""


def students_without_payment(student_schedule: DataFrame, schedule: DataFrame,
                             student_payment: DataFrame) -> DataFrame:
    """Students attending sessions in a year with no payment record of any status for that year."""
    sessions = schedule.select("schedule_id", F.year("class_date").alias("camp_year"))
    attended = (enrolments(student_schedule).join(sessions, "schedule_id")
                .groupBy("student_id", "camp_year").agg(F.countDistinct("schedule_id").alias("n_sessions")))
    paid_years = (student_payment.select("student_id", F.trim(F.col("camp_year")).alias("year_text")).distinct())
    cond = ((attended.student_id == paid_years.student_id)
            & (F.format_string("%04d", attended.camp_year) == paid_years.year_text))
    return attended.join(paid_years, cond, "left_anti").select("student_id", "camp_year", "n_sessions")


STUDENTS_WITHOUT_PAYMENT_SQL = """
WITH a AS (
  SELECT e.student_id, CAST(year(s.class_date) AS INTEGER) AS camp_year, COUNT(DISTINCT e.schedule_id) AS n_sessions
  FROM student_schedule e JOIN schedule s ON e.schedule_id = s.schedule_id GROUP BY 1, 2)
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM student_payment p WHERE p.student_id = a.student_id AND trim(p.camp_year) = lpad(CAST(a.camp_year AS VARCHAR), 4, '0'))
"""


# ---------------------------------------------------------------- bookings and workload

def room_double_bookings(schedule: DataFrame) -> DataFrame:
    """Pairs of active sessions in the same room on the same day with overlapping times."""
    s = bookable_sessions(schedule, "room_id")
    return overlapping_pairs(s, ["room_id", "class_date"], "start_seconds", "end_seconds", "schedule_id")


def staff_double_bookings(schedule: DataFrame) -> DataFrame:
    """Pairs of active sessions taught by the same staff member on the same day with overlapping times."""
    s = bookable_sessions(schedule, "staff_id")
    return overlapping_pairs(s, ["staff_id", "class_date"], "start_seconds", "end_seconds", "schedule_id")


def student_double_bookings(student_schedule: DataFrame, schedule: DataFrame) -> DataFrame:
    """Students enrolled in two active sessions that overlap on the same day."""
    s = bookable_sessions(schedule).select("schedule_id", "class_date", "start_seconds", "end_seconds")
    rows = enrolments(student_schedule).join(s, "schedule_id")
    pairs = overlapping_pairs(rows, ["student_id", "class_date"], "start_seconds", "end_seconds", "schedule_id")
    return pairs.select("student_id", "schedule_id_a", "schedule_id_b")


def _pairs_sql(key: str) -> str:
    return f"""
WITH v AS ({_SQL_VALID_SESSIONS})
SELECT a.{key}, a.class_date, a.schedule_id AS schedule_id_a, b.schedule_id AS schedule_id_b
FROM v a JOIN v b ON a.{key} = b.{key} AND a.class_date = b.class_date AND a.schedule_id < b.schedule_id
WHERE a.is_active AND b.is_active AND a.s < a.e AND b.s < b.e AND a.s < b.e AND b.s < a.e
"""


ROOM_DOUBLE_BOOKINGS_SQL = _pairs_sql("room_id")
STAFF_DOUBLE_BOOKINGS_SQL = _pairs_sql("staff_id")

STUDENT_DOUBLE_BOOKINGS_SQL = f"""
WITH v AS ({_SQL_VALID_SESSIONS}),
e AS (SELECT DISTINCT ss.student_id, v.schedule_id, v.class_date, v.s, v.e
      FROM student_schedule ss JOIN v ON ss.schedule_id = v.schedule_id
      WHERE v.is_active AND v.s < v.e)
SELECT a.student_id, a.schedule_id AS schedule_id_a, b.schedule_id AS schedule_id_b
FROM e a JOIN e b ON a.student_id = b.student_id AND a.class_date = b.class_date AND a.schedule_id < b.schedule_id
WHERE a.s < b.e AND b.s < a.e
"""


def staff_workload(schedule: DataFrame) -> DataFrame:
    """Sessions and teaching minutes per staff member and calendar week (weeks start on Monday)."""
    s = bookable_sessions(schedule, "staff_id")
    # Monday on or before the date: dayofweek runs Sunday=1 .. Saturday=7.
    week = F.date_sub(F.col("class_date"), (F.dayofweek("class_date") + 5) % 7)
    return (s.groupBy("staff_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.sum(session_minutes(F.col("start_seconds"), F.col("end_seconds"))).alias("total_minutes")))


STAFF_WORKLOAD_SQL = f"""
WITH v AS ({_SQL_VALID_SESSIONS})
SELECT staff_id, CAST(date_trunc('week', class_date) AS DATE) AS week_start, COUNT(*) AS n_sessions,
       SUM((e - s) / 60.0) AS total_minutes
FROM v WHERE is_active AND staff_id IS NOT NULL AND s < e GROUP BY 1, 2
"""


def room_daily_utilization(schedule: DataFrame) -> DataFrame:
    """Booked sessions and minutes per room and day; overlapping sessions count in full."""
    s = bookable_sessions(schedule, "room_id")
    return (s.groupBy("room_id", "class_date")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.sum(session_minutes(F.col("start_seconds"), F.col("end_seconds"))).alias("booked_minutes")))


ROOM_DAILY_UTILIZATION_SQL = f"""
WITH v AS ({_SQL_VALID_SESSIONS})
SELECT room_id, class_date, COUNT(*) AS n_sessions, SUM((e - s) / 60.0) AS booked_minutes
FROM v WHERE is_active AND room_id IS NOT NULL AND s < e GROUP BY 1, 2
"""


def staff_outside_employment(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Active sessions taught on a date outside the teacher's employment period."""
    active = schedule.where(F.col("is_active") & F.col("staff_id").isNotNull()).select(
        "schedule_id", "staff_id", "class_date")
    rows = active.join(staff.select("staff_id", "start_date", "end_date"), "staff_id")
    outside = (F.col("class_date") < F.col("start_date")) | (F.col("end_date").isNotNull()
                                                             & (F.col("class_date") > F.col("end_date")))
    return rows.where(outside).select("schedule_id", "staff_id", "class_date", "start_date", "end_date")


STAFF_OUTSIDE_EMPLOYMENT_SQL = """
SELECT s.schedule_id, s.staff_id, s.class_date, t.start_date, t.end_date
FROM schedule s JOIN staff t ON s.staff_id = t.staff_id
WHERE s.is_active AND (s.class_date < t.start_date OR (t.end_date IS NOT NULL AND s.class_date > t.end_date))
"""


def inactive_room_sessions(schedule: DataFrame, room: DataFrame) -> DataFrame:
    """Active sessions booked in rooms marked inactive."""
    inactive = room.where(~F.col("is_active")).select("room_id")
    return (schedule.where(F.col("is_active") & F.col("room_id").isNotNull())
            .join(inactive, "room_id", "left_semi").select("schedule_id", "room_id", "class_date"))


INACTIVE_ROOM_SESSIONS_SQL = """
SELECT s.schedule_id, s.room_id, s.class_date FROM schedule s
WHERE s.is_active AND EXISTS (SELECT 1 FROM room r WHERE r.room_id = s.room_id AND NOT r.is_active)
"""


def validate_added_reference(schedule: DataFrame, staff: DataFrame) -> DataFrame:
    """Sessions whose non-NULL staff_id names no staff row; empty means the reference can be added."""
    return (schedule.where(F.col("staff_id").isNotNull()).select("schedule_id", "staff_id")
            .join(staff.select("staff_id"), "staff_id", "left_anti").select("schedule_id", "staff_id"))


VALIDATE_ADDED_REFERENCE_SQL = """
SELECT schedule_id, staff_id FROM schedule s
WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff t WHERE t.staff_id = s.staff_id)
"""


# ---------------------------------------------------------------- audit

def audit_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Per camp table: all rows, rows updated before creation, rows missing an audit timestamp."""
    c, u = F.col("created_date"), F.col("updated_date")
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(u < c).alias("n_update_before_create"),
                    F.count_if(c.isNull() | u.isNull()).alias("n_missing"))
             .select(F.lit(name).alias("table_name"), "n_rows", "n_update_before_create", "n_missing")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


AUDIT_ANOMALIES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS n_rows,
       SUM(CASE WHEN updated_date < created_date THEN 1 ELSE 0 END) AS n_update_before_create,
       SUM(CASE WHEN created_date IS NULL OR updated_date IS NULL THEN 1 ELSE 0 END) AS n_missing
FROM {t}""" for t in CAMP_AUDITED)


# ---------------------------------------------------------------- jobs

def _r(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def conform_session_times_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_session_times(*_r(spark, root, "schedule"))


def daily_student_timetable_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_student_timetable(*_r(spark, root, "student_schedule", "schedule"))


def class_rosters_job(spark: SparkSession, root: str) -> DataFrame:
    return class_rosters(*_r(spark, root, "schedule", "student_schedule", "student"))


def class_enrolment_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return class_enrolment_by_year(*_r(spark, root, "schedule", "student_schedule"))


def student_age_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return student_age_profile(*_r(spark, root, "student_schedule", "schedule", "student"))


def children_per_parent_job(spark: SparkSession, root: str) -> DataFrame:
    return children_per_parent(*_r(spark, root, "student"))


def consents_in_force_job(spark: SparkSession, root: str) -> DataFrame:
    return consents_in_force(*_r(spark, root, "student_permission"))


def sessions_without_consent_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions_without_consent(*_r(spark, root, "student_schedule", "schedule", "student_permission"))


def permission_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    return permission_overlaps(*_r(spark, root, "student_permission"))


def payment_status_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_status_conflicts(*_r(spark, root, "student_payment"))


def overdue_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return overdue_payments(*_r(spark, root, "student_payment"))


def students_without_payment_job(spark: SparkSession, root: str) -> DataFrame:
    return students_without_payment(*_r(spark, root, "student_schedule", "schedule", "student_payment"))


def room_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return room_double_bookings(*_r(spark, root, "schedule"))


def staff_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_double_bookings(*_r(spark, root, "schedule"))


def student_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return student_double_bookings(*_r(spark, root, "student_schedule", "schedule"))


def staff_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_workload(*_r(spark, root, "schedule"))


def room_daily_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return room_daily_utilization(*_r(spark, root, "schedule"))


def staff_outside_employment_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_outside_employment(*_r(spark, root, "schedule", "staff"))


def inactive_room_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return inactive_room_sessions(*_r(spark, root, "schedule", "room"))


def validate_added_reference_job(spark: SparkSession, root: str) -> DataFrame:
    """Check stored sessions for a reference from schedule.staff_id to staff being added."""
    orphans = validate_new_reference(spark, root, "schedule", ForeignKey(("staff_id",), "staff", ("staff_id",)))
    return orphans.select("schedule_id", "staff_id")


def audit_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_anomalies({t: read_table(spark, root, t) for t in CAMP_AUDITED})



def room_idle_gaps(schedule: DataFrame) -> DataFrame:
    """Per room and day: booked minutes with overlaps merged, idle minutes inside the day's span and
    the longest idle gap between bookings.

    Sessions are taken in start order; each one's gap is its start minus the latest end of the
    sessions before it, and its new booked time is what it adds beyond that end. The running latest
    end is bucketed, so a busy room-day is not sorted in one task.
    """
    s = bookable_sessions(schedule, "room_id").select("room_id", "class_date", "schedule_id", "start_seconds",
                                                      "end_seconds")
    prior = running_aggregate(s, ["room_id", "class_date"], ["start_seconds", "schedule_id"], "end_seconds",
                              "prior_end", how="max", inclusive=False)
    gap = F.greatest(F.col("start_seconds") - F.col("prior_end"), F.lit(0))
    added = F.greatest(F.col("end_seconds") - F.greatest(F.col("start_seconds"),
                                                         F.coalesce(F.col("prior_end"), F.col("start_seconds"))),
                       F.lit(0))
    per_day = (prior.groupBy("room_id", "class_date")
               .agg(F.count(F.lit(1)).alias("n_sessions"),
                    (F.max("end_seconds") - F.min("start_seconds")).alias("span"),
                    F.sum(added).alias("booked"), F.coalesce(F.max(gap), F.lit(0)).alias("longest")))
    return per_day.select("room_id", "class_date", "n_sessions",
                          (F.col("booked") / F.lit(60.0)).alias("booked_minutes"),
                          ((F.col("span") - F.col("booked")) / F.lit(60.0)).alias("idle_minutes"),
                          (F.col("longest") / F.lit(60.0)).alias("longest_gap_minutes"))


ROOM_IDLE_GAPS_SQL = f"""
WITH v AS ({_SQL_VALID_SESSIONS}),
b AS (SELECT room_id, class_date, schedule_id, s, e,
             MAX(e) OVER (PARTITION BY room_id, class_date ORDER BY s, schedule_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
      FROM v WHERE is_active AND room_id IS NOT NULL AND s < e)
SELECT room_id, class_date, COUNT(*) AS n_sessions,
       SUM(greatest(e - greatest(s, COALESCE(prior_end, s)), 0)) / 60.0 AS booked_minutes,
       (MAX(e) - MIN(s) - SUM(greatest(e - greatest(s, COALESCE(prior_end, s)), 0))) / 60.0 AS idle_minutes,
       COALESCE(MAX(greatest(s - prior_end, 0)), 0) / 60.0 AS longest_gap_minutes
FROM b GROUP BY room_id, class_date
"""


def room_idle_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return room_idle_gaps(*_r(spark, root, "schedule"))


def payment_collection_by_year(student_schedule: DataFrame, schedule: DataFrame,
                               student_payment: DataFrame) -> DataFrame:
    """Per camp year: students attending, how many have a paid record, how many are only unpaid,
    how many have no payment record at all, and the share paid.

    Payment years are compared after removing surrounding blanks, against the four-digit year.
    """
    sessions = schedule.select("schedule_id", F.year("class_date").alias("camp_year"))
    attending = enrolments(student_schedule).join(sessions, "schedule_id").select("student_id", "camp_year").distinct()
    status = (student_payment.groupBy("student_id", F.trim(F.col("camp_year")).alias("year_text"))
              .agg(F.max(F.when(F.col("payment_status_id") == 1, 1).otherwise(0)).alias("paid"),
                   F.max(F.when(F.col("payment_status_id") == 2, 1).otherwise(0)).alias("unpaid")))
    cond = ((attending.student_id == status.student_id)
            & (F.format_string("%04d", attending.camp_year) == status.year_text))
    joined = attending.join(status, cond, "left").select(attending.student_id, "camp_year", "paid", "unpaid")
    return (joined.groupBy("camp_year")
            .agg(F.count(F.lit(1)).alias("n_students"),
                 F.sum(F.coalesce(F.col("paid"), F.lit(0))).cast("bigint").alias("n_paid"),
                 F.sum(F.when((F.col("unpaid") == 1) & (F.col("paid") == 0), 1).otherwise(0)).cast("bigint")
                 .alias("n_unpaid_only"),
                 F.sum(F.when(F.col("paid").isNull(), 1).otherwise(0)).cast("bigint").alias("n_no_record"))
            .withColumn("paid_share", F.col("n_paid").cast("double") / F.col("n_students")))


PAYMENT_COLLECTION_BY_YEAR_SQL = """
WITH a AS (SELECT DISTINCT e.student_id, CAST(year(s.class_date) AS INTEGER) AS camp_year
           FROM student_schedule e JOIN schedule s ON e.schedule_id = s.schedule_id),
p AS (SELECT student_id, trim(camp_year) AS year_text,
             MAX(CASE WHEN payment_status_id = 1 THEN 1 ELSE 0 END) AS paid,
             MAX(CASE WHEN payment_status_id = 2 THEN 1 ELSE 0 END) AS unpaid
      FROM student_payment GROUP BY 1, 2)
SELECT a.camp_year, COUNT(*) AS n_students, SUM(COALESCE(p.paid, 0)) AS n_paid,
       SUM(CASE WHEN p.unpaid = 1 AND p.paid = 0 THEN 1 ELSE 0 END) AS n_unpaid_only,
       SUM(CASE WHEN p.paid IS NULL THEN 1 ELSE 0 END) AS n_no_record,
       CAST(SUM(COALESCE(p.paid, 0)) AS DOUBLE) / COUNT(*) AS paid_share
FROM a LEFT JOIN p ON a.student_id = p.student_id AND lpad(CAST(a.camp_year AS VARCHAR), 4, '0') = p.year_text
GROUP BY a.camp_year
"""


def payment_collection_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_collection_by_year(*_r(spark, root, "student_schedule", "schedule", "student_payment"))

ORACLE_CASES = [
    (conform_session_times_job, CONFORM_SESSION_TIMES_SQL),
    (daily_student_timetable_job, DAILY_STUDENT_TIMETABLE_SQL),
    (class_rosters_job, CLASS_ROSTERS_SQL),
    (class_enrolment_by_year_job, CLASS_ENROLMENT_BY_YEAR_SQL),
    (student_age_profile_job, STUDENT_AGE_PROFILE_SQL),
    (consents_in_force_job, CONSENTS_IN_FORCE_SQL),
    (sessions_without_consent_job, SESSIONS_WITHOUT_CONSENT_SQL),
    (permission_overlaps_job, PERMISSION_OVERLAPS_SQL),
    (payment_status_conflicts_job, PAYMENT_STATUS_CONFLICTS_SQL),
    (overdue_payments_job, OVERDUE_PAYMENTS_SQL),
    (students_without_payment_job, STUDENTS_WITHOUT_PAYMENT_SQL),
    (room_double_bookings_job, ROOM_DOUBLE_BOOKINGS_SQL),
    (staff_double_bookings_job, STAFF_DOUBLE_BOOKINGS_SQL),
    (student_double_bookings_job, STUDENT_DOUBLE_BOOKINGS_SQL),
    (staff_workload_job, STAFF_WORKLOAD_SQL),
    (room_daily_utilization_job, ROOM_DAILY_UTILIZATION_SQL),
    (staff_outside_employment_job, STAFF_OUTSIDE_EMPLOYMENT_SQL),
    (inactive_room_sessions_job, INACTIVE_ROOM_SESSIONS_SQL),
    (validate_added_reference_job, VALIDATE_ADDED_REFERENCE_SQL),
    (audit_anomalies_job, AUDIT_ANOMALIES_SQL),
    (room_idle_gaps_job, ROOM_IDLE_GAPS_SQL),
    (payment_collection_by_year_job, PAYMENT_COLLECTION_BY_YEAR_SQL),
]
