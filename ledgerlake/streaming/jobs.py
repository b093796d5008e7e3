"""Streaming versions of the report jobs, each ending in a table that holds every batch once.

Each ``stream_*`` function takes the feed as a streaming DataFrame (plus fixed lookups), a state
folder for the query checkpoint and the output store, runs the stream over what is available and
returns the final table read from the store. Calling it again with the same folders resumes from the
checkpoint: nothing is lost or counted twice.

The ``*_job(spark, root)`` wrappers read the stored table under ``root`` as a feed and keep their
state in a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import severity_is_high
from ledgerlake.operators.integrity import FLAGS, ROW_RULES, flag_violations
from ledgerlake.plans.corrections import resolve_reports
from ledgerlake.plans.expense_reports import MONEY_SUM
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir
from ledgerlake.sources.batches import read_store
from ledgerlake.sources.models import REPORT
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.feeds import append_sink, day_event_time, read_latest, read_stored_feed, run_available

# Longest lateness the daily aggregates must absorb, with a day of margin for day-level event time.
REPORT_LATENESS = "401 days"
EXPENSE_LATENESS = "301 days"


# ---------------------------------------------------------------- checked load

QUARANTINE_SCHEMA = T.StructType([*REPORT.schema.fields, T.StructField("failed_rules", T.ArrayType(T.StringType()))])


def stream_checked_report_load(feed: DataFrame, employee: DataFrame, expense: DataFrame, state: str,
                               state_partitions: int | None = None) -> DataFrame:
    """Load the report feed into an accepted table, quarantining rows that fail row-level checks.

    Row checks are the declared required columns and widths plus references to the (fixed) employee
    and expense lookups. Accepted rows are appended unchanged, repeats included; failing rows go to
    the quarantine with their failed rules. Returns the accepted table.
    """
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    # The lookup key sets are fixed for the run: derive them once, not in every micro-batch.
    lookups = {"employee": employee.select("employee_id").distinct().checkpoint(),
               "expense": expense.select("expense_id").distinct().checkpoint()}
    accepted_store, quarantine_store = f"{state}/accepted", f"{state}/quarantine"

    def write(df: DataFrame, batch_id: int) -> None:
        flagged = flag_violations(df, REPORT, lookups, rules=ROW_RULES + ("foreign_key",)).persist()
        try:
            good = flagged.where(F.size(FLAGS) == 0).select(*REPORT.names)
            bad = flagged.where(F.size(FLAGS) > 0).select(
                *REPORT.names, F.transform(FLAGS, lambda f: F.concat_ws(":", f["rule"], f["column_name"]))
                .alias("failed_rules"))
            append_sink(accepted_store)(good, batch_id)
            append_sink(quarantine_store)(bad, batch_id)
        finally:
            flagged.unpersist()

    run_available(spark, feed.writeStream.foreachBatch(write), f"{state}/checkpoint",
                  state_partitions=state_partitions)
    return read_store(spark, accepted_store, REPORT.schema)


def quarantined_reports(spark: SparkSession, state: str) -> DataFrame:
    return read_store(spark, f"{state}/quarantine", QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- running aggregates

DAILY_SPEND_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("n_reports", T.LongType()), T.StructField("spent", T.DecimalType(30, 2))])


def stream_daily_approved_spend(feed: DataFrame, employee: DataFrame, state: str,
                                state_partitions: int | None = None) -> DataFrame:
    """Running approved spend per cost center and creation day; rows up to 400 days late still count.

    The stream sums per employee and day, so a claimant with very many reports is combined before the
    shuffle; cost centers are looked up when the sums are read.
    """
    rows = (feed.where(F.col("approve_by").isNotNull() & F.col("employee_id").isNotNull())
            .withColumn("_et", day_event_time("creation_date"))
            .withWatermark("_et", REPORT_LATENESS))
    agg = (rows.groupBy(F.window("_et", "1 day"), "employee_id", F.to_date("creation_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_reports"),
                F.sum("employee_amount_reimbursement").cast(MONEY_SUM).alias("spent"))
           .select("employee_id", "day", "n_reports", "spent"))
    run_available(agg.sparkSession, agg.writeStream.outputMode("update").foreachBatch(append_sink(f"{state}/out")),
                  f"{state}/checkpoint", state_partitions=state_partitions)
    sums = read_latest(feed.sparkSession, f"{state}/out", DAILY_SPEND_SCHEMA, ["employee_id", "day"])
    return (sums.join(employee.select("employee_id", "cost_center"), "employee_id")
            .groupBy("cost_center", "day")
            .agg(F.sum("n_reports").alias("n_reports"), F.sum("spent").cast(MONEY_SUM).alias("spent")))


CURRENCY_TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("currency", T.StringType()),
    T.StructField("n_expenses", T.LongType()), T.StructField("total_amount", T.DecimalType(30, 2))])


def stream_daily_currency_totals(feed: DataFrame, state: str,
                                 state_partitions: int | None = None) -> DataFrame:
    """Daily expense totals per currency code; repeated expense rows count once, even across batches."""
    rows = (feed.withColumn("_et", day_event_time("transaction_date"))
            .withWatermark("_et", EXPENSE_LATENESS)
            .dropDuplicates())
    agg = (rows.groupBy(F.window("_et", "1 day"), F.to_date("transaction_date").alias("day"),
                        F.col("expense_currency").alias("currency"))
           .agg(F.count(F.lit(1)).alias("n_expenses"), F.sum("expense_amount").cast(MONEY_SUM).alias("total_amount"))
           .select("day", "currency", "n_expenses", "total_amount"))
    run_available(agg.sparkSession, agg.writeStream.outputMode("update").foreachBatch(append_sink(f"{state}/out")),
                  f"{state}/checkpoint", state_partitions=state_partitions)
    return read_latest(feed.sparkSession, f"{state}/out", CURRENCY_TOTALS_SCHEMA, ["day", "currency"])


EXCEPTION_COUNTS_SCHEMA = T.StructType([
    T.StructField("exception_code", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_high", T.LongType())])


def stream_exception_counts(feed: DataFrame, state: str,
                            state_partitions: int | None = None) -> DataFrame:
    """Running exceptions per exact code, and how many are high or critical."""
    agg = (feed.groupBy("exception_code")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.sum(F.when(severity_is_high(F.col("severity_level")), 1).otherwise(0)).cast("bigint").alias("n_high")))
    run_available(agg.sparkSession, agg.writeStream.outputMode("update").foreachBatch(append_sink(f"{state}/out")),
                  f"{state}/checkpoint", state_partitions=state_partitions)
    return read_latest(feed.sparkSession, f"{state}/out", EXCEPTION_COUNTS_SCHEMA, ["exception_code"])


SESSION_ENROLMENTS_SCHEMA = T.StructType([
    T.StructField("schedule_id", T.LongType()), T.StructField("n_students", T.LongType())])


def stream_session_enrolments(feed: DataFrame, state: str,
                              state_partitions: int | None = None) -> DataFrame:
    """Running distinct students per session; a repeated enrolment counts once in any batch.

    The de-duplication state holds every distinct enrolment (there is no event time to expire it),
    so it is kept in RocksDB on local disk per partition rather than on the JVM heap.
    """
    agg = (feed.select("schedule_id", "student_id").where("student_id is not null").dropDuplicates(["schedule_id", "student_id"])
           .groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n_students")))
    run_available(agg.sparkSession, agg.writeStream.outputMode("update").foreachBatch(append_sink(f"{state}/out")),
                  f"{state}/checkpoint", state_partitions=state_partitions, large_state=True)
    return read_latest(feed.sparkSession, f"{state}/out", SESSION_ENROLMENTS_SCHEMA, ["schedule_id"])


# ---------------------------------------------------------------- keyed upsert

def stream_report_upsert(feed: DataFrame, state: str,
                         state_partitions: int | None = None) -> DataFrame:
    """Maintain one row per report_id from the feed; resent and corrected rows resolve as in a batch merge.

    Each micro-batch is resolved on its own and stored; the keyed table is the resolution of all
    batches. Resolution keeps a maximum, so the result does not depend on arrival order or batch sizes.
    """
    run_available(feed.sparkSession, feed.writeStream.foreachBatch(append_sink(f"{state}/log", resolve_reports)),
                  f"{state}/checkpoint", state_partitions=state_partitions)
    spark = feed.sparkSession
    return resolve_reports(read_store(spark, f"{state}/log", REPORT.schema))


# ---------------------------------------------------------------- jobs over a stored feed

def stream_checked_report_load_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_checked_report_load(read_stored_feed(spark, root, "report"), read_table(spark, root, "employee"),
                                      read_table(spark, root, "expense"), new_run_dir(spark, "stream_checked_report_load"))


def stream_daily_approved_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_approved_spend(read_stored_feed(spark, root, "report"), read_table(spark, root, "employee"),
                                       new_run_dir(spark, "stream_daily_approved_spend"))


def stream_daily_currency_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_currency_totals(read_stored_feed(spark, root, "expense"), new_run_dir(spark, "stream_daily_currency_totals"))


def stream_exception_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_exception_counts(read_stored_feed(spark, root, "expense_exception"), new_run_dir(spark, "stream_exception_counts"))


def stream_session_enrolments_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_session_enrolments(read_stored_feed(spark, root, "student_schedule"),
                                     new_run_dir(spark, "stream_session_enrolments"))


def stream_report_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_report_upsert(read_stored_feed(spark, root, "report"), new_run_dir(spark, "stream_report_upsert"))


# Checking SQL: each stream's final table equals one batch aggregate over the whole feed.
STREAM_CHECKED_REPORT_LOAD_SQL = """
SELECT r.* FROM report r
WHERE r.report_id IS NOT NULL AND r.report_name IS NOT NULL AND r.report_purpose IS NOT NULL
  AND r.creation_date IS NOT NULL AND r.is_receipt_required IS NOT NULL
  AND COALESCE(length(rtrim(r.report_name)) <= 60, TRUE) AND COALESCE(length(rtrim(r.report_purpose)) <= 60, TRUE)
  AND COALESCE(length(rtrim(r.approve_by)) <= 50, TRUE)
  AND (r.employee_id IS NULL OR EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = r.employee_id))
  AND (r.expense_id IS NULL OR EXISTS (SELECT 1 FROM expense x WHERE x.expense_id = r.expense_id))
"""

STREAM_DAILY_APPROVED_SPEND_SQL = """
SELECT e.cost_center, CAST(r.creation_date AS DATE) AS day, COUNT(*) AS n_reports,
       CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS spent
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.approve_by IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_CURRENCY_TOTALS_SQL = """
SELECT CAST(transaction_date AS DATE) AS day, expense_currency AS currency, COUNT(*) AS n_expenses,
       CAST(SUM(expense_amount) AS DECIMAL(30,2)) AS total_amount
FROM (SELECT DISTINCT * FROM expense) d GROUP BY 1, 2
"""

STREAM_EXCEPTION_COUNTS_SQL = """
SELECT exception_code, COUNT(*) AS n_rows,
       SUM(CASE WHEN lower(trim(severity_level)) IN ('high', 'critical') THEN 1 ELSE 0 END) AS n_high
FROM expense_exception GROUP BY exception_code
"""

STREAM_SESSION_ENROLMENTS_SQL = """
SELECT schedule_id, COUNT(DISTINCT student_id) AS n_students FROM student_schedule GROUP BY schedule_id
"""

ORACLE_CASES = [
    (stream_checked_report_load_job, STREAM_CHECKED_REPORT_LOAD_SQL),
    (stream_daily_approved_spend_job, STREAM_DAILY_APPROVED_SPEND_SQL),
    (stream_daily_currency_totals_job, STREAM_DAILY_CURRENCY_TOTALS_SQL),
    (stream_exception_counts_job, STREAM_EXCEPTION_COUNTS_SQL),
    (stream_session_enrolments_job, STREAM_SESSION_ENROLMENTS_SQL),
]
