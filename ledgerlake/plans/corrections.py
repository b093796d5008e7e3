"""Resolving resent and corrected report rows into one row per report_id.

Among rows sharing a report_id the row with the most approval fields set (approver name, approval
date) wins; remaining ties go to the greatest row compared column by column in declared order,
NULL lowest. The winner is a ``max`` over a struct, an ordinary aggregate with map-side partial
aggregation, so a report_id sent many times costs one partial row per task. Because ``max`` is
associative, commutative and idempotent, merging a feed again, or in parts in any order, gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir
from ledgerlake.sources.models import REPORT
from ledgerlake.sources.sinks import read_current, write_version
from ledgerlake.sources.tables import read_table


def approval_score():
    return F.col("approve_by").isNotNull().cast("int") + F.col("approve_date").isNotNull().cast("int")


def resolve_reports(rows: DataFrame) -> DataFrame:
    """One row per report_id: the most complete approval, then the greatest row."""
    best = (rows.groupBy("report_id")
            .agg(F.max(F.struct(approval_score().alias("_score"), *[F.col(c) for c in REPORT.names])).alias("_best")))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in REPORT.names])


def merge_reports(current: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into the keyed table ``current`` (None when nothing is stored yet)."""
    rows = feed.select(*REPORT.names) if current is None else current.unionByName(feed.select(*REPORT.names))
    return resolve_reports(rows)


def write_keyed(df: DataFrame, table_root: str, key: str = "report_id") -> str:
    """Write a new version clustered by key: key ranges per file let readers skip files on lookups."""
    return write_version(df.repartitionByRange(key).sortWithinPartitions(key), table_root)


def merge_report_corrections(spark: SparkSession, feed: DataFrame, table_root: str) -> DataFrame:
    """Merge ``feed`` into the keyed report table at ``table_root`` and return the new version."""
    current = read_current(spark, table_root, REPORT)
    path = write_keyed(merge_reports(current, feed), table_root)
    return spark.read.schema(REPORT.schema).parquet(path)


def merge_report_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored report feed into a fresh keyed table (rerunning the merge on it is a no-op)."""
    return merge_report_corrections(spark, read_table(spark, root, "report"), new_run_dir(spark, "report_merged"))


MERGE_REPORT_CORRECTIONS_SQL = """
SELECT report_id, report_name, report_purpose, employee_id, creation_date, paid_date, approve_date,
       exception_count, is_receipt_attach, is_receipt_required, approve_by, employee_amount_reimbursement, expense_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY report_id
    ORDER BY (CASE WHEN approve_by IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN approve_date IS NOT NULL THEN 1 ELSE 0 END) DESC,
             report_id DESC NULLS LAST, report_name DESC NULLS LAST, report_purpose DESC NULLS LAST,
             employee_id DESC NULLS LAST, creation_date DESC NULLS LAST, paid_date DESC NULLS LAST,
             approve_date DESC NULLS LAST, exception_count DESC NULLS LAST, is_receipt_attach DESC NULLS LAST,
             is_receipt_required DESC NULLS LAST, approve_by DESC NULLS LAST,
             employee_amount_reimbursement DESC NULLS LAST, expense_id DESC NULLS LAST) AS rn
  FROM report) x
WHERE rn = 1
"""
