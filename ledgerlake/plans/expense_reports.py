"""The five parameterised expense reports and their narrowed and case-folded variants.

Each report is a function of DataFrames (usable with ``DataFrame.transform``); each ``*_job``
function reads the stored tables under ``root`` and applies the report with its standard
parameters. The ``*_SQL`` constants state the same results in portable SQL over tables named
``employee``, ``expense``, ``expense_exception`` and ``report``; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import DEFAULT_RATES, to_usd
from ledgerlake.functions.narrow import checked, id_text, padded, small_int
from ledgerlake.functions.text import fold_case_trailing, full_name
from ledgerlake.sources.tables import read_table

MONEY_SUM = "decimal(30,2)"


def ts_literal(value: str | datetime) -> Column:
    """A zone-less timestamp literal; a bare ``lit(datetime)`` would be a zoned timestamp."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def approved_by_name(report: DataFrame) -> DataFrame:
    """Reports that carry an approver name (an empty or blank name still counts)."""
    return report.where(F.col("approve_by").isNotNull())


def spend_per_employee(report: DataFrame) -> DataFrame:
    """Partial sums of reimbursement per employee_id, before any join.

    Summing first shrinks the largest table to one row per claimant (map-side combined, so a
    claimant holding a large share of all reports costs nothing extra in the shuffle) and keeps
    the later join with ``employee`` small. ``n`` counts the report rows behind each sum.
    """
    return (report.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.sum("employee_amount_reimbursement").alias("spent"), F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- spend by cost center

def spend_by_cost_center(report: DataFrame, employee: DataFrame, start, end) -> DataFrame:
    """Approved reimbursement per cost center for reports created in ``[start, end]``.

    "Approved" means the report names an approver. Both bounds are inclusive timestamps; a NULL
    bound is refused before any data is read, and reversed bounds give no rows. Inactive employees
    count, no currency is converted, and reports whose employee is NULL or unknown drop out.
    """
    if start is None or end is None:
        raise ValueError("spend_by_cost_center: start and end must not be NULL")
    in_range = approved_by_name(report).where(
        F.col("creation_date").between(ts_literal(start), ts_literal(end)))
    partial = spend_per_employee(in_range)
    return (partial.join(employee.select("employee_id", "cost_center"), "employee_id")
            .groupBy("cost_center")
            .agg(F.sum("spent").cast(MONEY_SUM).alias("spent")))


def spend_by_cost_center_job(spark: SparkSession, root: str, start="2017-01-01 00:00:00",
                             end="2018-01-01 00:00:00") -> DataFrame:
    if start is None or end is None:
        raise ValueError("spend_by_cost_center: start and end must not be NULL")
    return spend_by_cost_center(read_table(spark, root, "report"), read_table(spark, root, "employee"), start, end)


SPEND_BY_COST_CENTER_SQL = """
SELECT e.cost_center, CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS spent
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.approve_by IS NOT NULL
  AND r.creation_date BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00'
GROUP BY e.cost_center
"""


# ---------------------------------------------------------------- currency conversion

def convert_currency(expense: DataFrame, rates: Mapping[str, Decimal] = DEFAULT_RATES,
                     folded: bool = False) -> DataFrame:
    """Every expense with its amount in US dollars; the currency column keeps its original code.

    Nothing is filtered (US dollar rows, soft-deleted and repeated rows included) and nothing is
    rounded. ``folded`` matches codes ignoring letter case and trailing blanks.
    """
    return expense.select(
        "expense_category", "expense_id", "expense_currency",
        to_usd(F.col("expense_amount"), F.col("expense_currency"), rates, folded).alias("expense_amount"))


def convert_expense_currency_job(spark: SparkSession, root: str) -> DataFrame:
    return convert_currency(read_table(spark, root, "expense"))


def convert_expense_currency_folded_job(spark: SparkSession, root: str) -> DataFrame:
    return convert_currency(read_table(spark, root, "expense"), folded=True)


CONVERT_EXPENSE_CURRENCY_SQL = """
SELECT expense_category, expense_id, expense_currency,
       CAST(CASE expense_currency WHEN 'EUR' THEN expense_amount * 1.16
                                  WHEN 'INR' THEN expense_amount * 0.06
                                  ELSE expense_amount END AS DECIMAL(24,4)) AS expense_amount
FROM expense
"""

CONVERT_EXPENSE_CURRENCY_FOLDED_SQL = """
SELECT expense_category, expense_id, expense_currency,
       CAST(CASE rtrim(lower(expense_currency)) WHEN 'eur' THEN expense_amount * 1.16
                                                WHEN 'inr' THEN expense_amount * 0.06
                                                ELSE expense_amount END AS DECIMAL(24,4)) AS expense_amount
FROM expense
"""


# ---------------------------------------------------------------- unapproved expenses

def unapproved_expenses(expense: DataFrame, report: DataFrame, employee: DataFrame) -> DataFrame:
    """Expenses on reports with no approval date, with the report and the submitter's full name.

    Pending claims are included whatever ``approve_by`` holds. One row per matching
    (expense, report, employee) triple; NULL or unknown references drop the report.
    """
    pending = report.where(F.col("approve_date").isNull()).select(
        "report_name", "report_purpose", "employee_id", "expense_id")
    people = employee.select("employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("employee"))
    return (pending.join(people, "employee_id")
            .join(expense.select("expense_id", "expense_category", "expense_amount"), "expense_id")
            .select("expense_category", "expense_amount", "report_name", "report_purpose", "employee"))


def unapproved_expenses_job(spark: SparkSession, root: str) -> DataFrame:
    return unapproved_expenses(read_table(spark, root, "expense"), read_table(spark, root, "report"),
                               read_table(spark, root, "employee"))


UNAPPROVED_EXPENSES_SQL = """
SELECT x.expense_category, x.expense_amount, r.report_name, r.report_purpose,
       e.first_name || ' ' || e.last_name AS employee
FROM report r
JOIN expense x ON r.expense_id = x.expense_id
JOIN employee e ON r.employee_id = e.employee_id
WHERE r.approve_date IS NULL
"""


# ---------------------------------------------------------------- frequent categories

def frequent_categories(expense: DataFrame, min_count: int = 2) -> DataFrame:
    """Categories occurring at least ``min_count`` times, compared exactly.

    ``total`` counts non-NULL categories, so the NULL group has total 0 and never qualifies.
    Soft-deleted and repeated rows count like any other. No order or limit.
    """
    return (expense.groupBy(F.col("expense_category").alias("expense_type"))
            .agg(F.count("expense_category").alias("total"))
            .where(F.col("total") >= min_count))


def frequent_categories_folded(expense: DataFrame, min_count: int = 2) -> DataFrame:
    """Categories compared ignoring letter case and trailing blanks; labelled by their smallest member."""
    return (expense.where(F.col("expense_category").isNotNull())
            .groupBy(fold_case_trailing(F.col("expense_category")).alias("category_key"))
            .agg(F.min("expense_category").alias("expense_type"), F.count(F.lit(1)).alias("total"))
            .where(F.col("total") >= min_count)
            .select("expense_type", "total"))


def frequent_categories_strict(expense: DataFrame, min_count: int = 2) -> DataFrame:
    """Frequent categories narrowed to a 20-character padded label and a ``smallint`` count.

    The job fails, returning nothing, if a kept label is wider than 20 characters (after trailing
    blanks) or a count exceeds 32767.
    """
    return checked(frequent_categories(expense, min_count).select(
        padded(F.col("expense_type"), 20, "expense_type").alias("expense_type"),
        small_int(F.col("total"), "total").alias("total")))


def live_frequent_categories(expense: DataFrame, min_count: int = 2) -> DataFrame:
    """Frequent categories over distinct expense rows that are not soft-deleted."""
    live = expense.distinct().where(~F.coalesce(F.col("is_deleted_flag"), F.lit(False)))
    return (live.where(F.col("expense_category").isNotNull())
            .groupBy(F.col("expense_category").alias("expense_type"))
            .agg(F.count(F.lit(1)).alias("total"))
            .where(F.col("total") >= min_count))


def frequent_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_categories(read_table(spark, root, "expense"))


def frequent_categories_folded_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_categories_folded(read_table(spark, root, "expense"))


def frequent_categories_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_categories_strict(read_table(spark, root, "expense"))


def live_frequent_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return live_frequent_categories(read_table(spark, root, "expense"))


FREQUENT_CATEGORIES_SQL = """
SELECT expense_category AS expense_type, COUNT(expense_category) AS total
FROM expense GROUP BY expense_category HAVING COUNT(expense_category) >= 2
"""

FREQUENT_CATEGORIES_FOLDED_SQL = """
SELECT MIN(expense_category) AS expense_type, COUNT(*) AS total
FROM expense WHERE expense_category IS NOT NULL
GROUP BY rtrim(lower(expense_category)) HAVING COUNT(*) >= 2
"""

LIVE_FREQUENT_CATEGORIES_SQL = """
SELECT expense_category AS expense_type, COUNT(*) AS total
FROM (SELECT DISTINCT * FROM expense) d
WHERE d.is_deleted_flag IS NOT TRUE AND d.expense_category IS NOT NULL
GROUP BY expense_category HAVING COUNT(*) >= 2
"""


# ---------------------------------------------------------------- one employee's reimbursements

def employee_reimbursements(report: DataFrame, employee: DataFrame, start, end, employee_id) -> DataFrame:
    """Every report one employee created in ``[start, end]``, with purpose and reimbursement.

    No approval filter; a NULL parameter gives no rows. Purposes are returned untruncated.
    """
    if start is None or end is None or employee_id is None:
        return report.sparkSession.createDataFrame(
            [], "employee_id bigint, report_purpose string, reimbursement decimal(20,2)")
    key = F.lit(employee_id).cast("bigint")
    mine = report.where((F.col("employee_id") == key)
                        & F.col("creation_date").between(ts_literal(start), ts_literal(end)))
    return (mine.select("employee_id", "report_purpose", F.col("employee_amount_reimbursement").alias("reimbursement"))
            .join(employee.where(F.col("employee_id") == key).select("employee_id"), "employee_id")
            .select("employee_id", "report_purpose", "reimbursement"))


def employee_reimbursements_strict(report: DataFrame, employee: DataFrame, start, end, employee_id) -> DataFrame:
    """The per-employee listing narrowed to a 5-character id and a 25-character purpose.

    Fails as a whole, returning nothing, when a selected value does not fit.
    """
    rows = employee_reimbursements(report, employee, start, end, employee_id)
    return checked(rows.select(id_text(F.col("employee_id"), 5, "employee_id").alias("employee_id"),
                               padded(F.col("report_purpose"), 25, "report_purpose").alias("report_purpose"),
                               "reimbursement"))


REIMBURSEMENT_PARAMS = {"start": "2016-01-01 00:00:00", "end": "2019-12-31 23:59:59", "employee_id": 1}


def employee_reimbursements_job(spark: SparkSession, root: str, start=REIMBURSEMENT_PARAMS["start"],
                                end=REIMBURSEMENT_PARAMS["end"],
                                employee_id=REIMBURSEMENT_PARAMS["employee_id"]) -> DataFrame:
    return employee_reimbursements(read_table(spark, root, "report"), read_table(spark, root, "employee"),
                                   start, end, employee_id)


def employee_reimbursements_strict_job(spark: SparkSession, root: str, start=REIMBURSEMENT_PARAMS["start"],
                                       end=REIMBURSEMENT_PARAMS["end"],
                                       employee_id=REIMBURSEMENT_PARAMS["employee_id"]) -> DataFrame:
    return employee_reimbursements_strict(read_table(spark, root, "report"), read_table(spark, root, "employee"),
                                          start, end, employee_id)


EMPLOYEE_REIMBURSEMENTS_SQL = """
SELECT r.employee_id, r.report_purpose, r.employee_amount_reimbursement AS reimbursement
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.employee_id = 1
  AND r.creation_date BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:59:59'
"""
