"""Expense analytics beyond the five core reports: approvals, budgets, exceptions, duplicates.

Design rules followed throughout:

- ``report`` is the largest table and its ``employee_id`` is heavily skewed (one claimant can file a
  large share of all reports), so report rows are first aggregated per employee (or per employee and
  expense) with map-side partial aggregation, and only the small aggregates are joined.
- Joins are plain equi-joins; Spark picks broadcast from table statistics and AQE re-plans at run
  time (skew splitting included), so no side is forced into a broadcast.
- Exact money sums stay decimal; sums of per-employee partial sums are exact and re-cast to the
  declared result type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_usd
from ledgerlake.functions.text import severity_is_high, trim_lower
from ledgerlake.plans.expense_reports import MONEY_SUM, approved_by_name, ts_literal
from ledgerlake.operators.running import running_aggregate, top_k_with_ties
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros_between(start, end):
    """Microseconds from ``start`` to ``end`` on zone-less timestamps.

    Subtracting two zone-less timestamps gives an exact interval whatever the session time zone
    (``timestamp_diff`` would move wall-clock times that fall in a daylight-saving gap).
    """
    seconds = (end - start).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def _employees(employee: DataFrame, *cols: str) -> DataFrame:
    return employee.select("employee_id", *cols)


# ---------------------------------------------------------------- approvals

def approval_field_disagreements(report: DataFrame) -> DataFrame:
    """Report rows by how approver name and approval date agree, with approvals dated before creation."""
    name = F.col("approve_by").isNotNull()
    date = F.col("approve_date").isNotNull()
    state = (F.when(name & date, "approved").when(~name & ~date, "pending")
             .when(date, "date_only").otherwise("name_only"))
    before = F.coalesce(F.col("approve_date") < F.col("creation_date"), F.lit(False))
    return (report.groupBy(state.alias("state"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(before, 1).otherwise(0)).cast("bigint").alias("n_before_creation")))


APPROVAL_FIELD_DISAGREEMENTS_SQL = """
SELECT CASE WHEN approve_by IS NOT NULL AND approve_date IS NOT NULL THEN 'approved'
            WHEN approve_by IS NULL AND approve_date IS NULL THEN 'pending'
            WHEN approve_date IS NOT NULL THEN 'date_only' ELSE 'name_only' END AS state,
       COUNT(*) AS n_rows,
       SUM(CASE WHEN approve_date < creation_date THEN 1 ELSE 0 END) AS n_before_creation
FROM report GROUP BY 1
"""


def approval_latency_by_cost_center(report: DataFrame, employee: DataFrame) -> DataFrame:
    """Hours from creation to approval per cost center: count, mean and maximum.

    Approvals dated before creation are excluded. Latencies are summed as exact microseconds per
    employee first, so the mean does not depend on the order rows are added.
    """
    micros = micros_between(F.col("creation_date"), F.col("approve_date"))
    per_employee = (report.where(F.col("approve_date").isNotNull() & (F.col("approve_date") >= F.col("creation_date"))
                                 & F.col("employee_id").isNotNull())
                    .groupBy("employee_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(micros.cast("decimal(38,0)")).alias("total_us"),
                         F.max(micros).alias("max_us")))
    return (per_employee.join(_employees(employee, "cost_center"), "employee_id")
            .groupBy("cost_center")
            .agg(F.sum("n").alias("n_reports"), F.sum("total_us").alias("total_us"), F.max("max_us").alias("max_us"))
            .select("cost_center", "n_reports",
                    (F.col("total_us").cast("double") / F.col("n_reports") / MICROS_PER_HOUR).alias("avg_hours"),
                    (F.col("max_us") / F.lit(float(MICROS_PER_HOUR))).alias("max_hours")))


APPROVAL_LATENCY_BY_COST_CENTER_SQL = """
SELECT e.cost_center, COUNT(*) AS n_reports,
       CAST(SUM(epoch_us(r.approve_date) - epoch_us(r.creation_date)) AS DOUBLE) / COUNT(*) / 3600000000 AS avg_hours,
       MAX(epoch_us(r.approve_date) - epoch_us(r.creation_date)) / 3600000000.0 AS max_hours
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.approve_date IS NOT NULL AND r.approve_date >= r.creation_date
GROUP BY e.cost_center
"""


def approved_unpaid_reports(report: DataFrame, as_of: str = "2020-01-01") -> DataFrame:
    """Distinct approved, unpaid report rows with the calendar days they have waited at ``as_of``."""
    rows = (report.where(F.col("approve_by").isNotNull() & F.col("approve_date").isNotNull()
                         & F.col("paid_date").isNull()).distinct())
    return rows.select("report_id", "employee_id", "approve_date",
                       F.datediff(F.lit(as_of).cast("date"), F.to_date("approve_date")).alias("days_waiting"))


APPROVED_UNPAID_REPORTS_SQL = """
SELECT report_id, employee_id, approve_date,
       CAST(DATE '2020-01-01' - CAST(approve_date AS DATE) AS INTEGER) AS days_waiting
FROM (SELECT DISTINCT * FROM report) d
WHERE approve_by IS NOT NULL AND approve_date IS NOT NULL AND paid_date IS NULL
"""


def approved_with_severe_exceptions(report: DataFrame, expense_exception: DataFrame) -> DataFrame:
    """Distinct approved report rows whose expense carries a high or critical exception."""
    severe = (expense_exception.where(severity_is_high(F.col("severity_level")) & F.col("expense_id").isNotNull())
              .groupBy("expense_id").agg(F.count(F.lit(1)).alias("n_severe")))
    approved = report.where(F.col("approve_by").isNotNull() & F.col("approve_date").isNotNull())
    return (approved.join(severe, "expense_id").distinct()
            .select("report_id", "expense_id", "employee_id",
                    F.col("employee_amount_reimbursement").alias("reimbursement"), "n_severe"))


APPROVED_WITH_SEVERE_EXCEPTIONS_SQL = """
WITH severe AS (
  SELECT expense_id, COUNT(*) AS n_severe FROM expense_exception
  WHERE lower(trim(severity_level)) IN ('high', 'critical') AND expense_id IS NOT NULL GROUP BY expense_id)
SELECT d.report_id, d.expense_id, d.employee_id, d.employee_amount_reimbursement AS reimbursement, s.n_severe
FROM (SELECT DISTINCT * FROM report) d JOIN severe s ON d.expense_id = s.expense_id
WHERE d.approve_by IS NOT NULL AND d.approve_date IS NOT NULL
"""


def approver_workload(report: DataFrame) -> DataFrame:
    """Approved reports, amounts and distinct claimants per approver (case and outer blanks ignored)."""
    approver = trim_lower(F.col("approve_by"))
    return (report.where(F.col("approve_by").isNotNull())
            .select(approver.alias("approver"), "employee_amount_reimbursement", "employee_id")
            .where(F.col("approver") != "")
            .groupBy("approver")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.sum("employee_amount_reimbursement").cast(MONEY_SUM).alias("total"),
                 F.countDistinct("employee_id").alias("n_employees")))


APPROVER_WORKLOAD_SQL = """
SELECT lower(trim(approve_by)) AS approver, COUNT(*) AS n_reports,
       CAST(SUM(employee_amount_reimbursement) AS DECIMAL(30,2)) AS total,
       COUNT(DISTINCT employee_id) AS n_employees
FROM report WHERE approve_by IS NOT NULL AND lower(trim(approve_by)) <> ''
GROUP BY 1
"""


# ---------------------------------------------------------------- spend

def budget_overrun(report: DataFrame, employee: DataFrame, year: int = 2018) -> DataFrame:
    """Employees whose approved reimbursements for reports created in ``year`` exceed their budget."""
    start, end = ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")
    spent = (approved_by_name(report)
             .where((F.col("creation_date") >= start) & (F.col("creation_date") < end) & F.col("employee_id").isNotNull())
             .groupBy("employee_id").agg(F.sum("employee_amount_reimbursement").alias("spent")))
    return (spent.join(_employees(employee, "cost_center", "employee_given_budget"), "employee_id")
            .where(F.col("spent").isNotNull() & (F.col("spent") > F.col("employee_given_budget")))
            .select("employee_id", "cost_center", F.col("employee_given_budget").alias("budget"),
                    F.col("spent").cast(MONEY_SUM).alias("spent_2018"),
                    (F.col("spent") - F.col("employee_given_budget")).cast("decimal(31,2)").alias("over_by")))


BUDGET_OVERRUN_SQL = """
WITH spent AS (
  SELECT employee_id, SUM(employee_amount_reimbursement) AS spent FROM report
  WHERE approve_by IS NOT NULL AND creation_date >= TIMESTAMP '2018-01-01 00:00:00'
    AND creation_date < TIMESTAMP '2019-01-01 00:00:00'
  GROUP BY employee_id)
SELECT e.employee_id, e.cost_center, e.employee_given_budget AS budget,
       CAST(s.spent AS DECIMAL(30,2)) AS spent_2018, CAST(s.spent - e.employee_given_budget AS DECIMAL(31,2)) AS over_by
FROM spent s JOIN employee e ON s.employee_id = e.employee_id
WHERE s.spent IS NOT NULL AND s.spent > e.employee_given_budget
"""


def cost_center_headcount(employee: DataFrame) -> DataFrame:
    """Active and inactive employees and given budgets per cost center."""
    active = F.col("is_active_flag")
    return (employee.groupBy("cost_center")
            .agg(F.sum(F.when(active, 1).otherwise(0)).cast("bigint").alias("n_active"),
                 F.sum(F.when(~active, 1).otherwise(0)).cast("bigint").alias("n_inactive"),
                 F.coalesce(F.sum(F.when(active, F.col("employee_given_budget"))),
                            F.lit(0).cast("decimal(20,2)")).cast(MONEY_SUM).alias("budget_active"),
                 F.sum("employee_given_budget").cast(MONEY_SUM).alias("budget_total")))


COST_CENTER_HEADCOUNT_SQL = """
SELECT cost_center,
       SUM(CASE WHEN is_active_flag THEN 1 ELSE 0 END) AS n_active,
       SUM(CASE WHEN NOT is_active_flag THEN 1 ELSE 0 END) AS n_inactive,
       CAST(COALESCE(SUM(CASE WHEN is_active_flag THEN employee_given_budget END), 0) AS DECIMAL(30,2)) AS budget_active,
       CAST(SUM(employee_given_budget) AS DECIMAL(30,2)) AS budget_total
FROM employee GROUP BY cost_center
"""


def monthly_spend_by_cost_center(report: DataFrame, employee: DataFrame) -> DataFrame:
    """Approved reimbursement per cost center and calendar month of creation."""
    month = F.trunc(F.to_date("creation_date"), "month")
    partial = (approved_by_name(report).where(F.col("employee_id").isNotNull())
               .groupBy("employee_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("employee_amount_reimbursement").alias("spent")))
    return (partial.join(_employees(employee, "cost_center"), "employee_id")
            .groupBy("cost_center", "month")
            .agg(F.sum("n").alias("n_reports"), F.sum("spent").cast(MONEY_SUM).alias("spent")))


MONTHLY_SPEND_BY_COST_CENTER_SQL = """
SELECT e.cost_center, CAST(date_trunc('month', r.creation_date) AS DATE) AS month, COUNT(*) AS n_reports,
       CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS spent
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.approve_by IS NOT NULL
GROUP BY 1, 2
"""


def receipt_missing_by_cost_center(report: DataFrame, employee: DataFrame) -> DataFrame:
    """Reports requiring a receipt without one attached, counted and summed per cost center."""
    missing = report.where(F.col("is_receipt_required") & ~F.coalesce(F.col("is_receipt_attach"), F.lit(False))
                           & F.col("employee_id").isNotNull())
    partial = missing.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("employee_amount_reimbursement").alias("s"))
    return (partial.join(_employees(employee, "cost_center"), "employee_id")
            .groupBy("cost_center")
            .agg(F.sum("n").alias("n_reports"), F.sum("s").cast(MONEY_SUM).alias("reimbursement_total")))


RECEIPT_MISSING_BY_COST_CENTER_SQL = """
SELECT e.cost_center, COUNT(*) AS n_reports,
       CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS reimbursement_total
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.is_receipt_required AND r.is_receipt_attach IS NOT TRUE
GROUP BY e.cost_center
"""


def employee_reimbursement_totals(report: DataFrame, employee: DataFrame, year: int = 2017) -> DataFrame:
    """Per-employee report counts and reimbursement totals for reports created in ``year``."""
    start, end = ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")
    amount = F.col("employee_amount_reimbursement")
    rows = report.where((F.col("creation_date") >= start) & (F.col("creation_date") < end))
    totals = (rows.groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("n_reports"), F.sum(amount).cast(MONEY_SUM).alias("total"),
                   F.sum(F.when(F.col("approve_by").isNotNull(), amount)).cast(MONEY_SUM).alias("approved_total")))
    return totals.join(employee.select("employee_id"), "employee_id")


EMPLOYEE_REIMBURSEMENT_TOTALS_SQL = """
SELECT r.employee_id, COUNT(*) AS n_reports,
       CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS total,
       CAST(SUM(CASE WHEN r.approve_by IS NOT NULL THEN r.employee_amount_reimbursement END) AS DECIMAL(30,2))
         AS approved_total
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.creation_date >= TIMESTAMP '2017-01-01 00:00:00' AND r.creation_date < TIMESTAMP '2018-01-01 00:00:00'
GROUP BY r.employee_id
"""


def top_spenders_per_cost_center(report: DataFrame, employee: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest approved totals per cost center, ties sharing a rank.

    Totals are per employee (after aggregation, not report rows); the cut to the top ``top``
    is salted so one large cost center is not sorted in a single task.
    """
    totals = (approved_by_name(report).where(F.col("employee_id").isNotNull())
              .groupBy("employee_id").agg(F.sum("employee_amount_reimbursement").alias("total"))
              .where(F.col("total").isNotNull()))
    ranked = top_k_with_ties(totals.join(_employees(employee, "cost_center"), "employee_id"),
                             ["cost_center"], "total", top)
    return ranked.select(
        "cost_center", "employee_id", F.col("total").cast(MONEY_SUM).alias("total"), F.col("rank").cast("int"))


TOP_SPENDERS_PER_COST_CENTER_SQL = """
WITH t AS (
  SELECT e.cost_center, e.employee_id, SUM(r.employee_amount_reimbursement) AS total
  FROM report r JOIN employee e ON r.employee_id = e.employee_id
  WHERE r.approve_by IS NOT NULL GROUP BY e.cost_center, e.employee_id)
SELECT cost_center, employee_id, CAST(total AS DECIMAL(30,2)) AS total, rnk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY cost_center ORDER BY total DESC) AS INTEGER) AS rnk
  FROM t WHERE total IS NOT NULL) x
WHERE rnk <= 3
"""


def distinct_expenses(expense: DataFrame, *cols: str) -> DataFrame:
    """Distinct expense rows, projected to ``cols`` first.

    Rows sharing an expense_id are copies, so de-duplicating the projection equals projecting the
    de-duplicated rows, and only the needed columns are read.
    """
    return expense.select("expense_id", *cols).distinct()


def _claims_with_expense(report: DataFrame, expense: DataFrame, *cols: str) -> DataFrame:
    """Approved report rows collapsed to (employee_id, expense_id, n) and joined to distinct expenses."""
    claims = (approved_by_name(report).where(F.col("employee_id").isNotNull() & F.col("expense_id").isNotNull())
              .groupBy("employee_id", "expense_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("employee_amount_reimbursement").alias("s")))
    return claims.join(distinct_expenses(expense, *cols), "expense_id")


def expense_usd_by_cost_center(report: DataFrame, employee: DataFrame, expense: DataFrame,
                               start="2017-01-01 00:00:00", end="2018-01-01 00:00:00") -> DataFrame:
    """Approved spend per cost center measured as the linked expenses' amounts in US dollars."""
    in_range = report.where(F.col("creation_date").between(ts_literal(start), ts_literal(end)))
    pairs = _claims_with_expense(in_range, expense, "expense_amount", "expense_currency")
    usd = to_usd(F.col("expense_amount"), F.col("expense_currency"))
    return (pairs.join(_employees(employee, "cost_center"), "employee_id")
            .groupBy("cost_center")
            .agg(F.sum(usd * F.col("n").cast("decimal(18,0)")).cast("decimal(34,4)").alias("spent_usd"),
                 F.sum("n").alias("n_pairs")))


EXPENSE_USD_BY_COST_CENTER_SQL = """
SELECT e.cost_center,
       CAST(SUM(CASE x.expense_currency WHEN 'EUR' THEN x.expense_amount * 1.16
                                        WHEN 'INR' THEN x.expense_amount * 0.06
                                        ELSE x.expense_amount END) AS DECIMAL(34,4)) AS spent_usd,
       COUNT(*) AS n_pairs
FROM report r JOIN employee e ON r.employee_id = e.employee_id
JOIN (SELECT DISTINCT * FROM expense) x ON r.expense_id = x.expense_id
WHERE r.approve_by IS NOT NULL
  AND r.creation_date BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00'
GROUP BY e.cost_center
"""


def cost_center_category_rollup(report: DataFrame, employee: DataFrame, expense: DataFrame) -> DataFrame:
    """Approved spend by cost center and category with cost-center subtotals and a grand total.

    Pairs are aggregated to (cost_center, category) first; the rollup then expands only that small
    result, not the report rows.
    """
    pairs = _claims_with_expense(report, expense, "expense_category")
    base = (pairs.join(_employees(employee, "cost_center"), "employee_id")
            .groupBy("cost_center", "expense_category")
            .agg(F.sum("s").alias("spent"), F.sum("n").alias("n_pairs")))
    rolled = (base.rollup("cost_center", "expense_category")
              .agg(F.sum("spent").cast(MONEY_SUM).alias("spent"), F.sum("n_pairs").alias("n_pairs"),
                   F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "cost_center", "expense_category", "spent", "n_pairs")


COST_CENTER_CATEGORY_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(e.cost_center, x.expense_category) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       e.cost_center, x.expense_category,
       CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS spent, COUNT(*) AS n_pairs
FROM report r JOIN employee e ON r.employee_id = e.employee_id
JOIN (SELECT DISTINCT * FROM expense) x ON r.expense_id = x.expense_id
WHERE r.approve_by IS NOT NULL
GROUP BY ROLLUP (e.cost_center, x.expense_category)
"""


def reimbursement_mismatch(report: DataFrame, expense: DataFrame) -> DataFrame:
    """Approved reports whose reimbursement differs from the linked expense amount in US dollars."""
    claims = (report.where(F.col("approve_by").isNotNull() & F.col("employee_amount_reimbursement").isNotNull())
              .distinct())
    converted = distinct_expenses(expense, "expense_amount", "expense_currency").select(
        "expense_id", to_usd(F.col("expense_amount"), F.col("expense_currency")).alias("converted"))
    pairs = claims.join(converted, "expense_id")
    return (pairs.where(F.col("employee_amount_reimbursement") != F.col("converted"))
            .select("report_id", "expense_id", F.col("employee_amount_reimbursement").alias("reimbursement"),
                    "converted",
                    (F.col("employee_amount_reimbursement") - F.col("converted")).cast("decimal(25,4)").alias("difference")))


REIMBURSEMENT_MISMATCH_SQL = """
WITH c AS (
  SELECT DISTINCT expense_id, CAST(CASE expense_currency WHEN 'EUR' THEN expense_amount * 1.16
                                            WHEN 'INR' THEN expense_amount * 0.06
                                            ELSE expense_amount END AS DECIMAL(24,4)) AS converted,
         expense_amount, expense_currency, expense_category, is_deleted_flag, attendees_count, receipt_attach,
         transaction_date
  FROM expense)
SELECT d.report_id, d.expense_id, d.employee_amount_reimbursement AS reimbursement, c.converted,
       CAST(d.employee_amount_reimbursement - c.converted AS DECIMAL(25,4)) AS difference
FROM (SELECT DISTINCT * FROM report) d JOIN c ON d.expense_id = c.expense_id
WHERE d.approve_by IS NOT NULL AND d.employee_amount_reimbursement IS NOT NULL
  AND d.employee_amount_reimbursement <> c.converted
"""


# ---------------------------------------------------------------- exceptions and claims

def exceptions_by_code_severity(expense_exception: DataFrame) -> DataFrame:
    """Exceptions per exact (code, severity) with the distinct expenses affected."""
    return (expense_exception.groupBy("exception_code", "severity_level")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("expense_id").alias("n_expenses")))


EXCEPTIONS_BY_CODE_SEVERITY_SQL = """
SELECT exception_code, severity_level, COUNT(*) AS n_rows, COUNT(DISTINCT expense_id) AS n_expenses
FROM expense_exception GROUP BY exception_code, severity_level
"""


def exception_rate_by_category(expense: DataFrame, expense_exception: DataFrame) -> DataFrame:
    """Share of distinct expenses per category that carry at least one policy exception."""
    flagged = (expense_exception.where(F.col("expense_id").isNotNull()).select("expense_id").distinct()
               .withColumn("has_exception", F.lit(1)))
    expenses = (expense.where(F.col("expense_category").isNotNull())
                .select("expense_category", "expense_id").distinct())
    return (expenses.join(flagged, "expense_id", "left")
            .groupBy("expense_category")
            .agg(F.count(F.lit(1)).alias("n_expenses"),
                 F.count("has_exception").alias("n_with_exception"))
            .withColumn("exception_rate", F.col("n_with_exception").cast("double") / F.col("n_expenses")))


EXCEPTION_RATE_BY_CATEGORY_SQL = """
WITH x AS (SELECT DISTINCT expense_category, expense_id FROM expense WHERE expense_category IS NOT NULL),
     f AS (SELECT DISTINCT expense_id FROM expense_exception WHERE expense_id IS NOT NULL)
SELECT x.expense_category, COUNT(*) AS n_expenses, COUNT(f.expense_id) AS n_with_exception,
       CAST(COUNT(f.expense_id) AS DOUBLE) / COUNT(*) AS exception_rate
FROM x LEFT JOIN f ON x.expense_id = f.expense_id
GROUP BY x.expense_category
"""


def duplicate_expense_claims(report: DataFrame) -> DataFrame:
    """Expenses claimed by two or more different report ids."""
    return (report.where(F.col("expense_id").isNotNull())
            .groupBy("expense_id").agg(F.countDistinct("report_id").alias("n_reports"))
            .where(F.col("n_reports") >= 2))


DUPLICATE_EXPENSE_CLAIMS_SQL = """
SELECT expense_id, COUNT(DISTINCT report_id) AS n_reports FROM report
WHERE expense_id IS NOT NULL GROUP BY expense_id HAVING COUNT(DISTINCT report_id) >= 2
"""


def unclaimed_expenses(expense: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct live (not soft-deleted) expenses that no report claims."""
    claimed = report.where(F.col("expense_id").isNotNull()).select("expense_id")
    live = expense.distinct().where(~F.coalesce(F.col("is_deleted_flag"), F.lit(False)))
    return (live.join(claimed, "expense_id", "left_anti")
            .select("expense_id", "expense_category", "expense_amount", "expense_currency", "transaction_date"))


UNCLAIMED_EXPENSES_SQL = """
SELECT expense_id, expense_category, expense_amount, expense_currency, transaction_date
FROM (SELECT DISTINCT * FROM expense) d
WHERE d.is_deleted_flag IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM report r WHERE r.expense_id = d.expense_id)
"""


def daily_report_volume(report: DataFrame) -> DataFrame:
    """Reports created per calendar day, distinct ids and rows with an approver."""
    return (report.groupBy(F.to_date("creation_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("report_id").alias("n_distinct_reports"),
                 F.count("approve_by").alias("n_approved")))


DAILY_REPORT_VOLUME_SQL = """
SELECT CAST(creation_date AS DATE) AS day, COUNT(*) AS n_reports, COUNT(DISTINCT report_id) AS n_distinct_reports,
       COUNT(approve_by) AS n_approved
FROM report GROUP BY 1
"""


def shared_email_addresses(employee: DataFrame) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by more than one employee, with the sorted ids."""
    key = trim_lower(F.col("email_address"))
    return (employee.where(F.col("email_address").isNotNull())
            .groupBy(key.alias("email_key"))
            .agg(F.count(F.lit(1)).alias("n_employees"), F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
            .where(F.col("n_employees") >= 2))


SHARED_EMAIL_ADDRESSES_SQL = """
SELECT lower(trim(email_address)) AS email_key, COUNT(*) AS n_employees,
       list_sort(list(employee_id)) AS employee_ids
FROM employee WHERE email_address IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def expense_amount_outliers(expense: DataFrame, min_rows: int = 20, factor: int = 10) -> DataFrame:
    """Expenses more than ``factor`` times the lower median of their (category, currency) group.

    The exact lower median is the value at position ceil(n/2). Rows are first counted per
    (group, amount) with map-side combining; a running count over those values in amount order
    (computed in range buckets, so no group is sorted in one task) then locates the median value.
    """
    ensure_checkpoint_dir(expense.sparkSession)
    # Rows with one expense_id are copies, so the columns used here tell them apart; de-duplicate them once.
    rows = (expense.where(F.col("expense_category").isNotNull())
            .select("expense_id", "expense_category", "expense_currency", "expense_amount").distinct().checkpoint())
    keys = ["expense_category", "expense_currency"]
    values = rows.groupBy(*keys, "expense_amount").agg(F.count(F.lit(1)).alias("c"))
    sizes = values.groupBy(*keys).agg(F.sum("c").alias("n")).where(F.col("n") >= min_rows)
    ranked = running_aggregate(values, keys, ["expense_amount"], "c", "upto")
    sizes = sizes.withColumnsRenamed({k: f"s_{k}" for k in keys})
    target = F.ceil(F.col("n") / 2)
    medians = (ranked.join(sizes, [ranked[k].eqNullSafe(sizes[f"s_{k}"]) for k in keys])
               .where((F.col("upto") >= target) & (F.col("upto") - F.col("c") < target))
               .select(*[F.col(k).alias(f"g_{k}") for k in keys], F.col("expense_amount").alias("group_median")))
    cond = [rows[k].eqNullSafe(medians[f"g_{k}"]) for k in keys]
    joined = rows.join(medians, cond)
    return (joined.where((F.col("group_median") > 0)
                         & (F.col("expense_amount") > F.col("group_median") * F.lit(factor)))
            .select("expense_id", "expense_category", "expense_currency", "expense_amount", "group_median",
                    (F.col("expense_amount").cast("double") / F.col("group_median").cast("double")).alias("ratio")))


EXPENSE_AMOUNT_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM expense WHERE expense_category IS NOT NULL),
r AS (SELECT d.*, row_number() OVER (PARTITION BY expense_category, expense_currency ORDER BY expense_amount) AS rn,
             COUNT(*) OVER (PARTITION BY expense_category, expense_currency) AS n FROM d),
m AS (SELECT expense_category, expense_currency, expense_amount AS group_median FROM r
      WHERE n >= 20 AND rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT d.expense_id, d.expense_category, d.expense_currency, d.expense_amount, m.group_median,
       CAST(d.expense_amount AS DOUBLE) / CAST(m.group_median AS DOUBLE) AS ratio
FROM d JOIN m ON d.expense_category = m.expense_category
             AND d.expense_currency IS NOT DISTINCT FROM m.expense_currency
WHERE m.group_median > 0 AND d.expense_amount > m.group_median * 10
"""


def late_arriving_reports(report: DataFrame) -> DataFrame:
    """Reports created more than a day before the latest report with a smaller id.

    ``prior_max`` is a running maximum in report_id order over one row per id (rows sharing an id
    are not prior to each other), computed in ordered range buckets rather than one window over the
    whole table.
    """
    per_id = report.groupBy("report_id").agg(F.max("creation_date").alias("id_max"))
    prior = running_aggregate(per_id, [], ["report_id"], "id_max", "prior_max", how="max", inclusive=False)
    late_us = micros_between(F.col("creation_date"), F.col("prior_max"))
    rows = report.join(prior.select("report_id", "prior_max"), "report_id")
    return (rows.where(late_us > F.lit(MICROS_PER_DAY)).distinct()
            .select("report_id", "creation_date", "prior_max",
                    F.floor(late_us / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late")))


LATE_ARRIVING_REPORTS_SQL = """
WITH ids AS (SELECT report_id, MAX(creation_date) AS m FROM report GROUP BY report_id),
pm AS (SELECT report_id, MAX(m) OVER (ORDER BY report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
       FROM ids)
SELECT d.report_id, d.creation_date, pm.prior_max,
       CAST(floor((epoch_us(pm.prior_max) - epoch_us(d.creation_date)) / 86400000000) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM report) d JOIN pm ON d.report_id = pm.report_id
WHERE epoch_us(pm.prior_max) - epoch_us(d.creation_date) > 86400000000
"""


# ---------------------------------------------------------------- jobs

def _r(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def approval_field_disagreements_job(spark: SparkSession, root: str) -> DataFrame:
    return approval_field_disagreements(*_r(spark, root, "report"))


def approval_latency_by_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return approval_latency_by_cost_center(*_r(spark, root, "report", "employee"))


def approved_unpaid_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return approved_unpaid_reports(*_r(spark, root, "report"))


def approved_with_severe_exceptions_job(spark: SparkSession, root: str) -> DataFrame:
    return approved_with_severe_exceptions(*_r(spark, root, "report", "expense_exception"))


def approver_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return approver_workload(*_r(spark, root, "report"))


def budget_overrun_job(spark: SparkSession, root: str) -> DataFrame:
    return budget_overrun(*_r(spark, root, "report", "employee"))


def cost_center_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_center_headcount(*_r(spark, root, "employee"))


def monthly_spend_by_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_spend_by_cost_center(*_r(spark, root, "report", "employee"))


def receipt_missing_by_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_missing_by_cost_center(*_r(spark, root, "report", "employee"))


def employee_reimbursement_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_reimbursement_totals(*_r(spark, root, "report", "employee"))


def top_spenders_per_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders_per_cost_center(*_r(spark, root, "report", "employee"))


def expense_usd_by_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return expense_usd_by_cost_center(*_r(spark, root, "report", "employee", "expense"))


def cost_center_category_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_center_category_rollup(*_r(spark, root, "report", "employee", "expense"))


def reimbursement_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return reimbursement_mismatch(*_r(spark, root, "report", "expense"))


def exceptions_by_code_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return exceptions_by_code_severity(*_r(spark, root, "expense_exception"))


def exception_rate_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return exception_rate_by_category(*_r(spark, root, "expense", "expense_exception"))


def duplicate_expense_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_expense_claims(*_r(spark, root, "report"))


def unclaimed_expenses_job(spark: SparkSession, root: str) -> DataFrame:
    return unclaimed_expenses(*_r(spark, root, "expense", "report"))


def daily_report_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_report_volume(*_r(spark, root, "report"))


def shared_email_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_email_addresses(*_r(spark, root, "employee"))


def expense_amount_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return expense_amount_outliers(*_r(spark, root, "expense"))


def late_arriving_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arriving_reports(*_r(spark, root, "report"))



# ---------------------------------------------------------------- data-quality and category reports

def exception_code_variants(expense_exception: DataFrame) -> DataFrame:
    """Per exception code compared ignoring case and surrounding blanks: how many spellings,
    messages and severity texts it carries, and its rows. Codes with one spelling, one message and
    one severity are left out, so the result lists only codes that need cleaning."""
    key = trim_lower(F.col("exception_code"))
    return (expense_exception.where(F.col("exception_code").isNotNull())
            .groupBy(key.alias("code_key"))
            .agg(F.countDistinct("exception_code").alias("n_spellings"),
                 F.countDistinct("exception_message").alias("n_messages"),
                 F.countDistinct("severity_level").alias("n_severities"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where((F.col("n_spellings") > 1) | (F.col("n_messages") > 1) | (F.col("n_severities") > 1)))


EXCEPTION_CODE_VARIANTS_SQL = """
SELECT lower(trim(exception_code)) AS code_key, COUNT(DISTINCT exception_code) AS n_spellings,
       COUNT(DISTINCT exception_message) AS n_messages, COUNT(DISTINCT severity_level) AS n_severities,
       COUNT(*) AS n_rows
FROM expense_exception WHERE exception_code IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT exception_code) > 1 OR COUNT(DISTINCT exception_message) > 1
    OR COUNT(DISTINCT severity_level) > 1
"""


def category_spend_usd_by_year(report: DataFrame, expense: DataFrame) -> DataFrame:
    """Approved claims per expense category (case and surrounding blanks ignored) and creation
    year, with the linked expense amounts converted to US dollars."""
    claims = (approved_by_name(report).where(F.col("expense_id").isNotNull())
              .groupBy("expense_id", F.year("creation_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n")))
    usd = to_usd(F.col("expense_amount"), F.col("expense_currency"))
    expenses = distinct_expenses(expense, "expense_category", "expense_amount", "expense_currency").select(
        "expense_id", trim_lower(F.col("expense_category")).alias("category"), usd.alias("usd"))
    return (claims.join(expenses, "expense_id")
            .groupBy("category", "year")
            .agg(F.sum("n").alias("n_claims"),
                 F.sum(F.col("usd") * F.col("n").cast("decimal(18,0)")).cast("decimal(34,4)").alias("spent_usd")))


CATEGORY_SPEND_USD_BY_YEAR_SQL = """
SELECT lower(trim(x.expense_category)) AS category, CAST(year(r.creation_date) AS INTEGER) AS year,
       COUNT(*) AS n_claims,
       CAST(SUM(CASE x.expense_currency WHEN 'EUR' THEN x.expense_amount * 1.16
                                        WHEN 'INR' THEN x.expense_amount * 0.06
                                        ELSE x.expense_amount END) AS DECIMAL(34,4)) AS spent_usd
FROM report r JOIN (SELECT DISTINCT * FROM expense) x ON r.expense_id = x.expense_id
WHERE r.approve_by IS NOT NULL
GROUP BY 1, 2
"""


def exception_code_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return exception_code_variants(*_r(spark, root, "expense_exception"))


def category_spend_usd_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return category_spend_usd_by_year(*_r(spark, root, "report", "expense"))

ORACLE_CASES = [
    (approval_field_disagreements_job, APPROVAL_FIELD_DISAGREEMENTS_SQL),
    (approval_latency_by_cost_center_job, APPROVAL_LATENCY_BY_COST_CENTER_SQL),
    (approved_unpaid_reports_job, APPROVED_UNPAID_REPORTS_SQL),
    (approved_with_severe_exceptions_job, APPROVED_WITH_SEVERE_EXCEPTIONS_SQL),
    (approver_workload_job, APPROVER_WORKLOAD_SQL),
    (budget_overrun_job, BUDGET_OVERRUN_SQL),
    (cost_center_headcount_job, COST_CENTER_HEADCOUNT_SQL),
    (monthly_spend_by_cost_center_job, MONTHLY_SPEND_BY_COST_CENTER_SQL),
    (receipt_missing_by_cost_center_job, RECEIPT_MISSING_BY_COST_CENTER_SQL),
    (employee_reimbursement_totals_job, EMPLOYEE_REIMBURSEMENT_TOTALS_SQL),
    (top_spenders_per_cost_center_job, TOP_SPENDERS_PER_COST_CENTER_SQL),
    (expense_usd_by_cost_center_job, EXPENSE_USD_BY_COST_CENTER_SQL),
    (cost_center_category_rollup_job, COST_CENTER_CATEGORY_ROLLUP_SQL),
    (reimbursement_mismatch_job, REIMBURSEMENT_MISMATCH_SQL),
    (exceptions_by_code_severity_job, EXCEPTIONS_BY_CODE_SEVERITY_SQL),
    (exception_rate_by_category_job, EXCEPTION_RATE_BY_CATEGORY_SQL),
    (duplicate_expense_claims_job, DUPLICATE_EXPENSE_CLAIMS_SQL),
    (unclaimed_expenses_job, UNCLAIMED_EXPENSES_SQL),
    (daily_report_volume_job, DAILY_REPORT_VOLUME_SQL),
    (shared_email_addresses_job, SHARED_EMAIL_ADDRESSES_SQL),
    (expense_amount_outliers_job, EXPENSE_AMOUNT_OUTLIERS_SQL),
    (late_arriving_reports_job, LATE_ARRIVING_REPORTS_SQL),
    (exception_code_variants_job, EXCEPTION_CODE_VARIANTS_SQL),
    (category_spend_usd_by_year_job, CATEGORY_SPEND_USD_BY_YEAR_SQL),
]
