"""Claims after approval: charging them to cost centers, drawing the auditors' sample, refreshing copied columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import to_usd
from ledgerlake.operators.running import running_aggregate
from ledgerlake.plans.corrections import MERGE_REPORT_CORRECTIONS_SQL, resolve_reports
from ledgerlake.plans.expense_reports import approved_by_name
from ledgerlake.session import new_run_dir
from ledgerlake.sources.batches import BATCH, read_batch, read_batches, write_batch
from ledgerlake.sources.models import REPORT
from ledgerlake.sources.sinks import write_version
from ledgerlake.sources.tables import read_table

# ---------------------------------------------------------------- charges to cost centers

CHARGES = T.StructType().add("expense_id", "long").add("cost_center", "integer").add("n_claimants", "long").add("amount_usd", "decimal(24,2)")


def expense_chargeback(expense: DataFrame, report: DataFrame, employee: DataFrame) -> DataFrame:
    """Every approved expense, split to the cent among the cost centers of the employees who claimed it.

    An expense is charged once, however many reports claim it: its amount in US dollars is shared equally by
    its distinct, known claimants, and the cents left over go to the lowest employee ids. Deleted expenses and
    those without a claimant are left out. Claimants are numbered across tasks, so that an expense which a
    large share of all employees claim is no single task's work.
    """
    claimed = approved_by_name(resolve_reports(report)).select("expense_id", "employee_id").distinct()
    claimants = (claimed.join(employee, "employee_id").groupBy("expense_id", "employee_id")
                 .agg(F.min("cost_center").alias("cost_center"), F.lit(1).alias("one")))
    live = expense.where(~F.coalesce("is_deleted_flag", F.lit(False))).distinct()
    dollars = F.round(to_usd(F.col("expense_amount"), F.col("expense_currency")), 2)
    amounts = live.select("expense_id", F.signum(dollars).cast("int").alias("sign"),
                          (F.abs(dollars) * 100).cast("decimal(26,0)").alias("cents"))
    placed = running_aggregate(claimants.join(amounts, "expense_id"), ["expense_id"], ["employee_id"], "one", "place")
    sharers = placed.groupBy("expense_id").agg(F.max("place").alias("n"))
    left_over = F.col("cents") % F.col("n")
    share = ((F.col("cents") - left_over) / F.col("n")).cast("decimal(26,0)") + (F.col("place") <= left_over).cast("int")
    return (placed.join(sharers, "expense_id").groupBy("expense_id", "cost_center", "sign")
            .agg(F.count(F.lit(1)).alias("n_claimants"), F.sum(share).alias("cents"))
            .select("expense_id", "cost_center", "n_claimants",
                    (F.col("cents").cast("decimal(28,0)") * F.col("sign") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(24,2)").alias("amount_usd")))


def post_chargeback(spark: SparkSession, charges: DataFrame, journal: str, posting: str) -> DataFrame:
    """Add the charges of expenses that no other posting holds to the journal, and return them as stored.

    Repeating a posting replaces it, so an expense is never charged twice.
    """
    earlier = read_batches(spark, journal, CHARGES).where(F.col(BATCH) != posting).select("expense_id")
    write_batch(charges.join(earlier, "expense_id", "left_anti"), journal, posting)
    return read_batch(spark, journal, posting, CHARGES)


def expense_chargeback_job(spark: SparkSession, root: str) -> DataFrame:
    charges = expense_chargeback(*[read_table(spark, root, t) for t in ("expense", "report", "employee")])
    return post_chargeback(spark, charges, new_run_dir(spark, "chargeback_journal"), "first")


EXPENSE_CHARGEBACK_SQL = f"""
WITH claimants AS (
  SELECT DISTINCT r.expense_id, e.employee_id, e.cost_center
  FROM ({MERGE_REPORT_CORRECTIONS_SQL}) r JOIN employee e ON r.employee_id = e.employee_id WHERE r.approve_by IS NOT NULL),
amounts AS (
  SELECT DISTINCT expense_id, CAST(100 * round(CAST(expense_amount AS DECIMAL(24,4)) * CASE expense_currency
    WHEN 'EUR' THEN 1.16 WHEN 'INR' THEN 0.06 ELSE 1.00 END, 2) AS BIGINT) AS cents
  FROM expense WHERE is_deleted_flag IS NOT TRUE),
placed AS (
  SELECT c.*, a.cents, COUNT(*) OVER (PARTITION BY c.expense_id) AS n,
         row_number() OVER (PARTITION BY c.expense_id ORDER BY c.employee_id) AS place
  FROM claimants c JOIN amounts a ON a.expense_id = c.expense_id)
SELECT expense_id, cost_center, COUNT(*) AS n_claimants,
       CAST(SUM(sign(cents) * (abs(cents) // n + CASE WHEN place <= abs(cents) % n THEN 1 ELSE 0 END)) AS DECIMAL(24,2)) / 100 AS amount_usd
FROM placed GROUP BY expense_id, cost_center
"""


# ---------------------------------------------------------------- audit sample

def claim_audit_sample(report: DataFrame, interval: int = 10_000) -> DataFrame:
    """Approved claims drawn so that every reimbursed dollar has the same chance of being checked.

    Claims lie end to end in order of their ids, each as long as its reimbursement. A sampling point stands in
    the middle of every ``interval`` dollars, and a claim is drawn when it covers one, so all claims of at least
    that length are. ``end_position`` is the exact total up to and including the claim.
    """
    reimbursement = F.col("employee_amount_reimbursement")
    claims = (approved_by_name(resolve_reports(report)).where(reimbursement > 0)
              .select("report_id", "employee_id", reimbursement.alias("reimbursement")))
    laid = running_aggregate(claims, [], ["report_id"], "reimbursement", "end_position")
    points = f"(CAST({{}} AS DECIMAL(30,2)) + {interval // 2}) DIV {interval}"
    n_points = F.expr(points.format("end_position")) - F.expr(points.format("end_position - reimbursement"))
    return (laid.select("report_id", "employee_id", "reimbursement", F.col("end_position").cast("decimal(30,2)").alias("end_position"),
                        n_points.alias("n_points")).where("n_points > 0"))


def claim_audit_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_audit_sample(read_table(spark, root, "report"))


CLAIM_AUDIT_SAMPLE_SQL = f"""
WITH laid AS (
  SELECT report_id, employee_id, employee_amount_reimbursement AS reimbursement,
         SUM(employee_amount_reimbursement) OVER (ORDER BY report_id) AS end_position
  FROM ({MERGE_REPORT_CORRECTIONS_SQL}) r WHERE approve_by IS NOT NULL AND employee_amount_reimbursement > 0),
drawn AS (
  SELECT *, CAST(floor((end_position + 5000) / 10000) - floor((end_position - reimbursement + 5000) / 10000) AS BIGINT) AS n_points FROM laid)
SELECT * FROM drawn WHERE n_points > 0
"""


# ---------------------------------------------------------------- copied columns of reports

def refresh_report_copies(report: DataFrame, expense: DataFrame, expense_exception: DataFrame) -> DataFrame:
    """All reports with the exception count and receipt flag of their expense, and whether they were ``outdated``.

    Reports without a known expense have nothing to copy and keep their values. Exact copies of an exception
    count once.
    """
    exceptions = expense_exception.distinct().groupBy("expense_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    facts = (expense.groupBy("expense_id").agg(F.max("receipt_attach").alias("receipt")).join(exceptions, "expense_id", "left")
             .select("expense_id", F.struct(F.coalesce("n", F.lit(0)).alias("exception_count"), F.col("receipt").alias("is_receipt_attach")).alias("right")))
    copied = ("exception_count", "is_receipt_attach")
    wrong = ~(F.col(copied[0]).eqNullSafe(F.col(f"right.{copied[0]}")) & F.col(copied[1]).eqNullSafe(F.col(f"right.{copied[1]}")))
    known = F.col("right").isNotNull()
    return (report.join(facts, "expense_id", "left")
            .select(*[F.when(known, F.col(f"right.{c}")).otherwise(F.col(c)).alias(c) if c in copied else F.col(c) for c in REPORT.names],
                    (known & wrong).alias("outdated")))


def refresh_stored_reports(report: DataFrame, expense: DataFrame, expense_exception: DataFrame, versions: str) -> DataFrame:
    """Store the refreshed reports as the next version and return those that were outdated.

    The stored files also mark these reports, so that the tables are joined once; readers of the declared
    columns don't see the mark.
    """
    path = write_version(refresh_report_copies(report, expense, expense_exception), f"{versions}/report")
    return (report.sparkSession.read.schema(REPORT.schema.add("outdated", "boolean")).parquet(path).where("outdated")
            .select("report_id", "expense_id", "exception_count", "is_receipt_attach"))


def refresh_report_copies_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_stored_reports(*[read_table(spark, root, t) for t in ("report", "expense", "expense_exception")],
                                  new_run_dir(spark, "report_versions"))


REFRESH_REPORT_COPIES_SQL = """
WITH facts AS (
  SELECT x.expense_id, x.receipt_attach, COUNT(e.expense_id) AS n
  FROM (SELECT DISTINCT expense_id, receipt_attach FROM expense) x
  LEFT JOIN (SELECT DISTINCT * FROM expense_exception) e ON e.expense_id = x.expense_id GROUP BY ALL)
SELECT r.report_id, r.expense_id, f.n AS exception_count, f.receipt_attach AS is_receipt_attach
FROM report r JOIN facts f ON f.expense_id = r.expense_id
WHERE r.exception_count IS DISTINCT FROM f.n OR r.is_receipt_attach IS DISTINCT FROM f.receipt_attach
"""

ORACLE_CASES = [
    (expense_chargeback_job, EXPENSE_CHARGEBACK_SQL),
    (claim_audit_sample_job, CLAIM_AUDIT_SAMPLE_SQL),
    (refresh_report_copies_job, REFRESH_REPORT_COPIES_SQL),
]
