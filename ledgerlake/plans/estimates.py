"""Approximate statistics with stated error bounds: distinct claimants, quantiles, frequent claimants.

All three are mergeable aggregates (HyperLogLog++ sketches, quantile summaries, counts): each task
builds a small partial state and only those states are shuffled, so a hot key never gathers its
rows in one task and memory per group stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.expense_reports import approved_by_name
from ledgerlake.sources.tables import read_table

# HyperLogLog++ relative standard deviation: about 1%, far inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000, inside a 1% rank band.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_claimants_by_category(report: DataFrame, expense: DataFrame) -> DataFrame:
    """Estimated distinct employees claiming expenses of each (exact) category.

    Repeated rows need no removal, as the sketch ignores them.
    """
    claims = (report.where(F.col("employee_id").isNotNull() & F.col("expense_id").isNotNull())
              .select("expense_id", "employee_id"))
    categories = (expense.where(F.col("expense_category").isNotNull())
                  .select("expense_id", "expense_category"))
    return (claims.join(categories, "expense_id")
            .groupBy("expense_category")
            .agg(F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("double").alias("n_employees")))


def reimbursement_quantiles_by_cost_center(report: DataFrame, employee: DataFrame) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of approved reimbursements."""
    values = (approved_by_name(report)
              .where(F.col("employee_amount_reimbursement").isNotNull() & F.col("employee_id").isNotNull())
              .select("employee_id", "employee_amount_reimbursement")
              .join(employee.select("employee_id", "cost_center"), "employee_id"))
    q = F.percentile_approx("employee_amount_reimbursement", list(QUANTILES), QUANTILE_ACCURACY)
    return (values.groupBy("cost_center")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("cost_center", "n",
                    *[F.col("q")[i].cast("decimal(20,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))


def frequent_claimants(report: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Employees filing at least ``min_share`` of all report rows, with their counts and shares.

    Counts are exact (a grouped count with map-side combining is as cheap as a sketch here, and its
    output is at most one row per claimant); the total is a scalar subquery.
    """
    total = report.agg(F.count(F.lit(1))).scalar()
    counts = (report.where(F.col("employee_id").isNotNull())
              .groupBy("employee_id").agg(F.count(F.lit(1)).alias("n_reports")))
    return (counts.where(F.col("n_reports") >= F.lit(min_share) * total)
            .select("employee_id", "n_reports", (F.col("n_reports") / total).cast("double").alias("share")))


def approx_distinct_claimants_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_claimants_by_category(read_table(spark, root, "report"), read_table(spark, root, "expense"))


def reimbursement_quantiles_by_cost_center_job(spark: SparkSession, root: str) -> DataFrame:
    return reimbursement_quantiles_by_cost_center(read_table(spark, root, "report"), read_table(spark, root, "employee"))


def frequent_claimants_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_claimants(read_table(spark, root, "report"))
