"""Reporting lines and claim-sharing groups: management chains, team spend, shared-claim components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.graph import chain_summary, connected_components, star_edges, team_totals
from ledgerlake.plans.expense_reports import MONEY_SUM, approved_by_name
from ledgerlake.sources.tables import read_table


def org_chain_depth(employee: DataFrame) -> DataFrame:
    """Per employee: links followed up the management chain, its top and whether it loops.

    A chain ends at an employee whose manager is NULL or unknown (that employee is the top) or
    when it would revisit an employee (a loop: top NULL, depth = distinct employees visited - 1).
    Computed by pointer doubling, so the number of rounds grows with the logarithm of the longest
    chain, not its length.
    """
    summary = chain_summary(employee, "employee_id", "manager_id").withColumnRenamed("id", "employee_id")
    return employee.select("employee_id").join(summary, "employee_id", "left").select(
        "employee_id", "depth", "top_id", "in_cycle")


def manager_team_spend(employee: DataFrame, report: DataFrame) -> DataFrame:
    """Per employee: size and approved spend of the whole reporting line under them (themselves included).

    Report rows are summed per claimant first; the per-claimant sums are then rolled up the
    management forest by doubling (a loop's members all share the loop's whole basin).
    """
    own = (approved_by_name(report).where(F.col("employee_id").isNotNull())
           .groupBy("employee_id").agg(F.sum("employee_amount_reimbursement").alias("w"))
           .withColumnRenamed("employee_id", "id"))
    teams = team_totals(employee, "employee_id", "manager_id", own).withColumnRenamed("id", "employee_id")
    return (employee.select("employee_id").join(teams, "employee_id", "left")
            .select("employee_id", F.coalesce("team_size", F.lit(1)).cast("bigint").alias("team_size"),
                    F.coalesce(F.col("team_total"), F.lit(0)).cast(MONEY_SUM).alias("team_spend")))


def shared_claim_groups(report: DataFrame) -> DataFrame:
    """Employees connected by claiming the same expenses, directly or through a chain of shared claims."""
    edges = star_edges(report, "employee_id", "expense_id")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("employee_id"), F.col("component").alias("group_id"), "group_size"))


def org_chain_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return org_chain_depth(read_table(spark, root, "employee"))


def manager_team_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_team_spend(read_table(spark, root, "employee"), read_table(spark, root, "report"))


def shared_claim_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_claim_groups(read_table(spark, root, "report"))


_WALK_SQL = """
WITH RECURSIVE emp AS (SELECT employee_id, manager_id FROM employee),
known AS (SELECT e.employee_id, CASE WHEN k.employee_id IS NOT NULL THEN e.manager_id END AS nxt
          FROM emp e LEFT JOIN (SELECT DISTINCT employee_id FROM emp) k ON e.manager_id = k.employee_id),
walk(start, cur, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM emp
  UNION ALL
  SELECT w.start, k.nxt, w.steps + 1, list_append(w.path, k.nxt)
  FROM walk w JOIN known k ON k.employee_id = w.cur
  WHERE k.nxt IS NOT NULL AND NOT list_contains(w.path, k.nxt))
"""

ORG_CHAIN_DEPTH_SQL = _WALK_SQL + """
SELECT w.start AS employee_id,
       CAST(CASE WHEN k.nxt IS NOT NULL THEN len(w.path) - 1 ELSE w.steps END AS INTEGER) AS depth,
       CASE WHEN k.nxt IS NULL THEN w.cur END AS top_id,
       k.nxt IS NOT NULL AS in_cycle
FROM walk w JOIN known k ON k.employee_id = w.cur
WHERE k.nxt IS NULL OR list_contains(w.path, k.nxt)
"""

MANAGER_TEAM_SPEND_SQL = _WALK_SQL + """,
own AS (SELECT employee_id, SUM(employee_amount_reimbursement) AS s FROM report
        WHERE approve_by IS NOT NULL GROUP BY employee_id)
SELECT w.cur AS employee_id, COUNT(*) AS team_size, CAST(COALESCE(SUM(o.s), 0) AS DECIMAL(30,2)) AS team_spend
FROM walk w LEFT JOIN own o ON o.employee_id = w.start
GROUP BY w.cur
"""

SHARED_CLAIM_GROUPS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT employee_id, expense_id FROM report
                     WHERE employee_id IS NOT NULL AND expense_id IS NOT NULL),
links AS (SELECT DISTINCT a.employee_id AS u, b.employee_id AS v
          FROM m a JOIN m b ON a.expense_id = b.expense_id AND a.employee_id <> b.employee_id),
reach(node, other) AS (SELECT u, u FROM links UNION SELECT r.node, l.v FROM reach r JOIN links l ON r.other = l.u)
SELECT node AS employee_id, MIN(other) AS group_id, COUNT(DISTINCT other) AS group_size
FROM reach GROUP BY node
"""

ORACLE_CASES = [
    (org_chain_depth_job, ORG_CHAIN_DEPTH_SQL),
    (manager_team_spend_job, MANAGER_TEAM_SPEND_SQL),
    (shared_claim_groups_job, SHARED_CLAIM_GROUPS_SQL),
]
