"""Guarded changes to the employee table: protected-column updates, delete refusal, soft delete.

Employees are never deleted, only deactivated, and the given budget may not be assigned by an
update batch. Accepted changes are written as a new version of the employee table; refused ones
write nothing and leave the stored table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.changes import (Change, Decision, apply_changes, deactivate, guarded_delete, guarded_update,
                                          judge_change)
from ledgerlake.operators.integrity import check_restrict
from ledgerlake.session import new_run_dir
from ledgerlake.sources.layouts import read_by_key, update_by_key
from ledgerlake.sources.models import EMPLOYEE
from ledgerlake.sources.sinks import read_current, write_version
from ledgerlake.sources.tables import read_table

UPDATE_DECISION_SCHEMA = "accepted boolean, n_matched bigint, n_changed bigint, reason string"


def _inactive() -> F.Column:
    return F.col("is_active_flag") == F.lit(False)


def current_employees(spark: SparkSession, employee: DataFrame, versions: str) -> DataFrame:
    """The newest version stored under ``versions``, or ``employee`` while there is none."""
    stored = read_current(spark, f"{versions}/employee", EMPLOYEE)
    return employee if stored is None else stored


def store_employees(spark: SparkSession, employee: DataFrame, versions: str) -> DataFrame:
    """Write ``employee`` as the newest version and read it back."""
    return spark.read.schema(EMPLOYEE.schema).parquet(write_version(employee, f"{versions}/employee"))


def update_employees(spark: SparkSession, employee: DataFrame, report: DataFrame, where, assignments: dict,
                     versions: str) -> tuple[DataFrame, DataFrame]:
    """Apply a guarded update batch; returns the decision row and the employee table after it.

    The batch starts from the newest version under ``versions`` (from ``employee`` while there is
    none), so changes made one after the other all last. An accepted batch is written as the next
    version. A refused one writes nothing: it assigns a protected column, empties a required one,
    repeats a key or changes the key of an employee that reports refer to.
    """
    employee = current_employees(spark, employee, versions)
    decision, result, stats = guarded_update(employee, where, assignments)
    row = stats.first()
    if decision.accepted:
        broken = judge_change(employee, Change(where, assignments), EMPLOYEE, report).broken_rule
        if broken:
            decision = Decision(False, f"update refused: it breaks the {broken} rule of the table")
    decision_df = spark.createDataFrame(
        [(decision.accepted, row["n_matched"], row["n_changed"] if decision.accepted else 0, decision.reason)],
        UPDATE_DECISION_SCHEMA)
    return decision_df, store_employees(spark, result, versions) if decision.accepted else employee


def update_stored_employees(spark: SparkSession, store: str, report: DataFrame, where, assignments: dict) -> tuple[Decision, int]:
    """Apply a guarded update to employees stored by key; only the buckets of selected rows are rewritten.

    The same rules as in ``update_employees`` refuse a batch, and so does any new value for the key. Returns
    the decision and the number of rewritten buckets.
    """
    broken = judge_change(read_by_key(spark, store, EMPLOYEE), Change(where, assignments), EMPLOYEE, report).broken_rule
    if broken or set(assignments) & set(EMPLOYEE.primary_key):
        return Decision(False, f"update refused: it breaks the {broken or 'key'} rule of the table"), 0
    return Decision(True, "update accepted"), update_by_key(spark, store, EMPLOYEE, where, assignments)


def apply_employee_changes(spark: SparkSession, employee: DataFrame, report: DataFrame, changes: list[Change],
                           versions: str) -> DataFrame:
    """Run updates and deletes in order, keep the accepted ones and store the table they lead to.

    Returns ``change_no, n_matched, accepted, broken_rule`` per change. Like ``update_employees`` it
    starts from the newest stored version.
    """
    start = current_employees(spark, employee, versions)
    result, outcomes = apply_changes(start, changes, EMPLOYEE, report)
    if any(o.broken_rule is None for o in outcomes):
        store_employees(spark, result, versions)
    return spark.createDataFrame(
        [(i, o.n_matched, o.broken_rule is None, o.broken_rule) for i, o in enumerate(outcomes, 1)],
        "change_no int, n_matched bigint, accepted boolean, broken_rule string")


def apply_employee_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Close down cost center 4100: move inactive employees there, then try to blank, re-key, re-budget,
    reactivate and delete employees; the table's rules decide which of these changes stand."""
    moved = F.col("cost_center") == 4100
    first = F.col("employee_id") == 1
    changes = [Change(_inactive(), {"cost_center": F.lit(4100)}),
               Change(moved, {"last_name": F.lit(None)}),
               Change(first, {"employee_id": F.lit(0)}),
               Change(first, {"employee_given_budget": F.lit(0)}),
               Change(moved, {"is_active_flag": F.lit(True)}),
               Change(_inactive())]
    return apply_employee_changes(spark, read_table(spark, root, "employee"), read_table(spark, root, "report"),
                                  changes, new_run_dir(spark, "employee_versions"))


def guarded_budget_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Set each inactive employee's budget to itself: assigns the protected column, so it is refused."""
    decision, _ = update_employees(spark, read_table(spark, root, "employee"), read_table(spark, root, "report"),
                                   _inactive(), {"employee_given_budget": F.col("employee_given_budget")},
                                   new_run_dir(spark, "employee_versions"))
    return decision


def guarded_cost_center_update_job(spark: SparkSession, root: str, cost_center: int = 4100) -> DataFrame:
    """Move inactive employees to one cost center; no protected column is assigned, so it applies."""
    _, table = update_employees(spark, read_table(spark, root, "employee"), read_table(spark, root, "report"),
                                _inactive(), {"cost_center": F.lit(cost_center)},
                                new_run_dir(spark, "employee_versions"))
    return table


GUARDED_COST_CENTER_UPDATE_SQL = """
SELECT employee_id, first_name, last_name, email_address, is_active_flag,
       CASE WHEN is_active_flag = FALSE THEN 4100 ELSE cost_center END AS cost_center,
       employee_given_budget, manager_id
FROM employee
"""


def guarded_employee_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete inactive employees: refused whenever any employee matches; nothing is written."""
    employee = read_table(spark, root, "employee")
    report = read_table(spark, root, "report")
    decision, _ = guarded_delete(employee, _inactive(), ["employee_id"], report, ["employee_id"])
    return decision


def restrict_parent_delete(employee: DataFrame, report: DataFrame) -> DataFrame:
    """Inactive employees that reports still reference, with the number of referencing rows."""
    removal = employee.where(_inactive()).select("employee_id")
    return check_restrict(removal, report, ["employee_id"])


def restrict_parent_delete_job(spark: SparkSession, root: str) -> DataFrame:
    return restrict_parent_delete(read_table(spark, root, "employee"), read_table(spark, root, "report"))


RESTRICT_PARENT_DELETE_SQL = """
SELECT r.employee_id, COUNT(*) AS n_reports FROM report r
WHERE r.employee_id IN (SELECT employee_id FROM employee WHERE is_active_flag = FALSE)
GROUP BY r.employee_id
"""


def deactivate_unreferenced_employees(employee: DataFrame, report: DataFrame) -> DataFrame:
    """Clear the active flag of employees no report references; rows are kept."""
    referenced = report.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    targets = employee.select("employee_id").join(referenced, "employee_id", "left_anti")
    return deactivate(employee, targets, ["employee_id"], "is_active_flag")


def retire_unreferenced_employees(spark: SparkSession, employee: DataFrame, report: DataFrame,
                                  versions: str) -> DataFrame:
    """Deactivate unreferenced employees in the newest stored version and store the next one."""
    employee = current_employees(spark, employee, versions)
    return store_employees(spark, deactivate_unreferenced_employees(employee, report), versions)


def deactivate_unreferenced_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return retire_unreferenced_employees(spark, read_table(spark, root, "employee"), read_table(spark, root, "report"),
                                         new_run_dir(spark, "employee_versions"))


DEACTIVATE_UNREFERENCED_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name, email_address,
       CASE WHEN employee_id IN (SELECT employee_id FROM report WHERE employee_id IS NOT NULL)
            THEN is_active_flag ELSE FALSE END AS is_active_flag,
       cost_center, employee_given_budget, manager_id
FROM employee
"""

ORACLE_CASES = [
    (guarded_cost_center_update_job, GUARDED_COST_CENTER_UPDATE_SQL),
    (restrict_parent_delete_job, RESTRICT_PARENT_DELETE_SQL),
    (deactivate_unreferenced_employees_job, DEACTIVATE_UNREFERENCED_EMPLOYEES_SQL),
]
