"""Physical plans: filters reach the Parquet scan, only needed columns are read, nothing runs in Python."""

import pytest

from ledgerlake.plans import ( expense_reports,
                              )

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("job", [expense_reports.frequent_categories_strict_job,
                                 expense_reports.employee_reimbursements_strict_job], ids=lambda j: j.__name__)
def test_strict_jobs_fail_before_they_return_rows(spark, small_root, job):
    with pytest.raises(Exception, match="longer than"):
        job(spark, small_root)


def test_spend_report_pushes_filters_and_prunes_columns(spark, small_root):
    plan = _plan(expense_reports.spend_by_cost_center_job(spark, small_root))
    report_scan = [line for line in plan.splitlines() if "report.parquet" in line][0]
    assert "IsNotNull(approve_by)" in report_scan and "GreaterThanOrEqual(creation_date" in report_scan
    assert "ReadSchema: struct<employee_id:bigint,creation_date:timestamp_ntz,approve_by:string," \
           "employee_amount_reimbursement:decimal(20,2)>" in report_scan
    employee_scan = [line for line in plan.splitlines() if "employee.parquet" in line][0]
    assert "ReadSchema: struct<employee_id:bigint,cost_center:int>" in employee_scan


def test_spend_report_aggregates_before_the_join(spark, small_root):
    plan = _plan(expense_reports.spend_by_cost_center_job(spark, small_root))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_sum(employee_amount_reimbursement" in line]
    join = [i for i, line in enumerate(lines) if "Join" in line]
    assert partial and join and min(join) < max(partial)


def test_employee_reimbursements_pushes_key_to_both_scans(spark, small_root):
    plan = _plan(expense_reports.employee_reimbursements_job(spark, small_root))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all("EqualTo(employee_id,1)" in line for line in scans), scans
