"""The reports as parameterised SQL table functions, callable in ``FROM`` clauses and ``LATERAL`` joins.

``register_report_functions`` registers the expense tables as temporary views and defines
temporary SQL table functions over them. Catalyst inlines a SQL table function like a view, so a
``LATERAL`` call per employee becomes an ordinary join and filters reach the Parquet scans.

A NULL bound makes ``spend_by_cost_center`` return no rows in SQL; the Python function raises instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import read_table

VIEW_PREFIX = "ledgerlake_"

FUNCTIONS = {
    "frequent_categories": """
CREATE OR REPLACE TEMPORARY FUNCTION frequent_categories(min_count BIGINT DEFAULT 2)
RETURNS TABLE (expense_type STRING, total BIGINT)
RETURN SELECT expense_category, COUNT(expense_category) FROM {p}expense
       GROUP BY expense_category HAVING COUNT(expense_category) >= min_count
""",
    "employee_reimbursements": """
CREATE OR REPLACE TEMPORARY FUNCTION employee_reimbursements(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
                                                             employee BIGINT)
RETURNS TABLE (employee_id BIGINT, report_purpose STRING, reimbursement DECIMAL(20,2))
RETURN SELECT r.employee_id, r.report_purpose, r.employee_amount_reimbursement
       FROM {p}report r JOIN {p}employee e ON r.employee_id = e.employee_id
       WHERE r.employee_id = employee AND r.creation_date BETWEEN start_ts AND end_ts
""",
    "spend_by_cost_center": """
CREATE OR REPLACE TEMPORARY FUNCTION spend_by_cost_center(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ)
RETURNS TABLE (cost_center INT, spent DECIMAL(30,2))
RETURN SELECT e.cost_center, CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2))
       FROM {p}report r JOIN {p}employee e ON r.employee_id = e.employee_id
       WHERE r.approve_by IS NOT NULL AND r.creation_date BETWEEN start_ts AND end_ts
       GROUP BY e.cost_center
""",
    "convert_expense_currency": """
CREATE OR REPLACE TEMPORARY FUNCTION convert_expense_currency()
RETURNS TABLE (expense_category STRING, expense_id BIGINT, expense_currency STRING, expense_amount DECIMAL(24,4))
RETURN SELECT expense_category, expense_id, expense_currency,
              CAST(CASE expense_currency WHEN 'EUR' THEN expense_amount * 1.16BD
                                         WHEN 'INR' THEN expense_amount * 0.06BD
                                         ELSE expense_amount END AS DECIMAL(24,4))
       FROM {p}expense
""",
    "unapproved_expenses": """
CREATE OR REPLACE TEMPORARY FUNCTION unapproved_expenses()
RETURNS TABLE (expense_category STRING, expense_amount DECIMAL(20,2), report_name STRING, report_purpose STRING,
               employee STRING)
RETURN SELECT x.expense_category, x.expense_amount, r.report_name, r.report_purpose,
              concat(e.first_name, ' ', e.last_name)
       FROM {p}report r JOIN {p}expense x ON r.expense_id = x.expense_id
       JOIN {p}employee e ON r.employee_id = e.employee_id
       WHERE r.approve_date IS NULL
""",
}


def register_report_functions(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register ``expense``, ``report`` and ``employee`` as views and define the report functions."""
    for name in ("expense", "report", "employee"):
        tables[name].createOrReplaceTempView(f"{VIEW_PREFIX}{name}")
    for text in FUNCTIONS.values():
        spark.sql(text.format(p=VIEW_PREFIX))
    return list(FUNCTIONS)


# Per-employee reimbursements for 2016-2019, one table-function call per employee.
REIMBURSEMENTS_BY_EMPLOYEE_QUERY = """
SELECT e.employee_id, COUNT(*) AS n_reports, CAST(SUM(r.reimbursement) AS DECIMAL(30,2)) AS total
FROM ledgerlake_employee e,
     LATERAL employee_reimbursements(TIMESTAMP_NTZ'2016-01-01 00:00:00', TIMESTAMP_NTZ'2019-12-31 23:59:59',
                                     e.employee_id) r
GROUP BY e.employee_id
"""


def report_sql_functions_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the report functions over ``root`` and call one per employee from SQL."""
    register_report_functions(spark, {n: read_table(spark, root, n) for n in ("expense", "report", "employee")})
    return spark.sql(REIMBURSEMENTS_BY_EMPLOYEE_QUERY)


REPORT_SQL_FUNCTIONS_SQL = """
SELECT r.employee_id, COUNT(*) AS n_reports, CAST(SUM(r.employee_amount_reimbursement) AS DECIMAL(30,2)) AS total
FROM report r JOIN employee e ON r.employee_id = e.employee_id
WHERE r.creation_date BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:59:59'
GROUP BY r.employee_id
"""
