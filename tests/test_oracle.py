"""Every job that has a SQL statement of its result returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the odd copy (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from helpers import assert_same_rows, duck_for
from ledgerlake.plans import appends as ap
from ledgerlake.plans import expense_reports as er
from ledgerlake.plans import corrections as co
from ledgerlake.plans import hierarchy as hi
from ledgerlake.plans import sql_functions as sf
from ledgerlake.streaming import jobs as sj

CASES = [
    (er.spend_by_cost_center_job, er.SPEND_BY_COST_CENTER_SQL),
    (er.convert_expense_currency_job, er.CONVERT_EXPENSE_CURRENCY_SQL),
    (er.convert_expense_currency_folded_job, er.CONVERT_EXPENSE_CURRENCY_FOLDED_SQL),
    (er.unapproved_expenses_job, er.UNAPPROVED_EXPENSES_SQL),
    (er.frequent_categories_job, er.FREQUENT_CATEGORIES_SQL),
    (er.frequent_categories_folded_job, er.FREQUENT_CATEGORIES_FOLDED_SQL),
    (er.live_frequent_categories_job, er.LIVE_FREQUENT_CATEGORIES_SQL),
    (er.employee_reimbursements_job, er.EMPLOYEE_REIMBURSEMENTS_SQL),
]

CASES += [(ap.assign_exception_ids_job, ap.ASSIGN_EXCEPTION_IDS_SQL)]
CASES += [(co.merge_report_corrections_job, co.MERGE_REPORT_CORRECTIONS_SQL)] + hi.ORACLE_CASES
CASES += sj.ORACLE_CASES + [(sj.stream_report_upsert_job, co.MERGE_REPORT_CORRECTIONS_SQL)]
CASES += [(sf.report_sql_functions_job, sf.REPORT_SQL_FUNCTIONS_SQL)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    con = duck_for(root)
    assert_same_rows(job(spark, root), con, sql)
