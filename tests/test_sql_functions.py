"""SQL table functions return what the DataFrame reports return."""

import pytest

from helpers import bag
from ledgerlake.plans import expense_reports as er
from ledgerlake.plans.sql_functions import register_report_functions
from ledgerlake.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small_root):
    t = {n: read_table(spark, small_root, n) for n in ("expense", "report", "employee")}
    register_report_functions(spark, t)
    return t


def test_frequent_categories_function(spark, tables):
    assert bag(spark.sql("SELECT * FROM frequent_categories(2)").collect()) == bag(
        er.frequent_categories(tables["expense"]).collect())
    assert bag(spark.sql("SELECT * FROM frequent_categories()").collect()) == bag(
        er.frequent_categories(tables["expense"]).collect())


def test_employee_reimbursements_function(spark, tables):
    sql = ("SELECT * FROM employee_reimbursements(TIMESTAMP_NTZ'2016-01-01 00:00:00', "
           "TIMESTAMP_NTZ'2019-12-31 23:59:59', 1)")
    df = er.employee_reimbursements(tables["report"], tables["employee"], "2016-01-01 00:00:00",
                                    "2019-12-31 23:59:59", 1)
    assert bag(spark.sql(sql).collect()) == bag(df.collect())
    nulls = "SELECT * FROM employee_reimbursements(NULL, TIMESTAMP_NTZ'2019-12-31 23:59:59', 1)"
    assert spark.sql(nulls).count() == 0


def test_named_reports_as_functions(spark, tables):
    spend = spark.sql("SELECT * FROM spend_by_cost_center(TIMESTAMP_NTZ'2017-01-01 00:00:00', "
                      "TIMESTAMP_NTZ'2018-01-01 00:00:00')")
    assert bag(spend.collect()) == bag(er.spend_by_cost_center(
        tables["report"], tables["employee"], "2017-01-01 00:00:00", "2018-01-01 00:00:00").collect())
    assert bag(spark.sql("SELECT * FROM convert_expense_currency()").collect()) == bag(
        er.convert_currency(tables["expense"]).collect())
    assert bag(spark.sql("SELECT * FROM unapproved_expenses()").collect()) == bag(
        er.unapproved_expenses(tables["expense"], tables["report"], tables["employee"]).collect())
