"""Generated keys are dense and ordered whatever the partitioning; appends run exactly once."""

from datetime import datetime
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.keys import assign_ids
from ledgerlake.plans.appends import append_checked, append_with_generated_keys
from ledgerlake.sources.batches import read_batch, read_store, write_batch
from ledgerlake.sources.models import EXPENSE, REPORT
from ledgerlake.sources.tables import from_rows


def _check_dense(rows, key="k"):
    ids = [r.id for r in rows]
    assert sorted(ids) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.id)
    keys = [(r[key] is not None, r[key]) for r in ordered]
    assert keys == sorted(keys)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=60), st.integers(1, 7))
def test_ids_dense_and_ordered_for_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k int").repartition(parts)
    _check_dense(assign_ids(df, [F.col("k").asc_nulls_first()], "id", num_partitions=parts).collect())


def test_hot_key_is_split_and_numbered(spark):
    # A third of the rows share one key.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    out = assign_ids(df, ["k"], "id", num_partitions=6)
    _check_dense(out.collect())


def test_ids_continue_from_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    out = assign_ids(df, ["k"], "id", start=101).collect()
    assert sorted((r.k, r.id) for r in out) == [(1, 101), (2, 102), (3, 103)]


def _report_rows(n, base=datetime(2019, 2, 1)):
    return [(None, f"r{i}", "p", 1, base, None, None, 0, None, True, None, D("1.00"), None) for i in range(n)]


def test_a_repeated_append_counts_once_and_equal_batches_twice(spark, scratch):
    stored = from_rows(spark, "report", [(40, "old", "p", 1, datetime(2018, 1, 1), None, None, 0, None, True, None,
                                          D("1.00"), None)])
    write_batch(stored, scratch, "initial")
    batch = from_rows(spark, "report", _report_rows(3)).drop("report_id")

    def append(batch_id):
        return sorted(r.report_id for r in append_with_generated_keys(batch, scratch, batch_id).collect())
    assert append("monday") == [41, 42, 43] and append("tuesday") == [44, 45, 46]
    assert append("monday") == [41, 42, 43]
    assert read_store(spark, scratch, stored.schema).count() == 7


def test_a_retried_batch_replaces_what_it_left(spark, scratch):
    rows = from_rows(spark, "report", _report_rows(5)).coalesce(1)
    write_batch(rows.limit(2), scratch, "b1")
    write_batch(rows.limit(1), scratch, "b2")
    write_batch(rows, scratch, "b1")
    assert read_store(spark, scratch, rows.schema).count() == 6 and read_batch(spark, scratch, "b1", rows.schema).count() == 5


def _expense(i, category="Meal"):
    return (i, False, category, 1, D("2.50"), "USD", True, datetime(2018, 5, 1))


def test_expense_append_by_name(spark, scratch):
    write_batch(from_rows(spark, "expense", [_expense(1), _expense(2)]), scratch, "initial")
    batch = from_rows(spark, "expense", [_expense(3)]).drop("is_deleted_flag")
    broken, rows = append_checked(batch.select(*reversed(batch.columns)), scratch, "b", EXPENSE)
    got = rows.collect()
    assert not broken and len(got) == 1 and got[0].is_deleted_flag is None and got[0].expense_amount == D("2.50")
    assert rows.columns == EXPENSE.names
    again, rows = append_checked(batch, scratch, "b", EXPENSE)
    assert not again and rows.collect() == got and read_store(spark, scratch, EXPENSE.schema).count() == 3


def test_a_batch_with_one_bad_row_stores_nothing(spark, scratch):
    write_batch(from_rows(spark, "expense", [_expense(1), _expense(2)]), scratch, "initial")
    bad = {"stored key": ([_expense(2), _expense(9)], {"primary_key expense_id": 1}),
           "repeated key": ([_expense(7), _expense(7), _expense(8)], {"primary_key expense_id": 2}),
           "missing": ([_expense(5, None), _expense(6)], {"not_null expense_category": 1}),
           "too long": ([_expense(5, "x" * 21), _expense(6)], {"length expense_category": 1})}
    for name, (rows, want) in bad.items():
        broken, stored = append_checked(from_rows(spark, "expense", rows), scratch, name, EXPENSE)
        assert broken == want and stored.count() == 0, name
    assert read_store(spark, scratch, EXPENSE.schema).count() == 2


def test_appended_references_are_checked(spark, scratch):
    rows = from_rows(spark, "report", [(1, "r", "p", 5, datetime(2018, 1, 1), None, None, 0, None, True, None, D("1.00"), None)])
    parents = {"employee": spark.createDataFrame([(4,)], "employee_id long")}
    assert append_checked(rows, scratch, "b", REPORT, parents)[0] == {"foreign_key employee_id": 1}
    assert append_checked(rows.withColumn("employee_id", F.lit(4)), scratch, "b", REPORT, parents)[0] == {}
