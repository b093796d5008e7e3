"""Streams fed in several files, stopped and resumed, end where one batch computation ends."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, bag, duck_for
from ledgerlake.plans.corrections import MERGE_REPORT_CORRECTIONS_SQL
from ledgerlake.sources.batches import read_store
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs
from ledgerlake.streaming.feeds import append_sink, read_feed


def _split_feed(src: str, folder: str, parts: int, order: str) -> list:
    """Cut ``src`` into ``parts`` files in load order; each file also resends the previous file's
    last rows, so copies cross batch boundaries. Returns (path, rows) pairs, nothing written yet."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i > 0:
            chunk = pa.concat_tables([table.slice(i * step - 5, 5), chunk])
        files.append((os.path.join(folder, f"part-{i:03d}.parquet"), chunk))
    return files


@pytest.fixture()
def feed_dir(tmp_path):
    return str(tmp_path / "feed")


def _run_twice(spark, files, feed_dir, spec, fn, state):
    """Run the stream over the first two files, stop, let the rest arrive, and run it again."""
    for path, rows in files[:2]:
        pq.write_table(rows, path)
    fn(read_feed(spark, feed_dir, spec, max_files_per_trigger=1), state)
    for path, rows in files[2:]:
        pq.write_table(rows, path)
    return fn(read_feed(spark, feed_dir, spec, max_files_per_trigger=1), state)


def test_daily_spend_resumes_and_counts_late_rows(spark, small_root, feed_dir, scratch):
    files = _split_feed(f"{small_root}/report.parquet", feed_dir, 4, "report_id")
    employee = read_table(spark, small_root, "employee")
    out = _run_twice(spark, files, feed_dir, "report",
                     lambda feed, state: jobs.stream_daily_approved_spend(feed, employee, state), scratch)
    con = duck_for(small_root)
    con.execute(f"CREATE OR REPLACE VIEW report AS SELECT * FROM read_parquet('{feed_dir}/*.parquet')")
    assert_same_rows(out, con, jobs.STREAM_DAILY_APPROVED_SPEND_SQL)


def test_currency_totals_drop_copies_across_batches(spark, small_root, feed_dir, scratch):
    files = _split_feed(f"{small_root}/expense.parquet", feed_dir, 4, "expense_id")
    out = _run_twice(spark, files, feed_dir, "expense", jobs.stream_daily_currency_totals, scratch)
    assert_same_rows(out, duck_for(small_root), jobs.STREAM_DAILY_CURRENCY_TOTALS_SQL)


def test_session_enrolments_count_each_pair_once(spark, small_root, feed_dir, scratch):
    files = _split_feed(f"{small_root}/student_schedule.parquet", feed_dir, 4, "schedule_id")
    out = _run_twice(spark, files, feed_dir, "student_schedule", jobs.stream_session_enrolments, scratch)
    assert_same_rows(out, duck_for(small_root), jobs.STREAM_SESSION_ENROLMENTS_SQL)


def test_report_upsert_independent_of_batches(spark, small_root, feed_dir, scratch):
    files = _split_feed(f"{small_root}/report.parquet", feed_dir, 4, "creation_date")
    out = _run_twice(spark, files, feed_dir, "report", jobs.stream_report_upsert, scratch)
    assert_same_rows(out, duck_for(small_root), MERGE_REPORT_CORRECTIONS_SQL)


def test_checked_load_accepted_plus_quarantined_is_input(spark, small_root, feed_dir, scratch):
    files = _split_feed(f"{small_root}/report.parquet", feed_dir, 4, "report_id")
    employee, expense = read_table(spark, small_root, "employee"), read_table(spark, small_root, "expense")
    accepted = _run_twice(spark, files, feed_dir, "report",
                          lambda feed, state: jobs.stream_checked_report_load(feed, employee, expense, state), scratch)
    quarantined = jobs.quarantined_reports(spark, scratch)
    fed = spark.read.parquet(feed_dir)
    assert accepted.count() + quarantined.count() == fed.count()
    assert quarantined.where("size(failed_rules) = 0").count() == 0
    cols = accepted.columns
    assert bag(accepted.collect()) + bag(quarantined.select(*cols).collect()) == bag(fed.select(*cols).collect())


def test_a_replayed_batch_counts_once(spark, small_root, scratch):
    rows = read_table(spark, small_root, "expense_exception")
    sink = append_sink(scratch)
    for batch_id in (0, 1, 1, 0):
        sink(rows.limit(20), batch_id)
    assert read_store(spark, scratch, rows.schema).count() == 40
