"""The approval model is measured on held-out decided reports: loss, calibration and a planted signal."""

import os
from datetime import datetime, timedelta
from decimal import Decimal as D

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlake.plans import approval_model as am
from ledgerlake.sources.tables import from_rows, read_table


def _log_loss(df, p):
    clipped = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    return df.select(F.avg(-(F.col("label") * F.log(clipped) + (1 - F.col("label")) * F.log(1 - clipped)))).first()[0]


def test_held_out_no_worse_than_base_rate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    feats = am.claim_features(*(read_table(spark, root, n) for n in ("report", "employee", "expense"))).cache()
    decided = feats.where(F.col("label").isNotNull())
    train, test = decided.randomSplit([0.8, 0.2], seed=7)
    model = am.fit_approval_model(train)
    scored = model.transform(test).withColumn("p", am.vector_to_array("probability")[1])
    base_rate = train.agg(F.avg("label")).first()[0]
    model_loss = _log_loss(scored, F.col("p"))
    base_loss = _log_loss(test, F.lit(base_rate))
    assert model_loss <= base_loss * 1.01
    assert abs(scored.agg(F.avg("p")).first()[0] - test.agg(F.avg("label")).first()[0]) < 0.05


def test_learns_a_planted_signal(spark):
    # Made-up claims: approval depends on the receipt flag and the amount, nothing else.
    rows = []
    for i in range(4000):
        attached = i % 3 != 0
        amount = float(10 + (i * 37) % 5000)
        approved = attached and amount < 3000
        rows.append((i, 1, "meal", "USD", "4100", 1.0 if approved else 0.0, float(amount), 1.0,
                     1.0 if attached else 0.0, 1.0, 0.0, 1.0))
    df = spark.createDataFrame(rows, "report_id long, employee_id long, category string, currency string, "
                                     "cost_center_key string, label double, usd double, attendees double, "
                                     "receipt_attached double, receipt_required double, exceptions double, "
                                     "employee_active double")
    df = df.withColumn("log_amount", F.log1p("usd"))
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    scored = am.fit_approval_model(train).transform(test)
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(scored) > 0.9


def test_scores_every_pending_report_once(spark, small_root):
    out = am.approval_likelihood_model_job(spark, small_root)
    feats = am.claim_features(*(read_table(spark, small_root, n) for n in ("report", "employee", "expense")))
    pending = feats.where("pending").count()
    rows = out.collect()
    assert len(rows) == pending == len({r.report_id for r in rows})
    assert all(0.0 <= r.approval_likelihood <= 1.0 for r in rows)
    assert out.columns == ["report_id", "approval_likelihood"]


def test_labels_and_error_of_decided_reports(spark, small_root):
    def row(i, created, approve_by=None, approve_date=None):
        return (i, "r", "p", 1, created, None, approve_date, 0, None, True, approve_by, D("1.00"), None)
    latest = datetime(2018, 5, 1)
    report = from_rows(spark, "report", [
        row(1, latest), row(2, latest - timedelta(days=60)), row(3, latest - timedelta(days=59)),
        row(4, latest, approve_date=latest), row(4, latest, "Zoe")])  # the row without a date is the greater one
    tables = [read_table(spark, small_root, n) for n in ("report", "employee", "expense")]
    labels = {r.report_id: r.label for r in am.claim_features(report, *tables[1:]).collect()}
    assert labels == {1: None, 2: 0.0, 3: None, 4: 1.0}
    error = am.approval_likelihood(*tables)[1].first()
    assert error.n > 0 and 0 < error.log_loss < 1.1 * error.base_log_loss


def test_scores_after_an_observed_query(spark):
    # Made-up claims.
    rows = spark.range(40).select(
        F.col("id").alias("report_id"), *[F.lit("a").alias(c) for c in am.CATEGORICAL],
        *[(F.col("id") % 7).cast("double").alias(c) for c in am.NUMERIC], (F.col("id") % 2).cast("double").alias("label"))
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 40
    assert len(am.fit_approval_model(rows).transform(rows).select("probability").collect()) == 40
