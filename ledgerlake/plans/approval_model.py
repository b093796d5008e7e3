"""How likely is a pending report to be approved? A logistic regression learned from decided reports.

Labels. The tables carry no rejection marker, so a report is *decided* when any of its rows has an
approval date (approved, label 1) or it has waited ``decision_days`` or more without one at the latest
creation date in the feed (declined, label 0). Every report without an approval date is *pending* and is
scored. As the older ones among them are also learned from, the reports are cut into two halves, and
each half is scored by the model of the other. The decided reports of a half were kept out of that model's
fit too, so their scores measure its error.

Features come from the claim and its expense and employee: the expense amount in US dollars (log
scale), folded category, currency code, attendees, receipt flags, exception count, the employee's
cost center and active flag. The reimbursement is not used: it is 0.00 for unapproved claims, so it
would leak the label. Resent report rows are resolved to one row per report_id first.

Training and scoring are distributed ``pyspark.ml`` stages (tree aggregation of gradients), so the
job grows with the tables without collecting them.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_usd
from ledgerlake.functions.text import trim_lower
from ledgerlake.plans.corrections import resolve_reports
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir
from ledgerlake.sources.sinks import write_version
from ledgerlake.sources.tables import read_table

DECISION_DAYS = 60
CATEGORICAL = ["category", "currency", "cost_center_key"]
NUMERIC = ["log_amount", "attendees", "receipt_attached", "receipt_required", "exceptions", "employee_active"]


def _label(name: str):
    """A categorical value as an indexable label; NULL and blank text become '(none)'."""
    value = F.col(name)
    return F.when(value.isNull() | (F.trim(value) == ""), F.lit("(none)")).otherwise(value).alias(name)


def claim_features(report: DataFrame, employee: DataFrame, expense: DataFrame,
                   decision_days: int = DECISION_DAYS) -> DataFrame:
    """One row per report_id with features, ``label`` (NULL when undecided) and ``pending``."""
    approvals = report.where(F.col("approve_date").isNotNull()).select("report_id", F.lit(True).alias("approved")).distinct()
    reports = resolve_reports(report).join(approvals, "report_id", "left")
    latest = reports.agg(F.max("creation_date")).scalar()
    horizon = latest - F.make_dt_interval(F.lit(decision_days))
    approved = F.col("approved").isNotNull()
    label = F.when(approved, 1.0).when(F.col("creation_date") <= horizon, 0.0)
    expenses = expense.distinct().select(
        "expense_id", trim_lower(F.col("expense_category")).alias("category"),
        F.upper(F.trim(F.col("expense_currency"))).alias("currency"),
        to_usd(F.col("expense_amount"), F.col("expense_currency")).alias("usd"),
        F.col("attendees_count").alias("attendees"))
    people = employee.select("employee_id", F.col("cost_center").cast("string").alias("cost_center_key"),
                             F.col("is_active_flag").cast("double").alias("employee_active"))
    rows = (reports.join(expenses, "expense_id", "left").join(people, "employee_id", "left")
            .select("report_id", "employee_id", "creation_date", label.alias("label"),
                    _label("category"),
                    _label("currency"),
                    _label("cost_center_key"),
                    F.log1p(F.greatest(F.coalesce(F.col("usd").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
                    F.coalesce(F.col("attendees").cast("double"), F.lit(0.0)).alias("attendees"),
                    F.coalesce(F.col("is_receipt_attach").cast("double"), F.lit(0.0)).alias("receipt_attached"),
                    F.coalesce(F.col("is_receipt_required").cast("double"), F.lit(0.0)).alias("receipt_required"),
                    F.coalesce(F.col("exception_count").cast("double"), F.lit(0.0)).alias("exceptions"),
                    F.coalesce("employee_active", F.lit(0.0)).alias("employee_active"),
                    (~approved).alias("pending")))
    return rows


def approval_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01, tol=1e-5)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_approval_model(features: DataFrame) -> PipelineModel:
    """The fitted model as stored: without its training summary, whose session can't be sent to tasks once it observed a query."""
    path = f"{new_run_dir(features.sparkSession, 'approval_model')}/model"
    approval_pipeline().fit(features.where(F.col("label").isNotNull())).save(path)
    return PipelineModel.load(path)


def approval_likelihood(report: DataFrame, employee: DataFrame, expense: DataFrame,
                        decision_days: int = DECISION_DAYS) -> tuple[DataFrame, DataFrame]:
    """``report_id, approval_likelihood`` for every pending report, and the error on decided reports.

    The error is one row ``n, log_loss, base_log_loss``: the mean log loss of the scores of decided reports,
    each by a model that never saw it, and that of always predicting their share of approvals.
    """
    ensure_checkpoint_dir(report.sparkSession)
    half = F.pmod(F.xxhash64("report_id"), F.lit(2))
    features = claim_features(report, employee, expense, decision_days).withColumn("half", half).checkpoint()
    models = [fit_approval_model(features.where(F.col("half") != own)) for own in (0, 1)]
    scored = [model.transform(features.where(F.col("half") == own))
              .select("report_id", "pending", "label", vector_to_array("probability")[1].alias("approval_likelihood"))
              for own, model in enumerate(models)]
    scored = scored[0].unionByName(scored[1])

    def log_loss(p):
        p, label = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9)), F.col("label")
        return F.avg(-(label * F.log(p) + (1 - label) * F.log(1 - p)))

    decided = scored.where(F.col("label").isNotNull())
    share = decided.agg(F.avg("label")).first()[0]
    error = decided.agg(F.count(F.lit(1)).alias("n"), log_loss(F.col("approval_likelihood")).alias("log_loss"),
                        log_loss(F.lit(share)).alias("base_log_loss"))
    return scored.where("pending").select("report_id", "approval_likelihood"), error


def approval_likelihood_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the stored reports; the error is logged and stored beside the other results of the run."""
    scores, error = approval_likelihood(*(read_table(spark, root, name) for name in ("report", "employee", "expense")))
    path = write_version(error, f"{new_run_dir(spark, 'approval_model')}/held_out_error")
    logging.getLogger(__name__).info("error on decided reports kept out of the fit: %s", spark.read.parquet(path).first())
    return scores
