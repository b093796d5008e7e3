"""Appending batches to stored tables: by column name, with generated keys, exactly once.

- ``append_checked`` matches a batch to its table's schema by column name, fills omitted nullable
  columns with NULL and refuses the whole batch if a row breaks a rule of the table.
- ``append_with_generated_keys`` numbers a keyless batch after the largest stored key, in a defined
  order and without gaps; rerunning it appends nothing.
- ``assign_exception_ids`` gives every policy-exception row a dense key in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.integrity import KEY_RULES, ROW_RULES, check_against_stored, row_rule_findings
from ledgerlake.operators.keys import assign_ids, next_id
from ledgerlake.session import new_run_dir
from ledgerlake.sources.batches import is_stored, read_batch, read_store, write_batch
from ledgerlake.sources.models import REPORT
from ledgerlake.sources.sinks import delete_folder
from ledgerlake.sources.specs import TableSpec
from ledgerlake.sources.tables import align_by_name, read_table

# Load order of policy exceptions: expense, then code, message and severity (NULL first).
EXCEPTION_ORDER = ["expense_id", "exception_code", "exception_message", "severity_level"]


def assign_exception_ids(expense_exception: DataFrame) -> DataFrame:
    """Every exception row with ``exception_id`` 1..n in load order; repeated rows keep their copies."""
    numbered = assign_ids(expense_exception, [F.col(c).asc_nulls_first() for c in EXCEPTION_ORDER], "exception_id")
    return numbered.select("exception_id", "exception_code", "exception_message", "severity_level", "expense_id")


def assign_exception_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_exception_ids(read_table(spark, root, "expense_exception"))


ASSIGN_EXCEPTION_IDS_SQL = """
SELECT row_number() OVER (ORDER BY expense_id NULLS FIRST, exception_code NULLS FIRST,
                                   exception_message NULLS FIRST, severity_level NULLS FIRST) AS exception_id,
       exception_code, exception_message, severity_level, expense_id
FROM expense_exception
"""


def append_checked(batch: DataFrame, store: str, batch_id: str, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
                   rules: tuple[str, ...] = ROW_RULES + KEY_RULES) -> tuple[dict[str, int], DataFrame]:
    """Append a batch to the stored table of ``spec`` unless one of its rows breaks a rule.

    Returns the broken rules, as ``"rule column"`` with the number of rows, and the rows as appended: none
    if a rule is broken, and then nothing is stored. Columns are matched by name and omitted nullable ones
    become NULL. Repeating a ``batch_id`` that is stored appends nothing and returns the rows stored then.

    The batch is staged first, and its values are checked while they are written. Keys are compared within
    the batch and with those stored rows that its key ranges can meet, references with the given ``parents``.
    """
    spark = batch.sparkSession
    if is_stored(spark, store, batch_id):
        return {}, read_batch(spark, store, batch_id, spec.schema)
    staging, counts = new_run_dir(spark, "staged_batch"), Observation()
    findings = [(rule, finding) for rule, finding in row_rule_findings(spec) if rule in rules]
    observed = align_by_name(batch, spec).observe(
        counts, F.count(F.lit(1)).alias("n"), *[F.count(finding).alias(f"f{i}") for i, (_, finding) in enumerate(findings)],
        *[F.max(finding["column_name"]).alias(f"c{i}") for i, (_, finding) in enumerate(findings)])
    observed.write.parquet(staging)
    found = counts.get
    broken = {f"{rule} {found[f'c{i}']}": found[f"f{i}"] for i, (rule, _) in enumerate(findings) if found[f"f{i}"]}
    staged = spark.read.schema(spec.schema).parquet(staging)
    key_rules = tuple(rule for rule in KEY_RULES if rule in rules)
    if not broken and key_rules:
        broken = {f"{r['rule']} {r['column_name']}": r["n_rows"]
                  for r in check_against_stored(staged, spec, read_store(spark, store, spec.schema), parents, key_rules).collect()}
    if not broken:
        write_batch(staged, store, batch_id, spec.primary_key)
    delete_folder(spark, staging)
    return broken, spark.createDataFrame([], spec.schema) if broken else read_batch(spark, store, batch_id, spec.schema)


def append_with_generated_keys(batch: DataFrame, store: str, batch_id: str, spec: TableSpec = REPORT,
                               order: list[str] | None = None) -> DataFrame:
    """Append a keyless batch, numbering it after the largest stored key; returns the batch's rows.

    Rows are numbered in ``order`` (by default the first non-key column, then every other column
    in declared order), NULL first. Repeating a ``batch_id`` that is stored appends nothing and returns
    the same rows; equal batches with ids of their own are both appended.
    """
    spark = batch.sparkSession
    if not is_stored(spark, store, batch_id):
        key = spec.generated_key
        rest = [c for c in spec.names if c != key]
        start = next_id(read_store(spark, store, spec.schema), key)
        numbered = assign_ids(batch.select(*rest), [F.col(c).asc_nulls_first() for c in order or rest], key, start=start)
        write_batch(numbered.select(*spec.names), store, batch_id, (key,))
    return read_batch(spark, store, batch_id, spec.schema)


REPORT_APPEND_ORDER = ["creation_date", "report_name", "report_purpose", "employee_id", "paid_date", "approve_date",
                       "exception_count", "is_receipt_attach", "is_receipt_required", "approve_by",
                       "employee_amount_reimbursement", "expense_id"]
