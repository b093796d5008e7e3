"""Integrity reports over the stored feeds: rule violations and row-count reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.integrity import FLAGS, KEY_RULES, ROW_RULES, check_foreign_key, check_model
from ledgerlake.sources.models import ALL_SPECS, CAMP_FEED, EXPENSE_MODEL
from ledgerlake.sources.specs import ForeignKey, Model, TableSpec
from ledgerlake.sources.tables import read_model, read_table


def expense_integrity_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Required columns, widths, primary keys and references of the four expense tables."""
    return check_model(frames, EXPENSE_MODEL)


def camp_key_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Primary keys, the unique (class, day, start) session key and references of the camp tables."""
    return check_model(frames, CAMP_FEED, rules=KEY_RULES)


def camp_domain_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Required columns, widths and formats (GUID, time of day, year) of the camp tables.

    Enrolments have key columns only, which the key checks judge.
    """
    tables = Model(CAMP_FEED.name, tuple(t for t in CAMP_FEED.tables if t.name != "student_schedule"))
    return check_model(frames, tables, rules=("not_null", "length", "format"))


def validate_new_reference(spark: SparkSession, root: str, child: str, fk: ForeignKey) -> DataFrame:
    """Stored rows of ``child`` that a newly added reference ``fk`` would reject (checked as added
    with validation): a non-NULL reference matching no row of the stored parent. Empty means the
    reference can be added."""
    spec = TableSpec(child, ALL_SPECS[child].columns, foreign_keys=(fk,))
    rows = read_table(spark, root, child)
    return check_foreign_key(rows, spec, {fk.parent: read_table(spark, root, fk.parent)}).drop(FLAGS)


def reconcile_counts(frames: dict[str, DataFrame], model: Model) -> DataFrame:
    """Per table: rows read, distinct whole rows (NULLs equal) and distinct non-NULL key values.

    Rows are grouped once per table (map-side combined); distinct keys are counted from those
    groups. A table without a key has as many keys as distinct rows. ``ok`` holds when every row
    carries its own key value.
    """
    parts = []
    for spec in model.tables:
        df = frames[spec.name]
        groups = df.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("_c"))
        if spec.primary_key:
            groups_with_key = groups.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.primary_key]))
            keyed = groups_with_key.select(*spec.primary_key).distinct()
        else:
            keyed = groups
        n_keys = keyed.agg(F.count(F.lit(1)).alias("n_distinct_keys"))
        n_rows = groups.agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        parts.append(n_rows.select(F.lit(spec.name).alias("table_name"),
                                   F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                                   F.col("n_distinct_rows").cast("bigint").alias("n_distinct_rows"),
                                   n_keys.scalar().cast("bigint").alias("n_distinct_keys")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("ok", F.col("n_rows") == F.col("n_distinct_keys"))


RECONCILED_TABLES = Model("reconciled", (*EXPENSE_MODEL.tables, *CAMP_FEED.tables))


def _sql_not_null(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def reconcile_sql(model: Model) -> str:
    """Portable SQL stating ``reconcile_counts`` for ``model`` (for checking)."""
    parts = []
    for spec in model.tables:
        keys = f"{', '.join(spec.primary_key)} FROM {spec.name} WHERE {_sql_not_null(spec.primary_key)}" if spec.primary_key \
            else f"* FROM {spec.name}"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, (SELECT COUNT(*) FROM {spec.name}) AS n_rows, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {spec.name})) AS n_distinct_rows, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {keys})) AS n_distinct_keys")
    body = " UNION ALL ".join(parts)
    return f"SELECT *, n_rows = n_distinct_keys AS ok FROM ({body}) x"


def violations_sql(model: Model, rules: tuple[str, ...] = ROW_RULES + KEY_RULES) -> str:
    """Portable SQL stating ``check_model`` for ``model`` (for checking)."""
    parts = []
    for spec in model.tables:
        t = spec.name
        for c in spec.columns:
            if "not_null" in rules and not c.nullable:
                parts.append(f"SELECT '{t}', 'not_null', '{c.name}', COUNT(*) FROM {t} WHERE {c.name} IS NULL")
            if "length" in rules and c.max_len is not None:
                parts.append(f"SELECT '{t}', 'length', '{c.name}', COUNT(*) FROM {t} "
                             f"WHERE length(rtrim({c.name})) > {c.max_len}")
            if "format" in rules and c.pattern is not None:
                parts.append(f"SELECT '{t}', 'format', '{c.name}', COUNT(*) FROM {t} "
                             f"WHERE NOT regexp_full_match({c.name}, '{c.pattern}')")
            if "range" in rules and c.value_range is not None:
                lo, hi = c.value_range
                parts.append(f"SELECT '{t}', 'range', '{c.name}', COUNT(*) FROM {t} "
                             f"WHERE {c.name} < {lo} OR {c.name} > {hi}")
        if "primary_key" in rules and spec.primary_key:
            k = ", ".join(spec.primary_key)
            anynull = " OR ".join(f"{c} IS NULL" for c in spec.primary_key)
            parts.append(f"SELECT '{t}', 'primary_key', '{','.join(spec.primary_key)}', COALESCE(SUM(c), 0) FROM "
                         f"(SELECT {k}, COUNT(*) AS c FROM {t} GROUP BY {k}) g WHERE {anynull} OR c > 1")
        if "unique" in rules:
            for cols in spec.unique:
                k = ", ".join(cols)
                parts.append(f"SELECT '{t}', 'unique', '{','.join(cols)}', COALESCE(SUM(c), 0) FROM "
                             f"(SELECT {k}, COUNT(*) AS c FROM {t} GROUP BY {k}) g WHERE c > 1")
        if "foreign_key" in rules:
            names = {s.name for s in model.tables}
            for fk in spec.foreign_keys:
                if fk.parent not in names:
                    continue
                present = _sql_not_null([f"x.{c}" for c in fk.columns])
                match = " AND ".join(f"p.{pc} = x.{c}" for c, pc in zip(fk.columns, fk.parent_columns))
                parts.append(f"SELECT '{t}', 'foreign_key', '{','.join(fk.columns)}', COUNT(*) FROM {t} x "
                             f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match})")
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) v(table_name, rule, column_name, n_rows) WHERE n_rows > 0"


EXPENSE_INTEGRITY_VIOLATIONS_SQL = violations_sql(EXPENSE_MODEL)
RECONCILE_ROW_COUNTS_SQL = reconcile_sql(RECONCILED_TABLES)


def expense_integrity_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return expense_integrity_violations(read_model(spark, root, EXPENSE_MODEL))


def camp_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return camp_key_violations(read_model(spark, root, CAMP_FEED))


def camp_domain_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return camp_domain_violations(read_model(spark, root, CAMP_FEED))


def reconcile_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_counts(read_model(spark, root, RECONCILED_TABLES), RECONCILED_TABLES)


ORACLE_CASES = [
    (expense_integrity_violations_job, EXPENSE_INTEGRITY_VIOLATIONS_SQL),
    (reconcile_row_counts_job, RECONCILE_ROW_COUNTS_SQL),
]
