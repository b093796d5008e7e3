"""Typed sources: read a table with its declared schema, build rows from literals, conform a batch.

Reading always passes the declared ``StructType`` so nothing is inferred and a column the files lack
reads as NULL; Spark then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.models import ALL_SPECS
from ledgerlake.sources.specs import Model, TableSpec


# Added by ``convert_rows``: the names of the columns whose value did not convert.
UNCONVERTED = "_unconverted"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spec_of(spec: TableSpec | str) -> TableSpec:
    return ALL_SPECS[spec] if isinstance(spec, str) else spec


def read_table(spark: SparkSession, root: str, spec: TableSpec | str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    spec = spec_of(spec)
    return spark.read.schema(spec.schema).parquet(table_path(root, spec.name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_model(spark: SparkSession, root: str, model: Model) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, root, t) for t in model.tables}


def create_table(spark: SparkSession, root: str, spec: TableSpec | str, mode: str = "errorifexists") -> str:
    """Create an empty stored table with the declared schema; returns its path."""
    spec = spec_of(spec)
    path = table_path(root, spec.name)
    spark.createDataFrame([], spec.schema).write.mode(mode).parquet(path)
    return path


def from_rows(spark: SparkSession, spec: TableSpec | str, rows: Iterable[Mapping | tuple],
              columns: list[str] | None = None) -> DataFrame:
    """Literal rows as a source, like a multi-row ``VALUES``.

    Rows may be tuples in ``columns`` order (all declared columns by default) or mappings by name.
    Values are taken as text-free Python objects and conformed to the declared types.
    """
    spec = spec_of(spec)
    names = columns or spec.names
    rows = [tuple(r.get(n) for n in names) if isinstance(r, Mapping) else tuple(r) for r in rows]
    raw_schema = T.StructType([T.StructField(n, spec.col(n).dtype, True) for n in names])
    df = spark.createDataFrame(rows, raw_schema)
    return align_by_name(df, spec)


def align_by_name(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Match columns by name, fill omitted nullable columns with NULL, and cast to declared types.

    Raises ``ValueError`` for unknown columns or for an omitted column that is required.
    """
    spec = spec_of(spec)
    given = {c.lower(): c for c in df.columns}
    unknown = [c for c in df.columns if c.lower() not in {n.lower() for n in spec.names}]
    if unknown:
        raise ValueError(f"{spec.name}: unknown columns {unknown}")
    missing_required = [c.name for c in spec.columns if c.name.lower() not in given and not c.nullable]
    if missing_required:
        raise ValueError(f"{spec.name}: required columns omitted {missing_required}")
    exprs = []
    for c in spec.columns:
        src = given.get(c.name.lower())
        exprs.append((F.col(src).cast(c.dtype) if src else F.lit(None).cast(c.dtype)).alias(c.name))
    return df.select(*exprs)


def insert_select(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Fill a typed table from a query by column position, like ``INSERT ... SELECT``."""
    spec = spec_of(spec)
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast(c.dtype).alias(c.name) for src, c in zip(df.columns, spec.columns)])


def convert_rows(df: DataFrame, spec: TableSpec | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column in its declared type, plus ``UNCONVERTED``: the columns whose value did not convert.

    Such a value becomes NULL. Text columns pass as they are, blanks included; an omitted column is NULL.
    Columns named in ``keep`` are passed on beside the declared ones.
    """
    spec = spec_of(spec)
    given = {c.lower(): c for c in df.columns}
    out, failed = [], []
    for c in spec.columns:
        src = given.get(c.name.lower())
        if src is None:
            out.append(F.lit(None).cast(c.dtype).alias(c.name))
            continue
        converted = _convert(F.col(src), df.schema[src].dataType, c.dtype)
        out.append(converted.alias(c.name))
        if df.schema[src].dataType != c.dtype:
            failed.append(F.when(F.col(src).isNotNull() & converted.isNull(), F.lit(c.name)))
    names = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return df.select(*out, *keep, names.alias(UNCONVERTED))


def conform(df: DataFrame, spec: TableSpec | str) -> tuple[DataFrame, DataFrame]:
    """The rows in their declared types, and a violation frame ``(rule, column_name, n_rows)``.

    Violations are values that did not convert (``conversion``) and, for a required column that the
    input lacks altogether, all of its rows (``omitted``). Nothing is collected.
    """
    spec = spec_of(spec)
    rows = convert_rows(df, spec)
    given = {c.lower() for c in df.columns}
    omitted = [c.name for c in spec.columns if not c.nullable and c.name.lower() not in given]
    findings = F.concat(
        F.transform(UNCONVERTED, lambda name: F.struct(F.lit("conversion").alias("rule"), name.alias("column_name"))),
        F.array(*[F.struct(F.lit("omitted").alias("rule"), F.lit(name).alias("column_name")) for name in omitted])
        .cast("array<struct<rule:string,column_name:string>>"))
    violations = (rows.select(F.explode(findings).alias("f")).groupBy("f.rule", "f.column_name")
                  .agg(F.count(F.lit(1)).alias("n_rows")))
    return rows.drop(UNCONVERTED), violations


def _convert(col: Column, src: T.DataType, dst: T.DataType) -> Column:
    if isinstance(src, T.StringType) and isinstance(dst, T.StringType):
        return col
    if isinstance(src, T.StringType):
        text = F.trim(col)
        if isinstance(dst, T.BooleanType):
            return (F.when(text.isin("1", "true", "TRUE", "True"), F.lit(True))
                    .when(text.isin("0", "false", "FALSE", "False"), F.lit(False)))
        if isinstance(dst, (T.TimestampNTZType, T.TimestampType)):
            # Unpadded month and day parts such as 2019-4-7 are accepted.
            return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s")),
                              F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s.SSSSSS")),
                              F.try_to_timestamp(text, F.lit("yyyy-M-d"))).cast(dst)
        if isinstance(dst, T.DateType):
            return F.try_to_date(text, "yyyy-M-d")
        return text.try_cast(dst)
    return col.try_cast(dst)
