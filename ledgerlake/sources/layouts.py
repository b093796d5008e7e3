"""Stored layouts that let a job touch only the part of a table it is about. All are ordinary Spark tables.

- By month: reports of a period are read from the folders of its months.
- By key bucket: a change rewrites only the buckets that hold a row it selects.
- Bucketed in the catalog: tables that are joined on their bucket column need no exchange.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.changes import apply_update
from ledgerlake.sources.specs import TableSpec
from ledgerlake.sources.tables import spec_of

MONTH = "stored_month"
BUCKET = "key_bucket"


# ---------------------------------------------------------------- by month

def _month(moment: Column) -> Column:
    return F.trunc(moment, "month")


def write_by_month(rows: DataFrame, path: str, time_column: str, files_per_month: int = 8) -> None:
    """Store ``rows`` with one folder for each month of ``time_column``; a month's rows are dealt over several tasks."""
    slot = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_month))
    (rows.withColumn(MONTH, _month(F.col(time_column))).repartition(MONTH, slot)
     .write.partitionBy(MONTH).mode("errorifexists").parquet(path))


def read_period(spark: SparkSession, path: str, spec: TableSpec | str, time_column: str, start: str, end: str) -> DataFrame:
    """The stored rows whose ``time_column`` lies in ``[start, end]``, read from the months of that period alone."""
    low, high = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    stored = spark.read.schema(spec_of(spec).schema.add(MONTH, "date")).parquet(path)
    return stored.where(F.col(MONTH).between(_month(low), _month(high)) & F.col(time_column).between(low, high)).drop(MONTH)


# ---------------------------------------------------------------- by key bucket

def write_by_key(rows: DataFrame, path: str, spec: TableSpec | str, n_buckets: int = 64) -> None:
    """Store a table with one folder for each bucket of its primary key."""
    bucket = F.pmod(F.xxhash64(*spec_of(spec).primary_key), F.lit(n_buckets)).cast("int")
    rows.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(path)


def read_by_key(spark: SparkSession, path: str, spec: TableSpec | str) -> DataFrame:
    return spark.read.schema(spec_of(spec).schema).parquet(path).select(*spec_of(spec).names)


def update_by_key(spark: SparkSession, path: str, spec: TableSpec | str, where: Column, assignments: Mapping[str, Column]) -> int:
    """Update the selected rows of a table stored by key, and return how many buckets were rewritten.

    Each bucket is replaced when all of them are written, and all others stay as they are. Key columns can't be
    assigned, as their rows would have to change buckets.
    """
    spec = spec_of(spec)
    if keys := sorted(set(assignments) & set(spec.primary_key)):
        raise ValueError(f"{spec.name}: the key column(s) {', '.join(keys)} decide where a row is stored")
    stored = spark.read.schema(spec.schema.add(BUCKET, "integer")).parquet(path)
    touched = [r[0] for r in stored.where(where).select(BUCKET).distinct().collect()]  # at most the number of buckets
    if touched:
        (apply_update(stored.where(F.col(BUCKET).isin(touched)), where, assignments).repartition(BUCKET)
         .write.partitionBy(BUCKET).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
    return len(touched)


# ---------------------------------------------------------------- bucketed in the catalog

def save_bucketed(rows: DataFrame, table: str, path: str, key: str, n_buckets: int = 64) -> DataFrame:
    """Register ``rows`` as a table bucketed and sorted by ``key``, with its files at ``path``.

    Tables with the same number of buckets join on their keys where they lie.
    """
    (rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
     .option("path", path).mode("errorifexists").saveAsTable(table))
    return rows.sparkSession.table(table)
