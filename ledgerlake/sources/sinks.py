"""Sinks: append by column name, versioned writes and whole-model refresh.

Parquet tables cannot be updated in place, so every change writes a new version folder and then
points ``_current`` at it. A reader that resolves ``current_path`` sees either the old or the new
version, never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.specs import TableSpec
from ledgerlake.sources.tables import align_by_name, spec_of


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or object store) and the path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return fs.exists(jpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in the same run, such as a staged copy."""
    fs, jpath = filesystem(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_path(spark: SparkSession, table_root: str) -> str | None:
    """The version folder a versioned table currently points at, or None if never written."""
    marker = read_text(spark, f"{table_root}/_current")
    return f"{table_root}/{marker.strip()}" if marker else None


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and make it current."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{table_root}/{version}"
    df.write.mode("errorifexists").parquet(path)
    write_text(spark, f"{table_root}/_current", version)
    return path


def read_current(spark: SparkSession, table_root: str, spec: TableSpec | str) -> DataFrame | None:
    path = current_path(spark, table_root)
    if path is None:
        return None
    return spark.read.schema(spec_of(spec).schema).parquet(path)


def append_by_name(batch: DataFrame, path: str, spec: TableSpec | str) -> DataFrame:
    """Append ``batch`` to the table at ``path``, matching columns by name.

    Omitted nullable columns are written as NULL; the aligned batch is returned.
    """
    aligned = align_by_name(batch, spec)
    aligned.write.mode("append").parquet(path)
    return aligned
