"""Tables that grow by batches, each stored as one partition.

The folder is an ordinary Parquet table, partitioned by the id that the caller gives each batch. Spark's
dynamic partition overwrite puts the files of a partition in place when all of them are written, so a batch
is stored as a whole or not at all, and repeating one after a stop replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.sinks import path_exists

BATCH = "load_batch"


def write_batch(rows: DataFrame, store: str, batch_id: str, cluster_by: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as the batch ``batch_id``, in place of an earlier attempt at it.

    With ``cluster_by`` every file holds a range of these columns, so that look-ups skip most of the data.
    """
    if cluster_by:
        rows = rows.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    (rows.withColumn(BATCH, F.lit(batch_id)).write.partitionBy(BATCH)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store))


def read_batches(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All stored rows with the id of their batch as last column; none while nothing is stored."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    return spark.read.schema(schema).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, store, schema).drop(BATCH)


def read_batch(spark: SparkSession, store: str, batch_id: str, schema: T.StructType) -> DataFrame:
    """The rows of one batch, read from its partition alone."""
    return read_batches(spark, store, schema).where(F.col(BATCH) == batch_id).drop(BATCH)


def is_stored(spark: SparkSession, store: str, batch_id: str) -> bool:
    return path_exists(spark, f"{store}/{BATCH}={batch_id}")
