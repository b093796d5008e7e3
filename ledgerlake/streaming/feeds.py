"""Streaming sources and exactly-once sinks.

Feeds are file streams read with the declared schema (nothing inferred). Sinks are ``foreachBatch``
writers (``ledgerlake.sources.batches``): every micro-batch is one partition under its batch id, so a
restart that replays a batch after a crash replaces it and nothing counts twice, while the query
checkpoint records source progress.

Aggregates run in ``update`` mode; each batch stores the rows that changed, and ``read_latest`` returns
the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.batches import BATCH, read_batches, write_batch
from ledgerlake.sources.sinks import filesystem
from ledgerlake.sources.specs import TableSpec
from ledgerlake.sources.tables import spec_of, table_path


def read_feed(spark: SparkSession, folder: str, spec: TableSpec | str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``folder`` (optionally only names matching ``glob``)."""
    spec = spec_of(spec)
    reader = spark.readStream.schema(spec.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_stored_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a stream, whether it is one Parquet file or a folder of part files."""
    path = table_path(root, name)
    fs, stored = filesystem(spark, path)
    if fs.getFileStatus(stored).isDirectory():
        return read_feed(spark, path, name)
    return read_feed(spark, root, name, glob=f"{name}.parquet")


def day_event_time(ts_ntz: str) -> Column:
    """Event time for daily aggregates: the start of the row's calendar day as a zoned timestamp.

    Watermarks need zoned timestamps; taking the day first keeps every calendar day in exactly one
    one-day window whatever the session time zone.
    """
    return F.to_date(F.col(ts_ntz)).cast("timestamp")


def append_sink(store: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that stores each micro-batch as one partition, also when it is replayed."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(prepare(df) if prepare else df, store, f"{batch_id:012d}")
    return write


def read_latest(spark: SparkSession, store: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest stored row per key (the current value of each aggregate)."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = read_batches(spark, store, schema).groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.fieldNames())


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(spark: SparkSession, writer, checkpoint: str, name: str | None = None,
                  state_partitions: int | None = None, large_state: bool = False) -> None:
    """Run a stream over everything available now, then stop; resumes from ``checkpoint`` next time.

    ``state_partitions`` sets how many partitions stateful operators use for the life of the stream;
    by default the session's shuffle partitions, whatever the first input's size. ``large_state`` keeps
    operator state in RocksDB on local disk instead of the JVM heap, for state that grows with the
    feed. Both only matter when the query starts without a checkpoint; afterwards the settings
    recorded in the checkpoint are used.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        query = query.queryName(name)
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if large_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        handle = query.start()
        handle.awaitTermination()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if handle.exception() is not None:
        raise handle.exception()
