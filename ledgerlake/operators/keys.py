"""Dense generated keys in a defined order, without funnelling the table through one task.

``row_number()`` over an unpartitioned window numbers rows densely but sorts the whole table in a
single task, and ``monotonically_increasing_id`` leaves gaps. ``assign_ids`` instead:

1. range-partitions the rows on the order columns plus a unique tiebreaker, so even a key that
   holds a large share of all rows is split across tasks (rows equal in every order column may be
   numbered in any order among themselves);
2. checkpoints the result, freezing the sampled partition bounds so that the counts and the
   numbering below see the same partitions even if a task is retried;
3. counts rows per partition and turns the (few) counts into offsets with a running sum;
4. numbers rows within each partition and adds the partition's offset.

The ids are 1..n (or ``start``..) in the requested order whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def assign_ids(df: DataFrame, order: list[Column | str], id_col: str, start: int | Column = 1,
               num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``start, start+1, ...`` in ``order`` with no gaps."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_tiebreak", F.monotonically_increasing_id())
    sort_keys = [*order_cols, F.col("_tiebreak")]
    ranged = (tagged.repartitionByRange(n, *sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*sort_keys))
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = (ranged.join(offsets, "_part")
                .withColumn(id_col, (base + F.col("_offset") + local - 1).cast("bigint")))
    return numbered.drop("_tiebreak", "_part", "_offset")


def next_id(table: DataFrame, id_col: str, step: int = 1) -> Column:
    """``max(id) + step`` of a stored table as a scalar column (``step`` when the table is empty)."""
    return F.coalesce(table.agg(F.max(id_col)).scalar(), F.lit(0)) + F.lit(step)
