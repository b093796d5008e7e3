"""Running aggregates in a defined order that never put one group (or the whole table) in one task.

A window ``partitionBy(group).orderBy(...)`` sorts each group in a single task, and an unpartitioned
window sorts the whole table in one. ``running_aggregate`` instead range-partitions the rows on
(group, order) into ordered buckets, so a group holding a large share of the rows spreads over many
buckets; each bucket computes its own running aggregate, and a running aggregate over the per-bucket
summaries (a few rows per group) supplies what came before the bucket. The bucketed rows are
checkpointed, freezing the sampled bucket bounds so both parts see the same buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, before: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if how == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def running_aggregate(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str, out_col: str,
                      how: str = "sum", inclusive: bool = True, num_buckets: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the ``how`` of ``value_col`` over earlier rows of the same group.

    Rows must be unique in (group, order); ``inclusive`` includes the row itself. ``how`` is
    ``sum``, ``max`` or ``min``. The first row of a group gets NULL when ``inclusive`` is false
    (0 for ``sum``).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    agg = _AGGS[how]
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (df.repartitionByRange(n, *group_cols, *order_cols)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint())
    end = 0 if inclusive else -1
    within_w = (Window.partitionBy("_bucket", *group_cols).orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, end))
    totals = bucketed.groupBy("_bucket", *group_cols).agg(agg(value_col).alias("_bucket_total"))
    before_w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_bucket", *group_cols, agg("_bucket_total").over(before_w).alias("_before"))
    # Groups are matched NULL-safely: rows without a group value form a group of their own.
    names = {c: f"_before_{c}" for c in ("_bucket", *group_cols)}
    before = before.withColumnsRenamed(names)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(k)) for c, k in names.items()])
    joined = bucketed.withColumn("_within", agg(value_col).over(within_w)).join(before, same)
    return (joined.withColumn(out_col, _combine(how, F.col("_before"), F.col("_within")))
            .drop("_bucket", "_before", "_within", *names.values()))


def top_k_with_ties(df: DataFrame, group_cols: list[str], value_col: str, k: int, rank_col: str = "rank",
                    salts: int | None = None) -> DataFrame:
    """Rows whose ``rank`` (1 + rows of the group with a strictly greater value) is at most ``k``.

    A row qualifies exactly when its value is at least the group's k-th largest value (counting
    repeats). That value is found from per-salt top-k lists, so a group holding a large share of
    the rows is sorted in ``salts`` parallel pieces; only the qualifying rows are then ranked.
    NULL values never qualify.
    """
    spark = df.sparkSession
    n = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.col(value_col)
    rows = df.where(value.isNotNull())
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(n)))
    local = (salted.withColumn("_rn", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(value.desc())))
             .where(F.col("_rn") <= k).select(*group_cols, value_col))
    kth = (local.withColumn("_rn", F.row_number().over(Window.partitionBy(*group_cols).orderBy(value.desc())))
           .where(F.col("_rn") <= k).groupBy(*group_cols).agg(F.min(value_col).alias("_kth")))
    keep = rows.join(kth, group_cols).where(value >= F.col("_kth")).drop("_kth")
    return keep.withColumn(rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(value.desc())))
