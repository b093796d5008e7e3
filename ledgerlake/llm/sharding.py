"""A uniform shuffle of a table into shards of exact sizes.

Sending every row to a random shard gives shards of uneven sizes. Here the *communication matrix* is
drawn first: how many rows each source part sends to each shard. Given the sizes of the parts and of
the shards, a uniform shuffle makes these counts multivariate hypergeometric, so they are drawn from
that law, a part at a time. Each part is then permuted locally and cut by its row of the matrix, the
rows are exchanged, and every shard is permuted again. Only the counts pass through the driver.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard that one task puts in order at a time.
BLOCK_ROWS = 100_000


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls are good, drawn without return from ``good`` and ``bad`` ones.

    Inverts the distribution outwards from its mode, which takes about as many steps as the result
    deviates from the mean and works for counts of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - at_mode
    up, p_up, down, p_down = mode, at_mode, mode, at_mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def draw_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; sums over rows and columns are the given sizes."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for size in sources:
        left, others, row = size, sum(room), []
        for shard, free in enumerate(room):
            others -= free
            sent = draw_hypergeometric(rng, free, others, left) if left else 0
            row.append(sent)
            room[shard] -= sent
            left -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` (0 to ``n_shards - 1``) and its ``slot`` there (from 0, no gaps).

    Shard sizes differ by one row at most, the first shards being the larger ones. The sources are the
    partitions that ``rows`` has, and only its place there tells a row apart, so values may be NULL or
    repeat. ``rows`` must have the same partitions each time that it is computed, as stored tables and
    checkpoints have; then the result is reproducible too. Earlier columns named ``shard`` or ``slot`` are
    replaced. An empty table stays empty, and shards without rows are possible.
    """
    spark = rows.sparkSession
    sizes = {row[0]: row[1] for row in rows.groupBy(F.spark_partition_id()).count().collect()}
    total = sum(sizes.values())
    shards = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = draw_matrix([sizes[s] for s in sorted(sizes)], shards, seed)
    ends = [(source, [sum(row[:i + 1]) for i in range(n_shards)]) for source, row in zip(sorted(sizes), matrix)]
    cuts = spark.createDataFrame(ends, "source int, ends array<long>")

    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    permuted = (rows.select(kept, F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("order")).sortWithinPartitions("order")
                .withColumn("source", F.spark_partition_id())
                .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    blocks = math.ceil(max(int(spark.conf.get("spark.sql.shuffle.partitions")), total / BLOCK_ROWS) / n_shards)
    sent = (permuted.join(F.broadcast(cuts), "source")
            .withColumn("shard", F.when(shard < n_shards, shard).otherwise(F.raise_error(F.lit("rows changed their partitions while they were dealt out"))))
            .withColumn("order", F.xxhash64("order", F.lit("second")))
            .withColumn("block", F.pmod("order", F.lit(blocks)))
            .select("row", "order", "shard", "block"))
    # A shard is permuted as a sequence of blocks, which bounds what one task sorts.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order"))
    return (sent.withColumn("within", within).join(F.broadcast(offsets), ["shard", "block"])
            .select("row.*", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")))
