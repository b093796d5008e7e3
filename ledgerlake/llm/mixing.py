"""Mixes sources to target weights that change in the course of training.

Every source has a *schedule*, its weight at points of the training time from 0 to 1, linear in between.
The integral of the schedule is the source's share of all words, and the integral up to a moment is the
demand that the source has met by then. The rows of a source are put in random order and laid end to end,
repeatedly if the demand exceeds what there is. A row that begins after ``x`` words is due when the
cumulative demand reaches ``x``; inverting the demand therefore gives its position in training, and
sorting by position gives the mix.

A row's place in its source is a running total. It is summed within blocks of bounded size, after the
totals of the blocks before, so that a source may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task puts in order at a time.
BLOCK_ROWS = 200_000

SCHEDULE = "array<struct<at: double, weight: double>>"


def cyclic_schedules(sources: DataFrame, source_col: str, weights: Sequence[float], tilts: Sequence[float] = (0.0,)) -> DataFrame:
    """``source_col, schedule`` for every distinct source: weights and tilts are dealt in turn, by name, NULL last.

    A tilt of 0.5 lets a weight fall from one and a half times its value to half of it, -0.5 lets it rise;
    the integral stays the weight. Sources are assumed to be few enough to be sorted in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1

    def dealt(values: Sequence[float]) -> Column:
        return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("turn") % len(values))

    weight, tilt = dealt(weights), dealt(tilts)
    knots = F.array(F.struct(F.lit(0.0).alias("at"), (weight * (1 + tilt)).alias("weight")),
                    F.struct(F.lit(1.0).alias("at"), (weight * (1 - tilt)).alias("weight")))
    return sources.select(source_col).distinct().withColumn("turn", turn).select(source_col, knots.cast(SCHEDULE).alias("schedule"))


def _segments(schedule: Column) -> Column:
    """The schedule's linear pieces, each with its area."""
    pieces = F.transform(F.sequence(F.lit(1), F.size(schedule) - 1), lambda i: F.struct(
        F.get(schedule, i - 1)["at"].alias("start"), (F.get(schedule, i)["at"] - F.get(schedule, i - 1)["at"]).alias("length"),
        F.get(schedule, i - 1)["weight"].alias("first"), F.get(schedule, i)["weight"].alias("last")))
    return F.transform(pieces, lambda p: p.withField("area", (p["first"] + p["last"]) / 2 * p["length"]))


def _area(segments: Column) -> Column:
    return F.aggregate(segments, F.lit(0.0), lambda total, p: total + p["area"])


def _when_met(segments: Column, demand: Column) -> Column:
    """The time at which the integral of the schedule reaches ``demand``."""
    def pass_piece(state: Column, p: Column) -> Column:
        left = state["left"]
        slope = F.coalesce(F.try_divide(p["last"] - p["first"], p["length"]), F.lit(0.0))
        root = F.sqrt(F.greatest(p["first"] * p["first"] + 2 * slope * left, F.lit(0.0)))
        inside = F.coalesce(F.try_divide(2 * left, p["first"] + root), F.lit(0.0))
        return F.when(state["at"].isNotNull(), state).otherwise(F.struct(
            (left - p["area"]).alias("left"), F.when(left < p["area"], p["start"] + F.least(inside, p["length"])).alias("at")))

    start = F.struct(demand.cast("double").alias("left"), F.lit(None).cast("double").alias("at"))
    return F.coalesce(F.aggregate(segments, start, pass_piece)["at"], F.lit(1.0))


def source_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """``totals`` (``n_words, area`` for each source) with ``target``, the words that the mix takes of it.

    The targets share all words in proportion to the areas. A target stops at ``max_repeats`` times its
    source's words, and the others share the excess in the same way, so every source below its limit has
    the same number of words for each unit of area. With the sources in the order in which they reach
    their limits, that number is the largest one found by assuming that all earlier sources have.
    """
    limit = F.col("n_words") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(F.when(F.col("area") > 0, limit / F.col("area")).asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("n_words").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rate = F.when(F.col("area") > 0, left / F.sum("area").over(onward))
    return (totals.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .withColumn("target", F.coalesce(F.least(limit, F.col("area") * F.col("rate")), F.lit(0.0))).drop("rate"))


def mix_sources(rows: DataFrame, schedules: DataFrame, size_col: str = "size", source_col: str = "source",
                max_repeats: int = 3, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of ``rows`` with ``source_size, target, taken, uses``.

    ``schedules`` has ``source_col, schedule`` (see :data:`SCHEDULE`; times ascend from 0 to 1). ``target``
    is what the mix takes of the row's source and ``taken`` what it takes of the row. ``uses`` lists each
    time that the row is used, as its ``position`` in training (0 to 1) and the ``words`` taken; the last
    use in a source ends where the demand does, so that a source's words equal its target, rounded.

    A NULL source is a source like others. A source without a schedule, or with zero weight, isn't used.
    Rows of NULL or zero size are never used and have no uses. Rows that are equal in all columns count
    each. The result depends on the rows and ``seed`` alone. Earlier columns of the same names are replaced.
    """
    added = ("source_size", "target", "taken", "uses")
    given = [F.col(f"`{c}`") for c in rows.columns if c not in added]
    kept = rows.select(F.struct(*given).alias("row"), F.col(source_col).alias("source"),
                       F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), *given).alias("order"))
    totals = kept.groupBy("source").agg(F.sum("size").alias("n_words"), F.ceil(F.count(F.lit(1)) / block_rows).alias("n_blocks"))
    wanted = schedules.select(F.col(source_col).alias("wanted"), _segments(F.col("schedule")).alias("segments"))
    totals = totals.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").withColumn("area", F.coalesce(_area(F.col("segments")), F.lit(0.0)))
    targets = (source_targets(totals, max_repeats)
               .select(F.col("source").alias("own"), F.xxhash64(F.col("source").isNull(), "source").alias("key"),
                       "n_words", "n_blocks", "segments", "area", "target"))

    dealt = (kept.join(targets, F.col("source").eqNullSafe(F.col("own")))
             .withColumn("block", F.pmod(F.xxhash64("order"), "n_blocks")).drop("source", "own"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (dealt.groupBy("key", "block").agg(F.sum("size").alias("block_words"))
              .select("key", "block", F.coalesce(F.sum("block_words").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("key", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(blocks, ["key", "block"])
              .withColumn("start", F.col("before") + F.col("within")))

    words = F.round("target").cast("long")
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda again: F.col("start") + again * F.col("n_words")),
                      lambda start: (start < words) & (F.col("size") > 0))
    uses = F.transform(starts, lambda start: F.struct(
        _when_met(F.col("segments"), start / F.col("target") * F.col("area")).alias("position"),
        F.least(F.col("size"), words - start).alias("words")))
    return (placed.withColumn("uses", uses)
            .select("row.*", F.col("n_words").alias("source_size"), "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"), "uses"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for every use, with its ``position`` and ``words``, sorted by position."""
    used = mixed.select("*", F.explode("uses").alias("use")).drop("uses")
    return used.withColumn("position", F.col("use.position")).withColumn("words", F.col("use.words")).drop("use").orderBy("position")


def word_count(text: Column) -> Column:
    """The number of words, runs without white space, in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
