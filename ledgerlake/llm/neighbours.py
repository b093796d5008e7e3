"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors are scaled to length one, where the largest cosine is the smallest Euclidean distance. Each of
several tables projects them on a few random directions with Gaussian (2-stable) entries and cuts every
projection into cells; the cells together name a bucket. A near neighbour that isn't in the query's own
bucket is most likely in one whose cells are a step away where the query lies near their edge, so a query
visits the perturbed buckets in the order of that estimate. The candidates of all tables are merged and
ranked by their exact cosine.

How many buckets a query visits depends on how far its neighbours are. A first search looks where close
neighbours would be. Where it finds none that close, a second one visits as many buckets as it takes to
find, at the estimated odds, whatever is as near as the rows found so far.

Work is dealt out in units of bounded size, as many as the table needs: a crowded bucket is split into
pieces that each of its queries visits, and small buckets share a unit.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

#: Vectors that one unit of work, and one piece of a bucket, holds on average at most.
UNIT_ROWS = 5_000


class HashTables:
    """Random projections of all tables, and the order in which a query visits the buckets around it."""

    def __init__(self, dimensions: int, tables: int = 4, directions: int = 6, width: float = 2.0, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(tables, dimensions, directions))
        self.offsets = rng.uniform(0, width, (tables, directions))
        self.width = width
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=directions)))

    def _names(self, cells: np.ndarray) -> np.ndarray:
        return ((cells + 512) * 1024 ** np.arange(cells.shape[-1])).sum(-1)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of every vector (rows) in every table (columns)."""
        return np.stack([self._names(np.floor((unit @ plane + offset) / self.width).astype(np.int64))
                         for plane, offset in zip(self.planes, self.offsets)], 1)

    def probes(self, unit: np.ndarray, cosine: np.ndarray, odds: float) -> list[np.ndarray]:
        """For every vector, the likeliest buckets (one row per table) that hold a row of this cosine at these odds.

        A projection moves by a normal amount that is as wide as the rows are apart. As many buckets are
        visited in every table, all that are a step away at most if the odds can't be met.
        """
        apart = np.sqrt(np.maximum(2 - 2 * cosine, 1e-6))[:, None, None]
        names, likely = [], []
        for plane, offset in zip(self.planes, self.offsets):
            at = (unit @ plane + offset) / self.width
            cells = np.floor(at).astype(np.int64)
            edges = (np.arange(-1, 3) - (at - cells)[..., None]) * self.width / apart
            below = 1 / (1 + np.exp(-1.702 * edges))  # close to the normal distribution
            within = np.diff(below)  # a step down, none, a step up
            chance = np.prod([within[:, i, self.steps[:, i] + 1] for i in range(self.steps.shape[1])], 0)
            order = np.argsort(-chance, axis=1, kind="stable")
            names.append(self._names(cells[:, None, :] + self.steps[order]))
            likely.append(np.take_along_axis(chance, order, 1).cumsum(1))
        missed = np.prod(1 - np.stack(likely), 0)
        n_probes = np.minimum((missed > 1 - odds).sum(1) + 1, len(self.steps))
        return [found[:, :n] for found, n in zip(np.stack(names, 1), n_probes)]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.empty((0, 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True))


def _nearest(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows nearest to a query other than itself; ties go to the smaller id."""
    score = (rows * query).sum(1)  # row by row, so that equal vectors have equal scores
    score[ids == query_id] = -np.inf
    if len(score) > k:
        few = np.flatnonzero(score >= np.partition(score, -k)[-k])
        ids, score = ids[few], score[few]
    best = np.lexsort((ids, -score))[:k]
    best = best[score[best] > -np.inf]
    return ids[best], score[best]


def _rank_units(k: int):
    """Ranks, within one unit of work, every query against the buckets it visits."""
    def rank(indexed: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(indexed) and len(queries):
            rows, ids = _unit(_matrix(indexed["vector"])), indexed["id"].to_numpy()
            members = indexed.groupby("bucket").indices
            for query_id, vector, buckets in zip(queries["query_id"], _unit(_matrix(queries["vector"])), queries["buckets"]):
                visited = [members[b] for b in buckets if b in members]
                if visited:
                    at = np.concatenate(visited)
                    at = at[np.unique(ids[at], return_index=True)[1]]  # a row can be in buckets of several tables
                    found, score = _nearest(ids[at], rows[at], query_id, vector, k)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
    return rank


def _search(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` from ``index`` (id, vector, bucket) and ``visits`` (id, vector, bucket)."""
    pieces = (index.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("bucket", "n", F.ceil(F.col("n") / UNIT_ROWS).alias("pieces")).checkpoint())
    units = (pieces.agg(F.sum("n")).first()[0] or 0) // UNIT_ROWS + 1

    def unit(piece: Column) -> Column:
        return F.pmod(F.xxhash64("bucket", piece), F.lit(units)).alias("unit")

    placed = (index.join(pieces, "bucket").select(unit(F.pmod(F.xxhash64("id"), F.col("pieces"))), "bucket", "id", "vector")
              .toDF("unit", "bucket", "id", "vector"))  # columns of its own, as both sides stem from one table
    asked = (visits.join(pieces, "bucket").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .select(unit(F.col("piece")), "bucket", F.col("id").alias("query_id"), "vector")
             .groupBy("unit", "query_id").agg(F.first("vector").alias("vector"), F.collect_set("bucket").alias("buckets")))
    return placed.groupBy("unit").cogroup(asked.groupBy("unit")).applyInPandas(_rank_units(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 4, directions: int = 6, width: float = 2.0, close: float = 0.9, odds: float = 0.95) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query row.

    Queries are rows of ``vectors`` themselves, and every other row is a candidate. A vector that is NULL,
    zero, or holds NULL or a number that isn't finite takes no part, and neither does one of another length
    than most have. ``close`` is the cosine that the first search is after, and ``odds`` the estimated share
    of the nearest rows to be found. Queries for which the tables give fewer than ``k`` candidates are compared with all
    rows, so that a result is short only where there are too few rows. Equal scores go to the smaller id.
    Ids must tell the rows apart.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType.simpleString() != "array<float>":  # half as long to send
        vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
              .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (lengths["n"] if lengths else 0))
    hashed = HashTables(lengths["n"] if lengths else 1, tables, directions, width)

    def tell_apart(names: np.ndarray) -> np.ndarray:
        return (names * tables + np.arange(tables)[:, None]).ravel()  # tables don't share buckets

    @F.pandas_udf("array<long>")
    def buckets(rows: pd.Series) -> pd.Series:
        return pd.Series([tell_apart(names[:, None]) for names in hashed.buckets(_unit(_matrix(rows)))] if len(rows) else [], dtype=object)

    @F.pandas_udf("array<long>")
    def probes(rows: pd.Series, cosine: pd.Series) -> pd.Series:
        parts = [slice(i, i + 1000) for i in range(0, len(rows), 1000)]  # all buckets around a vector are looked at
        found = [hashed.probes(_unit(_matrix(rows[part])), cosine[part].to_numpy(), odds) for part in parts]
        return pd.Series([tell_apart(names) for part in found for names in part], dtype=object)

    index = usable.select("id", "vector", F.explode(buckets("vector")).alias("bucket"))
    queries = usable.where("is_query").select("id", "vector")
    first = probes("vector", F.lit(close).cast("double"))
    near = _best(_search(index, queries.select("id", "vector", F.explode(first).alias("bucket")), k), k).checkpoint()
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    wider = queries.join(reached, "id", "left").withColumn("reached", F.coalesce("reached", F.lit(0.0))).where(F.col("reached") < close)
    visits = wider.select("id", "vector", F.explode(F.array_except(probes("vector", "reached"), first)).alias("bucket"))
    found = _best(near.select("query_id", "vec_id", "score").unionByName(_search(index, visits, k)), k).checkpoint()

    complete = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    rest = queries.join(complete, "id", "left_anti")
    everywhere = F.pmod(F.xxhash64("id"), F.lit(64)).cast("long")
    scanned = _search(usable.select("id", "vector", everywhere.alias("bucket")),
                      rest.select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))).alias("bucket")), k)
    return _best(found.select("query_id", "vec_id", "score").unionByName(scanned), k).select("query_id", "rank", "vec_id", "score")
