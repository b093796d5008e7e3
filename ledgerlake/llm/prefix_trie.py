"""The trie of all conversation beginnings, with the size and sharing of every subtree.

Conversations that begin with the same turns share the path of those turns. What a subtree repeats is what
a cache of common beginnings saves.

1. *Digests.* A beginning is named by a 128-bit digest that grows by one turn at a time, so the digest of
   the beginning before it follows from it. Equal beginnings are counted before they are shuffled.
2. *Shards.* The tree is cut into subtrees small enough for one task. The few nodes above the cuts have a
   shard of their own, which is worked on last.
3. *Node table.* A minimal perfect hash gives every digest of a shard a slot of its own. The slot holds the
   digest, so that a look-up of another one is noticed. Counts are scattered into flat arrays by slot, and a
   node's parent is a slot too.
4. *Totals.* Going up through the depths, each node adds its totals to those of its parent's slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.ngram_join import mix
from ledgerlake.session import ensure_checkpoint_dir

#: Beginnings below one cut at most, and nodes that a task holds on average.
SHARD_NODES = 1_000_000
#: The nodes above the cuts are at most about this many, whatever the size of the tree.
MOST_ABOVE = 100_000

KEY, PARENT = ["a", "b"], ["parent_a", "parent_b"]
NODE = "a long, b long, parent_a long, parent_b long, depth long, saved long, n_children long, n_leaves long"


class SlotTable:
    """A minimal perfect hash: each of n distinct 128-bit digests has its own slot from 0 to n - 1.

    Digests that share a place with others on one level go on to the next, where they are spread anew.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots, left, used = np.empty(len(a), np.int64), np.arange(len(a)), 0
        while len(left):
            place = self._places(a[left], b[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            slot = used + np.cumsum(alone) - 1
            self.levels.append((alone, slot))
            settled = alone[place]
            self.slots[left[settled]] = slot[place[settled]]
            used, left = used + int(settled.sum()), left[~settled]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[self.slots], self.b[self.slots] = a, b

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a + mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of every digest, or -1 for those that the table doesn't hold."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._places(a[left], b[left], level, len(alone))
            settled = alone[place]
            found[left[settled]] = slot[place[settled]]
            left = left[~settled]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def add_up(nodes: pa.Table) -> pa.Table:
    """Totals of all subtrees in one shard; parents outside the shard are left alone."""
    a, b, parent_a, parent_b = (nodes.column(c).to_numpy().view(np.uint64) for c in KEY + PARENT)
    table = SlotTable(a, b)
    at = table.slots
    flat = {name: np.empty(len(a), np.int64) for name in ("depth", "saved", "n_children", "n_leaves", "parent")}
    for name in ("depth", "saved", "n_children", "n_leaves"):
        flat[name][at] = nodes.column(name).to_numpy()
    flat["parent"][at] = np.where(flat["depth"][at] > 0, table.find(parent_a, parent_b), -1)
    inside = np.flatnonzero(flat["parent"] >= 0)
    np.add.at(flat["n_children"], flat["parent"][inside], 1)
    flat["n_leaves"][flat["n_children"] == 0] = 1
    by_depth = inside[np.argsort(flat["depth"][inside], kind="stable")]
    cuts = np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1
    for level in reversed(np.split(by_depth, cuts)):
        for name in ("saved", "n_leaves"):
            np.add.at(flat[name], flat["parent"][level], flat[name][level])
    columns = {name: nodes.column(name) for name in KEY + PARENT}
    return pa.table(columns | {name: flat[name][at] for name in ("depth", "saved", "n_children", "n_leaves")})


def _beginnings(turns: DataFrame) -> DataFrame:
    """``conv, depth, length, x, y, a, b, n_bytes``: a row for every beginning; x and y are the last turn's own part.

    Conversations are range-partitioned, so that a very long one is spread over tasks. Places and digests
    are totals of the parts before and within a part.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (turns.repartitionByRange(parts, "conv", "at", "x", "y").withColumn("part", F.spark_partition_id()).checkpoint())
    part, within = Window.partitionBy("conv").orderBy("part"), Window.partitionBy("part", "conv").orderBy("at", "x", "y")
    before, so_far = part.rowsBetween(Window.unboundedPreceding, -1), within.rowsBetween(Window.unboundedPreceding, 0)
    counts = parted.groupBy("conv", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "conv", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(Window.partitionBy("conv")).alias("length"))
    numbered = (parted.join(counts, ["conv", "part"]).withColumn("depth", F.col("earlier") + F.row_number().over(within))
                .withColumns({c: F.xxhash64("depth", c) for c in ("x", "y")}).drop("earlier")
                .withColumns({c: F.bit_xor(own).over(so_far.orderBy("depth")) for c, own in (("a", "x"), ("b", "y"))}))
    digests = numbered.groupBy("conv", "part").agg(F.bit_xor("x").alias("a"), F.bit_xor("y").alias("b")).select(
        "conv", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in KEY])
    return (numbered.join(digests, ["conv", "part"])
            .select("conv", "depth", "length", "x", "y", "n_bytes", *[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in KEY]))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each digest, from rows ``a, b, conv`` in order."""
    key, state = None, None
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        cuts = [0, *(np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1), len(a)]
        done = []
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            text = ",".join(map(str, ids[low:high].tolist())).encode()
            if key == (a[low], b[low]):
                state.update(b"," + text)
            else:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a[low], b[low]), sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                         names=["a", "b", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation_col: str = "conv_id", order_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one (depth 0) included.

    ``conv_id`` is the smallest conversation that begins so, and ``parent_conv_id`` that of the beginning
    without the last turn. ``n_convs`` conversations begin so, ``n_children`` different turns follow and
    ``n_leaves`` beginnings below end without a successor (itself included). ``saved_tokens`` is what the
    subtree repeats: the bytes of each last text times the number of conversations beyond the first.
    ``ends_sha256`` digests the ascending ids of the conversations that end there, joined by commas.

    A NULL role or text counts as empty. Turns of a conversation follow ``order_col``, NULL first; ties are
    put in an order that only depends on their content, and repeated turns count each. Rows without a
    conversation are left out. ``conversations`` may name conversations that have no turns; they end at
    the empty beginning. Without any conversation there are no rows.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    known = turns.where(F.col(conversation_col).isNotNull())
    beginnings = _beginnings(known.select(
        F.col(conversation_col).cast("long").alias("conv"), F.col(order_col).alias("at"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.octet_length(text).cast("long").alias("n_bytes"))).checkpoint()
    convs = known.select(F.col(conversation_col).cast("long").alias("conv"))
    if conversations is not None:
        convs = convs.unionByName(conversations.where(F.col(conversation_col).isNotNull()).select(F.col(conversation_col).cast("long").alias("conv")))
    zero = F.lit(0).cast("long")
    lengths = beginnings.where("depth = length").select("conv", "length", *KEY)
    lengths = convs.distinct().join(lengths, "conv", "left").select("conv", *[F.coalesce(c, zero).alias(c) for c in ("length", *KEY)]).checkpoint()
    empty = lengths.select("conv", zero.alias("depth"), "length", *[zero.alias(c) for c in ("x", "y", "n_bytes", "a", "b")])

    every = beginnings.unionByName(empty)
    nodes = (every.groupBy(*KEY, "depth", "x", "y", "n_bytes")
             .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv"), F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
             .select(*KEY, F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"),
                     "depth", "n_convs", "conv", "below", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")).checkpoint())
    size = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("below").alias("below")).first()

    # A node has no more below it than its parent, so those above the cuts are the beginning of every path.
    limit = max(shard_nodes, (size["below"] or 0) // MOST_ABOVE)
    above = nodes.where(F.col("below") > limit).select(*KEY, F.col("conv").alias("parent_conv_id")).checkpoint()
    parents_above = above.toDF(*PARENT, "parent_conv_id")
    below = nodes.join(F.broadcast(above), KEY, "left_anti")
    tops = (below.join(F.broadcast(parents_above), PARENT, "left").where(F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0))
            .select(*KEY, F.xxhash64(*KEY).alias("top")))
    top_of = every.join(tops, KEY).select("conv", "top")
    shards = F.pmod(F.xxhash64("top"), F.lit(-(-size["n"] // shard_nodes) or 1))
    start = [zero.alias("n_children"), zero.alias("n_leaves")]
    summed = (below.join(top_of, "conv").select(shards.alias("shard"), *KEY, *PARENT, "depth", "saved", *start)
              .groupBy("shard").applyInArrow(add_up, NODE).checkpoint())
    cut_off = (summed.where("depth > 0").join(F.broadcast(parents_above), PARENT)
               .groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)])
               .agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below_saved")))
    top = (nodes.join(F.broadcast(above), KEY, "left_semi").join(cut_off, KEY, "left")
           .select(F.lit(0).alias("shard"), *KEY, *PARENT, "depth", (F.col("saved") + F.coalesce("below_saved", zero)).alias("saved"),
                   *[F.coalesce(c, zero).alias(c) for c in ("n_children", "n_leaves")])
           .groupBy("shard").applyInArrow(add_up, NODE))

    ends = (lengths.select(*KEY, "conv").repartition(*KEY).sortWithinPartitions(*KEY, "conv")
            .mapInArrow(_digest_lists, "a long, b long, ends_sha256 string"))
    names = nodes.select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv").alias("parent_conv_id"))
    return (nodes.select(*KEY, "conv", "n_convs").join(summed.unionByName(top), KEY).join(ends, KEY, "left")
            .join(names, PARENT, "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
