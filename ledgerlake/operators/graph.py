"""Graph operators over DataFrames: "points to" chains (employee -> manager) and connected components.

Every operator here is iterative with O(log n) rounds of O(n) rows, never one round per link and
never one row per (node, ancestor) pair, so deep or looping chains stay cheap. Each round is a
join or grouped sum; its state is checkpointed to the shared checkpoint folder, keeping lineage short
and letting a lost executor redo one round only.

For a "points to" column (each node names at most one next node; unknown names count as none) the
chain from a node either stops at a node with no next node or runs into a loop:

- ``loop_nodes``: nodes on loops. The image of f^(2^k) shrinks as k grows and stops shrinking exactly
  when it equals the set of loop nodes.
- ``loop_ids``: per loop node, the loop's smallest id and its length (minimum over windows of 2^k
  consecutive nodes, doubled until nothing changes).
- ``forest_tops``: with loop nodes cut loose, the root each node reaches and the links to it
  (pointer doubling with "done" flags).
- ``subtree_totals``: per node, how many nodes lie at or below it and the sum of their weights
  (each round adds the sums of nodes exactly 2^k links below).

``connected_components`` labels every node of an undirected graph with its component's smallest id
by alternating large-star and small-star steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

SUM_TYPE = "decimal(38,2)"


def _round(df: DataFrame) -> DataFrame:
    """Materialize one round's state in the shared checkpoint folder (eager, fully computed)."""
    return df.checkpoint()


def next_links(nodes: DataFrame, node_col: str, next_col: str) -> DataFrame:
    """``id, nxt``: one row per distinct (node, next) with next set to NULL when it names no node."""
    ensure_checkpoint_dir(nodes.sparkSession)
    pairs = nodes.select(F.col(node_col).alias("id"), F.col(next_col).alias("nxt")).where(F.col("id").isNotNull()).distinct()
    known = pairs.select(F.col("id").alias("nxt")).distinct().withColumn("_known", F.lit(True))
    return (pairs.join(known, "nxt", "left")
            .select("id", F.when(F.col("_known"), F.col("nxt")).alias("nxt"))
            .checkpoint())


def loop_nodes(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``id`` of every node that lies on a loop."""
    jump = _round(links.where(F.col("nxt").isNotNull()).select("id", F.col("nxt").alias("j")))
    previous = None
    for _ in range(max_rounds):
        image = jump.select(F.col("j").alias("id")).distinct()
        size = image.count()
        if size == 0 or size == previous:
            return image.checkpoint()
        previous = size
        jump = _round(jump.join(jump.select(F.col("id").alias("j"), F.col("j").alias("jj")), "j")
                      .select("id", F.col("jj").alias("j")))
    raise RuntimeError("loop detection did not settle")


def loop_ids(links: DataFrame, loops: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``id, loop_id, loop_len`` for loop nodes: the loop's smallest id and its number of nodes."""
    state = _round(links.join(loops, "id", "left_semi")
                   .select("id", F.col("nxt").alias("anc"), F.col("id").alias("mn")))
    for _ in range(max_rounds):
        ahead = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("mn").alias("mn2"))
        state = _round(state.join(ahead, "anc")
                       .select("id", F.col("anc2").alias("anc"), F.least("mn", "mn2").alias("mn"),
                               (F.col("mn2") < F.col("mn")).alias("changed")))
        if state.where("changed").isEmpty():
            sizes = state.groupBy("mn").agg(F.count(F.lit(1)).alias("loop_len"))
            return state.join(sizes, "mn").select("id", F.col("mn").alias("loop_id"), "loop_len")
    raise RuntimeError("loop ids did not settle")


def cut_parents(links: DataFrame, loops: DataFrame) -> DataFrame:
    """``id, p``: the next node, except that loop nodes become roots (p NULL)."""
    marked = loops.withColumn("_loop", F.lit(True))
    return (links.join(marked, "id", "left")
            .select("id", F.when(F.col("_loop"), F.lit(None)).otherwise(F.col("nxt")).alias("p")))


def forest_tops(parents: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``id, top, dist``: the root each node reaches in a forest given as ``id, p`` and the links to it."""
    p = F.col("p")
    state = _round(parents.select("id", F.coalesce(p, F.col("id")).alias("anc"),
                                  F.when(p.isNull(), 0).otherwise(1).alias("d"), p.isNull().alias("done")))
    for _ in range(max_rounds):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            return state.select("id", F.col("anc").alias("top"), F.col("d").alias("dist"))
        ahead = state.select(F.col("id").alias("anc"), F.col("anc").alias("y_anc"), F.col("d").alias("y_d"),
                             F.col("done").alias("y_done"))
        stepped = active.join(ahead, "anc").select("id", F.col("y_anc").alias("anc"),
                                                   (F.col("d") + F.col("y_d")).alias("d"), F.col("y_done").alias("done"))
        state = _round(state.where(F.col("done")).unionByName(stepped))
    raise RuntimeError("forest roots did not settle")


def subtree_totals(parents: DataFrame, weights: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``id, n, total``: nodes at or below each node of a forest ``id, p`` and the sum of their ``w``.

    ``weights`` is ``id, w``; missing or NULL weights count as zero.
    """
    totals = _round(parents.join(weights, "id", "left")
                    .select("id", F.lit(1).cast("bigint").alias("n"),
                            F.coalesce(F.col("w"), F.lit(0)).cast(SUM_TYPE).alias("total")))
    ancestors = _round(parents.where(F.col("p").isNotNull()).select("id", F.col("p").alias("a")))
    for _ in range(max_rounds):
        if ancestors.isEmpty():
            return totals
        pushed = (ancestors.join(totals, "id")
                  .groupBy(F.col("a").alias("id"))
                  .agg(F.sum("n").alias("n2"), F.sum("total").alias("t2")))
        totals = _round(totals.join(pushed, "id", "left")
                        .select("id", (F.col("n") + F.coalesce(F.col("n2"), F.lit(0))).cast("bigint").alias("n"),
                                (F.col("total") + F.coalesce(F.col("t2"), F.lit(0))).cast(SUM_TYPE).alias("total")))
        ancestors = _round(ancestors.join(ancestors.select(F.col("id").alias("a"), F.col("a").alias("aa")), "a")
                           .select("id", F.col("aa").alias("a")))
    raise RuntimeError("subtree totals did not settle")


def chain_summary(nodes: DataFrame, node_col: str, next_col: str) -> DataFrame:
    """``id, depth, top_id, in_cycle`` for the chain starting at each node.

    A chain that stops has its last node as top and depth = links followed. A chain that runs into
    a loop has no top and depth = distinct nodes visited - 1 (the links to the loop plus the loop).
    """
    links = next_links(nodes, node_col, next_col)
    loops = loop_nodes(links)
    tops = forest_tops(cut_parents(links, loops))
    ids = loop_ids(links, loops).select(F.col("id").alias("top"), "loop_len")
    joined = tops.join(ids, "top", "left")
    in_cycle = F.col("loop_len").isNotNull()
    return joined.select("id", F.when(in_cycle, F.col("dist") + F.col("loop_len") - 1).otherwise(F.col("dist"))
                         .cast("int").alias("depth"),
                         F.when(in_cycle, F.lit(None)).otherwise(F.col("top")).alias("top_id"),
                         in_cycle.alias("in_cycle"))


def team_totals(nodes: DataFrame, node_col: str, next_col: str, weights: DataFrame) -> DataFrame:
    """``id, team_size, team_total``: each node plus every node whose chain passes through it.

    A loop node's team is the whole basin of its loop (every chain that reaches the loop visits all
    of it); any other node's team is its subtree once loops are cut loose.
    """
    links = next_links(nodes, node_col, next_col)
    loops = loop_nodes(links)
    totals = subtree_totals(cut_parents(links, loops), weights)
    ids = loop_ids(links, loops)
    basins = (totals.join(ids, "id").groupBy("loop_id")
              .agg(F.sum("n").alias("basin_n"), F.sum("total").alias("basin_total")))
    member = ids.join(basins, "loop_id").select("id", "basin_n", "basin_total")
    return (totals.join(member, "id", "left")
            .select("id", F.coalesce("basin_n", "n").alias("team_size"),
                    F.coalesce("basin_total", "total").cast(SUM_TYPE).alias("team_total")))


def star_edges(memberships: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    Connects the same members as all pairs within each group would, with one edge per membership
    instead of a quadratic number, so a group holding a large share of all rows stays linear.
    """
    m = memberships.select(F.col(member_col).alias("v"), F.col(group_col).alias("g")).where(
        F.col("v").isNotNull() & F.col("g").isNotNull()).distinct()
    hub = m.groupBy("g").agg(F.min("v").alias("u"))
    return m.join(hub, "g").where(F.col("u") != F.col("v")).select("u", "v").distinct()


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges ``u < v`` (self-loops dropped)."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component``: every node of an undirected edge list ``u, v`` with its component's smallest id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): large-star links each
    node's larger neighbours to the smallest id in its neighbourhood, small-star links each node and
    its smaller neighbours to the smallest of those. Each step is a grouped minimum and a join, and
    the edge set converges in O(log^2 n) rounds to stars centred on each component's smallest id.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _round(_undirected(edges.select(F.col("u").alias("a"), F.col("v").alias("b"))))
    n_current = current.count()
    for _ in range(max_rounds):
        both = _both_ways(current)
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _undirected(both.where(F.col("v") > F.col("u")).join(low, "u")
                            .select(F.col("v").alias("a"), F.col("m").alias("b")))
        smaller = _both_ways(large).where(F.col("v") < F.col("u"))
        low = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = _round(_undirected(smaller.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                                   .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b")))))
        # The edge set is stable when it has as many edges as before and none of them is new.
        stats = (small.join(current.withColumn("_old", F.lit(True)), ["u", "v"], "left")
                 .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_old").isNull(), 1)).alias("new"))
                 .first())
        if stats["n"] == n_current and stats["new"] == 0:
            return _both_ways(small).groupBy(F.col("u").alias("node")).agg(
                F.least(F.min("v"), F.col("u")).alias("component"))
        current, n_current = small, stats["n"]
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
