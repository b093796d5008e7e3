"""Exact Jaccard self-join of documents on word n-grams, and the groups that its links form.

1. *Classes.* Documents with equal shingle sets are one class, named by a hash of the set.
2. *Candidates.* Two sets of similarity ``t`` or more differ in at most ``(1 - t) / t`` of the smaller
   set's size. If the hash range is cut into one part more than that, they agree in some part
   altogether. Each class therefore has a signature for every part (parts depend on the size, so sizes
   are banded), and only classes that share a signature can link. A link takes a certain number of common
   signatures; a class that shares fewer with all others together is not compared, so lines that many
   documents have in common bring few of them together.
3. *Search.* Classes that share a signature meet at the smallest name among them. There an inverted index from
   shingles to documents answers a *T-occurrence* query for each document, "who occurs in at least T of
   my lists?", by DivideSkip: the short lists are merged, and the candidates left by them are looked up
   in the long lists by binary search. Whoever is already known to be in the same group isn't looked up.
   A meeting point with too many shingles for one task is split into blocks that meet in pairs.
4. *Groups.* The links between classes give connected components (``operators.graph``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.sizes import Filter, broadcast_if_small
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import ensure_checkpoint_dir

#: Shingles that one task holds at once; meeting points beyond are split.
BLOCK_SHINGLES = 4_000_000
#: Signatures that a task gathers before it passes them on.
HELD_SIGNATURES = 1 << 18
#: Weight of a binary search against a step of merging, as measured by the authors of DivideSkip.
DIVIDE_SKIP_MU = 0.0085

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are runs without white space, A-Z in lower case. A text of fewer words is one shingle, a
    text without words has none.
    """
    if not text:
        return np.empty(0, np.uint64)
    b = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    edge = np.flatnonzero(np.diff(_IS_SPACE[b], prepend=True, append=True))
    starts, sizes = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    b, starts = b[starts[0]:], starts - starts[0]
    place = np.arange(len(b)) - np.repeat(starts, np.diff(starts, append=len(b)))
    power = np.cumprod(np.full(int(sizes.max()) + 1, _BASE, np.uint64))
    values = np.where(_IS_SPACE[b], np.uint64(0), _RANDOM[b] * power[np.minimum(place, len(power) - 1)])
    words = mix(np.add.reduceat(values, starts) + sizes.astype(np.uint64))
    n = min(n_words, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = mix(grams + words[i:len(words) - n + 1 + i])
    return np.unique(grams)


def size_bands(size: int, num: int, den: int) -> range:
    """The bands (by the smaller set's size) in which a set of this size may find a partner."""
    return range(_band(-(-size * num // den), num, den), _band(size, num, den) + 1)


def _band(size: int, num: int, den: int) -> int:
    return int(math.log(size) / math.log(den / num) / 2 + 1e-9)


def _parts(band: int, num: int, den: int) -> tuple[int, int]:
    """In how many elements linked sets of a band can differ, and into how many parts they are cut.

    One part more would do if all parts had elements; a fifth more makes up for the empty ones.
    """
    largest = math.floor((den / num) ** (2 * (band + 1)) + 1e-6) + 1
    different = largest * (den - num) // num
    return different, different + 1 + different // 5


def signatures(shingles: np.ndarray, num: int, den: int) -> np.ndarray:
    """One number for each part of each band; linked sets have at least one in common.

    Sets that differ in ``d`` elements agree in all but ``d`` parts. Empty parts say nothing and would
    bring strangers together, so they are left out, unless a set has so many that they could be all it
    agrees in.
    """
    return _signatures(shingles, num, den)[0]


def least_shared(shingles: np.ndarray, num: int, den: int) -> int:
    """How many signatures of a set at least come back among those of the sets it links with."""
    return _signatures(shingles, num, den)[1]


def _signatures(shingles: np.ndarray, num: int, den: int) -> tuple[np.ndarray, int]:
    found, shared = [], []
    for band in size_bands(len(shingles), num, den) if len(shingles) else ():
        different, k = _parts(band, num, den)
        if different:  # else only equal sets link
            part = ((shingles >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
            sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
            cuts = np.searchsorted(part, np.arange(k + 1, dtype=np.uint64))
            inside = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(np.arange(k, dtype=np.uint64) + np.uint64(band << 32)))
            full = cuts[1:] > cuts[:-1]
            agreed = k - min(different, len(shingles) * (den - num) // num)
            sure = agreed - (k - int(full.sum()))  # parts with elements in which linked sets agree
            found.append(inside[full] if sure > 0 else inside)
            shared.append(max(sure, 1))
    return (np.concatenate(found), min(shared)) if found else (np.empty(0, np.uint64), 0)


def linked(ids: np.ndarray, sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links that connect everything which exact comparison of all pairs would connect."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]  # ascending within a list
    values = values[order]
    group = np.arange(len(sets))
    links = []
    for x, own in enumerate(sets):
        first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        length = last - first
        needed = -(-len(own) * num // den)
        longest = int(length.max())
        n_long = min(int(needed / (DIVIDE_SKIP_MU * math.log2(longest) + 1)), needed - 1) if longest > 1 else 0
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[:len(own) - n_long], by_length[len(own) - n_long:]
        merged = np.concatenate([owners[first[i]:last[i]] for i in short])
        seen = np.bincount(merged, minlength=len(sets))
        near = np.flatnonzero(seen >= max(needed - n_long, 1))
        near = near[(group[near] != group[x]) & (sizes[near] * den >= len(own) * num) & (sizes[near] * num <= len(own) * den)]
        common = seen[near]
        for i in long if len(near) else ():
            at = np.searchsorted(owners[first[i]:last[i]], near)
            common = common + (owners[first[i]:last[i]][np.minimum(at, length[i] - 1)] == near)
        for y in near[common * den >= (len(own) + sizes[near] - common) * num]:
            if group[y] != group[x]:
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return links


def _search(num: int, den: int, n_words: int):
    """Reads rows ``(meeting point, id, text)`` ordered by meeting point and searches each in turn."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups():
            key, ids, sets = None, [], []
            for batch in batches:
                for own_key, doc, text in zip(*(batch.column(i) for i in range(3))):
                    if own_key.as_py() != key:
                        if len(ids) > 1:
                            yield ids, sets
                        key, ids, sets = own_key.as_py(), [], []
                    ids.append(doc.as_py())
                    sets.append(shingle_set(text.as_py(), n_words))
            if len(ids) > 1:
                yield ids, sets
        for ids, sets in groups():
            links = linked(np.array(ids), sets, num, den)
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["u", "v"])
    return search


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, as a signed number."""
    return int(mix(mix(shingles ^ _BASE).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def _signed(num: int, den: int, n_words: int):
    """``signature, name`` for the set of every text; a task reports equal sets once."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        names, found, held = [], [], 0
        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), n_words)
                name = set_name(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    names.append(name)
                    found.append(signatures(shingles, num, den))
                    held += len(found[-1])
                if held > HELD_SIGNATURES:
                    yield rows(names, found)
                    names, found, held = [], [], 0
        if names:
            yield rows(names, found)

    def rows(names: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                           pa.array(np.repeat(np.array(names, np.int64), [len(f) for f in found]))], names=["signature", "name"])
    return sign


def _texts_of(sets: Filter, docs: Filter, n_words: int):
    """``name, text`` for texts whose set may be wanted, from rows ``doc, text`` with hashed ids."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            asked = batch.filter(pa.array(docs.may_have(batch.column(0).to_numpy().view(np.uint64))))
            names, texts = [], []
            for text in asked.column(1):
                name = set_name(shingle_set(text.as_py(), n_words))
                if name not in seen and sets.may_have(np.array([name], np.int64).view(np.uint64))[0]:
                    seen.add(name)
                    names.append(name)
                    texts.append(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(texts, pa.string())], names=["name", "text"])
    return pick


def _grouped(documents: DataFrame, n_words: int, percent: int, doc_col: str, text_col: str, block_shingles: int) -> DataFrame:
    """``doc, text_hash, n_shingles, component, component_id, kept`` for every row.

    ``component`` names the group and ``kept`` is the ``doc, text_hash`` that stands for it; both are NULL
    for rows that can't link.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    num, den = percent // math.gcd(percent, 100), 100 // math.gcd(percent, 100)
    docs = documents.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    @F.arrow_udf("n_shingles long, name long, least long")
    def describe(texts: pa.Array) -> pa.Array:
        found = [(len(s), set_name(s), least_shared(s, num, den)) for t in texts for s in [shingle_set(t.as_py(), n_words)]]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["n_shingles", "name", "least"])

    described = docs.select("doc", F.xxhash64("text").alias("text_hash"), describe("text").alias("d")).select("doc", "text_hash", "d.*").checkpoint()
    members = described.where((F.col("n_shingles") > 0) & F.col("doc").isNotNull())
    classes = members.groupBy("name", "n_shingles", "least").agg(F.min(F.struct("doc", "text_hash")).alias("head"))

    # The signatures cross the network once; whoever shares one meets at the smallest name that has it.
    sharing = Window.partitionBy("signature")
    signed = docs.where("doc is not null").select("text").mapInArrow(_signed(num, den, n_words), "signature long, name long")
    visits = (signed.select("name", F.min("name").over(sharing).alias("meeting"), F.max("name").over(sharing).alias("last"))
              .where("meeting < last").groupBy("meeting", "name").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # A line in common is a signature or two; whoever shares fewer than a link takes needs no comparison.
    near = (visits.groupBy("name").agg(F.sum("n").alias("n")).join(classes, "name").where("n >= least")
            .select("name", "n_shingles", F.col("head.doc").alias("doc")))
    # Everybody at a meeting point follows its own set to the smallest point which that one visits.
    onward = visits.groupBy(F.col("name").alias("meeting")).agg(F.min("meeting").alias("next"))
    visits = (visits.join(onward, "meeting").select(F.col("next").alias("meeting"), "name").distinct()
              .join(near, "name").checkpoint())

    blocks = (visits.groupBy("meeting").agg(F.ceil(F.sum("n_shingles") / (block_shingles / 2)).alias("n_blocks"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("meeting", F.when(F.col("n_blocks") <= 2, 1).otherwise(F.col("n_blocks")).alias("n_blocks")))
    visits = visits.join(blocks, "meeting").checkpoint()
    own = F.pmod(F.xxhash64("name"), F.col("n_blocks"))
    tasks = visits.select(
        "name", "meeting", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other"))
    tasks = tasks.select("name", F.concat_ws(":", "meeting", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    wanted = _texts_of(Filter(visits), Filter(visits.select(F.xxhash64("doc").alias("name"))), n_words)
    texts = (docs.where("doc is not null").select(F.xxhash64("doc").alias("doc"), "text").mapInArrow(wanted, "name long, text string")
             .dropDuplicates(["name"]))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (texts.join(tasks, "name").select("task", "name", "text").repartition(parts, "task").sortWithinPartitions("task")
             .mapInArrow(_search(num, den, n_words), "u long, v long"))
    groups = connected_components(links)
    placed = classes.join(groups, F.col("name") == F.col("node"), "left").select("name", F.coalesce("component", "name").alias("component"), "head")
    kept = placed.groupBy("component").agg(F.min("head").alias("kept"))
    named = placed.join(kept, "component").select("name", "component", "kept")
    can_link = (F.col("n_shingles") > 0) & F.col("doc").isNotNull()
    return (described.join(named, "name", "left")
            .select("doc", "text_hash", "n_shingles", F.when(can_link, F.col("component")).alias("component"),
                    F.when(can_link, F.col("kept.doc")).otherwise(F.col("doc")).alias("component_id"), F.when(can_link, F.col("kept")).alias("kept")))


def similar_groups(documents: DataFrame, n_words: int = 5, percent: int = 80, doc_col: str = "doc_id",
                   text_col: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_col, n_shingles, component_id`` for every row of ``documents``.

    Two documents link when their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id that links reach, the document's own included. NULL texts and
    texts without words have no shingles and link with nothing. Rows may share an id; each has the
    group of its own text. A row without an id stays alone, with a NULL component.
    """
    grouped = _grouped(documents, n_words, percent, doc_col, text_col, block_shingles)
    return grouped.select(F.col("doc").alias(doc_col), "n_shingles", "component_id")


def keep_one_of_each_group(documents: DataFrame, n_words: int = 5, percent: int = 80, doc_col: str = "doc_id",
                           text_col: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``documents`` with one row of each group, that of the smallest id.

    Rows without an id, without words or without a similar row all stay.
    """
    grouped = _grouped(documents, n_words, percent, doc_col, text_col, block_shingles).where("component is not null").checkpoint()
    row = [F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash")]
    extra = grouped.where(F.struct("doc", "text_hash") != F.col("kept")).select(*row).distinct().checkpoint()
    repeated = grouped.groupBy(*row).count().where("count > 1").drop("count").checkpoint()
    same = (F.col(doc_col).cast("long") == F.col("_doc")) & (F.xxhash64(text_col) == F.col("_text_hash"))
    kept = documents.join(broadcast_if_small(extra), same, "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(repeated), same).dropDuplicates(["_doc", "_text_hash"]).drop("_doc", "_text_hash")
    return kept.join(broadcast_if_small(repeated), same, "left_anti").unionByName(once)
