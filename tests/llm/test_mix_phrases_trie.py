"""Source mixing, phrase mining and the conversation trie against plain Python. All texts and turns are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from ledgerlake.llm import collocations, jobs, mixing, prefix_trie

SOURCED = "doc_id long, source string, size long, target string"


def test_targets_and_words_taken(spark):
    rng = random.Random(1)
    sources = ["a"] * 600 + ["b"] * 30 + ["c"] * 90 + ["é"] * 200 + [None] * 50 + ["empty"] * 3
    rows = [(i if i % 9 else None, s, 0 if s == "empty" else rng.choice([None, 0, 3, 40, 500]), "x") for i, s in enumerate(sources)]
    frame = spark.createDataFrame(rows, SOURCED)
    order = ["a", "b", "c", "empty", "é", None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in order}
    want = brute.targets(sizes, weights)
    schedules = mixing.cyclic_schedules(frame, "source", (5, 2, 1), (0.5, 0.0, -0.5))
    mixed = mixing.mix_sources(frame, schedules, block_rows=50)
    found = mixed.collect()
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "taken", "uses"] and len(found) == len(rows)
    for s in order:
        own = [r for r in found if r["source"] == s]
        assert all(abs(r["target"] - want[s]) < 1e-6 and r["source_size"] == sizes[s] for r in own)
        assert abs(sum(r["taken"] for r in own) - want[s]) <= 0.5
    assert all(r["taken"] == sum(u["words"] for u in r["uses"]) <= 3 * (r["size"] or 0) for r in found)
    again = mixing.mix_sources(frame.repartition(7), schedules, block_rows=50)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, again.collect())) == sorted(map(key, found))


def test_positions_follow_the_schedule(spark):
    frame = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, "fades").otherwise("grows").alias("source"), F.lit(7).alias("size"))
    mixed = mixing.mix_sources(frame, mixing.cyclic_schedules(frame, "source", (1,), (0.8, -0.8)))
    uses = [(r["position"], r["source"]) for r in mixing.in_training_order(mixed).select("position", "source").collect()]
    assert uses == sorted(uses, key=lambda u: u[0]) and len(uses) == 40_000
    share = [np.mean([s == "fades" for p, s in uses if low <= p < low + 0.1]) for low in (0, 0.45, 0.9)]
    assert np.allclose(share, [0.86, 0.5, 0.14], atol=0.02)


def some_texts(n):
    rng = random.Random(4)
    phrases = ["of the People", "new york city", "a b c d e f", "x x x x", "été à", "same pair"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?", " "]
    return [(rng.choice(["en", "fr", None]), rng.choice([None, ""]) if i % 50 == 0 else
             "".join(rng.choice([*phrases, *"abcxyz"]) + rng.choice(ends) for _ in range(rng.randint(1, 60)))) for i in range(n)]


@pytest.mark.parametrize("group_leaves", [2_000_000, 5])
def test_phrases_equal_brute_force(spark, group_leaves):
    rows = some_texts(400)
    found = collocations.mine_collocations(spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string"),
                                           min_count=20, per_language=40, group_leaves=group_leaves)
    assert sorted(map(tuple, found.collect())) == sorted(brute.collocations(rows, 20, 40))


def test_suffixes_end_where_the_next_run_of_words_is_rare(spark, monkeypatch):
    # Made-up texts: every pair of neighbouring words is frequent, but only one run of three words is.
    texts = ["a b c"] * 30 + [f"{x} {y} {z}" for x in "pqrstu" for y in "ghijkl" for z in "vwxyzm"]
    leaves, count = [], collocations._count_leaves
    monkeypatch.setattr(collocations, "_count_leaves", lambda *args: leaves.append(count(*args)) or leaves[-1])
    frame = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    collocations.count_phrases(frame, 6, 5)
    found = [b for b in leaves[0](iter([jobs_batch([("en", t) for t in texts])]))]
    assert sum(b.num_rows for b in found) == 2 + 2 * 36
    assert sum(sum(w != 0 for w in b.column("w3").to_pylist()) for b in found) == 1


def test_leaves_do_not_repeat_known_counts_in_every_task(spark, monkeypatch):
    # Made-up texts: each of 40 parts has all 36 pairs, and a number that makes its pieces differ.
    parts = [[("en", f"{x} {y} {100 * i + j}") for j, (x, y) in enumerate((x, y) for x in "pqrstu" for y in "ghijkl")] for i in range(40)]
    leaves, count = [], collocations._count_leaves
    monkeypatch.setattr(collocations, "_count_leaves", lambda *args: leaves.append(count(*args)) or leaves[-1])
    frame = spark.createDataFrame([r for part in parts for r in part], "lang string, text string")
    phrases = collocations.count_phrases(frame, 40, 5)[2].collect()
    assert len({tuple(p["words"]) for p in phrases}) == 36 and {p["n"] for p in phrases} == {40}
    assert 36 <= sum(b.num_rows for part in parts for b in leaves[0](iter([jobs_batch(part)]))) <= 2 * 36


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_short_phrases_equal_brute_force(spark, max_words):
    rows = some_texts(200)
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=20, max_words=max_words)
    assert sorted(map(tuple, found.collect())) == sorted(brute.collocations(rows, 20, longest=max_words))


def test_phrases_across_blocks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_BLOCK_BYTES", 100)
    text = "Of the people, of the people. " * 50
    blocks = [bytes(b) for _, b in collocations._blocks(iter([jobs_batch([("en", text), ("fr", "x" * 300)])]))]
    assert b"".join(blocks) == text.encode() + b"x" * 300 and len(blocks) > 10
    assert all(collocations.PIECE_END.search(b[-1:]) for b in blocks[:-2])


def jobs_batch(rows):
    import pyarrow as pa
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows]) for i in (0, 1)], names=["lang", "text"])


def test_slot_table_is_minimal_and_notices_strangers():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    table = prefix_trie.SlotTable(a[:4000], b[:4000])
    assert sorted(table.slots) == list(range(4000))
    assert (table.find(a[:4000], b[:4000]) == table.slots).all() and (table.find(a[4000:], b[4000:]) == -1).all()
    assert len(prefix_trie.SlotTable(a[:0], b[:0]).slots) == 0


@pytest.mark.parametrize("shard_nodes", [1_000_000, 40])
def test_trie_equals_brute_force(spark, shard_nodes, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_ABOVE", 1_000_000)
    rng = random.Random(2)
    talks = {i: [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "hé", ""])) for _ in range(rng.choice([1, 2, 5, 9]))] for i in range(150)}
    talks |= {i: [("user", "hello"), ("bot", "hi")] for i in range(200, 300)} | {300: [("user", str(i)) for i in range(90)]}
    rows = [(c, t, r or None, x or None, "x") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 0, "user", "lost", "x")]
    rng.shuffle(rows)
    talks |= {-4: [], 301: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(-4,), (301,), (7,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, shard_nodes=shard_nodes).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute.trie(talks), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, size long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert mixing.mix_sources(docs, mixing.cyclic_schedules(docs, "source", (1,))).count() == 0
    assert collocations.mine_collocations(docs).count() == 0
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_jobs_on_stored_tables(spark, tiny_root):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "lang", "source", "text").collect()
    found = sorted(map(tuple, jobs.mine_collocations_job(spark, tiny_root).collect()))
    assert found == sorted(brute.collocations([(d["lang"], d["text"]) for d in docs], 100)) and found
    mixed = jobs.mix_sources_job(spark, tiny_root).collect()
    assert sorted(r["doc_id"] for r in mixed) == sorted(d["doc_id"] for d in docs)
    assert [r["first_position"] for r in mixed if r["taken"]] == sorted(r["first_position"] for r in mixed if r["taken"])
