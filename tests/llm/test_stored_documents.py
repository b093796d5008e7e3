"""Corpus jobs and the pipeline on stored tables against plain Python."""

import hashlib
import json
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from ledgerlake.llm import jobs


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def documents(spark, tiny_root):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{tiny_root}/documents.parquet").collect()}


def test_shards_hold_every_document(spark, tiny_root, documents):
    rows = jobs.shard_documents_job(spark, tiny_root).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len((d["text"] or "").encode()) + 16, zlib.crc32((d["text"] or "").encode())) for i, d in documents.items()}
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == min(40, len(rows))
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_languages_of_held_out_documents(spark, tiny_root, documents):
    rows = jobs.identify_languages_job(spark, tiny_root).collect()
    assert {(r["doc_id"], r["held_out"]) for r in rows} == {(i, held_out(i)) for i in documents}
    asked = [r for r in rows if r["held_out"] and documents[r["doc_id"]]["lang"]]
    assert sum(r["lang_pred"] == documents[r["doc_id"]]["lang"] for r in asked) >= 0.97 * len(asked) > 0


def test_secret_counts_and_digests(spark, tiny_root, documents):
    kinds = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for r in jobs.scan_secrets_job(spark, tiny_root).collect():
        text = documents[r["doc_id"]]["text"] or ""
        found = sorted((m.start(), i, m.end()) for i, (_, form, least) in enumerate(kinds) for m in re.finditer(form, text, re.ASCII) if len(m[1]) >= least)
        spans = [f"{kinds[i][0]}:{start}:{end}" for start, i, end in found]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(i == k for _, i, _ in found) for k in range(3)]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r["spans"].split(",")) | {""}


def test_benchmark_leaks_equal_brute_force(spark, tiny_root, documents):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    items = {r["item_id"]: shingles(r["text"]) for r in spark.read.parquet(f"{tiny_root}/benchmark.parquet").collect()}
    own = {i: shingles(d["text"]) for i, d in documents.items()}
    want = {(i, k) for i, d in own.items() for k, item in items.items() if item and len(item & d) >= 0.8 * len(item)}
    assert {(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks_job(spark, tiny_root).collect()} == want


def test_renderings_hold_every_turn(spark, tiny_root):
    turns = spark.read.parquet(f"{tiny_root}/conversations.parquet").collect()
    said = {(t["conv_id"], t["role"]): Counter(x["text"] for x in turns if (x["conv_id"], x["role"]) == (t["conv_id"], t["role"])) for t in turns[:40] if t["role"] not in (None, "system")}
    rows = {(r["conversation"], r["perspective"]): r for r in jobs.rotate_conversations_job(spark, tiny_root).collect()}
    for key, lines in said.items():
        text = rows[key]["text"]
        assert Counter(text[s["start"]:s["end"]].removesuffix("<|end|>") for s in rows[key]["learn"]) == lines, json.dumps(key)


def test_pipeline_stages(spark, tiny_root, documents):
    result = corpus_pipeline.run(spark, tiny_root).collect()
    assert all(r["round_trip"] for r in result) and {r["doc_id"] for r in result} <= set(documents)
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumnRenamed("source", "detected"), tiny_root)
    assert kept.columns == ["doc_id", "text", "lang", "detected", "n_chars"]
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert all(r["detected"] == documents[i]["source"] and r["lang"] for i, r in rows.items()) and len(rows) > 0.9 * len(documents)
