"""The corpus operators applied to the stored tables.

Each job takes ``(spark, root)``, works on whole tables under ``root`` and returns one row for every
row, pair or part that its operator produces, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (boilerplate, bpe, chat, collocations, decontamination, language, mixing, neighbours, ngram_join,
                            secret_scan, sharding, toxicity)
from ledgerlake.sources.tables import table_path

#: Documents whose crc32 of the id leaves this remainder modulo 4 are never learned from.
HELD_OUT = 2


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def tokenize_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, for every document."""
    tokens = bpe.tokenize(read(spark, root, "documents").select("doc_id", "text"), bpe.read_vocabulary())
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(~is_held_out(F.col("doc_id"))))
    found = language.detect_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("detected.lang").alias("lang_pred"), F.col("detected.score").alias("score"),
                        F.col("detected.bits_per_byte").alias("bits_per_byte"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: counts of the fixed forms and the places of all spans."""
    found = secret_scan.scan_secrets(read(spark, root, "documents").select("doc_id", "text"), bpe.read_vocabulary())
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_span_list(fixed).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("secrets")).alias("spans"), count("random"))


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", "toxic").where(~is_held_out(F.col("doc_id")))
    model = toxicity.train(documents, labels)
    return (toxicity.score_documents(documents, model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.3).cast("int").alias("predicted")))


def shard_documents_job(spark: SparkSession, root: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into shards of equal row counts."""
    placed = sharding.shuffle_into_shards(read(spark, root, "documents").select("doc_id", "text"), n_shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 90 percent or more."""
    return ngram_join.similar_groups(read(spark, root, "documents"), n_words=3, percent=90)


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item's five-word shingles."""
    return decontamination.find_contained(read(spark, root, "documents"), read(spark, root, "benchmark"))


def drop_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return boilerplate.drop_recurring_lines(read(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors by cosine for every vector whose id is divisible by 50."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def rotate_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers, with the spans to learn."""
    return chat.rotate_perspectives(read(spark, root, "conversations"))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """What a curriculum takes of every document, in the order in which training first meets them.

    The sources weigh 5, 2 and 1 in turn. The first of each three fades in the course of training, the
    second keeps its weight and the third grows.
    """
    sized = read(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    schedules = mixing.cyclic_schedules(sized, "source", weights=(5, 2, 1), tilts=(0.5, 0.0, -0.5))
    mixed = mixing.mix_sources(sized, schedules)
    first = F.get("uses", F.lit(0))["position"].alias("first_position")
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "source", first)
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))


def mine_collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, of those that occur at least 100 times."""
    return collocations.mine_collocations(read(spark, root, "documents").select("lang", "text"))
