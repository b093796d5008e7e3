"""From raw documents to token ids: the stages that a training corpus goes through, in order.

Each stage takes ``(spark, docs, root)``, works on all that its predecessor kept and returns a table;
:func:`run` writes each one as Parquet to the shared work folder and reads it again for the next, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import boilerplate, bpe, decontamination, language, ngram_join
from ledgerlake.session import new_run_dir
from ledgerlake.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have; ``lang`` is the one found."""
    detected = docs.select(F.struct("*").alias("doc"), language.identify(F.col("text"), language.train(docs)).alias("detected"))
    return (detected.where(language.in_a_known_language(F.col("detected")))
            .select(*[F.col("detected.lang" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns]))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the lines that recur across documents; ``n_chars`` follows the text."""
    kept = boilerplate.drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, Jaccard similarity of 0.8 or more)."""
    return ngram_join.keep_one_of_each_group(docs, n_words=5, percent=80).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return decontamination.drop_contaminated(docs, items).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    tokens = bpe.tokenize(docs, bpe.read_vocabulary())
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                         (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized corpus made from the stored ``documents``."""
    docs, folder = spark.read.parquet(table_path(root, "documents")), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
