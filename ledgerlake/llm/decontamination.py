"""Finds benchmark items inside training documents.

A test item is short and a document may be long, so their similarity is tiny even where the document
holds the whole item; what matters is *containment*, the share of the item's shingles found in the
document. Documents are therefore partitioned by size, and each partition keeps a MinHash sketch with as
many slots as its largest documents have shingles: hash values are dealt to the slots by their leading
bits, and every slot keeps its smallest value. However long the document, a shingle of a contained item
then has an even chance or better of being a slot's minimum, so that an item betrays itself through some
of its shingles almost surely (all of about nine shared ones would have to be hidden once in ten
thousand cases). Items too short for that are looked up by all shingles of the documents. The pairs found
in either way are verified by their exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.sizes import broadcast_if_small
from ledgerlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MOST_BITS = 40
#: Items that a document may hold with fewer shingles than this are looked up by all of its shingles.
ENOUGH_SHARED = 10


def shingles(text: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct 63-bit hashes of the word shingles; case and punctuation don't count."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n_words + 1)
        every = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, n_words)), 1))
        return F.when(F.size(words) >= n_words, F.sort_array(F.array_distinct(every)))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), hashes)[0]  # splits a text once, not once for each shingle


def _betraying(items: DataFrame) -> DataFrame:
    """``hash, item, from_bits, is_short``: shingles that betray an item, and the fewest leading bits that tell each from the next smaller one.

    A document that holds ``needed`` of an item's ``n`` shingles holds at least one of any ``n - needed + 1``,
    so those that most other items have too are left out. A phrase common to many items then makes no pairs.
    """
    rows = items.select("item", "needed", "is_short", F.size("shingles").alias("n"), F.explode("shingles").alias("hash"))
    smaller = F.lag("hash").over(Window.partitionBy("item").orderBy("hash"))
    shared = F.coalesce(F.length(F.bin(F.col("hash").bitwiseXOR(smaller))), F.lit(64))
    enough = F.when(F.col("is_short"), 1).otherwise(ENOUGH_SHARED)
    return (rows.withColumn("from_bits", 64 - shared).join(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n_items")), "hash")
            .withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy("n_items", "hash")))
            .where(F.col("place") <= F.col("n") - F.col("needed") + enough).select("hash", "item", "from_bits", "is_short"))


def _candidates(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """``doc, item``: pairs in which the document may hold the item."""
    any_short = not wanted.where("is_short").isEmpty()

    def minima(values: Column, free_bits: Column) -> Column:
        smaller = F.concat(F.array(F.lit(-1).cast("long")), F.slice(values, F.lit(1), F.size(values) - 1))

        def slot(value: Column) -> Column:
            return F.call_function("shiftright", value, free_bits)

        return F.filter(F.zip_with(values, smaller, lambda x, y: F.when((y < 0) | (slot(x) != slot(y)), x)), lambda x: x.isNotNull())

    def sketch_of(values: Column) -> Column:
        bits = F.least(F.length(F.bin(F.size(values))), F.lit(MOST_BITS))
        sketch = F.transform(F.array(bits), lambda b: F.struct(F.lit(False).alias("is_short"), b.alias("bits"), minima(values, 63 - b).alias("hashes")))
        every = F.array(F.struct(F.lit(True).alias("is_short"), F.lit(64).alias("bits"), values.alias("hashes")))
        return F.concat(sketch, every) if any_short else sketch

    looked_up = (docs.select("doc", F.explode(F.transform(F.array(shingles(F.col("text"), n_words)), sketch_of)[0]).alias("s"))
                 .select("doc", "s.is_short", "s.bits", F.explode("s.hashes").alias("hash")))
    return (looked_up.join(broadcast_if_small(_betraying(wanted).checkpoint()), ["hash", "is_short"]).where(F.col("bits") >= F.col("from_bits"))
            .select("doc", "item").distinct())


def find_contained(documents: DataFrame, items: DataFrame, doc_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text", n_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_col, item_col, containment`` for every document that holds enough of an item.

    NULL texts and those under ``n_words`` words have no shingles: such items are never reported and
    such documents are clean. Rows with a NULL id are left out; of documents or items that share an id
    the fullest match is reported. Other columns don't matter.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    wanted = (items.where(F.col(item_col).isNotNull())
              .select(F.col(item_col).alias("item_id"), shingles(F.col(text_col), n_words).alias("shingles"))
              .where(F.col("shingles").isNotNull())
              .withColumn("item", F.monotonically_increasing_id())
              .withColumn("needed", F.greatest(F.ceil(F.size("shingles") * min_containment - 1e-9), F.lit(1)))
              .withColumn("is_short", F.col("needed") < ENOUGH_SHARED).checkpoint())
    found = _candidates(docs, wanted, n_words).checkpoint()

    asked = found.join(wanted.select("item", "item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("hash")), "item")
    held = (docs.join(broadcast_if_small(found.select("doc").distinct()), "doc", "left_semi")
            .withColumn("text_row", F.monotonically_increasing_id())
            .select("doc", "text_row", F.explode(shingles(F.col("text"), n_words)).alias("hash")))
    share = F.count(F.lit(1)) / F.col("n_shingles")
    return (held.join(asked, ["doc", "hash"]).groupBy("doc", "text_row", "item", "item_id", "n_shingles").agg(share.alias("containment"))
            .where(F.col("containment") >= min_containment)
            .groupBy(F.col("doc").alias(doc_col), F.col("item_id").alias(item_col)).agg(F.max("containment").alias("containment")))


def drop_contaminated(documents: DataFrame, items: DataFrame, doc_col: str = "doc_id", **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaks = find_contained(documents, items, doc_col, **options).select(doc_col).distinct().checkpoint()
    return documents.join(broadcast_if_small(leaks), doc_col, "left_anti")
