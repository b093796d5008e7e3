"""Drops lines that recur across documents, recognised by a tree of line templates.

License notices, menus and footers return in document after document, often with a date, number or name
changed. As in the parsing of system logs, lines are sorted into a tree of fixed depth: by their number of
tokens, then by their leading tokens, where tokens with digits count as variable from the start. A leaf
may have several templates. Its lines are grouped by agreement in a stretch of tokens, so that other lines
of the leaf, however many, don't hide a template. Each group gives one: the token that most of its lines
have at each place, or a variable field where they differ. Lines that agree with a template belong to it,
and every line also stands for itself.

A template is boilerplate when it recurs in documents that are *otherwise different*. Copies of one
document repeat all their lines, which says nothing about any of them, so documents are told apart by
what they hold besides the template: a sketch of 256 MinHash values, taken without its lines. A template
counts by how many documents have it whose sketches differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sizes import BROADCAST_ROWS, broadcast_if_small
from ledgerlake.session import ensure_checkpoint_dir

#: Leading tokens below the token count, which makes the tree four levels deep.
LEADING_TOKENS = 3
#: Share of a template's fixed tokens after the leading ones that a line must have to belong to it; they must
#: also make up half of the line.
MIN_AGREEMENT = 0.7
#: Stretches into which the tokens after the leading ones are cut to find lines that agree.
STRETCHES = 5
VARIABLE = "<*>"

#: Values of a sketch, and the bytes that each of them is taken over.
SLOTS, GRAM_BYTES = 256, 8
#: Documents whose remaining texts have at least this Jaccard similarity are copies of each other.
COPY_SIMILARITY = 0.75
#: About so many sketches are compared at a time.
COMPARED = 256


def _tokens(line: Column) -> Column:
    fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", VARIABLE)).otherwise(line)
    return F.filter(F.split(F.translate(fields, "\t\r", "  "), " "), lambda t: t != "")


def _described(line: Column, min_tokens: int) -> Column:
    """A line's place in the tree and its hash; NULL for lines too short to be told from ordinary phrases."""
    def describe(tokens: Column) -> Column:
        return F.when(F.size(tokens) >= min_tokens, F.struct(
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS)).alias("leaf"), F.xxhash64(tokens).alias("line")))
    return F.transform(F.array(_tokens(line)), describe)[0]


def _groups(leaf: Column, tokens: Column) -> Column:
    """The groups that a line is in: its leaf, and the lines of the leaf with the same tokens in one stretch."""
    beyond = F.size(tokens) - LEADING_TOKENS
    size = F.greatest(F.ceil(beyond / STRETCHES), F.lit(2)).cast("int")
    starts = F.when(beyond > 0, F.sequence(F.lit(LEADING_TOKENS + 1), F.size(tokens), size)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(leaf), F.transform(starts, lambda at: F.xxhash64(leaf, at, F.slice(tokens, at, size))))


def _leaf_templates(lines: DataFrame, texts: DataFrame, min_documents: int) -> DataFrame:
    """``line, template`` for lines that belong to templates of their leaf, where a leaf has several lines."""
    crowded = (lines.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("leaf").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("n"))
               .where((F.col("n_lines") > 1) & (F.col("n") >= min_documents)).select("leaf", "n_lines").checkpoint())
    n_lines = crowded.agg(F.sum("n_lines")).first()[0] or 0
    first = (lines.join(broadcast_if_small(crowded.select("leaf")), "leaf").groupBy("leaf", "line")
             .agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n")).select("leaf", "line", "n", "first.*"))
    variants = (texts.join(F.broadcast(first) if n_lines <= BROADCAST_ROWS else first, "doc")
                .select("leaf", "line", "n", _tokens(F.get(F.split("text", "\n"), F.col("at"))).alias("tokens"))
                .withColumn("group", F.explode(_groups(F.col("leaf"), F.col("tokens")))).checkpoint())
    shared = (variants.groupBy("group").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("n"))
              .where((F.col("n_lines") > 1) & (F.col("n") >= min_documents)).select("group", "n_lines"))
    tokens = (variants.join(broadcast_if_small(shared), "group")
              .select("group", "leaf", "line", "n_lines", F.size("tokens").alias("length"), F.posexplode("tokens").alias("at", "token"))
              .where(F.col("at") >= LEADING_TOKENS).checkpoint())  # all lines of a leaf share the tokens before
    usual = (tokens.groupBy("group", "leaf", "at", "token", "n_lines").count().where(F.col("count") * 2 > F.col("n_lines"))
             .select("group", "leaf", "at", F.col("token").alias("usual")).checkpoint())
    # Groups with the same usual tokens have found the same template.
    templates = usual.groupBy("group", "leaf").agg(F.sort_array(F.collect_list(F.struct("at", "usual"))).alias("fixed")).select(
        "group", F.size("fixed").alias("fixed"), F.xxhash64("leaf", "fixed").alias("template"))
    agreed = (tokens.join(usual.drop("leaf"), ["group", "at"]).where(F.col("token") == F.col("usual"))
              .groupBy("group", "line", "length").agg(F.count(F.lit(1)).alias("same")).where(F.col("same") * 2 >= F.col("length")))
    return (agreed.join(broadcast_if_small(templates), "group").where(F.col("same") >= MIN_AGREEMENT * F.col("fixed"))
            .select("line", "template").distinct())


def sketches_without(text: np.ndarray, lines: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``groups`` of lines, and for each a sketch of the UTF-8 text without the lines of that group.

    Hashes of all byte sequences are dealt to the slots, and every slot keeps one bit of its smallest
    hash, after a bit that says whether it has any. The smallest hash from another group than that of the
    first one serves the sketch that leaves the first one out, so the text is read once for all groups.
    """
    distinct, group = np.unique(groups, return_inverse=True)
    grams = np.ndarray(len(text), "<u8", np.append(text, np.zeros(GRAM_BYTES - 1, np.uint8)).tobytes(), strides=(1,))
    hashes = grams ^ (grams >> np.uint64(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        hashes = hashes * np.uint64(factor)
        hashes ^= hashes >> np.uint64(33)
    is_end = text == 10
    group_of_line = np.full(max(int(is_end.sum()), int(lines.max())) + 1, -1)
    group_of_line[lines] = group
    order = np.argsort(hashes)
    hashes, owner = hashes[order], group_of_line[np.cumsum(is_end) - is_end][order]
    slot = (hashes >> np.uint64(56)).astype(int)
    bit = (hashes & np.uint64(1)).astype(bool)

    def smallest(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first = np.full(SLOTS, -1)
        first[slot[places[::-1]]] = places[::-1]  # the last one written is the smallest
        has = first >= 0
        found = np.zeros(SLOTS, bool), np.full(SLOTS, -2)
        for values, into in zip((bit, owner), found):
            into[has] = values[first[has]]
        return has, *found

    has, low, own = smallest(np.arange(len(hashes)))
    has_next, low_next, _ = smallest(np.flatnonzero(owner != own[slot]))
    left_out = own == np.arange(len(distinct))[:, None]
    return distinct, np.packbits(np.hstack([np.where(left_out, has_next, has), np.where(left_out, low_next, low)]), axis=1)


def first_different(sketches: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the sketches, no two of which are from copies."""
    kept = []
    while len(sketches) and len(kept) < most:
        kept.append(sketches[0])
        (has, low), (all_has, all_low) = np.split(sketches[0], 2), np.split(sketches, 2, axis=1)
        both, unlike = has & all_has, low ^ all_low
        # Slots with different minima have equal bits half of the time.
        equal = np.bitwise_count(both & ~unlike).sum(1, dtype=int) - np.bitwise_count(both & unlike).sum(1, dtype=int)
        sketches = sketches[equal < COPY_SIMILARITY * np.bitwise_count(has | all_has).sum(1, dtype=int)]
    return np.array(kept, np.uint8).reshape(-1, SLOTS // 4)


def _rest_sketches(text: Column, lines: Column, leaves: Column) -> Column:
    @F.arrow_udf("array<struct<leaf: long, sketch: binary>>")
    def sketches(texts: pa.Array, lines: pa.Array, leaves: pa.Array) -> pa.Array:
        rows = []
        for text, at, leaf in zip(texts, lines, leaves):
            found = sketches_without(np.frombuffer(text.as_buffer(), np.uint8), at.values.to_numpy(), leaf.values.to_numpy())
            rows.append([{"leaf": int(k), "sketch": s.tobytes()} for k, s in zip(*found)])
        return pa.array(rows, pa.list_(pa.struct([("leaf", pa.int64()), ("sketch", pa.binary())])))
    return sketches(text, lines, leaves)


def _different(sketches: Column, most: int) -> Column:
    @F.arrow_udf("array<binary>")
    def different(rows: pa.Array) -> pa.Array:
        return pa.array([[s.tobytes() for s in first_different(
            np.frombuffer(b"".join(r.as_py()), np.uint8).reshape(-1, SLOTS // 4), most)] for r in rows], pa.list_(pa.binary()))
    return different(sketches)


def _in_different_documents(sketches: DataFrame, min_documents: int) -> DataFrame:
    """``template`` for those with at least ``min_documents`` different sketches among the rows ``template, sketch``.

    The sketches of a template are compared in parts of bounded size. A part with enough different ones
    settles it; otherwise the few that a part has go on to the next pass.
    """
    recurring, left = None, sketches.distinct().checkpoint()
    while True:
        parts = (left.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
                 .select("template", F.ceil(F.col("n") / max(COMPARED, 4 * min_documents)).alias("n_parts")))
        compared = (left.join(broadcast_if_small(parts), "template")
                    .groupBy("template", "n_parts", F.pmod(F.xxhash64("sketch"), "n_parts").alias("part"))
                    .agg(F.collect_list("sketch").alias("sketches"))
                    .select("template", "n_parts", _different(F.col("sketches"), min_documents).alias("sketches")).checkpoint())
        settled = compared.where(F.size("sketches") >= min_documents).select("template").distinct()
        recurring = settled if recurring is None else recurring.union(settled)
        open_parts = compared.where(F.col("n_parts") > 1).join(broadcast_if_small(settled), "template", "left_anti")
        left = open_parts.select("template", F.explode("sketches").alias("sketch")).checkpoint()
        if left.isEmpty():
            return recurring.checkpoint()


def drop_recurring_lines(documents: DataFrame, doc_col: str = "doc_id", text_col: str = "text", min_documents: int = 5,
                         min_tokens: int = 4) -> DataFrame:
    """Every row of ``documents`` without its recurring lines, and ``n_lines_dropped``.

    A template recurs when at least ``min_documents`` different documents have it, however often each of
    them has it or is copied. All its lines go; a text may end up empty, but its row stays. NULL texts
    stay NULL. Lines under ``min_tokens`` tokens always stay. Rows that share an id lose the lines that
    recur in any of them; a row without an id is left as it is. An earlier column ``n_lines_dropped`` is
    replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null and text is not null")
    lines = (texts.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "text"))
             .select("doc", "at", _described(F.col("text"), min_tokens).alias("d"))
             .select("doc", "at", "d.*").checkpoint().where("line is not null"))
    templates = _leaf_templates(lines, texts, min_documents).checkpoint()
    known = (lines.withColumn("template", F.col("line"))
             .unionByName(lines.join(broadcast_if_small(templates), "line")).checkpoint())
    frequent = known.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("template").checkpoint()
    hits = known.join(broadcast_if_small(frequent), "template", "left_semi").select("doc", "at", "leaf", "template").checkpoint()
    places = (hits.groupBy("doc").agg(F.collect_set(F.struct("at", "leaf")).alias("places"))
              .select("doc", F.col("places.at").alias("lines"), F.col("places.leaf").alias("leaves")))
    rests = (texts.where("text != ''").join(F.broadcast(places) if hits.count() <= BROADCAST_ROWS else places, "doc")
             .select("doc", F.explode(_rest_sketches(F.col("text"), F.col("lines"), F.col("leaves"))).alias("rest")).select("doc", "rest.*"))
    recurring = _in_different_documents(
        rests.join(hits.select("doc", "leaf", "template").distinct(), ["doc", "leaf"]).select("template", "sketch"), min_documents)
    gone = max(documents.columns, key=len) + "_gone"  # a name that no column has
    dropped = (hits.join(broadcast_if_small(recurring), "template", "left_semi")
               .groupBy("doc").agg(F.collect_set("at").alias(gone)).withColumnRenamed("doc", doc_col))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains(gone, at)), "\n")
    return (documents.drop("n_lines_dropped").join(dropped, doc_col, "left")
            .withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("n_lines_dropped", F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)))
            .select(*[c for c in documents.columns if c != "n_lines_dropped"], "n_lines_dropped"))
