"""Mines phrases whose words occur together more often than their parts would by chance.

The count of every phrase is read from a suffix tree of the corpus, cut at the depth of the longest phrase
and built in independent parts (vertical partitioning, as in ERA):

1. *Prefixes.* A phrase is frequent only if its words, word pairs and runs of three words are. These are
   counted first, each where the shorter ones are frequent, and a suffix of the text ends where the next
   run is rare. That leaves few suffixes worth a subtree.
2. *Leaves.* Equal suffixes are counted as one leaf before they are shuffled. Only those of four words or more
   are counted. Pairs and runs have their counts already, under names that don't tell their words, so a few
   leaves that count nothing show the words: those from pieces of text with the mark noted beside the count.
   Else every task would pass on every frequent pair.
3. *Groups.* The first two words of a leaf are its prefix, and the pair's count bounds the leaves below it.
   Prefixes are dealt to groups of bounded size. One that is too large by itself is extended to whole
   leaves, which are dealt out in the same way.
4. *Subtrees.* A group sorts its leaves, which puts the leaves below any node next to each other, and
   reads the count of each node of four words or more from their totals.

Frequent words, pairs and runs are recognised through bitmaps of fixed size. A false hit keeps a suffix longer
than needed, which costs some work and changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.ngram_join import mix
from ledgerlake.llm.sizes import Filter
from ledgerlake.session import ensure_checkpoint_dir

#: Words of the longest phrase, and with them the depth of the suffix tree.
MAX_WORDS = 5
#: Phrases of up to this many words are counted before the tree is built.
KNOWN_WORDS = 3
#: Leaves that one task holds at a time.
GROUP_LEAVES = 2_000_000
UNKNOWN_LANGUAGE = "und"

PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
_BLOCK_BYTES = 1 << 21
#: Different suffixes that a task gathers before it passes them on.
_HELD_LEAVES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
_BLANK = _ENDS.copy()
_BLANK[[9, 32]] = True
_RANDOM = np.random.default_rng(19480101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _name(path: Sequence[np.ndarray]) -> np.ndarray:
    """One name for every sequence of words, given as columns."""
    whole = np.zeros(len(path[0]), np.uint64)
    for column in path:
        whole = mix(mix(whole) + column)
    return whole


class Words:
    """The words of a piece of text: a 64-bit name for each (by language), and which piece it stands in."""

    def __init__(self, text: np.ndarray, language: str):
        text = _LOWER[text]
        blank = _BLANK[text]
        edge = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        starts, sizes = edge[::2], edge[1::2] - edge[::2]
        self.letters = text[~blank]
        self.ends = np.append(0, np.cumsum(sizes))
        self.piece = np.cumsum(_ENDS[text])[starts]
        if not len(starts):
            self.names = np.empty(0, np.uint64)
            return
        place = np.arange(len(self.letters)) - np.repeat(self.ends[:-1], sizes)
        power = np.cumprod(np.full(int(sizes.max()) + 1, _BASE, np.uint64))
        salt = np.frombuffer(blake2b(language.encode(), digest_size=8).digest(), np.uint64)
        self.names = mix(np.add.reduceat(_RANDOM[self.letters] * power[place], self.ends[:-1]) + mix(sizes.astype(np.uint64) + salt))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A name for every word with the next one, and whether both stand in one piece."""
        return _name([self.names[:-1], self.names[1:]]), self.piece[:-1] == self.piece[1:]

    def marks(self) -> np.ndarray:
        """A number below 128 for every word, which depends on nothing but the words of its piece."""
        if not len(self.names):
            return np.empty(0, np.int8)
        first = np.flatnonzero(np.diff(self.piece, prepend=-1))
        marks = mix(np.add.reduceat(self.names, first)) >> np.uint64(57)
        return np.repeat(marks.astype(np.int8), np.diff(first, append=len(self.names)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language, joined by line ends and cut after some megabytes where a piece ends."""
    for batch in batches:
        languages, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
        for language in sorted(set(languages)):
            joined, at = b"\n".join(t for own, t in zip(languages, texts) if own == language), 0
            while at < len(joined):
                cut = PIECE_END.search(joined, at + _BLOCK_BYTES)
                end = cut.end() if cut else len(joined)
                yield language, np.frombuffer(joined, np.uint8, end - at, at)
                at = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs; the name 0 counts all words of the language."""
    for language, text in _blocks(batches):
        words = Words(text, language)
        names, n = np.unique(words.names, return_counts=True)
        names, n = np.append(names, np.uint64(0)), np.append(n, len(words.names))
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array([language] * len(names), pa.string()), pa.array(n)],
                                         names=["name", "lang", "n"])


def _spell(wanted: Filter):
    """``name, word`` for words that may be wanted."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _blocks(batches):
            words = Words(text, language)
            at = np.flatnonzero(wanted.may_have(words.names))
            names, first = np.unique(words.names[at], return_index=True)
            spelt = [words.letters[words.ends[i]:words.ends[i + 1]].tobytes().decode() for i in at[first]]
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(spelt, pa.string())], names=["name", "word"])
    return spell


_COUNTED = "name long, mark byte, n long"


def _counted(names: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """How often each name occurs, and the mark of one place where it does."""
    names, first, n = np.unique(names, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(marks[first]), pa.array(n)], names=["name", "mark", "n"])


def _frequent(counted: DataFrame, min_count: int) -> DataFrame:
    return counted.groupBy("name").agg(F.min("mark").alias("mark"), F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()


def _marked(names: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """A name for every name with a mark, as `_with_mark` makes it."""
    return names ^ marks.astype(np.uint64) << np.uint64(56)


def _with_mark(counted: DataFrame) -> DataFrame:
    return counted.select(F.col("name").bitwiseXOR(F.shiftleft(F.col("mark").cast("long"), 56)).alias("name"))


def _count_pairs(frequent: Filter):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _blocks(batches):
            words = Words(text, language)
            known = frequent.may_have(words.names)
            pairs, together = words.pairs()
            at = np.flatnonzero(together & known[:-1] & known[1:])
            yield _counted(pairs[at], words.marks()[at])
    return count


def _runs(words: Words, frequent: Filter) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of all pairs, and whether they are frequent; names of all runs of three words, and whether both their pairs are."""
    pairs, together = words.pairs()
    begins = together & frequent.may_have(pairs)
    return pairs, begins, _name([words.names[:-2], words.names[1:-1], words.names[2:]]), begins[:-1] & begins[1:]


def _count_runs(frequent: Filter):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _blocks(batches):
            words = Words(text, language)
            _, _, runs, linked = _runs(words, frequent)
            at = np.flatnonzero(linked)
            yield _counted(runs[at], words.marks()[at])
    return count


def _count_leaves(frequent: Filter, frequent_runs: Filter, shown: Filter, large: Filter, n_groups: int, depth: int):
    """Suffixes of two to ``depth`` words with their group: columns of words filled up with zeros, and how often each occurs.

    Those of less than four words count as 0 and are left out unless their pair or run is to be ``shown`` here.
    """
    def suffixes(text: np.ndarray, language: str) -> tuple[np.ndarray, np.ndarray]:
        words = Words(text, language)
        pairs, begins, runs, linked = _runs(words, frequent)
        run_goes_on, marks = linked & frequent_runs.may_have(runs), words.marks()
        shows = begins & shown.may_have(_marked(pairs, marks[:-1]))
        shows[:-1] |= run_goes_on & shown.may_have(_marked(runs, marks[:-2]))
        goes_on = np.append(run_goes_on, np.zeros(depth, bool))
        at = np.flatnonzero(begins)
        path = np.zeros((depth, len(at)), np.uint64)
        path[0], path[1], inside = words.names[at], words.names[at + 1], np.ones(len(at), bool)
        for i in range(2, depth):
            inside = inside & goes_on[at + i - 2]
            path[i, inside] = words.names[at[inside] + i]
        counts = path[KNOWN_WORDS:].any(axis=0)
        kept = counts | shows[at]
        return path[:, kept], counts[kept].astype(np.int64)

    def combined(path: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, which = np.unique(_name(path), return_index=True, return_inverse=True)
        return path[:, first], np.bincount(which, n).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = np.zeros((depth, 0), np.uint64), np.zeros(0, np.int64)
        for language, text in _blocks(batches):
            new, n_new = suffixes(text, language)
            path, n = combined(np.hstack([path, new]), np.append(n, n_new))
            if len(n) > _HELD_LEAVES:
                yield batch(path, n)
                path, n = path[:, :0], n[:0]
        yield batch(path, n)

    def batch(path: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        prefix = _name(path[:2])
        group = np.where(large.may_have(prefix), _name(path), prefix) % np.uint64(n_groups)
        return pa.RecordBatch.from_arrays([pa.array(group.astype(np.int32)), *(pa.array(column.view(np.int64)) for column in path), pa.array(n)],
                                          names=["group", *_columns(depth), "n"])
    return count


def _columns(depth: int) -> list[str]:
    return [f"w{i + 1}" for i in range(depth)]


def read_subtree(path: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every depth from two words on: the nodes of the subtree (columns of words) and their counts.

    ``path`` has a row for each depth and a column for each leaf; shorter leaves end in zeros.
    """
    order = np.lexsort(path[::-1])
    path, n = path[:, order], n[order]
    begins = np.append(True, path[0, 1:] != path[0, :-1])[:path.shape[1]]
    for depth in range(2, len(path) + 1):
        begins[1:] |= path[depth - 1, 1:] != path[depth - 1, :-1]
        first = np.flatnonzero(begins)
        totals = np.add.reduceat(n, first) if len(first) else n[:0]
        reaches = path[depth - 1, first] != 0
        yield path[:depth, first[reaches]], totals[reaches]


def _subtrees(depth: int, min_count: int, large: Filter):
    """Names, words and counts of the nodes of a group, 0 for pairs and runs, which are counted elsewhere.

    Other rare nodes are left out unless other groups may have a part of them.
    """
    def count(leaves: pa.Table) -> pa.Table:
        path = np.stack([leaves.column(c).to_numpy() for c in _columns(depth)])
        found = []
        for nodes, n in read_subtree(path, leaves.column("n").to_numpy()):
            if len(nodes) <= KNOWN_WORDS:
                found.append((nodes, np.zeros_like(n)))
                continue
            kept = (n >= min_count) | large.may_have(_name(nodes[:2].view(np.uint64)))
            found.append((nodes[:, kept], n[kept]))
        names = [pa.array(_name(nodes.view(np.uint64)).view(np.int64)) for nodes, _ in found]
        words = [pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(nodes)), pa.array(nodes.T.ravel()))
                 for nodes, n in found]
        return pa.table({"name": pa.chunked_array(names), "words": pa.chunked_array(words), "n": pa.chunked_array([pa.array(n) for _, n in found])})
    return count


def count_phrases(texts: DataFrame, min_count: int, max_words: int = MAX_WORDS,
                  group_leaves: int = GROUP_LEAVES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts from the columns ``lang, text`` (neither NULL).

    Returns ``lang, total`` (all words), ``name, lang, n`` for the frequent words, and ``words, n`` for the
    frequent phrases of two words or more, where ``words`` are names. Names tell languages apart.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    words = (texts.mapInArrow(_count_words, "name long, lang string, n long").groupBy("name", "lang").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_count) | (F.col("name") == 0)).checkpoint())
    totals, frequent = words.where("name = 0").select("lang", F.col("n").alias("total")), words.where("name != 0")
    pairs = _frequent(texts.mapInArrow(_count_pairs(Filter(frequent)), _COUNTED), min_count)
    most, parallel = pairs.agg(F.sum("n")).first()[0] or 0, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large, frequent_pairs = Filter(pairs.where(F.col("n") > group_leaves)), Filter(pairs)
    runs = _frequent(texts.mapInArrow(_count_runs(frequent_pairs), _COUNTED), min_count)
    known = pairs.unionByName(runs) if max_words >= KNOWN_WORDS else pairs
    count = _count_leaves(frequent_pairs, Filter(runs), Filter(_with_mark(known)), large, max(-(-2 * most // group_leaves), parallel), max_words)
    leaves = texts.mapInArrow(count, ", ".join(["group int", *(f"{c} long" for c in (*_columns(max_words), "n"))]))
    nodes = leaves.groupBy("group").applyInArrow(_subtrees(max_words, min_count, large), "name long, words array<long>, n long")
    # The nodes above extended prefixes are in several groups; pairs and runs get their counts here.
    phrases = (nodes.unionByName(known.select("name", F.lit(None).cast("array<long>").alias("words"), "n"))
               .groupBy("name").agg(F.max("words").alias("words"), F.sum("n").alias("n"))
               .where(F.col("n") >= min_count).select("words", "n").checkpoint())
    return totals, frequent, phrases


def mine_collocations(documents: DataFrame, min_count: int = 100, per_language: int = 2000, max_words: int = MAX_WORDS,
                      absorbed_percent: int = 100, text_col: str = "text", lang_col: str = "lang",
                      group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """The ``per_language`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line ends, and pieces into words at blanks; A-Z count as
    a-z. ``a`` is how often a phrase of two to ``max_words`` words occurs within pieces and ``n`` the number
    of all words of the language. Cutting the phrase in two gives ``l`` and ``r``, how often either part
    occurs, and a score of ``1000 * a * n / (l * r)``, rounded down: a thousand times as often as by chance.
    The cut with the lowest score counts, the first of equal ones. A phrase inside a longer one that occurs
    at least ``absorbed_percent`` percent as often is left out.

    NULL texts are empty and a NULL language is ``und``. Phrases are ranked by score, then count, then
    text. Repeated rows count each; other columns don't matter.
    """
    texts = documents.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    totals, words, phrases = count_phrases(texts, min_count, max_words, group_leaves)

    # An extension by one word is at least as frequent as any longer one, so these suffice.
    longer = (phrases.where(F.size("words") > 2)
              .select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n")
              .groupBy("words").agg(F.max("n").alias("n_longer")))
    own = phrases.join(longer, "words", "left").where(F.col("n_longer").isNull() | (F.col("n_longer") * 100 < F.col("n") * absorbed_percent))

    counts = phrases.unionByName(words.select(F.array("name").alias("words"), "n"))
    cuts = own.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = (cuts.withColumn("first", F.expr("slice(words, 1, k)")).withColumn("rest", F.expr("slice(words, k + 1, size(words))"))
            .join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
            .join(words.select(F.array("name")[0].alias("name"), "lang"), F.get("words", F.lit(0)) == F.col("name"))
            .join(F.broadcast(totals.withColumnRenamed("lang", "of")), F.col("lang") == F.col("of")))
    wide = "cast({} as decimal(19, 0))"  # products may exceed 64 bits
    score = F.expr(f"(1000 * {wide.format('a')} * {wide.format('total')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = (cuts.groupBy("words", "lang", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "lang", "a", "n", "cut.*"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= per_language).drop("rank").checkpoint()
    named = near.select("words", F.posexplode("words").alias("at", "name"))
    spelling = texts.mapInArrow(_spell(Filter(named)), "name long, word string").distinct()
    spelt = (named.join(spelling, "name")
             .groupBy("words").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    return (near.join(spelt, "words").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= per_language)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
