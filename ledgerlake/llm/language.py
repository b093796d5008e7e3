"""Language identification by prediction by partial matching (PPM).

For each language the texts of a bounded sample of labelled documents give one tree of byte contexts,
up to three bytes deep. A byte is coded in the longest context seen in that language; a context that
never saw it pays for an escape (method C: ``distinct / (total + distinct)``) and passes it to the
context that is one byte shorter, down to a uniform code over all bytes. The counts are frozen after
training, so the code length of every (context, byte) pair is a constant that is tabulated once, and
the exact code length of a text is a sum of table entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: What precedes the first byte of every text.
START = b"\n\n\n"


def _normal(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def sample_labelled(documents: DataFrame, label_col: str, per_label: int, *key_cols: str) -> DataFrame:
    """About ``per_label`` rows of each label (all, where there are fewer), chosen by a hash of the key columns.

    Only the counts of the labels are gathered beforehand, so a label that holds most rows costs no more.
    """
    labelled = documents.where(F.col(label_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(label_col).count().collect()}
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_label / n))]) if sizes else None
    if share is None:
        return labelled
    place = F.pmod(F.xxhash64(*key_cols), F.lit(1_000_000)) / 1_000_000
    return labelled.where(place < share[F.col(label_col)])


def count_contexts(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``label, gram, n``: how often each four-byte string (three of context and one coded) occurs by label."""
    def count(batches):
        for batch in batches:
            labels, texts = (batch.column(i).to_pylist() for i in range(2))
            for label in sorted(set(labels)):
                joined = b"".join(START + _normal(t) for t, own in zip(texts, labels) if own == label)
                b = np.frombuffer(joined, np.uint8).astype(np.int64)
                grams, n = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(n), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["label", "gram", "n"])
    counted = (labelled.where(F.col(text_col).isNotNull())
               .select(F.col(label_col).cast("string"), text_col)
               .mapInArrow(count, "label string, gram long, n long"))
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Code lengths in bits for every language, context and byte."""

    languages: list[str]
    letter: np.ndarray      # byte -> its place in the alphabet; 0 for bytes never seen
    row: np.ndarray         # three letters of context -> row of the table
    bits: np.ndarray        # (row, letter) -> bits by language

    def code_lengths(self, texts: list[bytes], block: int = 1 << 16) -> np.ndarray:
        """Bits of every text (rows) in every language (columns), exact over its whole length."""
        out = np.zeros((len(texts), len(self.languages)))
        k = int(self.letter.max()) + 1
        starts = np.cumsum([0, *(len(t) + 3 for t in texts)])
        joined = np.frombuffer(b"".join(START + t for t in texts), np.uint8)
        for low in range(3, len(joined), block):
            high = min(low + block, len(joined))
            letters = self.letter[joined[low - 3:high]]
            context = self.row[(letters[:-3] * k + letters[1:-2]) * k + letters[2:-1]]
            bits = self.bits[context * k + letters[3:]]
            first = np.searchsorted(starts, low, "right") - 1
            last = np.searchsorted(starts, high, "left")
            for i in range(first, last):  # the three bytes before each text are context, not text
                out[i] += bits[max(starts[i] + 3, low) - low:max(starts[i + 1] - low, 0)].sum(0, dtype=np.float64)
        return out


def fit_model(counts: list[tuple[str, int, int]], max_contexts: int = 50_000) -> LanguageModel:
    """Tabulates PPM code lengths from ``(label, gram, n)`` counts.

    At most ``max_contexts`` three-byte contexts (the most frequent) get entries of their own, which
    bounds the table; rarer ones are coded from two bytes.
    """
    languages = sorted({label for label, _, _ in counts})
    grams = np.array([gram for _, gram, _ in counts], np.int64)
    n = np.array([c for _, _, c in counts], np.float64)
    language = np.array([languages.index(label) for label, _, _ in counts], np.int64)
    parts = [(grams >> shift) & 255 for shift in (24, 16, 8, 0)]
    letter = np.zeros(256, np.int64)
    seen = np.union1d(np.unique(np.concatenate(parts)) if len(grams) else [], np.frombuffer(START, np.uint8)).astype(int)
    letter[seen] = np.arange(1, len(seen) + 1)
    a, b, c, coded = (letter[p] for p in parts)
    k = len(seen) + 1

    def table(context: np.ndarray, rows: int, shorter: np.ndarray) -> np.ndarray:
        """Probabilities (row, letter, language): counts where seen, else an escape to ``shorter``."""
        seen_n = np.zeros((rows, k, len(languages)), np.float32)
        np.add.at(seen_n, (context, coded, language), n)
        total, distinct = seen_n.sum(1, keepdims=True), (seen_n > 0).sum(1, keepdims=True)
        known = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, distinct / known, 1)
        return np.where(seen_n > 0, seen_n / known, escape * shorter).astype(np.float32)

    order_0 = table(np.zeros_like(coded), 1, np.full((1, k, len(languages)), 1 / 256, np.float32))
    order_1 = table(c, k, order_0)
    order_2 = table(b * k + c, k * k, np.tile(order_1, (k, 1, 1)))
    triples = (a * k + b) * k + c
    frequent, where = np.unique(triples, return_inverse=True)
    if len(frequent) > max_contexts:
        weight = np.bincount(where, n)
        frequent = np.sort(frequent[np.argsort(-weight, kind="stable")[:max_contexts]])
    own = np.isin(triples, frequent)
    coded, language, n = coded[own], language[own], n[own]
    order_3 = table(np.searchsorted(frequent, triples[own]), len(frequent), order_2[frequent % (k * k)])
    row = np.arange(k ** 3, dtype=np.int32) % (k * k)
    row[frequent] = k * k + np.arange(len(frequent))
    bits = -np.log2(np.concatenate([order_2, order_3]))
    return LanguageModel(languages, letter, row, bits.reshape(len(bits) * k, len(languages)).astype(np.float32))


def train(documents: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
          documents_per_language: int = 1000) -> LanguageModel:
    """A model of every language that labels a text, from about ``documents_per_language`` whole texts of each."""
    sample = sample_labelled(documents.where(F.col(text_col).isNotNull()), label_col, documents_per_language, key_col)
    return fit_model([tuple(row) for row in count_contexts(sample, text_col, label_col).collect()])


def _in_runs(texts: pa.Array, run_bytes: int = 1 << 18) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts that have a letter, as places and bytes, some hundred kilobytes at a time."""
    places, coded, size = [], [], 0
    for i, text in enumerate(texts):
        value = text.as_py()
        if value and any(map(str.isalpha, value)):
            places.append(i)
            coded.append(_normal(value))
            size += len(coded[-1])
        if size > run_bytes:
            yield places, coded
            places, coded, size = [], [], 0
    if places:
        yield places, coded


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, bits_per_byte>`` for a text column.

    ``score`` is the share of the winning language among all when each is as likely as its code is
    short. A text that is NULL or has no letter is ``und`` with score 0 and no code length, and so is
    every text when nothing was learned. Equal code lengths go to the first language by name.
    """
    # As part of the function, the model would be held twice by each worker: pickled and as arrays.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score, rate = [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        model = shared.value
        for known, coded in _in_runs(texts) if model.languages else ():
            for i, text_bytes, bits in zip(known, coded, model.code_lengths(coded)):
                best = int(np.argmin(bits))
                lang[i] = model.languages[best]
                score[i] = 1 / float(np.exp2(np.maximum(bits[best] - bits, -1000)).sum())
                rate[i] = float(bits[best]) / len(text_bytes)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                           pa.array(rate, pa.float64())], names=["lang", "score", "bits_per_byte"])
    return predict.asNondeterministic()(text)  # else a filter on the result would compute it a second time


def detect_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with ``detected``, the result of :func:`identify` for its whole text."""
    return documents.withColumn("detected", identify(F.col(text_col), model))


def in_a_known_language(detected: Column) -> Column:
    """Whether a text is in one of the learned languages at all.

    Text that even its best language cannot code in fewer bits than it has (eight a byte) is noise.
    """
    return (detected["lang"] != UNDETERMINED) & (detected["bits_per_byte"] < 8)
