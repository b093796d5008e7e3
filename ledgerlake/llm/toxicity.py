"""Toxicity scores from a learned lexicon that also catches misspelled terms.

1. *Lexicon.* Word stems that occur in significantly more toxic than harmless documents of a bounded
   labelled sample.
2. *Automaton.* The stems form a trie. Its intersection with the Levenshtein automaton (all strings
   within one edit) is made deterministic once and tabulated, so every word of a text takes one table
   look-up a character until it matches or no stem is near any more. A digit or sign that masks a letter
   inside a word counts as a wrong letter.
3. *Context.* A match inside quotation marks or near a word of reporting ("she said ...") is counted
   apart from one that stands in the writer's own voice.
4. *Score.* A logistic regression over the four counts, fitted on the same sample with each label
   weighted by its share of all labelled documents.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.language import sample_labelled
from ledgerlake.session import ensure_checkpoint_dir

#: Lengths of the stems that may enter the lexicon; stems from ``FUZZY_LENGTH`` on tolerate one edit.
STEM_LENGTHS = (4, 8)
FUZZY_LENGTH = 5
NONE, EXACT, NEAR = 0, 1, 2
#: Characters that stand for a letter when they are between two letters.
MASKING = "0123456789*@$#!%&+_|€£"

#: Characters on either side of a match that decide whether it is quoted.
WINDOW = 60
QUOTATION_MARKS = '"“”„«»‹›'
#: Words that introduce what somebody else said, in English, German, French and Spanish.
REPORTING = re.compile(r"\b(?:said|says|called|wrote|quoted|told|sagte|sagt|nannte|schrieb|zitierte"
                       r"|dit|disait|appelait|écrit|cité|dijo|dice|llamó|escribió|citó)\b")


def stem_counts(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``stem, toxic, harmless``: documents of either label that have a word beginning with the stem."""
    low, high = STEM_LENGTHS
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+"))
    stems = F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= low),
        lambda w: F.transform(F.sequence(F.lit(low), F.least(F.length(w), F.lit(high))), lambda k: F.substring(w, F.lit(1), k)))))
    return (labelled.select(F.explode(stems).alias("stem"), (F.col(label_col) == 1).alias("is_toxic"))
            .groupBy("stem").agg(F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("harmless")))


def learn_lexicon(labelled: DataFrame, text_col: str, label_col: str, n_toxic: int, n_harmless: int,
                  max_stems: int | None = None) -> list[str]:
    """The stems that mark toxic documents, the surest first; all of them unless ``max_stems`` is given.

    A stem counts when its toxic documents exceed the label's share so far that chance would not
    produce one such stem among all. Of stems that begin alike the shortest stays, lengthened as far as
    it still occurs in the same number of toxic documents.
    """
    if not n_toxic or not n_harmless:
        return []
    share = n_toxic / (n_toxic + n_harmless)
    total, seen = F.col("toxic") + F.col("harmless"), F.col("toxic")
    rate = seen / total
    evidence = seen * F.log(rate / share) + F.when(F.col("harmless") > 0, F.col("harmless") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    frequent = stem_counts(labelled, text_col, label_col).where(F.col("toxic") >= 3)
    surest = (frequent.withColumn("evidence", evidence).where((rate > 0.5) & (F.col("evidence") > 6))
              .orderBy(F.desc("evidence"), "stem").collect())
    toxic = {r["stem"]: r["toxic"] for r in surest}
    order = [r["stem"] for r in surest]
    kept: dict[str, None] = {}
    for stem in order:
        shortest = next(stem[:k] for k in range(STEM_LENGTHS[0], len(stem) + 1) if stem[:k] in toxic)
        longer = shortest
        while grown := next((s for s in order if len(s) == len(longer) + 1 and s.startswith(longer)
                             and toxic[s] == toxic[shortest]), None):
            longer = grown
        kept[longer] = None
        if len(kept) == max_stems:
            break
    return list(kept)


class StemAutomaton:
    """Deterministic automaton for words that begin with a stem, or with a string one edit away from it."""

    def __init__(self, stems: list[str]):
        letters = sorted(set("".join(stems)))
        self.classes = np.zeros(0x10000, np.int32)  # code point -> 0: no letter, 1: other letter, 2...: letter of a stem
        self.classes[[i for i in range(0x10000) if chr(i).isalpha()]] = 1
        for i, letter in enumerate(letters):
            self.classes[ord(letter)] = i + 2
        self.masks = np.zeros(0x10000, bool)
        self.masks[[ord(c) for c in MASKING]] = True
        children: list[dict[int, int]] = [{}]
        ends: list[int] = [0]
        for stem in stems:
            node = 0
            for letter in stem:
                step = int(self.classes[ord(letter)])
                if step not in children[node]:
                    children[node][step] = len(children)
                    children.append({})
                    ends.append(0)
                node = children[node][step]
            ends[node] = len(stem)

        def after(state: frozenset, step: int) -> frozenset:
            """The (node, edits) pairs after one more letter of the word; the marker (-1, x) remembers a near match."""
            out: dict[int, int] = {}

            def add(node: int, edits: int) -> None:
                out[node] = min(edits, out.get(node, 9))

            for node, edits in state:
                if node < 0:
                    add(node, edits)
                    continue
                if step in children[node]:
                    add(children[node][step], edits)
                if edits == 0:
                    add(node, 1)                                   # a letter too many
                    for child in children[node].values():
                        add(child, 1)                              # a wrong letter
                        if step in children[child]:
                            add(children[child][step], 1)          # a letter missing
            if any(ends[n] >= FUZZY_LENGTH and e == 1 for n, e in out.items() if n >= 0):
                out[-1] = 0
            return frozenset(out.items())

        def level(state: frozenset) -> int:
            if any(n >= 0 and ends[n] and e == 0 for n, e in state):
                return EXACT
            one_short = any(n >= 0 and e == 0 and any(ends[child] >= FUZZY_LENGTH for child in children[n].values()) for n, e in state)
            return NEAR if one_short or any(n < 0 for n, _ in state) else NONE

        first = frozenset({(0, 0)})
        numbers, queue = {frozenset(): 0, first: 1}, deque([first])
        rows = {0: np.zeros(len(letters) + 2, np.int32)}
        self.levels = [NONE, NONE]
        while queue:
            state = queue.popleft()
            row = np.zeros(len(letters) + 2, np.int32)
            matter = {s for n, _ in state if n >= 0 for s in children[n]}
            matter |= {s for n, e in state if n >= 0 and e == 0 for child in children[n].values() for s in children[child]}
            for step in [1, *sorted(matter)]:
                reached = after(state, step)
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    self.levels.append(level(reached))
                    if self.levels[-1] != EXACT:  # an exact match is final
                        queue.append(reached)
                if step == 1:
                    row[1:] = numbers[reached]
                else:
                    row[step] = numbers[reached]
            rows[numbers[state]] = row
        self.steps = np.stack([rows.get(i, rows[0]) for i in range(len(numbers))])
        self.levels = np.array(self.levels)

    def matches(self, text: str) -> list[tuple[int, int]]:
        """``(place, EXACT or NEAR)`` of every word of a lower-case text that the automaton accepts."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        points = np.where(points < 0x10000, points, 0)
        letters = np.append(self.classes[points], 0)
        words = np.flatnonzero((letters[:-1] > 0) & (np.append(0, letters[:-2]) == 0)) if len(points) else np.empty(0, int)
        masked = np.flatnonzero(self.masks[points[1:]] & (letters[:-2] > 0) & (letters[2:] > 0)) + 1 if len(points) else []
        letters[masked] = 1  # two in a row would be two edits
        best = np.zeros(len(words), int)
        alive, at, state = np.arange(len(words)), words, np.ones(len(words), int)
        while len(alive):
            state = self.steps[state, letters[at]]
            level = self.levels[state]
            best[alive] = np.where(level == NONE, best[alive], level)
            going = (letters[at + 1] > 0) & (state > 0) & (level != EXACT)
            alive, at, state = alive[going], at[going] + 1, state[going]
        return [(int(words[i]), int(best[i])) for i in np.flatnonzero(best)]


def count_matches(text: str, automaton: StemAutomaton) -> tuple[int, int, int, int]:
    """Exact and near matches in the writer's own voice, then exact and near matches that are quoted."""
    lower = text.lower()
    found = [0, 0, 0, 0]
    for place, level in automaton.matches(lower):
        before, behind = lower[max(0, place - WINDOW):place], lower[place:place + WINDOW]
        quoted = (any(m in before for m in QUOTATION_MARKS) and any(m in behind for m in QUOTATION_MARKS)
                  or REPORTING.search(before) is not None)
        found[(level == NEAR) + 2 * quoted] += 1
    return tuple(found)


@dataclass
class ToxicityModel:
    automaton: StemAutomaton
    weights: np.ndarray  # intercept, then one for each count of count_matches

    def score(self, counts: list[tuple[int, int, int, int]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(counts) @ self.weights, -30, 30)))


def _features(counts: list[tuple[int, int, int, int]]) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(np.array(counts, float).reshape(-1, 4))])


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge spares the intercept."""
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train(documents: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id",
          documents_per_label: int = 2000) -> ToxicityModel:
    """Learns from about ``documents_per_label`` whole texts of each label (1 toxic, 0 harmless).

    The sample is drawn from ``labels`` (``key_col, label_col``) alone; its few ids then pick their texts from
    ``documents``. Of rows that share an id, one counts. Rows without an id, text or label are left out. With
    only one label, or none, every score is the share of toxic documents (0.5 percent at least, as nothing is
    known).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col(key_col).isNotNull() & F.col(label_col).isin(0, 1)).select(key_col, F.col(label_col).cast("int").alias(label_col))
    n = {row[0]: row[1] for row in known.groupBy(label_col).count().collect()}
    ids = sample_labelled(known, label_col, documents_per_label, key_col).groupBy(key_col).agg(F.max(label_col).alias(label_col))
    sample = (documents.where(F.col(text_col).isNotNull()).select(key_col, text_col).join(F.broadcast(ids), key_col)
              .dropDuplicates([key_col]).select(text_col, label_col).checkpoint())
    n_sample = {row[0]: row[1] for row in sample.groupBy(label_col).count().collect()}
    automaton = StemAutomaton(learn_lexicon(sample, text_col, label_col, n_sample.get(1, 0), n_sample.get(0, 0)))
    if len(n_sample) < 2:
        share = min(max(float(set(n_sample) == {1}), 0.005), 0.995)
        return ToxicityModel(automaton, np.array([np.log(share / (1 - share)), 0, 0, 0, 0]))
    rows = sample.select(F.col(label_col), matches(F.col(text_col), automaton)).collect()
    y = np.array([r[0] for r in rows], float)
    weight = np.array([n[r[0]] / n_sample[r[0]] for r in rows])
    return ToxicityModel(automaton, _fit(_features([tuple(r[1]) for r in rows]), y, weight / weight.mean()))


def matches(text: Column, automaton: StemAutomaton) -> Column:
    """The four counts of :func:`count_matches` as ``array<int>`` for a text column (zeros for NULL)."""
    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_matches(t.as_py() or "", automaton) for t in texts], pa.list_(pa.int32()))
    return count(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for a text column, higher where toxic is likelier."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([count_matches(t.as_py() or "", model.automaton) for t in texts]), pa.float64())
    return score(text)


def score_documents(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with the ``toxicity`` of its whole text.

    NULL and empty texts have the score of a text without matches; equal texts have equal scores. An
    earlier column named ``toxicity`` is replaced; an empty table stays empty.
    """
    return documents.withColumn("toxicity", toxicity(F.col(text_col), model))
