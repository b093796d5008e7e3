"""Guarded update and delete batches and the soft delete they prescribe.

A stored Parquet table cannot be changed in place, so a change is derived as a new DataFrame,
checked, decided on, and only then written as a new version. A refused change writes nothing.

- ``guarded_update`` refuses a batch that *assigns* a protected column, whether or not any value
  would change and even if the condition matches no row.
- ``guarded_delete`` refuses a delete that matches at least one row (for tables whose rows must only
  ever be deactivated), and reports how many matched rows are still referenced.
- ``deactivate`` clears an active flag for a set of keys instead of removing rows.
- ``apply_changes`` runs a series of updates and deletes in order, each on the table as the accepted
  ones before it left it, and skips every one that breaks a rule of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.integrity import check_restrict
from ledgerlake.sources.specs import TableSpec

PROTECTED_EMPLOYEE_COLUMNS = ("employee_given_budget",)


@dataclass(frozen=True)
class Decision:
    accepted: bool
    reason: str


@dataclass(frozen=True)
class Change:
    """New values for the rows that ``where`` selects; without ``assignments`` the rows are deleted."""

    where: Column
    assignments: Mapping[str, Column] | None = None


@dataclass(frozen=True)
class Outcome:
    """``broken_rule`` is None for an accepted change."""

    n_matched: int
    broken_rule: str | None


def _selected(where: Column) -> Column:
    """A NULL condition selects nothing, as in SQL."""
    return F.coalesce(where, F.lit(False))


def decide_update(assignments: Mapping[str, Column], protected: tuple[str, ...]) -> Decision:
    hit = sorted(c for c in assignments if c.lower() in {p.lower() for p in protected})
    if hit:
        return Decision(False, f"update refused: it assigns protected column(s) {', '.join(hit)}")
    return Decision(True, "update accepted: no protected column is assigned")


def apply_update(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``df`` with ``assignments`` applied to the rows ``where`` selects; other rows unchanged."""
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    hit = _selected(where)
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def guarded_update(df: DataFrame, where: Column, assignments: Mapping[str, Column],
                   protected: tuple[str, ...] = PROTECTED_EMPLOYEE_COLUMNS) -> tuple[Decision, DataFrame, DataFrame]:
    """Decide and (if accepted) apply an update batch.

    Returns the decision, the resulting table (the input itself when refused) and a one-row frame
    ``n_matched, n_changed``: rows the condition selects, and rows whose values actually change
    (0 when refused). The decision needs no data, so a refused batch never reads or writes a row
    beyond the match count.
    """
    decision = decide_update(assignments, protected)
    hit = _selected(where)
    if not decision.accepted:
        stats = df.agg(F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("n_matched")).select(
            F.coalesce("n_matched", F.lit(0).cast("bigint")).alias("n_matched"),
            F.lit(0).cast("bigint").alias("n_changed"))
        return decision, df, stats
    result = apply_update(df, where, assignments)
    changed = hit & _any_changes(df, assignments)
    stats = df.agg(F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("n_matched"),
                   F.sum(F.when(changed, 1).otherwise(0)).cast("bigint").alias("n_changed")).select(
        F.coalesce("n_matched", F.lit(0).cast("bigint")).alias("n_matched"),
        F.coalesce("n_changed", F.lit(0).cast("bigint")).alias("n_changed"))
    return decision, result, stats


def _any_changes(df: DataFrame, assignments: Mapping[str, Column]) -> Column:
    out = F.lit(False)
    for c, v in assignments.items():
        out = out | ~F.col(c).eqNullSafe(v.cast(df.schema[c].dataType))
    return out


def judge_change(df: DataFrame, change: Change, spec: TableSpec, child: DataFrame,
                 protected: tuple[str, ...] = PROTECTED_EMPLOYEE_COLUMNS) -> Outcome:
    """The rows a change selects and the first rule it breaks.

    In order: ``required`` (a required column would become NULL), ``key`` (a key value would repeat),
    ``reference`` (a key value that ``child`` rows carry, under the same column names, would change or
    go), ``protected`` (a protected column is assigned, even if no row matches), ``delete`` (a row
    would be deleted). A rule costs a job only when the change touches the columns it is about.
    """
    hit, new, keys = _selected(change.where), change.assignments or {}, list(spec.primary_key)
    emptied = [new[c].cast(df.schema[c].dataType).isNull() for c in spec.required if c in new]
    found = df.agg(F.count_if(hit).alias("matched"),
                   F.count_if(hit & reduce(or_, emptied, F.lit(False))).alias("emptied")).first()
    if found.emptied:
        return Outcome(found.matched, "required")
    deletes, rekeys = change.assignments is None, {k: new[k] for k in keys if k in new}
    if found.matched and rekeys:
        repeated = apply_update(df, change.where, new).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        if not repeated.isEmpty():
            return Outcome(found.matched, "key")
    if found.matched and (rekeys or deletes):
        lost = df.where(hit if deletes else hit & _any_changes(df, rekeys)).select(*keys)
        if not lost.join(child.select(*keys), keys, "left_semi").isEmpty():
            return Outcome(found.matched, "reference")
    if not decide_update(new, protected).accepted:
        return Outcome(found.matched, "protected")
    return Outcome(found.matched, "delete" if deletes and found.matched else None)


def apply_changes(df: DataFrame, changes: Sequence[Change], spec: TableSpec, child: DataFrame,
                  protected: tuple[str, ...] = PROTECTED_EMPLOYEE_COLUMNS) -> tuple[DataFrame, list[Outcome]]:
    """The table after all accepted changes, and the outcome of each change (see ``judge_change``)."""
    outcomes = []
    for change in changes:
        outcome = judge_change(df, change, spec, child, protected)
        outcomes.append(outcome)
        if outcome.broken_rule is None and change.assignments is not None:
            df = apply_update(df, change.where, change.assignments)
    return df, outcomes


def guarded_delete(df: DataFrame, where: Column, key_cols: list[str], child: DataFrame | None = None,
                   child_cols: list[str] | None = None, allow: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decide a delete batch.

    Returns a one-row decision frame ``accepted, n_matched, n_referenced, reason`` and the rows that
    remain if the delete is accepted; the caller writes them only after reading an accepting
    decision, so a refused delete changes nothing. With ``allow=False`` any delete matching a row is
    refused; a delete matching nothing is accepted. ``n_referenced`` counts matched keys that
    ``child`` rows still reference through ``child_cols``; such a delete is refused too.
    """
    hit = _selected(where)
    removed = df.where(hit)
    n_matched = removed.agg(F.count(F.lit(1))).scalar()
    if child is not None:
        keys = removed.select(*[F.col(k).alias(c) for k, c in zip(key_cols, child_cols)])
        n_referenced = check_restrict(keys, child, child_cols).agg(F.count(F.lit(1))).scalar()
    else:
        n_referenced = F.lit(0).cast("bigint")
    accepted = (n_matched == 0) | (F.lit(allow) & (n_referenced == 0))
    reason = (F.when(n_matched == 0, F.lit("delete accepted: no row matches"))
              .when(F.lit(not allow), F.lit("delete refused: rows of this table are never deleted, only deactivated"))
              .when(n_referenced > 0, F.lit("delete refused: matched rows are still referenced"))
              .otherwise(F.lit("delete accepted")))
    decision = df.sparkSession.range(1).select(
        accepted.alias("accepted"), n_matched.cast("bigint").alias("n_matched"),
        n_referenced.cast("bigint").alias("n_referenced"), reason.alias("reason"))
    return decision, df.where(~hit)


def deactivate(df: DataFrame, keys: DataFrame, key_cols: list[str], flag: str) -> DataFrame:
    """Clear ``flag`` on rows whose key is in ``keys``; no row is removed or added."""
    marked = keys.select(*key_cols).distinct().withColumn("_target", F.lit(True))
    joined = df.join(marked, key_cols, "left")
    return joined.select(*[F.when(F.col("_target"), F.lit(False)).otherwise(F.col(flag)).alias(flag)
                           if c == flag else F.col(c) for c in df.columns])
