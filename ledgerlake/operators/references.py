"""References between tables, as their specs declare them: what still refers to a row, and deletes that respect it.

No reference cascades, so a row may only go once nothing refers to it any more. Tables are decided from the
last level of the model to the first: whatever could refer to a row is decided before the row itself, and
rows deleted in the same run don't hold anybody back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.models import ALL_SPECS
from ledgerlake.sources.specs import TableSpec


def count_references(parent: TableSpec, frames: dict[str, DataFrame]) -> DataFrame:
    """``<key>, n_references`` for every key value of ``parent`` that a row of ``frames`` refers to.

    All references that the specs of these tables declare count. A row that names the same value in several
    columns counts once.
    """
    key, counts = parent.primary_key[0], []
    for name, rows in frames.items():
        columns = [fk.columns[0] for fk in ALL_SPECS[name].foreign_keys if fk.parent == parent.name]
        if columns:
            named = F.explode(F.array_distinct(F.array_compact(F.array(*columns))))
            counts.append(rows.select(named.alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    if not counts:
        return next(iter(frames.values())).sparkSession.createDataFrame([], f"{key} long, n_references long")
    return reduce(DataFrame.unionByName, counts).groupBy(key).agg(F.sum("n").alias("n_references"))


def delete_unreferenced(frames: dict[str, DataFrame], requested: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the requested rows that no remaining row refers to.

    ``requested`` has the key values to delete for each table. Returns the remaining tables and
    ``table_name, row_id, n_references, deleted`` for every requested row.
    """
    remaining, decisions = dict(frames), []
    ensure_checkpoint_dir(next(iter(frames.values())).sparkSession)
    for spec in sorted((ALL_SPECS[name] for name in requested), key=lambda spec: -spec.level):
        key = spec.primary_key[0]
        references = count_references(spec, remaining)
        decided = (requested[spec.name].select(key).distinct().join(references, key, "left")
                   .select(key, F.coalesce("n_references", F.lit(0)).alias("n_references")).checkpoint())
        gone = decided.where(F.col("n_references") == 0).select(key)
        remaining[spec.name] = frames[spec.name].join(gone, key, "left_anti").select(*frames[spec.name].columns)
        decisions.append(decided.select(F.lit(spec.name).alias("table_name"), F.col(key).alias("row_id"), "n_references",
                                        (F.col("n_references") == 0).alias("deleted")))
    return remaining, reduce(DataFrame.unionByName, decisions)
