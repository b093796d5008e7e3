"""Table specs: a declared schema plus the rules the data must satisfy.

Parquet and Spark do not enforce primary keys, unique keys, references, text lengths or even
``NOT NULL`` on write, so a spec keeps those rules as plain data next to the ``StructType``. The
check jobs in ``ledgerlake.operators.integrity`` read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    """One declared column.

    ``max_len`` is a text width counted after removing trailing blanks; ``pattern`` a regular
    expression the non-NULL text must match fully; ``value_range`` inclusive numeric bounds.
    """

    name: str
    dtype: T.DataType
    nullable: bool = True
    max_len: int | None = None
    pattern: str | None = None
    value_range: tuple[int, int] | None = None


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    level: int = 0
    generated_key: str | None = None
    notes: str = ""

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]


@dataclass(frozen=True)
class Model:
    """A set of related tables, loaded in ascending ``level`` so parents precede children."""

    name: str
    tables: tuple[TableSpec, ...] = field(default_factory=tuple)

    def __getitem__(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"model {self.name} has no table {name}")

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tables]

    def load_order(self) -> list[list[TableSpec]]:
        levels = sorted({t.level for t in self.tables})
        return [[t for t in self.tables if t.level == lv] for lv in levels]

    def subset(self, names: list[str]) -> "Model":
        return Model(self.name, tuple(self[n] for n in names))
