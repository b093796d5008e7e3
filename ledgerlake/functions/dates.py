"""Load-time stamps: a pinned "now" and whole days before it, keeping the time of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_time(as_of: str | None = None) -> Column:
    """The load's "now" as a zone-less timestamp: ``as_of`` if given, else the session's local time.

    Pin ``as_of`` when a batch is checked and written in separate steps, so both see the same rows.
    """
    return F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()


def days_before(as_of: Column, days: int | Column) -> Column:
    """``as_of`` minus whole days, keeping the time of day (``date_sub`` would drop it)."""
    n = F.lit(days) if isinstance(days, int) else days
    return as_of - F.make_dt_interval(n)
