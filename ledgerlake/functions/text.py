"""Text comparison rules: exact, folded (case and trailing blanks), trimmed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case_trailing(col: Column) -> Column:
    """Lower-case and drop trailing blanks: 'Meal', 'meal' and 'Meal ' compare equal; ' Meal' does not."""
    return F.rtrim(F.lower(col))


def trim_lower(col: Column) -> Column:
    """Drop surrounding blanks and lower-case: the key for e-mail addresses, approvers, severities."""
    return F.lower(F.trim(col))


def text_length(col: Column) -> Column:
    """Length in characters after removing trailing blanks, as a declared width is checked."""
    return F.length(F.rtrim(col))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def severity_is_high(severity: Column) -> Column:
    """A policy exception is severe when its trimmed, lower-cased level is 'high' or 'critical'."""
    return trim_lower(severity).isin("high", "critical")
