"""Currency conversion as a ``CASE`` over exact decimal rates."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion rates to US dollars: euro 1.16, Indian rupee 0.06. Other codes pass unchanged.
DEFAULT_RATES: dict[str, Decimal] = {"EUR": Decimal("1.16"), "INR": Decimal("0.06")}


def _rate_type(rate: Decimal) -> tuple[int, int]:
    """The smallest (precision, scale) holding ``rate`` exactly: 1.16 -> (3, 2), 0.06 -> (3, 2)."""
    sign, digits, exponent = Decimal(rate).as_tuple()
    scale = max(0, -exponent)
    precision = max(len(digits) + max(0, exponent), scale + 1)
    return precision, scale


def _rate_literal(rate: Decimal) -> Column:
    precision, scale = _rate_type(rate)
    return F.lit(str(rate)).cast(f"decimal({precision},{scale})")


def result_type(rates: Mapping[str, Decimal], amount_precision: int = 20, amount_scale: int = 2) -> str:
    """Exact type of ``amount * rate`` for every rate (Spark's rule p1 + p2 + 1, s1 + s2)."""
    types = [_rate_type(r) for r in rates.values()] or [(1, 0)]
    precision = min(38, amount_precision + max(p for p, _ in types) + 1)
    scale = amount_scale + max(s for _, s in types)
    return f"decimal({precision},{scale})"


def currency_key(currency: Column, folded: bool = False) -> Column:
    """The text a currency code is matched on: exact, or lower-cased with trailing blanks removed."""
    return F.rtrim(F.lower(currency)) if folded else currency


def to_usd(amount: Column, currency: Column, rates: Mapping[str, Decimal] = DEFAULT_RATES,
           folded: bool = False) -> Column:
    """``amount`` times the rate of ``currency``; unknown codes keep their amount.

    Each rate is an exact decimal literal of its own precision, so nothing is rounded: with the
    fixed rates a ``decimal(20,2)`` amount gives ``decimal(24,4)``, and rates with more places widen
    the result type. ``folded`` matches codes ignoring letter case and trailing blanks (a leading
    blank still matters).
    """
    key = currency_key(currency, folded)
    out = None
    for code, rate in rates.items():
        code_key = code.lower() if folded else code
        branch = amount * _rate_literal(Decimal(rate))
        out = F.when(key == F.lit(code_key), branch) if out is None else out.when(key == F.lit(code_key), branch)
    exact = result_type(rates)
    plain = amount.cast(exact)
    return (out.otherwise(plain) if out is not None else plain).cast(exact)
