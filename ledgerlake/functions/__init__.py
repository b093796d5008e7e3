"""Column expressions used by the jobs; all are built-in Spark functions, no Python UDFs."""

from ledgerlake.functions.dates import days_before, load_time
from ledgerlake.functions.money import DEFAULT_RATES, to_usd
from ledgerlake.functions.text import fold_case_trailing, full_name, severity_is_high, text_length, trim_lower

__all__ = [
    "days_before", "load_time",
    "DEFAULT_RATES", "to_usd", "fold_case_trailing", "full_name",
    "severity_is_high", "text_length", "trim_lower",
]
