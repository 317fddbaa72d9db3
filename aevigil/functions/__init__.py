"""Column expressions shared by the batch, streaming and correction jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from aevigil.functions.dates import month_key, parse_date_lenient, parse_date_strict, utc_date, utc_month
from aevigil.functions.predicates import hospital_ci, hospital_like, is_severe, severe_flag
from aevigil.functions.text import (
    is_decimal_text,
    is_integer_text,
    signal_label,
    strip_space,
)

__all__ = [
    "month_key",
    "parse_date_lenient",
    "parse_date_strict",
    "utc_date",
    "utc_month",
    "hospital_ci",
    "hospital_like",
    "is_severe",
    "severe_flag",
    "is_decimal_text",
    "is_integer_text",
    "signal_label",
    "strip_space",
]
