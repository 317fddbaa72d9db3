"""Report date parsing and the calendar-month key.

Two parsers exist because the batch and the streaming jobs read dates
differently: the batch job accepts ISO-like dates with one- or two-digit
month and day and anything after a 'T' or a space, the streaming job accepts
only ``yyyy-MM-dd``. Both return null instead of failing, so one bad date
never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lenient date starts, after white space and control characters (which the
# parser trims), with exactly four year digits followed by '-' or the end of
# the value. The check looks at the first few characters only; the parser then
# accepts yyyy, yyyy-M and yyyy-M-d optionally followed by 'T' or ' ' and any
# text, and rejects impossible calendar dates such as 2025-02-30.
_LENIENT_START = r"^[\x00-\x20]*[0-9]{4}(-|[\x00-\x20]*$)"
_STRICT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: str | Column) -> Column:
    """Batch rule: ``yyyy[-M[-d]]`` with an optional 'T'/space suffix, else null.

    Spark's own date parser implements the rule; the start check keeps out
    the forms it would also take (a sign, years of five or more digits).
    """
    col = _col(c)
    return F.when(col.rlike(_LENIENT_START), F.try_to_date(col))


def parse_date_strict(c: str | Column) -> Column:
    """Streaming rule: exactly ``yyyy-MM-dd`` naming a real date, else null."""
    col = _col(c)
    return F.when(col.rlike(_STRICT_SHAPE), F.try_to_date(col, "yyyy-MM-dd"))


def month_key(date_col: Column) -> Column:
    """``yyyy-MM`` of a date; text order of the key is time order."""
    return F.date_format(date_col, "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    return month_key(utc_date(ts))
