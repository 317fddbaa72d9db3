"""Text helpers: Unicode-aware trimming, number shapes and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming names and months and when
# deciding whether a CSV value needs quotes: tab, line feed, vertical tab, form
# feed, carriage return, the four ASCII information separators, space, next
# line, no-break space, ogham space mark, the spaces U+2000 to U+200A, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"

# Separator between drug and event in a signal's display label.
SIGNAL_SEPARATOR = " • "


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(SPACE_CHARS))


def has_edge_space(c: Column) -> Column:
    """True when the text starts or ends with white space (first/last character lookup)."""
    chars = list(SPACE_CHARS)
    return F.substring(c, 1, 1).isin(chars) | F.substring(c, -1, 1).isin(chars)


def is_decimal_text(c: Column) -> Column:
    """Optional sign, digits, and optionally '.' and digits; no exponent."""
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def is_integer_text(c: Column) -> Column:
    """Optional sign and digits only."""
    return F.coalesce(c.rlike(_INTEGER), F.lit(False))


def signal_label(drug: str | Column = "drug_name", event: str | Column = "adverse_event") -> Column:
    """'drug • event', a null side written as the text 'null'."""
    d = F.col(drug) if isinstance(drug, str) else drug
    e = F.col(event) if isinstance(event, str) else event
    return F.concat(F.coalesce(d, F.lit("null")), F.lit(SIGNAL_SEPARATOR), F.coalesce(e, F.lit("null")))
