"""Severity and hospitalization predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aevigil.schema import HOSPITAL_CI_TERM, HOSPITAL_LIKE_TERMS, SEVERE_LABELS


def is_severe(severity: str | Column = "severity", labels: Sequence[str] = SEVERE_LABELS) -> Column:
    """True for an exact severe label; false for anything else, null included."""
    col = F.col(severity) if isinstance(severity, str) else severity
    return F.coalesce(col.isin(list(labels)), F.lit(False))


def severe_flag(severity: str | Column = "severity", labels: Sequence[str] = SEVERE_LABELS) -> Column:
    """1 for a severe label, else 0; a null severity gives 0."""
    return F.when(is_severe(severity, labels), F.lit(1)).otherwise(F.lit(0))


def hospital_like(outcome: str | Column = "outcome") -> Column:
    """Batch predicate: the outcome contains 'Hospital' or 'hospital' as written.

    'HOSPITALIZED' does not qualify; 'Not hospitalized' does. Null is false.
    """
    col = F.col(outcome) if isinstance(outcome, str) else outcome
    hit = col.contains(HOSPITAL_LIKE_TERMS[0])
    for term in HOSPITAL_LIKE_TERMS[1:]:
        hit = hit | col.contains(term)
    return F.coalesce(hit, F.lit(False))


def hospital_ci(outcome: str | Column = "outcome") -> Column:
    """Streaming predicate: the lower-cased outcome contains 'hospital'. Null is false."""
    col = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.coalesce(F.lower(col).contains(HOSPITAL_CI_TERM), F.lit(False))
