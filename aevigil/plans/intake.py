"""Correction intake: validate requests in bulk and commit corrected tables.

Corrections go through the same summary store as publishing and streaming, so
a correction and a micro-batch are ordered by the store's commit sequence and
neither can overwrite the other's committed tables. Every request is kept in
the ``correction_outcomes`` audit table with its route and outcome; only the
accepted ones, the latest per key, change the risk and monthly tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aevigil.operators.corrections import (
    apply_risk_corrections,
    apply_temporal_corrections,
    classify_requests,
    validate_risk_corrections,
    validate_temporal_corrections,
)
from aevigil.sources.store import Commit, CommitConflict, SummaryStore

AUDIT_TABLE = "correction_outcomes"


def apply_correction_requests(store: SummaryStore, requests: DataFrame) -> Commit:
    """Apply accepted requests to the latest snapshot and commit the result.

    The risk and monthly tables are replaced with their corrected versions;
    the other five tables of the snapshot are carried over unchanged. If a
    stream or another writer commits meanwhile, the corrections are applied
    again on top of its version.
    """
    while True:
        try:
            return _apply_once(store, requests)
        except CommitConflict:
            continue


def _apply_once(store: SummaryStore, requests: DataFrame) -> Commit:
    base = store.latest()
    if base is None:
        raise RuntimeError("no committed summaries to correct")
    risk = apply_risk_corrections(store.read_stored("drug_risk_scores", base), validate_risk_corrections(requests))
    monthly = apply_temporal_corrections(
        store.read_stored("temporal_analysis", base), validate_temporal_corrections(requests)
    )
    paths = {
        "drug_risk_scores": store.write_table(risk, "drug_risk_scores"),
        "temporal_analysis": store.write_table(monthly, "temporal_analysis"),
        AUDIT_TABLE: store.write_table(classify_requests(requests), AUDIT_TABLE),
    }
    return store.commit(paths, base)
