"""Correction jobs over the correction request table, each taking (spark, table folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aevigil.operators import corrections, summaries
from aevigil.operators.correction_audit import correction_audit as audit_corrections
from aevigil.plans.publish import snapshot_long
from aevigil.schema import STREAM_SUMMARIES
from aevigil.session import new_work_dir
from aevigil.sources import tables
from aevigil.sources.store import SummaryStore
from aevigil.streaming.ordered_summaries import EventLog, OrderedSummaries

UTC = dt.timezone.utc
#: The time up to which the batch job republishes the summaries.
REPUBLISHED_UNTIL = dt.datetime(2025, 7, 1, tzinfo=UTC)


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.correction_requests(spark, base_dir)


def route_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's route: risk, temporal or invalid_type."""
    return corrections.route_corrections(_requests(spark, base_dir))


def validate_risk_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk requests accepted or rejected with a reason code."""
    return corrections.validate_risk_corrections(_requests(spark, base_dir))


def validate_temporal_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly requests accepted or rejected with a reason code."""
    return corrections.validate_temporal_corrections(_requests(spark, base_dir))


def correction_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per route and outcome."""
    return corrections.correction_reject_summary(_requests(spark, base_dir))


def apply_risk_corrections(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Batch risk table with the latest accepted risk correction per drug applied.

    Rejected requests are appended with their reasons to the table at
    ``rejects_path``, by default a new one in the shared folder.
    """
    state = summaries.drug_risk_scores(tables.reports(spark, base_dir))
    validated = corrections.validate_risk_corrections(_requests(spark, base_dir))
    accepted = corrections.keep_rejected(validated, rejects_path or new_work_dir(spark, "rejected-corrections"))
    return corrections.apply_risk_corrections(state, accepted)


def apply_temporal_corrections(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Batch monthly table with the latest accepted monthly correction per month applied.

    Rejected requests are kept as by ``apply_risk_corrections``.
    """
    state = summaries.monthly_counts(tables.reports(spark, base_dir), summaries.BATCH)
    validated = corrections.validate_temporal_corrections(_requests(spark, base_dir))
    accepted = corrections.keep_rejected(validated, rejects_path or new_work_dir(spark, "rejected-corrections"))
    return corrections.apply_temporal_corrections(state, accepted)


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value that each accepted request replaced, and when its own was next changed."""
    return audit_corrections(tables.reports(spark, base_dir), _requests(spark, base_dir))


def ordered_summaries(spark: SparkSession, base_dir: str, purpose: str) -> OrderedSummaries:
    """An empty store and the log of landed reports and correction requests that is to fill it."""
    log = EventLog(tables.reports(spark, base_dir), _requests(spark, base_dir))
    return OrderedSummaries(SummaryStore(spark, new_work_dir(spark, purpose)), log)


def stream_with_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming risk and monthly tables with corrections applied in time order."""
    summaries_in_order = ordered_summaries(spark, base_dir, "corrected-stream")
    summaries_in_order.advance(REPUBLISHED_UNTIL)
    summaries_in_order.advance()
    return snapshot_long(summaries_in_order.store, names=["drug_risk_scores", "temporal_analysis"], layout=STREAM_SUMMARIES)


def republish_under_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven summaries after a batch run replaced their history while files and corrections kept arriving.

    The stream is half a year ahead when the batch run commits, so what landed
    since the batch run's cut-off is folded in again on top of it.
    """
    summaries_in_order = ordered_summaries(spark, base_dir, "republish")
    summaries_in_order.advance(REPUBLISHED_UNTIL + dt.timedelta(days=182))
    summaries_in_order.republish(REPUBLISHED_UNTIL)
    summaries_in_order.advance()
    return snapshot_long(summaries_in_order.store, layout=STREAM_SUMMARIES)
