"""Summaries changed in time order by landed files, manual corrections and republishing.

Landed report files and correction requests form one log. A commit folds a
stretch of the log into the seven tables and records how far the log is
folded in, so a repeated commit changes nothing and none is skipped. Within a
stretch the outcome of every key follows from the times of its events, so a
stretch of any length costs the same few joins and gives what its events give
one by one:

* A risk correction stands until the next file with a report of its drug.
* A monthly correction replaces the month's counts; reports of files that
  landed after it add to them.
* On equal times a file goes before a correction, and corrections follow their
  sequence number.

Republishing replaces everything up to a given time by the batch summaries of
the reports landed until then, which also drops the corrections made until
then. What the log holds after that time, up to the commit being replaced, is
folded in again before the new tables are committed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aevigil.functions import is_severe
from aevigil.operators.corrections import accepted_risk_corrections, accepted_temporal_corrections
from aevigil.operators.merge import keyed_upsert
from aevigil.operators.summaries import BATCH, STREAM, month_column, n_reports
from aevigil.plans.publish import write_tables
from aevigil.plans.summary_set import report_cube, seed_summaries_from_cube, summaries_from_cube
from aevigil.session import checkpoint_root
from aevigil.sources.store import Commit, CommitConflict, SummaryStore
from aevigil.streaming.summary_stream import fold_deltas, state_tables

#: Name under which commits record the time, in microseconds, up to which the log is folded in.
POSITION = "ordered log"


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _micros(at: dt.datetime) -> int:
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class EventLog:
    """Report rows with ``landed_at`` and correction requests with ``received_at``."""

    reports: DataFrame
    requests: DataFrame

    def between(self, start: int | None, end: int | None) -> EventLog:
        """Events from ``start`` up to but not including ``end`` (microseconds; None is open)."""

        def part(rows: DataFrame, time: str) -> DataFrame:
            rows = rows if start is None else rows.where(F.col(time) >= _instant(start))
            return rows if end is None else rows.where(F.col(time) < _instant(end))

        return EventLog(part(self.reports, "landed_at"), part(self.requests, "received_at"))

    def end(self) -> int:
        """The first microsecond after the last event, 0 for an empty log."""
        last = [rows.agg(F.max(F.unix_micros(time))).first()[0] for rows, time in ((self.reports, "landed_at"), (self.requests, "received_at"))]
        return max((t + 1 for t in last if t is not None), default=0)


def standing_risk_corrections(log: EventLog) -> DataFrame:
    """Per drug, the last risk correction that no later report of the log overrides."""
    last = log.reports.groupBy(F.col("drug_name").alias("_drug")).agg(F.max("landed_at").alias("_last_report"))
    corrections = accepted_risk_corrections(log.requests)
    standing = corrections.join(last, F.col("drug_name") == F.col("_drug"), "left").where(
        F.col("_last_report").isNull() | (F.col("received_at") >= F.col("_last_report"))
    )
    return standing.groupBy("drug_name").agg(F.max_by("custom_risk_score", F.struct("received_at", "seq")).alias("_corrected"))


def corrected_months(log: EventLog) -> DataFrame:
    """Per corrected month, its last correction plus the reports that landed after it."""
    values = F.struct("total_reports", "severe_reports", F.col("received_at").alias("since"))
    latest = (
        accepted_temporal_corrections(log.requests)
        .groupBy(F.col("report_month").alias("_month"))
        .agg(F.max_by(values, F.struct("received_at", "seq")).alias("_set"))
    )
    per_file = log.reports.groupBy(month_column(STREAM).alias("report_month"), "landed_at").agg(
        n_reports().alias("_ids"), F.count(F.when(is_severe("severity"), 1)).alias("_severe")
    )
    later = latest.join(per_file, (F.col("_month") == F.col("report_month")) & (F.col("landed_at") > F.col("_set.since")), "left")
    return later.groupBy(F.col("_month").alias("report_month"), "_set").agg(
        F.sum(F.coalesce("_ids", F.lit(0))).alias("_ids"), F.sum(F.coalesce("_severe", F.lit(0))).alias("_severe")
    ).select(
        "report_month",
        (F.col("_set.total_reports") + F.col("_ids")).alias("total_reports"),
        (F.col("_set.severe_reports") + F.col("_severe")).alias("severe_reports"),
    )


def fold_log(state: dict[str, DataFrame], log: EventLog) -> dict[str, DataFrame]:
    """The seven tables after all events of ``log``, in time order, on top of ``state``."""
    checkpoint_root(log.reports.sparkSession)
    cube = report_cube(log.reports, STREAM).checkpoint()
    tables = fold_deltas(state, summaries_from_cube(cube, STREAM))
    risk = tables["drug_risk_scores"]
    tables["drug_risk_scores"] = (
        risk.join(standing_risk_corrections(log), "drug_name", "full_outer")
        .withColumn("custom_risk_score", F.coalesce("_corrected", "custom_risk_score"))
        .select(*risk.columns)
    )
    tables["temporal_analysis"] = keyed_upsert(tables["temporal_analysis"], corrected_months(log), ["report_month"])
    return tables


class OrderedSummaries:
    """Keeps the seven summaries of a store in step with an event log.

    Several processes may call ``advance`` and ``republish`` on one store at
    the same time: a commit that meets another one is made anew on top of it.
    """

    def __init__(self, store: SummaryStore, log: EventLog):
        self.store = store
        self.log = log

    def _commit(self, make) -> Commit:
        while True:
            base = self.store.latest()
            done = base.batches.get(POSITION) if base else None
            made = make(base, done)
            if made is None:
                return base
            tables, position = made
            try:
                return self.store.commit(write_tables(self.store, tables), base, POSITION, position)
            except CommitConflict:
                continue

    def advance(self, until: dt.datetime | None = None) -> Commit | None:
        """Fold in all events before ``until`` (default: all there are) that no commit holds yet."""
        end = self.log.end() if until is None else _micros(until)

        def fold(base: Commit | None, done: int | None):
            if done is not None and done >= end:
                return None
            return fold_log(state_tables(self.store, base), self.log.between(done, end)), end

        return self._commit(fold)

    def republish(self, at: dt.datetime) -> Commit:
        """Replace the tables by the batch summaries of all reports landed before ``at``, and fold in later events anew."""
        start = _micros(at)
        history = self.log.between(None, start).reports
        checkpoint_root(history.sparkSession)

        def publish(base: Commit | None, done: int | None):
            tables = seed_summaries_from_cube(report_cube(history, BATCH).checkpoint())
            if done is not None and done > start:
                tables = fold_log(tables, self.log.between(start, done))
            return tables, max(start, done or 0)

        return self._commit(publish)
