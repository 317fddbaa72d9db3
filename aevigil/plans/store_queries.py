"""Jobs that publish to and read from a summary store, each taking (spark, table folder).

Each call writes into a fresh folder under the session's shared checkpoint
folder; the returned DataFrame reads the committed snapshot there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.functions.dates import utc_month
from aevigil.operators.reconcile import disagreements
from aevigil.plans import publish
from aevigil.plans.intake import apply_correction_requests
from aevigil.plans.summary_set import SUMMARIZED
from aevigil.schema import BATCH_SUMMARIES, LONG_SCHEMA
from aevigil.session import new_work_dir
from aevigil.sources import feed, tables
from aevigil.sources.fs import list_names
from aevigil.sources.store import SummaryStore
from aevigil.streaming.summary_stream import SummaryStreamJob

#: Versions that the monthly load keeps readable.
MONTHLY_VERSIONS = 3
#: Name under which commits record the parts of the reports that a load in parts has folded in.
LOAD = "load in parts"


def published_store(spark: SparkSession, base_dir: str, purpose: str) -> SummaryStore:
    """A new store holding the batch summaries of all complete reports."""
    store = SummaryStore(spark, new_work_dir(spark, purpose))
    publish.publish_summaries(spark, tables.reports(spark, base_dir), store)
    return store


def publish_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the seven batch summaries as one snapshot; return it in long form."""
    store = published_store(spark, base_dir, "publish")
    return publish.snapshot_long(store, layout=BATCH_SUMMARIES)


def summary_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """After publishing, read drug_risk_scores by name with its declared columns."""
    store = published_store(spark, base_dir, "scan")
    return publish.read_summary(store, "drug_risk_scores")


def dashboard_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's seven views from the published summaries."""
    store = published_store(spark, base_dir, "dashboard")
    return publish.dashboard_views(store)


def batch_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch report's views from the published summaries (15 signal pairs, 12 months)."""
    store = published_store(spark, base_dir, "batch-report")
    return publish.batch_report_views(store)


def consistent_snapshot_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven summaries of one committed version, with that version number.

    The snapshot is taken from the commit record read once at the start, so
    the corrections committed before its tables are read stay invisible.
    """
    store = published_store(spark, base_dir, "snapshot")
    commit = store.latest()
    apply_correction_requests(store, tables.correction_requests(spark, base_dir))
    return publish.snapshot_long(store, commit, layout=BATCH_SUMMARIES).withColumn("version", F.lit(commit.version).cast("long"))


def correction_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish, apply all correction requests, return the corrected risk and monthly tables."""
    store = published_store(spark, base_dir, "intake")
    commit = apply_correction_requests(store, tables.correction_requests(spark, base_dir))
    return publish.snapshot_long(store, commit, ["drug_risk_scores", "temporal_analysis"], BATCH_SUMMARIES)


def two_feed_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the second feed, publish the batch summaries over both feeds, return them in long form."""
    work = new_work_dir(spark, "two-feeds")
    feed.ingest_feed(tables.feed_lines(spark, base_dir), f"{work}/reports", f"{work}/quarantine")
    landed = tables.reports(spark, base_dir).drop("file_name", "landed_at")
    both = landed.unionByName(spark.read.parquet(f"{work}/reports").select(*landed.columns))
    store = SummaryStore(spark, f"{work}/store")
    publish.publish_summaries(spark, both, store)
    return publish.snapshot_long(store, layout=BATCH_SUMMARIES)


def landed_by(reports: DataFrame, period: Column) -> dict[str, DataFrame]:
    """What the summaries need of each landing period's reports, oldest first, stored apart so that a period's job reads only its own."""
    path = new_work_dir(reports.sparkSession, "by-period")
    summarized = reports.select(*SUMMARIZED, period.alias("landing_period"))
    summarized.write.partitionBy("landing_period").parquet(path)
    folders = sorted(n for n in list_names(reports.sparkSession, path) if n.startswith("landing_period="))
    read = reports.sparkSession.read.schema(summarized.drop("landing_period").schema)
    return {folder.split("=")[1]: read.parquet(f"{path}/{folder}") for folder in folders}


def landing_months(reports: DataFrame) -> dict[str, DataFrame]:
    """The reports of each UTC month of landing."""
    return landed_by(reports, utc_month("landed_at"))


def load_in_parts(store: SummaryStore, parts: dict[str, DataFrame]) -> list[str]:
    """Fold parts of the reports into the cumulative summaries, one version for each; return their names."""
    load = SummaryStreamJob(store, LOAD)
    for number, rows in enumerate(parts.values()):
        load(rows, number)
    return list(parts)


def batch_stream_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every summary value on which the batch and the streaming job disagree over the same reports.

    The streaming job takes the reports as one micro-batch per landing year, so
    that faults in adding up micro-batches show as well.
    """
    store = published_store(spark, base_dir, "reconcile-batch")
    streamed = SummaryStore(spark, new_work_dir(spark, "reconcile-stream"))
    load_in_parts(streamed, landed_by(tables.reports(spark, base_dir), F.left(utc_month("landed_at"), F.lit(4))))
    return disagreements(*(publish.snapshot_long(s, layout=BATCH_SUMMARIES) for s in (store, streamed)))


def landing_month_leftovers(store: SummaryStore, months: list[str]) -> DataFrame:
    """The stored folders that a monthly load no longer needs, by the month they were written for."""
    rows = [(months[x.commit.batches[LOAD]], x.status, x.paths) for x in store.leftovers()]
    return store.spark.createDataFrame(rows, "landing_month string, status string, paths array<string>")


def snapshot_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the reports month by month and return every version of the summaries that is still kept."""
    store = SummaryStore(spark, new_work_dir(spark, "retention"), keep_versions=MONTHLY_VERSIONS)
    months = load_in_parts(store, landing_months(tables.reports(spark, base_dir)))
    kept = [(months[v.batches[LOAD]], publish.snapshot_long(store, v)) for v in store.versions()]
    parts = [rows.select(F.lit(month).alias("landing_month"), "*") for month, rows in kept]
    nothing = spark.createDataFrame([], LONG_SCHEMA).select(F.lit("").alias("landing_month"), "*")
    return reduce(DataFrame.unionByName, parts, nothing)
