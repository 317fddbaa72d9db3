"""Batch publishing of the seven summaries and the jobs that read them back.

``publish_summaries`` computes all seven tables from one report cube and
commits them as one snapshot of a ``SummaryStore``: readers see the previous
set or the new set, never a mix, and a failed write raises and leaves the
previous snapshot current. The cube is persisted while the seven rollups are
written, so the reports are scanned once; blocks lost with an executor are
recomputed from the cube's short lineage (one scan and one aggregation).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.operators import views
from aevigil.operators.summaries import BATCH
from aevigil.plans.summary_set import long_form, report_cube, seed_summaries_from_cube, summaries_from_cube
from aevigil.schema import BATCH_SUMMARIES, LONG_KEYS, STREAM_SUMMARIES, SUMMARY_NAMES
from aevigil.session import kept
from aevigil.sources.store import Commit, SummaryStore

# Parallel table writes per commit: the seven writes are independent jobs.
WRITE_THREADS = 7


def write_tables(store: SummaryStore, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write every table under a fresh path, running the writes concurrently."""
    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, max(1, len(tables)))) as pool:
        futures = {name: pool.submit(store.write_table, df, name) for name, df in tables.items()}
    if any(f.exception() for f in futures.values()):
        store.discard(f.result() for f in futures.values() if not f.exception())
    return {name: f.result() for name, f in futures.items()}


def publish_summaries(spark: SparkSession, reports: DataFrame, store: SummaryStore, variant: str = "batch") -> Commit:
    """Compute the seven summaries of ``reports`` and commit them as one snapshot."""
    cube = kept(report_cube(reports, variant))
    try:
        # Materialize the cube once, before the seven writes read it in parallel.
        cube.count()
        # Batch tables also keep counts and score sums, so that a stream can go on from them.
        tables = seed_summaries_from_cube(cube) if variant == BATCH else summaries_from_cube(cube, variant)
        base = store.latest()
        paths = write_tables(store, tables)
        return store.commit(paths, base)
    finally:
        cube.unpersist()


def snapshot_tables(store: SummaryStore, commit: Commit | None = None, names=SUMMARY_NAMES) -> dict[str, DataFrame]:
    """The summary tables of one committed version (default: the latest), as stored."""
    commit = commit if commit is not None else store.latest()
    out = {}
    for name in names:
        stored = store.read_stored(name, commit)
        out[name] = stored if stored is not None else store.spark.createDataFrame([], STREAM_SUMMARIES[name].schema)
    return out


def snapshot_long(store: SummaryStore, commit: Commit | None = None, names=SUMMARY_NAMES, layout=None) -> DataFrame:
    """Every table of one committed version in long form, with the columns of ``layout`` (default: all)."""
    tables = snapshot_tables(store, commit, names)
    if layout is not None:
        tables = {name: df.select(*layout[name].columns) for name, df in tables.items()}
    return long_form(tables)


def read_summary(store: SummaryStore, name: str, streaming: bool = False) -> DataFrame:
    """A stored summary by name with its declared columns only; unwritten reads empty."""
    spec = (STREAM_SUMMARIES if streaming else BATCH_SUMMARIES)[name]
    return store.read(name, spec.schema)


# The dashboard's seven views: (view, summary table, measure, keys).
DASHBOARD_VIEWS = [
    ("top_risk_scores", "drug_risk_scores", "custom_risk_score", ["drug_name"]),
    ("top_reported_drugs", "top_reported_drugs", "total_reports", ["drug_name"]),
    ("top_severe_drugs", "severe_reported_drugs", "severe_reports", ["drug_name"]),
    ("top_frequent_events", "frequent_adverse_events", "event_count", ["adverse_event"]),
    ("top_severe_events", "severe_adverse_events", "avg_seriousness_score", ["adverse_event"]),
    ("top_hospitalization_signals", "hospitalization_signals", "hospitalization_count", ["drug_name", "adverse_event"]),
]


def dashboard_views(
    store: SummaryStore,
    k: int = 10,
    commit: Commit | None = None,
    k_signals: int | None = None,
    months: int | None = None,
) -> DataFrame:
    """Six top-k rankings and the monthly timeline from one snapshot.

    Columns: view, rank, drug_name, adverse_event, report_month, value. The
    dashboard shows ``k`` rows of every ranking and every month; the batch
    report shows more signal pairs (``k_signals``) and only the first
    ``months`` months.
    """
    commit = commit if commit is not None else store.latest()
    tables = snapshot_tables(store, commit)
    parts = []
    for view, table, measure, keys in DASHBOARD_VIEWS:
        n = k_signals if (k_signals and view == "top_hospitalization_signals") else k
        top = views.top_k(tables[table].select(*keys, measure), measure, keys, n)
        parts.append(
            top.select(
                F.lit(view).alias("view"),
                "rank",
                *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in LONG_KEYS],
                F.col(measure).cast("double").alias("value"),
            )
        )
    timeline = views.monthly_timeline(tables["temporal_analysis"].select("report_month", "total_reports"), months)
    parts.append(
        timeline.select(
            F.lit("monthly_timeline").alias("view"),
            "rank",
            F.lit(None).cast("string").alias("drug_name"),
            F.lit(None).cast("string").alias("adverse_event"),
            "report_month",
            F.col("total_reports").cast("double").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_report_views(store: SummaryStore, commit: Commit | None = None) -> DataFrame:
    """The batch report's views: top 10 rankings, top 15 signal pairs, first 12 months."""
    return dashboard_views(store, 10, commit, k_signals=15, months=12)
