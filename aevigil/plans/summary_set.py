"""The seven summary tables computed from one scan of the reports.

Instead of seven scans and seven shuffles of the report rows, the reports are
reduced once to a *report cube*: counts and score sums per (drug, event,
severe, hospital) cell, and per (month, severe) cell. No summary needs months by
drug or event, and cells of all of them would be nearly as many as the reports.
So the cube grows with the names and the months, not with the reports, and the
map-side partial aggregation collapses a hot drug before the shuffle. The seven
tables are then rollups of the cube. Batch and streaming differ only in the
month's date rule and the hospital predicate, so both use the same cube code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevigil.operators.summaries import BATCH, guarded_mean, hospital_predicate, month_column
from aevigil.functions import is_severe
from aevigil.schema import BATCH_SUMMARIES, LONG_KEYS, LONG_SCHEMA, SEVERE_LABELS, STREAM_SUMMARIES
from aevigil.session import planned_together

NAME_KEYS = ["drug_name", "adverse_event", "severe", "hospital"]
MONTH_KEYS = ["report_month", "severe"]
#: The columns of a report that the summaries are made of.
SUMMARIZED = ["report_id", "report_date", "drug_name", "adverse_event", "severity", "outcome", "seriousness_score"]


def report_cube(reports: DataFrame, variant: str = BATCH, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """Counts per (drug_name, adverse_event, severe, hospital), and where ``by_month`` per (report_month, severe).

    Every report counts once in either kind of cell. n_ids counts non-null report ids, n_rows all
    rows, n_scores non-null scores and score_sum their sum (bigint, exact).
    """
    return (
        reports.select(
            "drug_name",
            "adverse_event",
            month_column(variant).alias("report_month"),
            is_severe("severity", labels).alias("severe"),
            hospital_predicate(variant).alias("hospital"),
            "report_id",
            "seriousness_score",
        )
        .groupingSets([NAME_KEYS, MONTH_KEYS], *dict.fromkeys(NAME_KEYS + MONTH_KEYS))
        .agg(
            (F.grouping("drug_name") == 1).alias("by_month"),
            F.count("report_id").alias("n_ids"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("seriousness_score").alias("n_scores"),
            F.sum(F.col("seriousness_score").cast("long")).alias("score_sum"),
        )
    )


def _ids() -> F.Column:
    return F.sum("n_ids").cast("long")


def _score_sum() -> F.Column:
    return F.coalesce(F.sum("score_sum").cast("double"), F.lit(0.0))


def _batch_mean() -> F.Column:
    # Mean of non-null scores; identical to avg() because the sum is exact.
    n = F.sum("n_scores")
    return F.when(n > 0, F.sum("score_sum").cast("double") / n)


def summaries_from_cube(cube: DataFrame, variant: str = BATCH) -> dict[str, DataFrame]:
    """The seven summary tables as rollups of a report cube.

    Batch tables carry the batch means; streaming tables carry count, score sum
    and the guarded mean (sum / count, 0.0 when the count is 0).
    """
    months, cube = cube.filter("by_month"), cube.filter("NOT by_month")
    plans: dict[str, Callable[[], DataFrame]] = {
        "top_reported_drugs": lambda: cube.groupBy("drug_name").agg(_ids().alias("total_reports")),
        "severe_reported_drugs": lambda: cube.filter("severe").groupBy("drug_name").agg(_ids().alias("severe_reports")),
        "frequent_adverse_events": lambda: cube.groupBy("adverse_event").agg(_ids().alias("event_count")),
        "temporal_analysis": lambda: months.groupBy("report_month").agg(
            _ids().alias("total_reports"),
            F.sum(F.when(F.col("severe"), F.col("n_rows")).otherwise(0)).cast("long").alias("severe_reports"),
        ),
        "hospitalization_signals": lambda: cube.filter("hospital")
        .groupBy("drug_name", "adverse_event")
        .agg(_ids().alias("hospitalization_count")),
    }
    if variant == BATCH:
        plans["severe_adverse_events"] = lambda: cube.groupBy("adverse_event").agg(
            _batch_mean().alias("avg_seriousness_score")
        )
        plans["drug_risk_scores"] = lambda: (
            cube.groupBy("drug_name")
            .agg(_ids().alias("total_reports"), _batch_mean().alias("avg_seriousness"))
            .withColumn("custom_risk_score", F.col("total_reports").cast("double") * F.col("avg_seriousness"))
        )
    else:
        plans["severe_adverse_events"] = lambda: (
            cube.groupBy("adverse_event")
            .agg(_ids().alias("report_count"), _score_sum().alias("seriousness_sum"))
            .withColumn("avg_seriousness_score", guarded_mean(F.col("seriousness_sum"), F.col("report_count")))
        )
        plans["drug_risk_scores"] = lambda: (
            cube.groupBy("drug_name")
            .agg(_ids().alias("total_reports"), _score_sum().alias("seriousness_sum"))
            .withColumn("avg_seriousness", guarded_mean(F.col("seriousness_sum"), F.col("total_reports")))
            .withColumn("custom_risk_score", F.col("total_reports").cast("double") * F.col("avg_seriousness"))
        )
    specs = BATCH_SUMMARIES if variant == BATCH else STREAM_SUMMARIES
    out = planned_together(plans)
    return {name: out[name].select(*specs[name].columns) for name in specs}


def seed_summaries_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """Batch summaries of a history, in the streaming layout a stream can continue.

    Counts, months and hospital rows follow the batch rules (the cube must be
    a batch cube); the two mean tables also store the history's report count
    and score sum next to the batch mean and risk, so a later micro-batch can
    add to them.
    """
    tables = summaries_from_cube(cube, BATCH)
    cube = cube.filter("NOT by_month")
    tables["severe_adverse_events"] = cube.groupBy("adverse_event").agg(
        _ids().alias("report_count"), _score_sum().alias("seriousness_sum"), _batch_mean().alias("avg_seriousness_score")
    )
    tables["drug_risk_scores"] = (
        cube.groupBy("drug_name")
        .agg(_ids().alias("total_reports"), _score_sum().alias("seriousness_sum"), _batch_mean().alias("avg_seriousness"))
        .withColumn("custom_risk_score", F.col("total_reports").cast("double") * F.col("avg_seriousness"))
    )
    return {name: tables[name].select(*STREAM_SUMMARIES[name].columns) for name in STREAM_SUMMARIES}


def seven_summaries(reports: DataFrame, variant: str = BATCH) -> dict[str, DataFrame]:
    """The seven tables straight from report rows (one shared cube)."""
    return summaries_from_cube(report_cube(reports, variant), variant)


def long_form(tables: dict[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Stack summary tables into (summary, drug_name, adverse_event, report_month, measure, value) and the columns ``also``.

    Key columns a summary lacks are null; every other column is a measure and
    becomes one row with its value as a double (null stays null).
    """
    parts = []
    for name, df in tables.items():
        measures = [c for c in df.columns if c not in LONG_KEYS and c not in also]
        keys = [(F.col(k) if k in df.columns else F.lit(None).cast("string")).alias(k) for k in LONG_KEYS]
        cells = F.array(
            *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        )
        parts.append(
            df.select(F.lit(name).alias("summary"), *keys, *also, F.explode(cells).alias("_m")).select(
                "summary", *LONG_KEYS, "_m.measure", "_m.value", *also
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[f.name for f in LONG_SCHEMA.fields], *also)
