"""Grouped summaries of adverse-event reports.

Every function takes report rows (already limited to complete files) and
returns one keyed summary. Counts count non-null ``report_id`` values and keep
repeated rows; null keys form their own group and keys are never trimmed or
case-folded. All aggregates are algebraic (count, sum, avg, max), so Spark
splits them into a map-side partial and a final step: a drug that holds a
large share of all rows reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aevigil.functions import (
    hospital_ci,
    hospital_like,
    is_severe,
    month_key,
    parse_date_lenient,
    parse_date_strict,
)
from aevigil.schema import SEVERE_LABELS

# Date rule and hospitalization predicate of each job variant.
BATCH = "batch"
STREAM = "stream"


def n_reports() -> Column:
    """Number of rows with a report id; repeats count, null ids do not."""
    return F.count("report_id")


def score_sum() -> Column:
    """Sum of non-null scores as a double, 0 when there is none."""
    return F.coalesce(F.sum("seriousness_score").cast("double"), F.lit(0.0))


def month_column(variant: str = BATCH) -> Column:
    """``yyyy-MM`` month of ``report_date`` under the variant's date rule."""
    parse = parse_date_lenient if variant == BATCH else parse_date_strict
    return month_key(parse("report_date"))


def normalize_reports(reports: DataFrame, variant: str = BATCH) -> DataFrame:
    """Reports with ``report_date`` parsed to a date and ``report_month`` added.

    The batch variant parses leniently, the streaming variant strictly; a date
    that cannot be read becomes null and falls into the null month.
    """
    parse = parse_date_lenient if variant == BATCH else parse_date_strict
    parsed = parse("report_date")
    return reports.withColumn("report_date", parsed).withColumn("report_month", month_key(F.col("report_date")))


def hospital_predicate(variant: str = BATCH) -> Column:
    return hospital_like("outcome") if variant == BATCH else hospital_ci("outcome")


def guarded_mean(total: Column, count: Column) -> Column:
    """total / count, and 0.0 when the count is 0 (the streaming mean)."""
    return F.when(count == 0, F.lit(0.0)).otherwise(total.cast("double") / count)


def drug_report_counts(reports: DataFrame) -> DataFrame:
    """Reports per drug: (drug_name, total_reports)."""
    return reports.groupBy("drug_name").agg(n_reports().alias("total_reports"))


def drug_severe_counts(reports: DataFrame, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """Severe reports per drug; a drug without a severe row is absent."""
    return (
        reports.filter(is_severe("severity", labels))
        .groupBy("drug_name")
        .agg(n_reports().alias("severe_reports"))
    )


def event_counts(reports: DataFrame) -> DataFrame:
    """Reports per adverse event: (adverse_event, event_count)."""
    return reports.groupBy("adverse_event").agg(n_reports().alias("event_count"))


def event_avg_seriousness(reports: DataFrame) -> DataFrame:
    """Batch mean score per event over all its rows, null when it has no score."""
    return reports.groupBy("adverse_event").agg(F.avg("seriousness_score").alias("avg_seriousness_score"))


def monthly_counts(
    reports: DataFrame, variant: str = BATCH, labels: Sequence[str] = SEVERE_LABELS
) -> DataFrame:
    """Total and severe reports per month.

    The severe count counts every severe row whatever its id, so it can exceed
    the total. Months without reports are absent; the unparsable month is null.
    """
    return (
        reports.withColumn("report_month", month_column(variant))
        .groupBy("report_month")
        .agg(
            n_reports().alias("total_reports"),
            F.sum(F.when(is_severe("severity", labels), 1).otherwise(0)).cast("long").alias("severe_reports"),
        )
    )


def drug_risk_scores(reports: DataFrame) -> DataFrame:
    """Batch risk table: count × mean score per drug, in that order of operations."""
    return (
        reports.groupBy("drug_name")
        .agg(n_reports().alias("total_reports"), F.avg("seriousness_score").alias("avg_seriousness"))
        .withColumn("custom_risk_score", F.col("total_reports").cast("double") * F.col("avg_seriousness"))
    )


def hospitalization_signals(reports: DataFrame, variant: str = BATCH) -> DataFrame:
    """Hospitalizations per (drug, event) pair: a plain count, no threshold."""
    return (
        reports.filter(hospital_predicate(variant))
        .groupBy("drug_name", "adverse_event")
        .agg(n_reports().alias("hospitalization_count"))
    )


def event_score_partials(reports: DataFrame) -> DataFrame:
    """Mergeable (report_count, seriousness_sum) per event."""
    return reports.groupBy("adverse_event").agg(
        n_reports().alias("report_count"), score_sum().alias("seriousness_sum")
    )


def drug_score_partials(reports: DataFrame) -> DataFrame:
    """Mergeable (total_reports, seriousness_sum) per drug."""
    return reports.groupBy("drug_name").agg(n_reports().alias("total_reports"), score_sum().alias("seriousness_sum"))


def drug_risk_scores_stream(reports: DataFrame) -> DataFrame:
    """Streaming risk table: mean = score sum / report count (0.0 when 0)."""
    return (
        drug_score_partials(reports)
        .withColumn("avg_seriousness", guarded_mean(F.col("seriousness_sum"), F.col("total_reports")))
        .withColumn("custom_risk_score", F.col("total_reports").cast("double") * F.col("avg_seriousness"))
    )


def event_seriousness_stream(reports: DataFrame) -> DataFrame:
    """Streaming event table: mean = score sum / report count (0.0 when 0)."""
    return event_score_partials(reports).withColumn(
        "avg_seriousness_score", guarded_mean(F.col("seriousness_sum"), F.col("report_count"))
    )


def drug_event_counts(reports: DataFrame, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """Full (drug, event) matrix: total, severe and batch-hospital report counts."""
    has_id = F.col("report_id").isNotNull()
    return reports.groupBy("drug_name", "adverse_event").agg(
        n_reports().alias("total_reports"),
        F.count(F.when(has_id & is_severe("severity", labels), 1)).alias("severe_reports"),
        F.count(F.when(has_id & hospital_like("outcome"), 1)).alias("hospital_reports"),
    )


def drug_monthly_counts(reports: DataFrame, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """Per drug and batch month: total reports and severe rows."""
    return (
        reports.withColumn("report_month", month_column(BATCH))
        .groupBy("drug_name", "report_month")
        .agg(
            n_reports().alias("total_reports"),
            F.count(F.when(is_severe("severity", labels), 1)).alias("severe_reports"),
        )
    )


def event_monthly_counts(reports: DataFrame) -> DataFrame:
    """Per event and batch month: report count and mean score."""
    return (
        reports.withColumn("report_month", month_column(BATCH))
        .groupBy("adverse_event", "report_month")
        .agg(n_reports().alias("event_count"), F.avg("seriousness_score").alias("avg_seriousness_score"))
    )


def hospitalization_rate_by_drug(reports: DataFrame) -> DataFrame:
    """Share of a drug's reports with a hospital outcome (streaming predicate)."""
    has_id = F.col("report_id").isNotNull()
    return (
        reports.groupBy("drug_name")
        .agg(
            n_reports().alias("total_reports"),
            F.count(F.when(has_id & hospital_ci("outcome"), 1)).alias("hospital_reports"),
        )
        .withColumn(
            "hospital_rate",
            F.when(F.col("total_reports") == 0, F.lit(None).cast("double")).otherwise(
                F.col("hospital_reports").cast("double") / F.col("total_reports")
            ),
        )
    )


def approx_distinct_reports_by_drug(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct report ids per drug.

    The sketch is mergeable, so the hot drug costs one small register array per
    task instead of a set of its ids. ``rsd`` is the relative standard error.
    """
    return reports.groupBy("drug_name").agg(
        F.approx_count_distinct("report_id", rsd).alias("distinct_reports")
    )


def approx_score_quantiles_by_event(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the score per event.

    Uses Spark's mergeable quantile summary (relative rank error 1/accuracy);
    events without any score are absent.
    """
    return (
        reports.filter(F.col("seriousness_score").isNotNull())
        .groupBy("adverse_event")
        .agg(
            F.count("seriousness_score").alias("n"),
            F.percentile_approx("seriousness_score", 0.5, accuracy).alias("p50"),
            F.percentile_approx("seriousness_score", 0.9, accuracy).alias("p90"),
        )
    )
