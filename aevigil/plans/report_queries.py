"""Report-table jobs: each takes a SparkSession and a table folder and returns a DataFrame.

The folder holds one Parquet dataset per table (``ae_reports.parquet``,
``drug_catalog.parquet``, ...). Summaries read only complete landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aevigil.operators import alarms, cases, history, quality, shrunken, summaries, views
from aevigil.session import new_work_dir
from aevigil.sources import tables

TOP_K = 10
BATCH_REPORT_SIGNALS_K = 15
CONSOLE_MONTHS = 12


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.reports(spark, base_dir)


# -- summaries (batch definitions) -------------------------------------------------


def drug_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per drug, the volume behind the top reported drugs table."""
    return summaries.drug_report_counts(_reports(spark, base_dir))


def drug_severe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severe reports per drug; drugs with no severe row are absent."""
    return summaries.drug_severe_counts(_reports(spark, base_dir))


def event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per adverse event."""
    return summaries.event_counts(_reports(spark, base_dir))


def event_avg_seriousness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch mean seriousness per adverse event."""
    return summaries.event_avg_seriousness(_reports(spark, base_dir))


def monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and severe reports per batch month."""
    return summaries.monthly_counts(_reports(spark, base_dir), summaries.BATCH)


def drug_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch risk table: count, mean score and count × mean per drug."""
    return summaries.drug_risk_scores(_reports(spark, base_dir))


def hospitalization_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitalizations per (drug, event) under the batch predicate."""
    return summaries.hospitalization_signals(_reports(spark, base_dir), summaries.BATCH)


def event_score_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable count and score sum per event."""
    return summaries.event_score_partials(_reports(spark, base_dir))


def drug_score_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable count and score sum per drug."""
    return summaries.drug_score_partials(_reports(spark, base_dir))


def drug_risk_scores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming risk table over all reports (what the stream converges to)."""
    return summaries.drug_risk_scores_stream(_reports(spark, base_dir))


def event_seriousness_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming event seriousness table over all reports."""
    return summaries.event_seriousness_stream(_reports(spark, base_dir))


def hospitalization_signals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitalizations per pair under the case-insensitive streaming predicate."""
    return summaries.hospitalization_signals(_reports(spark, base_dir), summaries.STREAM)


def drug_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, severe and hospital counts for every (drug, event) pair."""
    return summaries.drug_event_counts(_reports(spark, base_dir))


def drug_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly total and severe reports per drug."""
    return summaries.drug_monthly_counts(_reports(spark, base_dir))


def event_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report count and mean score per event."""
    return summaries.event_monthly_counts(_reports(spark, base_dir))


def hospitalization_rate_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each drug's reports with a hospital outcome."""
    return summaries.hospitalization_rate_by_drug(_reports(spark, base_dir))


def approx_distinct_reports_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct report ids per drug."""
    return summaries.approx_distinct_reports_by_drug(_reports(spark, base_dir))


def approx_score_quantiles_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile score per event."""
    return summaries.approx_score_quantiles_by_event(_reports(spark, base_dir))


# -- ranked views ------------------------------------------------------------------


def top_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten drugs with the highest batch risk score."""
    return views.top_k(drug_risk_scores(spark, base_dir), "custom_risk_score", ["drug_name"], TOP_K)


def top_reported_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten drugs with the most reports."""
    return views.top_k(drug_report_counts(spark, base_dir), "total_reports", ["drug_name"], TOP_K)


def top_severe_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten drugs with the most severe reports."""
    return views.top_k(drug_severe_counts(spark, base_dir), "severe_reports", ["drug_name"], TOP_K)


def top_frequent_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most reported adverse events."""
    return views.top_k(event_counts(spark, base_dir), "event_count", ["adverse_event"], TOP_K)


def top_severe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten events with the highest mean seriousness, no minimum count."""
    return views.top_k(event_avg_seriousness(spark, base_dir), "avg_seriousness_score", ["adverse_event"], TOP_K)


def top_hospitalization_signals(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Pairs with the most hospitalizations (10 on the dashboard, 15 in the batch report)."""
    return views.top_k(
        hospitalization_signals(spark, base_dir), "hospitalization_count", ["drug_name", "adverse_event"], k
    )


def monthly_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month oldest first with its position (the console shows ranks 1-12)."""
    return views.monthly_timeline(monthly_counts(spark, base_dir))


def ranked_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole batch risk table in ranking order with positions."""
    return views.ranked_summary(drug_risk_scores(spark, base_dir), "custom_risk_score", ["drug_name"])


def signal_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitalization signals with their 'drug • event' display label."""
    return views.signal_labels(hospitalization_signals(spark, base_dir))


def report_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five normalized reports as a quick look at loaded data."""
    return views.report_preview(_reports(spark, base_dir))


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top risk view as JSON records, nulls written out."""
    return views.json_records(
        top_risk_scores(spark, base_dir),
        ["drug_name", "total_reports", "avg_seriousness", "custom_risk_score"],
    )


# -- rules and predicates, per distinct value ---------------------------------------------


def parse_date_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct report_date with its batch-rule date."""
    return quality.date_parse_table(_reports(spark, base_dir), strict=False)


def parse_date_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct report_date with its streaming-rule date."""
    return quality.date_parse_table(_reports(spark, base_dir), strict=True)


def report_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct report_date with its batch and streaming month keys."""
    return quality.report_month_table(_reports(spark, base_dir))


def severe_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct severity with its 0/1 severe flag."""
    return quality.severe_flag_table(_reports(spark, base_dir))


def filter_severe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with an exact severe label."""
    return quality.filter_severe(_reports(spark, base_dir))


def filter_hospital_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outcome, whether the batch predicate keeps it, and its row count."""
    return quality.hospital_filter_table(_reports(spark, base_dir), case_insensitive=False)


def filter_hospital_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outcome, whether the streaming predicate keeps it, and its row count."""
    return quality.hospital_filter_table(_reports(spark, base_dir), case_insensitive=True)


# -- data quality ----------------------------------------------------------------------


def report_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write landed rows that fail a check to a new quarantine table, and return it."""
    path = new_work_dir(spark, "quarantine")
    quality.quarantine_reports(tables.landed_reports(spark, base_dir), path)
    return spark.read.parquet(path)


def duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report ids submitted more than once."""
    return quality.duplicate_reports(_reports(spark, base_dir))


def distinct_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports without exact repeats."""
    return quality.distinct_reports(_reports(spark, base_dir))


def catalog_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog drug, reports disagreeing with its class or manufacturer."""
    return quality.catalog_mismatch(_reports(spark, base_dir), tables.drug_catalog(spark, base_dir))


def unknown_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug names not in the catalog, with the catalog name they vary from."""
    return quality.unknown_drugs(_reports(spark, base_dir), tables.drug_catalog(spark, base_dir))


def late_report_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing month, how many reports arrive late and how late."""
    return quality.late_report_profile(_reports(spark, base_dir))


# -- cases -------------------------------------------------------------------------


def current_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean case table: every report in its newest version, with uniform names."""
    return cases.current_cases(_reports(spark, base_dir), tables.drug_catalog(spark, base_dir))


def disproportionality_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug and event pairs with their reporting ratios, and whether they are a safety signal."""
    return cases.disproportionality_signals(current_cases(spark, base_dir))


def shrunken_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drug and event pairs with a signal score that few cases can't inflate."""
    return shrunken.shrunken_signals(current_cases(spark, base_dir))


def monthly_signal_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running score for every drug and event pair and month, and whether it calls for an alarm."""
    return alarms.monthly_signal_alarms(current_cases(spark, base_dir))


# -- time --------------------------------------------------------------------------


def monthly_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of each month so far, and how many to expect once its late reports have landed."""
    return alarms.monthly_nowcast(_reports(spark, base_dir))


def summary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that a streaming summary ever showed, with the days on which it held."""
    return history.summary_history(_reports(spark, base_dir))
