"""Data-quality jobs over landed reports: quarantine, duplicates, catalog checks.

Also the per-value views of the date rules and predicates, which show how each
distinct raw value is interpreted by the batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevigil.functions import (
    hospital_ci,
    hospital_like,
    is_severe,
    month_key,
    parse_date_lenient,
    parse_date_strict,
    severe_flag,
    strip_space,
    utc_date,
    utc_month,
)
from aevigil.operators.repeats import with_repeats_marked
from aevigil.schema import COMPLETE_FILE_SUFFIX, REPORT_COLUMNS, SEVERE_LABELS

# Quarantine reasons, checked in this order; the first failure wins.
PARTIAL_FILE = "partial_file"
MISSING_ID = "missing_id"
BAD_DATE = "bad_date"
MISSING_DRUG = "missing_drug"
BAD_SCORE = "bad_score"

# Spaces removed from both ends of a drug name before comparing it with the
# catalog ignoring case: space, tab and no-break space.
_NAME_EDGES = " \t\xa0"


def filter_severe(reports: DataFrame, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """Reports whose severity is exactly one of the severe labels."""
    return reports.filter(is_severe("severity", labels)).select(
        "report_id", "drug_name", "adverse_event", "severity", "seriousness_score", "file_name"
    )


def date_parse_table(reports: DataFrame, strict: bool) -> DataFrame:
    """One row per distinct report_date with its parsed date under one rule."""
    parse = parse_date_strict if strict else parse_date_lenient
    return reports.select("report_date").distinct().select("report_date", parse("report_date").alias("parsed"))


def report_month_table(reports: DataFrame) -> DataFrame:
    """One row per distinct report_date with its batch and streaming month."""
    return (
        reports.select("report_date")
        .distinct()
        .select(
            "report_date",
            month_key(parse_date_lenient("report_date")).alias("month_lenient"),
            month_key(parse_date_strict("report_date")).alias("month_strict"),
        )
    )


def severe_flag_table(reports: DataFrame, labels: Sequence[str] = SEVERE_LABELS) -> DataFrame:
    """One row per distinct severity with its 0/1 severe flag."""
    return reports.select("severity").distinct().select("severity", severe_flag("severity", labels).alias("severe_flag"))


def hospital_filter_table(reports: DataFrame, case_insensitive: bool) -> DataFrame:
    """Per distinct outcome: whether the predicate keeps it, and how many rows have it."""
    pred = hospital_ci("outcome") if case_insensitive else hospital_like("outcome")
    return reports.groupBy("outcome").agg(F.count(F.lit(1)).alias("reports")).select(
        "outcome", pred.alias("kept"), "reports"
    )


def report_validation(landed: DataFrame) -> DataFrame:
    """Landed rows no summary can use correctly, with the first failing reason.

    Checks in order: partial file, missing id, date not ``yyyy-MM-dd``, missing
    or blank drug, score missing or outside 1-10. Passing rows are not output.
    """
    name_blank = F.col("drug_name").isNull() | (strip_space("drug_name") == "")
    score = F.col("seriousness_score")
    reason = (
        F.when(~F.col("file_name").endswith(COMPLETE_FILE_SUFFIX), F.lit(PARTIAL_FILE))
        .when(F.col("report_id").isNull(), F.lit(MISSING_ID))
        .when(parse_date_strict("report_date").isNull(), F.lit(BAD_DATE))
        .when(name_blank, F.lit(MISSING_DRUG))
        .when(score.isNull() | (score < 1) | (score > 10), F.lit(BAD_SCORE))
    )
    return (
        landed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("report_id", "file_name", "landed_at", "report_date", "drug_name", "seriousness_score", "reason")
    )


def valid_reports(landed: DataFrame) -> DataFrame:
    """The complement of ``report_validation``: rows that flow on unchanged."""
    score = F.col("seriousness_score")
    ok = (
        F.col("file_name").endswith(COMPLETE_FILE_SUFFIX)
        & F.col("report_id").isNotNull()
        & parse_date_strict("report_date").isNotNull()
        & F.col("drug_name").isNotNull()
        & (strip_space("drug_name") != "")
        & score.between(1, 10)
    )
    return landed.filter(F.coalesce(ok, F.lit(False)))


def quarantine_reports(landed: DataFrame, quarantine_path: str) -> DataFrame:
    """Append the failing rows, with their reason, to the quarantine table; return the valid rows.

    The valid rows are returned lazily and flow on unchanged to the summaries.
    """
    report_validation(landed).write.mode("append").parquet(quarantine_path)
    return valid_reports(landed)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Reports with exact repeats removed (all columns equal, nulls equal).

    A row whose report id occurs only once cannot repeat another row, so only
    the rows whose id may occur again, or is null, go through the
    de-duplicating shuffle; the others pass straight through.
    """
    marked = with_repeats_marked(reports, "report_id")
    single, several = (marked.where(c).drop("may_repeat") for c in ("NOT may_repeat", "may_repeat"))
    return single.unionByName(several.dropDuplicates())


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Report ids on more than one row: copies, distinct versions, files, first and last landing.

    Most ids occur once, so the ids that repeat are found first with a narrow
    count per id; only their rows (a semi-join) go through the per-version and
    per-file distinct counts. Those rows are collapsed to distinct (id, content, file)
    cells map-side before the per-id step, so exact double submissions shrink
    before any shuffle.
    """
    content = [c for c in REPORT_COLUMNS if c != "report_id"]
    with_id = reports.filter(F.col("report_id").isNotNull())
    repeated = with_id.groupBy("report_id").agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    # A plain semi-join: adaptive execution measures the repeated ids once
    # their aggregation has run and broadcasts them when they are few, so the
    # id count is not computed twice.
    rows = with_id.join(repeated.select("report_id"), "report_id", "left_semi")
    cells = rows.groupBy("report_id", *content, "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    per_id = cells.groupBy("report_id").agg(
        F.sum("n").alias("copies"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.count_distinct("file_name").alias("files"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    return per_id.select(
        "report_id",
        F.col("copies").cast("long").alias("copies"),
        F.col("versions").cast("long").alias("versions"),
        F.col("files").cast("long").alias("files"),
        "first_landed",
        "last_landed",
    )


def catalog_mismatch(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog drug with reports: rows whose class or maker disagrees with the catalog.

    Reports are counted by name, class and maker before the join, so a drug
    with very many reports brings only a few rows to it.
    """
    cat = catalog.select(
        "drug_name", F.col("drug_class").alias("cat_class"), F.col("manufacturer").alias("cat_maker")
    )
    counted = reports.groupBy("drug_name", "drug_class", "manufacturer").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(cat, "drug_name")
    differs_class = F.col("drug_class").isNotNull() & F.col("cat_class").isNotNull() & (F.col("drug_class") != F.col("cat_class"))
    differs_maker = (
        F.col("manufacturer").isNotNull() & F.col("cat_maker").isNotNull() & (F.col("manufacturer") != F.col("cat_maker"))
    )
    return joined.groupBy("drug_name").agg(
        F.sum("n").alias("reports"),
        F.sum(F.when(differs_class, F.col("n")).otherwise(0)).alias("class_conflicts"),
        F.sum(F.when(differs_maker, F.col("n")).otherwise(0)).alias("maker_conflicts"),
    )


def unknown_drugs(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report drug names not in the catalog, and the catalog name they spell, if any.

    Names are counted first, so the catalog join sees one row per distinct
    name. A variant matches a catalog name after trimming spaces, tabs and
    no-break spaces and ignoring case on both sides.
    """
    names = reports.filter(F.col("drug_name").isNotNull()).groupBy("drug_name").agg(F.count(F.lit(1)).alias("reports"))
    def norm(c: str) -> F.Column:
        return F.lower(F.btrim(F.col(c), F.lit(_NAME_EDGES)))

    unknown = names.join(catalog.select("drug_name"), "drug_name", "left_anti")
    canon = catalog.select(norm("drug_name").alias("_norm"), F.col("drug_name").alias("catalog_name"))
    canon = canon.groupBy("_norm").agg(F.min("catalog_name").alias("catalog_name"))
    return unknown.withColumn("_norm", norm("drug_name")).join(canon, "_norm", "left").select(
        "drug_name", F.col("reports").cast("long").alias("reports"), "catalog_name"
    )


def late_report_profile(reports: DataFrame) -> DataFrame:
    """Per UTC landing month: rows, strictly dated rows, rows for earlier months, max lag in days."""
    parsed = parse_date_strict("report_date")
    landing_month = utc_month("landed_at")
    return (
        reports.select(
            landing_month.alias("landing_month"),
            parsed.alias("_d"),
            utc_date("landed_at").alias("_landed_day"),
        )
        .groupBy("landing_month")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count("_d").alias("dated"),
            F.count(F.when(month_key(F.col("_d")) < F.col("landing_month"), 1)).alias("late_reports"),
            F.max(F.datediff(F.col("_landed_day"), F.col("_d"))).cast("int").alias("max_lag_days"),
        )
    )
