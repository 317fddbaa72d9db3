"""Ranked views over summary tables: top-k lists, full rankings, the timeline.

Ordering rule everywhere: the measure descending with null measures last, then
the keys ascending with null keys first, so ties never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevigil.functions import month_key, parse_date_lenient, signal_label
from aevigil.session import checkpoint_root


def rank_order(measure: str | None, keys: Sequence[str], ascending: bool = False) -> list[Column]:
    """Sort columns: measure (desc, nulls last unless ascending) then keys (nulls first)."""
    cols: list[Column] = []
    if measure is not None:
        cols.append(F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last())
    cols.extend(F.col(k).asc_nulls_first() for k in keys)
    return cols


def top_k(summary: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows by the ranking rule, with ``rank`` 1..k.

    Spark plans sort + limit as a per-partition top-k (TakeOrderedAndProject),
    so only k rows per task reach the final merge; the window that numbers
    them sees at most k rows.
    """
    order = rank_order(measure, keys)
    top = summary.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in summary.columns])


def rank_all(summary: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``summary`` by ``order`` without a single-task window.

    The rows are range-partitioned and sorted by ``order``. Within a sorted
    partition ``monotonically_increasing_id`` counts rows in order, and a
    per-partition offset table (one row per partition, so bounded by the
    partition count and safe to broadcast) turns local numbers into global
    positions. The numbered rows are checkpointed to the shared checkpoint
    folder so that the offsets and the rows come from one materialization.
    The whole table never passes through one task.
    """
    checkpoint_root(summary.sparkSession)
    sorted_rows = (
        summary.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .select(rank_col, *summary.columns)
    )


def ranked_summary(summary: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Whole summary in ranking order with its 1-based position ``rank``."""
    return rank_all(summary, rank_order(measure, keys))


def monthly_timeline(monthly: DataFrame, k: int | None = None) -> DataFrame:
    """Every month oldest first (null month first), ``rank`` 1..n; optional first k."""
    order = [F.col("report_month").asc_nulls_first()]
    if k is not None:
        top = monthly.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
            "rank", *monthly.columns
        )
    ranked = rank_all(monthly, order)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def signal_labels(signals: DataFrame) -> DataFrame:
    """Adds the display label 'drug • event' to each hospitalization signal."""
    return signals.select(
        "drug_name",
        "adverse_event",
        signal_label("drug_name", "adverse_event").alias("label"),
        "hospitalization_count",
    )


def json_records(view: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("rank",)) -> DataFrame:
    """One JSON object per row holding ``fields``; nulls are written as JSON null."""
    record = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return view.select(*keep, record.alias("record"))


def write_json_records(view: DataFrame, path: str) -> None:
    """Write a view as JSON lines, one object per row, null fields written out."""
    view.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def report_preview(reports: DataFrame, n: int = 5) -> DataFrame:
    """A quick look at ``n`` normalized reports: parsed date and its month."""
    parsed = parse_date_lenient("report_date")
    return reports.limit(n).select(
        "report_id",
        parsed.alias("report_date"),
        "drug_name",
        "adverse_event",
        "severity",
        "outcome",
        "seriousness_score",
        month_key(parsed).alias("report_month"),
    )
