"""Feed jobs over the landed feed lines, each taking (spark, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aevigil.schema import REPORT_COLUMNS
from aevigil.session import new_work_dir
from aevigil.sources import feed, tables


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed feed files into a new report table and its quarantine table; return the report table."""
    work = new_work_dir(spark, "feed-ingest")
    feed.ingest_feed(tables.feed_lines(spark, base_dir), f"{work}/reports", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/reports").select("file_name", "line_no", *REPORT_COLUMNS)


def feed_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the landed feed files that the ingest quarantines, with reasons."""
    return feed.rejected_lines(tables.feed_lines(spark, base_dir))
