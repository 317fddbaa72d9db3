"""Reading the landed report table and its companions from a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs so that Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.schema import COMPLETE_FILE_SUFFIX, LANDED_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def complete_only(landed: DataFrame) -> DataFrame:
    """Rows of completely landed files.

    A landed file is visible under its '.csv' name only once complete; rows
    that came from a '.tmp' companion are partial copies and are dropped.
    """
    return landed.filter(F.col("file_name").endswith(COMPLETE_FILE_SUFFIX))


def landed_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed report row, complete and partial files alike."""
    return read_table(spark, base_dir, "ae_reports").select(*LANDED_COLUMNS)


def reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows of complete files: the input of every summary."""
    return complete_only(landed_reports(spark, base_dir))


def drug_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "drug_catalog").select("drug_name", "drug_class", "manufacturer")


def correction_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "correction_requests").select("seq", "payload", "received_at")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines").select("file_name", "line_no", "line", "landed_at")
