"""Ingest of the second report feed: landed CSV files given as numbered lines.

Files of this feed may carry a byte-order mark, '\\r' line ends, a header in
another column order, no header at all, or lines with the wrong number of
fields. Each file's first line is a header when it names the twelve report
columns in some order; fields then bind by those names, otherwise by the
table order. A data line is accepted when it has exactly twelve fields and a
score that is empty or an integer; every other non-empty data line is
quarantined with its reason. All parsing runs in Spark's own CSV parser
(``from_csv``) and regular expressions, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aevigil.schema import REPORT_COLUMNS
from aevigil.sources.csv_files import score_from_text
from aevigil.sources.fs import exists

FIELD_COUNT = "field_count"
BAD_SCORE = "bad_score"

# Types that a scanned text column may turn out to have, in order of preference.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")
# Casts also take a date with a time after it for a date, and a date alone for a timestamp.
_DATE_SHAPE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"
# Texts that a cast may take. It raises and catches an error inside for any other, which takes far longer than this look.
_EDGE = r"[\x00-\x20\x7F]*"
_NUMBER_SHAPE = rf"^{_EDGE}[+-]?[0-9]+{_EDGE}$"
_DOUBLE_SHAPE = (
    rf"^{_EDGE}[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    rf"|0[xX][0-9a-fA-F.]+[pP][+-]?[0-9]+[fFdD]?|(?i:nan|inf|infinity)){_EDGE}$"
)
_BOOLEAN_SHAPE = rf"^{_EDGE}(?i:t|true|y|yes|1|f|false|n|no|0){_EDGE}$"
_WHOLE_VALUE = {
    "int": lambda text: text.rlike(_NUMBER_SHAPE),
    "bigint": lambda text: text.rlike(_NUMBER_SHAPE),
    "boolean": lambda text: text.rlike(_BOOLEAN_SHAPE),
    "double": lambda text: text.rlike(_DOUBLE_SHAPE),
    "date": lambda text: text.rlike(_DATE_SHAPE),
    "timestamp": lambda text: ~text.rlike(_DATE_SHAPE),
}

_N = len(REPORT_COLUMNS)
_FIELDS_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(_N)])
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}
# A quoted CSV value, with doubled quotes inside it.
_QUOTED = r'"[^"]*(?:""[^"]*)*"'


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a leading byte-order mark and a trailing '\\r' from each line."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    return lines.withColumn("text", text)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    unquoted = F.regexp_replace(text, _QUOTED, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def is_header(text: Column) -> Column:
    """Whether a line names the twelve report columns in some order."""
    return F.array_sort(F.split(text, ",")) == F.array_sort(F.array(*[F.lit(c) for c in REPORT_COLUMNS]))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the position of each report column named by its header line, if any.

    One row per file whose line 1 names the twelve report columns in some
    order, with ``pos_<column>`` the 0-based field index of that column.
    """
    first = lines.filter((F.col("line_no") == 1) & is_header(F.col("text")))
    return first.select("file_name", F.split("text", ",").alias("names")).dropDuplicates(["file_name"]).select(
        "file_name",
        *[(F.array_position(F.col("names"), c) - 1).cast("int").alias(f"pos_{c}") for c in REPORT_COLUMNS],
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: header, empty, accepted report or quarantined.

    Adds ``kind`` ('header', 'empty', 'report' or 'rejected'), ``reason`` for
    rejected lines and the twelve bound report fields (score as text) for the
    others. The header table has one row per file.
    """
    cleaned = clean_lines(lines)
    headers = file_headers(cleaned)
    joined = cleaned.join(headers, "file_name", "left")
    has_header = F.col(f"pos_{REPORT_COLUMNS[0]}").isNotNull()
    # Parse each line once into an array of twelve fields; the binding step
    # below only indexes into it.
    parsed = joined.withColumn(
        "_fields",
        F.from_csv(F.col("text"), _FIELDS_SCHEMA.simpleString(), _CSV_OPTIONS),
    ).withColumn("_fields", F.array(*[F.col("_fields").getField(f"f{i}") for i in range(_N)]))
    bound = [
        F.when(has_header, F.element_at(F.col("_fields"), F.col(f"pos_{c}") + 1)).otherwise(F.col("_fields").getItem(i)).alias(c)
        for i, c in enumerate(REPORT_COLUMNS)
    ]
    staged = parsed.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        "text",
        has_header.alias("_has_header"),
        field_count(F.col("text")).alias("_fields_n"),
        *bound,
    )
    score = F.col("seriousness_score")
    score_ok = score.isNull() | (score == "") | score_from_text(score).isNotNull()
    kind = (
        F.when((F.col("line_no") == 1) & F.col("_has_header"), F.lit("header"))
        .when(F.col("text") == "", F.lit("empty"))
        .when((F.col("_fields_n") != _N) | ~score_ok, F.lit("rejected"))
        .otherwise(F.lit("report"))
    )
    reason = F.when(kind == "rejected", F.when(F.col("_fields_n") != _N, F.lit(FIELD_COUNT)).otherwise(F.lit(BAD_SCORE)))
    classified = staged.withColumn("kind", kind).withColumn("reason", reason)
    # Emit each classified line through a one-row generator. Filters on the
    # result (accepted or rejected lines) then stay above it instead of being
    # pushed into the parsing projection, where the optimizer would inline the
    # CSV parse into the predicate once per referenced field.
    return classified.select(F.inline(F.array(F.struct(*classified.columns))))


def accepted_reports(lines: DataFrame) -> DataFrame:
    """Accepted data lines as typed reports, keyed by (file_name, line_no)."""
    parsed = parse_feed_lines(lines).filter(F.col("kind") == "report")
    return parsed.select(
        "file_name",
        "line_no",
        *REPORT_COLUMNS[:-1],
        score_from_text(F.col("seriousness_score")).alias("seriousness_score"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: (file_name, line_no, reason, line) with the original text."""
    return parse_feed_lines(lines).filter(F.col("kind") == "rejected").select("file_name", "line_no", "reason", "line")


def _not_in_table(lines: DataFrame, path: str) -> DataFrame:
    """The lines that the table at ``path`` does not hold yet."""
    spark = lines.sparkSession
    if not exists(spark, path):
        return lines
    done = spark.read.schema("file_name string, line_no int").parquet(path)
    return lines.join(done, ["file_name", "line_no"], "left_anti").select(*lines.columns)


def ingest_feed(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Append accepted reports to the report table and rejected lines to the quarantine table.

    Both keep the file name, line number and landing time. A line that a table
    already has is not appended to it again, so a run that broke off at any
    point, even with a file's lines appended in part, can be repeated: it adds
    what is missing and no row twice.
    """
    parsed = parse_feed_lines(lines).cache()
    good = parsed.filter(F.col("kind") == "report").select(
        *REPORT_COLUMNS[:-1],
        score_from_text(F.col("seriousness_score")).alias("seriousness_score"),
        "file_name",
        "landed_at",
        "line_no",
    )
    bad = parsed.filter(F.col("kind") == "rejected").select("file_name", "line_no", "reason", "line", "landed_at")
    for rows, path in ((good, reports_path), (bad, quarantine_path)):
        _not_in_table(rows, path).write.mode("append").parquet(path)
    parsed.unpersist()


def infer_types(rows: DataFrame) -> DataFrame:
    """Give every text column the first inferred type that all its values have; otherwise it stays text.

    A column that mixes dates with timestamps stays text, as either type would change some of its values.
    """

    def fits(c: str, kind: str) -> Column:
        whole = _WHOLE_VALUE.get(kind, lambda text: F.lit(True))(F.col(c))
        return F.every(F.col(c).isNull() | (whole & F.col(c).try_cast(kind).isNotNull())) & (F.count(c) > 0)

    found = rows.agg(*[fits(c, kind).alias(f"{c} {kind}") for c in rows.columns for kind in INFERRED_TYPES]).first()
    chosen = {c: next((kind for kind in INFERRED_TYPES if found[f"{c} {kind}"]), "string") for c in rows.columns}
    return rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in chosen.items()])


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the '.csv' files in a folder, bound by each file's own header, with inferred column types.

    Files may order their columns differently. One without a header has them in
    table order, and its first line is data. Missing fields are null and extra
    fields are dropped.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
    lines = clean_lines(lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
    # Only a header spells all column names, so it is known without counting lines.
    lines = lines.withColumn("line_no", F.when(is_header(F.col("text")), 1)).withColumn("landed_at", F.lit(None).cast("timestamp"))
    return infer_types(parse_feed_lines(lines).filter(F.col("kind").isin("report", "rejected")).select(*REPORT_COLUMNS))
