"""Report layout, summary table definitions and the fixed labels they use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The twelve report columns, in the order every landed CSV file uses.
REPORT_COLUMNS = [
    "report_id",
    "report_date",
    "drug_name",
    "drug_class",
    "adverse_event",
    "severity",
    "outcome",
    "age_group",
    "country",
    "manufacturer",
    "source_type",
    "seriousness_score",
]

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in REPORT_COLUMNS[:-1]]
    + [T.StructField("seriousness_score", T.IntegerType(), True)]
)

# Landed report table: the report layout plus where and when it landed.
LANDED_COLUMNS = REPORT_COLUMNS + ["file_name", "landed_at"]

# Severity labels counted as severe. Matching is exact: case and white space
# matter, and 'Critical' is deliberately not one of them.
SEVERE_LABELS = ("Severe", "High", "Grave")

# Substrings of the outcome that mark a hospitalization in the batch job
# (matched as written) and in the streaming job (matched after lower-casing).
HOSPITAL_LIKE_TERMS = ("Hospital", "hospital")
HOSPITAL_CI_TERM = "hospital"

# Suffix of a completely landed report file; '.tmp' companions are partial.
COMPLETE_FILE_SUFFIX = ".csv"


@dataclass(frozen=True)
class Summary:
    """A stored summary table: its key columns and measure columns."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, T.DataType], ...]
    rank_by: str

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + [m for m, _ in self.measures]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType(), True) for k in self.keys]
            + [T.StructField(m, t, True) for m, t in self.measures]
        )


_L = T.LongType()
_D = T.DoubleType()

# The seven summary tables as the batch job publishes them.
BATCH_SUMMARIES: dict[str, Summary] = {
    s.name: s
    for s in [
        Summary("top_reported_drugs", ("drug_name",), (("total_reports", _L),), "total_reports"),
        Summary("severe_reported_drugs", ("drug_name",), (("severe_reports", _L),), "severe_reports"),
        Summary("frequent_adverse_events", ("adverse_event",), (("event_count", _L),), "event_count"),
        Summary(
            "severe_adverse_events",
            ("adverse_event",),
            (("avg_seriousness_score", _D),),
            "avg_seriousness_score",
        ),
        Summary(
            "temporal_analysis",
            ("report_month",),
            (("total_reports", _L), ("severe_reports", _L)),
            "report_month",
        ),
        Summary(
            "drug_risk_scores",
            ("drug_name",),
            (("total_reports", _L), ("avg_seriousness", _D), ("custom_risk_score", _D)),
            "custom_risk_score",
        ),
        Summary(
            "hospitalization_signals",
            ("drug_name", "adverse_event"),
            (("hospitalization_count", _L),),
            "hospitalization_count",
        ),
    ]
}

# The same seven tables as the streaming job keeps them: the two mean tables
# also carry the mergeable count and score sum.
STREAM_SUMMARIES: dict[str, Summary] = dict(BATCH_SUMMARIES)
STREAM_SUMMARIES["severe_adverse_events"] = Summary(
    "severe_adverse_events",
    ("adverse_event",),
    (("report_count", _L), ("seriousness_sum", _D), ("avg_seriousness_score", _D)),
    "avg_seriousness_score",
)
STREAM_SUMMARIES["drug_risk_scores"] = Summary(
    "drug_risk_scores",
    ("drug_name",),
    (
        ("total_reports", _L),
        ("seriousness_sum", _D),
        ("avg_seriousness", _D),
        ("custom_risk_score", _D),
    ),
    "custom_risk_score",
)

SUMMARY_NAMES = list(BATCH_SUMMARIES)

# Long form shared by publishing, streaming and correction outputs.
LONG_KEYS = ("drug_name", "adverse_event", "report_month")
LONG_SCHEMA = T.StructType(
    [
        T.StructField("summary", T.StringType(), True),
        T.StructField("drug_name", T.StringType(), True),
        T.StructField("adverse_event", T.StringType(), True),
        T.StructField("report_month", T.StringType(), True),
        T.StructField("measure", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)
