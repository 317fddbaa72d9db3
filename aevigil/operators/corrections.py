"""Manual corrections: parse, route, validate and apply in bulk.

Requests arrive as ``(seq, payload)`` rows, ``seq`` giving request order. A
payload is a JSON object tagged by ``type``: ``risk`` sets a drug's custom
risk score, ``temporal`` sets both counters of a month. Members are read as
text (a JSON string's content or a number's literal) and checked with strict
shapes before any cast, so a bad request is rejected with a reason code and
never raises. Everything is a built-in Spark expression; the latest accepted
correction per key is found with ``max_by`` over ``seq``, an algebraic
aggregate that needs no sort of a key's requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aevigil.functions import is_decimal_text, is_integer_text, strip_space
from aevigil.operators.merge import keyed_upsert

PAYLOAD_FIELDS = (
    "type",
    "drug_name",
    "custom_risk_score",
    "report_month",
    "total_reports",
    "severe_reports",
)
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS])

ROUTES = ("risk", "temporal")
INVALID_TYPE = "invalid_type"
MISSING_FIELD = "missing_field"
NOT_NUMERIC = "not_numeric"
NOT_INTEGER = "not_integer"

# A JSON object and nothing else, with white space around it at most.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"
_STRICT_JSON = {"allowSingleQuotes": "false"}
# The parts of a JSON text: strings, numbers, words and punctuation.
_JSON_PARTS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[A-Za-z]+|[{}\[\],]'


def _number_literals(payload: Column) -> Column:
    """For each member, the literal text of its last value if that is a bare JSON number, else ''.

    Spark's JSON reader re-renders numbers it reads as text (1e1 becomes 10.0,
    10000000.0 becomes 1.0E7), so the literal is taken from the payload itself.
    One pass over its parts keeps the depth and the current member's name;
    only values directly in the outer object count, however deep others lie.
    """

    def step(seen: Column, part: Column) -> Column:
        depth, name = seen["depth"], seen["name"]
        first = F.substring(part, 1, 1)
        text = first == '"'
        own = (depth == 1) & (text | first.rlike("[-0-9A-Za-z]"))
        ends = part.isin("{", "}", "[", "]", ",")

        def literal(member: str) -> Column:
            value = F.when(first.rlike("[-0-9]"), part).otherwise("")
            return F.when(own & (name == f'"{member}"'), value).otherwise(seen[member]).alias(member)

        return F.struct(
            (depth + part.isin("{", "[").cast("int") - part.isin("}", "]").cast("int")).alias("depth"),
            F.when(ends & (depth <= 1), "").when(own & text & (name == ""), part).otherwise(name).alias("name"),
            *[literal(m) for m in PAYLOAD_FIELDS],
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("name"), *[F.lit("").alias(m) for m in PAYLOAD_FIELDS])
    return F.aggregate(F.regexp_extract_all(payload, F.lit(_JSON_PARTS), F.lit(0)), start, step)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds ``route`` ('risk', 'temporal' or 'invalid_type') and the members as text.

    A member's text is a JSON string's content or a number's literal; JSON
    null and absence are null.
    """
    # Read as the only element of an array, text after the object makes the whole unreadable.
    elements = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), _STRICT_JSON)
    parsed = F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))
    is_object = F.coalesce(F.col("payload").rlike(_OBJECT_SHAPE), F.lit(False))
    kind = parsed.getField("type")
    route = F.when(is_object & kind.isin(*ROUTES), kind).otherwise(F.lit(INVALID_TYPE))

    def member(f: str) -> Column:
        literal = F.col("_literals")[f]
        value = F.col("_parsed")[f]
        return F.when(value.isNotNull() & (literal != ""), literal).otherwise(value)

    read = requests.select("*", route.alias("route"), parsed.alias("_parsed"), _number_literals(F.col("payload")).alias("_literals"))
    return read.select(*requests.columns, "route", *[member(f).alias(f"_{f}") for f in PAYLOAD_FIELDS if f != "type"])


def route_corrections(requests: DataFrame) -> DataFrame:
    """One row per request: (seq, route)."""
    return parse_requests(requests).select("seq", "route")


def _risk_checks(parsed: DataFrame) -> DataFrame:
    name = strip_space(F.col("_drug_name"))
    score = strip_space(F.col("_custom_risk_score"))
    missing = name.isNull() | (name == "") | F.col("_custom_risk_score").isNull()
    numeric = is_decimal_text(score) & F.coalesce(F.abs(score.try_cast("double")) < float("inf"), F.lit(False))
    reason = F.when(missing, F.lit(MISSING_FIELD)).when(~numeric, F.lit(NOT_NUMERIC))
    ok = reason.isNull()
    return parsed.select(
        "seq",
        *[c for c in ("received_at",) if c in parsed.columns],
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok, name).alias("drug_name"),
        F.when(ok, score.cast("double")).alias("custom_risk_score"),
    )


def _temporal_checks(parsed: DataFrame) -> DataFrame:
    month = strip_space(F.col("_report_month"))
    total = strip_space(F.col("_total_reports"))
    severe = strip_space(F.col("_severe_reports"))
    missing = (
        month.isNull() | (month == "") | F.col("_total_reports").isNull() | F.col("_severe_reports").isNull()
    )
    total_n = F.when(is_integer_text(total), total.try_cast("long"))
    severe_n = F.when(is_integer_text(severe), severe.try_cast("long"))
    reason = F.when(missing, F.lit(MISSING_FIELD)).when(
        total_n.isNull() | severe_n.isNull(), F.lit(NOT_INTEGER)
    )
    ok = reason.isNull()
    return parsed.select(
        "seq",
        *[c for c in ("received_at",) if c in parsed.columns],
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok, month).alias("report_month"),
        F.when(ok, total_n).alias("total_reports"),
        F.when(ok, severe_n).alias("severe_reports"),
    )


def validate_risk_corrections(requests: DataFrame) -> DataFrame:
    """Risk requests: (seq, status, reason, drug_name, custom_risk_score).

    A blank or missing name or a missing score is 'missing_field'; a score that
    is not sign, digits and optional '.digits' is 'not_numeric'. Accepted rows
    carry the trimmed name (case kept) and the score.
    """
    parsed = parse_requests(requests).filter(F.col("route") == "risk")
    return _risk_checks(parsed).drop("received_at")


def validate_temporal_corrections(requests: DataFrame) -> DataFrame:
    """Monthly requests: (seq, status, reason, report_month, total_reports, severe_reports).

    A blank or missing month or a missing count is 'missing_field'; a count that
    is not sign and digits within bigint range is 'not_integer'.
    """
    parsed = parse_requests(requests).filter(F.col("route") == "temporal")
    return _temporal_checks(parsed).drop("received_at")


def accepted_risk_corrections(requests: DataFrame) -> DataFrame:
    """Accepted risk corrections with their receipt: (seq, received_at, drug_name, custom_risk_score)."""
    checked = _risk_checks(parse_requests(requests).filter(F.col("route") == "risk"))
    return checked.filter(F.col("status") == "accepted").drop("status", "reason")


def accepted_temporal_corrections(requests: DataFrame) -> DataFrame:
    """Accepted monthly corrections with their receipt: (seq, received_at, report_month, total_reports, severe_reports)."""
    checked = _temporal_checks(parse_requests(requests).filter(F.col("route") == "temporal"))
    return checked.filter(F.col("status") == "accepted").drop("status", "reason")


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every request with its route and outcome ('accepted' or a reason code).

    Keeps ``received_at`` when present. This is the audit table of the intake:
    rejected requests stay here with their reason and are never applied.
    """
    parsed = parse_requests(requests)
    risk = _risk_checks(parsed.filter(F.col("route") == "risk")).withColumn("route", F.lit("risk"))
    temporal = _temporal_checks(parsed.filter(F.col("route") == "temporal")).withColumn("route", F.lit("temporal"))
    keep = [c for c in ("received_at",) if c in requests.columns]
    invalid = parsed.filter(F.col("route") == INVALID_TYPE).select(
        "seq", *keep, F.lit("rejected").alias("status"), F.lit(INVALID_TYPE).alias("reason"), "route"
    )
    return risk.unionByName(temporal, allowMissingColumns=True).unionByName(invalid, allowMissingColumns=True)


def correction_reject_summary(requests: DataFrame) -> DataFrame:
    """Requests per (route, outcome): 'accepted' or the reason code."""
    classified = classify_requests(requests)
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return classified.groupBy("route", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))


def keep_rejected(validated: DataFrame, path: str) -> DataFrame:
    """Append rejected requests with their reason codes to the table at ``path``; return the accepted ones."""
    validated.filter(F.col("status") == "rejected").select("seq", "reason").write.mode("append").parquet(path)
    return validated.filter(F.col("status") == "accepted")


def latest_risk_corrections(validated: DataFrame) -> DataFrame:
    """Accepted risk corrections reduced to the largest seq per drug name."""
    return (
        validated.filter(F.col("status") == "accepted")
        .groupBy("drug_name")
        .agg(F.max_by("custom_risk_score", "seq").alias("custom_risk_score"), F.max("seq").alias("seq"))
    )


def latest_temporal_corrections(validated: DataFrame) -> DataFrame:
    """Accepted monthly corrections reduced to the largest seq per month text."""
    latest = (
        validated.filter(F.col("status") == "accepted")
        .groupBy("report_month")
        .agg(F.max_by(F.struct("total_reports", "severe_reports"), "seq").alias("_v"), F.max("seq").alias("seq"))
    )
    return latest.select("report_month", "_v.total_reports", "_v.severe_reports", "seq")


def apply_risk_corrections(risk_scores: DataFrame, validated: DataFrame) -> DataFrame:
    """Set ``custom_risk_score`` of corrected drugs; insert unknown drugs.

    A corrected drug keeps its other measures; a drug not yet in the table is
    inserted with them null. Names match exactly, and the null-name row is
    never corrected (accepted names are never blank).
    """
    latest = latest_risk_corrections(validated).select(
        "drug_name", F.col("custom_risk_score").alias("_corrected")
    )
    joined = risk_scores.join(latest, on="drug_name", how="full_outer")
    return joined.select(
        *[
            F.coalesce(F.col("_corrected"), F.col(c)).alias(c) if c == "custom_risk_score" else F.col(c)
            for c in risk_scores.columns
        ]
    )


def apply_temporal_corrections(monthly: DataFrame, validated: DataFrame) -> DataFrame:
    """Replace both counters of corrected months; insert months not present."""
    latest = latest_temporal_corrections(validated).select("report_month", "total_reports", "severe_reports")
    return keyed_upsert(monthly, latest, ["report_month"])
