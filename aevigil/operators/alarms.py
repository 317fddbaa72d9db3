"""Monthly monitoring: alarms for pairs reported too often, and counts still to come for recent months."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aevigil.functions.dates import month_key, parse_date_strict, utc_month
from aevigil.session import checkpoint_root

#: An alarm is raised from this score on.
ALARM_SCORE = 5.0


def monthly_signal_alarms(cases: DataFrame) -> DataFrame:
    """A running score for every drug and event pair, and whether it calls for an alarm.

    The score is a cumulative sum test for reports at twice the expected rate.
    Each month adds the pair's cases times ln 2 and takes off the cases that the
    drug's and the event's numbers lead to expect; the score never falls below
    zero. With S the plain running sum, that score is S less the lowest S so
    far (zero at most), so it comes from two window functions instead of a walk
    through the months. Months in which the drug has no case change nothing.
    The cases are counted once, and everything else starts from these counts.
    """
    checkpoint_root(cases.sparkSession)
    dated = cases.where("drug_name IS NOT NULL AND adverse_event IS NOT NULL AND report_date IS NOT NULL")
    counted = dated.groupBy("drug_name", "adverse_event", month_key(F.col("report_date")).alias("report_month")).agg(F.count(F.lit(1)).alias("cases")).checkpoint()
    # One row for each month: all cases up to and including it.
    of_month = sorted(counted.groupBy("report_month").agg(F.sum("cases")).collect())
    until, so_far = [], 0
    for month, n in of_month:
        so_far += n
        until.append((month, so_far))
    months = cases.sparkSession.createDataFrame(until, "report_month string, all_cases long")

    of_event = counted.groupBy("adverse_event", "report_month").agg(F.sum("cases").alias("n"))
    every_month = counted.select("adverse_event").distinct().select("adverse_event", F.explode(F.lit([m for m, _ in until]).cast("array<string>")).alias("report_month"))
    up_to = Window.partitionBy("adverse_event").orderBy("report_month")
    events = every_month.join(of_event, ["adverse_event", "report_month"], "left").join(F.broadcast(months), "report_month").select(
        "adverse_event", "report_month", "all_cases", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("event_cases")
    )
    drugs = counted.groupBy("drug_name", "report_month").agg(F.sum("cases").alias("drug_cases"))
    steps = (
        counted.select("drug_name", "adverse_event").distinct()
        .join(drugs, "drug_name")
        .join(events, ["adverse_event", "report_month"])
        .join(counted, ["drug_name", "adverse_event", "report_month"], "left")
        .withColumn("expected", F.col("drug_cases") * F.col("event_cases") / F.col("all_cases"))
    )
    in_order = Window.partitionBy("drug_name", "adverse_event").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    walked = steps.withColumn("_sum", F.sum(F.coalesce("cases", F.lit(0)) * math.log(2) - F.col("expected")).over(in_order))
    score = F.col("_sum") - F.least(F.min("_sum").over(in_order), F.lit(0.0))
    scored = walked.withColumn("score", score).where("cases IS NOT NULL")
    return scored.select("drug_name", "adverse_event", "report_month", "cases", "expected", "score", (F.col("score") >= ALARM_SCORE).alias("alarm"))


def monthly_nowcast(reports: DataFrame) -> DataFrame:
    """Reports of each month so far, and how many there will be once its late reports have landed.

    Earlier months show by what factor a month's reports grow with every month
    that passes; a recent month is taken to grow by the factors it has yet to
    go through. Reports dated before the first or after the last landing month
    count nowhere.
    """
    dated = reports.where("report_id IS NOT NULL").select(
        month_key(parse_date_strict("report_date")).alias("report_month"), utc_month("landed_at").alias("landing_month")
    )
    counted = dated.groupBy("report_month", "landing_month").agg(F.count(F.lit(1)).alias("n"))
    # One row for each pair of months.
    cells = [tuple(r) for r in counted.collect()]
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    landings = [number(landing) for _, landing, _ in cells]
    schema = "report_month string, total_reports long, expected_reports double"
    if not landings:
        return reports.sparkSession.createDataFrame([], schema)
    first, last = min(landings), max(landings)
    late: dict[int, dict[int, int]] = {}
    names = {}
    for month, landing, n in cells:
        if month is not None and first <= number(month) <= last:
            names[number(month)] = month
            delay = max(0, number(landing) - number(month))
            of_month = late.setdefault(number(month), {})
            of_month[delay] = of_month.get(delay, 0) + n
    by = lambda m, d: sum(n for delay, n in late[m].items() if delay <= d)
    growth = {}
    for d in range(1, last - first + 1):
        before, after = (sum(by(m, delay) for m in late if m + d <= last) for delay in (d - 1, d))
        growth[d] = after / before if before else 1.0
    rows = [
        (names[m], by(m, last - m), by(m, last - m) * math.prod((growth[d] for d in range(last - m + 1, last - first + 1)), start=1.0)) for m in sorted(late)
    ]
    return reports.sparkSession.createDataFrame(rows, schema)
