"""What every manual correction replaced, and when its value was next changed.

Landed files and accepted corrections change the summaries in time order, a
file before a correction on equal times. The corrections of a key cut time into
stretches, and all that a correction's old value needs of the reports is their
sums per stretch. Reports are therefore summed up per file and stretch before
anything is put in order, so a key with very many reports costs no more than
one with few. Only a key's corrections, which people make, are held in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aevigil.functions import is_severe
from aevigil.operators.corrections import accepted_risk_corrections, accepted_temporal_corrections
from aevigil.operators.summaries import STREAM, month_column, n_reports, score_sum


def in_order(corrections: DataFrame, files: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """The corrections of each key in time order, between the reports that landed before and after them.

    ``files`` has a row per key and landing time with the columns ``sums``.
    Place n is a key's n-th correction with the first landing (``landed``) and
    the sums of the files between it and the next one; place 0, without a
    correction, has the files before the first. Sums without a file are null.
    """
    order = Window.partitionBy(key).orderBy("received_at", "seq")
    placed = corrections.withColumn("place", F.row_number().over(order))
    times = corrections.groupBy(key).agg(F.collect_list("received_at").alias("_times"))
    place = F.size(F.filter("_times", lambda received: received < F.col("landed_at")))
    stretches = files.join(times, key).groupBy(key, place.alias("place")).agg(
        F.min("landed_at").alias("landed"), *(F.sum(c).alias(c) for c in sums)
    )
    return placed.join(stretches, [key, "place"], "full_outer")


def risk_audit(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Per accepted risk correction, the drug's score before it and after it."""
    files = reports.groupBy("drug_name", "landed_at").agg(n_reports().alias("n"), score_sum().alias("score"))
    events = in_order(accepted_risk_corrections(requests), files, "drug_name", ["n", "score"])
    order = Window.partitionBy("drug_name").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("n").over(so_far)
    computed = F.when(n > 0, n * (F.sum("score").over(so_far) / n)).otherwise(0.0)
    # A file since the last correction has computed the score anew; without one the correction still stands.
    old = F.when(F.lag("landed").over(order).isNotNull(), computed).otherwise(F.lag("custom_risk_score").over(order))
    return audited(events, order, {"custom_risk_score": old})


def temporal_audit(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Per accepted monthly correction and count, the month's count before it and after it."""
    severe = F.count(F.when(is_severe("severity"), 1))
    files = reports.groupBy(month_column(STREAM).alias("report_month"), "landed_at").agg(n_reports().alias("n"), severe.alias("severe"))
    events = in_order(accepted_temporal_corrections(requests), files, "report_month", ["n", "severe"])
    order = Window.partitionBy("report_month").orderBy("place")

    def old(corrected: str, landed: str) -> Column:
        """The last correction and all that landed on top of it; null for a month not yet there."""
        before = [F.coalesce(F.lag(c).over(order), F.lit(0)) for c in (corrected, landed)]
        return F.when(F.lag("place").over(order).isNotNull(), before[0] + before[1])

    return audited(events, order, {"total_reports": old("total_reports", "n"), "severe_reports": old("severe_reports", "severe")})


def audited(events: DataFrame, order, old_values: dict[str, Column]) -> DataFrame:
    """One row per correction and measure, from a key's events and each measure's old value."""
    of = lambda name, old: F.struct(F.lit(name).alias("measure"), old.cast("double").alias("old_value"), F.col(name).cast("double").alias("new_value"))
    changed = F.coalesce("landed", F.lead("received_at").over(order))
    values = F.array(*(of(name, old) for name, old in old_values.items()))
    rows = events.withColumns({"changed_at": changed, "_values": values}).where("seq IS NOT NULL")
    return rows.withColumn("_value", F.explode("_values")).select("*", "_value.*").withColumnRenamed("received_at", "applied_at")


def correction_audit(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per accepted correction request and measure that it sets.

    ``old_value`` is the measure just before the request, null if it had none.
    ``changed_at`` is when the next file with a report of the key landed or the
    next correction of it came in, null if neither did. Rejected requests have
    no row.
    """
    both = risk_audit(reports, requests).unionByName(temporal_audit(reports, requests), allowMissingColumns=True)
    return both.select("seq", "measure", "drug_name", "report_month", "applied_at", "old_value", "new_value", "changed_at")
