"""What every summary value was on any past day, kept as the days on which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aevigil.functions.dates import utc_date
from aevigil.operators.summaries import STREAM, month_column
from aevigil.operators.totals import COUNTS, TOTALS, signed_counts, summaries_from_totals
from aevigil.plans.summary_set import long_form
from aevigil.schema import LONG_KEYS


def summary_history(reports: DataFrame) -> DataFrame:
    """The streaming summaries in long form, with the first and last UTC day of every unbroken value.

    A day's state covers all reports landed up to its end. ``valid_to`` is null
    for values that still hold. Only days on which a key's reports landed can
    change its values, so the work grows with those, not with days times keys;
    a key's days are summed up in order after the reports of each day are
    counted.
    """
    days = reports.withColumns({"day": utc_date("landed_at"), "report_month": month_column(STREAM), "sign": F.lit(1)})
    totals = {}
    for name, keys in TOTALS.items():
        so_far = Window.partitionBy(*keys).orderBy("day")
        totals[name] = signed_counts(days, ["day", *keys]).withColumns({c: F.sum(c).over(so_far) for c in COUNTS})
    values = long_form(summaries_from_totals(totals, also=["day"]), also=["day"])
    in_order = Window.partitionBy("summary", *LONG_KEYS, "measure").orderBy("day")
    before = F.lag(F.struct("value")).over(in_order)
    changes = values.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    return changes.select(
        "summary", *LONG_KEYS, "measure", "value", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to")
    )


def summaries_on(history: DataFrame, day: str) -> DataFrame:
    """The summaries as they were at the end of ``day`` (yyyy-MM-dd), in long form."""
    on = F.lit(day).cast("date")
    held = history.where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") >= on)))
    return held.drop("valid_from", "valid_to")
