"""Comparing the summaries of the batch job with those of the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevigil.schema import LONG_KEYS

#: Values that differ by no more than this share of the larger one agree.
TOLERANCE = 1e-9


def disagreements(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """The summary values on which two sets of summaries in long form disagree.

    A value also disagrees when only one side has its row, or only one side is
    null. Null keys match each other. Both sides are stacked and grouped, so a
    key meets its counterpart in one shuffle.
    """
    keys = ["summary", *LONG_KEYS, "measure"]
    sides = batch.withColumn("of_batch", F.lit(True)).unionByName(stream.withColumn("of_batch", F.lit(False)))
    mine = lambda column, side: F.when(F.col("of_batch") == F.lit(side), column)
    both = sides.groupBy(*keys).agg(
        F.max(mine(F.col("value"), True)).alias("batch_value"),
        F.max(mine(F.col("value"), False)).alias("stream_value"),
        F.count_if("of_batch").alias("in_batch"),
        F.count_if(~F.col("of_batch")).alias("in_stream"),
    )
    x, y = F.col("batch_value"), F.col("stream_value")
    apart = F.abs(x - y) > TOLERANCE * F.greatest(F.abs(x), F.abs(y))
    differs = (F.col("in_batch") != F.col("in_stream")) | (x.isNull() != y.isNull()) | F.coalesce(apart, F.lit(False))
    return both.where(differs).select(*keys, "batch_value", "stream_value")
