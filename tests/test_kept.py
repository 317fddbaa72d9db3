"""Rows kept for several jobs, and DataFrames made together."""

from __future__ import annotations

from threading import Barrier

from pyspark.sql import functions as F

from aevigil.session import kept, planned_together


def test_few_kept_rows_lie_in_few_partitions(spark):
    rows = kept(spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count())
    assert rows.count() == 100 and rows.rdd.getNumPartitions() == 1
    rows.unpersist()


def test_plans_are_made_at_once_and_keep_their_names(spark):
    met = Barrier(2, timeout=20)

    def plan(n):
        # Made one after the other, the first would wait here for the second in vain.
        met.wait()
        return spark.range(n)

    made = planned_together({"two": lambda: plan(2), "three": lambda: plan(3)})
    assert [(name, rows.count()) for name, rows in made.items()] == [("two", 2), ("three", 3)]
