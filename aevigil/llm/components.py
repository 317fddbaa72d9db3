"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevigil.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that later steps never repeat the work."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``id`` and ``component``.

    ``links`` has columns a and b. Alternates two steps until nothing changes:
    every node hands its smallest neighbour first to its larger neighbours, then
    to its smaller ones. Node degrees shrink as the trees flatten, and the sums
    over a node's neighbours are combined before they are shuffled.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        small = small.select("b", "m").union(low.select("a", "m")).where("b <> m").distinct().toDF("a", "b")
        after = stored(small, "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = after
