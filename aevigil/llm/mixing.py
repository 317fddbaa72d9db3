"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed up by membership pattern, the set of sources a document
belongs to. A flow from patterns to sources then fills each source's quota,
and a second copy of a document costs more than a first one, so nothing is
repeated while fresh text is left. At last each pattern's share is filled with
whole documents in a seeded order.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from aevigil.llm.word_arrays import WORD_PATTERN
from aevigil.session import new_work_dir
from aevigil.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SLICES = 4096
#: Documents that a slice of a pattern should hold; a small pattern is a single slice.
PER_SLICE = 1000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_order(source: str | None) -> tuple:
    """Sources by code point, null last."""
    return source is None, source or ""


def capped_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Split ``share`` times the total size by weight, no source above ``most`` times its own size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    left, open_, targets = share * sum(sizes.values()), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def route(capacity: dict, quota: dict, copies: int) -> dict:
    """Words of each pattern to use, by a cheapest flow that fills as much of the quotas as it can.

    ``capacity`` maps a pattern (a tuple of sources) to its words. The k-th
    copy of a pattern costs k, so the flow is grown copy by copy: all that
    first copies can fill, then second copies, each time along shortest paths
    that may reroute earlier flow between sources.
    """
    flow = {(p, s): 0 for p in capacity for s in p}
    used, filled = dict.fromkeys(capacity, 0), dict.fromkeys(quota, 0)
    members: dict = {s: [p for p in capacity if s in p] for s in quota}
    for copy in range(1, copies + 1):
        while True:
            # From every pattern with room, through sources, to one with an open quota.
            came = {("p", p): None for p in capacity if used[p] < copy * capacity[p]}
            queue, end = deque(came), None
            while queue and end is None:
                kind, x = node = queue.popleft()
                if kind == "s" and filled[x] < quota[x]:
                    end = node
                    break
                for y in x if kind == "p" else [p for p in members[x] if flow[p, x] > 0]:
                    step = ("s" if kind == "p" else "p", y)
                    if step not in came:
                        came[step] = node
                        queue.append(step)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            room = [copy * capacity[path[0][1]] - used[path[0][1]], quota[end[1]] - filled[end[1]]]
            room += [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
            amount = min(room)
            for a, b in zip(path, path[1:]):
                if a[0] == "p":
                    flow[a[1], b[1]] += amount
                else:
                    flow[b[1], a[1]] -= amount
            used[path[0][1]] += amount
            filled[end[1]] += amount
    return used


def _fill(slices: pd.DataFrame) -> pd.DataFrame:
    """Take one more copy of each document of the slice that still fits, in seeded order."""
    slices = slices.sort_values(["rank", "id"])
    left, extra = int(slices["left"].iloc[0]), []
    for size in slices["size"]:
        extra.append(size <= left)
        left -= size if size <= left else 0
    return slices.assign(copies=slices["copies"] + pd.Series(extra, slices.index).astype("int64"))[["id", "copies"]]


def mix(docs: DataFrame, key: str, sources: str, size: str, quota: dict, copies: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: columns ``id`` (the key) and ``copies``.

    ``sources`` is an array column, ``quota`` the words wanted of each source.
    The number of patterns must suit one machine, as quotas are set by hand;
    documents are only counted and drawn where they lie. A pattern's documents
    are dealt into slices by a seeded hash of the key: slices before the cut
    are taken once more than those after it, and only the slice at the cut is
    filled document by document. Documents of size 0 are taken as their slice
    is. A null key is a key like any other.
    """
    pattern = F.array_sort(F.array_distinct(sources))
    rank = F.xxhash64(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.lit("")))
    rows = docs.select(F.col(key).alias("id"), pattern.alias("pattern"), F.col(size).alias("size"), rank.alias("rank"))
    totals = {tuple(r.pattern): (r.words, r.docs) for r in rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    used = route({p: words for p, (words, _) in totals.items()}, {s: round(q) for s, q in quota.items()}, copies)
    plan = [
        (list(p), min(used[p] // words, copies) if words else 1, used[p] % words if words else 0, min(SLICES, max(1, n // PER_SLICE)))
        for p, (words, n) in totals.items()
    ]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "pattern array<string>, copies long, rest long, slices long")
    rows = rows.join(F.broadcast(plan), "pattern")
    rows = rows.withColumn("slice", F.pmod("rank", "slices"))
    order = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    cuts = cuts.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    rows = rows.join(cuts, ["pattern", "slice"])
    left = F.col("rest") - F.col("before")
    whole = rows.filter((left <= 0) | (left >= F.col("words")))
    whole = whole.select("id", (F.col("copies") + (left > 0).cast("long")).alias("copies"))
    at_cut = rows.filter((left > 0) & (left < F.col("words"))).select("pattern", "id", "rank", "size", "copies", left.alias("left"))
    return whole.unionByName(at_cut.groupBy("pattern").applyInPandas(_fill, whole.schema))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it.

    Sizes are counted in words. Sources by code point, null last, weigh 3, 1,
    2 in turn and get ``share`` of all words together, none more than ``most``
    times its own. Repeated doc_ids count as one document each.
    """
    path = new_work_dir(docs.sparkSession, "mix")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(sorted(sizes, key=source_order))}
    targets = capped_targets(sizes, weights, share, most)
    named = lambda s: "-" if s is None else f"={s}"
    source = F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("="), "source"))
    copies = mix(sized.withColumn("sources", F.array(source)), "doc_id", "sources", "size", {named(s): t for s, t in targets.items()}, most, seed)
    goals = docs.sparkSession.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "of string, source_size long, target double")
    return (
        sized.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("of")))
        .join(copies.dropDuplicates(["id"]), F.col("doc_id").eqNullSafe(F.col("id")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents: sizes, targets and words taken."""
    return mixed_documents(read_table(spark, base_dir, "documents"))
