"""Approximate nearest neighbours by largest inner product over an NN-descent graph.

Every distinct vector is a node. The graph starts from neighbours within
cells of nodes near the same pivot, and is then improved by joins: the
neighbours of a node are introduced to each other, and each keeps the nearest
it has met, until hardly anything changes. A query walks the graph greedily:
it looks at the neighbours of its nearest finds until they bring nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aevigil.llm.components import stored
from aevigil.sources.tables import read_table

#: Neighbours of a node in the graph, and finds that a query keeps while it walks for each neighbour asked for.
DEGREE = 60
BEAM = 6
#: Pivots are a sample; every node goes to the cells of its nearest PIVOTS_EACH.
PIVOTS = 256
PIVOTS_EACH = 8
#: Nodes compared with each other at the start. A cell with more is split by pivots of its own.
BLOCK = 2048
#: A cell of which one part keeps more than this share is too dense for pivots, and is split at random.
DENSE = 0.9
#: The graph is done when fewer than this share of its links are new.
SETTLED = 0.01
FILTER_BITS = 512


def byte_rows(column: pa.Array) -> np.ndarray:
    """Values of one length in bytes, one per row of the result."""
    if not len(column):
        return np.zeros((0, 5), np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(len(column), -1)


def packed_vector(vector: list[float]) -> bytes:
    """A vector as a scale and a signed byte for each component, enough to build and walk the graph."""
    x = np.array(vector, np.float64)
    scale = np.float32(np.clip(np.abs(x).max() / 127, 1e-15, 1e15))
    return scale.tobytes() + np.rint(np.clip(x / scale, -127, 127)).astype(np.int8).tobytes()


def as_matrix(column: pa.Array) -> np.ndarray:
    """Packed vectors, one per row of the result."""
    rows = byte_rows(column)
    return rows[:, 4:].view(np.int8) * np.ascontiguousarray(rows[:, :4]).view(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_rows(pairs: DataFrame, owner: str, order: list[Column], n: int) -> DataFrame:
    """The first n rows of each owner."""
    place = F.row_number().over(Window.partitionBy(owner).orderBy(*order))
    return pairs.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, vector) with the vector packed."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(map(packed_vector, batch[1].to_pylist()), pa.binary())], ["node", "vec"])


def best_links(pairs: DataFrame, *flags: str) -> DataFrame:
    """Each node's DEGREE nearest of the proposed links (a, b, score), repeated ones once."""
    once = pairs.repartition("a").groupBy("a", "b").agg(F.max("score").alias("score"), *[F.min(c).alias(c) for c in flags])
    return nearest_rows(once, "a", [F.desc("score"), F.col("b")], DEGREE)


def directions(packed: list[bytes]) -> np.ndarray:
    """Packed vectors at length one, one per column of the result."""
    x = as_matrix(pa.array(packed, pa.binary()))
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)).T


def in_cells(nodes: DataFrame) -> DataFrame:
    """Each node in its cells of near nodes: columns cell, node, vec and size, the cell's number of nodes.

    Cells are split by pivots of their own until each has BLOCK nodes at most
    or is too dense, so there are more cells the more nodes there are.
    """
    pivots = directions([bytes(r.vec) for r in nodes.orderBy(F.xxhash64("node")).limit(PIVOTS).collect()])
    splits: dict[int, tuple[int, np.ndarray]] = {}  # of a split cell, its first part and the pivots

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch["vec"])
            near = np.argsort(-(x @ pivots), 1)[:, :PIVOTS_EACH]
            for cells in near.T.astype(np.int64):
                todo = np.arange(len(cells))
                while len(todo := todo[np.isin(cells[todo], list(splits))]):
                    order = todo[np.argsort(cells[todo], kind="stable")]
                    for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
                        first, own = splits[int(cells[rows[0]])]
                        cells[rows] = first + (x[rows] @ own).argmax(1)
                yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.columns], ["cell", "node", "vec"])

    parent_size, next_cell = {}, pivots.shape[1]
    while True:
        placed = nodes.mapInArrow(place, "cell long, node long, vec binary")
        sizes = placed.groupBy("cell").agg(F.count("*").alias("size"))
        large = {r.cell: r.size for r in sizes.where(F.col("size") > BLOCK).collect()}
        large = {cell: size for cell, size in large.items() if size <= DENSE * parent_size.get(cell, np.inf)}
        if not large:
            return placed.join(F.broadcast(sizes), "cell")
        shares = nodes.sparkSession.createDataFrame([(c, min(PIVOTS, 2 * n / BLOCK + 2) / n) for c, n in large.items()], "cell long, share double")
        draw = F.pmod(F.xxhash64("node", "cell"), F.lit(1 << 40)) / float(1 << 40)
        drawn: dict[int, list[bytes]] = {cell: [] for cell in large}
        for r in placed.join(F.broadcast(shares), "cell").where(draw < F.col("share")).select("cell", "node", "vec").orderBy("node").collect():
            drawn[r.cell].append(bytes(r.vec))
        for cell, vectors in drawn.items():
            parts = range(next_cell, next_cell + len(vectors))
            parent_size |= dict.fromkeys(parts or [cell], large[cell])
            if parts:
                splits[cell] = next_cell, directions(vectors)
                next_cell = parts.stop


def first_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b, score) of each node to its nearest within its cells."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["node"].to_numpy(), as_matrix(pa.array(rows["vec"], pa.binary()))
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        n = min(DEGREE // 2, len(ids) - 1)  # other blocks bring the rest
        best = np.argpartition(-scores, max(n - 1, 0), 1)[:, :n]
        return pd.DataFrame({"a": np.repeat(ids, n), "b": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})

    placed = in_cells(nodes).withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
    links = placed.drop("size").groupBy("cell", "block").applyInPandas(link, "a long, b long, score float")
    return best_links(links)


def introduce(links: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Links that nodes with a common neighbour would rather have than their worst: (a, b, score)."""
    seed = np.int64(2 * turn + 1)
    slot = lambda ids: ((ids * 0x9E3779B97F4A7C1 * seed) >> 20) % FILTER_BITS

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A node's links as a bit filter, so that those it has are not proposed again."""
        for batch in batches:
            out = []
            for ids in batch["links"]:
                bits = np.zeros(FILTER_BITS, bool)
                with np.errstate(over="ignore"):
                    bits[slot(ids.values.to_numpy())] = True
                out.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["worst"], pa.array(out, pa.binary())], ["node", "worst", "known"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch["guests"]:
                ids = group.values.field("node").to_numpy()
                x, worst = as_matrix(group.values.field("vec")), group.values.field("worst").to_numpy()
                filters = np.unpackbits(byte_rows(group.values.field("known")), axis=1)
                with np.errstate(over="ignore"):
                    fresh = filters[:, slot(ids)] == 0
                scores = x @ x.T
                fresh &= (scores > worst[:, None]) & (ids[:, None] != ids)
                a, b = np.nonzero(fresh)
                found.append((ids[a], ids[b], scores[a, b]))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*found, strict=True)], ["a", "b", "score"])

    full = F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(float("-inf")).cast("float")
    guests = links.groupBy("a").agg(F.collect_list("b").alias("links"), full.alias("worst"))
    guests = guests.mapInArrow(known, "node long, worst float, known binary").join(nodes, "node")
    back = nearest_rows(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"), "a", [F.desc("score"), F.col("b")], DEGREE)
    hosts = links.select("a", "b").union(back.select("a", "b")).distinct().toDF("host", "node")
    hosted = hosts.join(guests, "node").groupBy("host").agg(F.collect_list(F.struct("node", "vec", "worst", "known")).alias("guests"))
    return hosted.select("guests").mapInArrow(meet, "a long, b long, score float")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links (a, b, score) from every node to about its DEGREE nearest. ``nodes`` has columns node and vec."""
    links, turn = stored(first_links(nodes), "graph"), 0
    while True:
        met = introduce(links, nodes, turn).withColumn("new", F.lit(1))
        merged = links.select("a", "b", "score", F.lit(0).alias("new")).union(met)
        merged = stored(best_links(merged, "new"), "graph")
        new, total = merged.agg(F.coalesce(F.sum("new"), F.lit(0)), F.count("*")).first()
        links, turn = merged.drop("new"), turn + 1
        if new <= SETTLED * total:
            return links


def walk(queries: DataFrame, links: DataFrame, nodes: DataFrame, beam: int) -> DataFrame:
    """The ``beam`` nearest nodes that each query finds: columns query and node. ``queries`` has columns query, start and vec."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", as_matrix(batch["vec"]), as_matrix(batch["other"]))
            yield pa.RecordBatch.from_arrays([batch["query"], batch["node"], scores], ["query", "node", "score"])

    def scored(pairs: DataFrame) -> DataFrame:
        others = nodes.select("node", F.col("vec").alias("other"))
        rows = pairs.join(others, "node").join(queries.select("query", "vec"), "query")
        return rows.select("query", "node", "vec", "other").mapInArrow(score, "query long, node long, score float")

    found = scored(queries.select("query", F.col("start").alias("node"))).withColumn("open", F.lit(True))
    found = stored(found, "walk")
    while True:
        ahead = found.where("open").select("query", F.col("node").alias("a")).join(links.select("a", "b"), "a")
        ahead = ahead.select("query", F.col("b").alias("node")).distinct().join(found, ["query", "node"], "left_anti")
        merged = found.withColumn("open", F.lit(False)).union(scored(ahead).withColumn("open", F.lit(True)))
        found = stored(nearest_rows(merged, "query", [F.desc("score"), F.col("node")], beam), "walk")
        if found.where("open").isEmpty():
            return found.select("query", "node")


def nearest_neighbours(vectors: DataFrame, is_query: Column, n: int = 20) -> DataFrame:
    """The n nearest other rows of every query row: query_id, rank, vec_id, score.

    ``vectors`` has columns vec_id and embedding. Scores are inner products of
    the original vectors in double precision; ties go to the smaller vec_id.
    Rows with a null, zero or not wholly finite vector take no part. Equal
    vectors share a node, and a query gets the smallest ids of those it finds.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", is_query.alias("is_query"), F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")
    )
    heads = rows.groupBy("h", "g").agg(F.min("vec_id").alias("node"))
    rows = stored(rows.join(heads, ["h", "g"]).drop("h", "g"), "vectors")
    nodes = stored(rows.where("vec_id = node").select("node", "embedding").mapInArrow(_packed, "node long, vec binary"), "nodes")
    links = neighbour_graph(nodes)
    starts = rows.where("is_query").select(F.col("node").alias("query")).distinct()
    starts = starts.join(nodes.withColumnRenamed("node", "query"), "query").withColumn("start", F.col("query"))
    found = walk(starts, links, nodes, BEAM * (n + 1))
    # A query may be among the members of a node, so one more than n is kept of each.
    members = nearest_rows(rows.select("node", "vec_id"), "node", [F.col("vec_id")], n + 1)
    original = rows.where("vec_id = node").select("node", "embedding")
    exact = found.join(original, "node").join(original.toDF("query", "own"), "query")
    product = F.zip_with("embedding", "own", lambda x, y: x.cast("double") * y.cast("double"))
    exact = exact.select("query", "node", F.aggregate(product, F.lit(0.0), lambda total, x: total + x).alias("score"))
    exact = nearest_rows(exact, "query", [F.desc("score"), F.col("node")], n + 1)
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    answers = nearest_rows(exact.join(members, "node"), "query", [F.desc("score"), F.col("vec_id")], n + 1)
    answers = asked.join(answers, "query").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all vectors."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
