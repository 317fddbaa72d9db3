"""Clusters vectors around integer centroids, ruling out far centroids by a few cached distances.

Vectors become whole numbers, so that sums, means and distances are exact and
every run gives the same clusters. Each vector's distances to a few pivots are
kept as the coordinates of an apex over the pivots' simplex. Between a vector's
apex and a centroid's, the Euclidean distance is at most the true distance;
with the apexes on opposite sides of the simplex it is at least the true
distance. In each round these two bounds rule out centroids of a vector from few
coordinates, and only what they leave is compared over all components. The
bounds are the tighter the closer the centroids lie to the pivots' span, so the
pivots are the centroids of an earlier round, and are taken anew once the
bounds leave too much open.

A round is one pass over the stored vectors. Tasks return one sum per centroid
and component, so what reaches the driver depends on neither rows nor tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.llm.components import stored
from aevigil.sources.tables import read_table

#: Pivots at most.
PIVOTS = 16
#: Pivots are taken anew after a round that left this share of all centroids to compare.
MOST_OPEN = 0.5
#: A pivot must lie this far off the others' span, as a share of the first two pivots' distance.
LEAST_HEIGHT = 0.05
#: Components from this size on have squared distances that no 64-bit integer holds.
TOO_LARGE = 2.0**17
#: Rounding allowed for in the bounds, as a share of the squared distances they come from.
ROUNDING = 1e-6


def whole_vectors(vectors: DataFrame, vector: str, dimension: int, scale: int) -> Column:
    """The vector as integers floor(scale * x), null where it can't take part."""
    x = F.col(vector)
    sound = (F.size(x) == dimension) & F.forall(x, lambda e: e.isNotNull() & (F.abs(e.cast("double")) < TOO_LARGE))
    return F.when(sound, F.transform(x, lambda e: F.floor(e.cast("double") * scale).cast("int")))


@dataclass(frozen=True)
class Simplex:
    """Pivots, the coordinates of all but the first, and the inverse of those coordinates."""

    pivots: np.ndarray
    corners: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, choice: np.ndarray) -> Simplex:
        """Take the first vector, then always the one farthest off the span of those taken."""
        rest = (choice - choice[0]).astype(float)
        taken, axes, height = [0], [], 0.0
        while len(taken) < PIVOTS:
            far = np.linalg.norm(rest, axis=1)
            best = int(far.argmax())
            height = height or far[best]
            if far[best] <= LEAST_HEIGHT * height:
                break
            taken.append(best)
            axes.append(rest[best] / far[best])
            rest = rest - np.outer(rest @ axes[-1], axes[-1])
        pivots = choice[taken]
        basis = np.array(axes).reshape(len(axes), choice.shape[1])
        corners = (pivots[1:] - pivots[0]).astype(float) @ basis.T
        return cls(pivots, corners, np.linalg.inv(corners))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates over the simplex, then the height above it, from the distances to the pivots alone."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        right = (squares[:, :1] + (self.corners**2).sum(1) - squares[:, 1:]) / 2
        flat = np.einsum("ij,kj->ik", right, self.inverse)
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equal ones, and the number of vectors compared with each centroid."""
    flat = ((apexes[:, None, :-1] - over[None, :, :-1]) ** 2).sum(2)
    height, of = apexes[:, -1:], over[:, -1]
    slack = ROUNDING * ((apexes**2).sum(1)[:, None] + (over**2).sum(1) + 1)
    low, high = flat + (height - of) ** 2 - slack, flat + (height + of) ** 2 + slack
    open_ = low <= high.min(1, keepdims=True)
    chosen = open_.argmax(1)
    unsure = open_.sum(1) > 1
    open_[~unsure] = False
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        distance = squared_distances(vectors[rows], centroid)
        nearer = distance < best[rows]
        chosen[rows[nearer]], best[rows[nearer]] = number, distance[nearer]
    return chosen, open_.sum(0)


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _with_apexes(simplex: Simplex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = pa.array(list(simplex.apexes(matrix(batch["vector"], np.int64))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], apexes], ["id", "vector", "apex"])

    return add


def _sums(centroids: np.ndarray, over: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and centroid: the component sums and count of its vectors, and how many vectors were compared with it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"], np.int64)
                chosen, compared = nearest(vectors, matrix(batch["apex"], float), centroids, over)
                sums[:, -1] += compared
                for number in np.unique(chosen):
                    mine = vectors[chosen == number]
                    sums[number, :-2] += mine.sum(0)
                    sums[number, -2] += len(mine)
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, sums)], ["cluster", "place", "total"])

    return add_up


def _assigned(centroids: np.ndarray, over: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"], np.int64)
                chosen, _ = nearest(vectors, matrix(batch["apex"], float), centroids, over)
                distance = squared_distances(vectors, centroids[chosen])
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(chosen.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def cluster_vectors(
    vectors: DataFrame, key: str, vector: str, clusters: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024, salt: str = "3"
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance to its centroid, and the centroids.

    Columns: id, cluster, distance. The clusters start from the vectors whose
    keys have the smallest hashes (equal keys in order of their vectors); with
    fewer vectors there are fewer clusters. Every round gives a vector to its
    nearest centroid, the first of equally near ones, and moves each centroid
    to the floor of its vectors' mean; one without vectors stays. Vectors that
    are null, of another length, or with a component that is null, not finite
    or of size 2**17 or more take no part. Repeated rows each count.
    """
    whole = vectors.select(F.col(key).alias("id"), whole_vectors(vectors, vector, dimension, scale).alias("vector")).where("vector IS NOT NULL")
    place = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimension), np.int64)
    centroids = np.array([r["vector"] for r in first], np.int64)
    kind = whole.schema["id"].dataType.simpleString()
    table, simplex = whole, None
    for _ in range(rounds):
        if simplex is None:
            simplex = Simplex.of(centroids)
            table = stored(table.mapInArrow(_with_apexes(simplex), f"id {kind}, vector array<int>, apex array<double>"), "cluster-vectors")
        parts = table.mapInArrow(_sums(centroids, simplex.apexes(centroids)), "cluster long, place long, total long")
        sums = np.zeros((len(centroids), dimension + 2), np.int64)
        for cluster, column, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
            sums[cluster, column] = total
        counts, compared = sums[:, -2:].T
        filled = counts > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :-2] // counts[filled, None]
        if compared.sum() > MOST_OPEN * len(centroids) * counts.sum():
            simplex = None
    simplex = Simplex.of(centroids)
    table = table.mapInArrow(_with_apexes(simplex), f"id {kind}, vector array<int>, apex array<double>")
    found = table.mapInArrow(_assigned(centroids, simplex.apexes(centroids)), f"id {kind}, cluster int, distance long")
    return found, centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with each cluster's inertia and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    found = stored(found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (n, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for n, c in enumerate(centroids.tolist())
        if n in inertia
    ]
    # One row for each cluster.
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
