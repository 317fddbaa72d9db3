"""Ranks all documents for many query texts at once by their common terms.

A dual-tree search: documents and queries are both arranged so that similar
ones are neighbours, and runs of neighbours form nodes that hold, per term, the
greatest value of their members. The product of two nodes' maxima bounds the
score of every pair below them. A pair of nodes whose bound lies below the
weakest k-th score that the node's queries have so far is skipped whole; what
remains is scored exactly. So no pair that belongs in a result is ever lost.

Scores use whole numbers only: a query term weighs more the fewer documents
hold it, and counts for more the more often a document repeats it, less so in
long documents. Queries are searched in blocks of bounded size, each in one
pass over the documents' terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aevigil.llm.components import stored
from aevigil.llm.word_arrays import mix, text_blocks, utf8_bytes
from aevigil.sources.tables import read_table

#: Members of a node, for queries and documents alike.
FAN = 8
#: Bytes of query text searched in one pass; a longer query is searched alone.
BLOCK_BYTES = 1 << 18
#: Cells of the table of query weights that a pass may hold in a task.
BLOCK_CELLS = 1 << 22
#: One document in so many is searched first, to know scores that results must reach.
FIRST_SHARE = 50

# A term is a run of letters and digits; all characters beyond ASCII count as such.
_rng = np.random.Generator(np.random.PCG64(77))
_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_VALUE[[b for b in range(128) if not chr(b).isalnum()]] = 0


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each term of each text, in order, and the index of each text's first term."""
    data, offsets = utf8_bytes(column)
    values = _VALUE[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        hashes = mix(np.add.reduceat(values[starts[0] :] * power[place], starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def term_counts(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: terms per text, known terms per text, and those terms with their counts, in order."""
    for start, end in text_blocks(column):
        hashes, first = term_hashes(column[start:end])
        text = np.repeat(np.arange(end - start), np.diff(first))
        found = np.searchsorted(vocabulary, hashes)
        known = vocabulary[np.minimum(found, len(vocabulary) - 1)] == hashes
        pairs, counts = np.unique(text[known] * len(vocabulary) + found[known], return_counts=True)
        per_text = np.bincount(pairs // len(vocabulary), minlength=end - start)
        yield np.diff(first), per_text, (pairs % len(vocabulary)).astype(np.int32), counts


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _terms_of_documents(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for length, known, terms, counts in term_counts(batch["text"], vocabulary):
                ids = batch["id"][row : row + len(length)]
                row += len(length)
                columns = [ids, pa.array(length.astype(np.int64)), _lists(known, terms), _lists(known, counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    return count


def _documents_with_term(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "documents"])

    return count


def neighbours_first(weights: np.ndarray) -> np.ndarray:
    """An order of the columns that puts similar ones next to each other, by halving again and again."""

    def halve(members: np.ndarray) -> np.ndarray:
        if len(members) <= FAN:
            return members
        own = weights[:, members].astype(float)
        own /= np.maximum(np.sqrt((own**2).sum(0)), 1)
        far = int(np.einsum("ij,i->j", own, own[:, 0]).argmin())
        lean = np.einsum("ij,i->j", own, own[:, far] - own[:, int(np.einsum("ij,i->j", own, own[:, far]).argmin())])
        order = members[np.argsort(lean, kind="stable")]
        middle = -(-len(order) // 2 // FAN) * FAN
        return np.concatenate([halve(order[:middle]), halve(order[middle:])])

    return halve(np.arange(weights.shape[1]))


def column_maxima(weights: np.ndarray) -> np.ndarray:
    """Per term the greatest weight in each run of ``FAN`` columns."""
    return np.maximum.reduceat(weights, np.arange(0, weights.shape[1], FAN), axis=1)


@dataclass(frozen=True)
class Postings:
    """Terms of several documents, or of nodes over them, with a value for each term."""

    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def pick(self, rows: np.ndarray) -> Postings:
        sizes = self.sizes[rows]
        starts = (np.cumsum(self.sizes) - self.sizes)[rows]
        place = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return Postings(self.terms[place], self.values[place], sizes)

    def maxima(self) -> Postings:
        """One node for each run of ``FAN`` rows: its terms with their greatest values."""
        nodes = -(-len(self.sizes) // FAN)
        node = np.repeat(np.arange(len(self.sizes)) // FAN, self.sizes)
        order = np.lexsort((self.terms, node))
        node, terms = node[order], self.terms[order]
        new = np.flatnonzero(np.append(True, (np.diff(node) != 0) | (np.diff(terms) != 0))[: len(node)])
        values = np.maximum.reduceat(self.values[order], new) if len(new) else self.values
        return Postings(terms[new], values, np.bincount(node[new], minlength=nodes))

    def products(self, weights: np.ndarray) -> np.ndarray:
        """The sum over each row's terms of value times weight, for every column of ``weights``."""
        out = np.zeros((len(self.sizes), weights.shape[1]), np.int64)
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            starts = (np.cumsum(self.sizes) - self.sizes)[filled]
            out[filled] = np.add.reduceat(weights[self.terms] * self.values[:, None], starts, axis=0)
        return out


class Search:
    """The best documents seen so far for each query of a block."""

    def __init__(self, weights: np.ndarray, k: int, reach: np.ndarray):
        self.k = k
        self.weights, self.groups = weights, column_maxima(weights)
        self.roots = column_maxima(self.groups)
        # Scores that a query's results are known to reach.
        self.reach = reach
        self.best = np.zeros((3, 0), np.int64)
        self.scored = 0

    def _weakest(self, fan: int) -> np.ndarray:
        return np.minimum.reduceat(np.maximum(self.reach, 1), np.arange(0, len(self.reach), fan))

    def add(self, ids: np.ndarray, documents: Postings) -> None:
        # Documents that favour the same queries come to lie in the same nodes.
        order = np.lexsort((documents.sizes, documents.products(self.groups).argmax(1)))
        ids, documents = ids[order], documents.pick(order)
        nodes = documents.maxima()
        over = nodes.maxima()
        open_ = over.products(self.roots) >= self._weakest(FAN * FAN)
        found = [self.best]
        for root in np.flatnonzero(open_.any(0)):
            below = np.flatnonzero(np.repeat(open_[:, root], FAN)[: len(nodes.sizes)])
            groups = slice(root * FAN, (root + 1) * FAN)
            closer = nodes.pick(below).products(self.groups[:, groups]) >= self._weakest(FAN)[groups]
            for number in np.flatnonzero(closer.any(0)):
                rows = (below[closer[:, number], None] * FAN + np.arange(FAN)).ravel()
                rows = rows[rows < len(ids)]
                first = (root * FAN + number) * FAN
                scores = documents.pick(rows).products(self.weights[:, first : first + FAN])
                self.scored += scores.size
                row, query = np.nonzero(scores >= np.maximum(self.reach[first : first + FAN], 1))
                found.append(np.stack([query + first, scores[row, query], ids[rows[row]]]))
        self._keep(np.concatenate(found, axis=1))

    def _keep(self, found: np.ndarray) -> None:
        query, score, document = found
        order = np.lexsort((document, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = found[:, order[rank < self.k]]
        last = order[rank == self.k - 1]
        self.reach[found[0, last]] = np.maximum(self.reach[found[0, last]], found[1, last])


def _search(weights: np.ndarray, k: int, reach: np.ndarray, documents: int, terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(weights, k, reach.copy())
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False).astype(np.int64)
            length = batch["length"].to_numpy().astype(np.int64)
            m = np.repeat(25 + 75 * length * documents // terms, sizes)
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + 8 * m)
            found.add(batch["id"].to_numpy().astype(np.int64), Postings(batch["terms"].flatten().to_numpy(), values, sizes))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.best], ["query", "score", "id"])

    return search


def _query_block(spark: SparkSession, documents: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The results of one block of (key, text) queries: columns query (position in the block), rank, id, score."""
    hashes, first = term_hashes(pa.array([text for _, text in queries], pa.string()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    rows = "query long, score long, id long"
    if not len(vocabulary):
        return spark.createDataFrame([], f"{rows}, rank int")
    held = stored(
        documents.mapInArrow(_terms_of_documents(vocabulary), "id long, length long, terms array<int>, counts array<long>"), "document-terms"
    )
    n, total = held.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    if not n:
        return spark.createDataFrame([], f"{rows}, rank int")
    frequency = np.zeros(len(vocabulary), np.int64)
    partial = held.mapInArrow(_documents_with_term(len(vocabulary)), "term long, documents long")
    for t, count in partial.groupBy("term").agg(F.sum("documents")).collect():
        frequency[t] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    weights = np.zeros((len(vocabulary), len(queries)), np.int64)
    np.add.at(weights, (term, np.repeat(np.arange(len(queries)), np.diff(first))), weight[term])
    order = neighbours_first(weights)
    weights = weights[:, order]

    def best(part: DataFrame, reach: np.ndarray) -> DataFrame:
        found = part.where("id IS NOT NULL").mapInArrow(_search(weights, k, reach, n, total), rows)
        place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    reach = np.zeros(len(queries), np.int64)
    for query, score in best(held.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), reach).where(F.col("rank") == k).select("query", "score").collect():
        reach[query] = score
    places = spark.createDataFrame(list(enumerate(order.tolist())), "query long, place long")
    return best(held, reach).join(F.broadcast(places), "query").select(F.col("place").alias("query"), "score", "id", "rank")


def best_documents(documents: DataFrame, queries: DataFrame, key: str, text: str, query_key: str, query_text: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents: columns query, rank, document, score.

    Documents are ranked by score, equal ones by key; those without a common
    term of some weight are left out. A null text has no terms. Equal queries
    with equal keys count once. Documents without a key are counted in the
    statistics but can't be results; keys are integers, and rows that share
    one are documents of their own.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("key"), F.col(query_text).alias("text")).where("text IS NOT NULL").distinct()
    kind = asked.schema["key"].dataType.simpleString()
    # A text of n bytes has n terms at most, so this also bounds the cells of the table of weights.
    size, number = asked.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    blocks = max(1, -(-(size or 0) // BLOCK_BYTES), math.ceil(math.sqrt((size or 0) * number / 2 / BLOCK_CELLS)))
    block = F.pmod(F.xxhash64("key", "text"), F.lit(blocks))
    results = []
    for b in range(blocks):
        rows = [tuple(r) for r in asked.where(block == b).orderBy("key", "text").collect()]
        keys = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, key {kind}")
        found = _query_block(spark, docs, rows, k)
        results.append(found.join(F.broadcast(keys), "query").select(F.col("key").alias("query"), "rank", F.col("id").alias("document"), "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    found = best_documents(docs, items, "doc_id", "text", "item_id", "text")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
