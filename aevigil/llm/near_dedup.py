"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two signature values, its
smallest and its largest hash, so half as many permutations are evaluated.
Groups of values are bands; texts that share a band are compared on their full
shingle sets, and linked texts form components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.llm.components import connected_components, stored
from aevigil.llm.word_arrays import mix, shingle_sets, text_blocks
from aevigil.session import setting
from aevigil.sources.tables import read_table

#: Permutations, each with a minimum and a maximum.
PERMUTATIONS = 90

SIGNED = "id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"

#: Bytes of text whose words are hashed at once, which takes some fifty times as much memory.
TEXT_BYTES = 1 << 19
#: Bytes of texts or shingle sets handed to a task's Python at once; both sides hold them meanwhile.
BATCH_BYTES = 1 << 22

#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16


@dataclass(frozen=True)
class Likeness:
    """Words per shingle, and the percentage of their union that linked texts' shingle sets have in common."""

    words: int = 5
    percent: int = 80

    @property
    def band_values(self) -> int:
        """Signature values per band: texts at the threshold miss each other in all bands with a chance below one in a million."""
        bands = lambda r: 2 * PERMUTATIONS // r
        return max(r for r in (1, 2, 3, 4, 5, 6) if r == 1 or (1 - (self.percent / 100) ** r) ** bands(r) < 1e-6)


_rng = np.random.Generator(np.random.PCG64(7))
_TIMES = _rng.integers(1, 2**64, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def signature_bands(shingles: np.ndarray, band_values: int) -> np.ndarray:
    """The band hashes of one shingle set."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = _TIMES[:, None] * shingles[None, at : at + 2048]
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    values = np.concatenate([low, high]).reshape(-1, band_values)
    hashes = np.arange(1, len(values) + 1, dtype=np.uint64)
    for k in range(band_values):
        hashes = mix(hashes + values[:, k])
    return hashes.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each of many bins, one bit a bin.

    A shingle in only one of two sets flips one bit, so two sketches never
    differ in more bits than their sets differ in shingles.
    """
    bins = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_alike(like: Likeness) -> Column:
    """False only for sets a and b that are surely not alike, by their sizes and sketches."""
    apart = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS)), F.lit(0))
    alike_size = 100 * F.least("n_a", "n_b") >= like.percent * F.greatest("n_a", "n_b")
    return alike_size & ((100 + like.percent) * apart <= (100 - like.percent) * (F.col("n_a") + F.col("n_b")))


def signatures(like: Likeness):
    """A function from (id, text) to each text's set size, a digest of its set, its sketch and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch[1], TEXT_BYTES):
                part = batch.slice(a, b - a)
                sets = list(shingle_sets(part[1], like.words))
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                with np.errstate(over="ignore"):
                    bands = [signature_bands(s, like.band_values) if len(s) else None for s in sets]
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part[0],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(map(parity_sketch, sets), longs),
                        pa.array(bands, longs),
                    ],
                    ["id", "n_shingles", "set_key", "sketch", "bands"],
                )

    return sign


def full_sets(like: Likeness):
    """A function from (id, text) to each text's whole shingle set."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch[1], TEXT_BYTES):
                part = batch.slice(a, b - a)
                sets = [s.tobytes() for s in shingle_sets(part[1], like.words)]
                yield pa.RecordBatch.from_arrays([part[0], pa.array(sets, pa.binary())], ["id", "shingles"])

    return gather


def alike(like: Likeness):
    """A function that keeps the pairs whose sets are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= like.percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def stored_in_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    """``stored``, where Python gets few bytes at a time, so that long texts and large sets take little memory."""
    with setting(rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        return stored(rows, purpose)


def confirmed(pairs: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of ids whose full shingle sets are alike enough. ``texts`` has columns id and text."""
    pairs = stored(pairs.distinct(), "pairs")
    # Stored first, so that its size is known and few ids are sent to the texts instead of all texts to the ids.
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")
    sets = stored_in_small_batches(texts.join(wanted, "id", "left_semi").mapInArrow(full_sets(like), "id long, shingles binary"), "sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return stored_in_small_batches(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(alike(like), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", like: Likeness = Likeness()) -> DataFrame:
    """Each document's number of shingles and its component: columns id, n_shingles, component_id.

    Words are split at white space, A-Z count as lower case, and a text shorter
    than a shingle is one shingle. component_id is the smallest
    id reachable over links. A null text, or one without words, is linked with
    nothing. Keys are expected to be unique whole numbers; rows with a null key
    stand alone under a null component.

    Texts with equal shingle sets are one class, compared once. In a band that
    many classes share, each is first compared with two of them only: the one
    with the most company over all bands, and the smallest. Whatever the links
    found so far have not joined is then compared with all it shares a band
    with, so no link between components is missed. Small sketches of the sets
    first rule out the pairs that cannot be alike.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored_in_small_batches(texts.mapInArrow(signatures(like), SIGNED), "signatures")
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = full.groupBy("set_key").agg(F.min("id").alias("class"))
    heads = full.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    members = heads.select("id", "n_shingles", F.explode("bands").alias("band"))
    company = members.groupBy("band").agg(F.count("*").alias("company"), F.min("id").alias("first")).where("company > 1")
    shared = stored(members.join(company, "band"), "bands")

    popular = shared.groupBy("id").agg(F.sum("company").alias("popularity"))
    centre = shared.join(popular, "id").groupBy("band").agg(F.max_by("id", F.struct("popularity", "id")).alias("centre"))
    stars = shared.join(centre, "band").select("id", F.explode(F.array("first", "centre")).alias("other")).where("id <> other")
    stars = stars.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    links = confirmed(stars, texts, like)

    joined = connected_components(links)
    placed = shared.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = split.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    placed = placed.join(largest.where("parts > 1"), "band").join(heads.select("id", "sketch"), "id")
    placed = stored(placed.select("band", "id", "n_shingles", "component", "sketch", "largest"), "apart")
    # One side is everything outside the band's largest component.
    left = placed.where("component <> largest").drop("largest").toDF("band", "a", "n_a", "c_a", "sketch_a")
    right = placed.toDF("band", "b", "n_b", "c_b", "sketch_b", "largest")
    ordered = (F.col("c_b") == F.col("largest")) | (F.col("a") < F.col("b"))
    rest = left.join(right, (left["band"] == right["band"]) & (F.col("c_a") != F.col("c_b")) & ordered & may_be_alike(like))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(stars.distinct(), ["a", "b"], "left_anti")
    more = confirmed(rest, texts, like)

    found = connected_components(links.union(more)).withColumnRenamed("id", "class")
    # Stored apart from the final join, which can then split a set that very many copies share.
    by_set = stored(classes.join(found, "class", "left").select("set_key", F.coalesce("component", "class").alias("component_id")), "sets")
    alone = signed.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return full.join(by_set, "set_key").select("id", "n_shingles", "component_id").union(alone)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document at 85% of three-word shingles; one document of each is kept."""
    found = near_duplicates(read_table(spark, base_dir, "documents"), like=Likeness(words=3, percent=85))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
