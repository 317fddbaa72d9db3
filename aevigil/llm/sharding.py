"""Reproducible shuffled shards: a Feistel permutation over global row numbers.

Every row gets a number from 0 to N-1, a keyed permutation moves the number to
a shuffled position, and shard and slot follow from the position by division.
Shard sizes differ by one row at most, slots have no gaps, and the same rows
and seed give the same shards however the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aevigil.llm.columns import let
from aevigil.sources.tables import read_table

ROUNDS = 4
NUMBERING_BUCKETS = 4096


def row_numbers(rows: DataFrame, key: str, out: str = "row_number") -> DataFrame:
    """Number all rows from 0 without gaps, in an order set by ``key`` and, among rows that share one, by their content.

    Rows are dealt into hash buckets of the key and numbered within them; a
    bucket starts where the buckets before it end. Only the table of bucket
    sizes, at most NUMBERING_BUCKETS rows, is ever in one task. Repeated and
    null keys get different numbers.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS))
    sizes = rows.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    content = F.xxhash64(*[F.col(f.name) for f in rows.schema.fields if "map<" not in f.dataType.simpleString()])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, content))
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_within", within)
        .join(F.broadcast(starts), "_bucket")
        .withColumn(out, F.col("_start") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_start")
    )


def permuted(number: Column, n: int, seed: int) -> Column:
    """Where a keyed permutation of 0..n-1 moves ``number``.

    The Feistel network works on pairs (left, right) of a grid of at least n
    cells with sides near the square root of n. A position outside 0..n-1 is
    permuted again until it falls inside (cycle walking).
    """
    side = max(1, math.isqrt(max(n - 1, 0)) + 1)
    other = max(1, -(-n // side))

    def turn(value: Column, by: Column, i: int, size: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(by, F.lit(seed), F.lit(i)), F.lit(size)), F.lit(size))

    def rounds(left: Column, right: Column, i: int = 0) -> Column:
        if i == 2 * ROUNDS:
            return left * F.lit(other) + right
        if i % 2:
            return let(turn(right, left, i, other), lambda r: rounds(left, r, i + 1))
        return let(turn(left, right, i, side), lambda l: rounds(l, right, i + 1))

    def once(x: Column) -> Column:
        return rounds(F.floor(x / F.lit(other)), F.pmod(x, F.lit(other)))

    # Fewer than `side` cells lie outside, so `side` more walks always end inside. On a large
    # grid a walk stays outside with a chance below 1/side, and 64 in a row do not happen.
    walks = F.sequence(F.lit(0), F.lit(min(side, 64)))
    walked = F.aggregate(walks, number, lambda x, i: F.when((i == 0) | (x >= n), once(x)).otherwise(x))
    outside = F.raise_error(F.lit("the walk did not return to the row numbers"))
    return let(walked, lambda x: F.when(x < n, x).otherwise(outside))


def assign_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards-1) and ``slot`` (0, 1, ... within the shard) to every row.

    An empty table stays empty. Repeated rows are rows of their own. Columns
    of the input named shard or slot are replaced.
    """
    n = rows.count()
    position = permuted(F.col("_row"), n, seed)
    return (
        row_numbers(rows.drop("shard", "slot"), key, "_row")
        .withColumn("_position", position)
        .withColumn("shard", F.pmod("_position", F.lit(n_shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / n_shards).cast("long"))
        .drop("_row", "_position")
    )


def write_shards(rows: DataFrame, key: str, n_shards: int, path: str, seed: int = 0) -> None:
    """Write the rows as one folder per shard, each in slot order."""
    sharded = assign_shards(rows, key, n_shards, seed)
    sharded.repartition(n_shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shuffled shards of all documents, with each document's size and checksum.

    Shards hold equally many rows, one apart at most. A null text has size 1
    and the checksum of no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(sized, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
