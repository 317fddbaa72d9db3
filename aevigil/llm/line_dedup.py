"""Removing repeated passages, found as runs of lines by a rolling hash.

For every line, the shortest run of lines that counts as a passage is hashed
both from that line onwards and up to it. Any longer repeated passage is made
up of such runs, whatever lines stand around it. Runs whose hash occurs more
than once in the corpus are compared by their bytes, and the lines of all but
the first are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.llm.columns import let
from aevigil.llm.components import stored
from aevigil.sources.tables import read_table

#: Words that make a line a passage by itself, and characters that any passage has at least.
LONG_LINE = 50
LEAST_CHARS = 100
#: Odd factor of the rolling hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def words(text: Column) -> Column:
    """Number of words, taken as one more than there are plain spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def text_lines(text: Column) -> Column:
    """The lines of a text; joined by line feeds they give the text. A null text has none."""
    return F.coalesce(F.split(text, "\n", -1), F.array().cast("array<string>"))


def line_marks(text: Column) -> Column:
    """What is to be known of each line to find passages: its hash, its length and whether it is a passage by itself."""
    alone = lambda x: (F.length(x) >= LEAST_CHARS) & (words(x) >= LONG_LINE)
    return F.transform(text_lines(text), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("chars"), alone(x).alias("alone")))


def flat(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists one after another, and where each list begins and ends."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values[offsets[0] : offsets[-1]], offsets - offsets[0]


def passage_runs(marks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shortest passages from each line onwards and up to it, in order: text, first line, line after the last, hash.

    A passage has LEAST_CHARS characters, and several lines or one of LONG_LINE words.
    """
    lines, offsets = flat(marks)
    n = len(lines)
    hashes, alone = lines.field("hash").to_numpy().view(np.uint64), lines.field("alone").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(marks)), np.diff(offsets))
    at = np.concatenate([[0], np.cumsum(lines.field("chars").to_numpy().astype(np.int64) + 1)])
    every = np.arange(n)
    ends = np.where(alone, every + 1, np.maximum(np.searchsorted(at, at[:-1] + LEAST_CHARS + 1), every + 2))
    starts = np.where(alone, every, np.minimum(np.searchsorted(at, at[1:] - LEAST_CHARS - 1, "right") - 1, every - 1))
    ahead, back = ends <= offsets[owner + 1], starts >= offsets[owner]
    runs = np.concatenate([np.stack([every, ends], 1)[ahead], np.stack([starts, every + 1], 1)[back]])
    first, last = np.unique(runs, axis=0).T if len(runs) else np.zeros((2, 0), np.int64)
    powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(FACTOR)[:n])])
    of_run = (sums[last] - sums[first]) * powers(INVERSE)[first]
    text = owner[first]
    return text, first - offsets[text], last - offsets[text], of_run.view(np.int64)


def per_text(values: pa.Array, text: np.ndarray, n: int) -> pa.Array:
    """Values as a list for each of n texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), values)


def run_hashes(marks: pa.Array) -> pa.Array:
    """Hashes of a text's passages."""
    text, _, _, hashes = passage_runs(marks)
    return per_text(pa.array(hashes), text, len(marks))


def runs_among(marks: pa.Array, wanted: pa.Array) -> pa.Array:
    """A text's passages that have one of the wanted hashes."""
    text, first, last, hashes = passage_runs(marks)
    kept = np.isin(hashes, flat(wanted)[0].to_numpy())
    columns = [pa.array(hashes[kept]), pa.array(first[kept], pa.int32()), pa.array((last - first)[kept], pa.int32())]
    return per_text(pa.StructArray.from_arrays(columns, ["hash", "first", "size"]), text[kept], len(marks))


def lines_to_keep(marks: pa.Array, repeated: pa.Array) -> pa.Array:
    """Whether each line of a text stays, by the text's repeated passages (hash, later).

    Passages marked as later go. Of the others the first in the text stays, and
    so do those that overlap it.
    """
    offsets = flat(marks)[1]
    known, bounds = flat(repeated)
    stays = np.ones(offsets[-1], bool)
    text, first, last, hashes = passage_runs(marks)
    kept = np.isin(hashes, known.field("hash").to_numpy())
    later, kept_until, current = {}, {}, -1
    for i, a, b, h in zip(*(x[kept].tolist() for x in (text, first, last, hashes)), strict=True):
        if i != current:
            own = known[bounds[i] : bounds[i + 1]]
            later, kept_until, current = dict(zip(own.field("hash").to_pylist(), own.field("later").to_pylist(), strict=True)), {}, i
        if h in later and (later[h] or a >= kept_until.setdefault(h, b)):
            stays[offsets[i] + a : offsets[i] + b] = False
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(stays))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without passages that occur earlier in the corpus.

    The first occurrence, by smallest key and then by place in the text, stays.
    All rows and columns are kept; a text that loses everything is empty, a
    null text stays null. Rows that share a key share their fate: only repeats
    within the text itself or of a smaller key are removed. Rows with a null
    key are never the first where another row has the passage.
    """
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    hashes = F.arrow_udf(run_hashes, "array<bigint>")(line_marks(F.col("_text")))
    seen = stored(texts.select("_id", hashes.alias("hashes")).select("_id", F.explode("hashes").alias("hash")), "passages")
    repeated = stored(seen.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "passages")
    wanted = seen.join(repeated, "hash").groupBy(F.col("_id").alias("_of")).agg(F.collect_set("hash").alias("wanted"))
    # Only passages whose hash repeats are compared by their bytes; different ones that share a hash all stay.
    among = F.arrow_udf(runs_among, "array<struct<hash: bigint, first: int, size: int>>")
    runs = texts.join(wanted, F.col("_id").eqNullSafe(F.col("_of"))).withColumn("runs", among(line_marks(F.col("_text")), F.col("wanted")))
    passage = lambda lines, run: F.struct(run["hash"].alias("hash"), F.array_join(F.slice(lines, run["first"] + 1, run["size"]), "\n").alias("passage"))
    passages = let(text_lines(F.col("_text")), lambda lines: F.transform("runs", lambda run: passage(lines, run)))
    found = stored(runs.select("_id", F.explode(passages).alias("run")).select("_id", "run.*"), "passages")
    same = found.groupBy("hash").agg(F.min("_id").alias("owner"), F.min("passage").alias("a"), F.max("passage").alias("b"))
    owners = stored(same.where("a = b").select("hash", "owner"), "passages")
    later = (~F.col("_id").eqNullSafe(F.col("owner"))).alias("later")
    marks = found.select("_id", "hash").distinct().join(owners, "hash").groupBy("_id").agg(F.collect_list(F.struct("hash", later)).alias("_repeated"))
    joined = docs.join(marks, docs[key].eqNullSafe(marks["_id"]), "left")
    changed = F.col("_repeated").isNotNull()
    none = lambda kind: F.array().cast(kind)
    looked_at = F.when(changed, line_marks(docs[text])).otherwise(none("array<struct<hash: bigint, chars: int, alone: boolean>>"))
    stays = F.arrow_udf(lines_to_keep, "array<boolean>")
    joined = joined.withColumn("_stays", stays(looked_at, F.coalesce("_repeated", none("array<struct<hash: bigint, later: boolean>>"))))
    kept = F.array_join(F.filter(F.split(docs[text], "\n", -1), lambda x, i: F.get("_stays", i)), "\n")
    cleaned = F.when(changed, kept).otherwise(docs[text])
    return joined.select(*(cleaned.alias(c) if c == text else docs[c] for c in docs.columns))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text after repeated passages are removed, and how many characters went."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    cleaned = remove_repeated_chunks(docs)
    return cleaned.select("doc_id", "text", (F.col("chars_before") - F.length("text")).cast("long").alias("removed_chars"))
