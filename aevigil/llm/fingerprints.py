"""Threshold-scaled document fingerprints.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range. Two fingerprints can be merged by union and compared by overlap, also
between a short text and a very long one. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aevigil.llm.columns import let

WORDS_PER_SHINGLE = 5
HASH_BITS = 40
# A text of many shingles keeps one hash in SCALE; a shorter one keeps more, down to all of them.
SCALE = 8
SHORT = 32


def shingle_hashes(text: Column) -> Column:
    """Distinct hashes of all runs of five words of the text, letter case aside.

    A text of one to four words counts as one run; a null text or one without
    words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - WORDS_PER_SHINGLE, F.lit(0)))
        run = lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(WORDS_PER_SHINGLE)))
        of_text = F.transform(starts, lambda i: F.shiftrightunsigned(run(i), 64 - HASH_BITS))
        return F.when(F.size(hashed) > 0, F.array_distinct(of_text)).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column) -> Column:
    """The fingerprint as a struct of its scale and its sorted hashes, a function of the text alone.

    With scale s every hash below 2**HASH_BITS / s is kept. The scale is SCALE,
    or less for texts of fewer than SCALE * SHORT shingles.
    """
    def scale_for(n: Column) -> Column:
        return F.when(n < 2 * SHORT, 1).when(n < 4 * SHORT, 2).when(n < SCALE * SHORT, 4).otherwise(SCALE)

    def keep(hashes: Column, scale: Column) -> Column:
        return F.struct(scale.alias("scale"), F.array_sort(below(hashes, scale)).alias("hashes"))

    return let(shingle_hashes(text), lambda hashes: let(scale_for(F.size(hashes)), lambda scale: keep(hashes, scale)))


def below(hashes: Column, scale: Column) -> Column:
    """The hashes that a fingerprint of this scale keeps."""
    return let(F.floor(F.lit(2**HASH_BITS) / scale), lambda limit: F.filter(hashes, lambda h: h < limit))


def fingerprint_string(fp: Column) -> Column:
    """The fingerprint as text: its scale, a colon, and its hashes in hexadecimal."""
    digits = HASH_BITS // 4
    return F.concat(fp["scale"].cast("string"), F.lit(":"), F.array_join(F.transform(fp["hashes"], lambda h: F.lpad(F.hex(h), digits, "0")), ""))


def _compared(a: Column, b: Column, measure: Callable[[Column, Column, Column], Column]) -> Column:
    """``measure`` of the hashes in both, in a and in b, counted below the stricter threshold of the two."""
    def count(scale: Column) -> Column:
        sides = F.struct(below(a["hashes"], scale).alias("a"), below(b["hashes"], scale).alias("b"))
        return let(sides, lambda x: measure(F.size(F.array_intersect(x["a"], x["b"])), F.size(x["a"]), F.size(x["b"])))

    return let(F.greatest(a["scale"], b["scale"]), count)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles common to both among the shingles of either, 0 to 1.

    Two fingerprints that are equal, empty ones included, have likeness 1.
    """
    share = _compared(a, b, lambda both, in_a, in_b: F.try_divide(both, in_a + in_b - both))
    return F.when(a == b, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 for an a without shingles.

    Null, for unknown, if none of a's hashes lies below the stricter threshold
    of the two, as happens with a short text against a long one.
    """
    share = _compared(a, b, lambda both, in_a, in_b: F.try_divide(both, in_a))
    return F.when(F.size(a["hashes"]) == 0, 1.0).otherwise(share)
