"""Finds the catalog drug behind a misspelt name without comparing every name with every drug.

Two texts that at most two insertions, deletions or replacements tell apart
have a text in common once up to two characters are left out of each. So names
and catalog are joined on such shortened texts, and only the pairs that meet
there have their edit distance taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aevigil.operators.cases import clean_name

#: The greatest number of edits that a misspelling may have.
MOST_EDITS = 2


def without_one(text: Column) -> Column:
    """The text and every text that leaves out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.when(F.char_length(text) > 0, F.array_append(shorter, text)).otherwise(F.array(text))


def shortened(text: Column) -> Column:
    """The distinct texts that leave out up to ``MOST_EDITS`` characters."""
    found = F.array(text)
    for _ in range(MOST_EDITS):
        found = F.array_distinct(F.flatten(F.transform(found, without_one)))
    return found


def misspelt_drugs(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every reported drug name that is not in the catalog, with the nearest catalog name.

    Names are compared in lower case and without white space around them.
    ``distance`` is the fewest edits to a catalog name and ``candidates`` the
    number of catalog rows that near; ``catalog_name`` is given only if there
    is one. A name longer than every catalog name by more than the edits
    allowed is not shortened at all, as it can't be near one.
    """
    names = reports.groupBy("drug_name").agg(F.count(F.lit(1)).alias("reports")).withColumn("_name", F.lower(clean_name("drug_name")))
    drugs = catalog.select("drug_name", F.lower(clean_name("drug_name")).alias("_drug")).where("_drug IS NOT NULL")
    known = drugs.select(F.col("_drug").alias("_name")).distinct()
    unknown = names.where("_name IS NOT NULL").join(known, "_name", "left_anti")

    longest = drugs.agg(F.max(F.char_length("_drug"))).scalar()
    near = unknown.select("_name").distinct().where(F.char_length("_name") <= longest + MOST_EDITS)
    left = near.select("_name", F.explode(shortened(F.col("_name"))).alias("_part"))
    right = drugs.select(F.col("drug_name").alias("_catalog_name"), "_drug", F.explode(shortened(F.col("_drug"))).alias("_part"))
    pairs = left.join(right, "_part").select("_name", "_catalog_name", "_drug").distinct()
    measured = pairs.withColumn("_edits", F.levenshtein("_name", "_drug", MOST_EDITS)).where("_edits >= 0")
    # Count catalog rows, also those that differ in case or white space only.
    by_distance = measured.groupBy("_name", "_edits").agg(F.count(F.lit(1)).alias("_n"), F.min("_catalog_name").alias("_only"))
    nearest = by_distance.groupBy("_name").agg(F.min(F.struct("_edits", "_n", "_only")).alias("_best"))
    return unknown.join(nearest, "_name", "left").select(
        "drug_name",
        "reports",
        F.when(F.col("_best._n") == 1, F.col("_best._only")).alias("catalog_name"),
        F.col("_best._edits").alias("distance"),
        F.coalesce("_best._n", F.lit(0)).cast("long").alias("candidates"),
    )
