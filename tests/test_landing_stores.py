"""Landing on a mounted file system and in a store that only Spark reaches."""

from __future__ import annotations

import os

from aevigil.schema import LANDED_COLUMNS
from aevigil.session import short_listings

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def made_up_reports(spark):
    """Reports of two files, made up for the test, with values that need quotes."""
    texts = ["plain", 'a "quoted", one', "two\nlines", " edge ", "", None]
    rows = [(*[texts[(k + i) % 6] for i in range(11)], k, f"f {k % 2}.csv") for k in range(12)]
    columns = ", ".join(f"{c} {'int' if c == 'seriousness_score' else 'string'}" for c in LANDED_COLUMNS if c != "landed_at")
    return spark.createDataFrame(rows, columns)


def read_files(folder: str) -> dict[str, list[bytes]]:
    """Each report file's header and its records in any order."""
    found = {}
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(f"{folder}/{name}", "rb") as file:
                header, rest = file.read().split(b"\n", 1)
            found[name] = [header, *sorted(rest.split(b"\n"))]
    return found


def test_listings_are_short_only_while_asked_for(spark):
    before = spark.conf.get(LISTING)
    with short_listings(spark):
        assert int(spark.conf.get(LISTING)) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING) == before
