"""Settings that a stream takes along when it starts."""

from __future__ import annotations

from aevigil.streaming.starting import PARTITIONS, start_stream


def test_partitions_hold_while_the_stream_starts_and_are_restored(spark):
    class Writer:
        def start(self):
            return spark.conf.get(PARTITIONS)

    before = spark.conf.get(PARTITIONS)
    assert start_stream(spark, Writer(), 3) == "3"
    assert spark.conf.get(PARTITIONS) == before
