"""Starting streams with settings of their own."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(spark: SparkSession, writer: DataStreamWriter, shuffle_partitions: int) -> StreamingQuery:
    """Start ``writer`` with as many shuffle partitions as suit the number of keys in its state.

    Every partition writes a state file in each micro-batch, even without a
    row. A stream copies the session's settings as it starts, so the session
    gets its own back at once. A stream that goes on from a checkpoint keeps the
    number that it began with.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)
