"""Shared working space for jobs that write (stores, landing folders, checkpoints).

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, a
location every executor can reach. When the setting is missing, which only
happens in a local session such as a test, a fresh local folder is created and
registered as the checkpoint directory. On a cluster a missing setting is an
error: a machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when unset."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="aevigil-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/aevigil/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give the session's setting ``key`` another value while the block runs."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def kept(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` in as many partitions as their size asks for.

    Spark otherwise keeps one for every shuffle partition, and each later read
    starts as many tasks, however few rows there are.
    """
    with setting(rows.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        return rows.persist()


def planned_together(plans: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """The DataFrame that each of ``plans`` makes, by its name.

    Making one is mostly waiting for Spark to analyze it, step by step, so all are made at once.
    """
    with ThreadPoolExecutor(len(plans)) as pool:
        made = {name: pool.submit(plan) for name, plan in plans.items()}
    return {name: plan.result() for name, plan in made.items()}


@contextmanager
def short_listings(spark: SparkSession) -> Iterator[None]:
    """List the files of each micro-batch in a few tasks per core, not one task per file, while the block runs.

    A file stream looks this setting up for every micro-batch, in the session that made it.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with setting(spark, key, min(int(spark.conf.get(key)), 2 * spark.sparkContext.defaultParallelism)):
        yield
