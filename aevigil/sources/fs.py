"""File-system operations through Hadoop's FileSystem API.

Used only for metadata steps that Spark's writers do not offer: renaming a
finished file or folder into place and listing a folder. Going through the
JVM keeps them valid for every file system the cluster is configured for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the machines' own file tree names it, or None if it lies in another store.

    As for Spark's writers, a folder that several machines use must be mounted on all of them.
    """
    fs, p = hadoop_path(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; false if ``dst`` exists or the rename fails."""
    fs, s = hadoop_path(spark, src)
    _, d = hadoop_path(spark, dst)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging, pending)."""
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small UTF-8 text file (a commit record); fails if it exists unless ``overwrite``."""
    fs, p = hadoop_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file whole."""
    fs, p = hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty if it does not exist."""
    fs, p = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents where they are missing."""
    fs, p = hadoop_path(spark, path)
    fs.mkdirs(p)
