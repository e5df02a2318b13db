"""Look at paths through Spark's own file systems, so that a path without a scheme means the same as in a read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _located(spark, path)
    return files.exists(at)


def is_file(spark: SparkSession, path: str) -> bool:
    files, at = _located(spark, path)
    return files.exists(at) and files.getFileStatus(at).isFile()


def listing(spark: SparkSession, path: str) -> dict[str, bool]:
    """The names in a folder and whether each is a folder itself; empty if there is no such folder."""
    files, at = _located(spark, path)
    if not files.exists(at) or files.getFileStatus(at).isFile():
        return {}
    return {status.getPath().getName(): status.isDirectory() for status in files.listStatus(at)}
