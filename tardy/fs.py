"""Small file-system queries through Hadoop's FileSystem API.

Works for every file system the cluster can reach (local, HDFS, object
stores), unlike ``os.path``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Sorted version numbers of ``<path>/v=<n>`` folders."""
    out = []
    for name in child_names(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself (recursive)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
