"""Plain files in the stores that Spark reads and writes, opened from driver or workers."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme) }:{rest}")


def _hadoop_file(spark: SparkSession, path: str):
    """The Hadoop file system of a path, as configured for Spark, and the path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the file system that Spark takes it to be in, so that workers open the same one."""
    store, target = _hadoop_file(spark, path)
    return store.makeQualified(target).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small control file from the driver, in place of an older one; needs no Spark job."""
    store, target = _hadoop_file(spark, path)
    out = store.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of one small control file, or None if there is none."""
    store, target = _hadoop_file(spark, path)
    if not store.exists(target):
        return None
    stream = store.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder; none if it does not exist."""
    store, target = _hadoop_file(spark, path)
    if not store.exists(target):
        return []
    return sorted(entry.getPath().getName() for entry in store.listStatus(target))
