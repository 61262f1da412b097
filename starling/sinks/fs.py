"""Small file-system helpers over the Hadoop FileSystem API.

They work on any storage Spark can write to (local disk, HDFS, object
stores), because they go through the same Hadoop client as Spark's own
readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a disk, own or shared, that Python can open too."""
    fs, _ = _fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if (st.isDirectory() or not dirs_only))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metrics, notes) in one piece."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def content_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (from metadata, no data read)."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def partition_folders(spark: SparkSession, root: str, columns: list[str]) -> list[tuple[list[str], str]]:
    """(partition values, folder) of a ``key=value`` partitioned table, from listings only."""
    from urllib.parse import unquote
    found = [([], root.rstrip("/"))]
    for col in columns:
        nxt = []
        for values, folder in found:
            for name in list_names(spark, folder):
                if name.startswith(f"{col}="):
                    nxt.append((values + [unquote(name.split("=", 1)[1])], f"{folder}/{name}"))
        found = nxt
    return found


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears at once and complete; fail if it exists already."""
    staged = f"{path}.{uuid.uuid4().hex[:12]}"
    write_text(spark, staged, text)
    rename(spark, staged, path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
