"""Path operations on the cluster's file system (HDFS, object stores or local).

Tables are directories. Publishing a staged table is a rename, which the
Hadoop FileSystem API performs on whatever file system the path names.
Only paths that this library created in the same run are ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if fs.exists(d):
        raise OSError(f"could not move {src}: {dst} exists")
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder that hold data: marker and checksum files are left out."""
    fs, p = _path(spark, path)
    return sorted(name for f in fs.listStatus(p) if not (name := f.getPath().getName()).startswith(("_SUCCESS", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _path(spark, path)
    given = fs.open(p)
    try:
        return bytes(given.readAllBytes()).decode()
    finally:
        given.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory that this library made earlier in the same run."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def sibling(path: str, tag: str) -> str:
    """A fresh, unused path next to ``path`` (same file system, so renames are cheap)."""
    return f"{path.rstrip('/')}.__{tag}_{uuid.uuid4().hex[:12]}"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and scratch tables go there so every executor can read them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for scratch tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for a table of this run under the shared work folder."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
