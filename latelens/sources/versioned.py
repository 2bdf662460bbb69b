"""Versioned output folders: replace outputs without deleting anything.

Each write goes to a new folder ``<target>/v=<UTC time>-<random>``; readers
take the newest version that carries Spark's ``_SUCCESS`` marker.  A new
version therefore replaces the old one atomically for readers, a run stopped
half way is never read, and nothing written earlier is removed by this library
(retention of old versions is left to the storage's own lifecycle rules).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

VERSION_PREFIX = "v="


def new_version_path(target: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, folder: str) -> bool:
    fs, p = _fs(spark, folder.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def is_file_sink(spark: SparkSession, folder: str) -> bool:
    """Whether a folder is kept by Spark's streaming file sink, whose log decides which files readers see."""
    fs, p = _fs(spark, folder.rstrip("/") + "/_spark_metadata")
    return bool(fs.exists(p))


def children(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Child folders of target named prefix*, sorted by name."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith(prefix))
    return [f"{target.rstrip('/')}/{n}" for n in names]


def complete_children(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Those children that hold Spark's success marker."""
    return [c for c in children(spark, target, prefix) if is_complete(spark, c)]


def versions(spark: SparkSession, target: str) -> list[str]:
    """All versions under target, finished or not, from the oldest to the newest."""
    return children(spark, target, VERSION_PREFIX)


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest finished version."""
    return next((v for v in reversed(versions(spark, target)) if is_complete(spark, v)), None)
