"""Versioned warehouse folders with all-or-nothing publishing.

A job writes every table of one run under ``<root>/runs/<run_id>/`` and, only
when all of them are complete, creates the empty commit marker
``<root>/_published/<run_id>``. Creating one small file is atomic on HDFS,
object stores and local disks alike, so readers see either the whole new
version or the previous one. The current version is the newest run with a
marker; a run stopped before its marker is never visible, and rerunning
simply writes a new run. Paths go through Hadoop's FileSystem API, so any
filesystem Spark can write works.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

RUNS = "runs"
MARKERS = "_published"

# Versions that this process has published; only these may be removed again.
_made: set[tuple[str, str]] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{RUNS}/{run_id}"


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Make run ``run_id`` the current version of ``root``."""
    path, fs = _fs(spark, f"{root.rstrip('/')}/{MARKERS}/{run_id}")
    fs.create(path, False).close()
    _made.add((root.rstrip("/"), run_id))


def retire_older(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """Remove all but the newest ``keep`` published versions, if this process made them; return the others.

    What earlier processes left may still be in use elsewhere. Its folders are named
    in the result, for whoever looks after the storage.
    """
    left = []
    for run in published_runs(spark, root)[:-keep]:
        if (root.rstrip("/"), run) in _made:
            remove(spark, f"{root.rstrip('/')}/{MARKERS}/{run}")
            remove(spark, run_path(root, run))
        else:
            left.append(run_path(root, run))
    return left


def write_part(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder below ``folder`` and read it from there."""
    path = f"{folder.rstrip('/')}/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def input_version(spark: SparkSession, root: str | None) -> str:
    """A short name for the present state of all files under ``root``; it changes when any of them does.

    Without a folder, as for tables made in memory, every call gives a new name.
    """
    if not root:
        return uuid.uuid4().hex[:12]
    p, fs = _fs(spark, root)
    state, folders = [], [p]
    while folders:
        for s in fs.listStatus(folders.pop()):
            if s.isDirectory():
                folders.append(s.getPath())
            else:
                state.append(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:12]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small text file at ``path``."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """All published runs of ``root``, oldest first."""
    path, fs = _fs(spark, f"{root.rstrip('/')}/{MARKERS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run of ``root``, or None."""
    names = published_runs(spark, root)
    return names[-1] if names else None


def current_path(spark: SparkSession, root: str) -> str:
    run = current_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return run_path(root, run)
