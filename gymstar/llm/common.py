"""Pieces that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.session import shared_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def row_key(*columns: str) -> Column:
    """128 bits that stand for the values of ``columns``; null is a value like any other.

    Tells rows apart that share an id or have none.
    """
    sized = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.md5(F.concat(*(sized(F.col(c).cast("string")) for c in columns)))


def matching_rows(docs: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """(_key, _row, further columns of ``keys``): the rows of ``docs``, each as one struct, whose ``row_key(*columns)`` is in ``keys`` (_key, ...)."""
    return docs.select(row_key(*columns).alias("_key"), F.struct("*").alias("_row")).join(keys, "_key")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    A lost executor then costs no recomputation of what stands before it. Spark
    removes the files itself when nothing refers to them any more and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the session's shared folder for tables that are only needed meanwhile."""
    path = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def labelled_sample(labels: DataFrame, label: str, limit: int, fold: Column | None = None) -> DataFrame:
    """At most ``limit`` labelled documents as (doc_id, label 0/1), the same ones on every run.

    ``fold`` (a condition on doc_id) narrows the rows that may be learnt from. Rows
    whose label is neither 0 nor 1 are left out; of repeated ids the largest label holds.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if fold is not None:
        rows = rows.where(fold)
    return (rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
