"""Removal of boilerplate lines: those that a large share of one site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage
from gymstar.llm.near_duplicates import fingerprints, linked_fingerprints

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A 64-bit key of the line; white space around it doesn't count."""
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), line_key)


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Per host the keys of its boilerplate lines: (host, lines array<long>).

    A line is boilerplate if more than ``ratio`` of the host's pages carry it, and at
    least ``min_pages`` of them. A page counts once however often it repeats the
    line, and a host's pages whose texts are near copies count as one: copies of a text don't make
    its lines boilerplate, and one of them can still be chosen later. A host has at most (lines of a page / ratio) such lines, however large it is.
    """
    blank = F.xxhash64(F.lit(""))
    marked = cut_lineage(fingerprints(docs.select(F.col(host).alias("host"), line_keys(F.col("text")).alias("lines"), "text")).distinct())
    page = linked_fingerprints(cut_lineage(marked.select("fingerprint").distinct()))
    # A null line stands for the page itself, so that one grouping counts both.
    pages = marked.join(page, "fingerprint").select("host", "root", F.col("lines").isNull().alias("missing"), F.explode(F.concat(
        F.array(F.lit(None).cast("long")), F.array_distinct(F.coalesce("lines", F.array().cast("array<long>"))))).alias("line")).distinct()
    counts = pages.where(F.col("line").isNull() | (F.col("line") != blank)).groupBy("host", "line").count()
    totals = counts.where("line IS NULL").select(F.col("host").alias("of"), F.col("count").alias("pages"))
    return (counts.where((F.col("line").isNotNull()) & (F.col("count") >= min_pages))
            .join(totals, F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("count") > ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.05,
                           min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text`` and their number in ``dropped_lines``.

    Every row stays, also one that loses all its lines (its text is then empty).
    Rows without a host form a host of their own. Null texts stay null, blank
    lines stay. A column named dropped_lines is replaced. Spark broadcasts the line lists if they are
    small, and otherwise splits the pages of a large host over several tasks.
    """
    found = boilerplate_lines(docs, host, ratio, min_pages).select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    # The whole row in one column, so that none of its names can meet a helper's.
    joined = docs.drop("dropped_lines").select(F.struct("*").alias("_row")).join(found, F.col(f"_row.{host}").eqNullSafe(F.col("_host")), "left")
    text = F.col("_row.text")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_lines", line_key(line)))
    hit = F.col("_lines").isNotNull() & F.arrays_overlap(line_keys(text), F.col("_lines"))
    return (joined.withColumn("_kept", F.when(hit, kept))
            .withColumn("dropped_lines", F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(F.size(F.split(text, "\n")) - F.size("_kept")))
            .withColumn("_row", F.col("_row").withField("text", F.when(F.col("_kept").isNull(), text).otherwise(F.array_join("_kept", "\n"))))
            .select("_row.*", "dropped_lines"))
