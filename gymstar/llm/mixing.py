"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymstar.llm.common import WORD, cut_lineage, matching_rows, row_key

SALTS = 64


def text_size(text: Column) -> Column:
    """Number of words (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source_key, source_size, target) for every source of ``sizes`` (source_key, size).

    Sources in key order weigh ``weights``, over and over, and share ``budget``
    times the total size. No target exceeds ``most`` times its source's size; what
    that cuts off is shared out again by weight. The shares end at one level (words
    per unit of weight) for all sources below their limit, which the sources in
    order of limit / weight give at once: it is the first level that the next
    source's limit doesn't undercut.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(Window.orderBy("source_key")) - 1)
                                                  % len(weights) + 1).cast("double"))
               .withColumn("most", most * F.col("source_size")))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(budget) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / open_weight)
    level = F.first(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level")), True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), "most"))).select(
        "source_key", "source_size", "target")


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
               seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    Every document of a source is expected target / source_size times. Running
    sums of that, plus one random offset per source, pass an integer once for every
    copy taken. Documents stand in order of size, so the words taken stay
    within about one document's size of the target. The order is cut into slots
    (size class and a hash of the id); each slot starts where the slots before it
    end, so no task holds a whole source. Texts that are null or empty have size 0. Sources
    stand in code-point order, null last. Repeated rows each count; equal runs give equal results.
    """
    return _copies(docs, F.col("doc_id").cast("long"), weights, budget, most, seed)


def _copies(docs: DataFrame, key: Column, weights: tuple[int, ...], budget: float, most: float, seed: int) -> DataFrame:
    """What ``mix_counts`` returns, with ``key`` as doc_id."""
    size_class = F.floor(16 * F.log2(F.col("size") + F.lit(1.0))).cast("int")
    # "0" and "1" in front keep null apart from every name, and behind them.
    sized = cut_lineage(docs.select(
        key.alias("doc_id"), F.col("source").cast("string"), text_size(F.col("text")).alias("size"))
        .withColumn("source_key", F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")))
        .withColumn("class", size_class).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")))
    slot = ["source_key", "class", "salt"]
    slots = sized.groupBy(*slot).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    ahead = Window.partitionBy("source_key").orderBy("class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    placed = (slots.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
              .join(source_targets(slots, weights, budget, most), "source_key")
              .select(*slot, "before", "source_size", "target", offset.alias("offset")))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*slot).orderBy("size", "doc_id"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    passed = lambda n: F.floor(n * F.col("rate") + F.col("offset"))
    return (sized.join(placed, slot).withColumn("rate", rate).withColumn("place", place)
            .withColumn("copies", (passed(F.col("place")) - passed(F.col("place") - 1)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_counts`` says, with the columns of ``docs``.

    Rows that share a doc_id, or have none, are told apart by source and text. Rows that agree in all three
    are each taken their mean number of times, rounded.
    """
    columns = ["doc_id", "source", "text"]
    copies = (_copies(docs, row_key(*columns), weights, budget, most, seed).groupBy(F.col("doc_id").alias("_key"))
              .agg(F.round(F.avg("copies")).cast("int").alias("_copies")).where("_copies > 0"))
    return (matching_rows(docs, columns, copies)
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*"))
