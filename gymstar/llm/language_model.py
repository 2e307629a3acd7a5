"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are rounded to levels that grow by about the square root of
two. The filter holds each n-gram once for every level up to its own, so probing level after level
until one is absent recovers the count. It grows with the n-grams and goes to every worker in parts
of bounded size, of which a worker opens one at a time. The probability of a word mixes its share
after the word before with its share of all text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage, scratch_folder

# Lowest count of each level: 1, 2, 3, 4, 6, 8, 12, ...
LEVELS = np.array([1, *(n for i in range(1, 62) for n in (2 ** i, 3 * 2 ** (i - 1)))])
SEGMENT_BITS, PROBES = 1 << 21, 8
SEGMENT_ENTRIES = int(SEGMENT_BITS * np.log(2) / PROBES)  # at which half of a segment's bits are set
PART_SEGMENTS = 512  # 128 MB
PAIR_WEIGHT = 0.2
FREQUENT_WORDS = 500_000
CHARS_AT_ONCE = 4_000_000
END = xxhash.xxh64_intdigest(b"\n")  # no word holds a line break


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + after)


def token_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, one text after another, and each text's number of tokens (words and one end)."""
    split = [(t or b"").lower().split() for t in texts]
    lengths = np.array([len(s) + 1 for s in split], np.int64)
    keys = np.full(lengths.sum(), END, np.uint64)
    word = np.ones(len(keys), bool)
    word[np.cumsum(lengths) - 1] = False
    keys[word] = np.fromiter(map(xxhash.xxh64_intdigest, (w for s in split for w in s)), np.uint64, word.sum())
    return keys, lengths


def top_count(keys: np.ndarray, top_keys: np.ndarray, top_counts: np.ndarray) -> np.ndarray:
    """Count of each key in the sorted table of frequent words (0: not there)."""
    if not len(top_keys):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(top_keys, keys), len(top_keys) - 1)
    return np.where(top_keys[at] == keys, top_counts[at], 0)


def history(keys: np.ndarray) -> np.ndarray:
    """The token before each token; an end stands before a text's first word."""
    return np.concatenate([[np.uint64(END)], keys[:-1]]) if len(keys) else keys


def _portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    step = max(1, len(batch) * CHARS_AT_ONCE // max(1, batch.column(column).nbytes))
    for i in range(0, len(batch), step):
        yield batch.slice(i, step)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(pair boolean, key long, n long): how often each token and each pair of neighbours occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for part in _portions(batch, 0):
                    keys, _ = token_keys(part.column(0).cast(pa.binary()).to_pylist())
                    for pair, grams in ((False, keys), (True, pair_keys(history(keys), keys))):
                        distinct, n = np.unique(grams, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), pair)), pa.array(distinct.view(np.int64)),
                                                          pa.array(n)], ["pair", "key", "n"])
    partial = docs.select(F.col("text").cast("string")).mapInArrow(run, "pair boolean, key long, n long")
    return partial.groupBy("pair", "key").agg(F.sum("n").alias("n"))


def _steps(keys: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """First bit position of each key and level, and the distance to the next ones (before cutting to the segment)."""
    first = mixed(keys + np.uint64(0x2545F4914F6CDD1D) * np.asarray(level).astype(np.uint64))
    return first, (first >> np.uint64(32)) | np.uint64(1)


def level_of(n: Column) -> Column:
    """Level of a count: how many of ``LEVELS`` it reaches.

    Each binary digit stands for two levels; the digit after the first tells which.
    """
    digits = F.length(F.bin(n)) - 1
    half = F.call_function("shiftright", 2 * n, digits).bitwiseAND(1)
    return F.greatest(F.lit(1), 2 * digits + half.cast("int"))


def frequent_words(words: DataFrame) -> tuple[int, int, pa.Table]:
    """Number of tokens, of distinct ones, and (key, n) of those on the highest levels, at most ``FREQUENT_WORDS``.

    The levels' sizes tell where to cut, so the driver receives no more words than it keeps.
    """
    levels = (words.groupBy(level_of(F.col("n")).alias("level")).agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct"))
              .orderBy(F.desc("level")).collect())
    kept = int((np.cumsum([r["distinct"] for r in levels]) <= FREQUENT_WORDS).sum())
    least = int(LEVELS[levels[kept - 1]["level"] - 1]) if kept else None
    return (sum(r["tokens"] for r in levels), sum(r["distinct"] for r in levels), words.where(F.col("n") >= F.lit(least)).toArrow())


def write_filter(counts: DataFrame, path: str) -> int:
    """Write the filter of all n-grams of ``counts`` (key, n) as rows (segment, bits); return the number of segments.

    It follows the number of entries. Segments are built where their keys are.
    """
    levelled = counts.select("key", level_of(F.col("n")).alias("level"))
    segments = -(-(levelled.agg(F.sum("level")).first()[0] or 1) // SEGMENT_ENTRIES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        with np.errstate(over="ignore"):
            for batch in batches:
                segment, keys, levels = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                keys = np.repeat(keys.view(np.uint64), levels)
                level = np.arange(len(keys)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
                spread = np.repeat(segment, levels)
                order = np.argsort(spread, kind="stable")
                cuts = np.flatnonzero(np.diff(spread[order])) + 1
                for rows in np.split(order, cuts) if len(order) else []:
                    bits = filled.setdefault(int(spread[rows[0]]), np.zeros(SEGMENT_BITS, bool))
                    first, step = _steps(keys[rows], level[rows])
                    for probe in range(PROBES):
                        bits[(first + step * np.uint64(probe)) & np.uint64(SEGMENT_BITS - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(filled), pa.int32()),
                                          pa.array([np.packbits(b).tobytes() for b in filled.values()], pa.binary())],
                                         ["segment", "bits"])

    segment = F.shiftright(F.shiftrightunsigned("key", 32) * segments, 32).cast("int")
    (levelled.select(segment.alias("segment"), "key", "level").repartition(max(8, segments // 4), "segment")
     .mapInArrow(run, "segment int, bits binary").write.parquet(path))
    return segments


def filter_parts(filter_rows: DataFrame, segments: int) -> list[Broadcast]:
    """The written filter, sent to the workers in parts of ``PART_SEGMENTS``; the driver holds one at a time."""
    parts = []
    for first in range(0, segments, PART_SEGMENTS):
        table = np.zeros((min(PART_SEGMENTS, segments - first), SEGMENT_BITS // 8), np.uint8)
        own = filter_rows.where(F.col("segment").between(first, first + len(table) - 1)).coalesce(4)
        for r in own.toLocalIterator():
            table[r["segment"] - first] = np.frombuffer(r["bits"], np.uint8)
        parts.append(filter_rows.sparkSession.sparkContext.broadcast(table))
        vars(parts[-1]).pop("_value", None)  # the copy in the driver's memory; workers read what was sent
    return parts


def _levels_in(table: np.ndarray, keys: np.ndarray, segment: np.ndarray) -> np.ndarray:
    found, at = np.zeros(len(keys), np.int64), np.arange(len(keys))
    flat = table.ravel()
    level = 0
    while len(at):
        level += 1
        first, step = _steps(keys[at], level)
        base = segment[at] * np.uint64(SEGMENT_BITS)
        for probe in range(PROBES):
            bit = base + ((first + step * np.uint64(probe)) & np.uint64(SEGMENT_BITS - 1))
            there = (flat[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0
            at, base, first, step = at[there], base[there], first[there], step[there]
        found[at] = level
    return found


@dataclass
class LanguageModel:
    parts: list[Broadcast]
    segments: int  # of all parts
    part_segments: int
    tokens: int
    distinct: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key's count (0: not in the filter)."""
        segment = ((keys >> np.uint64(32)) * np.uint64(self.segments)) >> np.uint64(32)
        if len(self.parts) == 1:
            return _levels_in(self.parts[0].value, keys, segment)
        found = np.zeros(len(keys), np.int64)
        for i, part in enumerate(self.parts):
            here = np.flatnonzero(segment // np.uint64(self.part_segments) == i)
            if len(here):
                found[here] = _levels_in(part.value, keys[here], segment[here] - np.uint64(i * self.part_segments))
                vars(part).pop("_value", None)  # read again from the worker's disk when needed
        return found

    def log_probabilities(self, keys: np.ndarray, distinct: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 P(token | token before) for texts one after another, where keys = distinct[at].

        A pair is looked up if both of its words are known, and counts no more often than they do. After an
        unknown word only the token's share of all text matters.
        """
        low = np.concatenate([[0], LEVELS]).astype(float)
        high = np.concatenate([[0], LEVELS[1:] - 1, LEVELS[-1:]]).astype(float)
        usual = (low + high) / 2
        level = self.levels(np.append(distinct, np.uint64(END)))
        count, before = usual[level[at]], usual[np.append(level[-1], level[at][:-1])]
        share = (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        both = np.flatnonzero((count > 0) & (before > 0))
        # In order of their keys, pairs are found faster: neighbours share a segment.
        pairs, place = np.unique(pair_keys(history(keys)[both], keys[both]), return_inverse=True)
        together = np.zeros(len(keys))
        together[both] = np.minimum(usual[self.levels(pairs)][place], np.minimum(count[both], before[both]))
        mixed_share = (1 - PAIR_WEIGHT) * share + PAIR_WEIGHT * together / np.maximum(before, 1)
        return np.log10(np.where(before > 0, mixed_share, share))


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) by a model of the rows that fulfil ``learn``.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    the learnt texts), train_tokens, base_score (log10 probability by exact, smoothed word
    counts) and score (log10 probability by the filter). Null texts count as empty: one
    end. Repeated rows stay. With nothing learnt all tokens are equally likely.

    Exact counts of the most frequent words go to every worker; the other words of each
    document are counted by a join.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as folder:
        grams = ngram_counts(docs.where(learn))
        grams.write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")
        words = counts.where("NOT pair").select("key", "n")
        tokens, distinct_tokens, top = frequent_words(words)
        top_keys = top["key"].to_numpy().view(np.uint64)
        order = np.argsort(top_keys)
        segments = write_filter(counts, f"{folder}/filter")
        model = LanguageModel(filter_parts(spark.read.schema("segment int, bits binary").parquet(f"{folder}/filter"), segments),
                              segments, PART_SEGMENTS, tokens, distinct_tokens)
        sent = spark.sparkContext.broadcast((top_keys[order], top["n"].to_numpy()[order]))
        below = tokens + 0.5 * (distinct_tokens + 1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_keys, top_counts = sent.value
            with np.errstate(over="ignore"):
                for batch in batches:
                    for part in _portions(batch, 1):
                        if not len(part):
                            continue
                        keys, lengths = token_keys(part.column(1).cast(pa.binary()).to_pylist())
                        starts = np.cumsum(lengths) - lengths
                        distinct, at = np.unique(keys, return_inverse=True)
                        counted = top_count(distinct, top_keys, top_counts)
                        known = (counted > 0)[at]
                        base = np.where(counted > 0, np.log10(counted + 0.5), 0.0)[at]
                        rare = np.add.reduceat((~known).astype(np.int64), starts)
                        offsets = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(lengths), pa.array(lengths - rare), pa.array(np.add.reduceat(base, starts)),
                             pa.array(np.add.reduceat(model.log_probabilities(keys, distinct, at), starts)),
                             pa.ListArray.from_arrays(offsets, pa.array(keys[~known].view(np.int64)))],
                            ["doc_id", "n_tokens", "n_top", "top_score", "score", "rare"])

        (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
         .mapInArrow(run, "doc_id long, n_tokens long, n_top long, top_score double, score double, rare array<long>")
         .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
        scored = spark.read.parquet(f"{folder}/scored")
        rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
                .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score")))
        zero = lambda c: F.coalesce(c, F.lit(0))
        return cut_lineage(scored.drop("rare").join(rare, "row", "left").select(
            "doc_id", "n_tokens", (F.col("n_top") + zero("n_rare")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("top_score") + zero("rare_score") - F.col("n_tokens") * float(np.log10(below))).alias("base_score"), "score"))
