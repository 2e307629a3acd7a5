"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked. Two fingerprints that differ in at
most ``max_bits`` bits agree on at least ``BLOCKS - max_bits`` of ``BLOCKS``
bit blocks, so it is enough to compare fingerprints that share such a choice of
blocks. Copies fall together before that step: it sees each fingerprint once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gymstar.llm.common import cut_lineage, matching_rows, row_key
from gymstar.llm.components import connected_components

SEED = 42
BLOCKS = 6


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit word per group of hashes: bit b is set if more than half of the group sets it.

    ``hashes`` holds the groups one after another, ``lengths`` their sizes (0: word zero).
    """
    result = np.zeros(len(lengths), np.uint64)
    full = lengths > 0
    sizes = lengths[full]
    if not len(sizes):
        return result
    starts = np.cumsum(sizes) - sizes
    # Eight bits are counted at once in the bytes of one integer, for runs of at most 255 hashes.
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    run_starts = np.repeat(starts, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    lanes = np.uint64(0x0101010101010101)
    words = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, run_starts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8), first_run, axis=0, dtype=np.int64)
        for byte in range(8):
            words |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    result[full] = words
    return result


def simhash(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """Fingerprints of UTF-8 texts (null or no word: zero)."""
    parts, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = text.lower().split() if text else []
        if not found:
            continue
        lengths[i] = max(1, len(found) - shingle_words + 1)
        shingles = (map(b" ".join, zip(*(found[k:] for k in range(shingle_words))))
                    if len(found) >= shingle_words else [b" ".join(found)])
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, lengths[i]))
    return majority_bits(np.concatenate(parts) if parts else np.zeros(0, np.uint64), lengths)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column text replaced by fingerprint, a long that comes last."""
    rows = docs.select(*(F.col(c) for c in docs.columns if c != "text"), F.col("text").cast("string"))
    schema = StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = simhash(batch.columns[-1].cast(pa.binary()).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values.view(np.int64))], schema.names)
    return rows.mapInArrow(run, schema)


def block_masks(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks, as signed 64-bit integers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(single, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect everything reachable in steps of at most ``max_bits`` bits, one per member found."""
    near_of, found = [], []
    while len(members) > 1:
        frontier, members = [members[0]], members[1:]
        while frontier and len(members):
            here = frontier.pop()
            near = np.bitwise_count(members ^ here) <= max_bits
            if near.any():
                reached, members = members[near], members[~near]
                near_of.append(np.full(len(reached), here))
                found.append(reached)
                frontier.extend(reached)
    none = np.zeros(0, np.uint64)
    return (np.concatenate(near_of), np.concatenate(found)) if found else (none, none)


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints of the column ``fingerprint``, enough to connect all near ones.

    Each bucket of equal blocks arrives sorted in one task, as distinct 8-byte
    values; it yields fewer links than members, never all its pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(rows)]
            several = np.flatnonzero(ends - starts > 1)
            pairs = [spanning_links(rows[starts[i]:ends[i], 2].view(np.uint64), max_bits) for i in several]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p[side] for p in pairs]).view(np.int64)) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            if not len(rows):
                continue
            # The last bucket may go on in the next batch.
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            if last == 0 and kept and (kept[-1][-1, :2] == rows[0, :2]).all():
                kept.append(rows)
                continue
            yield from emit(np.concatenate([*kept, rows[:last]]) if kept or last else rows[:0])
            kept = [rows[last:]]
        if kept:
            yield from emit(np.concatenate(kept))

    keys = [F.struct(F.lit(i).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("blocks"))
            for i, m in enumerate(block_masks(max_bits))]
    return (distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
            .select("key.choice", "key.blocks", "fingerprint")
            .repartition("choice", "blocks").sortWithinPartitions("choice", "blocks")
            .mapInArrow(run, "a long, b long"))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """``distinct`` (fingerprint, ...) with root, which is the same for all fingerprints that links connect."""
    groups = connected_components(links(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        *distinct.columns, F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    fingerprint: 16 hexadecimal digits. component_id: the smallest doc_id that
    links reach, the document's own included. Null and empty texts have the
    fingerprint zero and are linked like any other; texts shorter than a shingle
    count as one shingle. Repeated rows stay. Other columns play no part.
    """
    marked = cut_lineage(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rooted = linked_fingerprints(distinct, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of its smallest doc_id.

    A row without a doc_id stays only if its whole group has none. Rows that share an id are told apart by their texts.
    """
    columns = ["doc_id", "text"]
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key(*columns).alias("_key"))
    marked = fingerprints(docs.select(place.alias("place"), "text"), shingle_words)
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("place").alias("place")))
    first = linked_fingerprints(distinct, max_bits).groupBy("root").agg(F.min("place").alias("place"))
    return matching_rows(docs, columns, first.select("place._key")).dropDuplicates(["_key"]).select("_row.*")
