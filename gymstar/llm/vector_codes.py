"""Compression of vectors to one byte per part, with memoised grid cells.

A vector is cut into parts, and each part becomes the number of the nearest entry of that part's
codebook. Parts that fall into the same cell of a coarse grid share their candidates: the entries that
are nearest somewhere in the cell. Only those are compared exactly, in whole numbers, so
the result is the same as from comparing all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 24
CELL = 64  # side of a grid cell
CACHED_CELLS = 500_000
ROWS_AT_ONCE = 2_048


class Codebook:
    """The entries of one part, and the candidates of every grid cell seen so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.near = entries.astype(float)
        self.squares = (self.near ** 2).sum(axis=1)
        self.apart = np.array([np.abs(self.near - e).sum(axis=1) for e in self.near])
        self.cells: dict[bytes, bytes] = {}

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (its coordinates) whether each entry can be the nearest one anywhere in it.

        The entry nearest to the cell's middle rules out those that are farther at every point. How
        much farther an entry is changes linearly within the cell, so that the
        least difference lies in a corner.
        """
        middle = cells * float(CELL) + (CELL - 1) / 2
        distance = self.squares - 2 * middle @ self.near.T
        champion = distance.argmin(axis=1)
        least = distance - distance.min(axis=1)[:, None] - (CELL - 1) * self.apart[champion]
        return least <= 1e-12 * np.abs(distance).max()

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        cells = (rows // CELL).astype(np.int32)
        keys = [c.tobytes() for c in cells]
        if len(self.cells) > CACHED_CELLS:
            self.cells.clear()
        new = {k: i for i, k in enumerate(keys) if k not in self.cells}
        if new:
            masks = np.packbits(self.undominated(cells[list(new.values())]), axis=1)
            self.cells.update(zip(new, map(bytes, masks)))
        packed = np.frombuffer(b"".join(self.cells[k] for k in keys), np.uint8).reshape(len(rows), -1)
        return np.unpackbits(packed, axis=1, count=len(self.entries)).astype(bool)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry (ties: the lower one) and its squared distance."""
        if not len(rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, entry = np.nonzero(self.candidates(rows))
        away = rows[at] - self.entries[entry]
        distance = np.einsum("ij,ij->i", away, away)
        starts = np.searchsorted(at, np.arange(len(rows)))
        least = np.minimum.reduceat(distance, starts)
        best = np.flatnonzero(distance == least[at])
        return entry[best[np.searchsorted(at[best], np.arange(len(rows)))]], least


def _cuts(width: int) -> list[int]:
    return [round(width * p / PARTS) for p in range(PARTS + 1)]


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, code): the components as bytes of 32-bit whole numbers; rows with an unusable one are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            x = lists.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(x))])
            usable = (bad[ends[1:]] == bad[ends[:-1]]) & (ends[1:] > ends[:-1])
            whole = np.clip(np.floor(SCALE * np.nan_to_num(x)), -LARGEST, LARGEST).astype(np.int32)
            code = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code], ["vec_id", "label", "code"]).filter(pa.array(usable))

    label = vectors.schema["label"].dataType.simpleString()
    return (vectors.where("embedding IS NOT NULL").select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
            .mapInArrow(run, f"vec_id long, label {label}, code binary"))


def _coded(sent: Broadcast, codes: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Portions of a column of vectors: first row, number of rows, and per part its rows, their nearest entries and distances."""
    width = 4 * sum(b.entries.shape[1] for b in sent.value)
    for i in range(0, len(codes), ROWS_AT_ONCE):
        part = codes.slice(i, ROWS_AT_ONCE)
        rows = np.frombuffer(b"".join(part.to_pylist()), np.int32).reshape(len(part), width // 4).astype(np.int64)
        columns = np.split(rows, np.cumsum([b.entries.shape[1] for b in sent.value])[:-1], axis=1)
        yield i, len(part), [(x, *book.nearest(x)) for x, book in zip(columns, sent.value)]


def _renewed(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    slots = ENTRIES * (max(b.shape[1] for b in books) + 1)
    sent = rows.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, ENTRIES, slots // ENTRIES), np.int64)  # of each component, then the number of parts
        for batch in batches:
            for _, _, found in _coded(sent, batch.column(0)):
                for total, (x, entry, _) in zip(totals, found):
                    np.add.at(total[:, :x.shape[1]], entry, x)
                    total[:, -1] += np.bincount(entry, minlength=ENTRIES)
        slot = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(totals.ravel()[slot])], ["slot", "total"])

    sums = rows.select("code").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(PARTS * slots, np.int64)
    totals[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    sent.unpersist()
    out = []
    for book, total in zip(books, totals.reshape(PARTS, ENTRIES, -1)):
        n = total[:len(book), -1:]
        out.append(np.where(n > 0, total[:len(book), :book.shape[1]] // np.maximum(n, 1), book))
    return out


def compress(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (vec_id, label, embedding), and the codebook of every part.

    Components become whole numbers, floor(1024 * x), held within 2^24 on either side. Each
    codebook starts as that part of the 256 vectors with the smallest ids and moves to the means of
    its parts ``ROUNDS`` times. The result has vec_id, label, code (the parts' entry numbers in hexadecimal) and
    error (squared distance between the vector and its code). Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do those of another length than the one with the smallest id. Repeated rows
    each count. Fewer than 256 vectors make as many entries; none make none. Other columns don't appear.
    """
    rows = cut_lineage(_whole_numbers(vectors))
    first = rows.orderBy("vec_id", "code").limit(1).select(F.length("code").alias("n")).collect()
    length = first[0]["n"] if first else 0
    rows = rows.where(F.length("code") == length)
    start = [r["code"] for r in rows.orderBy("vec_id", "code").limit(ENTRIES).select("code").collect()]
    start = np.frombuffer(b"".join(start), np.int32).reshape(len(start), length // 4).astype(np.int64)
    books = np.split(start, _cuts(length // 4)[1:-1], axis=1)
    for _ in range(ROUNDS if len(start) else 0):
        books = _renewed(rows, books)
    sent = rows.sparkSession.sparkContext.broadcast([Codebook(b) for b in books])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, n, found in _coded(sent, batch.column(2)):
                names = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, n), batch.column(1).slice(i, n), pa.array([bytes(x).hex() for x in names], pa.string()),
                     pa.array(sum(distance for _, _, distance in found))], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(run, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, code string, error long"), books


def compress_with_errors(vectors: DataFrame) -> DataFrame:
    """As :func:`compress`, with the total error of each row's label (nulls together) and a digest of all codebooks."""
    codes, books = compress(vectors)
    codes = cut_lineage(codes)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("_of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
