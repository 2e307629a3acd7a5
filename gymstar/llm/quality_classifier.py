"""Text quality classifier: an additive model of lookup tables with pairwise interactions.

Each text becomes a few plain figures. Boosting goes round them in turn and adds a
shallow tree over one figure's bins at a time, so what is learnt of a figure is one
table of log-odds per bin; the pairs that explain most of the rest get a table each
as well. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_words", "word_length", "distinct_words", "upper", "digits", "stops", "symbols", "exclamations",
            "non_ascii", "spaces", "newlines", "distinct_lines", "longest_word")
# Byte classes whose share of a text's bytes is a figure, in the order of FEATURES from "upper" on.
CLASSES = (range(65, 91), range(48, 58), b".,;:?", b"#*$%&|<>", b"!", range(128, 256), b" \t", b"\n")
BINS, PAIR_BINS = 32, 8


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``FEATURES`` per UTF-8 text; a null or empty text gives zeros."""
    in_class = np.zeros((256, len(CLASSES)))
    for i, members in enumerate(CLASSES):
        in_class[list(members), i] = 1
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(rows, texts):
        if not text:
            continue
        raw = np.frombuffer(text, np.uint8)
        histogram = sum(np.bincount(raw[i:i + 65536], minlength=256) for i in range(0, len(raw), 65536))
        words, lines = text.split(), text.split(b"\n")
        n = max(1, len(words))
        row[:3] = np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n
        row[3:11] = histogram @ in_class / len(raw)
        row[11:] = len(set(lines)) / len(lines), np.log1p(max(map(len, words), default=0))
    return rows


def fit_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of the best tree of ``depth`` splits in a row over a grid of bins, one value per cell."""
    def gain(g, h):
        return g * g / (h + 1.0)

    total_g, total_h = gradient.sum(), weight.sum()
    best, cut = 1e-9, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(i for i in range(gradient.ndim) if i != axis)
        left_g, left_h = gradient.sum(others).cumsum()[:-1], weight.sum(others).cumsum()[:-1]
        gains = gain(left_g, left_h) + gain(total_g - left_g, total_h - left_h) - gain(total_g, total_h)
        if len(gains) and gains.max() > best:
            best, cut = gains.max(), (axis, int(gains.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, total_g / (total_h + 1.0))
    halves = [np.split(a, [cut[1]], axis=cut[0]) for a in (gradient, weight)]
    return np.concatenate([fit_tree(g, h, depth - 1) for g, h in zip(*halves)], axis=cut[0])


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)])

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        coarse = bins * PAIR_BINS // BINS
        return (self.base + sum(t[bins[:, i]] for i, t in enumerate(self.tables))
                + sum(t[coarse[:, i], coarse[:, j]] for (i, j), t in zip(self.pairs, self.pair_tables)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6) -> AdditiveModel:
    """Fit the model to feature rows and their 0/1 labels; without rows every score is one half."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = rows.shape[1]
    edges = [np.quantile(rows[:, i], np.linspace(0, 1, BINS + 1)[1:-1]) if len(rows) else np.zeros(BINS - 1)
             for i in range(width)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in range(width)])
    bins = model.bins(rows)
    coarse = bins * PAIR_BINS // BINS
    odds = np.full(len(rows), model.base)

    def step(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        p = 1 / (1 + np.exp(-odds))
        sums = [np.bincount(cells, values, np.prod(shape)).reshape(shape) for values in (labels - p, p * (1 - p))]
        return fit_tree(*sums, depth=2)

    for _ in range(rounds):
        for i in range(width):
            change = rate * step(bins[:, i], (BINS,))
            model.tables[i] += change
            odds += change[bins[:, i]]
    grid = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(width), 2)}
    p = 1 / (1 + np.exp(-odds))
    explained = {pair: float(((labels - p) * step(c, grid).ravel()[c]).sum()) for pair, c in cells.items()}
    model.pairs = sorted(explained, key=explained.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros(grid) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            change = rate * step(cells[pair], grid)
            table += change
            odds += change.ravel()[cells[pair]]
    return model


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, features array<double>) for every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1).cast(pa.binary()).to_pylist())
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                             ["doc_id", "features"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, features array<double>")


def fit(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, label 0/1), which must be of bounded size, and the texts of ``docs``."""
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", "text")
    rows = features(known).join(F.broadcast(labels), "doc_id").select("features", "label").orderBy("doc_id").toPandas()
    values = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return train(values, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score from 0 to 1) for every row of ``docs``; higher means better.

    Null and empty texts are scored as texts without words. Repeated rows get equal scores. Only the
    text counts; other columns play no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column(1).cast(pa.binary()).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
