"""Toxic spans and document scores by a linear-chain conditional random field.

Documents are labelled as a whole. Words that occur in toxic documents far more
often than chance allows give the token labels. The field then learns from them
which words, word beginnings and endings, and neighbouring tags go with toxic spans. Its
forward-backward marginals yield the offending offsets, and their sums a document score.
"""

from __future__ import annotations

import heapq
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 18
BEGINNINGS = (5, 6, 7)
PIECE = 40  # words of a training sequence
TOKENS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 500
CACHED_WORDS = 500_000
TOKEN = re.compile(r"\S+")
SPANS = "array<struct<start:int,end:int,probability:double>>"


def core(word: str) -> str:
    """The word as it is judged: lower case, without marks around it."""
    return word.lower().strip(".,;:!?\"'()[]{}*-_~`<>|/\\#$%&+=…«»“”‘’¡¿")


def word_hashes(word: str) -> list[int]:
    """Hashed traits of a word: one that all words share, itself, its beginnings and its ending."""
    w = core(word)
    return [zlib.crc32(t.encode("utf-8", "replace")) % HASHES for t in ("", f"w{w}", *beginnings(w), f"z{w[-4:]}")]


def beginnings(word: str) -> list[str]:
    """The word's first letters, marked as such; inflected forms share them."""
    return [f"{word[:n]}-" for n in BEGINNINGS]


def telling_words(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Words and word beginnings whose documents are toxic more often than chance explains for any of them.

    Near copies would make every word of theirs telling, so documents with the
    same three longest words count once.
    """
    seen, counts = (set(), set()), (Counter(), Counter())
    for text, label in zip(texts, toxic):
        found = set(map(core, text.split())) - {""}
        longest = tuple(heapq.nlargest(3, found, key=lambda w: (len(w), w)))
        if found and longest not in seen[int(label)]:
            seen[int(label)].add(longest)
            counts[int(label)].update(found.union(*map(beginnings, found)))
    clean, bad = counts
    share = (len(seen[1]) + 1) / (len(seen[0]) + len(seen[1]) + 2)
    least = np.log(len(clean.keys() | bad.keys()) + 1) + 3

    def surprise(t: int, c: int) -> float:
        n = t + c
        return t * np.log(t / n / share) + (c * np.log(c / n / (1 - share)) if c else 0.0)
    return {w for w, t in bad.items() if t > 4 * clean[w] and surprise(t, clean[w]) >= least}


@dataclass
class ToxicityModel:
    weights: np.ndarray  # log-odds of each hashed trait
    links: np.ndarray  # log-potentials [tag before, tag], tag 1: toxic
    calibration: np.ndarray  # of the document score: constant, any toxic token, their number

    def word_odds(self, word: str) -> float:
        return float(self.weights[word_hashes(word)].sum())

    def marginals(self, odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return chain_marginals(np.exp(np.clip(odds, -30, 30)), lengths, np.exp(self.links))[0]

    def document_scores(self, probabilities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(document_figures(probabilities, lengths) @ self.calibration)))


def document_figures(probabilities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, whether it has a toxic token, and the logarithm of their number plus one.

    Squares keep the many small probabilities of long texts from adding up to a token.
    """
    document = np.repeat(np.arange(len(lengths)), lengths)
    number = np.bincount(document, probabilities ** 2, len(lengths))
    return np.column_stack([np.ones(len(lengths)), np.minimum(number, 1), np.log1p(number)])


def chain_marginals(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: P(toxic) per token, and the two messages.

    ``odds`` holds the chains one after another. Two tags need only the ratio of
    their messages. Chains are sorted by length, so that step t works on those that reach it.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    forward, backward = np.zeros(len(odds)), np.ones(len(odds))
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    (m00, m01), (m10, m11) = links
    for t in range(longest):
        at = starts[:active[t]] + t
        if t:
            r = forward[at - 1]
            forward[at] = odds[at] * (m01 + r * m11) / (m00 + r * m10)
        else:
            forward[at] = odds[at]
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        s = odds[at] * backward[at]
        backward[at - 1] = (m10 + m11 * s) / (m00 + m01 * s)
    both = forward * backward
    return both / (1 + both), forward, backward


def train(texts: list[str], toxic: np.ndarray, rounds: int = 60, rate: float = 1.0) -> ToxicityModel:
    """Learn from texts and their 0/1 labels; without a telling word all texts score near the toxic share."""
    telling = telling_words(texts, toxic)
    model = ToxicityModel(np.zeros(HASHES), np.zeros((2, 2)), np.zeros(3))
    sequences, tags = [], []
    for text in texts:
        words = [*map(sys.intern, text.split())]  # equal words share their memory
        marks = np.array([not telling.isdisjoint((w, *beginnings(w))) for w in map(core, words)], float)
        # Every piece with a telling word, and one other from anywhere in the text.
        other = zlib.crc32(text.encode("utf-8", "replace")) % max(1, -(-len(words) // PIECE)) * PIECE
        for i in range(0, len(words), PIECE):
            if i == other or marks[i:i + PIECE].any():
                sequences.append(words[i:i + PIECE])
                tags.append(marks[i:i + PIECE])
    lengths = np.array([len(s) for s in sequences if s], int)
    kinds: dict[str, int] = {}
    kind = np.array([kinds.setdefault(w, len(kinds)) for s in sequences for w in s], int)
    if len(kind):
        truth = np.concatenate([t for t in tags if len(t)])
        hashes = np.array([word_hashes(w) for w in kinds])
        inner = np.ones(len(kind), bool)
        inner[np.cumsum(lengths) - lengths] = False
        after = np.flatnonzero(inner)
        seen_links = np.bincount((2 * truth[after - 1] + truth[after]).astype(int), minlength=4).reshape(2, 2)
        squares, link_squares = np.full(HASHES, 1e-6), np.full((2, 2), 1e-6)
        for _ in range(rounds):
            odds = np.exp(np.clip(model.weights[hashes].sum(axis=1)[kind], -30, 30))
            links = np.exp(model.links)
            p, forward, backward = chain_marginals(odds, lengths, links)
            step = np.bincount(hashes.ravel(), np.repeat(np.bincount(kind, truth - p, len(kinds)), hashes.shape[1]), HASHES)
            step -= 0.01 * model.weights
            r, s = forward[after - 1], odds[after] * backward[after]
            joint = np.stack([np.full(len(after), links[0, 0]), links[0, 1] * s, links[1, 0] * r, links[1, 1] * r * s])
            link_step = seen_links - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2) - 0.01 * model.links
            squares += step ** 2
            link_squares += link_step ** 2
            model.weights += rate * step / np.sqrt(squares)
            model.links += rate * link_step / np.sqrt(link_squares)
    known: dict[str, float] = {}
    figures = np.zeros((len(texts), 3))
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        split = [t.split() for t in texts[i:i + TEXTS_AT_ONCE]]
        sizes = np.array([len(s) for s in split], int)
        known.update((w, model.word_odds(w)) for w in set().union(*split) - known.keys())
        odds = np.fromiter((known[w] for s in split for w in s), float, sizes.sum())
        figures[i:i + TEXTS_AT_ONCE] = document_figures(model.marginals(odds, sizes), sizes)
    for _ in range(30):  # Newton's method for a logistic regression, held near zero
        p = 1 / (1 + np.exp(-(figures @ model.calibration)))
        curve = (figures * (p * (1 - p))[:, None]).T @ figures + np.diag([0.01, 0.1, 0.1])
        model.calibration += np.linalg.solve(curve, figures.T @ (toxic - p) - np.array([0.01, 0.1, 0.1]) * model.calibration)
    return model


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label 0/1), which must be of bounded size, and the texts of ``docs``."""
    rows = (docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").orderBy("doc_id", "text").toPandas())
    return train(rows["text"].tolist(), rows["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, flagged: float = 0.5) -> DataFrame:
    """(doc_id, score from 0 to 1, spans) for every row of ``docs``; higher means likelier toxic.

    ``spans`` lists the character offsets of the tokens that are toxic with probability
    ``flagged`` or more. Null and empty texts have no spans and the score of a text without toxic
    tokens. Repeated rows get equal results; only the text counts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str], cache: dict[str, float]) -> tuple[np.ndarray, list]:
        split = [t.split() for t in texts]
        lengths = np.array([len(s) for s in split], int)
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for w in set().union(*split) - cache.keys():
            cache[w] = sent.value.word_odds(w)
        odds = np.fromiter((cache[w] for s in split for w in s), float, lengths.sum())
        p = sent.value.marginals(odds, lengths)
        spans: list[list] = [[] for _ in texts]
        ends = np.cumsum(lengths)
        hits = np.flatnonzero(p >= flagged)
        for i in np.unique(np.searchsorted(ends, hits, side="right")):
            own = p[ends[i] - lengths[i]:ends[i]]
            spans[i] = [{"start": m.start(), "end": m.end(), "probability": float(q)}
                        for m, q in zip(TOKEN.finditer(texts[i]), own) if q >= flagged]
        return sent.value.document_scores(p, lengths), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for batch in batches:
            step = max(1, TOKENS_AT_ONCE * len(batch) // max(1, batch.column(1).nbytes // 5))
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                scores, spans = score([t or "" for t in part.column(1).to_pylist()], cache)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                                 ["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, score double, spans {SPANS}")
