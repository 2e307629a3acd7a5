"""SentencePiece encoding and decoding with a given byte-pair model, in vectorised numpy.

Texts are cut before every run of spaces; no piece of the model crosses such a
cut. Distinct words of one length are encoded together by a Viterbi pass over
their end positions: hashes of the substrings that end there probe the sorted
piece keys, and of the pieces found the one that can follow the best piece of
the rest is kept as backpointer. Two pieces can follow each other if merging by
score would not have joined anything across their border; exactly one piece passes,
so the result is the segmentation that greedy merging gives.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
# Distinct words whose pieces a worker remembers, and characters it splits at once.
CACHED_WORDS = 400_000
CHARS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 50_000
# Longer words are encoded in windows of this many characters, which overlap.
WINDOW, OVERLAP = 256, 64


def _merge(piece: str, scores: dict[str, float]) -> tuple[str, ...]:
    """The last two parts that merging by score joins to ``piece``, or what remains if it never gets there."""
    parts = list(piece)
    while len(parts) > 2:
        found = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not found:
            break
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts)


class PieceModel:
    """Lookup tables of a model file; small enough to send along with every task."""

    def __init__(self, data: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(data)
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.precompiled_charsmap or not spec.escape_whitespaces
                or spec.remove_extra_whitespaces or any(p.type == USER_DEFINED for p in proto.pieces)):
            raise ValueError("only byte-pair models without text normalisation are supported")
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.spelt = pa.array([bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
                               p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces], pa.large_binary())
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.longest = max(map(len, scores))
        self.word = re.compile(r" +[^ ]*|[^ ]+" if any("\n" in p for p in scores) else r"\n| *[^ \n]+| +")
        n = len(proto.pieces) + 1  # the last row stands for a character outside the model
        self.left, self.right = np.full(n, n - 1), np.full(n, n - 1)
        self.born = np.full(n, np.inf)
        self.length, self.hash = np.ones(n, np.int64), np.zeros(n, np.uint64)
        self.hash[-1] = 0x5851F42D4C957F2D
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * self.longest, BASE, np.uint64)], dtype=np.uint64)
            usable = []
            for piece, i in ids.items():
                self.length[i] = len(piece)
                for c in piece:
                    self.hash[i] = self.hash[i] * BASE + np.uint64(ord(c))
                if len(piece) > 1:
                    parts = _merge(piece, scores)
                    if len(parts) != 2 or any(p not in ids for p in parts):
                        continue  # merging never arrives at this piece
                    self.left[i], self.right[i], self.born[i] = ids[parts[0]], ids[parts[1]], scores[piece]
                usable.append(i)
        usable = np.array(usable)
        order = usable[np.argsort(self.hash[usable])]
        self.keys, self.key_ids = self.hash[order], order
        self.joined_score = np.array([proto.pieces[i].score for i in order])
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``keys`` (-1: no such piece)."""
        found = np.full(hashes.shape, -1)
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        right = self.keys[at] == hashes[maybe]
        found[maybe[right]] = at[right]
        return found

    def can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces ``a`` and ``b`` alone.

        Goes back through the merges at the border, latest first: at each stage the two parts
        that met there must not form a piece that would have been merged earlier.
        """
        fine = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        end_a, end_b = np.full(len(a), -np.inf), np.full(len(a), -np.inf)
        while len(at):
            joined = self.find(self.hash[a] * self.powers[self.length[b]] + self.hash[b])
            score = np.where(joined >= 0, self.joined_score[joined], -np.inf)
            # Of equal scores the leftmost pair is merged first.
            crossed = (joined >= 0) & (score > end_a) & (score >= end_b)
            fine[at[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & (np.minimum(born_a, born_b) < np.inf)
            back_b = born_b <= born_a
            end_a, end_b = np.where(back_b, end_a, born_a)[go], np.where(back_b, born_b, end_b)[go]
            a, b, at = np.where(back_b, a, self.right[a])[go], np.where(back_b, self.left[b], b)[go], at[go]
        return fine

    def encode_equal(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of words of one length (a row of code points each), right-aligned after -1."""
        n, length = codes.shape
        outside = len(self.born) - 1
        prefix = np.zeros((length + 1, n), np.uint64)
        for e in range(length):
            prefix[e + 1] = prefix[e] * BASE + codes[:, e]
        best = np.full((length + 1, n), outside)
        back = np.ones((length + 1, n), np.int64)
        for e in range(1, length + 1):
            sizes = np.arange(1, min(e, self.longest) + 1)
            found = self.find((prefix[e] - prefix[e - sizes] * self.powers[sizes][:, None]).ravel()).reshape(len(sizes), n)
            size, row = np.nonzero(found >= 0)
            piece, before = self.key_ids[found[size, row]], e - sizes[size]
            fits = (self.length[piece] == sizes[size])
            inner = before > 0
            fits[inner] &= self.can_follow(best[before[inner], row[inner]], piece[inner])
            reach = np.zeros((len(sizes), n), np.int64)
            reach[size[fits], row[fits]] = sizes[size[fits]]
            choice = reach.argmax(axis=0)
            known = reach[choice, np.arange(n)] > 0
            back[e] = np.where(known, choice + 1, 1)
            best[e] = np.where(known, self.key_ids[found[choice, np.arange(n)]], outside)
        result = np.full((n, length), -1)
        end, rows, slot = np.full(n, length), np.arange(n), length - 1
        while len(rows):
            chosen = best[end[rows], rows]
            result[rows, slot] = np.where(chosen == outside, -1 - codes[rows, end[rows] - 1].astype(np.int64) - 1, chosen)
            end[rows] -= back[end[rows], rows]
            rows, slot = rows[end[rows] > 0], slot - 1
        return result

    def _encode_windows(self, codes: np.ndarray, start: int, count: int) -> tuple[list[np.ndarray], int, int]:
        """Pieces from ``start`` on, the border that they reach, and how many of at most ``count`` windows fitted together.

        The windows overlap and are encoded like words of one length. Neighbours are joined at a border that both have.
        """
        starts = np.arange(start, max(len(codes) - OVERLAP, start + 1), WINDOW - OVERLAP)[:count]
        full = starts[starts + WINDOW <= len(codes)]
        rows = list(self.encode_equal(np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[full])) if len(full) else []
        if len(full) < len(starts):
            rows.extend(self.encode_equal(codes[None, starts[-1]:]))
        done, first, pieces, joined = [], 0, rows[0][rows[0] != -1], 1
        for at, row in zip(starts[1:], rows[1:]):
            following = row[row != -1]
            sizes = self._sizes(following)
            ends, begins = at - WINDOW + OVERLAP + np.cumsum(self._sizes(pieces)), at + np.cumsum(sizes) - sizes
            _, left, right = np.intersect1d(ends, begins, assume_unique=True, return_indices=True)
            fits = np.flatnonzero(self.can_follow(self._known(pieces[left]), self._known(following[right])))
            if not len(fits):
                break
            done.append(pieces[first:left[fits[0]] + 1])
            first, pieces, joined = right[fits[0]], following, joined + 1
        ends = starts[joined - 1] + np.cumsum(self._sizes(pieces))
        if ends[-1] < len(codes):  # the last pieces of a window may be cut short
            stop = np.searchsorted(ends, ends[-1] - WINDOW // 2)
            pieces, ends = pieces[:stop + 1], ends[:stop + 1]
        return [*done, pieces[first:]], int(ends[-1]), joined

    def _known(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < 0, len(self.born) - 1, ids)

    def _sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.length[self._known(ids)]

    def encode_long(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of one long word, put together from windows.

        In long runs of one character neighbouring windows may have no border in common; the next ones then start at a
        border of the last that fitted. Only one segmentation has no pieces that couldn't follow
        each other, so a result without such a place is that of the whole word.
        """
        done, start, count = [], 0, CHARS_AT_ONCE // WINDOW
        while start < len(codes):
            found, end, joined = self._encode_windows(codes, start, count)
            if done and not self.can_follow(self._known(done[-1][-1:]), self._known(np.concatenate(found)[:1]))[0]:
                whole = self.encode_equal(codes[None])[0]
                return whole[whole != -1]
            done.append(np.concatenate(found))
            start, count = end, min(4 * joined + 16, CHARS_AT_ONCE // WINDOW)
        return np.concatenate(done)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The piece ids of each word as bytes of 32-bit integers."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        result = {}
        for length, group in by_length.items():
            step = 1 if length > WINDOW else min(WORDS_AT_ONCE, CHARS_AT_ONCE // length)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                codes = np.frombuffer("".join(part).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), "<u4")
                codes = codes.astype(np.uint64)
                ids = self.encode_long(codes)[None] if length > WINDOW else self.encode_equal(codes.reshape(len(part), length))
                known = ids != -1
                plain = ~(ids < -1).any(axis=1)
                flat, ends = ids[known].astype(np.int32).tobytes(), 4 * np.cumsum(known.sum(axis=1))
                start = 0
                for word, end, simple in zip(part, ends.tolist(), plain.tolist()):
                    piece_ids = flat[start:end]
                    result[word] = piece_ids if simple else self._spell(piece_ids)
                    start = end
        return result

    def _spell(self, piece_ids: bytes) -> bytes:
        """Replace characters outside the model (coded below -1) by their bytes' pieces."""
        out: list[int] = []
        for i in np.frombuffer(piece_ids, np.int32).tolist():
            if i >= 0:
                out.append(i)
            else:
                out += [self.byte_ids.get(b, self.unknown) for b in chr(-i - 2).encode("utf-8", "surrogatepass")]
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str], cache: dict[str, bytes]) -> list[bytes]:
        split = [self.word.findall(self.prefix + t) if t else [] for t in texts]
        if len(cache) > CACHED_WORDS:
            cache.clear()
        cache |= self.encode_words(list(set().union(*split) - cache.keys()))
        return [b"".join([cache[w] for w in s]) for s in split]

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_lists(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of piece ids; empty for null. All lists are spelt in one go."""
        spelt = self.spelt.take(ids.flatten())
        if not len(spelt):
            return [""] * len(ids)
        _, borders, data = spelt.buffers()
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        cuts = np.frombuffer(borders, np.int64)[np.r_[0, ends]].tolist()
        data = memoryview(data or b"")
        return [str(data[start:end], "utf-8", "replace").removeprefix(self.prefix) for start, end in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=4)
def load_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _portions(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    yield slice(start, len(texts))


def _with_column(rows: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*rows.schema.fields[:-1], StructField(name, kind)])


def encode_documents(docs: DataFrame, model_path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, the ``carried`` columns, piece_ids array<int>) for every row of ``docs`` (doc_id, text, ...).

    Equal to what the SentencePiece library gives for the model. Null and empty texts have no pieces;
    characters outside the model become byte pieces. The driver reads the model
    file and sends its tables along, so executors need no copy of it.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    rows = docs.select(F.col("doc_id").cast("long"), *carried, F.col("text").cast("string"))
    schema = _with_column(rows, "piece_ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        with np.errstate(over="ignore"):
            for batch in batches:
                texts = [t or "" for t in batch.columns[-1].to_pylist()]
                for part in _portions(texts):
                    encoded = model.value.encode(texts[part], cache)
                    ends = np.r_[0, np.cumsum([len(e) // 4 for e in encoded])].astype(np.int32)
                    ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                    yield pa.RecordBatch.from_arrays([*(c[part] for c in batch.columns[:-1]), pa.ListArray.from_arrays(ends, ids)],
                                                     schema.names)
    return rows.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, the ``carried`` columns, text) for every row of ``encoded`` (doc_id, piece_ids); null or no ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(load_model(model_path))
    rows = encoded.select(F.col("doc_id").cast("long"), *carried, F.col("piece_ids").alias("_ids"))
    schema = _with_column(rows, "text", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(model.value.decode_lists(batch.columns[-1]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)
    return rows.mapInArrow(run, schema)
