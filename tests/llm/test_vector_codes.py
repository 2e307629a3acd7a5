"""Compressed vectors against a comparison with every codebook entry."""
import hashlib

import numpy as np
import pytest

from gymstar.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def brute_force(rows):
    """(vec_id, code, error) and the digest of the codebooks, by comparing all parts with all entries."""
    usable = [(i, v, label) for i, v, label, *_ in rows
              if v and None not in v and np.isfinite(v).all() and len(v) == len(min(rows)[1])]
    usable.sort()
    whole = np.floor(1024 * np.array([v for _, v, _ in usable], np.float32).astype(float)).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    distances = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(axis=2)
    for _ in range(4):
        for p, b in zip(parts, books):
            nearest = distances(p, b).argmin(axis=1)
            for entry in set(nearest):
                b[entry] = p[nearest == entry].sum(axis=0) // (nearest == entry).sum()
    found = [distances(p, b) for p, b in zip(parts, books)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in found) for i in range(len(usable))]
    errors = sum(d.min(axis=1) for d in found).tolist()
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(i, c, e, label) for (i, _, label), c, e in zip(usable, codes, errors)], digest


@pytest.mark.parametrize("n", [700, 40, 1])
def test_codes_equal_brute_force(spark, n):
    r = np.random.default_rng(n)
    vectors = r.normal(0, 0.2, (n, 16)).astype(np.float32).tolist()
    rows = [(i, v, int(i % 3) or None, "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], 1, "x", 1) for i in range(20)]  # copies
    odd = [(2000, None), (2001, []), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [0.1] * 15 + [float("inf")]), (2005, [0.5] * 12)]
    got = vector_codes.compress_with_errors(spark.createDataFrame(rows + [(*o, 1, "x", 1) for o in odd], SCHEMA)).collect()
    want, digest = brute_force(rows)
    assert sorted((g["vec_id"], g["code"], g["error"]) for g in got) == [w[:3] for w in want]
    totals = {label: sum(e for _, _, e, other in want if other == label) for label in (None, 1, 2)}
    labels = {i: label for i, _, _, label in want}
    assert all(g["label_error"] == totals[labels[g["vec_id"]]] and g["codebooks_sha256"] == digest for g in got)


def test_no_vectors_give_no_codes(spark):
    for rows in ([], [(1, None, 1, "x", 1)]):
        assert vector_codes.compress_with_errors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_cells_leave_out_only_entries_that_are_never_nearest():
    r = np.random.default_rng(0)
    book = vector_codes.Codebook(r.integers(-200, 200, (64, 3)))
    cells = r.integers(-3, 3, (50, 3))
    kept = book.undominated(cells)
    assert kept.sum() < kept.size / 2
    for cell, mask in zip(cells, kept):
        points = cell * vector_codes.CELL + r.integers(0, vector_codes.CELL, (200, 3))
        nearest = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert mask[nearest].all()
