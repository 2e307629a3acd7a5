"""The manifest against trees built here node by node."""
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gymstar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, _n string, position string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, i):
    """Per level what stands before and after the node on the way up."""
    for level in levels[:-1]:
        first = i - i % 3
        yield level[first:i], level[i + 1:first + 3]
        i //= 3


def brute_force(rows):
    sources = defaultdict(list)
    for doc_id, source, lang, n_chars, text, *_ in rows:
        received = text and text.replace("\n", "")
        sources[source].append((doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, received)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[1] for x in sorted(sources[s])]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    for place, s in enumerate(order):
        for i, (doc_id, original, received) in enumerate(sorted(sources[s])):
            way = [*siblings(trees[s], i), *siblings(top, place)]
            folded = received
            for before, after in way:
                folded = h(*before, folded, *after)
            root = top[-1][0]
            yield doc_id, original, trees[s][-1][0], root, h(*(x for side in way for x in (*side[0], *side[1]))), folded, folded == root


@pytest.mark.parametrize("sizes", [[900, 243, 1, 4], [1], [244], [1] * 11])
def test_manifest_equals_trees_built_by_hand(spark, sizes):
    names = [None, "a", "ą", "b"] if len(sizes) == 4 else [f"s{i}" for i in range(len(sizes))]
    rows = [(1000 * k + i, s, None if i % 5 == 0 else "pl", i, None if i % 7 == 0 else "" if i % 11 == 0 else f"ż{i}" + "\n" * (i % 2), "x", "y", "z")
            for k, (s, n) in enumerate(zip(names, sizes)) for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    got = manifest.manifest(docs, F.replace("text", F.lit("\n"), F.lit("")))
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))


def test_odd_tables(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
    copies = spark.createDataFrame([(None, None, None, None, None, "", "", ""), *[(1, "s", "en", 1, "a", "", "", "")] * 3], SCHEMA)
    got = manifest.manifest(copies, F.col("text")).collect()
    assert len(got) == 4 and all(r["verified"] for r in got) and len({r["leaf"] for r in got}) == 2


def test_a_version_shares_all_nodes_but_those_above_the_leaf():
    block = manifest.Block([h(str(i)) for i in range(7)], larger=False)
    for i in range(7):
        leaves = [h("new") if j == i else h(str(j)) for j in range(7)]
        assert manifest.new_version(h("new"), block.way_up(i)) == manifest.Block(leaves, larger=False).root
        assert manifest.new_version(h(str(i)), block.way_up(i)) == block.root
