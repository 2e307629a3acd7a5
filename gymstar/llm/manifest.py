"""Merkle tree over a dataset: proofs for every row, and what a changed row does to the root.

The rows of each source form a tree, and the sources' roots form one more. Trees are cut into aligned
blocks, each built in one task; the roots of the blocks are the leaves of the next table of nodes, until one
node is left. The tree is persistent: a changed leaf makes a new version that copies only
the nodes above it and shares all others, first within its block and then along the block's way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage

ARITY, LEVELS = 3, 5
BLOCK = ARITY ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A way up is a line of runs, each written as its digests with a star where the node below stands.
STEP = "/"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(text: Column | None = None) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes in front and "-" for null; ``text`` replaces the stored text."""
    columns = [text if c == "text" and text is not None else F.col(c) for c in FIELDS]
    field = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


class Block:
    """A persistent tree over ``leaves``.

    A block of a ``larger`` tree has all its levels, else the tree ends at the first single node.
    """

    def __init__(self, leaves: list[str], larger: bool):
        self.levels = [leaves]
        while len(self.levels) <= LEVELS if larger else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([digest(*below[i:i + ARITY]) for i in range(0, len(below), ARITY)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def way_up(self, leaf: int) -> list[str]:
        """The run that each node from the leaf to below the root stands in."""
        runs = []
        for level in self.levels[:-1]:
            first = leaf - leaf % ARITY
            runs.append("".join([*level[first:leaf], "*", *level[leaf + 1:first + ARITY]]))
            leaf //= ARITY
        return runs


def new_version(node: str, way_up: list[str]) -> str:
    """The root after a leaf became ``node``: the nodes on its way up are copied, those beside it shared."""
    return reduce(lambda below, run: digest(run.replace("*", below)), way_up, node)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_n``, their place from 0 in the given order.

    Ranges of the order are sorted in separate tasks; a row's place is its place in the range
    after the sizes of the ranges before.
    """
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    sizes = placed.groupBy(task.alias("task")).count().orderBy("task").collect()  # one number for each task
    before, starts = 0, []
    for r in sizes:
        starts.append((r["task"], before - (r["task"] << 33)))
        before += r["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_task long, _start long"))
    return placed.join(starts, task == F.col("_task")).withColumn("_n", F.col("_at") + F.col("_start")).drop("_at", "_task", "_start")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """(tree, position, size, node, child_tree, child_block): the roots of the blocks of ``nodes`` as leaves of the next table."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, position, size = (block[c][0].as_py() for c in ("tree", "position", "size"))
        root = Block([x.hex() for x in block["node"].to_pylist()], size > BLOCK).root
        return pa.Table.from_pydict({"tree": [tree], "position": [position // BLOCK], "size": [-(-size // BLOCK)],
                                     "node": [bytes.fromhex(root)], "child_tree": [tree], "child_block": [position // BLOCK]})
    return (nodes.select("tree", "position", "size", "node", _block().alias("block")).groupBy("tree", "block")
            .applyInArrow(run, "tree long, position long, size long, node binary, child_tree long, child_block long"))


def _on_the_way_up(nodes: DataFrame, above: DataFrame, finish: Callable[[pa.Table, list[list[str]]], pa.Table], schema: str) -> DataFrame:
    """What ``finish`` makes of each block's rows and their ways up to the root.

    ``above`` (child_tree, child_block, way_up) holds the rest of the way for every block.
    """
    def run(block: pa.Table, further: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = Block([x.hex() for x in block["node"].to_pylist()], block["size"][0].as_py() > BLOCK)
        rest = [run for run in further["way_up"][0].as_py().split(STEP) if run]
        return finish(block, [[*tree.way_up(i), *rest] for i in range(len(block))])

    left = nodes.withColumn("block", _block())
    right = above.select(F.col("child_tree").alias("tree"), F.col("child_block").alias("block"), "way_up")
    return left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInArrow(run, schema)


def _way_of_blocks(block: pa.Table, ways: list[list[str]]) -> pa.Table:
    return block.select(["child_tree", "child_block"]).append_column("way_up", pa.array([STEP.join(w) for w in ways], pa.string()))


def _proofs(block: pa.Table, ways: list[list[str]]) -> pa.Table:
    return pa.table({
        "doc_id": block["doc_id"], "tree": block["tree"], "leaf": [x.hex() for x in block["node"].to_pylist()],
        "proof_sha256": [digest("".join(w).replace("*", "")) for w in ways],
        "folded_root": [new_version(x.hex(), w) for x, w in zip(block["received"].to_pylist(), ways)]})


def manifest(docs: DataFrame, received: Column) -> DataFrame:
    """The tree over ``docs`` (doc_id, source, lang, n_chars, text), and what became of each row's text on its way.

    ``received`` is the text that arrived. Returns for every row doc_id, leaf, subroot (of its
    source), root, proof_sha256 (digest of all siblings on the way up), folded_root (the root with the
    received row in place of the original) and verified (whether they are equal). Rows stand in order of doc_id, then of
    digest, so repeated rows each have a leaf; nulls come first. Null texts stay null; a table
    without rows gives none. Other columns don't appear.
    """
    leaves = numbered(docs.select(F.col("doc_id").cast("long"), "source", row_digest().alias("node"), row_digest(received).alias("received")),
                      "source", "doc_id", "node", "received")
    sources = leaves.groupBy("source").agg(F.min("_n").alias("start"), F.count("*").alias("size"))
    sources = cut_lineage(numbered(sources, "start").select(F.col("source").alias("_of"), "start", "size", F.col("_n").alias("tree")))
    tables = [cut_lineage(leaves.join(sources, F.col("source").eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("_n") - F.col("start")).alias("position"), "size", "node", "doc_id", "received"))]

    def climb(longest: int) -> DataFrame:
        """Add tables of nodes until every tree has a single one."""
        while True:
            tables.append(cut_lineage(_block_roots(tables[-1])))
            longest = -(-longest // BLOCK)
            if longest <= 1:
                return tables[-1]

    longest, trees = sources.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    subroots = climb(longest)
    tables[-1] = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                 F.lit(trees).cast("long").alias("size"), "node", "child_tree", "child_block")
    top = climb(trees)
    above = top.select("child_tree", "child_block", F.lit("").alias("way_up"))
    for nodes in tables[-2:0:-1]:
        above = cut_lineage(_on_the_way_up(nodes, above, _way_of_blocks, "child_tree long, child_block long, way_up string"))
    proofs = _on_the_way_up(tables[0], above, _proofs, "doc_id long, tree long, leaf string, proof_sha256 string, folded_root string")
    named = subroots.select(F.col("tree").alias("_tree"), F.lower(F.hex("node")).alias("subroot"))
    root = F.broadcast(top.select(F.lower(F.hex("node")).alias("root")))  # one row
    return (proofs.join(named, F.col("tree") == F.col("_tree")).crossJoin(root)
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
