"""Approximate nearest neighbours by cross-polytope hashing.

A few fast pseudo-rotations (random signs and Hadamard transforms) turn a unit vector;
its hash is the signed axis that it then lies nearest to. Every table has
its own rotation. A query looks into the buckets of its nearest axes in each table, and the
vectors found there are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage

TABLES, PROBES = 4, 32
# Most vectors, and most queries, that one task compares at a time.
BLOCK = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row (their length a power of two), keeping lengths."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector under the table's rotation, nearest first."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    rows = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for sign in signs:
        rows = hadamard(rows * sign)
    return np.argsort(-np.concatenate([rows, -rows], axis=1), axis=1, kind="stable")[:, :count].astype(np.int32)


def _unpack(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): the components as bytes of doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.asarray(v, np.float64).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["vec_id", "code"])
    return vectors.mapInArrow(run, "vec_id long, code binary")


def _buckets(rows: DataFrame, probes: int) -> DataFrame:
    """``rows`` (id, code) once per table and probed bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = batch.column(1).to_pylist()
            by_width = pd.Series(range(len(codes))).groupby([len(c) for c in codes])
            for _, at in by_width:
                part = batch.take(pa.array(at.to_numpy()))
                vectors = _unpack(part.column(1).to_pylist())
                for table in range(TABLES):
                    axes = nearest_axes(vectors, table, probes)
                    found = part.take(pa.array(np.repeat(np.arange(len(part)), axes.shape[1])))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(np.full(len(found), table, np.int32)), pa.array(axes.ravel())],
                        ["id", "code", "table", "bucket"])
    return rows.select("id", "code").mapInArrow(run, "id long, code binary, table int, bucket int")


def _compare(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query, id, score): the ``k`` nearest of each block of vectors that shares table and bucket with a query.

    Large buckets are cut into blocks on both sides; every query block meets every vector block.
    """
    blocks = lambda df, name: df.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    # There are no more buckets than tables times signed axes.
    sizes = F.broadcast(blocks(vectors, "vector_blocks").join(blocks(queries, "query_blocks"), ["table", "bucket"]))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(sizes, ["table", "bucket"]).withColumn("q", own("query_blocks")).withColumn("v", every("vector_blocks"))
    right = vectors.join(sizes, ["table", "bucket"]).withColumn("v", own("vector_blocks")).withColumn("q", every("query_blocks"))

    def nearest(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(found):
            for width, mine in asked.groupby(asked["code"].str.len()):
                theirs = found[found["code"].str.len() == width].sort_values("id")
                if not len(theirs):
                    continue
                a, b, ids = _unpack(mine["code"]), _unpack(theirs["code"]), theirs["id"].to_numpy()
                a_size, b_size = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (a, b))
                scaled = (b / b_size[:, None]).T
                for i, query in enumerate(mine["id"]):
                    rough = a[i] / a_size[i] @ scaled
                    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                    near = np.flatnonzero(rough >= least - 1e-9)
                    exact = np.einsum("j,ij->i", a[i], b[near]) / (a_size[i] * b_size[near])
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append(pd.DataFrame({"query": query, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    keys = ["table", "bucket", "q", "v"]
    # New column identities on either side, since both come from the same table.
    left, right = (df.select(*(F.col(c).alias(c) for c in (*keys, "id", "code"))) for df in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(nearest, "query long, id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of each query row by cosine: (query_id, rank from 1, vec_id, score).

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on vec_id. Nearest first,
    ties to the smaller vec_id; a query is no neighbour of its own. Vectors that are null, zero, or hold a
    null or non-finite component take no part; vectors of another length than the query's
    are not compared with it. Equal vectors are hashed and compared once, by the k + 1 smallest of their
    ids. Repeated rows count once. A query that finds fewer than k rows in its buckets is compared with all vectors.
    """
    rows = cut_lineage(_packed(vectors.where(_usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding")))
    # Equal vectors: first the smallest ids of each slice, then those of all slices.
    least = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, k + 1)
    slices = rows.groupBy("code", F.floor(F.pmod(F.xxhash64("vec_id"), F.lit(4096))).alias("slice")).agg(least(F.collect_set("vec_id")).alias("ids"))
    distinct = cut_lineage(slices.groupBy("code").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"))
                           .select(F.col("ids")[0].alias("id"), "code", "ids"))
    asked = rows.where(queries).select("vec_id", "code").distinct()
    wanted = cut_lineage(asked.join(distinct, "code").select("vec_id", F.col("id").alias("query")))
    query_rows = distinct.join(wanted.select(F.col("query").alias("id")).distinct(), "id", "left_semi").select("id", "code")

    def ranked(found: DataFrame) -> DataFrame:
        near = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        copies = (found.distinct().join(distinct.select("id", "ids"), "id")
                  .select("query", F.explode("ids").alias("id"), "score"))
        return copies.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).drop("place")

    found = cut_lineage(ranked(_compare(_buckets(query_rows, PROBES), _buckets(distinct, 1), k + 1)))
    few = query_rows.join(found.groupBy("query").count().where(F.col("count") > k), F.col("id") == F.col("query"), "left_anti")
    everywhere = lambda df: df.select("id", "code", F.lit(0).alias("table"), F.lit(0).alias("bucket"))
    found = found.union(ranked(_compare(everywhere(few), everywhere(distinct), k + 1))).distinct()
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "id")
    return (wanted.join(found, "query").where("id != vec_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select(F.col("vec_id").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score"))
