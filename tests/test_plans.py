"""Physical plans: pushdown, broadcasts only of fixed dimensions, no Python in the hot path."""

import contextlib
import io

import pytest
from gymstar.operators import  quality


def explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan(df) -> str:
    return explain(df, "formatted")


def optimized(df) -> str:
    text = explain(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_violations_of_a_fact_take_one_pass_without_its_shuffle(wh, scratch):
    text = plan(quality.table_violations(wh, "class_sessions", scratch)).split("(1) ")[0]
    assert text.count("Scan parquet") == 1 + 4 + 2  # the fact, its fixed parents, lists of unknown and shared keys
    shuffles = text.count("Exchange") - text.count("BroadcastExchange")
    assert "SortMergeJoin" not in text and shuffles == 1 + 4  # the violations found, the keys of the fixed parents


def test_stream_stores_are_read_only_where_a_batch_falls(spark, scratch):
    from gymstar.streaming.incremental import append_new_rows, stored_keys
    rows = spark.sql("SELECT id, DATE'2025-01-01' + CAST(id AS INT) AS day FROM range(9)")
    append_new_rows(rows, f"{scratch}/store", "id", ["day"])
    append_new_rows(rows, f"{scratch}/store", "id", ["day"])
    stored = stored_keys(rows.where("id < 2"), f"{scratch}/store", "id", ["day"])
    assert sorted(r["id"] for r in stored.collect()) == [0, 1]
    assert "PartitionFilters: [day" in plan(stored) and spark.read.parquet(f"{scratch}/store").count() == 9
