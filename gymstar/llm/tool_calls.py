"""Tool calls of chat transcripts, linked to their results and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gymstar.llm.common import cut_lineage

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}


def escape_surrogates(text: str) -> str:
    """Half characters, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """One spelling per value: sorted names, no white space."""
    return escape_surrogates(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def parse(text: str):
    """The JSON value of ``text``; ValueError for anything else, numbers beyond a double's range included."""
    def refuse(name: str):
        raise ValueError(name)

    def number(digits: str) -> float:
        value = float(digits)
        return refuse(digits) if value in (float("inf"), float("-inf")) else value
    return json.loads(text, parse_constant=refuse, parse_float=number)


def has_type(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def equal(a, b) -> bool:
    """Equality of JSON values: true is not 1, but 1.0 is."""
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(equal, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(equal(a[name], b[name]) for name in a)
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def fault(value, schema: dict | bool, path: str = "$") -> str | None:
    """The first way in which ``value`` breaks a JSON schema (type, enum, required, properties, additionalProperties, items).

    The schema ``true`` allows everything, ``false`` nothing. Other keywords are ignored.
    """
    if isinstance(schema, bool):
        return None if schema else f"{path} is not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if unknown := [kind for kind in kinds if kind not in TYPES]:
        return f"{path} has the unknown type {unknown[0]}"
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return f"{path} is no {' or '.join(kinds)}"
    if "enum" in schema and not any(equal(value, allowed) for allowed in schema["enum"]):
        return f"{path} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name} is unknown"
            if found := fault(value[name], known.get(name, schema.get("additionalProperties", True)), f"{path}.{name}"):
                return found
    if isinstance(value, list):
        return next((f for i, v in enumerate(value) if (f := fault(v, schema.get("items", True), f"{path}[{i}]"))), None)
    return None


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): the longest chain of calls that have to come before each one, null if it never gets its turn.

    ``calls`` has unique (conv_id, call_id) and ``after``, the call whose result a call needs, or an
    array of them. A call that isn't there doesn't hold anything up. In every pass a call
    that waits for another looks past it, to the one that it waits for, so a chain of n calls takes
    log2(n) passes. Only where a call waits for several does the look stop until all but one have their level. A
    pass that settles no call leaves those that wait for themselves, and whatever waits for them.
    """
    needs = F.col("after") if isinstance(calls.schema["after"].dataType, ArrayType) else F.array("after")
    waits = calls.select(*KEY, F.explode(needs).alias("after")).distinct().join(
        calls.select("conv_id", F.col("call_id").alias("after")), ["conv_id", "after"])
    # A row without ``after`` holds what is known of a call's level, each other row a call that it waits for, ``far`` steps back.
    state = cut_lineage(calls.select(*KEY, F.lit(None).cast("string").alias("after"), F.lit(None).cast("long").alias("far"),
                                     F.lit(0).cast("long").alias("level"))
                        .union(waits.select(*KEY, "after", F.lit(1).cast("long"), F.lit(0).cast("long"))))
    waiting = None
    while True:
        known = state.groupBy(*KEY).agg(F.count("after").alias("open"), F.max("level").alias("level"),
                                        F.max("after").alias("next"), F.max("far").alias("next_far"))
        still = known.where("open > 0").count()
        if still in (0, waiting):
            return known.select(*KEY, F.when(F.col("open") == 0, F.col("level")).alias("level"))
        waiting = still
        ahead = known.select("conv_id", F.col("call_id").alias("after"), "open", "next", "next_far", F.col("level").alias("reached"))
        moved = state.where("after IS NOT NULL").join(ahead, ["conv_id", "after"]).select(
            *KEY, F.when(F.col("open") > 1, F.col("after")).otherwise(F.col("next")).alias("after"),
            F.when(F.col("open") > 1, F.col("far")).otherwise(F.col("far") + F.col("next_far")).alias("far"),
            F.greatest("level", F.col("far") + F.col("reached")).alias("level"))
        state = cut_lineage(state.where("after IS NULL").union(moved).groupBy(*KEY, "after").agg(
            F.max("far").alias("far"), F.max("level").alias("level")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unclaimed result: (conv_id, call_id, level, turn, status, message).

    calls: conv_id, call_id, turn, name, arguments (JSON), after (a call it needs, an array of them, or null).
    results: conv_id, call_id, turn, content. tools: name, schema (JSON schema of the arguments).
    Ordered by level, turn and call_id, each conversation's calls follow those they need. ``message``
    is the canonical JSON of the call with its result. ``status``: "ok", or the first that
    applies of "no call" (a result alone), "circular", "unknown tool", "bad schema", "bad arguments: ..." and
    "no result". Arguments that are no JSON stand in the message as text. Of rows that share an identifier the earliest turn holds, then the smallest text. Rows without
    conv_id or call_id are left out; null arguments and schemas count as {}. Other columns are ignored.
    """
    def first(rows: DataFrame, *columns: str) -> DataFrame:
        return (rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy(*KEY)
                .agg(F.min(F.struct(*columns)).alias("r")).select(*KEY, "r.*"))

    known = cut_lineage(first(calls, "turn", "name", "arguments", "after"))
    answers = first(results, "turn", "content").withColumnRenamed("turn", "_turn").withColumn("answered", F.lit(True))
    schemas = tools.groupBy("name").agg(F.coalesce(F.min("schema"), F.lit("{}")).alias("schema"))
    linked = (known.join(call_levels(known), KEY).withColumn("called", F.lit(True)).join(answers, KEY, "full")
              .join(schemas, "name", "left")
              .select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.col("level"),
                      F.coalesce("turn", "_turn").cast("long").alias("turn"), "name", "arguments", "schema", "content",
                      F.col("called").isNotNull().alias("called"), F.col("answered").isNotNull().alias("answered")))

    def judge(row: dict) -> tuple[str, str]:
        message = {"id": row["call_id"], "name": row["name"], "result": row["content"]}
        broken = None
        try:
            schema = parse(row["schema"] or "{}")
        except (ValueError, RecursionError):
            schema = None
        try:
            arguments = parse(row["arguments"] or "{}")
            text = canonical(message | {"arguments": arguments})
        except (ValueError, RecursionError):
            text, broken = canonical(message | {"arguments": row["arguments"]}), "no JSON"
        try:
            broken = broken or fault(arguments, schema)
        except (TypeError, AttributeError, RecursionError):  # a keyword of the schema has a value of the wrong kind
            schema = None
        status = ("no call" if not row["called"] else "circular" if row["level"] is None
                  else "unknown tool" if row["schema"] is None else "bad schema" if schema is None
                  else f"bad arguments: {escape_surrogates(broken)}" if broken else "ok" if row["answered"] else "no result")
        return status, text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array([j[i] for j in judged], pa.string()) for i in (0, 1))],
                ["conv_id", "call_id", "level", "turn", "status", "message"])
    return linked.mapInArrow(run, "conv_id long, call_id string, level long, turn long, status string, message string")
