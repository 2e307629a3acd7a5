"""Loading raw deliveries into a published warehouse.

``load_tables`` reads each raw table with its declared schema, in dependency
order (parents first), and keeps a row only when it passes every declared
rule: NOT NULL, text width, CHECK, foreign keys found among the parent rows
*already loaded* (so children of rejected parents are rejected too) and
unique columns. Exact copies collapse to one row. Rejected rows go to a
quarantine with the table name and the first rule they failed. Each loaded
table is written before its children are checked, which also cuts the
lineage between stages. Nothing becomes visible until all ten tables are
written and the run is published (see :mod:`gymstar.sources.publish`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.operators.quality import flag_rules, sql_row_checks
from gymstar.schema import FACT_KEYS, RULES, SCHEMAS, WAREHOUSE_TABLES
from gymstar.sources import publish

QUARANTINE = "_quarantine"
SUMMARY = "_summary"


def read_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """``<raw_root>/<table>.parquet`` read with its declared schema (no inference).

    A table absent from the delivery loads as empty (its children then find no
    parents and are rejected, as the foreign keys demand).
    """
    path = os.path.join(raw_root, f"{table}.parquet")
    if not publish.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def validate_table(rows: DataFrame, table: str, parents: dict[str, DataFrame], folder: str) -> DataFrame:
    """Distinct rows of ``table`` with ``_rule`` / ``_column`` of the first failed rule (NULL if none)."""
    flagged, checks = flag_rules(rows, table, parents, folder)
    first = None
    for rule, col, bad in reversed(checks):
        hit = F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"))
        first = F.when(bad, hit) if first is None else F.when(bad, hit).otherwise(first)
    out = flagged.withColumn("_fail", first)
    return out.select(*SCHEMAS[table].fieldNames(), F.col("_fail.rule").alias("_rule"),
                      F.col("_fail.column").alias("_column")).distinct()


def write_loaded(rows: DataFrame, table: str, path: str) -> None:
    """Write accepted rows of ``table``, facts by calendar key.

    Reports filtered by date or year then prune whole folders at run time (dynamic partition pruning
    through the broadcast, filtered calendar). The rebalance hint groups rows by day for few files, and
    adaptive execution splits a day too large for one task.
    """
    if table in FACT_KEYS:
        rows.hint("rebalance", "date_id").write.mode("overwrite").partitionBy("date_id").parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def load_tables(spark: SparkSession, raw_root: str, target_root: str) -> tuple[str, str]:
    """Validate and write all ten tables into a new run of ``target_root``, then publish it.

    Returns (run_id, run folder). The run folder holds one Parquet folder per
    table, ``_quarantine/<table>`` and ``_summary``. Facts are written
    partitioned by ``date_id``.
    """
    run_id = publish.new_run_id()
    out = publish.run_path(target_root, run_id)
    loaded: dict[str, DataFrame] = {}
    summaries = []
    staging = f"{out}/_checked"
    for table in WAREHOUSE_TABLES:
        raw = read_raw(spark, raw_root, table)
        checked = publish.write_part(validate_table(raw, table, loaded, staging), staging)
        table_path = f"{out}/{table}.parquet"
        write_loaded(checked.where(F.col("_rule").isNull()).select(*SCHEMAS[table].fieldNames()), table, table_path)
        (checked.where(F.col("_rule").isNotNull())
         .select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
                 F.col("_column").alias("column_name"),
                 F.to_json(F.struct(*SCHEMAS[table].fieldNames())).alias("row"))
         .write.mode("overwrite").parquet(f"{out}/{QUARANTINE}/{table}"))
        loaded[table] = spark.read.schema(SCHEMAS[table]).parquet(table_path)
        summaries.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read"))
            .crossJoin(checked.agg(F.count(F.lit(1)).alias("_distinct"),
                                   F.count(F.when(F.col("_rule").isNull(), 1)).alias("rows_loaded")))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded",
                    (F.col("rows_read") - F.col("_distinct")).alias("copies"),
                    (F.col("_distinct") - F.col("rows_loaded")).alias("rows_rejected")))
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary.coalesce(1).write.mode("overwrite").parquet(f"{out}/{SUMMARY}")
    publish.remove(spark, staging)
    publish.publish(spark, target_root, run_id)
    return run_id, out


def load_warehouse(spark: SparkSession, raw_root: str, target_root: str) -> DataFrame:
    """Load the raw tables into ``target_root``; per table rows read, loaded, copies, rejected."""
    _, out = load_tables(spark, raw_root, target_root)
    return spark.read.parquet(f"{out}/{SUMMARY}")


def replace_load(spark: SparkSession, raw_root: str, target_root: str) -> DataFrame:
    """Replace whatever ``target_root`` published with a fresh validated load; rows written per table.

    The previous version stays readable until the new one is published. It is
    removed then if this process made it (see :func:`gymstar.sources.publish.retire_older`).
    """
    _, out = load_tables(spark, raw_root, target_root)
    publish.retire_older(spark, target_root)
    return spark.read.parquet(f"{out}/{SUMMARY}").select(
        "table_name", F.col("rows_loaded").alias("rows_written"))


def load_summary_sql() -> str:
    """The load summary in SQL: one CTE of loaded rows per table, parents before children."""
    ctes, selects = [], []
    for table, r in RULES.items():
        conds = [f"NOT COALESCE({cond}, FALSE)" for _, _, cond in sql_row_checks(r)]
        conds += [f"({fk.column} IS NULL OR {fk.column} IN (SELECT {fk.parent_column} FROM l_{fk.parent}))"
                  for fk in r.fks]
        conds += [f"{c} NOT IN (SELECT {c} FROM (SELECT DISTINCT * FROM {table}) WHERE {c} IS NOT NULL "
                  f"GROUP BY {c} HAVING COUNT(*) > 1)" for c in (r.key, *r.unique)]
        ctes.append(f"l_{table} AS (SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {' AND '.join(conds)})")
        selects.append(
            f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_read, "
            f"(SELECT COUNT(*) FROM l_{table}) AS rows_loaded, "
            f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS copies, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) - (SELECT COUNT(*) FROM l_{table}) "
            f"AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


LOAD_WAREHOUSE_SQL = load_summary_sql()
REPLACE_LOAD_SQL = ("SELECT table_name, rows_loaded AS rows_written FROM (\n" + LOAD_WAREHOUSE_SQL + "\n)")


def published_tables(spark: SparkSession, target_root: str) -> str:
    """The folder of the current published version (a warehouse root for :class:`Warehouse`)."""
    return publish.current_path(spark, target_root)
