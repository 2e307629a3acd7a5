"""Adding CSV deliveries to a stored warehouse.

A delivery is one folder (or file) of comma-separated text per table. New keys are added, stored
rows stay as they are, and rows that cannot be read or break a rule go to a
quarantine with the reason. The warehouse is the union of its published deliveries, so a delivery
writes only its new rows, however large the warehouse is. One marker file publishes
all tables of a delivery together; a stopped run is never visible and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.plans.load import QUARANTINE, SUMMARY, validate_table, write_loaded
from gymstar.schema import RULES, SCHEMAS, WAREHOUSE_TABLES
from gymstar.sources import publish
from gymstar.sources.text import read_delivery
from gymstar.sources.warehouse import Warehouse

SUMMARY_SCHEMA = ("table_name string, rows_read long, rows_added long, copies long, "
                  "rows_unreadable long, rows_rejected long")


def stored_table(spark: SparkSession, target_root: str, table: str) -> DataFrame:
    """All published rows of ``table`` (none before the first delivery)."""
    paths = [f"{publish.run_path(target_root, run)}/{table}.parquet" for run in publish.published_runs(spark, target_root)]
    paths = [p for p in paths if publish.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*paths).select(*SCHEMAS[table].fieldNames())


def delivered_warehouse(spark: SparkSession, target_root: str) -> Warehouse:
    """The warehouse that all published deliveries make up, ready for reports."""
    return Warehouse.from_frames(spark, {t: stored_table(spark, target_root, t) for t in WAREHOUSE_TABLES}, unique_facts=True)


def _taken(rows: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """``rows`` checked already, with those rejected whose unique value a stored row of another key has."""
    for column in RULES[table].unique:
        taken = stored.select(F.col(column).alias("_taken")).distinct()
        clash = F.col("_rule").isNull() & F.col("_taken").isNotNull()
        rows = (rows.join(taken, F.col(column) == F.col("_taken"), "left")
                .withColumn("_column", F.when(clash, column).otherwise(F.col("_column")))
                .withColumn("_rule", F.when(clash, "unique").otherwise(F.col("_rule"))).drop("_taken"))
    return rows


def load_delivery(spark: SparkSession, delivery: str, target_root: str) -> DataFrame:
    """Add the CSV delivery in ``<delivery>/<table>`` to the warehouse under ``target_root``.

    A row is added if its fields fit the declared types, no stored row has its key, and it passes the rules of
    :func:`gymstar.plans.load.load_tables`, with parents among stored and newly added rows. A table
    without a file stays as it was. Returns per table: rows_read, rows_added, rows_unreadable and rows_rejected
    (one for each key), and copies, which are all other rows: repeated ones and those stored before.
    """
    run_id = publish.new_run_id()
    out = publish.run_path(target_root, run_id)
    staging = f"{out}/_checked"
    known: dict[str, DataFrame] = {}
    summary = []
    for table in WAREHOUSE_TABLES:
        key, columns = RULES[table].key, SCHEMAS[table].fieldNames()
        stored = known[table] = stored_table(spark, target_root, table)
        source = f"{delivery.rstrip('/')}/{table}"
        if not publish.exists(spark, source):
            summary.append((table, 0, 0, 0, 0, 0))
            continue
        rows = publish.write_part(read_delivery(spark, source, SCHEMAS[table]), staging)
        new = rows.where("_unreadable IS NULL").select(*columns).join(stored.select(F.col(key).alias("_key")), F.col(key) == F.col("_key"), "left_anti")
        checked = publish.write_part(_taken(validate_table(new, table, known, staging), stored, table), staging)
        write_loaded(checked.where("_rule IS NULL").select(*columns), table, f"{out}/{table}.parquet")
        unreadable = rows.where("_unreadable IS NOT NULL").select(
            F.lit("unreadable").alias("rule"), F.col("_unreadable").alias("column_name"), F.col("_text").alias("row"), F.col(key).alias("_key")).distinct()
        rejected = checked.where("_rule IS NOT NULL").select(
            F.col("_rule").alias("rule"), F.col("_column").alias("column_name"), F.to_json(F.struct(*columns)).alias("row"), F.col(key).alias("_key"))
        quarantine = f"{out}/{QUARANTINE}/{table}"
        unreadable.unionByName(rejected).withColumn("table_name", F.lit(table)).write.parquet(quarantine)
        added = spark.read.schema(SCHEMAS[table]).parquet(f"{out}/{table}.parquet").select(*columns)
        known[table] = stored.unionByName(added)
        # A key counts once; a row whose key is missing or unreadable counts by its content.
        faulty = (spark.read.parquet(quarantine).groupBy(F.coalesce(F.col("_key").cast("string"), F.col("row")).alias("key"))
                  .agg(F.max(F.col("rule") != "unreadable").alias("rejected"))
                  .agg(F.count(F.when(~F.col("rejected"), 1)), F.count(F.when(F.col("rejected"), 1))).first())
        read, kept = rows.count(), added.count()
        summary.append((table, read, kept, read - kept - sum(faulty), *faulty))
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.parquet(f"{out}/{SUMMARY}")
    publish.remove(spark, staging)
    publish.publish(spark, target_root, run_id)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out}/{SUMMARY}")
