"""Streaming jobs: live hourly attendance, running monthly revenue, validated
visit ingestion and the member change feed.

Each job reads a folder of Parquet files as a stream, applies every
micro-batch with idempotent steps (see :mod:`gymstar.streaming.incremental`)
and keeps its progress in a checkpoint folder, so stopping and restarting it
neither loses nor double-counts rows, and the final result does not depend on
how the input was cut into batches. The functions run until the input
available now is consumed (``availableNow`` trigger) and return the current
result; on a schedule or with a continuous trigger they keep it current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.operators import quality
from gymstar.schema import SCHEMAS
from gymstar.sources import publish
from gymstar.streaming.incremental import (add_counts, append_new_rows, current_version,
                                           new_rows_of_batch, publish_version, read_stream,
                                           run_available, version_before)

HOURLY_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, visits bigint, "
                 "unique_clients bigint")
REVENUE_SCHEMA = "year int, month int, total_amount decimal(20,2), transactions bigint"
LATEST_SCHEMA = ("client_id bigint, changed_at timestamp_ntz, change_id bigint, op string, "
                 "first_name string, last_name string, gender string, address_id bigint, birth_date date")
MEMBER_SCHEMA = ("client_id bigint, first_name string, last_name string, gender string, "
                 "address_id bigint, birth_date date")


def stream_hourly_attendance(spark: SparkSession, source: str, work_root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Distinct visits and visitors per hour of entry, updated per micro-batch.

    Two stores, partitioned by entry day, hold the visit ids and the
    (hour, client) pairs seen so far. Each batch finds its new visits and new
    pairs with anti joins that read only the days it touches, and adds their
    counts to the previous result: no day is ever re-aggregated.
    """
    visits_seen, pairs_seen = f"{work_root}/visits_seen", f"{work_root}/pairs_seen"
    result, stage = f"{work_root}/hourly", f"{work_root}/_delta"
    stream = read_stream(spark, source, SCHEMAS["visits"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "entered_at").cast("timestamp_ntz")
        rows = (batch.where(F.col("entered_at").isNotNull())
                     .select("visit_id", "client_id", hour.alias("window_start"),
                             F.to_date("entered_at").alias("day")))
        new_visits = new_rows_of_batch(rows, visits_seen, "visit_id", ["day"],
                                       f"{stage}/{batch_id}/visits")
        pairs = new_visits.select("day", "window_start", "client_id",
                                  F.concat_ws("|", "window_start", "client_id").alias("pair"))
        new_pairs = new_rows_of_batch(pairs, pairs_seen, "pair", ["day"], f"{stage}/{batch_id}/pairs")
        inc = (new_visits.groupBy("window_start").agg(F.count(F.lit(1)).alias("visits"))
               .join(new_pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("unique_clients")),
                     "window_start", "full_outer"))
        prev = version_before(spark, result, batch_id, HOURLY_SCHEMA).drop("window_end")
        totals = add_counts(prev, inc, ["window_start"], ["visits", "unique_clients"])
        out = totals.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                            .alias("window_end"), "visits", "unique_clients")
        publish_version(spark, out, result, batch_id)

    run_available(stream, handle, f"{work_root}/_checkpoint", stage)
    return current_version(spark, result, HOURLY_SCHEMA)


HOURLY_ATTENDANCE_SQL = """
WITH v AS (SELECT DISTINCT visit_id, client_id, entered_at FROM visits WHERE entered_at IS NOT NULL)
SELECT date_trunc('hour', entered_at) AS window_start, date_trunc('hour', entered_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS visits, COUNT(DISTINCT client_id) AS unique_clients
FROM v GROUP BY 1, 2
"""


def stream_monthly_revenue(spark: SparkSession, source: str, calendar: DataFrame, work_root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Revenue and transactions per calendar month of payments whose date resolves.

    Payment ids seen so far are stored per month; each batch adds the sums of
    its new payments to the previous result.
    """
    store, result, stage = f"{work_root}/payments_seen", f"{work_root}/monthly", f"{work_root}/_delta"
    days = calendar.select("date_id", "year", "month")
    stream = read_stream(spark, source, SCHEMAS["payments"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(F.broadcast(days), "date_id").select("payment_id", "amount", "year", "month")
        new = new_rows_of_batch(rows, store, "payment_id", ["year", "month"], f"{stage}/{batch_id}")
        inc = new.groupBy("year", "month").agg(F.sum("amount").alias("total_amount"),
                                               F.count(F.lit(1)).alias("transactions"))
        prev = version_before(spark, result, batch_id, REVENUE_SCHEMA)
        joined = prev.alias("p").join(inc.alias("i"), ["year", "month"], "full_outer")
        out = joined.select(
            "year", "month",
            F.when(F.col("p.total_amount").isNull(), F.col("i.total_amount"))
             .when(F.col("i.total_amount").isNull(), F.col("p.total_amount"))
             .otherwise(F.col("p.total_amount") + F.col("i.total_amount"))
             .cast("decimal(20,2)").alias("total_amount"),
            (F.coalesce(F.col("p.transactions"), F.lit(0)) + F.coalesce(F.col("i.transactions"), F.lit(0)))
            .alias("transactions"))
        publish_version(spark, out, result, batch_id)

    run_available(stream, handle, f"{work_root}/_checkpoint", stage)
    return current_version(spark, result, REVENUE_SCHEMA)


MONTHLY_REVENUE_STREAM_SQL = """
WITH p AS (SELECT DISTINCT payment_id, date_id, amount FROM payments)
SELECT c.year, c.month, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount, COUNT(*) AS transactions
FROM p JOIN calendar_days c ON c.date_id = p.date_id GROUP BY c.year, c.month
"""


def stream_ingest_visits(spark: SparkSession, source: str, members: DataFrame, rooms: DataFrame,
                         calendar: DataFrame, work_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate streamed visits against the dimensions; keep the accepted fact current.

    Accepted rows go to the fact (partitioned by ``date_id``), rejected rows
    with their reason to the quarantine; a visit seen before is never added
    again.
    """
    fact, quarantine, stage = f"{work_root}/visits", f"{work_root}/_quarantine", f"{work_root}/_delta"
    cols = SCHEMAS["visits"].fieldNames()
    stream = read_stream(spark, source, SCHEMAS["visits"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{stage}/{batch_id}"
        checked = publish.write_part(quality.validate_visits(batch, members, rooms, calendar, folder), folder)
        append_new_rows(checked.where("accepted").select(*cols), fact, "visit_id", ["date_id"])
        append_new_rows(checked.where("NOT accepted").select(*cols, "reason"), quarantine, "visit_id",
                        ["reason"])

    run_available(stream, handle, f"{work_root}/_checkpoint", stage)
    if not publish.exists(spark, fact):
        return spark.createDataFrame([], SCHEMAS["visits"])
    return spark.read.schema(SCHEMAS["visits"]).parquet(fact).select(*cols)


INGEST_VISITS_SQL = """
SELECT DISTINCT v.* FROM visits v
WHERE v.client_id IS NOT NULL AND v.date_id IS NOT NULL AND v.room_id IS NOT NULL AND v.duration_min IS NOT NULL
  AND v.entered_at IS NOT NULL AND v.duration_min > 0
  AND v.client_id IN (SELECT client_id FROM members) AND v.room_id IN (SELECT room_id FROM rooms)
  AND v.date_id IN (SELECT date_id FROM calendar_days)
"""


def stream_member_changes(spark: SparkSession, members: DataFrame, source: str, work_root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Apply the member change feed as it streams in; a late older change never wins.

    The latest valid change per member is kept as a versioned table; each
    batch merges its changes into it (greatest changed_at, then change_id)
    and publishes the member dimension rebuilt from the base rows.
    """
    latest_root, dim_root = f"{work_root}/latest_changes", f"{work_root}/members"
    change_cols = SCHEMAS["member_changes"].fieldNames()
    stream = read_stream(spark, source, SCHEMAS["member_changes"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = current_version(spark, latest_root, LATEST_SCHEMA).select(*change_cols)
        merged = quality.latest_member_changes(prev.unionByName(batch.select(*change_cols)))
        path = publish_version(spark, merged, latest_root, batch_id)
        latest = spark.read.schema(LATEST_SCHEMA).parquet(path)
        kept = members.join(latest.select("client_id"), "client_id", "left_anti")
        dim = kept.select(*quality.MEMBER_COLUMNS).unionByName(
            latest.where(F.col("op") != "D").select(*quality.MEMBER_COLUMNS))
        publish_version(spark, dim, dim_root, batch_id)

    run_available(stream, handle, f"{work_root}/_checkpoint")
    if publish.current_run(spark, dim_root) is None:
        return members.select(*quality.MEMBER_COLUMNS)
    return current_version(spark, dim_root, MEMBER_SCHEMA)
