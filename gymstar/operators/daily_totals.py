"""Stored totals per day, gender and room, renewed only for the days that new facts touch.

Each update is a published version that holds the renewed days alone. A day's totals are those of
the newest version that has it, so the files of other days are never touched, and
a stopped update is not visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.schema import FACT_KEYS
from gymstar.sources import publish
from gymstar.sources.warehouse import Warehouse

KEYS = ["full_date", "gender", "room_id"]
MEASURES = {"visits": "bigint", "visitors": "bigint", "participations": "bigint", "payments": "bigint", "revenue": "decimal(20,2)"}
TOTALS = "full_date date, gender string, room_id int, " + ", ".join(f"{m} {t}" for m, t in MEASURES.items())


def touched_days(facts: Warehouse) -> DataFrame:
    """The days (full_date) of the visits, participations and payments in ``facts``; no more than the calendar has."""
    keys = None
    for fact in FACT_KEYS:
        part = facts.table(fact).select("date_id").distinct()
        keys = part if keys is None else keys.union(part)
    return facts.table("calendar_days").join(keys.distinct(), "date_id", "left_semi").select("full_date").distinct()


def daily_totals(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Totals of ``days``. Facts shrink to one row per member, day and room before members join."""
    calendar = F.broadcast(wh.table("calendar_days").join(F.broadcast(days), "full_date").select("date_id", "full_date"))
    measures = {"visits": {"visits": F.sum("n"), "visitors": F.countDistinct("client_id")}, "class_sessions": {"participations": F.sum("n")},
                "payments": {"payments": F.sum("n"), "revenue": F.sum("amount")}}
    out = None
    for fact, key in FACT_KEYS.items():
        room = F.lit(None).cast("int").alias("room_id") if fact == "payments" else F.col("room_id")
        amount = F.col("amount") if fact == "payments" else F.lit(0).alias("amount")
        rows = wh.unique(wh.table(fact).select(key, "client_id", "date_id", room, amount)).join(calendar, "date_id")
        per_member = rows.groupBy("client_id", "full_date", "room_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        part = (per_member.join(wh.table("members").select("client_id", "gender"), "client_id").groupBy(*KEYS)
                .agg(*[measures[fact].get(m, F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()]))
        out = part if out is None else out.unionByName(part)
    return out.groupBy(*KEYS).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()])


def renew(wh: Warehouse, days: DataFrame, target_root: str) -> None:
    """Publish the totals of ``days`` from all facts of ``wh``; doing it again gives the same totals."""
    run = publish.new_run_id()
    folder = publish.run_path(target_root, run)
    days.coalesce(1).write.parquet(f"{folder}/days")
    days = wh.spark.read.schema("full_date date").parquet(f"{folder}/days")
    daily_totals(wh, days).write.parquet(f"{folder}/totals")
    publish.publish(wh.spark, target_root, run)


def stored_totals(spark: SparkSession, target_root: str) -> DataFrame:
    """The current totals; ``renewed`` tells the days that the newest update brought."""
    runs = publish.published_runs(spark, target_root)
    if not runs:
        return spark.createDataFrame([], f"{TOTALS}, renewed boolean")
    read = lambda part, schema: [spark.read.schema(schema).parquet(f"{publish.run_path(target_root, r)}/{part}").withColumn("_run", F.lit(i))
                                 for i, r in enumerate(runs)]
    days, totals = read("days", "full_date date"), read("totals", TOTALS)
    for more_days, more_totals in zip(days[1:], totals[1:]):
        days[0], totals[0] = days[0].union(more_days), totals[0].union(more_totals)
    newest = days[0].groupBy("full_date").agg(F.max("_run").alias("_run"))
    return (totals[0].join(F.broadcast(newest), ["full_date", "_run"])
            .select(*KEYS, *MEASURES, (F.col("_run") == len(runs) - 1).alias("renewed")))
