"""Classes that cannot take place as planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymstar.sources.warehouse import Warehouse


def planned_classes(wh: Warehouse) -> DataFrame:
    """One row per class (trainer, class type, room, start) with its length and end; its ids must be known."""
    s = wh.table("class_sessions").select("trainer_id", "class_id", "room_id", "held_at", "length_min")
    for table, key in (("trainers", "trainer_id"), ("class_types", "class_id"), ("rooms", "room_id")):
        s = s.join(F.broadcast(wh.table(table).select(key)), key, "left_semi")
    return (s.groupBy("trainer_id", "class_id", "room_id", "held_at").agg(F.max("length_min").alias("length_min"))
            .where("length_min > 0").withColumn("ends_at", F.expr("held_at + make_dt_interval(0, 0, length_min)")))


def with_clashes(classes: DataFrame, resource: str, flag: str) -> DataFrame:
    """Add ``flag``: the class shares some time with another one of the same ``resource``.

    In order of start, a class clashes with an earlier one if the latest end so far is after its start, and
    with a later one if the next start is before its end. Each day is swept on its own; what reaches into it
    from other days comes from one row per resource and day.
    """
    own_day = Window.partitionBy(resource, "_day").orderBy("held_at", "ends_at", *[c for c in ("trainer_id", "class_id", "room_id") if c != resource])
    before = own_day.rowsBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy(resource).orderBy("_day")
    classes = classes.withColumn("_day", F.to_date("held_at"))
    around = (classes.groupBy(resource, "_day").agg(F.max("ends_at").alias("_end"), F.min("held_at").alias("_start"))
              .select(resource, "_day", F.max("_end").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                      F.lead("_start").over(days).alias("_later")))
    latest = F.greatest("_earlier", F.max("ends_at").over(before))  # nulls are passed over
    following = F.coalesce(F.lead("held_at").over(own_day), F.col("_later"))
    clash = F.coalesce(latest > F.col("held_at"), F.lit(False)) | F.coalesce(following < F.col("ends_at"), F.lit(False))
    return classes.join(around, [resource, "_day"]).withColumn(flag, clash).drop("_day", "_earlier", "_later")


def schedule_conflicts(wh: Warehouse) -> DataFrame:
    """Classes whose trainer or room is booked for another class at the same time."""
    flagged = with_clashes(with_clashes(planned_classes(wh), "trainer_id", "trainer_conflict"), "room_id", "room_conflict")
    return (flagged.where("trainer_conflict OR room_conflict")
            .select("trainer_id", "class_id", "room_id", "held_at", "length_min", "trainer_conflict", "room_conflict"))


SCHEDULE_CONFLICTS_SQL = """
WITH c AS (SELECT trainer_id, class_id, room_id, held_at, MAX(length_min) AS length_min FROM class_sessions
           WHERE trainer_id IN (SELECT trainer_id FROM trainers) AND class_id IN (SELECT class_id FROM class_types)
             AND room_id IN (SELECT room_id FROM rooms) GROUP BY ALL HAVING MAX(length_min) > 0),
     n AS (SELECT *, held_at + length_min * INTERVAL 1 MINUTE AS ends_at, ROW_NUMBER() OVER () AS n FROM c),
     f AS (SELECT *, EXISTS (SELECT 1 FROM n o WHERE o.trainer_id = n.trainer_id AND o.n <> n.n AND o.held_at < n.ends_at AND n.held_at < o.ends_at) AS trainer_conflict,
                  EXISTS (SELECT 1 FROM n o WHERE o.room_id = n.room_id AND o.n <> n.n AND o.held_at < n.ends_at AND n.held_at < o.ends_at) AS room_conflict FROM n)
SELECT trainer_id, class_id, room_id, held_at, length_min, trainer_conflict, room_conflict FROM f WHERE trainer_conflict OR room_conflict
"""
