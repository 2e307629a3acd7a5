"""Building the calendar dimension: one row per consecutive day.

Surrogate keys are consecutive from ``first_id``; weekday names are English,
the quarter is ``(month - 1) // 3 + 1``. The day list is generated
by ``sequence`` + ``explode`` on the executors, not in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(day: str) -> Column:
    """English name of the day, whatever the machine's language."""
    return F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday(day) + 1)


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date, first_id: int = 1) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                                 .alias("full_date"))
    return days.select(
        (F.lit(first_id) + F.datediff("full_date", F.lit(start))).cast("int").alias("date_id"),
        F.dayofmonth("full_date").alias("day"), F.month("full_date").alias("month"),
        F.year("full_date").alias("year"), "full_date",
        weekday_name("full_date").alias("weekday"), F.quarter("full_date").alias("quarter"))


def extend_calendar(calendar: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``calendar`` with a row for every day of the span that it lacks.

    Stored rows stay as they are. New days take the keys after the greatest one, in order of date. A calendar has
    one row per day, so numbering them in one task is no burden.
    """
    if last_day < first_day:
        return calendar
    known = calendar.select("full_date").distinct()
    missing = build_calendar(calendar.sparkSession, first_day, last_day).join(F.broadcast(known), "full_date", "left_anti")
    top = calendar.agg(F.coalesce(F.max("date_id"), F.lit(0)).alias("_top"))
    number = F.col("_top") + F.row_number().over(Window.orderBy("full_date"))
    return calendar.unionByName(missing.crossJoin(top).withColumn("date_id", number.cast("int")).select(*calendar.columns))


def extend_calendar_sql(first_day: str, last_day: str) -> str:
    return f"""
WITH span AS (SELECT CAST(d AS DATE) AS full_date FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) t(d)),
     new AS (SELECT full_date FROM span WHERE full_date NOT IN (SELECT full_date FROM calendar_days))
SELECT date_id, day, month, year, full_date, weekday, quarter FROM calendar_days
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(date_id), 0) FROM calendar_days) + ROW_NUMBER() OVER (ORDER BY full_date) AS INTEGER),
       CAST(day(full_date) AS INTEGER), CAST(month(full_date) AS INTEGER), CAST(year(full_date) AS INTEGER), full_date,
       dayname(full_date), CAST(quarter(full_date) AS INTEGER) FROM new
"""
