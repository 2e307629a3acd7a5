"""Forecast of each room's visits per day.

A room's level is its mean number of visits a day in the last weeks. How much a weekday differs is taken either
from the room itself or from all rooms together, over its own span of weeks. The combination that would have
forecast the last four weeks best is used for the next four.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.operators.facts import counted_visits
from gymstar.sources.publish import write_part
from gymstar.sources.warehouse import Warehouse

DAYS = 28
LEVEL_WEEKS, WEEKDAY_WEEKS = (4, 8, 16), (4, 8, 16, 52)
SETTINGS = [(level, weekday, own) for level, weekday, own in product(LEVEL_WEEKS, WEEKDAY_WEEKS, (True, False)) if weekday >= level]


def daily_visits(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """(room_id, full_date, visits) up to ``as_of``, days without visits left out."""
    visits = counted_visits(wh, cal_cols=["full_date"], cols=["room_id"], client=False, where=F.col("full_date") <= F.lit(as_of))
    return visits.groupBy("room_id", "full_date").agg(F.count("*").alias("visits"))


def forecasts(daily: DataFrame, rooms: DataFrame, as_of: dt.date, settings: list[tuple[int, int, bool]]) -> DataFrame:
    """(setting, room_id, full_date, forecast) for the ``DAYS`` days after ``as_of``, one set for each of ``settings``."""
    ago = F.datediff(F.lit(as_of), "full_date")
    total = lambda weeks, *also: F.coalesce(F.sum(F.when((ago >= 0) & (ago < 7 * weeks) & F.lit(True if not also else also[0]), F.col("visits"))), F.lit(0))
    spans = sorted({w for s in settings for w in s[:2]})
    weekday = F.weekday("full_date")
    sums = [total(w).alias(f"all_{w}") for w in spans] + [total(w, weekday == d).alias(f"day{d}_{w}") for w in spans for d in range(7)]
    own = rooms.select("room_id").distinct().join(daily, "room_id", "left").groupBy("room_id").agg(*sums)
    every = daily.agg(*sums).select([F.col(c.name).alias(f"every_{c.name}") for c in own.drop("room_id").schema])
    days = F.explode(F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=DAYS)), F.expr("INTERVAL 1 DAY")))
    grid = own.join(F.broadcast(every)).withColumn("full_date", days)

    def expected(level: int, weeks: int, own_weekday: bool):
        kind = "" if own_weekday else "every_"
        on_day = F.element_at(F.array(*[F.col(f"{kind}day{d}_{weeks}") for d in range(7)]), F.weekday("full_date") + 1)
        share = F.coalesce(F.try_divide(on_day.cast("double"), F.col(f"{kind}all_{weeks}")), F.lit(1 / 7))
        return F.col(f"all_{level}") / F.lit(float(level)) * share

    each = F.explode(F.array(*[F.struct(F.lit(i).alias("setting"), expected(*s).alias("forecast")) for i, s in enumerate(settings)]))
    return grid.select("room_id", "full_date", each.alias("f")).select("f.setting", "room_id", "full_date", "f.forecast")


def room_demand_forecast(wh: Warehouse, as_of: dt.date, model_dir: str) -> DataFrame:
    """(room_id, full_date, forecast) for every room and each of the four weeks' days after ``as_of``.

    The error of every setting on the last four weeks, forecast from the days before them, is saved to ``model_dir``/errors; the chosen
    setting to ``model_dir``/model. Rooms without visits get 0.
    """
    spark = wh.spark
    rooms = wh.table("rooms")
    daily = write_part(daily_visits(wh, as_of), f"{model_dir}/daily")
    before = as_of - dt.timedelta(days=DAYS)
    tried = forecasts(daily.where(F.col("full_date") <= F.lit(before)), rooms, before, SETTINGS)
    errors = write_part(tried.join(daily, ["room_id", "full_date"], "left").groupBy("setting")
                        .agg(F.round(F.sum(F.abs(F.col("forecast") - F.coalesce("visits", F.lit(0)))), 6).alias("error")), f"{model_dir}/errors")
    best = errors.orderBy("error", "setting").first()
    setting = SETTINGS[best["setting"] if best else 0]
    spark.createDataFrame([setting], "level_weeks int, weekday_weeks int, own_weekdays boolean").coalesce(1).write.json(f"{model_dir}/model")
    return write_part(forecasts(daily, rooms, as_of, [setting]).drop("setting"), f"{model_dir}/forecast")
