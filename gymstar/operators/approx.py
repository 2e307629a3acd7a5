"""Approximate distinct counts for volumes where exact ones cost too much.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group; sketches
merge map-side and across the shuffle, so memory per group is fixed (a few
kilobytes at 1 % relative standard deviation) however many members a month
or room has. The visit counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.operators.facts import counted_visits
from gymstar.sources.warehouse import Warehouse

# Relative standard deviation of the sketches: 1 % keeps every group well
# inside a 5 % error bound.
RSD = 0.01


def approx_active_clients_monthly(wh: Warehouse, rsd: float = RSD) -> DataFrame:
    """Exact visits and estimated distinct members per calendar month."""
    v = counted_visits(wh, cal_cols=("year", "month"), resolve_room=False)
    return (v.groupBy("year", "month")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_estimate")))


def approx_distinct_visitors_by_room(wh: Warehouse, rsd: float = RSD) -> DataFrame:
    """Exact visits and estimated distinct members per (room label, year)."""
    v = counted_visits(wh, cal_cols=("year",), room_cols=("room_label",))
    return (v.groupBy("room_label", "year")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.approx_count_distinct("client_id", rsd).cast("double").alias("visitors_estimate")))
