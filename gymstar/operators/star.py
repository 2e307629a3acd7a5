"""Fact-to-dimension joins shared by the reports.

Fixed-size dimensions (calendar, rooms, class types, trainers, specialisations)
are filtered and projected first and then broadcast, so the fact side never
shuffles for them. The member dimension grows with the data, so it gets no
broadcast hint: the planner broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at run
time) and otherwise shuffles it. Reports pre-aggregate facts per client before
that join, so a client holding a large share of the rows reaches it as a
handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.sources.warehouse import Warehouse


def with_calendar(df: DataFrame, wh: Warehouse, cols: Sequence[str] = ("year", "month"),
                  f: Filters = NO_FILTERS, dates: bool = True, years: bool = True,
                  how: str = "inner", on: str = "date_id", where=None) -> DataFrame:
    """Join calendar attributes on ``date_id`` (inner: unresolved dates drop).

    ``where`` is an extra predicate on calendar columns (a year, month or day).
    """
    cal = f.calendar(wh.table("calendar_days"), dates=dates, years=years)
    if where is not None:
        cal = cal.filter(where)
    cal = cal.select(F.col("date_id").alias(on), *cols)
    return df.join(F.broadcast(cal), on, how)


def with_rooms(df: DataFrame, wh: Warehouse, cols: Sequence[str] = (),
               f: Filters = NO_FILTERS, how: str = "inner") -> DataFrame:
    """Join room attributes on ``room_id``, honouring the room-label filter."""
    rooms = f.room_list(wh.table("rooms")).select("room_id", *cols)
    if not cols and how == "inner":
        how = "left_semi"
    return df.join(F.broadcast(rooms), "room_id", how)


def with_members(df: DataFrame, wh: Warehouse, cols: Sequence[str] = (),
                 f: Filters = NO_FILTERS, how: str = "inner") -> DataFrame:
    """Keep rows whose client resolves (and passes the gender filter); add member columns.

    An inner join on the unique ``client_id`` rather than a semi join: Catalyst
    would push a semi join below the caller's per-client pre-aggregate and so
    shuffle the raw, skewed fact instead of the aggregated rows.
    """
    members = f.members(wh.table("members")).select("client_id", *cols)
    return df.join(members, "client_id", how)
