"""The counted rows of each fact table under a report's rules.

A report states which keys of a fact must resolve (calendar, room, member,
trainer, class) and which filters apply. These helpers join the fixed-size
dimensions by broadcast, apply the filters, and drop exact copies, returning a
narrow frame with only the columns the report asked for. Member resolution is
left to the report, which pre-aggregates per client first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.operators.star import with_calendar, with_rooms
from gymstar.sources.warehouse import Warehouse


def _uniq(*groups: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for group in groups:
        for c in group:
            if c not in seen:
                seen.append(c)
    return seen


def counted_visits(wh: Warehouse, f: Filters = NO_FILTERS, cal_cols: Sequence[str] = (),
                   cols: Sequence[str] = (), room_cols: Sequence[str] = (),
                   resolve_date: bool = True, resolve_room: bool = True,
                   room_filter: bool = True, dates: bool = True, years: bool = True,
                   where: Column | None = None, client: bool = True) -> DataFrame:
    """Visits, one row per visit_id, with calendar and room attributes attached.

    ``where`` restricts the calendar (e.g. one year or one day) before the join;
    ``client=False`` leaves ``client_id`` out when the report never needs it.
    """
    keep = ["visit_id", "client_id"] if client else ["visit_id"]
    base = _uniq(keep, ["date_id", "room_id"], cols)
    v = wh.table("visits").select(*base)
    if resolve_date:
        v = with_calendar(v, wh, cal_cols, f, dates=dates, years=years, where=where)
    if resolve_room:
        v = with_rooms(v, wh, room_cols, f if room_filter else NO_FILTERS)
    return wh.unique(v.select(*_uniq(keep, cal_cols, room_cols, cols)))


def counted_sessions(wh: Warehouse, f: Filters = NO_FILTERS, cal_cols: Sequence[str] = (),
                     cols: Sequence[str] = (), room_cols: Sequence[str] = (),
                     resolve_date: bool = True, resolve_room: bool = True,
                     room_filter: bool = True, where: Column | None = None) -> DataFrame:
    """Class participations, one row per participation_id, with dimension attributes."""
    base = _uniq(["participation_id", "client_id", "date_id", "room_id"], cols)
    s = wh.table("class_sessions").select(*base)
    if resolve_date:
        s = with_calendar(s, wh, cal_cols, f, where=where)
    if resolve_room:
        s = with_rooms(s, wh, room_cols, f if room_filter else NO_FILTERS)
    return wh.unique(s.select(*_uniq(["participation_id", "client_id"], cal_cols, room_cols, cols)))


def mean_of(col: str) -> Column:
    """Exact mean as DOUBLE: the sum is exact (integers or decimals), divided once."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def partial_sums(col: str, prefix: str | None = None) -> list[Column]:
    """Re-aggregable pieces of a mean: sum and non-null count."""
    p = prefix or col
    return [F.sum(col).alias(f"{p}_sum"), F.count(col).alias(f"{p}_n")]


def mean_from_partials(prefix: str) -> Column:
    return F.try_divide(F.sum(f"{prefix}_sum").cast("double"), F.sum(f"{prefix}_n"))
