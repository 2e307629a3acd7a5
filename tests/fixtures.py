"""Tiny warehouses built in the tests, in the declared schema.

All names and values here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from gymstar import Warehouse
from gymstar.schema import SCHEMAS

D = dt.date
TS = dt.datetime


def calendar_rows(start=D(2024, 1, 1), days=731, first_id=3001):
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append((first_id + i, d.day, d.month, d.year, d, d.strftime("%A"), (d.month - 1) // 3 + 1))
    return rows


def warehouse(spark, **tables):
    """A warehouse of the given rows; absent tables are empty (calendar defaults to 2024-2025)."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name)
        if rows is None and name == "calendar_days":
            rows = calendar_rows()
        frames[name] = spark.createDataFrame(rows or [], schema)
    return Warehouse.from_frames(spark, frames)


def date_id(d: dt.date) -> int:
    return 3001 + (d - D(2024, 1, 1)).days


ROOMS = [(1, "Room 1", 10), (2, "Room 2", 20), (10, "Room 10", 40)]


def member(cid, first="Ala", last="Nowak", gender="K", address=None, birth=D(1990, 5, 5)):
    return (cid, first, last, gender, address, birth)


def visit(vid, cid, day, room=1, minutes=60, at=None):
    at = at or (TS(day.year, day.month, day.day, 10, 0) if day else TS(2025, 1, 1, 10, 0))
    return (vid, cid, date_id(day) if day else None, room, minutes, at)


def session(pid, cid, day, trainer=1, klass=1, room=1, rating="4.00", length=60, participants=10, at=None):
    at = at or TS(day.year, day.month, day.day, 18, 0)
    r = Decimal(rating) if rating is not None else None
    return (pid, date_id(day), cid, trainer, klass, room, r, length, participants, at)


def payment(pid, cid, day, amount="99.00", method="Karta"):
    return (pid, cid, date_id(day) if day else None, Decimal(amount) if amount is not None else None, method)
