"""OLAP views: roll-ups, cubes and grouping sets with subtotal flags, the
rotated attendance views, and the weekday × hour heat map.

Super-aggregates are computed in two steps. First the counted fact rows are
aggregated to the finest grain the report needs (after the per-client member
join), which is one shuffle over partial aggregates; then ``rollup`` /
``cube`` / ``groupingSets`` run over that small frame, so the ``Expand`` they
introduce multiplies thousands of rows, not the fact. Sums and counts are
re-aggregable, so the totals are exact. ``grouping()`` flags are kept as INT
columns named ``g_*``: they are the only way to tell a subtotal row from a
group whose key is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.functions.columns import year_month_label
from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.operators.classes import trainers_with_specialisation
from gymstar.operators.facts import counted_sessions, counted_visits
from gymstar.operators.finance import MONEY_SUM, counted_payments
from gymstar.operators.star import with_members
from gymstar.sources.warehouse import Warehouse

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _flags(cols: Sequence[str], names: Sequence[str]):
    return [F.grouping(c).cast("int").alias(n) for c, n in zip(cols, names)]


def _finest_visits(wh: Warehouse, f: Filters, keys: Sequence[str], cal_cols=(), room_cols=(),
                   member_cols=(), cols=()) -> DataFrame:
    """Visit counts per ``keys`` (calendar, room and member attributes), member join after a per-client count."""
    v = counted_visits(wh, f, cal_cols=cal_cols, room_cols=room_cols, cols=cols)
    visit_keys = [k for k in keys if k not in member_cols]
    pre = v.groupBy("client_id", *visit_keys).agg(F.count(F.lit(1)).alias("n"))
    pre = with_members(pre, wh, member_cols, f)
    return pre.groupBy(*keys).agg(F.sum("n").alias("n"))


def _finest_payments(wh: Warehouse, f: Filters, keys: Sequence[str], cal_cols=(), member_cols=(),
                     cols=("amount",)) -> DataFrame:
    p = counted_payments(wh, f, cal_cols=cal_cols, cols=cols)
    pay_keys = [k for k in keys if k not in member_cols]
    pre = p.groupBy("client_id", *pay_keys).agg(F.sum("amount").alias("amount"),
                                                F.count(F.lit(1)).alias("n"))
    pre = with_members(pre, wh, member_cols, f)
    return pre.groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))


def _finest_sessions(wh: Warehouse, f: Filters) -> DataFrame:
    """Participation counts and participants per (specialisation, year, month)."""
    s = counted_sessions(wh, f, cal_cols=("year", "month"), cols=("trainer_id", "participants"))
    pre = s.groupBy("client_id", "trainer_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("participants").alias("participants"))
    pre = with_members(pre, wh, (), f)
    trainers = trainers_with_specialisation(wh).select("trainer_id", "specialisation")
    pre = pre.join(F.broadcast(trainers), "trainer_id")
    return pre.groupBy("specialisation", "year", "month").agg(
        F.sum("n").alias("n"), F.sum("participants").alias("participants"))


def rollup_revenue(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Revenue per (year, month), per year and in total, with g_year / g_month flags."""
    fine = _finest_payments(wh, f.without("rooms"), ["year", "month"], cal_cols=("year", "month"))
    return (fine.rollup("year", "month")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 *_flags(["year", "month"], ["g_year", "g_month"])))


def rollup_revenue_sql(f: Filters = NO_FILTERS) -> str:
    return f"""
WITH p AS (SELECT DISTINCT p.payment_id, p.amount, c.year, c.month FROM payments p
           JOIN calendar_days c ON c.date_id = p.date_id JOIN members m ON m.client_id = p.client_id
           WHERE {f.sql_where(room=None)})
SELECT year, month, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(GROUPING(year) AS INTEGER) AS g_year, CAST(GROUPING(month) AS INTEGER) AS g_month
FROM p GROUP BY ROLLUP (year, month)
"""


ROLLUP_REVENUE_SQL = rollup_revenue_sql()


def cube_gender_weekday(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Visits by member gender and calendar weekday with all subtotals."""
    fine = _finest_visits(wh, f, ["gender", "weekday"], cal_cols=("weekday",), member_cols=("gender",))
    return (fine.cube("gender", "weekday")
            .agg(F.sum("n").cast("bigint").alias("visits"),
                 *_flags(["gender", "weekday"], ["g_gender", "g_weekday"])))


CUBE_GENDER_WEEKDAY_SQL = """
WITH v AS (SELECT DISTINCT v.visit_id, m.gender, c.weekday FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id JOIN members m ON m.client_id = v.client_id
           JOIN rooms r ON r.room_id = v.room_id)
SELECT gender, weekday, COUNT(*) AS visits, CAST(GROUPING(gender) AS INTEGER) AS g_gender,
       CAST(GROUPING(weekday) AS INTEGER) AS g_weekday
FROM v GROUP BY CUBE (gender, weekday)
"""


def grouping_sets_participation(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Participations and participants over (spec, year, month), (spec, year), (year), ()."""
    fine = _finest_sessions(wh, f)
    sets = [["specialisation", "year", "month"], ["specialisation", "year"], ["year"], []]
    return (fine.groupingSets(sets, "specialisation", "year", "month")
            .agg(F.sum("n").cast("bigint").alias("sessions"),
                 F.sum("participants").cast("bigint").alias("total_participants"),
                 *_flags(["specialisation", "year", "month"], ["g_specialisation", "g_year", "g_month"])))


GROUPING_SETS_PARTICIPATION_SQL = """
WITH s AS (SELECT DISTINCT s.participation_id, s.participants, sp.name AS specialisation, c.year, c.month
           FROM class_sessions s JOIN calendar_days c ON c.date_id = s.date_id
           JOIN members m ON m.client_id = s.client_id JOIN rooms r ON r.room_id = s.room_id
           JOIN trainers t ON t.trainer_id = s.trainer_id JOIN specialisations sp ON sp.spec_id = t.specialisation_id)
SELECT specialisation, year, month, COUNT(*) AS sessions, CAST(SUM(participants) AS BIGINT) AS total_participants,
       CAST(GROUPING(specialisation) AS INTEGER) AS g_specialisation, CAST(GROUPING(year) AS INTEGER) AS g_year,
       CAST(GROUPING(month) AS INTEGER) AS g_month
FROM s GROUP BY GROUPING SETS ((specialisation, year, month), (specialisation, year), (year), ())
"""


def rollup_room_attendance(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Visits per (room, year, month), (room, year), (room) and in total, with flags."""
    fine = _finest_visits(wh, f, ["room_label", "year", "month"], cal_cols=("year", "month"),
                          room_cols=("room_label",))
    return (fine.rollup("room_label", "year", "month")
            .agg(F.sum("n").cast("bigint").alias("visits"),
                 *_flags(["room_label", "year", "month"], ["g_room", "g_year", "g_month"])))


def rollup_room_attendance_sql(rooms=None) -> str:
    where = ("WHERE r.room_label IN (" + ", ".join(f"'{r}'" for r in rooms) + ")") if rooms else ""
    return f"""
WITH v AS (SELECT DISTINCT v.visit_id, r.room_label, c.year, c.month FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id JOIN members m ON m.client_id = v.client_id
           JOIN rooms r ON r.room_id = v.room_id {where})
SELECT room_label, year, month, COUNT(*) AS visits, CAST(GROUPING(room_label) AS INTEGER) AS g_room,
       CAST(GROUPING(year) AS INTEGER) AS g_year, CAST(GROUPING(month) AS INTEGER) AS g_month
FROM v GROUP BY ROLLUP (room_label, year, month)
"""


def cube_payments(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Payment count and total by method and member gender with all subtotals."""
    fine = _finest_payments(wh, f.without("rooms"), ["method", "gender"], cols=("amount", "method"),
                            member_cols=("gender",))
    return (fine.cube("method", "gender")
            .agg(F.sum("n").cast("bigint").alias("payments"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 *_flags(["method", "gender"], ["g_method", "g_gender"])))


CUBE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT p.payment_id, p.amount, p.method, m.gender FROM payments p
           JOIN calendar_days c ON c.date_id = p.date_id JOIN members m ON m.client_id = p.client_id)
SELECT method, gender, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(GROUPING(method) AS INTEGER) AS g_method, CAST(GROUPING(gender) AS INTEGER) AS g_gender
FROM p GROUP BY CUBE (method, gender)
"""


def grouping_sets_revenue(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Revenue and count over (year, month, method), (year, method), (year, month), (method), ()."""
    fine = _finest_payments(wh, f.without("rooms"), ["year", "month", "method"],
                            cal_cols=("year", "month"), cols=("amount", "method"))
    sets = [["year", "month", "method"], ["year", "method"], ["year", "month"], ["method"], []]
    return (fine.groupingSets(sets, "year", "month", "method")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 F.sum("n").cast("bigint").alias("payments"),
                 *_flags(["year", "month", "method"], ["g_year", "g_month", "g_method"])))


def grouping_sets_revenue_sql(years=None) -> str:
    where = ("WHERE c.year IN (" + ", ".join(str(int(y)) for y in years) + ")") if years else ""
    return f"""
WITH p AS (SELECT DISTINCT p.payment_id, p.amount, p.method, c.year, c.month FROM payments p
           JOIN calendar_days c ON c.date_id = p.date_id JOIN members m ON m.client_id = p.client_id {where})
SELECT year, month, method, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount, COUNT(*) AS payments,
       CAST(GROUPING(year) AS INTEGER) AS g_year, CAST(GROUPING(month) AS INTEGER) AS g_month,
       CAST(GROUPING(method) AS INTEGER) AS g_method
FROM p GROUP BY GROUPING SETS ((year, month, method), (year, method), (year, month), (method), ())
"""


# Rotated attendance: one report, three axes.

def attendance_by_month(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Visits per (year, month) of the calendar day, with a 'YYYY-MM' label."""
    fine = _finest_visits(wh, f, ["year", "month"], cal_cols=("year", "month"))
    return fine.select("year", "month", F.col("n").cast("bigint").alias("visits"),
                       year_month_label().alias("label"))


def attendance_by_month_sql(gender: str | None = None, rooms=None) -> str:
    conds = ["TRUE"]
    if gender:
        conds.append(f"m.gender = '{gender}'")
    if rooms:
        conds.append("r.room_label IN (" + ", ".join(f"'{r}'" for r in rooms) + ")")
    return f"""
WITH v AS (SELECT DISTINCT v.visit_id, c.year, c.month FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id JOIN members m ON m.client_id = v.client_id
           JOIN rooms r ON r.room_id = v.room_id WHERE {' AND '.join(conds)})
SELECT year, month, COUNT(*) AS visits, printf('%d-%02d', year, month) AS label FROM v GROUP BY year, month
"""


def attendance_by_weekday(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Visits per calendar weekday name (presented alphabetically)."""
    fine = _finest_visits(wh, f, ["weekday"], cal_cols=("weekday",))
    return fine.select("weekday", F.col("n").cast("bigint").alias("visits")).orderBy("weekday")


ATTENDANCE_BY_WEEKDAY_SQL = """
WITH v AS (SELECT DISTINCT v.visit_id, c.weekday FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id JOIN members m ON m.client_id = v.client_id
           JOIN rooms r ON r.room_id = v.room_id)
SELECT weekday, COUNT(*) AS visits FROM v GROUP BY weekday
"""


def sessions_by_specialisation(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Class participations per trainer specialisation name."""
    fine = _finest_sessions(wh, f)
    return fine.groupBy("specialisation").agg(F.sum("n").cast("bigint").alias("sessions"))


SESSIONS_BY_SPECIALISATION_SQL = """
WITH s AS (SELECT DISTINCT s.participation_id, sp.name AS specialisation
           FROM class_sessions s JOIN calendar_days c ON c.date_id = s.date_id
           JOIN members m ON m.client_id = s.client_id JOIN rooms r ON r.room_id = s.room_id
           JOIN trainers t ON t.trainer_id = s.trainer_id JOIN specialisations sp ON sp.spec_id = t.specialisation_id)
SELECT specialisation, COUNT(*) AS sessions FROM s GROUP BY specialisation
"""


# Heat map of weekday × hour of entry.

def weekday_index(col: str = "weekday"):
    """0 = Monday .. 6 = Sunday."""
    return (F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col(col)) - 1).cast("int")


def occupancy_cells(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Visit counts per (weekday name, hour of entry); years never apply."""
    f = f.without("years")
    v = counted_visits(wh, f, cal_cols=("weekday",), cols=("entered_at",))
    v = v.filter(F.col("entered_at").isNotNull()).withColumn("hour", F.hour("entered_at"))
    pre = v.groupBy("client_id", "weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    pre = with_members(pre, wh, (), f)
    return pre.groupBy("weekday", "hour").agg(F.sum("n").cast("bigint").alias("visits"))


def occupancy_heatmap_long(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Long form: one row per (weekday, hour) that has visits."""
    return occupancy_cells(wh, f).select("weekday", F.col("hour").cast("int").alias("hour"), "visits")


def occupancy_heatmap(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Weekdays Monday..Sunday by hour columns h00..h23, zero where no visit.

    The hour list is fixed, so the pivot needs no pass to discover its values
    and the schema does not depend on the data.
    """
    cells = occupancy_cells(wh, f)
    wide = cells.groupBy("weekday").pivot("hour", list(range(24))).agg(F.first("visits"))
    hours = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)]
    return (wide.select(weekday_index().alias("weekday_index"), "weekday", *hours)
            .orderBy("weekday_index"))


def _heat_sql(gender: str | None = None) -> str:
    g = f"AND m.gender = '{gender}'" if gender else ""
    return f"""
WITH v AS (SELECT DISTINCT v.visit_id, c.weekday, CAST(hour(v.entered_at) AS INTEGER) AS hour FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id JOIN members m ON m.client_id = v.client_id
           JOIN rooms r ON r.room_id = v.room_id WHERE v.entered_at IS NOT NULL {g})"""


def occupancy_heatmap_long_sql(gender: str | None = None) -> str:
    return _heat_sql(gender) + "\nSELECT weekday, hour, COUNT(*) AS visits FROM v GROUP BY weekday, hour\n"


def occupancy_heatmap_sql() -> str:
    cols = ", ".join(f"COUNT(*) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))
    days = ", ".join(f"'{d}'" for d in WEEKDAYS)
    return _heat_sql() + f"""
SELECT CAST(list_position([{days}], weekday) - 1 AS INTEGER) AS weekday_index, weekday, {cols}
FROM v GROUP BY weekday
"""
