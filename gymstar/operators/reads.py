"""Row-level reads: paging, key lookup, rows with nested dimension records,
filter choices, the member pick-list and table row counts.

Pages are ordered by the table key (a page without an order is not a page)
and cut with ``orderBy().offset().limit()``, which Spark runs as a top-k per
task; only ``skip + limit`` rows per task ever leave the scan. For pages far down,
row counts per key range first tell where the page begins, and only that range is sorted.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.functions.columns import full_name
from gymstar.schema import ALL_TABLES, SCHEMAS
from gymstar.sources.warehouse import Warehouse

MAX_PAGE = 1000
SORTED_ROWS = 20_000  # most rows that are sorted for a page without looking for its range
KEY_RANGES = 10_000


def _check_page(skip: int, limit: int) -> None:
    if not isinstance(skip, int) or skip < 0:
        raise ValueError(f"skip must be an integer >= 0, got {skip!r}")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be an integer in 1..{MAX_PAGE}, got {limit!r}")


def _range_around(rows: DataFrame, key: str, position: int) -> tuple[int, int, int] | None:
    """A narrow range of keys (least, greatest) that holds the row at ``position``, and the number of rows before it.

    Each pass counts the rows of ``KEY_RANGES`` equal ranges and goes on in the one with the position. None if there are not so many rows.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    before, found, width = 0, SORTED_ROWS + 1, 2
    while low is not None and found > SORTED_ROWS and width > 1:
        width = (high - low) // KEY_RANGES + 1
        counts = (rows.where(F.col(key).between(low, high)).groupBy(F.floor((F.col(key) - low) / width).alias("range"))
                  .count().orderBy("range").collect())  # at most KEY_RANGES rows
        ends = list(accumulate(r["count"] for r in counts))
        at = bisect_right(ends, position - before)
        if at == len(counts):
            return None
        found = counts[at]["count"]
        before += ends[at] - found
        low += counts[at]["range"] * width
        high = min(high, low + width - 1)
    return None if low is None else (low, high, before)


def rows_in_key_order(rows: DataFrame, key: str, skip: int, limit: int) -> DataFrame:
    """Positions skip + 1 to skip + limit of ``rows`` in order of ``key``, a whole number that is never null."""
    if skip + limit > SORTED_ROWS:
        first = _range_around(rows, key, skip)
        if first is None:
            return rows.limit(0)  # the page lies beyond the last row
        last = _range_around(rows, key, skip + limit - 1)
        rows = rows.where(F.col(key) >= first[0])
        if last is not None:
            rows = rows.where(F.col(key) <= last[1])
        skip -= first[2]
    return rows.orderBy(key).offset(skip).limit(limit)


def page_table(wh: Warehouse, table: str, skip: int = 0, limit: int = 100, **equal_to) -> DataFrame:
    """One page of any table's distinct rows in key order, with optional equality filters."""
    from gymstar.schema import RULES

    _check_page(skip, limit)
    df = wh.table(table)
    for col, value in equal_to.items():
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    return rows_in_key_order(df.distinct(), RULES[table].key, skip, limit)


def _with_address(page: DataFrame, wh: Warehouse) -> DataFrame:
    """A page's rows with their address as a nested record, null where there is none."""
    a = wh.table("addresses")
    return page.join(a.select("address_id", F.struct(*a.columns).alias("address")), "address_id", "left")


def page_members(wh: Warehouse, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of members in key order, each with its address."""
    page = page_table(wh, "members", skip, limit)
    return _with_address(page, wh).select(*page.columns, "address").orderBy("client_id")


PAGE_MEMBERS_SQL = """
SELECT m.*, CASE WHEN a.address_id IS NOT NULL THEN a END AS address
FROM (SELECT * FROM members ORDER BY client_id LIMIT 100) m LEFT JOIN addresses a ON a.address_id = m.address_id
"""


def page_trainers(wh: Warehouse, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of trainers in key order, each with address and specialisation."""
    page = page_table(wh, "trainers", skip, limit)
    names = wh.table("specialisations").select(F.col("spec_id").alias("specialisation_id"),
                                               F.col("name").alias("specialisation"))
    return (_with_address(page, wh).join(F.broadcast(names), "specialisation_id", "left")
            .select(*page.columns, "address", "specialisation").orderBy("trainer_id"))


PAGE_TRAINERS_SQL = """
SELECT t.*, CASE WHEN a.address_id IS NOT NULL THEN a END AS address, s.name AS specialisation
FROM (SELECT * FROM trainers ORDER BY trainer_id LIMIT 100) t LEFT JOIN addresses a ON a.address_id = t.address_id
LEFT JOIN specialisations s ON s.spec_id = t.specialisation_id
"""
PAGE_CLASS_TYPES_SQL = "SELECT * FROM class_types ORDER BY class_id LIMIT 100"
PAGE_ROOMS_SQL = "SELECT * FROM rooms ORDER BY room_id LIMIT 100"


def address_picklist(wh: Warehouse, size: int = 10) -> DataFrame:
    """The first ``size`` addresses in key order, with a one-line label (for entry forms)."""
    a = wh.table("addresses")
    label = F.concat_ws(", ", F.concat_ws(" ", "street", "house_no"), F.concat_ws(" ", "postal_code", "city"))
    return a.orderBy("address_id").limit(size).select("address_id", label.alias("label"))


ADDRESS_PICKLIST_SQL = """
SELECT address_id, concat_ws(', ', concat_ws(' ', street, house_no), concat_ws(' ', postal_code, city)) AS label
FROM addresses ORDER BY address_id LIMIT 10
"""


def room_list(wh: Warehouse) -> DataFrame:
    """All rooms with label and capacity, in key order."""
    return wh.table("rooms").select("room_id", "room_label", "capacity").orderBy("room_id")


ROOM_LIST_SQL = "SELECT room_id, room_label, capacity FROM rooms ORDER BY room_id"


def page_visits(wh: Warehouse, client_id: int | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """Positions skip+1..skip+limit of the distinct visit rows in visit_id order."""
    _check_page(skip, limit)
    v = wh.table("visits")
    if client_id is not None:
        v = v.filter(F.col("client_id") == F.lit(client_id))
    return rows_in_key_order(wh.unique(v), "visit_id", skip, limit)


def page_visits_sql(client_id: int | None = None, skip: int = 0, limit: int = 100) -> str:
    where = f"WHERE client_id = {client_id}" if client_id is not None else ""
    return f"SELECT DISTINCT * FROM visits {where} ORDER BY visit_id LIMIT {limit} OFFSET {skip}"


def page_class_sessions(wh: Warehouse, trainer_id: int | None = None, class_id: int | None = None,
                        skip: int = 0, limit: int = 100) -> DataFrame:
    """Positions skip+1..skip+limit of the distinct participation rows in key order."""
    _check_page(skip, limit)
    s = wh.table("class_sessions")
    if trainer_id is not None:
        s = s.filter(F.col("trainer_id") == F.lit(trainer_id))
    if class_id is not None:
        s = s.filter(F.col("class_id") == F.lit(class_id))
    return rows_in_key_order(wh.unique(s), "participation_id", skip, limit)


def page_class_sessions_sql(trainer_id=None, class_id=None, skip: int = 0, limit: int = 100) -> str:
    conds = ["TRUE"]
    if trainer_id is not None:
        conds.append(f"trainer_id = {trainer_id}")
    if class_id is not None:
        conds.append(f"class_id = {class_id}")
    return (f"SELECT DISTINCT * FROM class_sessions WHERE {' AND '.join(conds)} "
            f"ORDER BY participation_id LIMIT {limit} OFFSET {skip}")


def member_lookup(wh: Warehouse, client_id: int) -> DataFrame:
    """The member row with that key, as stored (no row when absent)."""
    return wh.table("members").filter(F.col("client_id") == F.lit(client_id))


def member_lookup_sql(client_id: int) -> str:
    return f"SELECT * FROM members WHERE client_id = {client_id}"


def _as_struct(df: DataFrame, table: str, key: str, alias: str, fk: str) -> DataFrame:
    """Key column ``fk`` plus the whole row of ``table`` packed into struct ``alias``."""
    cols = SCHEMAS[table].fieldNames()
    return df.select(F.col(key).alias(fk), F.struct(*cols).alias(alias))


def visits_nested(wh: Warehouse) -> DataFrame:
    """Each distinct visit with its member, room and calendar day as nested records."""
    v = wh.unique(wh.table("visits"))
    members = _as_struct(wh.table("members"), "members", "client_id", "member", "_m")
    rooms = _as_struct(wh.table("rooms"), "rooms", "room_id", "room", "_r")
    days = _as_struct(wh.table("calendar_days"), "calendar_days", "date_id", "day", "_d")
    out = (v.join(members, v.client_id == members._m, "left")
            .join(F.broadcast(rooms), v.room_id == rooms._r, "left")
            .join(F.broadcast(days), v.date_id == days._d, "left"))
    return out.select(*SCHEMAS["visits"].fieldNames(), "member", "room", "day")


VISITS_NESTED_SQL = """
SELECT v.*, CASE WHEN m.client_id IS NOT NULL THEN {'client_id': m.client_id, 'first_name': m.first_name,
         'last_name': m.last_name, 'gender': m.gender, 'address_id': m.address_id, 'birth_date': m.birth_date} END AS member,
       CASE WHEN r.room_id IS NOT NULL THEN {'room_id': r.room_id, 'room_label': r.room_label, 'capacity': r.capacity} END AS room,
       CASE WHEN c.date_id IS NOT NULL THEN {'date_id': c.date_id, 'day': c.day, 'month': c.month, 'year': c.year,
         'full_date': c.full_date, 'weekday': c.weekday, 'quarter': c.quarter} END AS day
FROM (SELECT DISTINCT * FROM visits) v LEFT JOIN members m ON m.client_id = v.client_id
LEFT JOIN rooms r ON r.room_id = v.room_id LEFT JOIN calendar_days c ON c.date_id = v.date_id
"""


def sessions_nested(wh: Warehouse) -> DataFrame:
    """Each distinct participation with its trainer, class, room and member as nested records."""
    s = wh.unique(wh.table("class_sessions"))
    trainers = _as_struct(wh.table("trainers"), "trainers", "trainer_id", "trainer", "_t")
    kinds = _as_struct(wh.table("class_types"), "class_types", "class_id", "class", "_k")
    rooms = _as_struct(wh.table("rooms"), "rooms", "room_id", "room", "_r")
    members = _as_struct(wh.table("members"), "members", "client_id", "member", "_m")
    out = (s.join(F.broadcast(trainers), s.trainer_id == trainers._t, "left")
            .join(F.broadcast(kinds), s.class_id == kinds._k, "left")
            .join(F.broadcast(rooms), s.room_id == rooms._r, "left")
            .join(members, s.client_id == members._m, "left"))
    return out.select(*SCHEMAS["class_sessions"].fieldNames(), "trainer", "class", "room", "member")


SESSIONS_NESTED_SQL = """
SELECT s.*, CASE WHEN t.trainer_id IS NOT NULL THEN {'trainer_id': t.trainer_id, 'first_name': t.first_name,
         'last_name': t.last_name, 'address_id': t.address_id, 'specialisation_id': t.specialisation_id} END AS trainer,
       CASE WHEN k.class_id IS NOT NULL THEN {'class_id': k.class_id, 'class_name': k.class_name, 'level': k.level} END
         AS "class",
       CASE WHEN r.room_id IS NOT NULL THEN {'room_id': r.room_id, 'room_label': r.room_label, 'capacity': r.capacity} END AS room,
       CASE WHEN m.client_id IS NOT NULL THEN {'client_id': m.client_id, 'first_name': m.first_name,
         'last_name': m.last_name, 'gender': m.gender, 'address_id': m.address_id, 'birth_date': m.birth_date} END AS member
FROM (SELECT DISTINCT * FROM class_sessions) s LEFT JOIN trainers t ON t.trainer_id = s.trainer_id
LEFT JOIN class_types k ON k.class_id = s.class_id LEFT JOIN rooms r ON r.room_id = s.room_id
LEFT JOIN members m ON m.client_id = s.client_id
"""


def filter_domains(wh: Warehouse) -> DataFrame:
    """Choices of the dashboard filters: date bounds, default start, years, room labels.

    The calendar and room list are fixed-size dimensions, so collecting their
    distinct years and labels into one array is bounded.
    """
    cal = wh.table("calendar_days").agg(
        F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
        F.sort_array(F.collect_set("year"), asc=False).alias("years"))
    rooms = wh.table("rooms").agg(F.sort_array(F.collect_set("room_label")).alias("room_labels"))
    return cal.crossJoin(rooms).select(
        "min_date", "max_date",
        F.greatest(F.col("min_date"), F.date_sub(F.col("max_date"), 180)).alias("default_start"),
        "years", "room_labels")


FILTER_DOMAINS_SQL = """
SELECT MIN(full_date) AS min_date, MAX(full_date) AS max_date,
       GREATEST(MIN(full_date), CAST(MAX(full_date) - INTERVAL 180 DAY AS DATE)) AS default_start,
       (SELECT list(DISTINCT year ORDER BY year DESC) FROM calendar_days) AS years,
       (SELECT list(DISTINCT room_label ORDER BY room_label) FROM rooms) AS room_labels
FROM calendar_days
"""


def member_picklist(wh: Warehouse, size: int = 100) -> DataFrame:
    """The first ``size`` members by surname as stored (NULL last), ties by key, with a label."""
    m = wh.table("members").select("client_id", "last_name", full_name().alias("label"))
    return (m.orderBy(F.asc_nulls_last("last_name"), F.asc("client_id")).limit(size)
            .select("client_id", "label"))


MEMBER_PICKLIST_SQL = """
SELECT client_id, first_name || ' ' || last_name AS label FROM members
ORDER BY last_name ASC NULLS LAST, client_id LIMIT 100
"""


def table_row_counts(wh: Warehouse, tables=tuple(ALL_TABLES)) -> DataFrame:
    """Row count of every table as stored, copies included."""
    counts = [wh.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in ALL_TABLES)
