"""Constraint checks, validated appends and change application.

Rules come from :mod:`gymstar.schema`: NOT NULL, declared text widths, CHECK
sets and ranges, foreign keys and unique columns. Values are compared exactly
(no trimming, case folding or Unicode normalisation); NULL passes CHECK and
foreign-key rules, as in SQL.

Every rule of a table is decided in one pass over it. Parents of fixed size are
broadcast for that. For members and addresses, the keys they lack are found
first from the distinct keys in use, and so are the keys that differing rows
share. These lists are written to a folder of the caller's, so that Spark knows
their size: it broadcasts short ones, and the table is not shuffled by a key
that one member may hold a large share of.
Latest-change-wins logic uses ``max(struct(changed_at, change_id, ...))``, a
plain combinable aggregate rather than a window, for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymstar.schema import FIXED_DIMENSIONS, RULES, SCHEMAS, ForeignKey, TableRules
from gymstar.sources.publish import write_part
from gymstar.sources.warehouse import Warehouse


def _check_violation(col: str, kind: str, arg) -> Column:
    c = F.col(col)
    if kind == "in":
        bad = ~c.isin(list(arg))
    elif kind == "positive":
        bad = c <= 0
    elif kind == "range":
        lo, hi = arg
        bad = (c < lo) | (c > hi)
    else:
        raise ValueError(kind)
    return c.isNotNull() & bad


def row_rule_checks(rules: TableRules) -> list[tuple[str, str, Column]]:
    """(rule, column, violated) for the rules decidable on one row, in rule order."""
    out = [("not_null", c, F.col(c).isNull()) for c in rules.not_null]
    out += [("width", c, F.length(F.col(c)) > w) for c, w in rules.widths.items()]
    out += [("check", c, _check_violation(c, kind, arg)) for c, kind, arg in rules.checks]
    return out


def missing_keys(child: DataFrame, fk: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null ``fk`` values of ``child`` not found among ``parent_keys``."""
    values = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    parents = parent_keys.select(F.col(parent_key).alias(fk))
    return values.join(parents, fk, "left_anti")


def flag_unknown(rows: DataFrame, fk: ForeignKey, parent: DataFrame, flag: str, folder: str) -> DataFrame:
    """Add boolean ``flag``: the row's foreign key is set and no row of ``parent`` has it."""
    if fk.parent in FIXED_DIMENSIONS:
        known = parent.select(F.col(fk.parent_column).alias("_key")).distinct()
        joined = rows.join(F.broadcast(known), F.col(fk.column) == F.col("_key"), "left")
        return joined.withColumn(flag, F.col(fk.column).isNotNull() & F.col("_key").isNull()).drop("_key")
    missing = write_part(missing_keys(rows, fk.column, parent, fk.parent_column), folder)
    return flag_listed(rows, fk.column, missing, flag)


def flag_listed(rows: DataFrame, col: str, values: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``col`` is among the distinct ``values``."""
    return (rows.join(values.select(F.col(col).alias("_key")), F.col(col) == F.col("_key"), "left")
                .withColumn(flag, F.col("_key").isNotNull()).drop("_key"))


def shared_values(rows: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that differing rows share; exact copies of a row do not count.

    Rows are compared by a 64-bit hash of their values and of which of them are null.
    """
    content = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return (rows.select(col, content.alias("_content")).where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.min("_content").alias("_low"), F.max("_content").alias("_high"))
                .where("_low != _high").select(col))


def flag_rules(rows: DataFrame, table: str, parents: dict[str, DataFrame],
               folder: str) -> tuple[DataFrame, list[tuple[str, str, Column]]]:
    """``rows`` with helper columns, and (rule, column, violated) for every rule of ``table`` in order."""
    rules = RULES[table]
    checks = row_rule_checks(rules)
    flagged = rows
    for fk in rules.fks:
        flag = f"_unknown_{fk.column}"
        flagged = flag_unknown(flagged, fk, parents[fk.parent], flag, folder)
        checks.append(("fk", fk.column, F.col(flag)))
    for col in (rules.key, *rules.unique):
        flag = f"_shared_{col}"
        shared = shared_values(rows, col)
        shared = F.broadcast(shared) if table in FIXED_DIMENSIONS else write_part(shared, folder)
        flagged = flag_listed(flagged, col, shared, flag)
        checks.append(("unique", col, F.col(flag)))
    return flagged, checks


# Violation report over raw tables.

def table_violations(wh: Warehouse, table: str, folder: str) -> DataFrame:
    """(table_name, row_key, rule, column_name) rows for one raw table."""
    rules = RULES[table]
    rows, checks = flag_rules(wh.table(table), table, {fk.parent: wh.table(fk.parent) for fk in rules.fks}, folder)
    found = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                                      for rule, col, bad in checks]))
    return (rows.select(F.col(rules.key).cast("string").alias("row_key"), F.explode(found).alias("v"))
                .select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name").distinct())


def constraint_violations(wh: Warehouse, folder: str, tables: Sequence[str] = tuple(RULES)) -> DataFrame:
    """Every violation in the raw tables, one row per (table, key, rule, column).

    ``folder`` takes the lists of unknown and shared keys, which the result reads.
    """
    out = None
    for t in tables:
        part = table_violations(wh, t, folder)
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_report(wh: Warehouse, folder: str, tables: Sequence[str] = tuple(RULES)) -> DataFrame:
    """Offending keys per (table, rule, column) next to the table's size."""
    violations = constraint_violations(wh, folder, tables)
    per_rule = (violations.groupBy("table_name", "rule", "column_name")
                .agg(F.countDistinct("row_key").alias("offending_keys")))
    sizes = None
    for t in tables:
        s = wh.table(t).agg(F.count(F.lit(1)).alias("table_rows"),
                            F.countDistinct(RULES[t].key).alias("table_keys")) \
            .select(F.lit(t).alias("table_name"), "table_rows", "table_keys")
        sizes = s if sizes is None else sizes.unionByName(s)
    return (per_rule.join(F.broadcast(sizes), "table_name")
            .select("table_name", "rule", "column_name", "offending_keys", "table_rows",
                    F.round(F.col("offending_keys") * F.lit(100.0) / F.col("table_keys"), 2)
                    .cast("double").alias("share_pct")))


# Entry resolution and validated appends.

def resolve_entry_dates(entries: DataFrame, calendar: DataFrame, date_col: str = "visit_date",
                        time_col: str = "visit_time") -> DataFrame:
    """Attach ``date_id`` and ``entered_at`` to entries given as a date and a time of day.

    The calendar key comes from a join on the date (NULL when the date is not a
    calendar day, which validation then rejects as an unknown or missing date);
    ``entered_at`` combines the date with the 'HH:mm[:ss]' time.
    """
    days = F.broadcast(calendar.groupBy(F.col("full_date").alias(date_col)).agg(F.min("date_id").alias("date_id")))
    stamp = F.concat(F.col(date_col).cast("string"), F.lit(" "), F.col(time_col)).try_cast("timestamp_ntz")
    return entries.join(days, date_col, "left").withColumn("entered_at", stamp)


# Validated appends.

LONGEST_STAY = 480
VISIT_REASONS = ("missing_value", "bad_duration", "unknown_client", "unknown_room", "unknown_date")


def validate_visits(batch: DataFrame, members: DataFrame, rooms: DataFrame,
                    calendar: DataFrame, folder: str) -> DataFrame:
    """Each distinct visit of ``batch`` with ``accepted`` and the first failing ``reason``."""
    b = batch.distinct()
    parents = {"members": (members, "_no_client"), "rooms": (rooms, "_no_room"), "calendar_days": (calendar, "_no_date")}
    for fk in RULES["visits"].fks:
        b = flag_unknown(b, fk, *parents[fk.parent], folder)
    missing = F.lit(False)
    for c in ("client_id", "date_id", "room_id", "duration_min", "entered_at"):
        missing = missing | F.col(c).isNull()
    reason = (F.when(missing, "missing_value").when(F.col("duration_min") <= 0, "bad_duration")
               .when(F.col("_no_client"), "unknown_client").when(F.col("_no_room"), "unknown_room")
               .when(F.col("_no_date"), "unknown_date"))
    return (b.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
             .drop("_no_client", "_no_room", "_no_date"))


APPEND_VISITS_VALIDATED_SQL = """
WITH b AS (SELECT DISTINCT * FROM visits)
SELECT visit_id, reason IS NULL AS accepted, reason FROM (
  SELECT b.visit_id, CASE
    WHEN b.client_id IS NULL OR b.date_id IS NULL OR b.room_id IS NULL OR b.duration_min IS NULL
         OR b.entered_at IS NULL THEN 'missing_value'
    WHEN b.duration_min <= 0 THEN 'bad_duration'
    WHEN b.client_id NOT IN (SELECT client_id FROM members) THEN 'unknown_client'
    WHEN b.room_id NOT IN (SELECT room_id FROM rooms) THEN 'unknown_room'
    WHEN b.date_id NOT IN (SELECT date_id FROM calendar_days) THEN 'unknown_date' END AS reason
  FROM b)
"""


def validate_entries(entries: DataFrame, members: DataFrame, rooms: DataFrame, calendar: DataFrame, folder: str) -> DataFrame:
    """Visits entered by hand (visit_id, client_id, room_id, duration_min, visit_date, visit_time) with date key and verdict.

    The entry form allows stays of up to ``LONGEST_STAY`` minutes. ``reason`` is the first of ``VISIT_REASONS`` that applies.
    """
    e = resolve_entry_dates(entries, calendar)
    for fk, parent, flag in zip(RULES["visits"].fks, (members, calendar, rooms), ("_no_client", "_no_date", "_no_room")):
        e = flag_unknown(e, fk, parent, flag, folder)
    missing = F.col("client_id").isNull() | F.col("room_id").isNull() | F.col("duration_min").isNull() | F.col("visit_date").isNull()
    reason = (F.when(missing, "missing_value").when(~F.col("duration_min").between(1, LONGEST_STAY), "bad_duration")
               .when(F.col("_no_client"), "unknown_client").when(F.col("_no_room"), "unknown_room")
               .when(F.col("date_id").isNull(), "unknown_date"))
    return e.select(*SCHEMAS["visits"].fieldNames(), reason.alias("reason"), reason.isNull().alias("accepted"))


def validate_members(batch: DataFrame, addresses: DataFrame, folder: str) -> DataFrame:
    """Each member row with ``accepted`` and the first failing ``reason``."""
    b = flag_unknown(batch.distinct(), RULES["members"].fks[0], addresses, "_no_address", folder)
    missing = F.lit(False)
    for c in ("first_name", "last_name", "gender", "birth_date"):
        missing = missing | F.col(c).isNull()
    too_long = (F.length("first_name") > 50) | (F.length("last_name") > 50)
    reason = (F.when(missing, "missing_value").when(too_long, "too_long")
               .when(~F.col("gender").isin("M", "K"), "bad_gender")
               .when(F.col("_no_address"), "unknown_address"))
    return (b.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
             .drop("_no_address"))


APPEND_MEMBERS_VALIDATED_SQL = """
SELECT client_id, reason IS NULL AS accepted, reason FROM (
  SELECT m.client_id, CASE
    WHEN m.first_name IS NULL OR m.last_name IS NULL OR m.gender IS NULL OR m.birth_date IS NULL THEN 'missing_value'
    WHEN length(m.first_name) > 50 OR length(m.last_name) > 50 THEN 'too_long'
    WHEN m.gender NOT IN ('M', 'K') THEN 'bad_gender'
    WHEN m.address_id IS NOT NULL AND m.address_id NOT IN (SELECT address_id FROM addresses)
      THEN 'unknown_address' END AS reason
  FROM (SELECT DISTINCT * FROM members) m)
"""


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Every distinct target row plus one batch row per key absent from the target."""
    t = target.distinct()
    new = batch.distinct().join(t.select(key), key, "left_anti")
    return t.unionByName(new)


INSERT_IF_ABSENT_VISITS_SQL = """
WITH t AS (SELECT DISTINCT * FROM visits WHERE year(entered_at) = 2024),
     b AS (SELECT DISTINCT * FROM visits)
SELECT * FROM t UNION ALL SELECT * FROM b WHERE visit_id NOT IN (SELECT visit_id FROM t)
"""


def upsert_specialisations(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The specialisation dimension after adding the feed's new names.

    Existing names keep their row; each new exact name gets the next id in
    order of its first appearance (seen_at, then feed_id). Only the new names
    are numbered, so the ordering window sees a handful of rows.
    """
    first_seen = (feed.where(F.col("name").isNotNull()).groupBy("name")
                  .agg(F.min(F.struct("seen_at", "feed_id")).alias("_first")))
    new = first_seen.join(current.select("name"), "name", "left_anti")
    top = current.agg(F.coalesce(F.max("spec_id"), F.lit(0)).alias("_top"))
    order = Window.orderBy(F.col("_first.seen_at"), F.col("_first.feed_id"))
    numbered = (new.crossJoin(top)
                   .select((F.col("_top") + F.row_number().over(order)).cast("int").alias("spec_id"), "name"))
    return current.select("spec_id", "name").unionByName(numbered)


UPSERT_SPECIALISATIONS_SQL = """
WITH f AS (SELECT name, MIN(seen_at) AS s, arg_min(feed_id, (seen_at, feed_id)) AS fid
           FROM specialisation_feed WHERE name IS NOT NULL GROUP BY name),
     n AS (SELECT * FROM f WHERE name NOT IN (SELECT name FROM specialisations)),
     t AS (SELECT COALESCE(MAX(spec_id), 0) AS top FROM specialisations)
SELECT spec_id, name FROM specialisations
UNION ALL
SELECT CAST(t.top + ROW_NUMBER() OVER (ORDER BY n.s, n.fid) AS INTEGER) AS spec_id, n.name FROM n, t
"""

MEMBER_COLUMNS = SCHEMAS["members"].fieldNames()
MEMBER_VALUES = [c for c in MEMBER_COLUMNS if c != "client_id"]


def latest_member_changes(changes: DataFrame) -> DataFrame:
    """Per client_id the valid change with the greatest (changed_at, change_id)."""
    op = F.upper(F.trim(F.col("op")))
    valid = changes.withColumn("op", op).where(F.col("op").isin("I", "U", "D"))
    latest = valid.groupBy("client_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *MEMBER_VALUES)).alias("_c"))
    return latest.select("client_id", "_c.*")


def apply_member_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """The member dimension after applying the change set (D removes, I/U upsert)."""
    latest = latest_member_changes(changes)
    kept = members.join(latest.select("client_id"), "client_id", "left_anti")
    upserts = latest.where(F.col("op") != "D").select(*MEMBER_COLUMNS)
    return kept.select(*MEMBER_COLUMNS).unionByName(upserts)


APPLY_MEMBER_CHANGES_SQL = """
WITH c AS (SELECT *, upper(trim(op)) AS o FROM member_changes),
     l AS (SELECT * FROM c WHERE o IN ('I', 'U', 'D')
           QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT client_id, first_name, last_name, gender, address_id, birth_date FROM members
WHERE client_id NOT IN (SELECT client_id FROM l)
UNION ALL
SELECT client_id, first_name, last_name, gender, address_id, birth_date FROM l WHERE o <> 'D'
"""


def constraint_violations_sql() -> str:
    """The violation report stated table by table in SQL."""
    parts = []
    for t, r in RULES.items():
        key = f"CAST({r.key} AS VARCHAR)"
        for rule, col, cond in sql_row_checks(r):
            parts.append(f"SELECT DISTINCT '{t}' AS table_name, {key} AS row_key, '{rule}' AS rule, "
                         f"'{col}' AS column_name FROM {t} WHERE {cond}")
        for fk in r.fks:
            parts.append(f"SELECT DISTINCT '{t}', {key}, 'fk', '{fk.column}' FROM {t} WHERE {fk.column} IS NOT NULL "
                         f"AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} "
                         f"WHERE {fk.parent_column} IS NOT NULL)")
        for col in (r.key, *r.unique):
            parts.append(f"SELECT DISTINCT '{t}', {key}, 'unique', '{col}' FROM (SELECT DISTINCT * FROM {t}) d "
                         f"WHERE {col} IN (SELECT {col} FROM (SELECT DISTINCT * FROM {t}) "
                         f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1)")
    return "\nUNION\n".join(parts)


def sql_row_checks(r: TableRules):
    """(rule, column, SQL condition of a violation) for the row-level rules, in rule order."""
    for c in r.not_null:
        yield "not_null", c, f"{c} IS NULL"
    for c, w in r.widths.items():
        yield "width", c, f"length({c}) > {w}"
    for c, kind, arg in r.checks:
        if kind == "in":
            values = ", ".join("'" + v + "'" for v in arg)
            yield "check", c, f"{c} IS NOT NULL AND {c} NOT IN ({values})"
        elif kind == "positive":
            yield "check", c, f"{c} <= 0"
        else:
            yield "check", c, f"({c} < {arg[0]} OR {c} > {arg[1]})"


CONSTRAINT_VIOLATIONS_SQL = constraint_violations_sql()


def _data_quality_report_sql() -> str:
    sizes = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, COUNT(*) AS table_rows, COUNT(DISTINCT {r.key}) AS table_keys FROM {t}"
        for t, r in RULES.items())
    return f"""
WITH v AS ({CONSTRAINT_VIOLATIONS_SQL}),
     s AS ({sizes})
SELECT v.table_name, v.rule, v.column_name, COUNT(DISTINCT v.row_key) AS offending_keys, s.table_rows,
       CAST(ROUND(COUNT(DISTINCT v.row_key) * 100.0 / s.table_keys, 2) AS DOUBLE) AS share_pct
FROM v JOIN s ON s.table_name = v.table_name
GROUP BY v.table_name, v.rule, v.column_name, s.table_rows, s.table_keys
"""


DATA_QUALITY_REPORT_SQL = _data_quality_report_sql()
