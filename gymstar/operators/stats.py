"""Pearson correlations between member age, hour and day of week of entry,
and visit duration.

The correlation of a pair needs only six sums over the rows where both values
are present: n, Σx, Σy, Σx², Σy², Σxy. All four variables are integers, so
the sums are exact: LONG per client, DECIMAL(38,0) across clients. They are
first accumulated per client over the visits (map-side combinable, so a
client holding a large share of visits costs one
partial row per task), then joined to the member row for the age, which is
constant per client (Σ age·y = age · Σy), and summed. The final formula runs
in DECIMAL(38,0), so no cancellation error creeps in; zero variance or fewer
than two rows give NULL instead of a division error.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.functions.columns import dow_sunday0
from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.operators.facts import counted_visits
from gymstar.sources.warehouse import Warehouse

VARIABLES = ("age", "hour", "dow", "duration")
VISIT_VARS = ("hour", "dow", "duration")
BIG = "decimal(38,0)"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _big(c):
    """Widen before the global sums: totals over all clients may outgrow a long."""
    return c.cast(BIG)


def _long(c):
    """Per-client sums stay LONG (fast aggregation buffers); one client cannot overflow them."""
    return c.cast("long")


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _per_client_sums(v: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    for x in VISIT_VARS:
        aggs += [F.count(x).alias(f"n_{x}"), F.sum(x).alias(f"s_{x}"),
                 F.sum(_long(F.col(x)) * _long(F.col(x))).alias(f"q_{x}")]
    for x, y in combinations(VISIT_VARS, 2):
        both = _both(x, y)
        aggs += [F.count(F.when(both, F.lit(1))).alias(f"n_{x}_{y}"),
                 F.sum(F.when(both, F.col(x))).alias(f"sx_{x}_{y}"),
                 F.sum(F.when(both, F.col(y))).alias(f"sy_{x}_{y}"),
                 F.sum(F.when(both, _long(F.col(x)) * _long(F.col(x)))).alias(f"qx_{x}_{y}"),
                 F.sum(F.when(both, _long(F.col(y)) * _long(F.col(y)))).alias(f"qy_{x}_{y}"),
                 F.sum(F.when(both, _long(F.col(x)) * _long(F.col(y)))).alias(f"p_{x}_{y}")]
    return v.groupBy("client_id").agg(*aggs)


def correlation_matrix(wh: Warehouse, as_of, f: Filters = NO_FILTERS) -> DataFrame:
    """4×4 Pearson matrix of age, hour, dow (Sunday 0) and duration over counted visits."""
    as_of = _as_date(as_of)
    f = f.without("rooms", "gender")
    v = counted_visits(wh, f, cols=("entered_at", "duration_min"), resolve_room=False, room_filter=False)
    v = v.select("client_id", F.hour("entered_at").alias("hour"), dow_sunday0("entered_at").alias("dow"),
                 F.col("duration_min").alias("duration"))
    per_client = _per_client_sums(v)
    members = wh.table("members").select(
        "client_id", (F.lit(as_of.year) - F.year("birth_date")).cast(BIG).alias("age"))
    joined = per_client.join(members, "client_id")

    a = F.col("age")
    has_age = a.isNotNull()
    totals = [F.sum(F.when(has_age, F.col("n"))).alias("n_age"),
              F.sum(F.when(has_age, a * F.col("n"))).alias("s_age"),
              F.sum(F.when(has_age, a * a * F.col("n"))).alias("q_age")]
    for x in VISIT_VARS:
        totals += [F.sum(f"n_{x}").alias(f"n_{x}"), F.sum(_big(F.col(f"s_{x}"))).alias(f"s_{x}"),
                   F.sum(_big(F.col(f"q_{x}"))).alias(f"q_{x}"),
                   F.sum(F.when(has_age, F.col(f"n_{x}"))).alias(f"n_age_{x}"),
                   F.sum(F.when(has_age, a * F.col(f"n_{x}"))).alias(f"sx_age_{x}"),
                   F.sum(F.when(has_age, F.col(f"s_{x}"))).alias(f"sy_age_{x}"),
                   F.sum(F.when(has_age, a * a * F.col(f"n_{x}"))).alias(f"qx_age_{x}"),
                   F.sum(F.when(has_age, F.col(f"q_{x}"))).alias(f"qy_age_{x}"),
                   F.sum(F.when(has_age, a * F.col(f"s_{x}"))).alias(f"p_age_{x}")]
    for x, y in combinations(VISIT_VARS, 2):
        totals += [F.sum(_big(F.col(f"{k}_{x}_{y}"))).alias(f"{k}_{x}_{y}")
                   for k in ("n", "sx", "sy", "qx", "qy", "p")]
    sums = joined.agg(*totals)

    # Each of the ten distinct cells once, as one SQL expression (the matrix is
    # symmetric); the four rows then only reference those columns.
    cells = []
    for i, x in enumerate(VARIABLES):
        for y in VARIABLES[i:]:
            if x == y:
                r = _pearson_sql(f"n_{x}", f"s_{x}", f"s_{x}", f"q_{x}", f"q_{x}", f"q_{x}")
                r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0D END"
            else:
                r = _pearson_sql(*[f"{k}_{x}_{y}" for k in ("n", "sx", "sy", "qx", "qy", "p")])
            cells.append(F.expr(r).alias(f"r_{x}_{y}"))
    matrix = sums.select(*cells)

    def cell(x, y):
        i, j = sorted((x, y), key=VARIABLES.index)
        return F.col(f"r_{i}_{j}").alias(y)

    rows = F.array(*[F.struct(F.lit(x).alias("variable"), *[cell(x, y) for y in VARIABLES]) for x in VARIABLES])
    return matrix.select(F.explode(rows).alias("r")).select("r.*")


def _pearson_sql(n: str, sx: str, sy: str, qx: str, qy: str, p: str) -> str:
    """Pearson r from exact sums, as SQL; NULL when n < 2 or either variance is zero."""
    def big(c):
        return f"coalesce(cast({c} AS DECIMAL(38,0)), 0BD)"
    n, sx, sy, qx, qy, p = (big(c) for c in (n, sx, sy, qx, qy, p))
    vx, vy = f"({n} * {qx} - {sx} * {sx})", f"({n} * {qy} - {sy} * {sy})"
    return (f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN "
            f"CAST({n} * {p} - {sx} * {sy} AS DOUBLE) / sqrt(CAST({vx} AS DOUBLE) * CAST({vy} AS DOUBLE)) END")


def correlation_matrix_sql(as_of: str) -> str:
    year = _as_date(as_of).year

    def corr(x, y):
        return (f"CASE WHEN COUNT({x}*0 + {y}*0) >= 2 AND VAR_POP(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0 "
                f"AND VAR_POP(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0 THEN CORR({x}, {y}) END")
    rows = []
    for x in VARIABLES:
        cols = ", ".join(f"{corr(x, y) if x != y else corr(x, x) + ' / ' + corr(x, x)} AS {y}"
                         for y in VARIABLES)
        rows.append(f"SELECT '{x}' AS variable, {cols} FROM d")
    return f"""
WITH v AS (SELECT DISTINCT v.visit_id, v.client_id, v.entered_at, v.duration_min FROM visits v
           JOIN calendar_days c ON c.date_id = v.date_id),
     d AS (SELECT CAST({year} - year(m.birth_date) AS DOUBLE) AS age, CAST(hour(v.entered_at) AS DOUBLE) AS hour,
                  CAST(dayofweek(v.entered_at) AS DOUBLE) AS dow, CAST(v.duration_min AS DOUBLE) AS duration
           FROM v JOIN members m ON m.client_id = v.client_id)
""" + "\nUNION ALL\n".join(rows)
