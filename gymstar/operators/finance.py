"""Payment reports: revenue by month, method and city, and the finance summary.

Every filtered payment report follows one plan: payments ⋈ broadcast calendar
(filtered), copies removed, a partial aggregate per (client, group keys), then
the member join (resolution and gender filter) on that much smaller frame, and
the final aggregate. The skewed client therefore reaches the member join as one
row per group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.functions.columns import round_half_up, year_month_label
from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.operators.facts import counted_visits, mean_of
from gymstar.operators.star import with_calendar, with_members
from gymstar.sources.warehouse import Warehouse

MONEY_SUM = "decimal(20,2)"


def counted_payments(wh: Warehouse, f: Filters = NO_FILTERS, cal_cols=("year", "month"),
                     cols=("amount",)) -> DataFrame:
    """Payments whose date resolves and passes the calendar filters, one row per payment_id."""
    p = wh.table("payments").select("payment_id", "client_id", "date_id", *cols)
    p = with_calendar(p, wh, cal_cols, f)
    return wh.unique(p.select("payment_id", "client_id", *cal_cols, *cols))


def _by_client_then_members(wh: Warehouse, p: DataFrame, keys: list[str], f: Filters,
                            member_cols=()) -> DataFrame:
    """Partial sums per (client, keys), then member resolution and gender filter."""
    pre = p.groupBy("client_id", *keys).agg(
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.count(F.lit(1)).alias("payments"))
    return with_members(pre, wh, member_cols, f)


def monthly_revenue(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Revenue per calendar month of the payment's date, with a 'YYYY-MM' label."""
    p = counted_payments(wh, f)
    pre = _by_client_then_members(wh, p, ["year", "month"], f)
    return (pre.groupBy("year", "month")
               .agg(F.sum("amount_sum").cast(MONEY_SUM).alias("total_amount"))
               .withColumn("label", year_month_label()))


def monthly_revenue_sql(f: Filters = NO_FILTERS) -> str:
    return f"""
WITH p AS (SELECT DISTINCT payment_id, client_id, date_id, amount FROM payments)
SELECT c.year, c.month, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       printf('%d-%02d', c.year, c.month) AS label
FROM p JOIN calendar_days c ON c.date_id = p.date_id JOIN members m ON m.client_id = p.client_id
WHERE {f.sql_where(room=None)}
GROUP BY c.year, c.month
"""


MONTHLY_REVENUE_SQL = monthly_revenue_sql()


def payment_methods(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Count and total per payment method exactly as stored (NULL is one group)."""
    p = counted_payments(wh, f, cal_cols=(), cols=("amount", "method"))
    pre = _by_client_then_members(wh, p, ["method"], f)
    return (pre.groupBy("method")
               .agg(F.sum("payments").alias("payments"),
                    F.sum("amount_sum").cast(MONEY_SUM).alias("total_amount")))


def payment_methods_sql(f: Filters = NO_FILTERS) -> str:
    return f"""
WITH p AS (SELECT DISTINCT payment_id, client_id, date_id, amount, method FROM payments)
SELECT p.method, COUNT(*) AS payments, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount
FROM p JOIN calendar_days c ON c.date_id = p.date_id JOIN members m ON m.client_id = p.client_id
WHERE {f.sql_where(room=None)}
GROUP BY p.method
"""


PAYMENT_METHODS_SQL = payment_methods_sql()


def city_value(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Paying clients, total and mean payment per city of the client's address (city as stored)."""
    p = counted_payments(wh, f, cal_cols=())
    pre = (p.groupBy("client_id")
            .agg(F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n")))
    members = f.members(wh.table("members")).select("client_id", "address_id")
    addresses = wh.table("addresses").select("address_id", "city")
    per_client = pre.join(members, "client_id").join(addresses, "address_id")
    return (per_client.groupBy("city")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.sum("amount_sum").cast(MONEY_SUM).alias("total_amount"),
                 F.sum("amount_sum").alias("_s"), F.sum("amount_n").alias("_n"))
            .withColumn("avg_amount", F.round(F.try_divide(F.col("_s"), F.col("_n")), 2)
                        .cast("decimal(14,2)"))
            .drop("_s", "_n"))


CITY_VALUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, client_id, date_id, amount FROM payments)
SELECT a.city, COUNT(DISTINCT p.client_id) AS clients,
       CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(ROUND(AVG(p.amount), 2) AS DECIMAL(14,2)) AS avg_amount
FROM p JOIN calendar_days c ON c.date_id = p.date_id
JOIN members m ON m.client_id = p.client_id
JOIN addresses a ON a.address_id = m.address_id
GROUP BY a.city
"""


def finance_monthly(wh: Warehouse) -> DataFrame:
    """Total, mean and number of payments per calendar month (client need not resolve)."""
    p = counted_payments(wh)
    return (p.groupBy("year", "month")
             .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                  mean_of("amount").alias("avg_amount"),
                  F.count(F.lit(1)).alias("transactions")))


FINANCE_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, client_id, date_id, amount FROM payments)
SELECT c.year, c.month, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(AVG(p.amount) AS DOUBLE) AS avg_amount, COUNT(*) AS transactions
FROM p JOIN calendar_days c ON c.date_id = p.date_id
GROUP BY c.year, c.month
"""


def revenue_by_room(wh: Warehouse) -> DataFrame:
    """Each member's payments of a month shared out equally over the member's visits of that month, per room.

    Payments and visits shrink to one row per member, month and room before they meet. What has no visit to fall on adds
    up in a row without a room.
    """
    month = ["year", "month"]
    member = ["client_id", *month]
    known = wh.table("members").select("client_id")
    paid = (counted_payments(wh).where("amount IS NOT NULL").groupBy(*member).agg(F.sum("amount").cast("double").alias("paid")).join(known, "client_id"))
    used = (counted_visits(wh, cal_cols=month, cols=["room_id"]).groupBy(*member, "room_id").agg(F.count("*").alias("n")).join(known, "client_id"))
    visits = used.groupBy(*member).agg(F.sum("n").alias("all_n"))
    rates = paid.join(visits, member, "left")
    by_room = (used.join(rates.where("all_n IS NOT NULL").select(*member, (F.col("paid") / F.col("all_n")).alias("rate")), member, "left")
               .groupBy(*month, "room_id").agg(F.sum("n").alias("visits"), F.coalesce(F.sum(F.col("n") * F.col("rate")), F.lit(0.0)).alias("revenue")))
    rest = (rates.where("all_n IS NULL").groupBy(*month).agg(F.sum("paid").alias("revenue"))
            .select(*month, F.lit(None).cast("int").alias("room_id"), F.lit(0).cast("bigint").alias("visits"), "revenue"))
    return by_room.unionByName(rest)


REVENUE_BY_ROOM_SQL = """
WITH v AS (SELECT DISTINCT visit_id, client_id, room_id, year, month FROM visits JOIN calendar_days USING (date_id)
           WHERE room_id IN (SELECT room_id FROM rooms) AND client_id IN (SELECT client_id FROM members)),
     p AS (SELECT DISTINCT payment_id, client_id, amount, year, month FROM payments JOIN calendar_days USING (date_id)
           WHERE amount IS NOT NULL AND client_id IN (SELECT client_id FROM members)),
     n AS (SELECT *, COUNT(*) OVER (PARTITION BY client_id, year, month) AS n FROM v),
     parts AS (SELECT p.year, p.month, n.room_id, p.amount::DOUBLE / COALESCE(n.n, 1) AS part
               FROM p LEFT JOIN n ON n.client_id = p.client_id AND n.year = p.year AND n.month = p.month),
     sums AS (SELECT year, month, room_id, SUM(part) AS revenue FROM parts GROUP BY ALL)
SELECT v.year, v.month, v.room_id, COUNT(*) AS visits, COALESCE(ANY_VALUE(s.revenue), 0) AS revenue
FROM v LEFT JOIN sums s ON s.year = v.year AND s.month = v.month AND s.room_id = v.room_id GROUP BY v.year, v.month, v.room_id
UNION ALL
SELECT year, month, NULL, 0, revenue FROM sums WHERE room_id IS NULL
"""


def dashboard_revenue(wh: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """One row: revenue under gender, date and year filters (rooms never apply)."""
    p = counted_payments(wh, f, cal_cols=())
    pre = _by_client_then_members(wh, p, [], f)
    return pre.agg(F.coalesce(round_half_up(F.sum("amount_sum"), 2), F.lit(0.0)).alias("revenue"))
