"""The member dimension over time: versions with their period of validity, and facts joined with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymstar.operators.quality import MEMBER_COLUMNS, MEMBER_VALUES
from gymstar.sources.warehouse import Warehouse


def member_history(members: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each member: version, the member's values, valid_from and valid_to.

    Rows of ``members`` are first versions without a beginning. Each valid insert or update of
    ``changes`` ends the version before it and opens the next, a deletion only ends one. Of changes to a
    member at the same time the one with the greatest change_id counts. Members without changes take no
    part in the sort by time.
    """
    valid = changes.withColumn("op", F.upper(F.trim("op"))).where(F.col("op").isin("I", "U", "D"))
    steps = (valid.groupBy("client_id", "changed_at").agg(F.max(F.struct("change_id", "op", *MEMBER_VALUES)).alias("_c"))
             .select("client_id", F.col("changed_at").alias("valid_from"), "_c.*").drop("change_id"))
    changed = steps.select("client_id").distinct()
    start = F.lit(None).cast("timestamp_ntz")
    first = members.select(*MEMBER_COLUMNS, F.lit("I").alias("op"), start.alias("valid_from"))
    in_time = Window.partitionBy("client_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = (steps.unionByName(first.join(changed, "client_id", "left_semi"))
                .withColumn("valid_to", F.lead("valid_from").over(in_time))
                .where("op != 'D'").withColumn("version", F.row_number().over(in_time)))
    unchanged = (first.join(changed, "client_id", "left_anti").withColumn("valid_to", start).withColumn("version", F.lit(1)))
    columns = ["client_id", "version", *MEMBER_VALUES, "valid_from", "valid_to"]
    return versions.select(*columns).unionByName(unchanged.select(*columns))


MEMBER_HISTORY_SQL = """
WITH valid AS (SELECT * REPLACE (upper(trim(op)) AS op) FROM member_changes WHERE upper(trim(op)) IN ('I', 'U', 'D')),
     steps AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, changed_at ORDER BY change_id DESC) = 1),
     events AS (SELECT client_id, op, first_name, last_name, gender, address_id, birth_date, changed_at AS valid_from FROM steps
                UNION ALL SELECT client_id, 'I', first_name, last_name, gender, address_id, birth_date, NULL FROM members),
     ended AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events)
SELECT client_id, CAST(ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       first_name, last_name, gender, address_id, birth_date, valid_from, valid_to
FROM ended WHERE op <> 'D'
"""


def visits_with_history(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Each visit with the member's version, gender, address and city as they were at entry.

    The versions of a member make one row, so a visit meets one row and the join adds none. Visits without an entry time,
    or at a time when the member had no version, keep nulls.
    """
    versions = history.groupBy("client_id").agg(F.collect_list(F.struct("version", "gender", "address_id", "valid_from", "valid_to")).alias("_all"))
    at = F.col("entered_at")
    then = F.get(F.filter("_all", lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= at)) & (v["valid_to"].isNull() | (at < v["valid_to"]))), 0)
    visits = wh.unique(wh.table("visits").select("visit_id", "client_id", "entered_at"))
    cities = wh.table("addresses").select("address_id", "city")
    return (visits.join(versions, "client_id", "left").withColumn("_then", F.when(at.isNotNull(), then))
            .select("visit_id", "client_id", "entered_at", "_then.version", "_then.gender", "_then.address_id")
            .join(cities, "address_id", "left")
            .select("visit_id", "client_id", "entered_at", "version", "gender", "address_id", "city"))


VISITS_WITH_HISTORY_SQL = f"""
WITH h AS ({MEMBER_HISTORY_SQL})
SELECT v.visit_id, v.client_id, v.entered_at, h.version, h.gender, h.address_id, a.city
FROM (SELECT DISTINCT visit_id, client_id, entered_at FROM visits) v
LEFT JOIN h ON h.client_id = v.client_id AND v.entered_at >= COALESCE(h.valid_from, TIMESTAMP '0001-01-01')
           AND v.entered_at < COALESCE(h.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN addresses a ON a.address_id = h.address_id
"""
