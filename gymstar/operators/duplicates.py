"""Members who are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.operators.cleaning import composed
from gymstar.schema import FACT_KEYS
from gymstar.sources.warehouse import Warehouse

COUNTS = {"visits": "visits", "class_sessions": "participations", "payments": "payments"}


def given_up(members: DataFrame) -> DataFrame:
    """(client_id, kept_id): registrations of a person besides the one with the least id.

    Persons are equal in birth date and both names, read without outer spaces, composed and in lower case.
    """
    named = members.where("birth_date IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL").select(
        "client_id", "birth_date", F.lower(composed("first_name")).alias("first"), F.lower(composed("last_name")).alias("last"))
    person = ["birth_date", "first", "last"]
    several = named.groupBy(*person).agg(F.min("client_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(several, person).where("client_id != kept_id").select("client_id", "kept_id").distinct()


def merged_tables(wh: Warehouse, moves: DataFrame) -> dict[str, DataFrame]:
    """Members without the registrations given up, and the facts with the kept ids."""
    tables = {"members": wh.table("members").join(moves, "client_id", "left_anti").select(*wh.table("members").columns)}
    moves = moves.select(F.col("client_id").alias("_from"), F.col("kept_id").alias("_to"))
    for fact in FACT_KEYS:
        rows = wh.table(fact)
        tables[fact] = (rows.join(moves, F.col("client_id") == F.col("_from"), "left")
                        .withColumn("client_id", F.coalesce("_to", "client_id")).select(*rows.columns))
    return tables


def moved_facts(wh: Warehouse, moves: DataFrame) -> DataFrame:
    """Each registration given up with the number of facts that move from it; copies count once."""
    out = moves
    for fact, name in COUNTS.items():
        facts = wh.table(fact).select(FACT_KEYS[fact], "client_id").join(moves.select("client_id"), "client_id", "left_semi")
        out = out.join(wh.unique(facts).groupBy("client_id").agg(F.count("*").alias(name)), "client_id", "left")
    return out.select("client_id", "kept_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in COUNTS.values()])
