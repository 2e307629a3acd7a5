"""Clean forms of misspelt values.

Values match if they are equal without outer spaces, in composed Unicode form and lower case. The
comparison runs on the distinct values of a column, never on its rows.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gymstar.schema import GENDERS, LEVELS, METHODS, RULES
from gymstar.sources.publish import write_part
from gymstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CleanedColumn:
    table: str
    column: str
    allowed: tuple[str, ...] = ()  # without them the most frequent spelling is the clean one


CLEANED = (CleanedColumn("members", "gender", GENDERS), CleanedColumn("payments", "method", METHODS),
           CleanedColumn("class_types", "level", LEVELS), CleanedColumn("addresses", "city"))


@F.pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """The value without outer spaces, in composed Unicode form."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip(" ")))


def clean_forms(rows: DataFrame, target: CleanedColumn) -> DataFrame:
    """(table_name, column_name, stored_value, clean_value, row_count) per distinct value of one column; copies count once."""
    key = RULES[target.table].key
    values = (rows.select(key, F.col(target.column).alias("stored_value")).where("stored_value IS NOT NULL").distinct()
              .groupBy("stored_value").agg(F.count("*").alias("row_count"))
              .withColumn("_form", composed("stored_value")).withColumn("_match", F.lower("_form")))
    if target.allowed:
        forms = rows.sparkSession.createDataFrame([(unicodedata.normalize("NFC", a).lower(), a) for a in target.allowed], "_match string, clean_value string")
        matched = values.join(F.broadcast(forms), "_match", "left")
    else:
        forms = values.groupBy("_match", "_form").agg(F.sum("row_count").alias("_n")).groupBy("_match").agg(
            F.min(F.struct(-F.col("_n"), "_form")).getField("_form").alias("clean_value"))
        matched = values.join(forms, "_match")
    return matched.select(F.lit(target.table).alias("table_name"), F.lit(target.column).alias("column_name"),
                          "stored_value", "clean_value", "row_count")


def repaired(rows: DataFrame, column: str, forms: DataFrame) -> DataFrame:
    """``rows`` with the clean form of ``column`` where there is one."""
    changed = forms.where("clean_value != stored_value").select(F.col("stored_value").alias("_stored"), F.col("clean_value").alias("_clean"))
    return (rows.join(changed, F.col(column) == F.col("_stored"), "left")
            .withColumn(column, F.coalesce("_clean", column)).select(*rows.columns))


def standardise_values(wh: Warehouse, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The clean form of every stored value, and the repaired tables.

    ``folder`` takes the list of values, so that Spark knows its size when it repairs the tables.
    """
    forms = {c: write_part(clean_forms(wh.table(c.table), c), folder) for c in CLEANED}
    tables = {c.table: repaired(wh.table(c.table), c.column, forms[c]) for c in CLEANED}
    report = None
    for part in forms.values():
        report = part if report is None else report.unionByName(part)
    return report, tables


def _standardise_values_sql() -> str:
    parts = []
    for c in CLEANED:
        key = RULES[c.table].key
        values = (f"SELECT {c.column} AS v, COUNT(DISTINCT {key}) AS n, nfc_normalize(trim({c.column}, ' ')) AS form "
                  f"FROM {c.table} WHERE {c.column} IS NOT NULL GROUP BY {c.column}")
        if c.allowed:
            allowed = ", ".join(f"('{a}')" for a in c.allowed)
            clean = f"(SELECT a FROM (VALUES {allowed}) t(a) WHERE lower(a) = lower(form))"
        else:
            clean = f"(SELECT f.form FROM ({values}) f WHERE lower(f.form) = lower(w.form) GROUP BY f.form ORDER BY SUM(f.n) DESC, f.form LIMIT 1)"
        parts.append(f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, v AS stored_value, {clean} AS clean_value, n AS row_count FROM ({values}) w")
    return "\nUNION ALL\n".join(parts)


STANDARDISE_VALUES_SQL = _standardise_values_sql()
