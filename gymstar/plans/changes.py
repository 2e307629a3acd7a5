"""Write-back jobs: validated appends with quarantine, insert-if-absent merges,
the specialisation upsert and member change sets.

Appends add files to an existing table folder, for rows it does not hold yet. Merges and dimension changes
never overwrite a table that is being read: they write a new version of the
target and publish it (see :mod:`gymstar.sources.publish`), so the previous
version stays readable until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.operators import cleaning, duplicates, history, quality
from gymstar.schema import RULES, SCHEMAS
from gymstar.sources import publish
from gymstar.sources.warehouse import Warehouse


def append_absent(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows that the table at ``path`` does not hold yet, so a repeated append adds nothing.

    Only stored rows with a key of ``rows`` are compared; Spark finds them
    without a shuffle of the table where the keys are few.
    """
    spark = rows.sparkSession
    if publish.exists(spark, path):
        keys = rows.select(F.col(key).alias("_key")).distinct()
        stored = (spark.read.schema(rows.schema).parquet(path)
                  .join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi"))
        stored = stored.select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
        rows = rows.join(stored, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns], "left_anti")
    rows.write.mode("append").parquet(path)


def _append_checked(checked: DataFrame, table: str, table_path: str, quarantine_path: str) -> DataFrame:
    cols, key = SCHEMAS[table].fieldNames(), RULES[table].key
    append_absent(checked.where("accepted").select(*cols), table_path, key)
    append_absent(checked.where("NOT accepted").select(*cols, "reason"), quarantine_path, key)
    return checked.select(key, "accepted", "reason")


def append_visits_validated(batch: DataFrame, members: DataFrame, rooms: DataFrame,
                            calendar: DataFrame, fact_path: str, quarantine_path: str,
                            work_dir: str) -> DataFrame:
    """Append the accepted visits of ``batch`` to the fact, quarantine the rest; return verdicts.

    Rows that are stored already are not added again, so a batch can be repeated
    after a stop. ``work_dir`` keeps the verdicts, which the result reads.
    """
    checked = publish.write_part(quality.validate_visits(batch, members, rooms, calendar, f"{work_dir}/_keys"),
                                 f"{work_dir}/_verdicts")
    return _append_checked(checked, "visits", fact_path, quarantine_path)


def register_visits(entries: DataFrame, members: DataFrame, rooms: DataFrame, calendar: DataFrame,
                    fact_path: str, quarantine_path: str, work_dir: str) -> DataFrame:
    """Append visits entered by date and time of day to the fact, quarantine impossible ones; return the verdicts.

    Repeatable like the append of visits; days are never added to the calendar.
    """
    checked = publish.write_part(quality.validate_entries(entries, members, rooms, calendar, f"{work_dir}/_keys"), f"{work_dir}/_verdicts")
    _append_checked(checked, "visits", fact_path, quarantine_path)
    return checked.select("visit_id", "date_id", "entered_at", "accepted", "reason")


def append_members_validated(batch: DataFrame, addresses: DataFrame, dim_path: str,
                             quarantine_path: str, work_dir: str) -> DataFrame:
    """Append the accepted member rows to the dimension, quarantine the rest; return verdicts.

    Repeatable like the append of visits.
    """
    checked = publish.write_part(quality.validate_members(batch, addresses, f"{work_dir}/_keys"),
                                 f"{work_dir}/_verdicts")
    return _append_checked(checked, "members", dim_path, quarantine_path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> dict[str, DataFrame]:
    """Write ``tables`` as one new version of ``target_root``, publish them together, return them."""
    run_id = publish.new_run_id()
    folder = publish.run_path(target_root, run_id)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    publish.publish(spark, target_root, run_id)
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet") for name, df in tables.items()}


def publish_table(spark: SparkSession, df: DataFrame, target_root: str, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` under ``target_root``, publish, return it."""
    run_id = publish.new_run_id()
    path = f"{publish.run_path(target_root, run_id)}/{table}.parquet"
    df.write.mode("overwrite").parquet(path)
    publish.publish(spark, target_root, run_id)
    return spark.read.parquet(path)


def insert_if_absent(spark: SparkSession, target: DataFrame, batch: DataFrame, key: str,
                     target_root: str, table: str) -> DataFrame:
    """Merge ``batch`` into ``target`` keeping existing keys; publish as a new version."""
    return publish_table(spark, quality.insert_if_absent(target, batch, key), target_root, table)


def upsert_specialisations(spark: SparkSession, current: DataFrame, feed: DataFrame,
                           target_root: str) -> DataFrame:
    """Publish the specialisation dimension with the feed's new names added."""
    return publish_table(spark, quality.upsert_specialisations(current, feed), target_root,
                         "specialisations")


def apply_member_changes(spark: SparkSession, members: DataFrame, changes: DataFrame,
                         target_root: str) -> DataFrame:
    """Publish the member dimension after the change set as a new version."""
    return publish_table(spark, quality.apply_member_changes(members, changes), target_root, "members")


def member_history(spark: SparkSession, members: DataFrame, changes: DataFrame, target_root: str) -> DataFrame:
    """Publish all versions of all members with their periods of validity."""
    return publish_table(spark, history.member_history(members, changes), target_root, "member_history")


def standardise_values(wh: Warehouse, target_root: str, work_dir: str) -> DataFrame:
    """Publish the tables with clean values in place; return every stored value with its clean form."""
    report, tables = cleaning.standardise_values(wh, work_dir)
    publish_tables(wh.spark, tables, target_root)
    return report


def merge_duplicate_members(wh: Warehouse, target_root: str, work_dir: str) -> DataFrame:
    """Publish members and facts with one registration per person; return the registrations given up and what moved."""
    moves = publish.write_part(duplicates.given_up(wh.table("members")), work_dir)
    publish_tables(wh.spark, duplicates.merged_tables(wh, moves), target_root)
    return duplicates.moved_facts(wh, moves)


ERASED_TABLES = ("members", "visits", "class_sessions", "payments", "member_changes")


def erase_members(wh: Warehouse, target_root: str, work_dir: str) -> DataFrame:
    """Publish the tables that name members without the rows of deleted members; rows before, erased and left per table.

    A member is deleted if the latest valid change says so. Other rows stay as stored, copies included. Older
    versions under ``target_root`` that this process published are removed, as they still hold the erased rows;
    for those of earlier processes see :func:`gymstar.sources.publish.retire_older`.
    """
    spark = wh.spark
    deleted = publish.write_part(quality.latest_member_changes(wh.table("member_changes")).where("op = 'D'").select("client_id"), work_dir)
    left = publish_tables(spark, {t: wh.table(t).join(deleted, "client_id", "left_anti").select(*wh.table(t).columns) for t in ERASED_TABLES}, target_root)
    publish.retire_older(spark, target_root)
    counts = [(t, wh.table(t).count(), left[t].count()) for t in ERASED_TABLES]
    return spark.createDataFrame([(t, before, before - after, after) for t, before, after in counts],
                                 "table_name string, rows_before long, rows_erased long, rows_left long")


def _erase_members_sql() -> str:
    latest = ("SELECT client_id FROM member_changes WHERE upper(trim(op)) IN ('I', 'U', 'D') "
              "GROUP BY client_id HAVING arg_max(upper(trim(op)), (changed_at, change_id)) = 'D'")
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (client_id IN ({latest})) AS rows_erased, "
        f"COUNT(*) FILTER (client_id NOT IN ({latest})) AS rows_left FROM {t}" for t in ERASED_TABLES)


ERASE_MEMBERS_SQL = _erase_members_sql()


def entered_in_year(df: DataFrame, year: int) -> DataFrame:
    return df.where(F.year("entered_at") == year)
