"""Refresh jobs: compute every dashboard result, or every analytics-service
report, and write each to its own folder.

The fact tables are de-duplicated once into ``<out_root>/_facts`` and every
report reads that copy, so the de-duplication shuffle is paid once per fact,
not once per report. A result folder counts as done once Spark has written its ``_SUCCESS``
marker; a rerun after a stop skips finished results and writes only the
missing ones. Several results are computed at a time, so that one's few last
tasks leave no cores idle. The returned frame lists each result with its row count, read
back from what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gymstar.functions.columns import without_flags
from gymstar.functions.filters import NO_FILTERS, Filters
from gymstar.operators import (attendance, classes, clients, finance, kpis, olap, stats)
from gymstar.plans.export import read_csv, write_csv
from gymstar.sources import publish
from gymstar.sources.warehouse import Warehouse

# Dashboard results that the dashboard also offers as CSV downloads.
DOWNLOADS = ("monthly_revenue", "attendance_by_month", "class_satisfaction", "trainer_performance",
             "rollup_revenue", "cube_gender_weekday", "grouping_sets_participation",
             "rollup_room_attendance", "cube_payments", "grouping_sets_revenue")

AT_A_TIME = 4

REPORT_DOWNLOADS = ("attendance_by_month", "attendance_by_weekday", "sessions_by_specialisation", "trainer_performance",
                    "rollup_revenue", "rollup_room_attendance", "cube_gender_weekday", "cube_payments",
                    "grouping_sets_participation", "grouping_sets_revenue")


def export_report_csv(wh: Warehouse, out_root: str, f: Filters = NO_FILTERS, show_flags: bool = False) -> DataFrame:
    """Write the dashboard's downloads as CSV into a new folder below ``out_root``; rows and columns written per result.

    Subtotal flags are left out unless ``show_flags``. Every call computes and writes anew.
    """
    folder = f"{out_root.rstrip('/')}/{publish.new_run_id()}"
    wh = wh.with_unique_facts(f"{folder}/_facts")
    results = dashboard_results(wh, f, dt.date.today())  # none of the downloads depends on the day
    written = []
    for name in REPORT_DOWNLOADS:
        result = without_flags(results[name](), show_flags)
        write_csv(result, f"{folder}/{name}")
        rows = read_csv(wh.spark, f"{folder}/{name}", T.StructType([T.StructField(c, T.StringType()) for c in result.columns]))
        written.append((name, rows.count(), len(result.columns)))
    return wh.spark.createDataFrame(written, "result_name string, rows_written long, column_count int")


def dashboard_results(wh: Warehouse, f: Filters, as_of: dt.date) -> dict[str, Callable[[], DataFrame]]:
    return {
        "dashboard_kpis": lambda: kpis.dashboard_kpis(wh, f),
        "room_utilisation": lambda: classes.room_utilisation(wh, f),
        "class_satisfaction": lambda: classes.class_satisfaction(wh, f),
        "city_value": lambda: finance.city_value(wh, f),
        "payment_methods": lambda: finance.payment_methods(wh, f),
        "monthly_revenue": lambda: finance.monthly_revenue(wh, f),
        "attendance_by_month": lambda: olap.attendance_by_month(wh, f),
        "attendance_by_weekday": lambda: olap.attendance_by_weekday(wh, f),
        "sessions_by_specialisation": lambda: olap.sessions_by_specialisation(wh, f),
        "trainer_performance": lambda: classes.trainer_performance(wh, f),
        "dashboard_segments": lambda: clients.dashboard_segments(wh, as_of, f),
        "active_clients_monthly": lambda: clients.active_clients_monthly(wh, f),
        "occupancy_heatmap": lambda: olap.occupancy_heatmap(wh, f),
        "demographics": lambda: clients.demographics(wh, as_of, True, f),
        "correlation_matrix": lambda: stats.correlation_matrix(wh, as_of, f),
        "rollup_revenue": lambda: olap.rollup_revenue(wh, f),
        "cube_gender_weekday": lambda: olap.cube_gender_weekday(wh, f),
        "grouping_sets_participation": lambda: olap.grouping_sets_participation(wh, f),
        "rollup_room_attendance": lambda: olap.rollup_room_attendance(wh, f),
        "cube_payments": lambda: olap.cube_payments(wh, f),
        "grouping_sets_revenue": lambda: olap.grouping_sets_revenue(wh, f),
    }


def service_reports(wh: Warehouse, as_of: dt.date, day: dt.date) -> dict[str, Callable[[], DataFrame]]:
    y, m, d = day.year, day.month, day.day
    return {
        "today_kpis": lambda: kpis.today_kpis(wh, as_of),
        "monthly_attendance": lambda: attendance.monthly_attendance(wh),
        "class_popularity_top": lambda: classes.class_popularity_top(wh, 10),
        "trainer_performance": lambda: classes.trainer_performance(wh, NO_FILTERS),
        "room_load_top": lambda: attendance.room_load_top(wh, 10),
        "month_days_attendance": lambda: attendance.month_days_attendance(wh, y, m),
        "day_hours_attendance": lambda: attendance.day_hours_attendance(wh, y, m, d),
        "day_summary": lambda: attendance.day_summary(wh, y, m, d),
        "hourly_profile": lambda: attendance.hourly_profile(wh, y, m, d),
        "month_across_years": lambda: attendance.month_across_years(wh, m),
        "month_comparison": lambda: attendance.month_comparison(wh, y),
        "year_summary": lambda: attendance.year_summary(wh, y),
        "monthly_trend": lambda: attendance.monthly_trend(wh, 2),
        "year_comparison": lambda: attendance.year_comparison(wh),
        "visit_forecast": lambda: attendance.visit_forecast(wh, as_of, 3),
        "client_segments": lambda: clients.client_segments(wh, as_of),
        "segment_summary": lambda: clients.segment_summary(wh, as_of),
        "retention": lambda: clients.retention(wh, as_of, 12),
        "client_lifetime_value": lambda: clients.client_lifetime_value(wh, as_of),
    }


def write_results(spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out_root: str,
                  version: str, csv_copies=()) -> DataFrame:
    """Write each missing result to ``<out_root>/<name>``; return (name, row_count) read back.

    ``version`` names the parameters and the state of the input. A note beside each result
    keeps it, so a rerun rewrites what is missing and what other parameters or data gave.
    """
    out_root = out_root.rstrip("/")

    def keep(path: str, note: str, write: Callable[[], None]) -> None:
        if publish.read_note(spark, note) != version or not publish.exists(spark, f"{path}/_SUCCESS"):
            publish.write_note(spark, note, "")
            write()
            publish.write_note(spark, note, version)

    def write(name: str) -> None:
        path, copy = f"{out_root}/{name}", f"{out_root}/_csv/{name}"
        keep(path, f"{out_root}/_versions/{name}", lambda: results[name]().write.mode("overwrite").parquet(path))
        if name in csv_copies:
            keep(copy, f"{out_root}/_versions/{name}-csv", lambda: write_csv(spark.read.parquet(path), copy))

    with ThreadPoolExecutor(AT_A_TIME) as pool:
        list(pool.map(inheritable_thread_target(spark)(write), results))
    counts = [spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("name"), "row_count") for name in results]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_refresh(wh: Warehouse, out_root: str, as_of: dt.date,
                      f: Filters = NO_FILTERS) -> DataFrame:
    """Every dashboard result for one filter set, one folder each (CSV copies of the downloads)."""
    data = publish.input_version(wh.spark, wh.root)
    wh = wh.with_unique_facts(f"{out_root.rstrip('/')}/_facts/{data}")
    out = write_results(wh.spark, dashboard_results(wh, f, as_of), out_root, f"{data} {as_of} {f}", DOWNLOADS)
    return out.withColumnRenamed("name", "result_name")


def rest_reports_refresh(wh: Warehouse, out_root: str, as_of: dt.date, day: dt.date) -> DataFrame:
    """Every analytics-service report for one as-of date and day, one folder each."""
    data = publish.input_version(wh.spark, wh.root)
    wh = wh.with_unique_facts(f"{out_root.rstrip('/')}/_facts/{data}")
    out = write_results(wh.spark, service_reports(wh, as_of, day), out_root, f"{data} {as_of} {day}")
    return out.withColumnRenamed("name", "report_name")
