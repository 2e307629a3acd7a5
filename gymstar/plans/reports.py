"""Standard runs of every report over one warehouse folder.

Each function takes ``(spark, root)``: a session and the folder holding the
warehouse tables (``<root>/<table>.parquet``). It runs the report with its
standard parameters (below) and returns the lazy result. The ``*_SQL``
constants state the same questions in plain SQL over tables registered under
their own names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from gymstar.functions.filters import Filters
from gymstar.operators import (approx, attendance, churn, classes, cleaning, clients, demand, duration_model, finance, history, kpis,
                               olap, reads, running, schedule, stats)
from gymstar.operators import quality
from gymstar.plans import changes, export, load, refresh
from gymstar.session import shared_folder
from gymstar.sources import calendar, publish
from gymstar.streaming import jobs as streams
from gymstar.sources.warehouse import Warehouse

# Standard parameters: the as-of date for recency figures, the day, month and
# year the day / month / year reports look at, and the paging examples.
AS_OF = dt.date(2026, 1, 1)
TODAY = dt.date(2025, 3, 3)
DAY = dt.date(2025, 1, 13)
MONTH_YEAR, MONTH = 2025, 1
PROFILE_YEAR, PROFILE_MONTH = 2025, 2
SUMMARY_YEAR = 2025
COMPARISON_YEAR = 2024
DRILL_LABEL = "2024-02"
PAGE_CLIENT, PAGE_SKIP, PAGE_LIMIT = 100008, 100, 1000
PAGE_TRAINER = 205
LOOKUP_CLIENT = 100008
CALENDAR_SPAN = (dt.date(2023, 1, 1), dt.date(2027, 12, 31))
MIGRATION_DAYS = (dt.date(2025, 7, 1), dt.date(2026, 1, 1))
SCORING_DAY = dt.date(2025, 10, 31)
NO_FILTERS = Filters()


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Attendance and trends.

def monthly_attendance(spark: SparkSession, root: str) -> DataFrame:
    return attendance.monthly_attendance(_wh(spark, root))


MONTHLY_ATTENDANCE_SQL = attendance.monthly_attendance_sql()


def month_days_attendance(spark: SparkSession, root: str) -> DataFrame:
    return attendance.month_days_attendance(_wh(spark, root), MONTH_YEAR, MONTH)


MONTH_DAYS_ATTENDANCE_SQL = attendance.month_days_attendance_sql(MONTH_YEAR, MONTH)


def day_hours_attendance(spark: SparkSession, root: str) -> DataFrame:
    return attendance.day_hours_attendance(_wh(spark, root), DAY.year, DAY.month, DAY.day)


DAY_HOURS_ATTENDANCE_SQL = attendance.day_hours_attendance_sql(DAY.year, DAY.month, DAY.day)


def day_summary(spark: SparkSession, root: str) -> DataFrame:
    return attendance.day_summary(_wh(spark, root), DAY.year, DAY.month, DAY.day)


DAY_SUMMARY_SQL = attendance.day_summary_sql(DAY.year, DAY.month, DAY.day)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return attendance.hourly_profile(_wh(spark, root), PROFILE_YEAR, PROFILE_MONTH)


HOURLY_PROFILE_SQL = attendance.hourly_profile_sql(PROFILE_YEAR, PROFILE_MONTH)


def month_across_years(spark: SparkSession, root: str) -> DataFrame:
    return attendance.month_across_years(_wh(spark, root), MONTH)


MONTH_ACROSS_YEARS_SQL = attendance.month_across_years_sql(MONTH)


def year_summary(spark: SparkSession, root: str) -> DataFrame:
    return attendance.year_summary(_wh(spark, root), SUMMARY_YEAR)


YEAR_SUMMARY_SQL = attendance.year_summary_sql(SUMMARY_YEAR)


def drill_down_days(spark: SparkSession, root: str) -> DataFrame:
    return attendance.drill_down_days(_wh(spark, root), DRILL_LABEL)


DRILL_DOWN_DAYS_SQL = attendance.drill_down_days_sql(DRILL_LABEL)


def month_comparison(spark: SparkSession, root: str) -> DataFrame:
    return attendance.month_comparison(_wh(spark, root), COMPARISON_YEAR)


MONTH_COMPARISON_SQL = attendance.month_comparison_sql(COMPARISON_YEAR)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return attendance.monthly_trend(_wh(spark, root), 2)


MONTHLY_TREND_SQL = attendance.monthly_trend_sql(2)


def year_comparison(spark: SparkSession, root: str) -> DataFrame:
    return attendance.year_comparison(_wh(spark, root))


YEAR_COMPARISON_SQL = attendance.year_comparison_sql()


def visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return attendance.visit_forecast(_wh(spark, root), AS_OF, 3)


VISIT_FORECAST_SQL = attendance.visit_forecast_sql(AS_OF.isoformat(), 3)


def room_load_top(spark: SparkSession, root: str) -> DataFrame:
    return attendance.room_load_top(_wh(spark, root), 10)


ROOM_LOAD_TOP_SQL = attendance.room_load_top_sql(10)


def room_hour_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return attendance.room_hour_occupancy(_wh(spark, root), NO_FILTERS)


ROOM_HOUR_OCCUPANCY_SQL = attendance.ROOM_HOUR_OCCUPANCY_SQL


# Members.

def client_segments(spark: SparkSession, root: str) -> DataFrame:
    return clients.client_segments(_wh(spark, root), AS_OF)


CLIENT_SEGMENTS_SQL = clients.client_segments_sql(AS_OF.isoformat())


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return clients.segment_summary(_wh(spark, root), AS_OF)


SEGMENT_SUMMARY_SQL = clients.segment_summary_sql(AS_OF.isoformat())


def dashboard_segments(spark: SparkSession, root: str) -> DataFrame:
    return clients.dashboard_segments(_wh(spark, root), AS_OF, NO_FILTERS)


DASHBOARD_SEGMENTS_SQL = clients.dashboard_segments_sql(AS_OF.isoformat())


def client_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return clients.client_lifetime_value(_wh(spark, root), AS_OF)


CLIENT_LIFETIME_VALUE_SQL = clients.client_lifetime_value_sql(AS_OF.isoformat())


def top_client_ltv(spark: SparkSession, root: str) -> DataFrame:
    return clients.top_client_ltv(_wh(spark, root))


TOP_CLIENT_LTV_SQL = clients.top_client_ltv_sql()


def retention(spark: SparkSession, root: str) -> DataFrame:
    return clients.retention(_wh(spark, root), AS_OF, 12)


RETENTION_SQL = clients.retention_sql(AS_OF.isoformat(), 12)


def active_clients_monthly(spark: SparkSession, root: str) -> DataFrame:
    return clients.active_clients_monthly(_wh(spark, root), NO_FILTERS)


ACTIVE_CLIENTS_MONTHLY_SQL = clients.active_clients_monthly_sql()


def demographics(spark: SparkSession, root: str) -> DataFrame:
    return clients.demographics(_wh(spark, root), AS_OF, True, NO_FILTERS)


DEMOGRAPHICS_SQL = clients.demographics_sql(AS_OF.isoformat(), True)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_wh(spark, root), AS_OF, NO_FILTERS)


CORRELATION_MATRIX_SQL = stats.correlation_matrix_sql(AS_OF.isoformat())


# Dashboard KPIs, finance and classes.

def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.dashboard_kpis(_wh(spark, root), NO_FILTERS)


DASHBOARD_KPIS_SQL = kpis.DASHBOARD_KPIS_SQL


def today_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.today_kpis(_wh(spark, root), TODAY)


TODAY_KPIS_SQL = kpis.today_kpis_sql(TODAY.isoformat())


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return finance.monthly_revenue(_wh(spark, root), NO_FILTERS)


MONTHLY_REVENUE_SQL = finance.MONTHLY_REVENUE_SQL


def payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return finance.payment_methods(_wh(spark, root), NO_FILTERS)


PAYMENT_METHODS_SQL = finance.PAYMENT_METHODS_SQL


def city_value(spark: SparkSession, root: str) -> DataFrame:
    return finance.city_value(_wh(spark, root), NO_FILTERS)


CITY_VALUE_SQL = finance.CITY_VALUE_SQL


def finance_monthly(spark: SparkSession, root: str) -> DataFrame:
    return finance.finance_monthly(_wh(spark, root))


FINANCE_MONTHLY_SQL = finance.FINANCE_MONTHLY_SQL


def room_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return classes.room_utilisation(_wh(spark, root), NO_FILTERS)


ROOM_UTILISATION_SQL = classes.room_utilisation_sql()


def class_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_satisfaction(_wh(spark, root), NO_FILTERS)


CLASS_SATISFACTION_SQL = classes.class_satisfaction_sql()


def trainer_performance(spark: SparkSession, root: str) -> DataFrame:
    return classes.trainer_performance(_wh(spark, root), NO_FILTERS)


TRAINER_PERFORMANCE_SQL = classes.TRAINER_PERFORMANCE_SQL


def trainer_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return classes.trainer_rating_trend(_wh(spark, root), NO_FILTERS)


TRAINER_RATING_TREND_SQL = classes.TRAINER_RATING_TREND_SQL


def class_popularity_top(spark: SparkSession, root: str) -> DataFrame:
    return classes.class_popularity_top(_wh(spark, root), 10)


CLASS_POPULARITY_TOP_SQL = classes.class_popularity_top_sql(10)


# OLAP.

def rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    return olap.rollup_revenue(_wh(spark, root), NO_FILTERS)


ROLLUP_REVENUE_SQL = olap.ROLLUP_REVENUE_SQL


def cube_gender_weekday(spark: SparkSession, root: str) -> DataFrame:
    return olap.cube_gender_weekday(_wh(spark, root), NO_FILTERS)


CUBE_GENDER_WEEKDAY_SQL = olap.CUBE_GENDER_WEEKDAY_SQL


def grouping_sets_participation(spark: SparkSession, root: str) -> DataFrame:
    return olap.grouping_sets_participation(_wh(spark, root), NO_FILTERS)


GROUPING_SETS_PARTICIPATION_SQL = olap.GROUPING_SETS_PARTICIPATION_SQL


def rollup_room_attendance(spark: SparkSession, root: str) -> DataFrame:
    return olap.rollup_room_attendance(_wh(spark, root), NO_FILTERS)


ROLLUP_ROOM_ATTENDANCE_SQL = olap.rollup_room_attendance_sql()


def cube_payments(spark: SparkSession, root: str) -> DataFrame:
    return olap.cube_payments(_wh(spark, root), NO_FILTERS)


CUBE_PAYMENTS_SQL = olap.CUBE_PAYMENTS_SQL


def grouping_sets_revenue(spark: SparkSession, root: str) -> DataFrame:
    return olap.grouping_sets_revenue(_wh(spark, root), NO_FILTERS)


GROUPING_SETS_REVENUE_SQL = olap.grouping_sets_revenue_sql()


def attendance_by_month(spark: SparkSession, root: str) -> DataFrame:
    return olap.attendance_by_month(_wh(spark, root), NO_FILTERS)


ATTENDANCE_BY_MONTH_SQL = olap.attendance_by_month_sql()


def attendance_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return olap.attendance_by_weekday(_wh(spark, root), NO_FILTERS)


ATTENDANCE_BY_WEEKDAY_SQL = olap.ATTENDANCE_BY_WEEKDAY_SQL


def sessions_by_specialisation(spark: SparkSession, root: str) -> DataFrame:
    return olap.sessions_by_specialisation(_wh(spark, root), NO_FILTERS)


SESSIONS_BY_SPECIALISATION_SQL = olap.SESSIONS_BY_SPECIALISATION_SQL


def occupancy_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return olap.occupancy_heatmap(_wh(spark, root), NO_FILTERS)


OCCUPANCY_HEATMAP_SQL = olap.occupancy_heatmap_sql()


def occupancy_heatmap_long(spark: SparkSession, root: str) -> DataFrame:
    return olap.occupancy_heatmap_long(_wh(spark, root), NO_FILTERS)


OCCUPANCY_HEATMAP_LONG_SQL = olap.occupancy_heatmap_long_sql()


# Row reads.

def page_visits(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_visits(_wh(spark, root), PAGE_CLIENT, PAGE_SKIP, PAGE_LIMIT)


PAGE_VISITS_SQL = reads.page_visits_sql(PAGE_CLIENT, PAGE_SKIP, PAGE_LIMIT)


def page_class_sessions(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_class_sessions(_wh(spark, root), trainer_id=PAGE_TRAINER, skip=0, limit=1000)


PAGE_CLASS_SESSIONS_SQL = reads.page_class_sessions_sql(PAGE_TRAINER, None, 0, 1000)


def member_lookup(spark: SparkSession, root: str) -> DataFrame:
    return reads.member_lookup(_wh(spark, root), LOOKUP_CLIENT)


MEMBER_LOOKUP_SQL = reads.member_lookup_sql(LOOKUP_CLIENT)


def visits_nested(spark: SparkSession, root: str) -> DataFrame:
    return reads.visits_nested(_wh(spark, root))


VISITS_NESTED_SQL = reads.VISITS_NESTED_SQL


def sessions_nested(spark: SparkSession, root: str) -> DataFrame:
    return reads.sessions_nested(_wh(spark, root))


SESSIONS_NESTED_SQL = reads.SESSIONS_NESTED_SQL


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return reads.filter_domains(_wh(spark, root))


FILTER_DOMAINS_SQL = reads.FILTER_DOMAINS_SQL


def member_picklist(spark: SparkSession, root: str) -> DataFrame:
    return reads.member_picklist(_wh(spark, root))


MEMBER_PICKLIST_SQL = reads.MEMBER_PICKLIST_SQL


def address_picklist(spark: SparkSession, root: str) -> DataFrame:
    return reads.address_picklist(_wh(spark, root))


ADDRESS_PICKLIST_SQL = reads.ADDRESS_PICKLIST_SQL


def room_list(spark: SparkSession, root: str) -> DataFrame:
    return reads.room_list(_wh(spark, root))


ROOM_LIST_SQL = reads.ROOM_LIST_SQL


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reads.table_row_counts(_wh(spark, root))


TABLE_ROW_COUNTS_SQL = reads.TABLE_ROW_COUNTS_SQL


def approx_active_clients_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_active_clients_monthly(_wh(spark, root))


def approx_distinct_visitors_by_room(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_visitors_by_room(_wh(spark, root))


def top_trainers(spark: SparkSession, root: str) -> DataFrame:
    return classes.top_trainers(_wh(spark, root))


TOP_TRAINERS_SQL = classes.TOP_TRAINERS_SQL


def page_members(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_members(_wh(spark, root))


PAGE_MEMBERS_SQL = reads.PAGE_MEMBERS_SQL


def page_trainers(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_trainers(_wh(spark, root))


PAGE_TRAINERS_SQL = reads.PAGE_TRAINERS_SQL


def page_class_types(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_table(_wh(spark, root), "class_types")


PAGE_CLASS_TYPES_SQL = reads.PAGE_CLASS_TYPES_SQL


def page_rooms(spark: SparkSession, root: str) -> DataFrame:
    return reads.page_table(_wh(spark, root), "rooms")


PAGE_ROOMS_SQL = reads.PAGE_ROOMS_SQL


# Running counts and the visit-duration model.

def visit_running_count(spark: SparkSession, root: str) -> DataFrame:
    return running.visit_running_count(_wh(spark, root))


VISIT_RUNNING_COUNT_SQL = running.VISIT_RUNNING_COUNT_SQL


def visit_features(spark: SparkSession, root: str) -> DataFrame:
    return duration_model.visit_features(_wh(spark, root), AS_OF, NO_FILTERS)


VISIT_FEATURES_SQL = duration_model.visit_features_sql(AS_OF.isoformat())


def _model_dir(spark: SparkSession, root: str) -> str:
    """Where the standard model of a warehouse folder's present data lives (under the shared folder)."""
    tag = publish.input_version(spark, root)
    return f"{shared_folder(spark).rstrip('/')}/duration_model/{tag}"


def _trained(spark: SparkSession, root: str):
    """The standard model of ``root``: loaded when saved before, else trained and saved."""
    model_dir = _model_dir(spark, root)
    if publish.exists(spark, f"{model_dir}/metrics/_SUCCESS"):
        return duration_model.load_duration_model(model_dir), \
            duration_model.load_metrics(spark, model_dir)
    data = duration_model.model_input(duration_model.visit_features(_wh(spark, root), AS_OF))
    return duration_model.train_duration_model(data, model_dir)


def duration_model_train(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root)[1]


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return duration_model.feature_importances(_trained(spark, root)[0])


def duration_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the feature table, write the scores as a table and return it."""
    model, _ = _trained(spark, root)
    scores = duration_model.score_visits(model, visit_features(spark, root))
    path = f"{_model_dir(spark, root)}/scores-{publish.new_run_id()}"
    scores.write.parquet(path)
    return spark.read.parquet(path)


# Quality checks, write-back jobs, loads, exports and refreshes. Jobs that
# write take their output folder under the session's checkpoint folder.

def _job_dir(spark: SparkSession, job: str, root: str, fresh: bool = True) -> str:
    """A folder for one job's output under the checkpoint folder (new per run unless ``fresh=False``)."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    base = f"{shared_folder(spark).rstrip('/')}/{job}/{tag}"
    return f"{base}/run-{publish.new_run_id()}" if fresh else base


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(_wh(spark, root), _job_dir(spark, "constraint_violations", root))


CONSTRAINT_VIOLATIONS_SQL = quality.CONSTRAINT_VIOLATIONS_SQL


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_wh(spark, root), _job_dir(spark, "data_quality_report", root))


DATA_QUALITY_REPORT_SQL = quality.DATA_QUALITY_REPORT_SQL


def append_visits_validated(spark: SparkSession, root: str) -> DataFrame:
    wh, out = _wh(spark, root), _job_dir(spark, "append_visits", root)
    return changes.append_visits_validated(
        wh.table("visits"), wh.table("members"), wh.table("rooms"), wh.table("calendar_days"),
        f"{out}/visits.parquet", f"{out}/_quarantine/visits", out)


APPEND_VISITS_VALIDATED_SQL = quality.APPEND_VISITS_VALIDATED_SQL


def append_members_validated(spark: SparkSession, root: str) -> DataFrame:
    wh, out = _wh(spark, root), _job_dir(spark, "append_members", root)
    return changes.append_members_validated(
        wh.table("members"), wh.table("addresses"), f"{out}/members.parquet",
        f"{out}/_quarantine/members", out)


APPEND_MEMBERS_VALIDATED_SQL = quality.APPEND_MEMBERS_VALIDATED_SQL


def insert_if_absent_visits(spark: SparkSession, root: str) -> DataFrame:
    """Target: visit rows entered in 2024; batch: the whole visits table."""
    wh = _wh(spark, root)
    target = changes.entered_in_year(wh.table("visits"), 2024)
    return changes.insert_if_absent(spark, target, wh.table("visits"), "visit_id",
                                    _job_dir(spark, "insert_if_absent", root), "visits")


INSERT_IF_ABSENT_VISITS_SQL = quality.INSERT_IF_ABSENT_VISITS_SQL


def upsert_specialisations(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return changes.upsert_specialisations(spark, wh.table("specialisations"),
                                          wh.table("specialisation_feed"),
                                          _job_dir(spark, "upsert_specialisations", root))


UPSERT_SPECIALISATIONS_SQL = quality.UPSERT_SPECIALISATIONS_SQL


def apply_member_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return changes.apply_member_changes(spark, wh.table("members"), wh.table("member_changes"),
                                        _job_dir(spark, "apply_member_changes", root))


APPLY_MEMBER_CHANGES_SQL = quality.APPLY_MEMBER_CHANGES_SQL


def member_history(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return changes.member_history(spark, wh.table("members"), wh.table("member_changes"), _job_dir(spark, "member_history", root))


MEMBER_HISTORY_SQL = history.MEMBER_HISTORY_SQL


def visits_with_history(spark: SparkSession, root: str) -> DataFrame:
    joined = history.visits_with_history(_wh(spark, root), member_history(spark, root))
    return changes.publish_table(spark, joined, _job_dir(spark, "visits_with_history", root), "visits_with_history")


VISITS_WITH_HISTORY_SQL = history.VISITS_WITH_HISTORY_SQL


def erase_members(spark: SparkSession, root: str) -> DataFrame:
    """Erases from the copy of the tables kept for ``root`` (the same folder on every call)."""
    return changes.erase_members(_wh(spark, root), _job_dir(spark, "erase_members", root, fresh=False), _job_dir(spark, "erase_members_keys", root))


ERASE_MEMBERS_SQL = changes.ERASE_MEMBERS_SQL


def standardise_values(spark: SparkSession, root: str) -> DataFrame:
    out = _job_dir(spark, "standardise_values", root)
    return changes.standardise_values(_wh(spark, root), out, f"{out}/_values")


STANDARDISE_VALUES_SQL = cleaning.STANDARDISE_VALUES_SQL


def extend_calendar(spark: SparkSession, root: str) -> DataFrame:
    extended = calendar.extend_calendar(_wh(spark, root).table("calendar_days"), *CALENDAR_SPAN)
    return changes.publish_table(spark, extended, _job_dir(spark, "extend_calendar", root), "calendar_days")


EXTEND_CALENDAR_SQL = calendar.extend_calendar_sql(*map(str, CALENDAR_SPAN))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return clients.segment_migration(_wh(spark, root), *MIGRATION_DAYS)


SEGMENT_MIGRATION_SQL = clients.segment_migration_sql(*map(str, MIGRATION_DAYS))


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    return refresh.export_report_csv(_wh(spark, root), _job_dir(spark, "export_report_csv", root))


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_risk(_wh(spark, root), SCORING_DAY, _job_dir(spark, "churn_risk", root))


def room_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.room_demand_forecast(_wh(spark, root), SCORING_DAY, _job_dir(spark, "room_demand", root))


def revenue_by_room(spark: SparkSession, root: str) -> DataFrame:
    return finance.revenue_by_room(_wh(spark, root))


REVENUE_BY_ROOM_SQL = finance.REVENUE_BY_ROOM_SQL


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return schedule.schedule_conflicts(_wh(spark, root))


SCHEDULE_CONFLICTS_SQL = schedule.SCHEDULE_CONFLICTS_SQL


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return load.load_warehouse(spark, root, _job_dir(spark, "load_warehouse", root))


LOAD_WAREHOUSE_SQL = load.LOAD_WAREHOUSE_SQL


def replace_load(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the warehouse kept for ``root`` (the same folder on every call)."""
    return load.replace_load(spark, root, _job_dir(spark, "replace_load", root, fresh=False))


REPLACE_LOAD_SQL = load.REPLACE_LOAD_SQL


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    return export.export_tables_csv(_wh(spark, root), _job_dir(spark, "export_csv", root))


EXPORT_TABLES_CSV_SQL = export.EXPORT_TABLES_CSV_SQL


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.dashboard_refresh(_wh(spark, root), _job_dir(spark, "dashboard", root, fresh=False),
                                     AS_OF, NO_FILTERS)


def rest_reports_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.rest_reports_refresh(_wh(spark, root), _job_dir(spark, "reports", root, fresh=False),
                                        AS_OF, DAY)


# Streams: the raw table file is the stream source; state and results live
# in a fresh folder under the checkpoint folder.

def stream_hourly_attendance(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_hourly_attendance(spark, os.path.join(root, "visits.parquet"),
                                            _job_dir(spark, "stream_hourly", root))


STREAM_HOURLY_ATTENDANCE_SQL = streams.HOURLY_ATTENDANCE_SQL


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return streams.stream_monthly_revenue(spark, os.path.join(root, "payments.parquet"),
                                          wh.table("calendar_days"), _job_dir(spark, "stream_revenue", root))


STREAM_MONTHLY_REVENUE_SQL = streams.MONTHLY_REVENUE_STREAM_SQL


def stream_ingest_visits(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return streams.stream_ingest_visits(spark, os.path.join(root, "visits.parquet"), wh.table("members"),
                                        wh.table("rooms"), wh.table("calendar_days"),
                                        _job_dir(spark, "stream_ingest", root))


STREAM_INGEST_VISITS_SQL = streams.INGEST_VISITS_SQL


def stream_member_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return streams.stream_member_changes(spark, wh.table("members"),
                                         os.path.join(root, "member_changes.parquet"),
                                         _job_dir(spark, "stream_members", root))


STREAM_MEMBER_CHANGES_SQL = quality.APPLY_MEMBER_CHANGES_SQL
