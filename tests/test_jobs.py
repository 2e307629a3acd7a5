"""Job behaviour: resumable refreshes, repeatable loads, versioned merges."""

import datetime as dt
import glob
import os
import shutil
import threading

import pytest

from gymstar import Warehouse
from gymstar.plans import changes, load, refresh
from gymstar.sources import publish


@pytest.fixture(scope="module")
def small(spark):
    return Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _stamp(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/*.parquet")}


def test_refresh_rerun_rewrites_only_missing_results(spark, small, scratch):
    out = f"{scratch}/reports"
    first = {r["report_name"]: r["row_count"] for r in
             refresh.rest_reports_refresh(small, out, dt.date(2026, 1, 1), dt.date(2025, 1, 13)).collect()}
    assert len(first) == 19 and first["day_summary"] == 1
    kept = _stamp(f"{out}/monthly_attendance")
    shutil.rmtree(f"{out}/year_summary")  # simulate a stop before this result was written
    second = {r["report_name"]: r["row_count"] for r in
              refresh.rest_reports_refresh(small, out, dt.date(2026, 1, 1), dt.date(2025, 1, 13)).collect()}
    assert second == first
    assert _stamp(f"{out}/monthly_attendance") == kept


def test_dashboard_refresh_writes_csv_copies(spark, small, scratch):
    out = f"{scratch}/dash"
    result = {r["result_name"]: r["row_count"] for r in
              refresh.dashboard_refresh(small, out, dt.date(2026, 1, 1)).collect()}
    assert len(result) == 21 and result["dashboard_kpis"] == 1 and result["correlation_matrix"] == 4
    for name in refresh.DOWNLOADS:
        assert glob.glob(f"{out}/_csv/{name}/*.csv")


def test_load_twice_gives_the_same_warehouse(spark, small, scratch):
    load.load_warehouse(spark, small.root, scratch)
    first = load.published_tables(spark, scratch)
    load.load_warehouse(spark, small.root, scratch)
    second = load.published_tables(spark, scratch)
    assert first != second
    for table in ("members", "visits", "payments"):
        a, b = (Warehouse(spark, p).table(table) for p in (first, second))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_publishes_a_new_version_and_keeps_the_old(spark, small, scratch):
    visits = small.table("visits")
    v1 = changes.insert_if_absent(spark, changes.entered_in_year(visits, 2024), visits, "visit_id",
                                  scratch, "visits")
    old = publish.current_path(spark, scratch)
    v2 = changes.insert_if_absent(spark, v1, visits, "visit_id", scratch, "visits")
    assert publish.current_path(spark, scratch) != old
    assert spark.read.parquet(f"{old}/visits.parquet").count() == v2.count() == v1.count()


def test_results_follow_parameters_and_data(spark, scratch):
    from gymstar.plans.refresh import write_results
    runs = []

    def result(value):
        def build():
            runs.append(value)
            return spark.range(value)
        return {"r": build}
    counts = [write_results(spark, result(n), scratch, v).first()["row_count"]
              for n, v in ((1, "K"), (2, "M"), (2, "M"), (1, "K"))]
    assert counts == [1, 2, 2, 1] and runs == [1, 2, 1]


def test_appends_can_be_repeated(spark, small, scratch):
    t = small.table
    fact, rejected = f"{scratch}/visits", f"{scratch}/rejected"

    def visits():
        return changes.append_visits_validated(t("visits"), t("members"), t("rooms"), t("calendar_days"),
                                               fact, rejected, scratch)
    verdicts = sorted(visits().collect(), key=str)
    counts = [spark.read.parquet(p).count() for p in (fact, rejected)]
    assert sum(counts) == len(verdicts) == t("visits").distinct().count() and all(counts)
    shutil.rmtree(rejected)  # as after a stop between the two writes
    assert sorted(visits().collect(), key=str) == verdicts
    assert [spark.read.parquet(p).count() for p in (fact, rejected)] == counts
    for _ in range(2):
        changes.append_members_validated(t("members"), t("addresses"), f"{scratch}/m", f"{scratch}/m_rejected", scratch)
    assert spark.read.parquet(f"{scratch}/m", f"{scratch}/m_rejected").count() == t("members").distinct().count()


def test_refresh_computes_results_side_by_side(spark, scratch):
    both = threading.Barrier(2, timeout=30)  # breaks unless two results are under way together

    def rows(n):
        both.wait()
        return spark.range(n)

    written = refresh.write_results(spark, {"a": lambda: rows(3), "b": lambda: rows(5)}, scratch, "1")
    assert {tuple(r) for r in written.collect()} == {("a", 3), ("b", 5)}
