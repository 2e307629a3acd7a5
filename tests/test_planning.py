"""Schedules, calendars, pages, stored totals and models that look ahead."""
import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from fixtures import D, ROOMS, TS, calendar_rows, member, payment, session, visit, warehouse
from gymstar import Filters
from gymstar.operators import churn, cleaning, daily_totals, demand, finance, reads, schedule
from gymstar.plans import load, refresh
from gymstar.sources import publish
from gymstar.sources.calendar import extend_calendar


def test_conflicts_equal_brute_force(spark):
    r = random.Random(3)
    rows = [session(i, 1, D(2025, 1, 1), trainer=r.randint(1, 3), klass=r.randint(1, 2), room=r.choice([1, 2, 10]), length=r.choice([None, 45, 60, 120, 1500]),
                    at=TS(2025, 1, 1) + dt.timedelta(minutes=15 * r.randint(0, 4 * 24 * 6))) for i in range(250)]
    wh = warehouse(spark, class_sessions=rows + rows[:20], rooms=ROOMS, trainers=[(i, "A", "B", None, None) for i in (1, 2, 3)],
                   class_types=[(1, "Joga", "x"), (2, "Boks", "x")])
    planned = {}
    for row in rows:
        key = (row[3], row[4], row[5], row[9])
        planned[key] = max(planned.get(key, 0), row[7] or 0)
    planned = {k: n for k, n in planned.items() if n}
    end = lambda k: k[3] + dt.timedelta(minutes=planned[k])
    clash = lambda k, i: any(o != k and o[i] == k[i] and o[3] < end(k) and k[3] < end(o) for o in planned)
    want = {k: (clash(k, 0), clash(k, 2)) for k in planned}
    got = {tuple(x)[:4]: tuple(x)[5:] for x in schedule.schedule_conflicts(wh).collect()}
    assert got == {k: v for k, v in want.items() if any(v)} and 0 < len(got) < len(want)


def test_conflicts_need_no_join_of_classes_with_classes(wh):
    plan = schedule.schedule_conflicts(wh)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_extending_a_calendar_twice_adds_nothing(spark):
    stored = warehouse(spark, calendar_days=calendar_rows(D(2025, 1, 5), 3, 10)).table("calendar_days")
    once = extend_calendar(stored, D(2025, 1, 3), D(2025, 1, 9))
    rows = {r["full_date"].day: (r["date_id"], r["weekday"]) for r in once.collect()}
    assert rows == {3: (13, "Friday"), 4: (14, "Saturday"), 5: (10, "Sunday"), 6: (11, "Monday"), 7: (12, "Tuesday"), 8: (15, "Wednesday"), 9: (16, "Thursday")}
    assert sorted(extend_calendar(once, D(2025, 1, 3), D(2025, 1, 9)).collect()) == sorted(once.collect())
    assert extend_calendar(stored, D(2025, 2, 2), D(2025, 2, 1)).count() == 3
    assert [r["date_id"] for r in extend_calendar(stored.limit(0), D(2025, 1, 1), D(2025, 1, 2)).orderBy("full_date").collect()] == [1, 2]


def test_deep_pages_together_give_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(reads, "SORTED_ROWS", 50)
    monkeypatch.setattr(reads, "KEY_RANGES", 7)
    keys = sorted({*range(0, 400), *(10 ** 9 + 3 * i for i in range(300)), 10 ** 15})
    rows = spark.createDataFrame([(k,) for k in keys], "id long").repartition(5).cache()
    pages = [[r[0] for r in reads.rows_in_key_order(rows, "id", skip, 97).collect()] for skip in range(0, 800, 97)]
    assert sum(pages, []) == keys
    assert reads.rows_in_key_order(rows.limit(0), "id", 100, 10).count() == 0


def test_deep_page_reads_only_its_range(wh):
    page = reads.page_visits(wh, skip=30_000, limit=10)
    assert "LessThanOrEqual(visit_id" in page._jdf.queryExecution().executedPlan().toString()
    rows = wh.table("visits").distinct().orderBy("visit_id").limit(30_010).tail(10)
    assert page.collect() == rows


def test_only_touched_days_are_renewed(spark, scratch):
    days = [D(2025, 1, d) for d in range(1, 6)]
    facts = {"members": [member(1), member(2, gender=None)], "payments": [payment(i, 1, d) for i, d in enumerate(days)],
             "visits": [visit(10 * i + j, 1 + j % 2, d) for i, d in enumerate(days) for j in range(3)]}
    wh = warehouse(spark, **facts)
    daily_totals.renew(wh, daily_totals.touched_days(wh), scratch)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/runs/*/totals/*.parquet")}
    late = warehouse(spark, visits=[visit(99, 2, days[1])])
    more = warehouse(spark, **{**facts, "visits": facts["visits"] + [visit(99, 2, days[1]), visit(99, 2, days[1])]})
    every = {tuple(r) for r in daily_totals.daily_totals(more, more.table("calendar_days").select("full_date")).collect()}
    for _ in range(2):
        daily_totals.renew(more, daily_totals.touched_days(late), scratch)
        got = daily_totals.stored_totals(spark, scratch).collect()
        assert {tuple(r)[:-1] for r in got} == every and {r["full_date"] for r in got if r["renewed"]} == {days[1]}
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    newest = spark.read.parquet(f"{publish.current_path(spark, scratch)}/totals")
    assert newest.select("full_date").distinct().count() == 1


SCORED = dt.date(2025, 10, 31)


def test_members_at_risk(spark, wh, scratch):
    scores = churn.churn_risk(wh, SCORED, f"{scratch}/all").cache()
    early = wh.table("visits").join(wh.table("calendar_days").where(F.col("full_date") <= F.lit(SCORED)), "date_id").select(*wh.table("visits").columns)
    assert scores.exceptAll(churn.churn_risk(wh.with_table("visits", early), SCORED, f"{scratch}/early")).count() == 0
    came = (wh.table("visits").join(wh.table("calendar_days"), "date_id")
            .where(F.datediff("full_date", F.lit(SCORED)).between(1, 60)).select("client_id").distinct().withColumn("came", F.lit(1)))
    rows = scores.join(came, "client_id", "left").collect()
    away, back = [r for r in rows if not r["came"]], [r for r in rows if r["came"]]
    wins = lambda value: sum((value(a) > value(b)) + (value(a) == value(b)) / 2 for a in away for b in back)
    assert wins(lambda r: r["churn_probability"]) > wins(lambda r: -r["visits_90d"])
    metrics = spark.read.json(f"{scratch}/all/metrics").first()
    assert metrics["rows_test"] > 0 and metrics["auc"] >= metrics["auc_fewest_visits"]


def test_equal_outcomes_need_no_model(spark, scratch):
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(0, 300, 10)]
    wh = warehouse(spark, members=[member(1), member(2)], visits=[visit(100 * c + i, c, d) for c in (1, 2, 3) for i, d in enumerate(days)])
    got = churn.churn_risk(wh, days[-1], scratch).collect()
    assert sorted(map(tuple, got)) == [(1, 9, 0, 0.0), (2, 9, 0, 0.0)]
    assert churn.churn_risk(warehouse(spark), days[-1], f"{scratch}/none").count() == 0


def test_forecast_beats_the_last_four_weeks(spark, wh, scratch):
    rows = demand.room_demand_forecast(wh, SCORED, scratch).collect()
    counts = {(r["room_id"], r["full_date"]): r["visits"] for r in demand.daily_visits(wh, dt.date(2025, 12, 31)).collect()}
    usual = lambda room, day: sum(counts.get((room, day - dt.timedelta(days=7 * w)), 0) for w in range(1, 9) if 0 <= (SCORED - day).days + 7 * w < 28) / 4
    error = lambda value: sum(abs(value(r) - counts.get((r["room_id"], r["full_date"]), 0)) for r in rows)
    assert len(rows) == 28 * wh.table("rooms").count() and all(r["forecast"] >= 0 for r in rows)
    assert error(lambda r: r["forecast"]) <= error(lambda r: usual(r["room_id"], r["full_date"]))


def test_revenue_falls_on_the_rooms_used(spark):
    wh = warehouse(spark, members=[member(1), member(2)], rooms=ROOMS, visits=[visit(1, 1, D(2025, 1, 2), 1), visit(2, 1, D(2025, 1, 9), 1), visit(3, 1, D(2025, 1, 9), 2)],
                   payments=[payment(1, 1, D(2025, 1, 31), "90.00"), payment(2, 2, D(2025, 1, 1), "10.00"), payment(3, 77, D(2025, 1, 1), "5.00")])
    assert sorted(map(tuple, finance.revenue_by_room(wh).collect()), key=str) == [(2025, 1, 1, 2, 60.0), (2025, 1, 2, 1, 30.0), (2025, 1, None, 0, 10.0)]


def test_repaired_tables_need_no_repair(wh, scratch):
    _, tables = cleaning.standardise_values(wh, scratch)
    for name, table in tables.items():
        wh = wh.with_table(name, table)
    again, _ = cleaning.standardise_values(wh, scratch)
    assert again.where("clean_value != stored_value").count() == 0 < again.count()


@pytest.mark.parametrize("flags", [False, True])
def test_downloads_follow_filters_and_flags(wh, scratch, flags):
    counts = {r["result_name"]: (r["rows_written"], r["column_count"]) for r in refresh.export_report_csv(wh, scratch, Filters(years=[2025]), flags).collect()}
    assert len(counts) == 10 and counts["rollup_revenue"] == (14, 5 if flags else 3)
    with open(glob.glob(f"{scratch}/*/rollup_revenue/*.csv")[0], encoding="utf-8") as file:
        assert file.readline().strip() == "year,month,total_amount" + ",g_year,g_month" * flags


def test_replacing_a_load_leaves_one_version(spark, scratch):
    raw = f"{scratch}/raw"
    spark.createDataFrame(ROOMS, "room_id int, room_label string, capacity int").write.parquet(f"{raw}/rooms.parquet")
    for _ in range(2):
        load.replace_load(spark, raw, f"{scratch}/wh").count()
    assert len(glob.glob(f"{scratch}/wh/runs/*")) == len(publish.published_runs(spark, f"{scratch}/wh")) == 1
