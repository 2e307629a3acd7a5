"""Members over time: history, erasure, merging, entries by hand."""
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from fixtures import D, ROOMS, TS, member, payment, session, visit, warehouse
from gymstar.operators import duplicates, history, quality
from gymstar.plans import changes
from gymstar.sources import publish


def change(n, op, client, day, gender="K", address=None):
    at = TS(2025, 1, day)
    return (n, op, client, *((None,) * 5 if op == "D" else ("Ala", "Nowak", gender, address, D(1990, 5, 5))), at)


CHANGES = [change(1, "U", 1, 3, "M"), change(2, "u ", 1, 3, "X"),  # the later of two at the same time counts
           change(3, "D", 1, 5), change(4, "I", 1, 8, address=7), change(5, "D", 2, 4), change(6, "D", 2, 6),
           change(7, None, 3, 4), change(8, "?", 3, 5), change(9, "U", 9, 2), change(10, "D", 8, 2)]


@pytest.fixture()
def small(spark):
    rows = [member(1), member(2), member(3)]
    visits = [visit(i, c, D(2025, 1, d), at=at) for i, (c, d, at) in enumerate([
        (1, 2, TS(2025, 1, 2)), (1, 3, TS(2025, 1, 3)), (1, 5, TS(2025, 1, 5)), (1, 9, TS(2025, 1, 9)), (2, 1, TS(2025, 1, 1)), (3, 4, TS(2025, 1, 4))])]
    return warehouse(spark, members=rows, member_changes=CHANGES, visits=[*visits, visits[0]], payments=[payment(1, 2, D(2025, 1, 1)), payment(2, 3, None)],
                     addresses=[(7, "Sopot", "81-001", "Morska", "1")], class_sessions=[session(1, 8, D(2025, 1, 1)), session(2, 1, D(2025, 1, 1))], rooms=ROOMS)


def test_history_by_hand(small):
    got = {(r["client_id"], r["version"]): (r["gender"], r["valid_from"] and r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in history.member_history(small.table("members"), small.table("member_changes")).collect()}
    assert got == {(1, 1): ("K", None, 3), (1, 2): ("X", 3, 5), (1, 3): ("K", 8, None), (2, 1): ("K", None, 4), (3, 1): ("K", None, None), (9, 1): ("K", 2, None)}


def test_current_versions_are_the_changed_dimension(wh):
    members, log = wh.table("members"), wh.table("member_changes")
    current = history.member_history(members, log).where("valid_to IS NULL").select(*members.columns)
    applied = quality.apply_member_changes(members, log)
    assert current.exceptAll(applied).count() == 0 == applied.exceptAll(current).count()


def test_visits_keep_the_member_as_it_was(small):
    rows = history.visits_with_history(small, history.member_history(small.table("members"), small.table("member_changes"))).collect()
    assert {r["visit_id"]: (r["version"], r["gender"], r["city"]) for r in rows} == {
        0: (1, "K", None), 1: (2, "X", None), 2: (None, None, None), 3: (3, "K", "Sopot"), 4: (1, "K", None), 5: (1, "K", None)}
    assert len(rows) == 6


def test_erased_members_are_in_no_file(spark, small, scratch):
    for _ in range(2):  # the second run finds the first one's version and removes it
        counts = {r["table_name"]: tuple(r)[1:] for r in changes.erase_members(small, f"{scratch}/wh", f"{scratch}/keys").collect()}
        assert counts == {"members": (3, 1, 2), "visits": (7, 1, 6), "class_sessions": (2, 1, 1), "payments": (2, 1, 1), "member_changes": (10, 3, 7)}
    assert len(publish.published_runs(spark, f"{scratch}/wh")) == 1
    for file in glob.glob(f"{scratch}/wh/**/*.parquet", recursive=True):
        if file.endswith(".parquet") and "part-" in file:
            assert spark.read.parquet(file).where("client_id IN (2, 8)").count() == 0
    stored = {t: spark.read.parquet(f"{publish.current_path(spark, f'{scratch}/wh')}/{t}.parquet") for t in changes.ERASED_TABLES}
    again = changes.erase_members(small.from_frames(spark, stored), f"{scratch}/again", f"{scratch}/keys")
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_only_versions_of_this_process_are_removed(spark, scratch):
    publish.publish(spark, scratch, "1")
    publish._made.clear()  # as in a new process
    publish.publish(spark, scratch, "2")
    publish.publish(spark, scratch, "3")
    assert publish.retire_older(spark, scratch) == [f"{scratch}/runs/1"]
    assert publish.published_runs(spark, scratch) == ["1", "3"]


def test_merging_twice_changes_nothing(spark, scratch):
    rows = [member(1, "Żaneta", "Lis"), member(5, " żaneta", "LIS "), member(3, "Żaneta", "Lis", birth=None), member(4, "Zaneta", "Lis")]
    wh = warehouse(spark, members=rows, visits=[visit(1, 5, D(2025, 1, 1)), visit(1, 5, D(2025, 1, 1)), visit(2, 77, D(2025, 1, 1))])
    got = changes.merge_duplicate_members(wh, f"{scratch}/wh", f"{scratch}/moves").collect()
    assert list(map(tuple, got)) == [(5, 1, 1, 0, 0)]
    merged = wh.from_frames(spark, {t: spark.read.parquet(f"{publish.current_path(spark, f'{scratch}/wh')}/{t}.parquet")
                                    for t in ("members", "visits", "class_sessions", "payments")})
    assert sorted(r["client_id"] for r in merged.table("visits").collect()) == [1, 1, 77]
    assert duplicates.given_up(merged.table("members")).count() == 0


def test_entries_by_hand(spark, scratch):
    wh = warehouse(spark, members=[member(1)], rooms=ROOMS)
    cases = [(1, 1, 1, 60, D(2025, 1, 13), "09:30", None), (2, None, 1, 60, D(2025, 1, 13), "09:30", "missing_value"), (3, 1, 1, 481, D(2025, 1, 13), "09:30", "bad_duration"),
             (4, 9, 1, 60, D(2025, 1, 13), "09:30", "unknown_client"), (5, 1, 9, 60, D(2025, 1, 13), "09:30", "unknown_room"), (6, 1, 1, 60, D(2030, 1, 1), "09:30", "unknown_date")]
    entries = spark.createDataFrame([c[:-1] for c in cases], "visit_id long, client_id long, room_id int, duration_min int, visit_date date, visit_time string")
    for _ in range(2):
        got = changes.register_visits(entries, wh.table("members"), wh.table("rooms"), wh.table("calendar_days"), f"{scratch}/v", f"{scratch}/q", scratch).collect()
        assert {r["visit_id"]: r["reason"] for r in got} == {c[0]: c[-1] for c in cases}
        stored = spark.read.parquet(f"{scratch}/v").collect()
        assert [(r["visit_id"], r["entered_at"]) for r in stored] == [(1, dt.datetime(2025, 1, 13, 9, 30))]
        assert spark.read.parquet(f"{scratch}/q").count() == 5
