"""Hand-computed answers on tiny made-up warehouses, one per tricky rule."""

import datetime as dt

import pytest

from fixtures import D, ROOMS, TS, member, payment, visit, warehouse
from gymstar import Filters
from gymstar.operators import ( finance, olap, quality, reads,
                               stats)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_filters_normalise_end_before_start_and_all_gender():
    f = Filters(gender="Wszystko", start="2025-02-10", end="2025-02-01", years=["2025"])
    assert f.gender is None and f.end == f.start == dt.date(2025, 2, 10) and f.years == (2025,)
    assert not Filters(years=[], rooms=[]).any


def test_payment_methods_keep_dirty_spellings_apart(spark):
    p = [payment(1, 1, D(2025, 1, 1), method="Karta"), payment(2, 1, D(2025, 1, 1), method="karta"),
         payment(3, 1, D(2025, 1, 1), method=None, amount=None)]
    wh = warehouse(spark, members=[member(1)], payments=p)
    got = {(r["method"], r["payments"]) for r in finance.payment_methods(wh).collect()}
    assert got == {("Karta", 1), ("karta", 1), (None, 1)}


def test_correlation_constant_column_is_null(spark):
    v = [visit(i, 1, D(2025, 1, 6), minutes=30 + i, at=TS(2025, 1, 6, 8 + i)) for i in range(5)]
    wh = warehouse(spark, members=[member(1)], rooms=ROOMS, visits=v)
    m = {r["variable"]: r for r in stats.correlation_matrix(wh, D(2026, 1, 1)).collect()}
    assert m["age"]["age"] is None and m["age"]["hour"] is None and m["dow"]["duration"] is None
    assert m["hour"]["duration"] == pytest.approx(1.0) and m["hour"]["hour"] == 1.0


def test_rollup_flags_tell_subtotals_from_null_keys(spark):
    p = [payment(1, 1, D(2024, 1, 1), "10.00"), payment(2, 1, D(2024, 2, 1), "5.50"),
         payment(3, 1, D(2025, 1, 1), "1.00")]
    wh = warehouse(spark, members=[member(1)], payments=p)
    got = rows(olap.rollup_revenue(wh), "g_year", "g_month", "year", "month", "total_amount")
    totals = {(r[0], r[1], r[2], r[3]): float(r[4]) for r in got}
    assert totals[(1, 1, None, None)] == 16.5 and totals[(0, 1, 2024, None)] == 15.5
    assert len(got) == 3 + 2 + 1


def test_heatmap_fixed_hours_and_weekday_order(spark):
    v = [visit(1, 1, D(2025, 1, 6), at=TS(2025, 1, 6, 7)), visit(2, 1, D(2025, 1, 5), at=TS(2025, 1, 5, 23))]
    wh = warehouse(spark, members=[member(1)], rooms=ROOMS, visits=v)
    out = olap.occupancy_heatmap(wh).collect()
    assert [(r["weekday_index"], r["weekday"], r["h07"], r["h23"]) for r in out] == \
        [(0, "Monday", 1, 0), (6, "Sunday", 0, 1)]
    assert len(out[0]) == 26


def test_paging_bounds_are_enforced(spark):
    wh = warehouse(spark, visits=[visit(i, 1, D(2025, 1, 1)) for i in range(1, 6)])
    assert [r["visit_id"] for r in reads.page_visits(wh, skip=3, limit=10).collect()] == [4, 5]
    for bad in ({"skip": -1}, {"limit": 0}, {"limit": 1001}):
        with pytest.raises(ValueError):
            reads.page_visits(wh, **bad)


def test_member_changes_latest_wins_and_delete(spark):
    at = TS(2025, 1, 1)
    changes = [(1, "I", 5, "A", "B", "K", None, D(1990, 1, 1), at),
               (2, " d ", 5, None, None, None, None, None, TS(2025, 1, 2)),
               (3, "u", 1, "New", "Name", "M", None, D(1980, 1, 1), at),
               (4, "U", 1, "Old", "Name", "M", None, D(1980, 1, 1), at),
               (5, None, 2, "X", "Y", "M", None, None, TS(2026, 1, 1)),
               (6, "D", 99, None, None, None, None, None, at)]
    members = [member(1), member(2)]
    wh = warehouse(spark, members=members, member_changes=changes)
    out = quality.apply_member_changes(wh.table("members"), wh.table("member_changes"))
    got = {r["client_id"]: r["first_name"] for r in out.collect()}
    assert got == {1: "Old", 2: "Ala"}
    again = quality.apply_member_changes(out, wh.table("member_changes"))
    assert sorted(again.collect()) == sorted(out.collect())


def test_upsert_names_match_exactly_and_ids_follow_first_appearance(spark):
    feed = [(1, " Yoga ", TS(2025, 1, 2)), (2, "Yoga", TS(2025, 1, 1)), (3, "yoga", TS(2025, 1, 1)),
            (4, None, TS(2024, 1, 1)), (5, " Yoga ", TS(2025, 1, 3))]
    wh = warehouse(spark, specialisations=[(7, "Yoga")], specialisation_feed=feed)
    out = quality.upsert_specialisations(wh.table("specialisations"), wh.table("specialisation_feed"))
    assert rows(out, "spec_id", "name") == [(7, "Yoga"), (8, "yoga"), (9, " Yoga ")]


def test_validated_visits_first_failing_reason(spark, scratch):
    v = [visit(1, 1, D(2025, 1, 1)), visit(2, 1, D(2025, 1, 1), minutes=0), visit(3, 9, D(2025, 1, 1)),
         visit(4, 1, D(2025, 1, 1), room=99), (5, 1, 9999, 1, 30, TS(2025, 1, 1)), (6, None, 3001, 1, 30, None)]
    wh = warehouse(spark, members=[member(1)], rooms=ROOMS, visits=v + v[:1])
    out = quality.validate_visits(wh.table("visits"), wh.table("members"), wh.table("rooms"),
                                  wh.table("calendar_days"), scratch)
    assert rows(out, "visit_id", "reason") == [
        (1, None), (2, "bad_duration"), (3, "unknown_client"), (4, "unknown_room"), (5, "unknown_date"),
        (6, "missing_value")]


def test_violations_by_hand(spark, scratch):
    v = [visit(1, 1, D(2025, 1, 1)), visit(1, 1, D(2025, 1, 1)), visit(2, 9, D(2025, 1, 1), room=99),
         visit(3, 1, D(2025, 1, 1)), visit(3, 1, D(2025, 1, 2)), (4, 1, None, 1, 0, TS(2025, 1, 1)),
         (5, None, 3001, 1, 30, TS(2025, 1, 1)), (5, 1, 3001, None, 30, TS(2025, 1, 1))]
    wh = warehouse(spark, members=[member(1)], rooms=ROOMS, visits=v)
    out = quality.constraint_violations(wh, scratch, ["visits", "members", "rooms"])
    assert rows(out, "row_key", "rule", "column_name") == [
        ("2", "fk", "client_id"), ("2", "fk", "room_id"), ("3", "unique", "visit_id"),
        ("4", "check", "duration_min"), ("4", "not_null", "date_id"), ("5", "not_null", "client_id"),
        ("5", "not_null", "room_id"), ("5", "unique", "visit_id")]
