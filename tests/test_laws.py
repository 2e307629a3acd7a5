"""Laws the reports must obey on the shared tables (sums, partitions of members, idempotence)."""

import os

import pytest
from pyspark.sql import functions as F

from gymstar import Warehouse
from gymstar.operators import  olap, quality
from gymstar.plans import load


@pytest.fixture(scope="module")
def wh1(spark):
    return Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_rollup_grand_total_equals_sum_of_years_and_of_months(wh1):
    r = olap.rollup_revenue(wh1).collect()
    total = [x["total_amount"] for x in r if x["g_year"] == 1][0]
    assert total == sum(x["total_amount"] for x in r if x["g_year"] == 0 and x["g_month"] == 1)
    assert total == sum(x["total_amount"] for x in r if x["g_month"] == 0)


def test_cube_subtotals_equal_their_details(wh1):
    rows = olap.cube_gender_weekday(wh1).collect()
    detail = [r for r in rows if r["g_gender"] == 0 and r["g_weekday"] == 0]
    for r in rows:
        if r["g_gender"] == 1 and r["g_weekday"] == 0:
            assert r["visits"] == sum(d["visits"] for d in detail if d["weekday"] == r["weekday"])
    grand = [r["visits"] for r in rows if r["g_gender"] == 1 and r["g_weekday"] == 1][0]
    assert grand == sum(d["visits"] for d in detail)


def test_heatmap_cells_sum_to_long_form(wh1):
    wide = olap.occupancy_heatmap(wh1).collect()
    long = olap.occupancy_heatmap_long(wh1).agg(F.sum("visits")).first()[0]
    assert sum(r[f"h{h:02d}"] for r in wide for h in range(24)) == long


def test_validation_accounts_for_every_visit(wh1, scratch):
    v = quality.validate_visits(wh1.table("visits"), wh1.table("members"), wh1.table("rooms"),
                                wh1.table("calendar_days"), scratch)
    assert v.count() == wh1.table("visits").select("visit_id").distinct().count()


def test_apply_changes_and_upsert_are_idempotent(wh1):
    once = quality.apply_member_changes(wh1.table("members"), wh1.table("member_changes"))
    twice = quality.apply_member_changes(once, wh1.table("member_changes"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    specs = quality.upsert_specialisations(wh1.table("specialisations"), wh1.table("specialisation_feed"))
    again = quality.upsert_specialisations(specs, wh1.table("specialisation_feed"))
    assert sorted(specs.collect()) == sorted(again.collect())


def test_insert_if_absent_keeps_target_rows(wh1):
    target = wh1.table("visits").where(F.year("entered_at") == 2024)
    merged = quality.insert_if_absent(target, wh1.table("visits"), "visit_id")
    assert merged.count() == wh1.table("visits").select("visit_id").distinct().count()
    assert target.distinct().exceptAll(merged).count() == 0


def test_unpublished_run_stays_invisible(spark, wh1, scratch):
    load.load_warehouse(spark, wh1.root, scratch)
    first = load.published_tables(spark, scratch)
    os.makedirs(os.path.join(scratch, "runs", "99999999T000000000000-stopped"))
    assert load.published_tables(spark, scratch) == first
