"""Calendar build, CSV load round trip, entry-date resolution, pick-lists."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fixtures import ROOMS, warehouse
from gymstar import Warehouse
from gymstar.operators import quality, reads
from gymstar.plans import load
from gymstar.sources.calendar import build_calendar


def test_calendar_build_reproduces_the_calendar_table(spark, sf_dir):
    given = Warehouse(spark, sf_dir).table("calendar_days")
    first = given.agg(F.min("full_date"), F.max("full_date"), F.min("date_id")).first()
    built = build_calendar(spark, first[0], first[1], first[2])
    assert built.exceptAll(given).count() == 0 and given.exceptAll(built).count() == 0


def test_entry_dates_resolve_through_the_calendar(spark):
    wh = warehouse(spark)
    entries = spark.createDataFrame([(1, dt.date(2025, 1, 13), "18:30"), (2, dt.date(2030, 1, 1), "07:05:09")],
                                    "entry int, visit_date date, visit_time string")
    out = {r["entry"]: r for r in quality.resolve_entry_dates(entries, wh.table("calendar_days")).collect()}
    assert out[1]["date_id"] == 3001 + 378 and out[1]["entered_at"] == dt.datetime(2025, 1, 13, 18, 30)
    assert out[2]["date_id"] is None and out[2]["entered_at"] == dt.datetime(2030, 1, 1, 7, 5, 9)


def test_pick_lists(spark):
    # Made-up addresses.
    addresses = [(2, "Kraków", "30-001", "Długa", "5"), (1, "Gdańsk", None, "Krótka", "1A")]
    wh = warehouse(spark, addresses=addresses, rooms=ROOMS)
    assert [r["label"] for r in reads.address_picklist(wh).collect()] == \
        ["Krótka 1A, Gdańsk", "Długa 5, 30-001 Kraków"]
    assert [r["room_id"] for r in reads.room_list(wh).collect()] == [1, 2, 10]
    assert [r["room_id"] for r in reads.page_table(wh, "rooms", skip=1, limit=1).collect()] == [2]


def test_absent_raw_table_loads_as_empty_and_children_are_rejected(spark, scratch):
    import glob
    import shutil
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    for f in glob.glob(f"{small}/*.parquet"):
        if not f.endswith("/rooms.parquet"):
            shutil.copy(f, raw)
    summary = {r["table_name"]: r for r in load.load_warehouse(spark, raw, f"{scratch}/wh").collect()}
    assert summary["rooms"]["rows_read"] == 0
    assert summary["visits"]["rows_loaded"] == 0 and summary["class_sessions"]["rows_loaded"] == 0
    assert summary["payments"]["rows_loaded"] > 0


def test_flags_are_dropped_only_when_asked(spark):
    from gymstar.functions.columns import without_flags
    df = spark.createDataFrame([(1, 0, 5)], "year int, g_year int, visits int")
    assert without_flags(df).columns == ["year", "visits"]
    assert without_flags(df, keep=True).columns == df.columns
