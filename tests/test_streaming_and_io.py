"""Streams give the batch answer whatever the batches and restarts; CSV export round-trips."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from gymstar.operators import quality
from gymstar.schema import SCHEMAS
from gymstar.streaming import jobs
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _split(spark, src_file, out_dir, parts):
    spark.read.parquet(src_file).repartition(parts).write.parquet(os.path.join(out_dir, "all"))
    return sorted(glob.glob(os.path.join(out_dir, "all", "*.parquet")))


def _feed_in_two_runs(files, source, run):
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    run()
    for f in files[2:]:
        shutil.copy(f, source)
    return run()


def test_hourly_stream_survives_restart(spark, small_dir, scratch):
    files = _split(spark, f"{small_dir}/visits.parquet", scratch, 4)
    source, work = f"{scratch}/src", f"{scratch}/work"
    out = _feed_in_two_runs(files, source, lambda: jobs.stream_hourly_attendance(spark, source, work, 1))
    assert_same(out, duck(small_dir), jobs.HOURLY_ATTENDANCE_SQL)


def test_revenue_stream_counts_copies_once_across_batches(spark, small_dir, scratch):
    files = _split(spark, f"{small_dir}/payments.parquet", scratch, 3)
    files = files + files[:1]
    source, work = f"{scratch}/src", f"{scratch}/work"
    cal = spark.read.parquet(f"{small_dir}/calendar_days.parquet")

    def run():
        return jobs.stream_monthly_revenue(spark, source, cal, work, 1)
    os.makedirs(source)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"{i:03d}-" + os.path.basename(f)))
    run()
    assert_same(run(), duck(small_dir), jobs.MONTHLY_REVENUE_STREAM_SQL)


def test_member_change_stream_equals_batch_apply(spark, small_dir, scratch):
    files = _split(spark, f"{small_dir}/member_changes.parquet", scratch, 3)
    source, work = f"{scratch}/src", f"{scratch}/work"
    members = spark.read.parquet(f"{small_dir}/members.parquet")
    out = _feed_in_two_runs(files, source, lambda: jobs.stream_member_changes(spark, members, source, work, 1))
    assert_same(out, duck(small_dir), quality.APPLY_MEMBER_CHANGES_SQL)


def test_ingest_stream_keeps_valid_distinct_visits(spark, small_dir, scratch):
    files = _split(spark, f"{small_dir}/visits.parquet", scratch, 3)
    source, work = f"{scratch}/src", f"{scratch}/work"
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("members", "rooms", "calendar_days")}
    out = _feed_in_two_runs(files, source, lambda: jobs.stream_ingest_visits(
        spark, source, t["members"], t["rooms"], t["calendar_days"], work, 2))
    assert_same(out, duck(small_dir), jobs.INGEST_VISITS_SQL)


def test_streams_with_nothing_to_keep_return_empty_results(spark, small_dir, scratch):
    visits = spark.read.parquet(f"{small_dir}/visits.parquet")
    source = f"{scratch}/src"
    visits.where("duration_min <= 0").write.parquet(source)  # every row fails validation
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("members", "rooms", "calendar_days")}
    out = jobs.stream_ingest_visits(spark, source, t["members"], t["rooms"], t["calendar_days"], f"{scratch}/w1")
    assert out.count() == 0 and out.columns == SCHEMAS["visits"].fieldNames()
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    hourly = jobs.stream_hourly_attendance(spark, empty, f"{scratch}/w2")
    assert hourly.count() == 0 and hourly.columns == ["window_start", "window_end", "visits", "unique_clients"]
    again = jobs.stream_hourly_attendance(spark, source, f"{scratch}/w3")
    assert again.count() > 0
    assert jobs.stream_hourly_attendance(spark, source, f"{scratch}/w3").count() == again.count()
