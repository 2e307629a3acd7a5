"""Every standard report equals its SQL statement run by DuckDB on the same tables."""

import os
import re

import pytest

from gymstar.plans import reports
from oracle import assert_same, duck

HEAVY = {"duration_model_train", "feature_importances", "duration_scoring", "dashboard_refresh",
         "rest_reports_refresh"}


def _pairs():
    names = [n for n in dir(reports) if re.fullmatch(r"[a-z_]+", n) and callable(getattr(reports, n))]
    for n in sorted(names):
        sql = getattr(reports, n.upper() + "_SQL", None)
        if sql is not None and n not in HEAVY:
            yield n, sql


PAIRS = list(_pairs())


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


def test_every_report_has_a_check():
    assert len(PAIRS) >= 65


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql(spark, small_dir, small_con, name, sql):
    df = getattr(reports, name)(spark, small_dir)
    assert_same(df, small_con, sql)


@pytest.mark.parametrize("name", ["dashboard_kpis", "client_segments", "cube_gender_weekday",
                                  "visit_running_count", "load_warehouse", "constraint_violations"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), getattr(reports, name.upper() + "_SQL"))
