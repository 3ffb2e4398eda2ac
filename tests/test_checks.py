import datetime as dt
from decimal import Decimal

import pytest

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.quality import (
    StaleDataError,
    check_freshness,
    check_not_null,
    check_plausibility,
    check_report,
    check_unique_id,
    freshness_gate,
)
from meteoflux.operators.staging import stage_observations
from rows import DAILY_SCHEMA, d, locations, raw_rows


def test_unique_check_finds_repeated_ids(spark):
    assert [(r.id, r.n_records) for r in check_unique_id(raw_rows(spark)).collect()] == [(15, 2)]


def test_not_null_check_one_row_per_broken_test(spark):
    got = sorted((r.column_name, r.id) for r in check_not_null(raw_rows(spark)).collect())
    assert got == [("fetch_date", 13), ("id", None), ("observation_date", 12), ("temperature", 11)]


def test_not_null_check_counts_each_null_column(spark):
    raw = raw_rows(spark, [(None, None, None, None, None)])
    assert check_not_null(raw).count() == 4


def test_plausibility_on_edge_rows(spark):
    daily = daily_summary(stage_observations(raw_rows(spark)))
    assert [r.data_date for r in check_plausibility(daily).collect()] == [d("2024-01-07")]


def test_plausibility_limits_are_strict(spark):
    def row(i, avg, lo, hi):
        return (1, d(f"2024-02-{i:02d}"), Decimal(avg), Decimal(lo), Decimal(hi), None, "complete", "cold")

    rows = [
        row(1, "-30.00", "-31.00", "-29.00"),
        row(2, "45.00", "44.00", "46.00"),
        row(3, "10.00", "0.00", "40.00"),
        row(4, "10.00", "10.00", "10.00"),
        row(5, "-30.01", "-31.00", "-29.00"),
        row(6, "45.01", "44.00", "46.00"),
        row(7, "10.00", "0.00", "40.01"),
        row(8, "10.00", "11.00", "9.00"),
    ]
    daily = spark.createDataFrame(rows, DAILY_SCHEMA)
    bad = sorted(r.data_date.day for r in check_plausibility(daily).collect())
    assert bad == [5, 6, 7, 8]


@pytest.mark.parametrize(
    "run_date,count,first,last,status",
    [
        ("2024-01-08", 12, "2024-01-06T22:00:00", "2024-01-07T07:00:00", "ok"),
        ("2024-01-10", 4, "2024-01-09T00:00:00", "2024-01-09T02:00:00", "limited"),
        ("2024-01-12", 0, None, None, "missing"),
    ],
)
def test_freshness_grades_yesterdays_batch(spark, run_date, count, first, last, status):
    r = check_freshness(raw_rows(spark), locations(spark), dt.date.fromisoformat(run_date)).first()
    assert r.data_count == count and r.status == status
    assert (None if r.min_obs is None else r.min_obs.isoformat()) == first
    assert (None if r.max_obs is None else r.max_obs.isoformat()) == last


def test_freshness_gate_stops_on_an_empty_batch(spark):
    raw, locs = raw_rows(spark), locations(spark, ids=(1, 2))
    run = dt.date(2024, 1, 12)
    with pytest.raises(StaleDataError):
        freshness_gate(check_freshness(raw, locs, run), raw, run)
    info = freshness_gate(check_freshness(raw, locs, dt.date(2024, 1, 10)), raw, dt.date(2024, 1, 10))
    assert info["limited"] == 1 and info["missing"] == 1


def test_check_report_counts_all_six_tests(spark):
    raw = raw_rows(spark)
    report = {r.check_name: (r.failures, r.passed) for r in check_report(raw, daily_summary(stage_observations(raw))).collect()}
    assert report == {
        "unique_id": (1, False),
        "not_null_id": (1, False),
        "not_null_observation_date": (1, False),
        "not_null_temperature": (1, False),
        "not_null_fetch_date": (1, False),
        "plausible_daily": (1, False),
    }
