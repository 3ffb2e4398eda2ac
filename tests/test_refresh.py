import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.quality import DataTestFailure, StaleDataError
from meteoflux.operators.staging import stage_observations
from meteoflux.plans import archive, incremental, jobs
from meteoflux.plans.refresh import DAILY_MART, STAGES, TRENDS_MART, RunStopped, refresh_after_stop, refresh_marts
from meteoflux.sources.marts import latest_paths, open_tables
from reference import data_dir
from rows import locations, raw_rows


def test_failed_checks_stop_the_run_after_publishing(spark, scratch):
    raw = raw_rows(spark)
    with pytest.raises(DataTestFailure):
        refresh_marts(spark, raw, locations(spark), scratch, dt.date(2024, 1, 8), dt.date(2024, 1, 31))
    marts = open_tables(spark, scratch, DAILY_MART, TRENDS_MART)
    assert (marts[DAILY_MART].count(), marts[TRENDS_MART].count()) == (4, 0)


def test_failed_checks_are_reported_on_request(spark, scratch):
    args = (raw_rows(spark), locations(spark), scratch, dt.date(2024, 1, 8), dt.date(2024, 1, 31))
    assert refresh_marts(spark, *args, on_failed_check="report").count() == 1


def test_readers_see_both_old_marts_until_both_are_new(spark, scratch):
    raw, args = raw_rows(spark), (locations(spark), scratch, dt.date(2024, 1, 8), dt.date(2024, 1, 31))
    refresh_marts(spark, raw, *args, on_failed_check="report")
    old = latest_paths(spark, scratch)
    more = raw.where("fetch_date < '2024-01-10'")
    for stage in ("daily", "trends"):
        with pytest.raises(RunStopped):
            refresh_marts(spark, more, *args, stop_after=stage)
        assert latest_paths(spark, scratch) == old
    refresh_marts(spark, more, *args, on_failed_check="report")
    assert open_tables(spark, scratch, DAILY_MART)[DAILY_MART].count() == 3
    assert not set(old.values()) & set(latest_paths(spark, scratch).values())


def test_missing_batch_stops_before_anything_is_written(spark, scratch):
    with pytest.raises(StaleDataError):
        refresh_marts(spark, raw_rows(spark), locations(spark), scratch, dt.date(2024, 1, 12), dt.date(2024, 1, 31), on_failed_check="report")
    assert latest_paths(spark, scratch) is None


@pytest.mark.parametrize("stage", STAGES)
def test_rerun_after_a_stop_equals_one_clean_run(spark, scratch, stage):
    base = data_dir("odd")
    raw, locs = jobs.raw_table(spark, base), jobs.locations_table(spark, base)
    args = (dt.date(2025, 1, 1), dt.date(2025, 1, 1))
    clean = refresh_marts(spark, raw, locs, f"{scratch}/clean", *args, on_failed_check="report")
    again = refresh_after_stop(spark, raw, locs, f"{scratch}/rerun", *args, stop_after=stage, on_failed_check="report")
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0
    for mart in (DAILY_MART, TRENDS_MART):
        a, b = (open_tables(spark, f"{scratch}/{run}", mart)[mart] for run in ("clean", "rerun"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_upsert_equals_full_rebuild(spark, scratch):
    raw = jobs.raw_table(spark, data_dir("odd"))
    mart = f"{scratch}/daily"
    watermark = dt.datetime(2024, 6, 1)
    incremental.bootstrap_daily_mart(spark, raw, mart, watermark)
    incremental.upsert_daily(spark, raw, mart, watermark)
    got = incremental.read_daily_mart(spark, mart)
    want = daily_summary(stage_observations(raw)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archive_moves_rows_once_even_when_rerun(spark, scratch):
    raw = jobs.raw_table(spark, data_dir("sf0.001"))
    cutoff = dt.date(2024, 1, 1)
    first = archive.archive_old_observations(spark, raw, scratch, cutoff)
    second = archive.archive_old_observations(spark, raw, scratch, cutoff)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    totals = raw.groupBy("location_id").count()
    joined = first.join(totals, "location_id")
    assert joined.where(F.col("archived_rows") + F.col("live_rows") != F.col("count")).count() == 0
    assert joined.count() == totals.count()
