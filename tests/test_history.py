"""Past states of the marts against rebuilds from the rows of that time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflux.operators import catalog, history
from meteoflux.operators.daily import daily_summary
from meteoflux.operators.quality import check_report
from meteoflux.operators.staging import stage_observations
from meteoflux.plans import jobs
from meteoflux.schemas import DAILY_COLUMNS, RAW_SCHEMA
from reference import data_dir, duck

RUNS = [dt.datetime(2023, 1, 2, 3), dt.datetime(2023, 7, 9, 3), dt.datetime(2024, 12, 31, 3), dt.datetime(2025, 3, 1, 3)]


@pytest.fixture(scope="module")
def raw(spark):
    return jobs.raw_table(spark, data_dir("odd")).where("location_id IN (1000, 1001, 900001)").checkpoint()


@pytest.fixture(scope="module")
def versions(raw):
    return history.mart_versions(raw).checkpoint()


def _rebuilt(raw, run):
    return daily_summary(stage_observations(raw.where(F.col("created_at") < F.lit(run).cast("timestamp_ntz"))))


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("run", RUNS)
def test_versions_show_the_mart_of_each_run(raw, versions, run):
    standing = versions.where((F.col("valid_from") <= run.date()) & (F.col("valid_to").isNull() | (F.col("valid_to") > run.date())))
    assert _same(standing.select(*DAILY_COLUMNS), _rebuilt(raw, run).select(*DAILY_COLUMNS))


def test_versions_differ_from_the_one_before(raw, versions):
    latest = versions.where("valid_to IS NULL").select(*DAILY_COLUMNS)
    assert _same(latest, daily_summary(stage_observations(raw)).select(*DAILY_COLUMNS))
    assert versions.where("valid_to <= valid_from").isEmpty() and versions.where("valid_to IS NOT NULL").count() > 10
    values = [name for name in DAILY_COLUMNS if name not in ("location_id", "data_date")]
    older = versions.select("location_id", "data_date", F.col("valid_to").alias("valid_from"), F.struct(*values).alias("before"))
    both = versions.select("location_id", "data_date", "valid_from", F.struct(*values).alias("after")).join(older, ["location_id", "data_date", "valid_from"])
    assert both.where(F.col("before").eqNullSafe(F.col("after"))).isEmpty()


def test_run_history_equals_the_checks_of_that_time(raw):
    runs = history.run_history(raw).orderBy("run_date").collect()
    assert [row.run_date for row in runs] == [runs[0].run_date + dt.timedelta(days=day) for day in range(len(runs))]
    for row in (runs[0], runs[40], runs[-1]):
        run = dt.datetime.combine(row.run_date, dt.time(3))
        seen = raw.where(F.col("created_at") < F.lit(run).cast("timestamp_ntz"))
        failures = [row.repeated_ids, row.null_ids, row.null_observation_dates, row.null_temperatures, row.null_fetch_dates, row.implausible_days]
        assert failures == [check.failures for check in check_report(seen, _rebuilt(raw, run)).collect()]
        assert row.raw_rows == seen.count() > 0 and row.passed == (max(failures) == 0)
        assert row.batch_rows == seen.where(F.col("fetch_date") == row.run_date - dt.timedelta(days=1)).count()
    assert runs[-1].raw_rows == raw.count() > runs[-2].raw_rows


def test_run_history_of_no_rows(spark):
    assert history.run_history(spark.createDataFrame([], RAW_SCHEMA)).collect() == []


def test_training_rows_hold_nothing_of_later(raw):
    rows = {(row.location_id, row.data_date): row for row in history.forecast_training_rows(raw).collect()}
    good = "data_quality_flag IN ('complete', 'good')"
    final = {(row.location_id, row.data_date): row.avg_temperature for row in daily_summary(stage_observations(raw)).where(good).collect()}
    assert {key: row.target_avg for key, row in rows.items()} == final
    for day in (dt.date(2023, 1, 4), dt.date(2023, 2, 1), dt.date(2024, 5, 20)):
        run = dt.datetime.combine(day - dt.timedelta(days=1), dt.time(3))
        known = _rebuilt(raw, run).where(good).where(F.col("data_date") < day).orderBy("data_date").collect()
        for (location, date), row in rows.items():
            if date == day:
                mine = [one for one in known if one.location_id == location]
                cents = [int(one.avg_temperature * 100) for one in mine]
                assert (row.known_days, row.last_date) == (len(mine), mine[-1].data_date if mine else None)
                assert row.last_avg == (mine[-1].avg_temperature if mine else None)
                assert row.last_change == (mine[-1].avg_temperature - mine[-2].avg_temperature if len(mine) > 1 else None)
                week = sum(cents[-7:])
                assert row.recent_avg is None if len(mine) < 7 else int(row.recent_avg * 100) == (1 if week > 0 else -1) * ((2 * abs(week) + 7) // 14)


def test_redelivery_changes_nothing_restated(raw):
    staged = stage_observations(raw)
    restated = history.restate_by_observed_day(staged, daily_summary(staged))
    again = history.dedupe_refetched_readings(staged).withColumn("data_date", F.date_add("data_date", 9)).withColumn("id", F.col("id") + 10**9)
    more = staged.unionByName(again)
    own = ["location_id", "weather_date", "readings", "min_temperature", "max_temperature", "avg_temperature"]
    more = history.restate_by_observed_day(more, daily_summary(more)).where("readings > 0").select(*own)
    assert _same(restated.where("readings > 0").select(*own), more)
    assert restated.where("readings = 0 AND avg_temperature IS NOT NULL").isEmpty()
    assert restated.where("NOT difference <=> CAST(published_avg - avg_temperature AS decimal(6,2))").isEmpty()
    published = restated.where("published_avg IS NOT NULL").selectExpr("location_id", "weather_date AS data_date", "published_avg AS avg_temperature")
    assert _same(published, daily_summary(staged).select("location_id", "data_date", "avg_temperature"))


def test_profiles_equal_reference_sql(spark, raw, scratch):
    table = daily_summary(stage_observations(raw))
    table.write.parquet(scratch)
    for row in catalog.profile_tables({"days": spark.read.parquet(scratch)}).collect():
        expected = duck(data_dir("odd"), catalog.COLUMN_PROFILE_SQL.format(column=row.column_name, path=scratch)).astype(object).iloc[0]
        assert row.table_name == "days" and list(row)[2:] == list(expected), row
    empty = catalog.profile_table(table.limit(0), "none").collect()
    assert len(empty) == len(table.columns) and all(list(row)[2:] == [0, 0, 0, None, None] for row in empty)


def test_catalog_covers_both_marts(spark):
    first, second = (jobs.publish_mart_catalog(spark, data_dir("sf0.001")) for _ in range(2))
    assert _same(first, second)
    assert {row[0] for row in first.select("table_name").collect()} == {"daily_weather_summary", "weather_trends"}
