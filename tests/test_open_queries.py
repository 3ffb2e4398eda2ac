"""Queries whose output is defined by purpose: checked on their identities and on planted cases.
All rows below are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meteoflux.operators.series import changepoint_detection, seasonal_decomposition
from meteoflux.plans import jobs
from meteoflux.streaming import jobs as streams
from reference import data_dir
from rows import raw_rows


def test_decomposition_adds_up(spark):
    dec = seasonal_decomposition(jobs.daily_table(spark, data_dir("sf0.01")))
    bad = dec.where(F.abs(F.col("trend") + F.col("seasonal") + F.col("residual") - F.col("observed")) > 1e-9)
    assert dec.count() > 0 and bad.count() == 0


def _series(spark, values, start=dt.date(2024, 1, 1), sd="1.00"):
    schema = (
        "location_id bigint, data_date date, avg_temperature decimal(6,2), temperature_std_dev decimal(6,2), "
        "data_quality_flag string"
    )
    rows = [
        (7, start + dt.timedelta(days=i), Decimal(f"{v:.2f}"), Decimal(sd), "complete") for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schema)


def test_changepoint_finds_a_planted_level_shift(spark):
    noise = [0.3, -0.2, 0.1, -0.4, 0.2, 0.0, -0.1, 0.4, -0.3, 0.1]
    values = [10 + noise[i % 10] for i in range(40)] + [18 + noise[i % 10] for i in range(40)]
    found = changepoint_detection(_series(spark, values)).where(F.col("kind") == "level").collect()
    assert [r.data_date for r in found] == [dt.date(2024, 1, 1) + dt.timedelta(days=40)]
    assert abs(found[0].shift - 8.0) < 0.5


def test_changepoint_is_quiet_on_a_steady_series(spark):
    noise = [0.3, -0.2, 0.1, -0.4, 0.2, 0.0, -0.1, 0.4, -0.3, 0.1]
    assert changepoint_detection(_series(spark, [10 + noise[i % 10] for i in range(80)])).count() == 0


def test_watermark_drops_readings_that_arrive_too_late(spark, scratch):
    import time

    landing = f"{scratch}/landing"
    on_time = [(i, f"2024-01-07 {h:02d}:10", 1.0, "x", "2024-01-07") for i, h in enumerate(range(0, 12))]
    later = [(50, "2024-01-07 11:30", 1.0, "x", "2024-01-07")]
    # A reading for hour 02 that lands two batches after the watermark moved past 09:00.
    late = [(100, "2024-01-07 02:40", 30.0, "x", "2024-01-07")]
    for rows in (on_time, later, late):
        raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)  # distinct modification times keep the landing order
    out = streams.stream_hourly_windows_watermark(spark, landing, scratch, lateness="2 hours")
    hours = {r.window_start.hour: (r.readings, str(r.max_temperature)) for r in out.collect()}
    assert hours[2] == (1, "1.00")  # the late reading did not change the closed window
    assert 11 not in hours  # still open when the input ended
