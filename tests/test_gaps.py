"""Long gaps: accuracy on hidden dates, and short histories."""

import datetime as dt

import numpy as np

from meteoflux.operators.gaps import fill_long_gaps
from meteoflux.operators.readings import gap_fill_hourly
from meteoflux.plans import jobs
from reference import data_dir


def test_hidden_dates_are_filled_better_than_by_a_line(spark):
    hourly = jobs.hourly_resample(spark, data_dir("sf0.01")).checkpoint()
    filled = fill_long_gaps(hourly).checkpoint()
    errors = filled.where("kind = 'test'").selectExpr("count(*)", "avg(abs(filled - actual)) / avg(abs(straight_line - actual))").first()
    assert errors[0] > 1_000 and errors[1] <= 0.55
    assert filled.where("filled IS NULL OR isnan(filled)").isEmpty()
    gaps = filled.where("kind = 'gap' AND actual IS NULL AND straight_line IS NULL").select("location_id", "hour_start")
    missing = gap_fill_hourly(hourly).where("source = 'missing'").select("location_id", "hour_start")
    assert gaps.exceptAll(missing).isEmpty() and missing.exceptAll(gaps).isEmpty() and not gaps.isEmpty()


def test_hidden_readings_have_no_influence(spark):
    """Rows made up for the test: one location of a few days, one of two readings, one of a hidden date only."""
    start = dt.datetime(2023, 1, 9)
    series = [(1, start + dt.timedelta(hours=hour), float(np.sin(hour / 4))) for hour in range(96)]
    others = [(2, dt.datetime(2023, 1, 10, 5), 4.0), (2, dt.datetime(2023, 1, 13, 5), 7.0), (3, dt.datetime(2023, 1, 11), 1.0)]
    schema = "location_id long, hour_start timestamp_ntz, mean_temperature double"
    results = []
    for shift in (0.0, 20.0):
        rows = [(place, hour, value + shift * (hour.day == 11)) for place, hour, value in series + others]
        found = fill_long_gaps(spark.createDataFrame(rows, schema).selectExpr("location_id", "hour_start", "CAST(mean_temperature AS decimal(6,2)) mean_temperature"))
        results.append({(row.location_id, row.kind, row.hour_start): row.filled for row in found.collect()})
    assert results[0] == results[1]
    assert sum(kind == "test" for _, kind, _ in results[0]) == 24
    assert all(3 <= value <= 8 for (place, _, _), value in results[0].items() if place == 2) and not any(place == 3 for place, _, _ in results[0])
