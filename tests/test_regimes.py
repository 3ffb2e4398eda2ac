"""Sensor regimes: exactness against all divisions, planted changes, and steady series. All series are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from meteoflux.operators.regimes import MEMORY, SHORTEST, Misfit, regime_starts, sensor_regimes


def _weather(random, days):
    """A year's cycle plus departures that fade from day to day."""
    departure, values = 0.0, []
    for day in range(days):
        departure = 0.8 * departure + random.normal(0, 1)
        values.append(12 + 5 * np.sin(2 * np.pi * day / 365) + departure)
    return np.array(values)


def _least_total(misfits, rows, penalty):
    """Least sum of misfits and penalties, from every start for every end."""
    best = [0.0] + [np.inf] * rows
    for end in range(SHORTEST, rows + 1):
        for start in range(end - SHORTEST + 1):
            if np.isfinite(best[start]):
                best[end] = min(best[end], best[start] + penalty + sum(float(misfit.of(np.array([start]), end)[0]) for misfit in misfits))
    return best[rows]


@pytest.mark.parametrize("seed", range(12))
def test_starts_are_the_best_of_all(seed):
    random = np.random.default_rng(seed)
    days = np.cumsum(random.choice([1, 1, 1, 2, 6], 70)).astype(float)
    level = random.normal(0, 1, 70) + np.repeat(random.normal(0, 4, 7), 10)
    misfits = [Misfit(days, level, MEMORY), Misfit(days, random.normal(0, 1, 70), 0.0)]
    for penalty in (0.5, 4.0, 20.0):
        starts = regime_starts(misfits, 70, penalty)
        ends = [*starts[1:], 70]
        total = sum(penalty + sum(float(misfit.of(np.array([start]), end)[0]) for misfit in misfits) for start, end in zip(starts, ends, strict=True))
        assert starts[0] == 0 and min(np.diff([*starts, 70])) >= SHORTEST
        assert total == pytest.approx(_least_total(misfits, 70, penalty))


def _daily(spark, series):
    first = dt.date(2023, 3, 1)
    rows = [
        (place, first + dt.timedelta(days=day), float(level), float(spread), "complete")
        for place, (levels, spreads) in series.items()
        for day, (level, spread) in enumerate(zip(levels, spreads, strict=True))
    ]
    return spark.createDataFrame(rows, "location_id long, data_date date, avg_temperature double, temperature_std_dev double, data_quality_flag string")


def test_planted_changes_are_found_and_steady_masts_stay_whole(spark):
    random = np.random.default_rng(5)
    series = {}
    for place in range(20):
        series[place] = _weather(random, 360), 3 + random.normal(0, 0.2, 360)
        if place < 10:
            series[place][0][120:] += 8
            series[place][1][240:] += 4
    series[20] = [4.0] * 5, [0.0] * 5
    series[21] = [4.0] * 30, [0.0] * 30
    found = {}
    for row in sensor_regimes(_daily(spark, series)).orderBy("location_id", "regime").collect():
        found.setdefault(row.location_id, []).append(row)
    starts = {place: [(row.start_date - dt.date(2023, 3, 1)).days for row in rows] for place, rows in found.items()}
    assert sum(starts[place] == [0, 120, 240] for place in range(10)) >= 9
    assert sum(starts[place] == [0] for place in range(10, 20)) >= 9
    assert starts[20] == starts[21] == [0] and found[20][0].shift is None and found[20][0].days == 5
    assert all(4 < found[place][1].shift < 12 and found[place][1].regime == 2 for place in range(10))


def test_no_days_give_no_regimes(spark):
    assert sensor_regimes(_daily(spark, {1: ([3.0], [1.0])}).where("false")).isEmpty()
