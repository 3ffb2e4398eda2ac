"""Periods over which an unattended sensor kept its character.

A sensor that is moved, swapped or recalibrated reads higher or lower from one day to the next; a radiation
shield that fails widens the swing within each day. The weather itself changes slowly and remembers the day
before, which a period's fit allows for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.trends import quality_days

SHORTEST = 7  # days in a regime
MEMORY = 0.98  # share of a departure from the level that lasts until the next day; seasons pass for slow departures


class Misfit:
    """Squared misfit of a steady level to any stretch of a series, in units of its noise.

    What is left of the previous day's departure is taken off first. With such a memory the first row of
    a stretch counts nothing, as nothing is known before it. Running sums give each stretch in constant
    time.
    """

    def __init__(self, days: np.ndarray, values: np.ndarray, memory: float) -> None:
        kept = memory ** np.diff(days)
        steps = np.abs(np.diff(values)) / np.sqrt(2 * (1 - kept))
        noise = max(1.4826 * float(np.median(steps)), 1e-3) if len(steps) else 1.0
        value, one = values / noise, np.ones(len(values))
        for column in (value, one):
            column[1:] = (column[1:] - kept * column[:-1]) / np.sqrt(1 - kept**2)
        self.skipped = int(memory > 0)
        self.sums = np.concatenate([np.zeros((3, 1)), np.cumsum([value**2, value * one, one**2], axis=1)], axis=1)

    def of(self, starts: np.ndarray, end: int) -> np.ndarray:
        """Misfit of rows start to end, end excluded, for each start; a stretch has two rows at least."""
        squares, products, ones = self.sums[:, end, None] - self.sums[:, starts + self.skipped]
        return np.maximum(squares - products**2 / ones, 0)


def regime_starts(misfits: list[Misfit], rows: int, penalty: float, shortest: int = SHORTEST) -> list[int]:
    """First rows of the regimes whose misfits, plus `penalty` for each regime, add up to the least.

    This is exact: a start is given up only when a later one is at least as good for all ends to come.
    """
    best, previous = np.full(rows + 1, np.inf), np.zeros(rows + 1, np.int64)
    best[0] = 0
    starts, given_up = np.zeros(0, np.int64), np.zeros(0)  # from which end on a start is given up
    for end in range(shortest, rows + 1):
        if np.isfinite(best[end - shortest]):
            starts, given_up = np.append(starts, end - shortest), np.append(given_up, np.inf)
        starts, given_up = starts[given_up > end], given_up[given_up > end]
        total = best[starts] + sum(misfit.of(starts, end) for misfit in misfits)
        least = int(np.argmin(total))
        best[end], previous[end] = total[least] + penalty, starts[least]
        # The start at `end` itself can take over once a regime of the shortest length fits behind it.
        given_up = np.where(total >= best[end], np.minimum(given_up, end + shortest), given_up)
    found, end = [], rows
    while end > 0:
        end = int(previous[end])
        found.append(end)
    return found[::-1]


def _regimes(daily: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Regimes of one location, whose days are bounded by the calendar."""
    daily = daily.sort_values("day", ignore_index=True)
    days, level, spread = (daily[name].to_numpy(float) for name in ("day", "level", "spread"))
    starts = [0]
    if len(daily) >= 2 * SHORTEST:
        misfits = [Misfit(days, level, MEMORY), Misfit(days, spread, 0.0)]
        starts = regime_starts(misfits, len(daily), penalty * np.log(len(daily)))
    found = []
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(daily)], strict=True)):
        after, before = slice(start, start + SHORTEST), slice(start - SHORTEST, start)
        shift = level[after].mean() - level[before].mean() if number else None
        ratio = max(spread[after].mean(), 0.1) / max(spread[before].mean(), 0.1) if number else None
        dates = daily["data_date"].iloc[start], daily["data_date"].iloc[end - 1]
        found.append((daily["location_id"].iloc[0], number + 1, *dates, end - start, level[start:end].mean(), spread[start:end].mean(), shift, ratio))
    return pd.DataFrame(found, columns=["location_id", "regime", "start_date", "end_date", "days", "mean_temperature", "mean_spread", "shift", "spread_ratio"])


def sensor_regimes(daily: DataFrame, penalty: float = 4.0) -> DataFrame:
    """Split each location's complete and good days into regimes of steady level and daily spread.

    `penalty`, times the logarithm of the number of days, is the misfit that one more regime has to
    save. `shift` and `spread_ratio` compare the first week of a regime with the week before it and are
    null for the first. Fewer than two weeks of days are one regime; locations without any have none.
    """
    days = quality_days(daily).select(
        "location_id",
        "data_date",
        F.unix_date("data_date").alias("day"),
        F.col("avg_temperature").cast("double").alias("level"),
        F.col("temperature_std_dev").cast("double").alias("spread"),
    )
    schema = (
        "location_id long, regime int, start_date date, end_date date, days int, "
        "mean_temperature double, mean_spread double, shift double, spread_ratio double"
    )
    found = days.groupBy("location_id").applyInPandas(lambda rows: _regimes(rows, penalty), schema)
    return found.withColumns({name: F.when(~F.isnan(name), F.col(name)) for name in ("shift", "spread_ratio")})
