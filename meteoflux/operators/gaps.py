"""Temperatures for the long gaps of a location's hourly series.

What a location usually has at that hour and time of year is learned from its own readings; the gap
then takes over how far the days around it were from usual.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.operators.readings import gap_fill_hourly

HIDDEN_FROM = dt.date(2023, 1, 1)
HIDDEN_EVERY = 10  # days


def _cycles(hours: np.ndarray) -> np.ndarray:
    """The daily and yearly cycle as smooth waves, the daily one changing its shape over the year."""
    day, year = 2 * np.pi * hours / 24, 2 * np.pi * hours / (24 * 365.25)
    waves = [wave(turns * day) for turns in (1, 2, 3) for wave in (np.cos, np.sin)]
    seasons = [np.cos(year), np.sin(year)]
    return np.stack([*seasons, np.cos(2 * year), np.sin(2 * year), *waves, *(wave * season for wave in waves for season in seasons)], axis=1)


def fill_hours(hours: np.ndarray, temperatures: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Temperatures at the wanted hours, from those at other hours (both in hours since any midnight).

    The usual cycle is a ridge regression around the mean, so that a short history gives a flat one. Its
    error is averaged by day and carried over in a straight line from day to day.
    """
    level = temperatures.mean()
    cycles = _cycles(hours)
    weights = np.linalg.solve(cycles.T @ cycles + np.eye(cycles.shape[1]), cycles.T @ (temperatures - level))
    errors = temperatures - level - cycles @ weights
    _, day = np.unique(hours // 24, return_inverse=True)
    count = np.bincount(day)
    carried = np.interp(wanted, np.bincount(day, hours) / count, np.bincount(day, errors) / count)
    return level + _cycles(wanted) @ weights + carried


def _filled(rows: pd.DataFrame) -> pd.DataFrame:
    """Both kinds of rows of one location, from its readings; its hours are bounded by the calendar."""
    read = rows["kind"] == "reading"
    hourly, wanted = rows[read].sort_values("hour"), rows[~read]
    hours, temperatures, known = hourly["hour"].to_numpy(float), hourly["actual"].to_numpy(float), ~hourly["hidden"].to_numpy(bool)
    at, test = wanted["hour"].to_numpy(float), (wanted["kind"] == "test").to_numpy()
    line, filled = np.full(len(wanted), np.nan), np.zeros(len(wanted))
    if test.any():
        line[test] = np.interp(at[test], hours[known], temperatures[known])
        filled[test] = fill_hours(hours[known], temperatures[known], at[test])
    if not test.all():
        filled[~test] = fill_hours(hours, temperatures, at[~test])
    return wanted[["location_id", "hour_start", "kind", "actual"]].assign(straight_line=line, filled=filled)


def fill_long_gaps(hourly: DataFrame) -> DataFrame:
    """Fill the hours that gap_fill_hourly leaves open, and show how well that works on hidden dates.

    hourly has one mean_temperature per location and hour. Rows of kind 'gap' are the open hours. Rows
    of kind 'test' are the observed hours of every tenth date, filled as if none of these dates had been
    observed, next to the actual value and a straight line between the nearest other dates.
    """
    hour = F.timestamp_diff("HOUR", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("hour_start"))
    hidden = F.date_diff(F.col("hour_start").cast("date"), F.lit(HIDDEN_FROM)) % HIDDEN_EVERY == 0
    columns = ["location_id", "hour_start", hour.alias("hour"), hidden.alias("hidden")]
    known = hourly.select(*columns, F.col("mean_temperature").cast("double").alias("actual"), F.lit("reading").alias("kind"))
    location, other = Window.partitionBy("location_id"), F.when(~F.col("hidden"), F.col("hour"))
    framed = known.withColumn("first", F.min(other).over(location)).withColumn("last", F.max(other).over(location))
    tests = framed.where("hidden AND hour > first AND hour < last").select(*known.columns[:-1], F.lit("test").alias("kind"))
    gaps = gap_fill_hourly(hourly).where("source = 'missing'")
    gaps = gaps.select(*columns, F.lit(None).cast("double").alias("actual"), F.lit("gap").alias("kind"))
    schema = "location_id long, hour_start timestamp_ntz, kind string, actual double, straight_line double, filled double"
    filled = known.union(tests).union(gaps).groupBy("location_id").applyInPandas(_filled, schema)
    number = lambda name: F.when(~F.isnan(name), F.col(name)).alias(name)  # rows without a value come back as NaN
    return filled.select("location_id", "hour_start", "kind", number("actual"), number("straight_line"), "filled")
