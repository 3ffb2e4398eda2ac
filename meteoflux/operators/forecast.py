"""Next-day mean temperature forecast per location.

Model: each location's seasonal baseline is a least-squares fit of its training-period daily
means on the annual cycle (constant, two harmonics), one small fit per location in a grouped
pandas function (a group is one location's training days, bounded by the calendar). The
forecast for day d is the baseline of d plus a linear function, fit by MLlib over all
locations, of the previous calendar day's anomalies (its mean, minimum and maximum minus its
baseline): day-to-day weather anomalies persist but decay, so the model shrinks yesterday's
anomaly toward the seasonal norm instead of repeating yesterday as persistence does.

Only rows dated before day d feed its features, and the baselines use training rows only.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.trends import quality_days

ORIGIN = dt.date(2023, 1, 1)
YEAR = 365.25
HARMONICS = ("h0", "s1", "c1", "s2", "c2")
FEATURES = ["a_mean", "a_min", "a_max"]


def _day_number(col: str) -> Column:
    return F.datediff(F.col(col), F.lit(ORIGIN)).cast("double")


def _baseline(t: Column) -> Column:
    w = F.lit(2 * math.pi / YEAR) * t
    return (
        F.col("h0")
        + F.col("s1") * F.sin(w)
        + F.col("c1") * F.cos(w)
        + F.col("s2") * F.sin(2 * w)
        + F.col("c2") * F.cos(2 * w)
    )


def _fit_baseline_fn(min_rows: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=["location_id", *HARMONICS])
        t = pdf["t"].to_numpy(dtype="float64")
        w = 2 * np.pi * t / YEAR
        x = np.column_stack([np.ones_like(t), np.sin(w), np.cos(w), np.sin(2 * w), np.cos(2 * w)])
        coef, *_ = np.linalg.lstsq(x, pdf["y"].to_numpy(dtype="float64"), rcond=None)
        return pd.DataFrame([[int(pdf["location_id"].iloc[0]), *coef.tolist()]], columns=["location_id", *HARMONICS])

    return fit


def seasonal_baselines(q: DataFrame, split_date: dt.date, min_rows: int = 60) -> DataFrame:
    """Per-location harmonic coefficients fit on quality days before split_date."""
    train = q.where(F.col("data_date") < F.lit(split_date)).select(
        "location_id", _day_number("data_date").alias("t"), F.col("avg_temperature").cast("double").alias("y")
    )
    schema = "location_id bigint, " + ", ".join(f"{h} double" for h in HARMONICS)
    return train.groupBy("location_id").applyInPandas(_fit_baseline_fn(min_rows), schema)


def forecast_features(daily: DataFrame, split_date: dt.date) -> DataFrame:
    """One row per quality day whose previous calendar day is a quality day, with features."""
    q = quality_days(daily)
    prev = q.select(
        "location_id",
        F.date_add("data_date", 1).alias("data_date"),
        F.col("avg_temperature").cast("double").alias("persistence_avg"),
        F.col("min_temperature").cast("double").alias("_pmin"),
        F.col("max_temperature").cast("double").alias("_pmax"),
    )
    rows = q.select(
        "location_id", "data_date", F.col("avg_temperature").cast("double").alias("actual_avg")
    ).join(prev, ["location_id", "data_date"])
    t = _day_number("data_date")
    with_base = rows.join(seasonal_baselines(q, split_date), "location_id", "left")
    has = F.col("h0").isNotNull()
    # Without a baseline (too little training history) yesterday's mean stands in for it.
    base_today = F.when(has, _baseline(t)).otherwise(F.col("persistence_avg"))
    base_prev = F.when(has, _baseline(t - 1)).otherwise(F.col("persistence_avg"))
    return with_base.select(
        "location_id",
        "data_date",
        "actual_avg",
        "persistence_avg",
        base_today.alias("baseline"),
        (F.col("persistence_avg") - base_prev).alias("a_mean"),
        (F.col("_pmin") - base_prev).alias("a_min"),
        (F.col("_pmax") - base_prev).alias("a_max"),
    )


def forecast_next_day_mean(daily: DataFrame, split_date: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Predictions for quality days on or after split_date whose previous calendar day is a quality day."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        forecast_features(daily, split_date).withColumn(
            "anomaly", F.col("actual_avg") - F.col("baseline")
        )
    )
    train = feats.where(F.col("data_date") < F.lit(split_date))
    test = feats.where(F.col("data_date") >= F.lit(split_date))
    model = LinearRegression(featuresCol="features", labelCol="anomaly", regParam=0.0).fit(train)
    return model.transform(test).select(
        "location_id",
        "data_date",
        "actual_avg",
        "persistence_avg",
        (F.col("baseline") + F.col("prediction")).alias("predicted_avg"),
    )
