"""Small hand-made inputs. The rows are made up for the tests; they pin edge cases of the
staging, daily, trend, check and summary rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meteoflux.schemas import LOCATION_SCHEMA, RAW_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# (id, observation_date, temperature, condition, fetch_date) of 2024, created_at NULL, location 1.
EDGE_ROWS = [
    (1, "2024-01-06 22:00", -0.004, " Snow ", "2024-01-07"),
    (2, "2024-01-06 23:00", 0.0, "Snow", "2024-01-07"),
    (3, "2024-01-07 00:00", 10.0, "Cloudy", "2024-01-07"),
    (4, "2024-01-07 00:30", 10.004, "Cloudy", "2024-01-07"),
    (5, "2024-01-07 01:00", 20.0, None, "2024-01-07"),
    (6, "2024-01-07 02:00", 30.0, "Sunny", "2024-01-07"),
    (7, "2024-01-07 03:00", 30.01, None, "2024-01-07"),
    (8, "2024-01-07 04:00", 50.0, None, "2024-01-07"),
    (9, "2024-01-07 05:00", -40.0, "", "2024-01-07"),
    (10, "2024-01-07 06:00", 50.004, "Sunny", "2024-01-07"),
    (11, "2024-01-07 07:00", None, "Sunny", "2024-01-07"),
    (12, None, 1.0, "Sunny", "2024-01-07"),
    (13, "2024-01-07 08:00", 1000.0, "Sunny", None),
    (None, "2024-01-08 00:00", 5.0, None, "2024-01-08"),
    (15, "2024-01-09 00:00", 10.0, "Rain", "2024-01-09"),
    (15, "2024-01-09 00:00", 10.0, "Rain", "2024-01-09"),
    (17, "2024-01-09 01:00", 10.0, "Fog", "2024-01-09"),
    (18, "2024-01-09 02:00", 10.01, "Rain", "2024-01-09"),
    (19, "2024-01-10 00:00", -1.0, "fog", "2024-01-10"),
    (20, "2024-01-10 01:00", -1.01, "Snow", "2024-01-10"),
]


def raw_rows(spark: SparkSession, rows=EDGE_ROWS, location_id: int = 1, created_at=None) -> DataFrame:
    data = [
        (
            i,
            None if o is None else ts(o),
            t,
            c,
            None if f is None else d(f),
            created_at,
            location_id,
        )
        for i, o, t, c, f in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def locations(spark: SparkSession, ids=(1,), zone="TEMPERATE") -> DataFrame:
    data = [
        (i, f"k{i}", f"City {i}", "XA", 50.0 + i, 14.0, 200, "UTC+01:00", zone, 1, d("2020-01-01"), None,
         ts("2024-01-01 00:00"))
        for i in ids
    ]
    return spark.createDataFrame(data, LOCATION_SCHEMA)


DAILY_SCHEMA = (
    "location_id bigint, data_date date, avg_temperature decimal(6,2), min_temperature decimal(5,2), "
    "max_temperature decimal(5,2), predominant_condition string, data_quality_flag string, "
    "daily_temperature_assessment string"
)

# Trend input: (date, mean, flag); min = mean - 2 and max = mean + 3. No row for 01-09.
TREND_DAYS = [
    ("2024-01-01", "10.00", "complete"),
    ("2024-01-02", "13.00", "complete"),
    ("2024-01-03", "16.01", "complete"),
    ("2024-01-04", "40.00", "incomplete"),
    ("2024-01-05", "13.01", "good"),
    ("2024-01-06", "10.00", "complete"),
    ("2024-01-07", "10.00", "complete"),
    ("2024-01-08", "14.34", "complete"),
    ("2024-01-10", "20.00", "complete"),
    ("2024-01-11", "5.00", "complete"),
    ("2024-01-12", "9.73", "complete"),
    ("2024-01-13", "40.00", "incomplete"),
]


def daily_rows(spark: SparkSession, days=TREND_DAYS, location_id: int = 1) -> DataFrame:
    data = [
        (location_id, d(day), Decimal(m), Decimal(m) - 2, Decimal(m) + 3, "Cloudy", flag, "cold")
        for day, m, flag in days
    ]
    return spark.createDataFrame(data, DAILY_SCHEMA)
