"""Declared schemas and column lists of the raw table, the staged view and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("observation_date", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("condition", T.StringType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("location_id", T.LongType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location_key", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("climate_zone", T.StringType()),
        T.StructField("station_count", T.IntegerType()),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ZONE_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("min_daily_mean", T.DoubleType()),
        T.StructField("max_daily_mean", T.DoubleType()),
        T.StructField("max_daily_range", T.DoubleType()),
        T.StructField("effective_from", T.DateType()),
    ]
)

STAGED_COLUMNS = [
    "id",
    "location_id",
    "observation_timestamp",
    "temperature_celsius",
    "weather_condition",
    "data_date",
    "record_created_at",
    "observation_hour",
    "day_of_week",
    "temperature_category",
]

DAILY_COLUMNS = [
    "location_id",
    "data_date",
    "min_temperature",
    "max_temperature",
    "avg_temperature",
    "temperature_range",
    "temperature_std_dev",
    "total_observations",
    "unique_hours_observed",
    "predominant_condition",
    "condition_changes",
    "freezing_hours",
    "cold_hours",
    "mild_hours",
    "warm_hours",
    "hot_hours",
    "day_of_week",
    "day_type",
    "daily_temperature_assessment",
    "data_quality_flag",
]

TREND_COLUMNS = [
    "location_id",
    "data_date",
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "predominant_condition",
    "rolling_avg_7day",
    "rolling_min_7day",
    "rolling_max_7day",
    "temp_change_daily",
    "temp_change_weekly",
    "daily_trend",
    "trend_vs_recent_average",
]

SUMMARY_COLUMNS = [
    "location_id",
    "date",
    "avg_temperature",
    "temperature_range",
    "condition",
    "assessment",
    "trend",
    "temp_change",
    "rolling_avg",
    "data_quality",
]

# Reading and daily-mean limits that apply when a location has no climate-zone row.
DEFAULT_MIN_TEMP = -40.0
DEFAULT_MAX_TEMP = 50.0
DEFAULT_MIN_DAILY_MEAN = -30.0
DEFAULT_MAX_DAILY_MEAN = 45.0
DEFAULT_MAX_DAILY_RANGE = 40.0

DAILY_DDL = (
    "location_id bigint, data_date date, min_temperature decimal(5,2), max_temperature decimal(5,2), "
    "avg_temperature decimal(6,2), temperature_range decimal(6,2), temperature_std_dev decimal(6,2), "
    "total_observations bigint, unique_hours_observed bigint, predominant_condition string, "
    "condition_changes bigint, freezing_hours bigint, cold_hours bigint, mild_hours bigint, "
    "warm_hours bigint, hot_hours bigint, day_of_week int, day_type string, "
    "daily_temperature_assessment string, data_quality_flag string"
)

TREND_DDL = (
    "location_id bigint, data_date date, avg_temperature decimal(6,2), min_temperature decimal(5,2), "
    "max_temperature decimal(5,2), predominant_condition string, rolling_avg_7day decimal(6,2), "
    "rolling_min_7day decimal(6,2), rolling_max_7day decimal(6,2), temp_change_daily decimal(6,2), "
    "temp_change_weekly decimal(6,2), daily_trend string, trend_vs_recent_average string"
)
