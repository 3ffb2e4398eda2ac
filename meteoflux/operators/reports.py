"""Reports over the marts: the per-location business summary, recent trends and the
distribution of daily assessments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.trends import as_date


def latest_per_key(df: DataFrame, keys: tuple[str, ...], order: str, fields: list[str]) -> DataFrame:
    """Fields of the row with the greatest `order` per key, as a map-side combinable aggregate."""
    picked = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


def format_range(lo: Column, hi: Column) -> Column:
    """Text such as '-1.50°C to 4.00°C' from two two-place decimals."""
    return F.concat(lo.cast("string"), F.lit("°C to "), hi.cast("string"), F.lit("°C"))


def business_summary(
    daily: DataFrame, trends: DataFrame, keys: tuple[str, ...] = ("location_id",)
) -> DataFrame:
    """Pair each location's latest daily row with its latest trend row (chosen independently)."""
    day = latest_per_key(
        daily,
        keys,
        "data_date",
        [
            "data_date",
            "avg_temperature",
            "min_temperature",
            "max_temperature",
            "predominant_condition",
            "daily_temperature_assessment",
            "data_quality_flag",
        ],
    )
    trend = latest_per_key(
        trends, keys, "data_date", ["daily_trend", "temp_change_daily", "rolling_avg_7day"]
    )
    rolling = F.col("rolling_avg_7day")
    return day.join(trend, list(keys), "left").select(
        *keys,
        F.date_format("data_date", "yyyy-MM-dd").alias("date"),
        F.col("avg_temperature").cast("double").alias("avg_temperature"),
        format_range(F.col("min_temperature"), F.col("max_temperature")).alias("temperature_range"),
        F.col("predominant_condition").alias("condition"),
        F.col("daily_temperature_assessment").alias("assessment"),
        F.coalesce(F.col("daily_trend"), F.lit("unknown")).alias("trend"),
        F.coalesce(F.col("temp_change_daily").cast("double"), F.lit(0.0)).alias("temp_change"),
        F.when(rolling.isNotNull() & (rolling != 0), rolling.cast("double")).alias("rolling_avg"),
        F.col("data_quality_flag").alias("data_quality"),
    )


def report_recent_trends(
    trends: DataFrame, as_of: dt.date | str | Column | None = None, days: int = 30
) -> DataFrame:
    """Trend rows of the last `days` days (inclusive), oldest first per location."""
    return (
        trends.where(F.col("data_date") >= F.date_sub(as_date(as_of), days))
        .select("location_id", "data_date", "avg_temperature", "rolling_avg_7day", "daily_trend")
        .orderBy("location_id", "data_date")
    )


def report_distribution(daily: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Days and mean daily mean per assessment over the last calendar year, incomplete days included."""
    recent = daily.where(F.col("data_date") >= F.add_months(as_date(as_of), -12))
    return recent.groupBy("location_id", "daily_temperature_assessment").agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("avg_temperature") / F.count("avg_temperature")).cast("double").alias("avg_temp"),
    )


__all__ = ["business_summary", "format_range", "latest_per_key", "report_distribution", "report_recent_trends"]


# Reference SQL (DuckDB), for the tests; the dates are the jobs' defaults.
def _trends_prefix() -> str:
    from meteoflux.operators.trends import trends_sql

    return trends_sql("2025-01-01")


BUSINESS_SUMMARY_SQL = _trends_prefix() + """
, last_day AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY data_date DESC) rn
                   FROM daily) WHERE rn = 1
), last_trend AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY data_date DESC) rn
                   FROM trends) WHERE rn = 1
)
SELECT d.location_id,
       strftime(d.data_date, '%Y-%m-%d') AS date,
       CAST(d.avg_temperature AS DOUBLE) AS avg_temperature,
       CAST(d.min_temperature AS VARCHAR) || '°C to ' || CAST(d.max_temperature AS VARCHAR) || '°C'
           AS temperature_range,
       d.predominant_condition AS condition,
       d.daily_temperature_assessment AS assessment,
       coalesce(t.daily_trend, 'unknown') AS trend,
       coalesce(CAST(t.temp_change_daily AS DOUBLE), 0.0) AS temp_change,
       CASE WHEN t.rolling_avg_7day <> 0 THEN CAST(t.rolling_avg_7day AS DOUBLE) END AS rolling_avg,
       d.data_quality_flag AS data_quality
FROM last_day d LEFT JOIN last_trend t USING (location_id)
"""

RECENT_TRENDS_SQL = _trends_prefix() + """
SELECT location_id, data_date, avg_temperature, rolling_avg_7day, daily_trend
FROM trends WHERE data_date >= DATE '2025-01-01' - INTERVAL 30 DAY
"""

ASSESSMENT_DISTRIBUTION_SQL = _trends_prefix() + """
SELECT location_id, daily_temperature_assessment, count(*) AS days,
       CAST(sum(avg_temperature) AS DOUBLE) / count(*) AS avg_temp
FROM daily WHERE data_date >= DATE '2025-01-01' - INTERVAL 1 YEAR
GROUP BY ALL
"""
