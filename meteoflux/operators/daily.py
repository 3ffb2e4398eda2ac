"""Daily mart: one row per (location_id, data_date) with exact statistics and labels.

Plan shape: one aggregation with a map-side partial combine and a single hash exchange on
(location_id, data_date). The mean and deviation are carried as integer sums of cents and
squared cents (see meteoflux.functions.exact); the distinct hours as a bit mask OR-ed over the
rows (no Expand, no second shuffle as COUNT(DISTINCT) would need); the predominant condition
and the number of distinct conditions as a per-day count map and set. A day is bounded by the
calendar, so a location that holds a third of all readings still spreads over one group per
day, and partial aggregation shrinks it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.functions import (
    cents,
    completeness_flag,
    daily_assessment,
    day_type,
    exact_mean,
    sunday_zero_weekday,
    with_exact_stddev,
)
from meteoflux.schemas import DAILY_COLUMNS

CATEGORIES = ("freezing", "cold", "mild", "warm", "hot")


def hour_bit(hour_col: str) -> Column:
    """The bit 2^hour as a long, so that OR-ing them gives the set of observed hours."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), {hour_col})")


def daily_aggregates(temp: str = "temperature_celsius") -> list[Column]:
    """Aggregates of one day, as named partial columns consumed by finish_daily."""
    c = cents(temp)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(c).alias("s"),
        F.sum(c * c).alias("q"),
        F.min(temp).alias("min_temperature"),
        F.max(temp).alias("max_temperature"),
        F.bit_or(hour_bit("observation_hour")).alias("hours"),
        # Most frequent non-NULL condition; deterministic mode breaks ties to the lowest text.
        F.mode("weather_condition", True).alias("predominant_condition"),
        F.size(F.collect_set("weather_condition")).cast("long").alias("condition_changes"),
        *[
            F.count_if(F.col("temperature_category") == cat).alias(f"{cat}_hours")
            for cat in CATEGORIES
        ],
    ]


def finish_daily(agg: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Turn the named aggregates into the daily mart's columns and labels.

    Mean, deviation and hour count are computed in their own projections and the labels read
    those columns, so no exact-arithmetic expression is evaluated twice per row.
    """
    stats = with_exact_stddev(
        agg.withColumn("avg_temperature", exact_mean("s", "n"))
        .withColumn("unique_hours_observed", F.bit_count("hours").cast("long"))
        .withColumn("day_of_week", sunday_zero_weekday("data_date")),
        "s",
        "q",
        "n",
        "temperature_std_dev",
    )
    return stats.select(
        *keys,
        "data_date",
        "min_temperature",
        "max_temperature",
        "avg_temperature",
        (F.col("max_temperature") - F.col("min_temperature"))
        .cast("decimal(6,2)")
        .alias("temperature_range"),
        "temperature_std_dev",
        F.col("n").alias("total_observations"),
        "unique_hours_observed",
        "predominant_condition",
        "condition_changes",
        *[f"{cat}_hours" for cat in CATEGORIES],
        "day_of_week",
        day_type("day_of_week").alias("day_type"),
        daily_assessment("avg_temperature").alias("daily_temperature_assessment"),
        completeness_flag("unique_hours_observed").alias("data_quality_flag"),
    )


def daily_summary(staged: DataFrame, keys: tuple[str, ...] = ("location_id",)) -> DataFrame:
    """Roll staged readings up to one row per (keys, data_date); repeats are counted."""
    return finish_daily(staged.groupBy(*keys, "data_date").agg(*daily_aggregates()), keys)


__all__ = ["CATEGORIES", "DAILY_COLUMNS", "daily_summary", "finish_daily", "hour_bit"]


# Reference SQL (DuckDB), used by the tests. Means and deviations are exact integer arithmetic
# on cents (HUGEINT), rounded once half away from zero; the mode is the highest count with
# ties to the lowest text in binary order.
DAILY_ROWS_CTE = """
cnd AS (
    SELECT location_id, data_date, weather_condition, count(*) AS k
    FROM stg WHERE weather_condition IS NOT NULL
    GROUP BY ALL
),
mode_pick AS (
    SELECT location_id, data_date, weather_condition AS predominant_condition
    FROM (SELECT *, row_number() OVER (PARTITION BY location_id, data_date
                                       ORDER BY k DESC, weather_condition) AS rn FROM cnd)
    WHERE rn = 1
),
agg AS (
    SELECT location_id, data_date,
           min(temperature_celsius) AS min_temperature,
           max(temperature_celsius) AS max_temperature,
           count(*)::HUGEINT AS n,
           sum(CAST(temperature_celsius * 100 AS BIGINT))::HUGEINT AS s,
           sum(CAST(temperature_celsius * 100 AS BIGINT)::HUGEINT
               * CAST(temperature_celsius * 100 AS BIGINT)::HUGEINT) AS q,
           count(DISTINCT observation_hour) AS unique_hours_observed,
           count(DISTINCT weather_condition) AS condition_changes,
           count(*) FILTER (WHERE temperature_category = 'freezing') AS freezing_hours,
           count(*) FILTER (WHERE temperature_category = 'cold') AS cold_hours,
           count(*) FILTER (WHERE temperature_category = 'mild') AS mild_hours,
           count(*) FILTER (WHERE temperature_category = 'warm') AS warm_hours,
           count(*) FILTER (WHERE temperature_category = 'hot') AS hot_hours
    FROM stg GROUP BY location_id, data_date
),
moments AS (
    SELECT *,
           sign(s) * ((2 * abs(s) + n) // (2 * n)) AS mean_cents,
           CASE WHEN n > 1 THEN (4 * (n * q - s * s)) // (n * (n - 1)) END AS x4
    FROM agg
),
roots AS (
    SELECT *, CAST(floor(sqrt(CAST(x4 AS DOUBLE))) AS HUGEINT) AS r0 FROM moments
),
daily AS (
    SELECT a.location_id, a.data_date, a.min_temperature, a.max_temperature,
           CAST(CAST(mean_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS avg_temperature,
           CAST(a.max_temperature - a.min_temperature AS DECIMAL(6,2)) AS temperature_range,
           CAST(CAST((CASE WHEN r0 * r0 > x4 THEN r0 - 1
                           WHEN (r0 + 1) * (r0 + 1) <= x4 THEN r0 + 1 ELSE r0 END + 1) // 2
                     AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS temperature_std_dev,
           CAST(n AS BIGINT) AS total_observations,
           unique_hours_observed, m.predominant_condition, condition_changes,
           freezing_hours, cold_hours, mild_hours, warm_hours, hot_hours,
           CAST(dayofweek(a.data_date) AS INTEGER) AS day_of_week,
           CASE WHEN dayofweek(a.data_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
           CASE WHEN CAST(CAST(mean_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) < 5 THEN 'very_cold'
                WHEN CAST(CAST(mean_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) <= 15 THEN 'cold'
                WHEN CAST(CAST(mean_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) <= 25 THEN 'comfortable'
                WHEN CAST(CAST(mean_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) <= 30 THEN 'warm'
                ELSE 'hot' END AS daily_temperature_assessment,
           CASE WHEN unique_hours_observed >= 20 THEN 'complete'
                WHEN unique_hours_observed >= 12 THEN 'good' ELSE 'incomplete' END AS data_quality_flag
    FROM roots a
    LEFT JOIN mode_pick m USING (location_id, data_date)
)"""


def daily_rows_sql() -> str:
    from meteoflux.operators.staging import STAGED_ROWS_CTE

    return f"WITH {STAGED_ROWS_CTE}, {DAILY_ROWS_CTE}"


DAILY_SUMMARY_SQL = daily_rows_sql() + " SELECT * FROM daily"
