"""Staging: filter, cast and label raw readings; the rejected rows with their reasons.

Staging is a narrow transformation (filter + project): no shuffle, and the NULL and range
predicates reach the parquet scan as pushed filters. The range test reads the raw double and
runs before the cast to decimal(5,2), so an overflowing sentinel such as 9999 never reaches the
cast (ANSI mode would raise on it) and NaN fails the test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.functions import strip_spaces, sunday_zero_weekday, temperature_category, zone_key
from meteoflux.schemas import DEFAULT_MAX_TEMP, DEFAULT_MIN_TEMP, RAW_COLUMNS, STAGED_COLUMNS


def required_present() -> Column:
    """A reading, an observation time and a fetch date are all present."""
    return (
        F.col("temperature").isNotNull()
        & F.col("observation_date").isNotNull()
        & F.col("fetch_date").isNotNull()
    )


def in_range(lo: Column | float, hi: Column | float) -> Column:
    """Raw temperature within [lo, hi]; NaN is outside."""
    t = F.col("temperature")
    return ~F.isnan(t) & (t >= lo) & (t <= hi)


def staged_projection() -> list[Column]:
    """The staged columns computed from a raw row that passed the filters."""
    return [
        F.col("id"),
        F.col("location_id"),
        F.col("observation_date").alias("observation_timestamp"),
        F.col("temperature").cast("decimal(5,2)").alias("temperature_celsius"),
        strip_spaces("condition").alias("weather_condition"),
        F.col("fetch_date").alias("data_date"),
        F.col("created_at").alias("record_created_at"),
        F.hour("observation_date").cast("int").alias("observation_hour"),
        sunday_zero_weekday("fetch_date").alias("day_of_week"),
        temperature_category("temperature").alias("temperature_category"),
    ]


def stage_observations(
    raw: DataFrame, min_temp: float = DEFAULT_MIN_TEMP, max_temp: float = DEFAULT_MAX_TEMP
) -> DataFrame:
    """Clean, cast and label raw readings. Repeats are kept; NULL id and condition survive."""
    return raw.where(required_present() & in_range(F.lit(min_temp), F.lit(max_temp))).select(
        *staged_projection()
    )


def rejection_reason(lo: Column | float, hi: Column | float) -> Column:
    """First failing staging rule of a raw row, NULL when it passes."""
    return (
        F.when(F.col("temperature").isNull(), "null_temperature")
        .when(F.col("observation_date").isNull(), "null_observation_date")
        .when(F.col("fetch_date").isNull(), "null_fetch_date")
        .when(~in_range(lo, hi), "out_of_range")
    )


def quarantine_rejected_rows(
    raw: DataFrame, min_temp: float = DEFAULT_MIN_TEMP, max_temp: float = DEFAULT_MAX_TEMP
) -> DataFrame:
    """Raw rows that staging drops, unchanged, each with the first rule it breaks."""
    return (
        raw.select(*RAW_COLUMNS, rejection_reason(F.lit(min_temp), F.lit(max_temp)).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def location_limits(
    locations: DataFrame,
    zone_limits: DataFrame,
    columns: tuple[str, ...] = ("min_temp", "max_temp"),
) -> DataFrame:
    """One row per registered location with its zone code and limit columns (NULL without a zone)."""
    from meteoflux.operators.joins import bounded_broadcast

    zones = zone_limits.select(F.col("zone_code"), *[F.col(c) for c in columns])
    # One row per climate zone: broadcast after the row-bound check.
    return locations.select("location_id", zone_key("climate_zone").alias("_zone")).join(
        bounded_broadcast(zones), F.col("_zone") == F.col("zone_code"), "left"
    ).drop("_zone")


def stage_regional_limits(
    raw: DataFrame,
    locations: DataFrame,
    zone_limits: DataFrame,
    default_min: float = DEFAULT_MIN_TEMP,
    default_max: float = DEFAULT_MAX_TEMP,
) -> DataFrame:
    """Staging with each location's climate-zone reading limits instead of one global range.

    The register has one row per location and grows with the number of locations, so its
    limits are broadcast only below a checked row bound (meteoflux.operators.joins); beyond it
    the join shuffles and adaptive execution splits a dominant location's rows.
    """
    from meteoflux.operators.joins import join_small

    limits = location_limits(locations, zone_limits)
    lo = F.coalesce(F.col("min_temp"), F.lit(default_min))
    hi = F.coalesce(F.col("max_temp"), F.lit(default_max))
    joined = join_small(raw.where(required_present()), limits, "location_id", "left")
    return joined.where(in_range(lo, hi)).select(*staged_projection(), F.col("zone_code"))


__all__ = [
    "STAGED_COLUMNS",
    "quarantine_rejected_rows",
    "rejection_reason",
    "stage_observations",
    "stage_regional_limits",
]


# Reference SQL (DuckDB) over the raw table, used by the tests to check the operators above.
# Doubles are rounded to decimal through their shortest text form, as Spark's cast does.
STAGED_ROWS_CTE = """
stg AS (
    SELECT id, location_id,
           observation_date AS observation_timestamp,
           CAST(CAST(temperature AS VARCHAR) AS DECIMAL(5,2)) AS temperature_celsius,
           trim(condition, ' ') AS weather_condition,
           fetch_date AS data_date,
           created_at AS record_created_at,
           CAST(hour(observation_date) AS INTEGER) AS observation_hour,
           CAST(dayofweek(fetch_date) AS INTEGER) AS day_of_week,
           CASE WHEN temperature < 0 THEN 'freezing'
                WHEN temperature <= 10 THEN 'cold'
                WHEN temperature <= 20 THEN 'mild'
                WHEN temperature <= 30 THEN 'warm'
                ELSE 'hot' END AS temperature_category
    FROM historical_weather_data
    WHERE temperature IS NOT NULL AND observation_date IS NOT NULL AND fetch_date IS NOT NULL
      AND NOT isnan(temperature) AND temperature BETWEEN -40 AND 50
)"""

STAGED_ROWS_SQL = f"WITH {STAGED_ROWS_CTE} SELECT * FROM stg"

QUARANTINED_ROWS_SQL = """
SELECT *, CASE WHEN temperature IS NULL THEN 'null_temperature'
               WHEN observation_date IS NULL THEN 'null_observation_date'
               WHEN fetch_date IS NULL THEN 'null_fetch_date'
               ELSE 'out_of_range' END AS reason
FROM historical_weather_data
WHERE temperature IS NULL OR observation_date IS NULL OR fetch_date IS NULL
   OR isnan(temperature) OR temperature < -40 OR temperature > 50
"""

REGIONALLY_STAGED_ROWS_SQL = """
WITH lim AS (
    SELECT l.location_id, z.zone_code, z.min_temp, z.max_temp
    FROM weather_locations l
    LEFT JOIN climate_zone_limits z
      ON z.zone_code = upper(regexp_replace(l.climate_zone, '^\\s+|\\s+$', '', 'g'))
)
SELECT r.id, r.location_id,
       r.observation_date AS observation_timestamp,
       CAST(CAST(r.temperature AS VARCHAR) AS DECIMAL(5,2)) AS temperature_celsius,
       trim(r.condition, ' ') AS weather_condition,
       r.fetch_date AS data_date,
       r.created_at AS record_created_at,
       CAST(hour(r.observation_date) AS INTEGER) AS observation_hour,
       CAST(dayofweek(r.fetch_date) AS INTEGER) AS day_of_week,
       CASE WHEN r.temperature < 0 THEN 'freezing' WHEN r.temperature <= 10 THEN 'cold'
            WHEN r.temperature <= 20 THEN 'mild' WHEN r.temperature <= 30 THEN 'warm'
            ELSE 'hot' END AS temperature_category,
       lim.zone_code
FROM historical_weather_data r
LEFT JOIN lim ON lim.location_id = r.location_id
WHERE r.temperature IS NOT NULL AND r.observation_date IS NOT NULL AND r.fetch_date IS NOT NULL
  AND NOT isnan(r.temperature)
  AND r.temperature BETWEEN coalesce(lim.min_temp, -40) AND coalesce(lim.max_temp, 50)
"""
