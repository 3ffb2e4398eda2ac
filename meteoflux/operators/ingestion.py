"""Ingestion and register quality: scorecards, orphan readings, register checks, re-deliveries,
late arrivals, ingestion lag, missing batches and regional plausibility.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.functions.text import OUTER_WS
from meteoflux.operators.joins import bounded_broadcast, join_small
from meteoflux.operators.quality import implausible
from meteoflux.operators.staging import in_range, location_limits, required_present
from meteoflux.schemas import (
    DEFAULT_MAX_DAILY_MEAN,
    DEFAULT_MAX_DAILY_RANGE,
    DEFAULT_MAX_TEMP,
    DEFAULT_MIN_DAILY_MEAN,
    DEFAULT_MIN_TEMP,
    RAW_COLUMNS,
)


def quality_scorecard_by_location(raw: DataFrame, daily: DataFrame) -> DataFrame:
    """One data-quality row per location found in the raw rows.

    The raw table is scanned once: exact copies are collapsed first (one row per distinct raw
    row with its copy count), and every raw-row measure is a weighted count over those rows.
    """
    distinct = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    t = F.col("temperature")
    per_loc = distinct.groupBy("location_id").agg(
        F.sum(n).alias("raw_rows"),
        weighted(F.col("id").isNull()).alias("null_id"),
        weighted(F.col("observation_date").isNull()).alias("null_observation_date"),
        weighted(t.isNull()).alias("null_temperature"),
        weighted(F.col("fetch_date").isNull()).alias("null_fetch_date"),
        weighted(t.isNotNull() & ~in_range(F.lit(DEFAULT_MIN_TEMP), F.lit(DEFAULT_MAX_TEMP))).alias(
            "out_of_range"
        ),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        weighted(required_present() & in_range(F.lit(DEFAULT_MIN_TEMP), F.lit(DEFAULT_MAX_TEMP))).alias(
            "staged_rows"
        ),
    )
    flag = F.col("data_quality_flag")
    days = daily.groupBy("location_id").agg(
        F.count_if(flag == "complete").alias("complete_days"),
        F.count_if(flag == "good").alias("good_days"),
        F.count_if(flag == "incomplete").alias("incomplete_days"),
    )
    zero = F.lit(0).cast("long")
    return per_loc.join(days, "location_id", "left").select(
        *per_loc.columns,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("complete_days", "good_days", "incomplete_days")],
    )


def orphan_location_readings(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Location ids used by raw rows but missing from the register (aggregated before the anti-join)."""
    per_loc = raw.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("fetch_date").alias("first_fetch"),
        F.max("fetch_date").alias("last_fetch"),
    )
    return per_loc.join(locations.select("location_id"), "location_id", "left_anti")


def location_register_checks(locations: DataFrame, zone_limits: DataFrame) -> DataFrame:
    """Register problems, one row per (location_id, problem)."""
    city = F.lower(F.regexp_replace(F.col("city_name"), OUTER_WS, ""))
    named = locations.select("location_id", "country_code", city.alias("_city"))
    dup_keys = (
        named.groupBy("country_code", "_city").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    duplicate = named.join(dup_keys, ["country_code", "_city"], "left_semi").select(
        "location_id", F.lit("duplicate_name").alias("problem")
    )
    null_zone = locations.where(F.col("climate_zone").isNull()).select(
        "location_id", F.lit("null_zone").alias("problem")
    )
    # One row per climate zone: broadcast after the row-bound check.
    unknown_zone = (
        locations.where(F.col("climate_zone").isNotNull())
        .join(
            bounded_broadcast(zone_limits.select(F.col("zone_code").alias("climate_zone"))),
            "climate_zone",
            "left_anti",
        )
        .select("location_id", F.lit("unknown_zone").alias("problem"))
    )
    bad_coords = locations.where(
        ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180)
    ).select("location_id", F.lit("bad_coordinates").alias("problem"))
    inverted = locations.where(F.col("active_to") < F.col("active_from")).select(
        "location_id", F.lit("inactive_before_active").alias("problem")
    )
    return duplicate.unionByName(null_zone).unionByName(unknown_zone).unionByName(bad_coords).unionByName(
        inverted
    ).distinct()


def refetched_readings(raw: DataFrame) -> DataFrame:
    """Readings delivered in more than one fetch batch, and whether the temperature was revised."""
    t = F.col("temperature")
    usable = F.when(t.isNotNull() & ~F.isnan(t), t)
    agg = (
        raw.where(F.col("observation_date").isNotNull() & F.col("fetch_date").isNotNull())
        .groupBy("location_id", "observation_date")
        .agg(
            F.size(F.collect_set("fetch_date")).cast("long").alias("fetches"),
            F.count(F.lit(1)).alias("copies"),
            F.min(usable).alias("min_temperature"),
            F.max(usable).alias("max_temperature"),
        )
    )
    revised = F.coalesce(F.col("min_temperature") != F.col("max_temperature"), F.lit(False))
    return agg.where(F.col("fetches") > 1).withColumn("revised", revised)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows fetched more than one day after the calendar day they were observed."""
    lag = F.datediff(F.col("fetch_date"), F.to_date("observation_date"))
    return raw.where(
        F.col("observation_date").isNotNull() & F.col("fetch_date").isNotNull() & (lag > 1)
    ).select("id", "location_id", "observation_date", "fetch_date", (lag - 1).cast("int").alias("days_late"))


def ingestion_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of created_at - observation_date (seconds) per location.

    A mergeable quantile sketch per location, combined map-side, so a location holding a third
    of all rows never gathers its raw lags in one task. Rank error <= row_count / accuracy.
    """
    lag = (F.timestamp_diff("MICROSECOND", F.col("observation_date"), F.col("created_at")) / 1e6).alias("lag")
    rows = raw.where(F.col("observation_date").isNotNull()).select("location_id", lag)
    agg = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "location_id",
        "row_count",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def missing_batches(
    raw: DataFrame,
    locations: DataFrame,
    from_date: dt.date = dt.date(2023, 1, 1),
    to_date: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Days on which a registered, active location delivered no fetch batch at all."""
    lo = F.greatest(F.col("active_from"), F.lit(from_date))
    hi = F.least(F.coalesce(F.col("active_to"), F.lit(to_date)), F.lit(to_date))
    expected = locations.where(lo <= hi).select(
        "location_id", F.explode(F.sequence(lo, hi)).alias("missing_date")
    )
    delivered = (
        raw.where(F.col("fetch_date").between(F.lit(from_date), F.lit(to_date)))
        .select("location_id", F.col("fetch_date").alias("missing_date"))
        .distinct()
    )
    return expected.join(delivered, ["location_id", "missing_date"], "left_anti")


def monthly_completeness(
    daily: DataFrame,
    locations: DataFrame,
    from_date: dt.date = dt.date(2023, 1, 1),
    to_date: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Per registered location and month: active days, and how many of them produced a daily
    row graded complete, good or incomplete; quality_share is the complete-or-good share of the
    active days (the location's uptime for trend-grade data).

    Active days are generated from the register (one row per location and active day, bounded by
    the calendar) and the daily rows are aggregated per location and month before the join.
    """
    lo = F.greatest(F.col("active_from"), F.lit(from_date))
    hi = F.least(F.coalesce(F.col("active_to"), F.lit(to_date)), F.lit(to_date))
    active = locations.where(lo <= hi).select("location_id", F.explode(F.sequence(lo, hi)).alias("_day"))
    active_months = active.groupBy("location_id", F.trunc("_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("active_days")
    )
    flag = F.col("data_quality_flag")
    graded = (
        daily.join(active.withColumnRenamed("_day", "data_date"), ["location_id", "data_date"], "left_semi")
        .groupBy("location_id", F.trunc("data_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_days"),
            F.count_if(flag == "complete").alias("complete_days"),
            F.count_if(flag == "good").alias("good_days"),
            F.count_if(flag == "incomplete").alias("incomplete_days"),
        )
    )
    zero = F.lit(0).cast("long")
    counts = [F.coalesce(F.col(c), zero).alias(c) for c in ("delivered_days", "complete_days", "good_days", "incomplete_days")]
    out = active_months.join(graded, ["location_id", "month"], "left").select(
        "location_id", "month", "active_days", *counts
    )
    return out.withColumn(
        "quality_share", (F.col("complete_days") + F.col("good_days")) / F.col("active_days")
    )


def regional_plausibility(daily: DataFrame, locations: DataFrame, zone_limits: DataFrame) -> DataFrame:
    """Daily rows implausible for the location's climate zone, with the first failing test."""
    limits = location_limits(
        locations, zone_limits, ("min_daily_mean", "max_daily_mean", "max_daily_range")
    )
    lo = F.coalesce(F.col("min_daily_mean"), F.lit(DEFAULT_MIN_DAILY_MEAN))
    hi = F.coalesce(F.col("max_daily_mean"), F.lit(DEFAULT_MAX_DAILY_MEAN))
    rng = F.coalesce(F.col("max_daily_range"), F.lit(DEFAULT_MAX_DAILY_RANGE))
    avg, tmin, tmax = F.col("avg_temperature"), F.col("min_temperature"), F.col("max_temperature")
    reason = (
        F.when(avg < lo, "too_cold")
        .when(avg > hi, "too_hot")
        .when(tmin > tmax, "min_above_max")
        .when(F.abs(tmax - tmin) > rng, "range_too_wide")
    )
    return (
        join_small(daily, limits, "location_id", "left")
        .where(implausible(lo, hi, rng))
        .select(
            "location_id", "data_date", "avg_temperature", "min_temperature", "max_temperature", "zone_code",
            reason.alias("reason"),
        )
    )


__all__ = [
    "late_arrivals",
    "location_register_checks",
    "missing_batches",
    "monthly_completeness",
    "orphan_location_readings",
    "quality_scorecard_by_location",
    "refetched_readings",
    "regional_plausibility",
]


# Reference SQL (DuckDB), for the tests.
def _daily() -> str:
    from meteoflux.operators.daily import daily_rows_sql

    return daily_rows_sql()


_VALID = (
    "temperature IS NOT NULL AND observation_date IS NOT NULL AND fetch_date IS NOT NULL "
    "AND NOT isnan(temperature) AND temperature BETWEEN -40 AND 50"
)
_WS = r"[\s\p{Z}\x{0B}\x{85}]"

SCORECARD_SQL = _daily() + f"""
, d AS (SELECT location_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM historical_weather_data) GROUP BY 1),
f AS (
    SELECT location_id,
           count(*) FILTER (WHERE data_quality_flag = 'complete') AS complete_days,
           count(*) FILTER (WHERE data_quality_flag = 'good') AS good_days,
           count(*) FILTER (WHERE data_quality_flag = 'incomplete') AS incomplete_days
    FROM daily GROUP BY 1
),
r AS (
    SELECT location_id, count(*) AS raw_rows,
           count(*) FILTER (WHERE id IS NULL) AS null_id,
           count(*) FILTER (WHERE observation_date IS NULL) AS null_observation_date,
           count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
           count(*) FILTER (WHERE fetch_date IS NULL) AS null_fetch_date,
           count(*) FILTER (WHERE temperature IS NOT NULL
                            AND (isnan(temperature) OR temperature < -40 OR temperature > 50)) AS out_of_range,
           count(*) FILTER (WHERE {_VALID}) AS staged_rows
    FROM historical_weather_data GROUP BY 1
)
SELECT r.location_id, raw_rows, null_id, null_observation_date, null_temperature, null_fetch_date,
       out_of_range, raw_rows - d.n_distinct AS repeated_rows, staged_rows,
       coalesce(complete_days, 0) AS complete_days, coalesce(good_days, 0) AS good_days,
       coalesce(incomplete_days, 0) AS incomplete_days
FROM r JOIN d USING (location_id) LEFT JOIN f USING (location_id)
"""

ORPHAN_LOCATIONS_SQL = """
SELECT location_id, count(*) AS raw_rows, min(fetch_date) AS first_fetch, max(fetch_date) AS last_fetch
FROM historical_weather_data
WHERE location_id NOT IN (SELECT location_id FROM weather_locations WHERE location_id IS NOT NULL)
GROUP BY 1
"""

REGISTER_PROBLEMS_SQL = f"""
WITH n AS (
    SELECT location_id, country_code, lower(regexp_replace(city_name, '^{_WS}+|{_WS}+$', '', 'g')) AS c
    FROM weather_locations
)
SELECT DISTINCT * FROM (
    SELECT location_id, 'duplicate_name' AS problem FROM n
    WHERE (country_code, c) IN (SELECT (country_code, c) FROM n GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT location_id, 'null_zone' FROM weather_locations WHERE climate_zone IS NULL
    UNION ALL SELECT location_id, 'unknown_zone' FROM weather_locations
              WHERE climate_zone IS NOT NULL AND climate_zone NOT IN (SELECT zone_code FROM climate_zone_limits)
    UNION ALL SELECT location_id, 'bad_coordinates' FROM weather_locations
              WHERE NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
    UNION ALL SELECT location_id, 'inactive_before_active' FROM weather_locations WHERE active_to < active_from
)
"""

REFETCHED_SQL = """
SELECT location_id, observation_date, count(DISTINCT fetch_date) AS fetches, count(*) AS copies,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       coalesce(min_temperature <> max_temperature, false) AS revised
FROM historical_weather_data
WHERE observation_date IS NOT NULL AND fetch_date IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT fetch_date) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT id, location_id, observation_date, fetch_date,
       CAST(date_diff('day', CAST(observation_date AS DATE), fetch_date) - 1 AS INTEGER) AS days_late
FROM historical_weather_data
WHERE observation_date IS NOT NULL AND fetch_date IS NOT NULL
  AND date_diff('day', CAST(observation_date AS DATE), fetch_date) > 1
"""

MISSING_BATCHES_SQL = """
WITH e AS (
    SELECT location_id,
           CAST(unnest(generate_series(greatest(active_from, DATE '2023-01-01'),
                                       least(coalesce(active_to, DATE '2024-12-31'), DATE '2024-12-31'),
                                       INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM weather_locations
    WHERE greatest(active_from, DATE '2023-01-01')
          <= least(coalesce(active_to, DATE '2024-12-31'), DATE '2024-12-31')
)
SELECT * FROM e
WHERE NOT EXISTS (SELECT 1 FROM historical_weather_data r
                  WHERE r.location_id = e.location_id AND r.fetch_date = e.missing_date)
"""

MONTHLY_COMPLETENESS_SQL = _daily() + """
, a AS (
    SELECT location_id,
           CAST(unnest(generate_series(greatest(active_from, DATE '2023-01-01'),
                                       least(coalesce(active_to, DATE '2024-12-31'), DATE '2024-12-31'),
                                       INTERVAL 1 DAY)) AS DATE) AS d
    FROM weather_locations
    WHERE greatest(active_from, DATE '2023-01-01') <= least(coalesce(active_to, DATE '2024-12-31'), DATE '2024-12-31')
), m AS (
    SELECT location_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS active_days FROM a GROUP BY 1, 2
), g AS (
    SELECT x.location_id, CAST(date_trunc('month', x.data_date) AS DATE) AS month, count(*) AS delivered_days,
           count(*) FILTER (WHERE data_quality_flag = 'complete') AS complete_days,
           count(*) FILTER (WHERE data_quality_flag = 'good') AS good_days,
           count(*) FILTER (WHERE data_quality_flag = 'incomplete') AS incomplete_days
    FROM daily x JOIN a ON a.location_id = x.location_id AND a.d = x.data_date
    GROUP BY 1, 2
)
SELECT m.location_id, m.month, active_days, coalesce(delivered_days, 0) AS delivered_days,
       coalesce(complete_days, 0) AS complete_days, coalesce(good_days, 0) AS good_days,
       coalesce(incomplete_days, 0) AS incomplete_days,
       (coalesce(complete_days, 0) + coalesce(good_days, 0)) / active_days AS quality_share
FROM m LEFT JOIN g USING (location_id, month)
"""

REGIONAL_PLAUSIBILITY_SQL = _daily() + f"""
, lim AS (
    SELECT l.location_id, z.zone_code, z.min_daily_mean, z.max_daily_mean, z.max_daily_range
    FROM weather_locations l LEFT JOIN climate_zone_limits z
      ON z.zone_code = upper(regexp_replace(l.climate_zone, '^{_WS}+|{_WS}+$', '', 'g'))
), j AS (
    SELECT d.*, lim.zone_code, coalesce(min_daily_mean, -30) AS lo, coalesce(max_daily_mean, 45) AS hi,
           coalesce(max_daily_range, 40) AS rng
    FROM daily d LEFT JOIN lim USING (location_id)
)
SELECT location_id, data_date, avg_temperature, min_temperature, max_temperature, zone_code,
       CASE WHEN avg_temperature < lo THEN 'too_cold' WHEN avg_temperature > hi THEN 'too_hot'
            WHEN min_temperature > max_temperature THEN 'min_above_max' ELSE 'range_too_wide' END AS reason
FROM j
WHERE avg_temperature < lo OR avg_temperature > hi OR min_temperature > max_temperature
   OR abs(max_temperature - min_temperature) > rng
"""
