"""Rollups of staged readings and of the daily mart over other grains: months, ISO weeks, hours
of day, clock hours, one-degree buckets, climate zones and countries.

All are single aggregations with a map-side partial combine. Means of readings are exact
(integer cents, rounded once half away from zero); means of daily means are unrounded doubles
computed from the exact decimal sum. Rollups that need the location register aggregate the
readings per location first and join the register afterwards, so the join sees one row per
location and grain instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions import cents, exact_mean, zone_key
from meteoflux.operators.trends import quality_days


def mean_of(col: str) -> Column:
    """Unrounded mean of a decimal column as double (exact sum divided by count)."""
    return (F.sum(col) / F.count(col)).cast("double")


def month_start(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def reading_stats(temp: str = "temperature_celsius") -> list[Column]:
    """Partial aggregates of readings: count, cents sum, min and max."""
    return [
        F.count(F.lit(1)).alias("readings"),
        F.sum(cents(temp)).alias("_s"),
        F.min(temp).alias("min_temperature"),
        F.max(temp).alias("max_temperature"),
    ]


def hour_start(ts: str) -> Column:
    """Timestamp truncated to the hour, computed on the wall clock (no session time zone)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Per location and month: day counts by completeness, mean of daily means, extremes."""
    flag = F.col("data_quality_flag")
    return daily.groupBy("location_id", month_start("data_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(flag == "complete").alias("complete_days"),
        F.count_if(flag == "good").alias("good_days"),
        F.count_if(flag == "incomplete").alias("incomplete_days"),
        mean_of("avg_temperature").alias("mean_of_daily_means"),
        F.min("min_temperature").alias("month_min"),
        F.max("max_temperature").alias("month_max"),
        F.sum("total_observations").alias("total_observations"),
    )


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Per location and ISO week (starting Monday)."""
    return daily.groupBy("location_id", F.trunc("data_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("data_quality_flag").isin("complete", "good")).alias("quality_days"),
        mean_of("avg_temperature").alias("mean_of_daily_means"),
        F.min("min_temperature").alias("week_min"),
        F.max("max_temperature").alias("week_max"),
        F.count_if(F.col("avg_temperature") < 0).alias("freezing_days"),
    )


def _finish_readings(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        "readings",
        exact_mean("_s", "readings").alias("mean_temperature"),
        "min_temperature",
        "max_temperature",
    )


def hourly_profile(staged: DataFrame) -> DataFrame:
    """Mean reading per hour of day for each location (the diurnal cycle)."""
    agg = staged.groupBy("location_id", "observation_hour").agg(*reading_stats())
    return _finish_readings(agg, "location_id", "observation_hour")


def hourly_resample(staged: DataFrame) -> DataFrame:
    """One value per location and clock hour of observation time (not fetch date)."""
    agg = staged.groupBy("location_id", hour_start("observation_timestamp").alias("hour_start")).agg(
        *reading_stats()
    )
    return _finish_readings(agg, "location_id", "hour_start")


def temperature_histogram(staged: DataFrame) -> DataFrame:
    """Readings per location in one-degree buckets (floor of the reading)."""
    return staged.groupBy(
        "location_id", F.floor("temperature_celsius").cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("readings"))


def exact_daily_median(staged: DataFrame) -> DataFrame:
    """Exact median reading per location day (mean of the two middle values for even counts).

    percentile() keeps a count per distinct value; readings have at most 9,001 distinct cent
    values, so a group's state stays bounded however many readings it holds.
    """
    agg = staged.groupBy("location_id", "data_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile(cents("temperature_celsius"), F.lit(0.5)).alias("_m"),
    )
    # The median in cents is a whole or half number, exactly representable as a double.
    median = (F.col("_m").cast("decimal(12,1)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(7,3)")
    return agg.select("location_id", "data_date", "readings", median.alias("median_temperature"))


def approx_daily_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile per location day from a mergeable quantile sketch.

    The rank error is at most readings / accuracy, well inside 1% at the default.
    """
    q = F.percentile_approx(F.col("temperature_celsius"), [0.1, 0.5, 0.9], accuracy)
    agg = staged.groupBy("location_id", "data_date").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return agg.select(
        "location_id",
        "data_date",
        "readings",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p10", "p50", "p90"))],
    )


def year_over_year_monthly(daily: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Monthly mean of quality days in year_a against the same month in year_b."""
    q = quality_days(daily).where(F.year("data_date").isin(year_a, year_b))
    year = F.year("data_date")

    def mean_in(y: int) -> Column:
        v = F.when(year == y, F.col("avg_temperature"))
        return (F.sum(v) / F.count(v)).cast("double")

    agg = q.groupBy("location_id", F.month("data_date").cast("int").alias("month_of_year")).agg(
        mean_in(year_a).alias("mean_a"), mean_in(year_b).alias("mean_b")
    )
    return agg.withColumn("change", F.col("mean_b") - F.col("mean_a"))


def weekday_weekend_comparison(daily: DataFrame) -> DataFrame:
    """Weekday against weekend means and ranges per location."""
    return daily.groupBy("location_id", "day_type").agg(
        F.count(F.lit(1)).alias("days"),
        mean_of("avg_temperature").alias("mean_avg"),
        mean_of("temperature_range").alias("mean_range"),
    )


def condition_frequency_by_month(staged: DataFrame) -> DataFrame:
    """Readings per (location, month, condition) and the condition's share of the month.

    The share's denominator is a window over the already aggregated rows of one location month
    (one row per distinct condition), so no second pass over the readings is needed.
    """
    agg = (
        staged.where(F.col("weather_condition").isNotNull())
        .groupBy("location_id", month_start("data_date").alias("month"), "weather_condition")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    total = F.sum("readings").over(Window.partitionBy("location_id", "month"))
    return agg.withColumn("share", F.col("readings") / total)


def annual_location_ranking(daily: DataFrame, min_days: int = 180) -> DataFrame:
    """Rank locations by annual mean within each year (equal means share a rank).

    A plain rank() over a window partitioned by year would put every location of a year into
    one task. Instead the means are split into 0.01-degree value bands: a small aggregation
    counts the locations per band, a running sum over the bands gives how many locations rank
    above each band, and rank() runs only within a band.
    """
    annual = (
        quality_days(daily)
        .groupBy(F.year("data_date").cast("int").alias("year"), "location_id")
        .agg(F.count(F.lit(1)).alias("days"), mean_of("avg_temperature").alias("annual_mean"))
        .where(F.col("days") >= min_days)
        .withColumn("_band", F.floor(F.col("annual_mean") * 100).cast("long"))
    )
    bands = annual.groupBy("year", "_band").agg(F.count(F.lit(1)).alias("_n"))
    above = F.sum("_n").over(
        Window.partitionBy("year").orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    )
    bands = bands.select("year", "_band", F.coalesce(above, F.lit(0)).alias("_above"))
    local = F.rank().over(Window.partitionBy("year", "_band").orderBy(F.desc("annual_mean")))
    return (
        annual.join(bands, ["year", "_band"])
        .select(
            "year",
            "location_id",
            "days",
            "annual_mean",
            (F.col("_above") + local).cast("int").alias("warm_rank"),
        )
    )


def location_zones(locations: DataFrame) -> DataFrame:
    """location_id with its normalised zone code and country."""
    return locations.select(
        "location_id", zone_key("climate_zone").alias("_zone"), F.col("country_code").alias("_country")
    )


def with_zone(per_location: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach zone ('UNKNOWN' when null or unregistered) and country ('UNKNOWN' when unregistered).

    The inputs are already aggregated per location; the register side is broadcast below a
    checked row bound.
    """
    from meteoflux.operators.joins import join_small

    return join_small(per_location, location_zones(locations), "location_id", "left").select(
        "*",
        F.coalesce(F.col("_zone"), F.lit("UNKNOWN")).alias("zone"),
        F.coalesce(F.col("_country"), F.lit("UNKNOWN")).alias("country_code"),
    ).drop("_zone", "_country")


def zone_daily_summary(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily rollup per climate zone across its locations."""
    per_loc = staged.groupBy("location_id", "data_date").agg(*reading_stats())
    zoned = with_zone(per_loc, locations)
    agg = zoned.groupBy("zone", "data_date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("readings").alias("readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("_s").alias("_s"),
    )
    return agg.select(
        "zone",
        "data_date",
        "locations",
        "readings",
        "min_temperature",
        "max_temperature",
        exact_mean("_s", "readings").alias("avg_temperature"),
    )


def country_zone_rollup(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly readings and exact means by (country, zone), by country, and overall."""
    per_loc = staged.groupBy("location_id", month_start("data_date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(cents("temperature_celsius")).alias("_s")
    )
    zoned = with_zone(per_loc, locations)
    agg = zoned.rollup("month", "country_code", "zone").agg(
        F.sum("readings").alias("readings"),
        F.sum("_s").alias("_s"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "country_zone")
        .when(F.col("_gid") == 1, "country")
        .when(F.col("_gid") == 3, "all")
    )
    return agg.where(F.col("_gid") < 7).select(
        level.alias("level"),
        "country_code",
        "zone",
        "month",
        "readings",
        exact_mean("_s", "readings").alias("avg_temperature"),
    )


# Reference SQL (DuckDB), for the tests.
def _daily() -> str:
    from meteoflux.operators.daily import daily_rows_sql

    return daily_rows_sql()


def _staged() -> str:
    from meteoflux.operators.staging import STAGED_ROWS_CTE

    return f"WITH {STAGED_ROWS_CTE}"


# Exact mean of readings in cents, rounded half away from zero, as decimal(6,2).
EXACT_MEAN_SQL = (
    "CAST(CAST(sign(sum(CAST(temperature_celsius * 100 AS BIGINT))) * "
    "((2 * abs(sum(CAST(temperature_celsius * 100 AS BIGINT))) + count(*)) // (2 * count(*))) "
    "AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2))"
)

# Outer white space (ASCII and Unicode separators) for zone and text normalisation.
OUTER_WS_SQL = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"

MONTHLY_SUMMARY_SQL = _daily() + """
SELECT location_id, CAST(date_trunc('month', data_date) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE data_quality_flag = 'complete') AS complete_days,
       count(*) FILTER (WHERE data_quality_flag = 'good') AS good_days,
       count(*) FILTER (WHERE data_quality_flag = 'incomplete') AS incomplete_days,
       CAST(sum(avg_temperature) AS DOUBLE) / count(*) AS mean_of_daily_means,
       min(min_temperature) AS month_min, max(max_temperature) AS month_max,
       CAST(sum(total_observations) AS BIGINT) AS total_observations
FROM daily GROUP BY 1, 2
"""

WEEKLY_SUMMARY_SQL = _daily() + """
SELECT location_id, CAST(date_trunc('week', data_date) AS DATE) AS week_start, count(*) AS days,
       count(*) FILTER (WHERE data_quality_flag IN ('complete', 'good')) AS quality_days,
       CAST(sum(avg_temperature) AS DOUBLE) / count(*) AS mean_of_daily_means,
       min(min_temperature) AS week_min, max(max_temperature) AS week_max,
       count(*) FILTER (WHERE avg_temperature < 0) AS freezing_days
FROM daily GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = _staged() + f"""
SELECT location_id, observation_hour, count(*) AS readings, {EXACT_MEAN_SQL} AS mean_temperature,
       min(temperature_celsius) AS min_temperature, max(temperature_celsius) AS max_temperature
FROM stg GROUP BY 1, 2
"""

HOURLY_RESAMPLE_SQL = _staged() + f"""
SELECT location_id, date_trunc('hour', observation_timestamp) AS hour_start, count(*) AS readings,
       {EXACT_MEAN_SQL} AS mean_temperature,
       min(temperature_celsius) AS min_temperature, max(temperature_celsius) AS max_temperature
FROM stg GROUP BY 1, 2
"""

TEMPERATURE_HISTOGRAM_SQL = _staged() + """
SELECT location_id, CAST(floor(temperature_celsius) AS INTEGER) AS bucket, count(*) AS readings
FROM stg GROUP BY 1, 2
"""

DAILY_MEDIAN_SQL = _staged() + """
SELECT location_id, data_date, count(*) AS readings,
       CAST(quantile_cont(CAST(temperature_celsius AS DOUBLE), 0.5) AS DECIMAL(7,3)) AS median_temperature
FROM stg GROUP BY 1, 2
"""

YEAR_OVER_YEAR_SQL = _daily() + """
SELECT location_id, CAST(month(data_date) AS INTEGER) AS month_of_year,
       CAST(sum(avg_temperature) FILTER (WHERE year(data_date) = 2023) AS DOUBLE)
           / count(*) FILTER (WHERE year(data_date) = 2023) AS mean_a,
       CAST(sum(avg_temperature) FILTER (WHERE year(data_date) = 2024) AS DOUBLE)
           / count(*) FILTER (WHERE year(data_date) = 2024) AS mean_b,
       mean_b - mean_a AS change
FROM daily
WHERE data_quality_flag IN ('complete', 'good') AND year(data_date) IN (2023, 2024)
GROUP BY 1, 2
"""

WEEKDAY_WEEKEND_SQL = _daily() + """
SELECT location_id, day_type, count(*) AS days,
       CAST(sum(avg_temperature) AS DOUBLE) / count(*) AS mean_avg,
       CAST(sum(temperature_range) AS DOUBLE) / count(*) AS mean_range
FROM daily GROUP BY 1, 2
"""

CONDITION_MONTHLY_SHARE_SQL = _staged() + """
, c AS (
    SELECT location_id, CAST(date_trunc('month', data_date) AS DATE) AS month, weather_condition,
           count(*) AS readings
    FROM stg WHERE weather_condition IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, readings / sum(readings) OVER (PARTITION BY location_id, month) AS share FROM c
"""

ANNUAL_RANKING_SQL = _daily() + """
, a AS (
    SELECT CAST(year(data_date) AS INTEGER) AS year, location_id, count(*) AS days,
           CAST(sum(avg_temperature) AS DOUBLE) / count(*) AS annual_mean
    FROM daily WHERE data_quality_flag IN ('complete', 'good') GROUP BY 1, 2
    HAVING count(*) >= 180
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY annual_mean DESC) AS INTEGER) AS warm_rank FROM a
"""

ZONE_DAILY_SQL = _staged() + f"""
, z AS (
    SELECT s.*, coalesce(upper(regexp_replace(l.climate_zone, {OUTER_WS_SQL}, '', 'g')), 'UNKNOWN') AS zone
    FROM stg s LEFT JOIN weather_locations l USING (location_id)
)
SELECT zone, data_date, count(DISTINCT location_id) AS locations, count(*) AS readings,
       min(temperature_celsius) AS min_temperature, max(temperature_celsius) AS max_temperature,
       {EXACT_MEAN_SQL} AS avg_temperature
FROM z GROUP BY 1, 2
"""

COUNTRY_ZONE_ROLLUP_SQL = _staged() + f"""
, z AS (
    SELECT s.*, coalesce(upper(regexp_replace(l.climate_zone, {OUTER_WS_SQL}, '', 'g')), 'UNKNOWN') AS zone,
           coalesce(l.country_code, 'UNKNOWN') AS country_code,
           CAST(date_trunc('month', s.data_date) AS DATE) AS month
    FROM stg s LEFT JOIN weather_locations l USING (location_id)
)
SELECT 'country_zone' AS level, country_code, zone, month, count(*) AS readings,
       {EXACT_MEAN_SQL} AS avg_temperature FROM z GROUP BY country_code, zone, month
UNION ALL
SELECT 'country', country_code, NULL, month, count(*), {EXACT_MEAN_SQL} FROM z GROUP BY country_code, month
UNION ALL
SELECT 'all', NULL, NULL, month, count(*), {EXACT_MEAN_SQL} FROM z GROUP BY month
"""
