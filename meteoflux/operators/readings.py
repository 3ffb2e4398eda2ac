"""Operators over individual readings: transitions, repeats, latest readings, batch profiles,
outliers, sampling, hourly gap filling, coverage gaps and analog days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions import cents, from_cents
from meteoflux.functions.exact import rounded_quotient
from meteoflux.operators.daily import hour_bit
from meteoflux.operators.staging import in_range, required_present
from meteoflux.schemas import DEFAULT_MAX_TEMP, DEFAULT_MIN_TEMP, RAW_COLUMNS, STAGED_COLUMNS


def time_bucket(ts: str, minutes: int) -> Column:
    """Timestamp truncated to a multiple of `minutes` within the hour, on the wall clock."""
    t = F.col(ts)
    minute = (F.floor(F.minute(t) / minutes) * minutes).cast("int")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))


def condition_transitions(staged: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Changes of condition between consecutive readings of each location day.

    Ordering a whole location day in one window would put all readings of a dense location's
    day into one task. Instead the readings are ordered within short time buckets (a window
    over (location, day, bucket)); each bucket reports its row count, its inner transitions and
    its first and last condition, and a second window over the buckets of a day (at most 144 a
    day) counts the changes across bucket boundaries. Readings are ordered by observation time,
    ties by condition text, in both steps. Distinct conditions are a separate partial-combined
    aggregation joined on the day.
    """
    rows = staged.where(F.col("weather_condition").isNotNull()).select(
        "location_id",
        "data_date",
        "observation_timestamp",
        "weather_condition",
        time_bucket("observation_timestamp", bucket_minutes).alias("_bucket"),
    )
    inner = Window.partitionBy("location_id", "data_date", "_bucket").orderBy(
        "observation_timestamp", "weather_condition"
    )
    prev = F.lag("weather_condition").over(inner)
    order = F.struct("observation_timestamp", "weather_condition")
    buckets = (
        rows.select("*", (prev.isNotNull() & (prev != F.col("weather_condition"))).alias("_changed"))
        .groupBy("location_id", "data_date", "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if("_changed").alias("_inner"),
            F.min_by("weather_condition", order).alias("_first"),
            F.max_by("weather_condition", order).alias("_last"),
        )
    )
    across = Window.partitionBy("location_id", "data_date").orderBy("_bucket")
    before = F.lag("_last").over(across)
    counted = (
        buckets.select("*", (before.isNotNull() & (before != F.col("_first"))).alias("_boundary"))
        .groupBy("location_id", "data_date")
        .agg(
            F.sum("_n").alias("readings"),
            (F.sum("_inner") + F.count_if("_boundary")).alias("transitions"),
        )
    )
    distinct = rows.groupBy("location_id", "data_date").agg(
        F.size(F.collect_set("weather_condition")).cast("long").alias("distinct_conditions")
    )
    return counted.join(distinct, ["location_id", "data_date"])


def dedupe_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULL equals NULL, NaN equals NaN) with its copy count."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def latest_first(*, by_observation: bool) -> list[Column]:
    """Preference order among staged rows: newest delivery wins, then id, reading and text."""
    order = [F.desc("observation_timestamp")] if by_observation else []
    return order + [
        F.desc("record_created_at"),
        F.desc_nulls_last("id"),
        F.desc("temperature_celsius"),
        F.asc_nulls_last("weather_condition"),
    ]


def latest_reading_per_location(staged: DataFrame) -> DataFrame:
    """The most recent valid reading of each location.

    row_number() == 1 is planned as a WindowGroupLimit that keeps one row per location in each
    partition before the shuffle, so a location that holds a third of all readings sends one
    row per partition, not all of its readings, to the final task.
    """
    w = Window.partitionBy("location_id").orderBy(*latest_first(by_observation=True))
    return (
        staged.select("*", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == 1)
        .select(
            "location_id",
            "observation_timestamp",
            "temperature_celsius",
            "weather_condition",
            "temperature_category",
            "id",
            "data_date",
        )
    )


def dedupe_refetched_readings(staged: DataFrame) -> DataFrame:
    """One staged reading per (location, observation time), preferring the latest delivery."""
    w = Window.partitionBy("location_id", "observation_timestamp").orderBy(
        *latest_first(by_observation=False)
    )
    return (
        staged.select("*", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == 1)
        .select(*STAGED_COLUMNS)
    )


def batch_profile_by_location(
    raw: DataFrame, min_temp: float = DEFAULT_MIN_TEMP, max_temp: float = DEFAULT_MAX_TEMP
) -> DataFrame:
    """Every fetch batch of every location: rows, valid rows, observation span, valid hours."""
    valid = required_present() & in_range(F.lit(min_temp), F.lit(max_temp))
    agg = raw.groupBy("location_id", "fetch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(valid).alias("valid_rows"),
        F.min("observation_date").alias("min_obs"),
        F.max("observation_date").alias("max_obs"),
        F.bit_or(F.when(valid, hour_bit("hour(observation_date)"))).alias("_hours"),
    )
    return agg.select(
        "location_id",
        "fetch_date",
        "row_count",
        "valid_rows",
        "min_obs",
        "max_obs",
        F.coalesce(F.bit_count("_hours").cast("long"), F.lit(0).cast("long")).alias("valid_hours"),
    )


def reading_outliers(staged: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Readings more than z_limit population deviations from their (location, month, hour) mean.

    The group statistics are an aggregation (partial-combined), joined back on the group keys;
    the join's statistics side has one row per location, month and hour.
    """
    t = F.col("temperature_celsius").cast("double")
    keyed = staged.select(
        "id",
        "location_id",
        "observation_timestamp",
        "temperature_celsius",
        F.month("observation_timestamp").alias("_month"),
        F.col("observation_hour").alias("_hour"),
    )
    stats = keyed.groupBy("location_id", "_month", "_hour").agg(
        F.avg(F.col("temperature_celsius").cast("double")).alias("group_mean"),
        F.stddev_pop(F.col("temperature_celsius").cast("double")).alias("group_sd"),
    )
    joined = keyed.join(stats.where(F.col("group_sd") > 0), ["location_id", "_month", "_hour"])
    z = (t - F.col("group_mean")) / F.col("group_sd")
    return joined.where(F.abs(t - F.col("group_mean")) > F.lit(z_limit) * F.col("group_sd")).select(
        "id", "location_id", "observation_timestamp", "temperature_celsius", "group_mean", "group_sd", z.alias("z")
    )


def sample_readings_by_location(staged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability `fraction`.

    Independent per-row draws keep about the same fraction of every location. The draw hashes the
    seed with the row's file and place there, so it is the same however Spark splits the files.
    `staged` has to come straight from Parquet files, by selections and filters only.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    return staged.where(draw / F.lit(2.0**64) + 0.5 < fraction)


def gap_fill_hourly(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Complete each location's hourly series; interpolate gaps of at most max_gap_hours hours.

    Each observed hour is paired with the next observed hour of its location (lead over a
    window ordered by hour, bounded by the calendar) and expands, in one pass, into itself
    (position 0) followed by the missing hours before the next one. Interpolated values are
    exact: in cents, the value k hours into a gap of g missing hours is
    (a * (g + 1 - k) + b * k) / (g + 1), rounded half away from zero.
    """
    w = Window.partitionBy("location_id").orderBy("hour_start")
    one_hour = F.expr("INTERVAL 1 HOUR")
    base = hourly.select(
        "location_id",
        "hour_start",
        "mean_temperature",
        F.lead("hour_start").over(w).alias("_next"),
        F.lead("mean_temperature").over(w).alias("_next_temp"),
    )
    last = F.when(F.col("_next").isNull(), F.col("hour_start")).otherwise(F.col("_next") - one_hour)
    expanded = base.select(
        "location_id",
        "mean_temperature",
        "_next_temp",
        (F.timestamp_diff("HOUR", F.col("hour_start"), F.col("_next")) - 1).alias("_g"),
        F.posexplode(F.sequence(F.col("hour_start"), last, one_hour)).alias("_k", "hour_start"),
    )
    k, g = F.col("_k"), F.col("_g")
    num = cents("mean_temperature") * (g + 1 - k) + cents("_next_temp") * k
    interpolated = from_cents(rounded_quotient(num, g + 1), 6)
    short = g <= max_gap_hours
    return expanded.select(
        "location_id",
        "hour_start",
        F.when(k == 0, F.col("mean_temperature").cast("decimal(6,2)"))
        .when(short, interpolated)
        .alias("temperature"),
        F.when(k == 0, "observed").when(short, "interpolated").otherwise("missing").alias("source"),
    )


def hourly_coverage_gaps(staged: DataFrame) -> DataFrame:
    """Location days covering fewer than 24 hours, with the missing hours in ascending order."""
    agg = staged.groupBy("location_id", "data_date").agg(
        F.bit_or(hour_bit("observation_hour")).alias("_mask")
    )
    present = F.bit_count("_mask").cast("long")
    missing = F.expr("filter(sequence(0, 23), h -> (shiftright(_mask, h) & 1) = 0)")
    return agg.where(present < 24).select(
        "location_id", "data_date", present.alias("hours_present"), missing.alias("missing_hours")
    )


def full_day_profiles(staged: DataFrame) -> DataFrame:
    """Hourly mean profile (24 doubles, hour order) of every location day observing all 24 hours."""
    per_hour = staged.groupBy("location_id", "data_date", "observation_hour").agg(
        (F.sum(cents("temperature_celsius")) / F.count(F.lit(1)) / 100.0).alias("_mean")
    )
    days = per_hour.groupBy("location_id", "data_date").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.array_sort(F.collect_list(F.struct("observation_hour", "_mean"))).alias("_p"),
    )
    return days.where(F.col("_hours") == 24).select(
        "location_id", "data_date", F.transform("_p", lambda e: e["_mean"]).alias("profile")
    )


def _nearest_earlier_fn():
    """Per-location search function; built in a factory so that it ships with the job."""

    def nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        """Exact nearest earlier profile for every day of one location, with pruning.

        By Cauchy-Schwarz, the distance between two profiles is at least sqrt(24) times the
        difference of their means, so candidates are visited in order of mean difference and the
        scan stops once that bound exceeds the best distance found by more than rounding can. Of
        equally near days the latest wins.
        """
        pdf = pdf.sort_values("data_date").reset_index(drop=True)
        prof = np.vstack(pdf["profile"].to_numpy()).astype("float64")
        dates = pdf["data_date"].to_numpy()
        means = prof.mean(axis=1)
        scale = np.sqrt(prof.shape[1])
        out_date, out_dist, out_idx = [], [], []
        for i in range(1, len(pdf)):
            gaps = np.abs(means[:i] - means[i]) * scale
            order = np.argsort(gaps, kind="stable")
            best, best_j = np.inf, -1
            for j in order:
                if gaps[j] > best * (1 + 1e-9):
                    break
                d = float(np.sqrt(((prof[j] - prof[i]) ** 2).sum()))
                if d < best or (d == best and j > best_j):
                    best, best_j = d, j
            out_idx.append(i)
            out_date.append(dates[best_j])
            out_dist.append(best)
        return pd.DataFrame(
            {
                "location_id": pdf["location_id"].iloc[out_idx].to_numpy() if out_idx else [],
                "data_date": dates[out_idx] if out_idx else [],
                "analog_date": out_date,
                "distance": out_dist,
            }
        )

    return nearest


def analog_day_search(staged: DataFrame) -> DataFrame:
    """For every full day, the most similar earlier full day of the same location.

    The per-hour means are Spark aggregations; the search runs per location in a grouped
    pandas function over that location's full-day profiles (24 numbers per day, bounded by the
    calendar), visiting candidates nearest in mean first and stopping at the exact bound.
    """
    profiles = full_day_profiles(staged)
    schema = "location_id bigint, data_date date, analog_date date, distance double"
    return profiles.groupBy("location_id").applyInPandas(_nearest_earlier_fn(), schema)


# Reference SQL (DuckDB), for the tests.
def _staged() -> str:
    from meteoflux.operators.staging import STAGED_ROWS_CTE

    return f"WITH {STAGED_ROWS_CTE}"


CONDITION_TRANSITIONS_SQL = _staged() + """
, t AS (
    SELECT location_id, data_date, weather_condition,
           lag(weather_condition) OVER (PARTITION BY location_id, data_date
                                        ORDER BY observation_timestamp, weather_condition) AS prev
    FROM stg WHERE weather_condition IS NOT NULL
)
SELECT location_id, data_date, count(*) AS readings,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> weather_condition) AS transitions,
       count(DISTINCT weather_condition) AS distinct_conditions
FROM t GROUP BY 1, 2
"""

DISTINCT_RAW_ROWS_SQL = """
SELECT *, count(*) AS n_copies FROM historical_weather_data GROUP BY ALL
"""

LATEST_READING_SQL = _staged() + """
SELECT location_id, observation_timestamp, temperature_celsius, weather_condition,
       temperature_category, id, data_date
FROM (SELECT *, row_number() OVER (PARTITION BY location_id
        ORDER BY observation_timestamp DESC, record_created_at DESC, id DESC NULLS LAST,
                 temperature_celsius DESC, weather_condition ASC NULLS LAST) AS rn FROM stg)
WHERE rn = 1
"""

LATEST_DELIVERY_SQL = _staged() + """
SELECT id, location_id, observation_timestamp, temperature_celsius, weather_condition, data_date,
       record_created_at, observation_hour, day_of_week, temperature_category
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, observation_timestamp
        ORDER BY record_created_at DESC, id DESC NULLS LAST,
                 temperature_celsius DESC, weather_condition ASC NULLS LAST) AS rn FROM stg)
WHERE rn = 1
"""

BATCH_PROFILE_SQL = """
WITH r AS (
    SELECT *, temperature IS NOT NULL AND observation_date IS NOT NULL AND fetch_date IS NOT NULL
              AND NOT isnan(temperature) AND temperature BETWEEN -40 AND 50 AS valid
    FROM historical_weather_data
)
SELECT location_id, fetch_date, count(*) AS row_count, count(*) FILTER (WHERE valid) AS valid_rows,
       min(observation_date) AS min_obs, max(observation_date) AS max_obs,
       count(DISTINCT hour(observation_date)) FILTER (WHERE valid) AS valid_hours
FROM r GROUP BY 1, 2
"""

READING_OUTLIERS_SQL = _staged() + """
, g AS (
    SELECT *, avg(CAST(temperature_celsius AS DOUBLE)) OVER k AS group_mean,
           stddev_pop(CAST(temperature_celsius AS DOUBLE)) OVER k AS group_sd
    FROM stg WINDOW k AS (PARTITION BY location_id, month(observation_timestamp), observation_hour)
)
SELECT id, location_id, observation_timestamp, temperature_celsius, group_mean, group_sd,
       (CAST(temperature_celsius AS DOUBLE) - group_mean) / group_sd AS z
FROM g WHERE group_sd > 0 AND abs(CAST(temperature_celsius AS DOUBLE) - group_mean) > 4 * group_sd
"""

COVERAGE_GAPS_SQL = _staged() + """
, h AS (SELECT location_id, data_date, list(DISTINCT observation_hour) AS hours FROM stg GROUP BY 1, 2)
SELECT location_id, data_date, CAST(len(hours) AS BIGINT) AS hours_present,
       CAST(list_filter(range(0, 24), lambda x: NOT list_contains(hours, x)) AS INTEGER[]) AS missing_hours
FROM h WHERE len(hours) < 24
"""

GAP_FILLED_HOURS_SQL = _staged() + """
, h AS (
    SELECT location_id, date_trunc('hour', observation_timestamp) AS hour_start,
           sum(CAST(temperature_celsius * 100 AS BIGINT)) AS s, count(*) AS n
    FROM stg GROUP BY 1, 2
), m AS (
    SELECT location_id, hour_start, sign(s) * ((2 * abs(s) + n) // (2 * n)) AS c FROM h
), nx AS (
    SELECT *, lead(hour_start) OVER w AS nxt, lead(c) OVER w AS nxt_c
    FROM m WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
), gaps AS (
    SELECT location_id, c, nxt_c, date_diff('hour', hour_start, nxt) - 1 AS g,
           unnest(generate_series(hour_start + INTERVAL 1 HOUR, nxt - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hs,
           hour_start AS h0
    FROM nx WHERE date_diff('hour', hour_start, nxt) > 1
), filled AS (
    SELECT location_id, hs AS hour_start, g, date_diff('hour', h0, hs) AS k, c, nxt_c FROM gaps
)
SELECT location_id, hour_start, CAST(CAST(c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) AS temperature,
       'observed' AS source FROM m
UNION ALL
SELECT location_id, hour_start,
       CASE WHEN g <= 6 THEN CAST(CAST(
           sign(c * (g + 1 - k) + nxt_c * k) * ((2 * abs(c * (g + 1 - k) + nxt_c * k) + (g + 1)) // (2 * (g + 1)))
           AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END,
       CASE WHEN g <= 6 THEN 'interpolated' ELSE 'missing' END
FROM filled
"""

ANALOG_DAYS_SQL = _staged() + """
, ph AS (
    SELECT location_id, data_date, observation_hour,
           sum(CAST(temperature_celsius * 100 AS BIGINT)) / count(*) / 100.0 AS m
    FROM stg GROUP BY 1, 2, 3
), full_days AS (
    SELECT location_id, data_date, list(m ORDER BY observation_hour) AS p
    FROM ph GROUP BY 1, 2 HAVING count(*) = 24
), pairs AS (
    SELECT a.location_id, a.data_date, b.data_date AS analog_date,
           sqrt(list_sum(list_transform(range(1, 25), lambda i: (a.p[i] - b.p[i]) * (a.p[i] - b.p[i])))) AS distance
    FROM full_days a JOIN full_days b ON a.location_id = b.location_id AND b.data_date < a.data_date
)
SELECT location_id, data_date, analog_date, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, data_date
                                 ORDER BY distance, analog_date DESC) AS rn FROM pairs
) WHERE rn = 1
"""
