"""Data tests. Each check returns the violating rows (an empty result is a pass), and
check_report counts all six in one small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.trends import as_date
from meteoflux.schemas import (
    DEFAULT_MAX_DAILY_MEAN,
    DEFAULT_MAX_DAILY_RANGE,
    DEFAULT_MIN_DAILY_MEAN,
    RAW_COLUMNS,
)

NOT_NULL_COLUMNS = ("id", "observation_date", "temperature", "fetch_date")


def check_unique_id(raw: DataFrame) -> DataFrame:
    """Non-NULL id values carried by more than one raw row, with their row counts."""
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(raw: DataFrame, columns: tuple[str, ...] = NOT_NULL_COLUMNS) -> DataFrame:
    """One output row per (raw row, tested column that is NULL in it), in one scan of the table."""
    any_null = None
    for c in columns:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return raw.where(any_null).select(F.explode(broken).alias("column_name"), *RAW_COLUMNS)


def implausible(
    min_mean: Column | float = DEFAULT_MIN_DAILY_MEAN,
    max_mean: Column | float = DEFAULT_MAX_DAILY_MEAN,
    max_range: Column | float = DEFAULT_MAX_DAILY_RANGE,
) -> Column:
    """Strict plausibility test of a daily row (the limits themselves pass)."""
    avg, lo, hi = F.col("avg_temperature"), F.col("min_temperature"), F.col("max_temperature")
    return (avg < min_mean) | (avg > max_mean) | (lo > hi) | (F.abs(hi - lo) > max_range)


def check_plausibility(daily: DataFrame) -> DataFrame:
    """Daily rows with implausible temperatures for the default climate."""
    return daily.where(implausible()).select(
        "location_id", "data_date", "avg_temperature", "min_temperature", "max_temperature"
    )


def freshness_status(count: Column) -> Column:
    """missing for no rows, limited for 1-11, ok for 12 or more."""
    return F.when(count == 0, "missing").when(count < 12, "limited").otherwise("ok")


def check_freshness(
    raw: DataFrame, locations: DataFrame, run_date: dt.date | str | Column | None = None
) -> DataFrame:
    """Grade yesterday's fetch batch of every registered location.

    Only the batch's rows are read (the fetch_date predicate reaches the scan, and prunes whole
    partitions when the raw table is partitioned by fetch_date). The per-location counts are
    right-joined to the register so that a location without rows shows up as missing.
    """
    expected = F.date_sub(as_date(run_date), 1)
    batch = (
        raw.where(F.col("fetch_date") == expected)
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("data_count"),
            F.min("observation_date").alias("min_obs"),
            F.max("observation_date").alias("max_obs"),
        )
    )
    count = F.coalesce(F.col("data_count"), F.lit(0).cast("long"))
    return (
        locations.select("location_id")
        .join(batch, "location_id", "left")
        .select(
            "location_id",
            expected.alias("data_date"),
            count.alias("data_count"),
            "min_obs",
            "max_obs",
            freshness_status(count).alias("status"),
        )
    )


class StaleDataError(RuntimeError):
    """Raised when the expected fetch batch has no rows at all."""


class DataTestFailure(RuntimeError):
    """Raised when a data test fails after the marts were published."""


def freshness_gate(freshness: DataFrame, raw: DataFrame, run_date) -> dict:
    """Stop when no raw row has the expected fetch date; report limited locations and go on.

    Only one aggregated row reaches the driver.
    """
    expected = F.date_sub(as_date(run_date), 1)
    batch_rows = raw.where(F.col("fetch_date") == expected).agg(F.count(F.lit(1))).first()[0]
    summary = freshness.agg(
        F.count_if(F.col("status") == "limited").alias("limited"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "ok").alias("ok"),
    ).first()
    result = {"batch_rows": batch_rows, **summary.asDict()}
    if batch_rows == 0:
        raise StaleDataError(f"no raw rows were fetched on the expected date ({result})")
    return result


def check_report(raw: DataFrame, daily: DataFrame) -> DataFrame:
    """The six data tests as one table: check_name, failures, passed."""
    nulls = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS]
    )
    not_null = nulls.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"not_null_{c}").alias("check_name"), F.col(f"not_null_{c}").alias("failures"))
                    for c in NOT_NULL_COLUMNS
                ]
            )
        ).alias("r")
    ).select("r.*")
    unique = check_unique_id(raw).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_id").alias("check_name"), "failures"
    )
    plausible = check_plausibility(daily).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("plausible_daily").alias("check_name"), "failures"
    )
    return (
        unique.unionByName(not_null)
        .unionByName(plausible)
        .select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
    )


__all__ = [
    "DataTestFailure",
    "StaleDataError",
    "check_freshness",
    "check_not_null",
    "check_plausibility",
    "check_report",
    "check_unique_id",
    "freshness_gate",
    "implausible",
]


# Reference SQL (DuckDB), for the tests; the run date is the jobs' default.
DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_records FROM historical_weather_data
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, * FROM historical_weather_data WHERE {c} IS NULL"
    for c in NOT_NULL_COLUMNS
)


def _daily_prefix() -> str:
    from meteoflux.operators.daily import daily_rows_sql

    return daily_rows_sql()


IMPLAUSIBLE_DAYS_SQL = _daily_prefix() + """
SELECT location_id, data_date, avg_temperature, min_temperature, max_temperature FROM daily
WHERE avg_temperature < -30 OR avg_temperature > 45 OR min_temperature > max_temperature
   OR abs(max_temperature - min_temperature) > 40
"""

FRESHNESS_SQL = """
WITH b AS (
    SELECT location_id, count(*) AS data_count, min(observation_date) AS min_obs,
           max(observation_date) AS max_obs
    FROM historical_weather_data WHERE fetch_date = DATE '2024-12-31' GROUP BY location_id
)
SELECT l.location_id, DATE '2024-12-31' AS data_date, coalesce(b.data_count, 0) AS data_count,
       b.min_obs, b.max_obs,
       CASE WHEN coalesce(b.data_count, 0) = 0 THEN 'missing'
            WHEN b.data_count < 12 THEN 'limited' ELSE 'ok' END AS status
FROM weather_locations l LEFT JOIN b USING (location_id)
"""

CHECK_REPORT_SQL = _daily_prefix() + """
, r AS (
    SELECT 'unique_id' AS check_name,
           (SELECT count(*) FROM (SELECT id FROM historical_weather_data WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_id', count(*) FILTER (WHERE id IS NULL) FROM historical_weather_data
    UNION ALL SELECT 'not_null_observation_date', count(*) FILTER (WHERE observation_date IS NULL)
              FROM historical_weather_data
    UNION ALL SELECT 'not_null_temperature', count(*) FILTER (WHERE temperature IS NULL)
              FROM historical_weather_data
    UNION ALL SELECT 'not_null_fetch_date', count(*) FILTER (WHERE fetch_date IS NULL)
              FROM historical_weather_data
    UNION ALL SELECT 'plausible_daily', count(*) FROM daily
              WHERE avg_temperature < -30 OR avg_temperature > 45
                 OR min_temperature > max_temperature OR abs(max_temperature - min_temperature) > 40
)
SELECT check_name, failures, failures = 0 AS passed FROM r
"""
