"""Single-operator jobs: each building block of the pipeline exposed on its own.

Every job here is a narrow projection of the shared operators over the input tables (the same
code paths as the composed jobs, not second implementations), so a data team can inspect one
rule at a time: a scan, a cast, a filter, a label, one aggregate, one window, a sort, a sink.
Each has its DuckDB SQL, a projection of the same reference CTEs, for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions import strip_spaces, sunday_zero_weekday
from meteoflux.operators import daily as daily_ops
from meteoflux.operators import reports as report_ops
from meteoflux.operators import staging as staging_ops
from meteoflux.operators import trends as trend_ops
from meteoflux.operators.reports import format_range as range_text
from meteoflux.plans.jobs import AS_OF, RUN_DATE, daily_table, raw_table, staged_table
from meteoflux.plans.refresh import DAILY_MART
from meteoflux.sources.marts import open_tables, publish_tables
from meteoflux.sources.tables import marts_home

DAY = ["location_id", "data_date"]


def _daily(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return daily_table(spark, base_dir).select(*DAY, *cols)


def _trend(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return trend_ops.daily_trends(daily_table(spark, base_dir), AS_OF).select(*DAY, *cols)


def _windows(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return trend_ops.window_columns(daily_table(spark, base_dir)).select(*DAY, *cols)


# Scans and sinks ------------------------------------------------------------------------------


def scan_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table with its declared schema."""
    return raw_table(spark, base_dir)


def scan_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A derived relation read back by name: the daily mart after publication."""
    publish_tables({DAILY_MART: daily_table(spark, base_dir)}, marts_home(spark))
    return open_tables(spark, marts_home(spark), DAILY_MART)[DAILY_MART]


def sink_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging published as a view (no storage) and read by its name."""
    staged_table(spark, base_dir).createOrReplaceTempView("stg_weather_data")
    return spark.table("stg_weather_data")


def sink_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart replaced in full as a stored table, read back."""
    return publish_tables({DAILY_MART: daily_table(spark, base_dir)}, marts_home(spark))[DAILY_MART]


# Projections and filters ----------------------------------------------------------------------


def project_cast_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_table(spark, base_dir).select(
        "id", "location_id", "observation_timestamp", "data_date", "record_created_at"
    )


def project_cast_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_table(spark, base_dir).select("id", "location_id", "temperature_celsius")


def filter_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a reading, an observation time and a fetch date (any value)."""
    return raw_table(spark, base_dir).where(staging_ops.required_present())


def filter_valid_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose reading lies in [-40, 50] (NaN is outside)."""
    return raw_table(spark, base_dir).where(staging_ops.in_range(F.lit(-40.0), F.lit(50.0)))


def filter_quality_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_ops.quality_days(daily_table(spark, base_dir)).select(
        *DAY, "avg_temperature", "min_temperature", "max_temperature", "predominant_condition",
        "data_quality_flag",
    )


def filter_recent(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Daily rows dated on or after as_of minus `days` (inclusive, no upper bound)."""
    return daily_table(spark, base_dir).where(F.col("data_date") >= F.date_sub(F.lit(as_of), days))


def filter_fetch_date(spark: SparkSession, base_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Raw rows of the batch fetched the day before run_date."""
    return raw_table(spark, base_dir).where(F.col("fetch_date") == F.date_sub(F.lit(run_date), 1))


# Scalar functions -----------------------------------------------------------------------------


def trim_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_table(spark, base_dir).select(
        "id", "location_id", "condition", strip_spaces("condition").alias("weather_condition")
    )


def extract_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_table(spark, base_dir).select("id", "location_id", "observation_timestamp", "observation_hour")


def extract_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_table(spark, base_dir).where(F.col("fetch_date").isNotNull())
    return raw.select("id", "location_id", "fetch_date", sunday_zero_weekday("fetch_date").alias("day_of_week"))


def label_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_table(spark, base_dir).select("id", "location_id", "temperature_celsius", "temperature_category")


def label_day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "day_of_week", "day_type")


def label_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "avg_temperature", "daily_temperature_assessment")


def label_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "unique_hours_observed", "data_quality_flag")


def mask_warmup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend(spark, base_dir, "rolling_avg_7day", "rolling_min_7day", "rolling_max_7day")


def delta_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend(spark, base_dir, "temp_change_daily")


def delta_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend(spark, base_dir, "temp_change_weekly")


def label_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend(spark, base_dir, "temp_change_daily", "daily_trend")


def label_vs_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trend(spark, base_dir, "avg_temperature", "rolling_avg_7day", "trend_vs_recent_average")


def format_range(spark: SparkSession, base_dir: str) -> DataFrame:
    d = daily_table(spark, base_dir)
    return d.select(*DAY, range_text(F.col("min_temperature"), F.col("max_temperature")).alias("temperature_range"))


# Aggregates -----------------------------------------------------------------------------------


def agg_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "min_temperature", "max_temperature")


def agg_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "avg_temperature")


def agg_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "temperature_range")


def agg_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "temperature_std_dev")


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "total_observations")


def agg_distinct_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "unique_hours_observed")


def agg_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "predominant_condition")


def agg_distinct_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, "condition_changes")


def agg_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily(spark, base_dir, *[f"{c}_hours" for c in daily_ops.CATEGORIES])


def agg_batch_profile(spark: SparkSession, base_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Rows, first and last observation time of yesterday's batch, over all locations."""
    return filter_fetch_date(spark, base_dir, run_date).agg(
        F.count(F.lit(1)).alias("data_count"),
        F.min("observation_date").alias("min_obs"),
        F.max("observation_date").alias("max_obs"),
    )


# Windows, sorts and top rows ------------------------------------------------------------------


def win_rolling_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "rolling_avg")


def win_rolling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "rolling_min")


def win_rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "rolling_max")


def win_lag_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "mean_one_earlier")


def win_lag_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "mean_seven_earlier")


def win_day_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _windows(spark, base_dir, "day_sequence")


def sort_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart for presentation: each location's newest day first."""
    return daily_table(spark, base_dir).orderBy("location_id", F.desc("data_date"))


def top_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest daily row of each location."""
    d = daily_table(spark, base_dir)
    return report_ops.latest_per_key(d, ("location_id",), "data_date", [c for c in d.columns if c != "location_id"])


# Reference SQL (DuckDB): projections of the same CTEs the composed jobs are checked against.
def _over(prefix: str, body: str) -> str:
    return f"{prefix} {body}"


_STAGED = f"WITH {staging_ops.STAGED_ROWS_CTE}"
_DAILY = daily_ops.daily_rows_sql()
_TRENDS = trend_ops.trends_sql("2025-01-01")


def _daily_cols(*cols: str) -> str:
    return _over(_DAILY, f"SELECT location_id, data_date, {', '.join(cols)} FROM daily")


def _trend_cols(*cols: str) -> str:
    return _over(_TRENDS, f"SELECT location_id, data_date, {', '.join(cols)} FROM trends")


def _week_mean(column: str, name: str) -> str:
    return _over(
        _TRENDS,
        f"SELECT today.location_id, today.data_date, {trend_ops.mean_sql(column)} AS {name} FROM graded today "
        "JOIN graded week ON week.location_id = today.location_id AND today.place - week.place BETWEEN 0 AND 6 GROUP BY ALL",
    )


def _earlier_mean(rows: int, name: str) -> str:
    return _over(
        _TRENDS,
        f"SELECT today.location_id, today.data_date, past.avg_temperature AS {name} FROM graded today "
        f"LEFT JOIN graded past ON past.location_id = today.location_id AND past.place + {rows} = today.place",
    )


RAW_SQL = "SELECT * FROM historical_weather_data"
STAGED_SQL = _over(_STAGED, "SELECT * FROM stg")
DAILY_SQL = _over(_DAILY, "SELECT * FROM daily")
CAST_TIMES_SQL = _over(_STAGED, "SELECT id, location_id, observation_timestamp, data_date, record_created_at FROM stg")
CAST_DECIMAL_SQL = _over(_STAGED, "SELECT id, location_id, temperature_celsius FROM stg")
REQUIRED_SQL = (
    "SELECT * FROM historical_weather_data "
    "WHERE temperature IS NOT NULL AND observation_date IS NOT NULL AND fetch_date IS NOT NULL"
)
VALID_RANGE_SQL = "SELECT * FROM historical_weather_data WHERE NOT isnan(temperature) AND temperature BETWEEN -40 AND 50"
QUALITY_DAYS_SQL = _over(
    _DAILY,
    "SELECT location_id, data_date, avg_temperature, min_temperature, max_temperature, predominant_condition, "
    "data_quality_flag FROM daily WHERE data_quality_flag IN ('complete', 'good')",
)
RECENT_DAYS_SQL = _over(_DAILY, "SELECT * FROM daily WHERE data_date >= DATE '2025-01-01' - INTERVAL 90 DAY")
YESTERDAYS_BATCH_SQL = "SELECT * FROM historical_weather_data WHERE fetch_date = DATE '2024-12-31'"
TRIMMED_CONDITION_SQL = (
    "SELECT id, location_id, condition, trim(condition, ' ') AS weather_condition FROM historical_weather_data"
)
HOURS_SQL = _over(_STAGED, "SELECT id, location_id, observation_timestamp, observation_hour FROM stg")
WEEKDAYS_SQL = (
    "SELECT id, location_id, fetch_date, CAST(dayofweek(fetch_date) AS INTEGER) AS day_of_week "
    "FROM historical_weather_data WHERE fetch_date IS NOT NULL"
)
CATEGORIES_SQL = _over(_STAGED, "SELECT id, location_id, temperature_celsius, temperature_category FROM stg")
DAY_TYPES_SQL = _daily_cols("day_of_week", "day_type")
ASSESSMENTS_SQL = _daily_cols("avg_temperature", "daily_temperature_assessment")
COMPLETENESS_SQL = _daily_cols("unique_hours_observed", "data_quality_flag")
WARMUP_MASK_SQL = _trend_cols("rolling_avg_7day", "rolling_min_7day", "rolling_max_7day")
DAILY_CHANGE_SQL = _trend_cols("temp_change_daily")
WEEKLY_CHANGE_SQL = _trend_cols("temp_change_weekly")
DAILY_TREND_LABELS_SQL = _trend_cols("temp_change_daily", "daily_trend")
VS_RECENT_LABELS_SQL = _trend_cols("avg_temperature", "rolling_avg_7day", "trend_vs_recent_average")
RANGE_TEXT_SQL = _over(
    _DAILY,
    "SELECT location_id, data_date, CAST(min_temperature AS VARCHAR) || '°C to ' || "
    "CAST(max_temperature AS VARCHAR) || '°C' AS temperature_range FROM daily",
)
EXTREMES_SQL = _daily_cols("min_temperature", "max_temperature")
MEANS_SQL = _daily_cols("avg_temperature")
RANGES_SQL = _daily_cols("temperature_range")
DEVIATIONS_SQL = _daily_cols("temperature_std_dev")
COUNTS_SQL = _daily_cols("total_observations")
DISTINCT_HOURS_SQL = _daily_cols("unique_hours_observed")
MODES_SQL = _daily_cols("predominant_condition")
DISTINCT_CONDITIONS_SQL = _daily_cols("condition_changes")
CATEGORY_COUNTS_SQL = _daily_cols("freezing_hours", "cold_hours", "mild_hours", "warm_hours", "hot_hours")
BATCH_PROFILE_SQL = (
    "SELECT count(*) AS data_count, min(observation_date) AS min_obs, max(observation_date) AS max_obs "
    "FROM historical_weather_data WHERE fetch_date = DATE '2024-12-31'"
)
ROLLING_AVG_SQL = _week_mean("avg_temperature", "rolling_avg")
ROLLING_MIN_SQL = _week_mean("min_temperature", "rolling_min")
ROLLING_MAX_SQL = _week_mean("max_temperature", "rolling_max")
LAG_DAY_SQL = _earlier_mean(1, "mean_one_earlier")
LAG_WEEK_SQL = _earlier_mean(7, "mean_seven_earlier")
DAY_SEQUENCE_SQL = _over(_TRENDS, "SELECT location_id, data_date, CAST(place AS INTEGER) AS day_sequence FROM graded")
LATEST_DAY_SQL = _over(
    _DAILY,
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY data_date DESC) rn "
    "FROM daily) WHERE rn = 1",
)
