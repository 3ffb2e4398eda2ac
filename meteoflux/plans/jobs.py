"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(historical_weather_data, weather_locations, climate_zone_limits as <name>.parquet) and returns
the job's result DataFrame. Jobs that write tables write them below the cluster's shared folder
(spark.checkpoint.dir) and return what they read back. Marts have a fixed home there, where readers
open them by name and a later run replaces them; other tables get a fresh folder per run.

The date arguments default to the run that follows the last fetch batch of the history
(run date and as-of date 2025-01-01); every job accepts its own dates as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meteoflux.operators import conditions as condition_ops
from meteoflux.operators import daily as daily_ops
from meteoflux.operators import forecast as forecast_ops
from meteoflux.operators import gaps as gap_ops
from meteoflux.operators import history as history_ops
from meteoflux.operators import ingestion as ingestion_ops
from meteoflux.operators import quality as quality_ops
from meteoflux.operators import readings as reading_ops
from meteoflux.operators import regimes as regime_ops
from meteoflux.operators import reports as report_ops
from meteoflux.operators import rollups as rollup_ops
from meteoflux.operators import series as series_ops
from meteoflux.operators import spatial as spatial_ops
from meteoflux.operators import staging as staging_ops
from meteoflux.operators import trends as trend_ops
from meteoflux.operators.catalog import profile_tables
from meteoflux.plans import refresh as refresh_plan
from meteoflux.sources import tables
from meteoflux.sources.marts import open_tables, publish_tables
from meteoflux.sources.tables import marts_home, new_run_dir

RUN_DATE = dt.date(2025, 1, 1)
AS_OF = dt.date(2025, 1, 1)


def raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_raw(spark, tables.table_path(base_dir, tables.RAW_TABLE))


def locations_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_locations(spark, tables.table_path(base_dir, tables.LOCATIONS_TABLE))


def zone_limits_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_zone_limits(spark, tables.table_path(base_dir, tables.ZONE_LIMITS_TABLE))


def staged_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging_ops.stage_observations(raw_table(spark, base_dir))


def daily_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_summary(staged_table(spark, base_dir))


def stored_daily_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart for jobs that use it more than once: the raw table is read a single time."""
    return daily_table(spark, base_dir).checkpoint()


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return publish_tables({name: rows}, marts_home(spark))[name]


def trends_table(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trend_ops.daily_trends(daily_table(spark, base_dir), as_of)


# Core pipeline -------------------------------------------------------------------------------


def stage_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, cast and labelled readings."""
    return staged_table(spark, base_dir)


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily mart, replaced in full under its name and read back."""
    return _published(spark, refresh_plan.DAILY_MART, daily_table(spark, base_dir))


def daily_trends(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The trends mart for `as_of`, replaced in full under its name and read back."""
    return _published(spark, refresh_plan.TRENDS_MART, trends_table(spark, base_dir, as_of))


def business_summary(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    daily = stored_daily_table(spark, base_dir)
    return report_ops.business_summary(daily, trend_ops.daily_trends(daily, as_of))


def report_recent_trends(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return report_ops.report_recent_trends(trends_table(spark, base_dir, as_of), as_of)


def report_distribution(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return report_ops.report_distribution(daily_table(spark, base_dir), as_of)


def check_unique_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.check_unique_id(raw_table(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.check_not_null(raw_table(spark, base_dir))


def check_plausibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.check_plausibility(daily_table(spark, base_dir))


def check_freshness(spark: SparkSession, base_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return quality_ops.check_freshness(
        raw_table(spark, base_dir), locations_table(spark, base_dir), run_date
    )


def check_report(
    spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, on_failed_check: str = "stop"
) -> DataFrame:
    """Publish both marts, then count the failures of the six data tests. A failed test ends the run
    with an error and leaves the new marts in place; with on_failed_check='report' it goes on."""
    marts = _publish_marts(spark, base_dir, as_of)
    report = quality_ops.check_report(raw_table(spark, base_dir), marts[refresh_plan.DAILY_MART]).checkpoint()
    refresh_plan.report_failures(report, on_failed_check)
    return report


def _publish_marts(spark: SparkSession, base_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    daily = stored_daily_table(spark, base_dir)
    marts = {refresh_plan.DAILY_MART: daily, refresh_plan.TRENDS_MART: trend_ops.daily_trends(daily, as_of)}
    return publish_tables(marts, marts_home(spark))


def publish_mart_catalog(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace both marts together, then profile every column of the tables that readers find by name."""
    _publish_marts(spark, base_dir, as_of)
    return profile_tables(open_tables(spark, marts_home(spark), refresh_plan.DAILY_MART, refresh_plan.TRENDS_MART))


def daily_mart_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each daily row that scheduled runs published, written as a table."""
    versions = history_ops.mart_versions(raw_table(spark, base_dir))
    return _published(spark, "daily_mart_versions", versions.select(*history_ops.VERSION_COLUMNS))


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each scheduled run saw, and how the data tests stood at that moment."""
    return history_ops.run_history(raw_table(spark, base_dir))


def forecast_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily means next to what the marts showed a day earlier, written as a table."""
    return _published(spark, "forecast_training_rows", history_ops.forecast_training_rows(raw_table(spark, base_dir)))


def restate_by_observed_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily temperatures by the day of the readings next to the published means, written as a table."""
    staged = staged_table(spark, base_dir)
    restated = history_ops.restate_by_observed_day(staged, daily_ops.daily_summary(staged))
    return _published(spark, "restated_days", restated)


def refresh_marts(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date = RUN_DATE,
    as_of: dt.date = AS_OF,
    on_failed_check: str = "stop",
) -> DataFrame:
    """The daily run: stops at a missing batch and, unless told to report them only, at failed checks."""
    return refresh_plan.refresh_marts(
        spark,
        raw_table(spark, base_dir),
        locations_table(spark, base_dir),
        marts_home(spark),
        run_date,
        as_of,
        on_failed_check=on_failed_check,
    )


def refresh_marts_rerun(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date = RUN_DATE,
    as_of: dt.date = AS_OF,
    on_failed_check: str = "stop",
    stop_after: str = "daily",
) -> DataFrame:
    """A run stopped after `stop_after`, then started again with the same arguments."""
    return refresh_plan.refresh_after_stop(
        spark,
        raw_table(spark, base_dir),
        locations_table(spark, base_dir),
        marts_home(spark),
        run_date,
        as_of,
        stop_after=stop_after,
        on_failed_check=on_failed_check,
    )


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw rows with their reason, written next to the staged rows and read back."""
    from meteoflux.plans.tables_out import write_staged_and_quarantine

    return write_staged_and_quarantine(spark, raw_table(spark, base_dir), new_run_dir(spark, "stage"))


def stage_regional_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging_ops.stage_regional_limits(
        raw_table(spark, base_dir), locations_table(spark, base_dir), zone_limits_table(spark, base_dir)
    )


# Rollups --------------------------------------------------------------------------------------

def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.monthly_summary(daily_table(spark, base_dir))


def weekly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.weekly_summary(daily_table(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.hourly_profile(staged_table(spark, base_dir))


def hourly_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.hourly_resample(staged_table(spark, base_dir))


def temperature_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.temperature_histogram(staged_table(spark, base_dir))


def exact_daily_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.exact_daily_median(staged_table(spark, base_dir))


def approx_daily_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.approx_daily_quantiles(staged_table(spark, base_dir))


def year_over_year_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.year_over_year_monthly(daily_table(spark, base_dir))


def weekday_weekend_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.weekday_weekend_comparison(daily_table(spark, base_dir))


def condition_frequency_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.condition_frequency_by_month(staged_table(spark, base_dir))


def annual_location_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.annual_location_ranking(daily_table(spark, base_dir))


def zone_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.zone_daily_summary(staged_table(spark, base_dir), locations_table(spark, base_dir))


def country_zone_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup_ops.country_zone_rollup(staged_table(spark, base_dir), locations_table(spark, base_dir))


# Day series -----------------------------------------------------------------------------------


def seasonal_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.seasonal_anomaly(daily_table(spark, base_dir))


def degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.degree_days(daily_table(spark, base_dir))


def freezing_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.freezing_streaks(daily_table(spark, base_dir))


def heat_wave_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.heat_wave_episodes(daily_table(spark, base_dir))


def record_highs_lows(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.record_highs_lows(daily_table(spark, base_dir))


def top_hottest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.top_hottest_days(daily_table(spark, base_dir))


def frost_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.frost_dates(daily_table(spark, base_dir))


def exponential_smoothing_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.exponential_smoothing_daily(daily_table(spark, base_dir))


def linear_trend_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.linear_trend_per_location(daily_table(spark, base_dir))


def seasonal_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.seasonal_decomposition(daily_table(spark, base_dir))


def changepoint_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_ops.changepoint_detection(daily_table(spark, base_dir))


def mast_sensor_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods over which each unattended field mast kept its level and daily spread."""
    raw = tables.read_raw(spark, tables.table_path(base_dir, tables.MASTS_TABLE))
    return regime_ops.sensor_regimes(daily_ops.daily_summary(staging_ops.stage_observations(raw)))


def forecast_next_day_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.forecast_next_day_mean(stored_daily_table(spark, base_dir))


# Readings -------------------------------------------------------------------------------------


def condition_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.condition_transitions(staged_table(spark, base_dir))


def dedupe_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.dedupe_raw_rows(raw_table(spark, base_dir))


def latest_reading_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.latest_reading_per_location(staged_table(spark, base_dir))


def dedupe_refetched_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated readings, written as a table and read back."""
    path = f"{new_run_dir(spark, 'dedupe')}/readings"
    reading_ops.dedupe_refetched_readings(staged_table(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def batch_profile_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.batch_profile_by_location(raw_table(spark, base_dir))


def reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.reading_outliers(staged_table(spark, base_dir))


def sample_readings_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.sample_readings_by_location(staged_table(spark, base_dir))


def gap_fill_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.gap_fill_hourly(rollup_ops.hourly_resample(staged_table(spark, base_dir)))


def fill_long_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned temperatures for gaps too long for a straight line, with a test on hidden dates."""
    hourly = rollup_ops.hourly_resample(staged_table(spark, base_dir)).checkpoint()
    return gap_ops.fill_long_gaps(hourly)


def hourly_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.hourly_coverage_gaps(staged_table(spark, base_dir))


def analog_day_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_ops.analog_day_search(staged_table(spark, base_dir))


# Conditions -----------------------------------------------------------------------------------


def condition_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return condition_ops.condition_vocabulary(staged_table(spark, base_dir))


def condition_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return condition_ops.condition_case_variants(staged_table(spark, base_dir))


def approx_condition_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return condition_ops.approx_condition_heavy_hitters(
        staged_table(spark, base_dir), locations_table(spark, base_dir)
    )


# Ingestion and register quality ---------------------------------------------------------------


def quality_scorecard_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_table(spark, base_dir)
    return ingestion_ops.quality_scorecard_by_location(
        raw, daily_ops.daily_summary(staging_ops.stage_observations(raw))
    )


def orphan_location_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.orphan_location_readings(raw_table(spark, base_dir), locations_table(spark, base_dir))


def location_register_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.location_register_checks(
        locations_table(spark, base_dir), zone_limits_table(spark, base_dir)
    )


def refetched_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.refetched_readings(raw_table(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.late_arrivals(raw_table(spark, base_dir))


def ingestion_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.ingestion_lag_quantiles(raw_table(spark, base_dir))


def missing_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.missing_batches(raw_table(spark, base_dir), locations_table(spark, base_dir))


def monthly_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.monthly_completeness(daily_table(spark, base_dir), locations_table(spark, base_dir))


def regional_plausibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingestion_ops.regional_plausibility(
        daily_table(spark, base_dir), locations_table(spark, base_dir), zone_limits_table(spark, base_dir)
    )


# Across locations -----------------------------------------------------------------------------


def neighbor_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial_ops.neighbor_deviation(stored_daily_table(spark, base_dir), locations_table(spark, base_dir))


def zone_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial_ops.zone_pair_correlation(daily_table(spark, base_dir), locations_table(spark, base_dir))


def climate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial_ops.climate_clusters(stored_daily_table(spark, base_dir))


# Tables written by the jobs -------------------------------------------------------------------


def ingest_raw_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw reading files into a fetch-date partitioned table and read it back."""
    from meteoflux.sources.ingest import ingest_raw_observations as ingest

    target = f"{new_run_dir(spark, 'ingest')}/historical_weather_data"
    return ingest(spark, tables.table_path(base_dir, tables.RAW_TABLE), target)


def archive_old_observations(
    spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Archive raw rows fetched before `cutoff`; per-location archived and live counts."""
    from meteoflux.plans.archive import archive_old_observations as archive

    return archive(spark, raw_table(spark, base_dir), new_run_dir(spark, "archive"), cutoff)


def refresh_marts_incremental(
    spark: SparkSession,
    base_dir: str,
    watermark: dt.datetime = dt.datetime(2024, 12, 1),
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Bootstrap the daily mart from rows created up to `watermark`, then upsert the rest.

    Returns the merged daily mart; the trends of the affected locations are rewritten too.
    """
    from pyspark.sql import functions as F

    from meteoflux.plans import incremental

    raw = raw_table(spark, base_dir)
    root = new_run_dir(spark, "incremental")
    mart = f"{root}/daily_weather_summary"
    incremental.bootstrap_daily_mart(spark, raw, mart, watermark)
    daily_before = incremental.read_daily_mart(spark, mart)
    trends_path = incremental.refresh_trends_for(
        spark, daily_before, None, daily_before.select("location_id").distinct(), root, as_of
    )
    incremental.upsert_daily(spark, raw, mart, watermark)
    daily = incremental.read_daily_mart(spark, mart)
    affected = raw.where(F.col("created_at") > F.lit(watermark)).select("location_id").distinct()
    incremental.refresh_trends_for(spark, daily, spark.read.parquet(trends_path), affected, root, as_of)
    return daily
