"""Incremental refresh: upsert only the location days touched by newly landed raw rows.

The daily mart is stored partitioned by data_date. New rows (created_at after the recorded
watermark) name the affected (location_id, data_date) keys; those days are recomputed from all
of their raw rows (a semi-join, so only the affected days' rows are aggregated) and replace
their mart rows, while the other rows of the affected date partitions are carried over. Only
the affected partitions are rewritten (meteoflux.sources.merge), from published merged rows, so a plan
never overwrites the files it reads. The created_at watermark is committed next to the mart. Every step is deterministic, so a rerun after a stop
writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.staging import stage_observations
from meteoflux.operators.trends import daily_trends
from meteoflux.schemas import DAILY_COLUMNS
from meteoflux.sources.marts import publish
from meteoflux.sources.merge import merge_partitions

DAY_KEYS = ["location_id", "data_date"]


def write_daily_partitions(df: DataFrame, mart_path: str, mode: str = "overwrite") -> None:
    """Replace the date partitions present in `df`; other partitions stay untouched."""
    (
        df.select(*DAILY_COLUMNS)
        .hint("rebalance", "data_date")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_date")
        .parquet(mart_path)
    )


def read_daily_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return spark.read.parquet(mart_path).select(*DAILY_COLUMNS)


def bootstrap_daily_mart(
    spark: SparkSession, raw: DataFrame, mart_path: str, watermark: dt.datetime
) -> None:
    """Build the mart from the raw rows created up to `watermark` and record the watermark."""
    upto = raw.where(F.col("created_at") <= F.lit(watermark))
    write_daily_partitions(daily_summary(stage_observations(upto)), mart_path)
    record_watermark(spark, mart_path + "_state", watermark)


def record_watermark(spark: SparkSession, state_root: str, watermark: dt.datetime) -> None:
    """Commit the created_at watermark that the mart now covers."""
    rec = spark.createDataFrame([(watermark,)], "watermark timestamp_ntz")
    publish(rec, state_root, "watermark")


def upsert_days(spark: SparkSession, all_raw: DataFrame, affected: DataFrame, mart_path: str) -> None:
    """Recompute the (location_id, data_date) days in `affected` from `all_raw` and upsert them.

    Only the affected days' raw rows are aggregated: the affected dates prune the scan (when the
    raw table is partitioned by fetch_date) and a semi-join keeps the affected locations.
    """
    # The affected fetch dates are bounded by the calendar; as literals they prune a raw table
    # partitioned by fetch_date to those folders before the semi-join picks the locations.
    dates = [r[0] for r in affected.select("data_date").distinct().collect()]
    affected_raw = all_raw.where(F.col("fetch_date").isin(dates)).join(
        affected.withColumnRenamed("data_date", "fetch_date"), ["location_id", "fetch_date"], "left_semi"
    )
    recomputed = daily_summary(stage_observations(affected_raw)).select(*DAILY_COLUMNS)
    # New rows only add to a day, so an affected day never loses its row: an upsert suffices.
    merge_partitions(spark, recomputed, mart_path, DAY_KEYS, "data_date")


def upsert_daily(
    spark: SparkSession, raw: DataFrame, mart_path: str, watermark: dt.datetime
) -> dt.datetime | None:
    """Merge raw rows created after `watermark` into the mart; returns the new watermark."""
    new_rows = raw.where(F.col("created_at") > F.lit(watermark))
    affected = (
        new_rows.where(F.col("fetch_date").isNotNull())
        .select("location_id", F.col("fetch_date").alias("data_date"))
        .distinct()
    )
    upsert_days(spark, raw, affected, mart_path)
    latest = new_rows.agg(F.max("created_at")).first()[0]
    if latest is not None:
        record_watermark(spark, mart_path + "_state", latest)
    return latest


def refresh_trends_for(
    spark: SparkSession,
    daily: DataFrame,
    previous_trends: DataFrame | None,
    locations: DataFrame,
    target: str,
    as_of: dt.date,
) -> str:
    """Recompute trends of the given locations and carry the others over; publishes a new version."""
    fresh = daily_trends(daily.join(locations, "location_id", "left_semi"), as_of)
    if previous_trends is not None:
        fresh = previous_trends.join(locations, "location_id", "left_anti").unionByName(fresh)
    return publish(fresh, target, "weather_trends")


__all__ = [
    "bootstrap_daily_mart",
    "read_daily_mart",
    "record_watermark",
    "refresh_trends_for",
    "upsert_daily",
    "write_daily_partitions",
]
