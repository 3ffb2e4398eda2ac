"""Archival: move raw rows fetched before a cutoff into an archive table, keep the rest live.

The live and archive tables are one commit group (meteoflux.sources.marts.publish_tables):
each run writes the new live table and the new archive table (old archive plus the moved rows)
as fresh versions and then commits both with one record. A run stopped before the commit
leaves the previous pair readable, and the rerun recomputes from that same pair, so rows are
never archived twice or lost. Rows with a NULL fetch date stay live.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.schemas import RAW_COLUMNS, RAW_SCHEMA
from meteoflux.sources.marts import latest_paths, publish_tables

GROUP = "raw_store"


def current_tables(spark: SparkSession, root: str, initial_live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(live, archive) of the newest commit; the initial raw table and an empty archive before any."""
    paths = latest_paths(spark, f"{root}/{GROUP}")
    if paths is None:
        return initial_live.select(*RAW_COLUMNS), spark.createDataFrame([], RAW_SCHEMA)
    return (
        spark.read.schema(RAW_SCHEMA).parquet(paths["live"]),
        spark.read.schema(RAW_SCHEMA).parquet(paths["archive"]),
    )


def archive_old_observations(
    spark: SparkSession, initial_live: DataFrame, root: str, cutoff: dt.date
) -> DataFrame:
    """Archive rows with fetch_date < cutoff; returns archived and live row counts per location."""
    live, archive = current_tables(spark, root, initial_live)
    old = F.col("fetch_date") < F.lit(cutoff)
    moved = live.where(old)
    kept = live.where(~old | F.col("fetch_date").isNull())
    written = publish_tables({"live": kept, "archive": archive.unionByName(moved)}, f"{root}/{GROUP}")
    return archive_counts(written["live"], written["archive"])


def archive_counts(live: DataFrame, archive: DataFrame) -> DataFrame:
    a = archive.groupBy("location_id").agg(F.count(F.lit(1)).alias("archived_rows"))
    l_ = live.groupBy("location_id").agg(F.count(F.lit(1)).alias("live_rows"))
    zero = F.lit(0).cast("long")
    return a.join(l_, "location_id", "full").select(
        "location_id",
        F.coalesce("archived_rows", zero).alias("archived_rows"),
        F.coalesce("live_rows", zero).alias("live_rows"),
    )


# Reference SQL (DuckDB) for the tests, with the job's default cutoff 2024-01-01.
ARCHIVE_COUNTS_SQL = """
SELECT location_id,
       count(*) FILTER (WHERE fetch_date < DATE '2024-01-01') AS archived_rows,
       count(*) FILTER (WHERE fetch_date IS NULL OR fetch_date >= DATE '2024-01-01') AS live_rows
FROM historical_weather_data GROUP BY location_id
"""
