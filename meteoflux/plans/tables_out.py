"""Jobs that write their results as tables next to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.operators.staging import quarantine_rejected_rows, stage_observations


def write_staged_and_quarantine(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the staged rows and the quarantined rows side by side; return the quarantine table.

    Each output is a narrow filter over the raw table, so the two writes are two scans with
    pushed-down filters and no shuffle; nothing is cached.
    """
    stage_observations(raw).write.mode("errorifexists").parquet(f"{target}/stg_weather_data")
    quarantine_rejected_rows(raw).write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")
