"""Parquet readers for the three input tables and the shared work folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meteoflux.schemas import LOCATION_SCHEMA, RAW_SCHEMA, ZONE_LIMITS_SCHEMA

RAW_TABLE = "historical_weather_data"
MASTS_TABLE = "field_mast_readings"
LOCATIONS_TABLE = "weather_locations"
ZONE_LIMITS_TABLE = "climate_zone_limits"


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the declared seven-column schema (never an inferred one)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The location register."""
    return spark.read.schema(LOCATION_SCHEMA).parquet(path)


def read_zone_limits(spark: SparkSession, path: str) -> DataFrame:
    """Per climate-zone validation limits."""
    return spark.read.schema(ZONE_LIMITS_SCHEMA).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    Tables written by the jobs and checkpoints live below it, so that every executor sees them
    and a lost executor never takes written state with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def marts_home(spark: SparkSession) -> str:
    """Where the marts live from run to run: readers open them there by name, and later runs replace them."""
    return f"{shared_dir(spark)}/meteoflux/marts"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/meteoflux/{purpose}/{uuid.uuid4().hex}"
