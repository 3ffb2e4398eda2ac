"""Versioned publication of marts.

A plain parquet overwrite deletes the old files before the new ones land, so a stopped run can
leave a half-written table and a reader can see a mix. Instead every publication writes a new,
never reused version folder and only then appends a one-line commit record. Readers follow the
newest commit, so they see either the old or the new table in full, and a rerun after a stop
simply publishes again. Old versions are left in place for time travel and are not removed here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _version() -> str:
    # Zero-padded nanoseconds first, so that name order is commit-time order.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of table `name` under `root` and commit it; returns its path."""
    version = _version()
    path = f"{root.rstrip('/')}/{name}/data/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    record = spark.createDataFrame([(name, version, path)], "name string, version string, path string")
    record.coalesce(1).write.mode("errorifexists").json(
        f"{root.rstrip('/')}/{name}/_commits/{version}"
    )
    return path


def latest_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of `name`, or None when nothing was committed."""
    commits_glob = f"{root.rstrip('/')}/{name}/_commits/*"
    try:
        commits = spark.read.schema("name string, version string, path string").json(commits_glob)
        row = commits.orderBy(F.desc("version")).select("path").first()
    except Exception as exc:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["path"]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table `name`."""
    path = latest_version_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, home: str, name: str) -> str:
    """Write `df` as a new version of table `name`, which readers do not see until it is released."""
    path = f"{home.rstrip('/')}/data/{_version()}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def release(spark: SparkSession, paths: dict[str, str], home: str) -> None:
    """Let readers of `home` see these table versions, all from the same moment on.

    One record names the current version of every table, so no reader sees one of them moved
    without the others. Tables of the home that are not named stay as they are.
    """
    current = (latest_paths(spark, home) or {}) | paths
    record = spark.createDataFrame([(_version(), current)], RELEASE)
    record.coalesce(1).write.mode("errorifexists").json(f"{home.rstrip('/')}/_commits/{record.first()['version']}")


RELEASE = "version string, paths map<string,string>"


def latest_paths(spark: SparkSession, home: str) -> dict[str, str] | None:
    """Paths of the current version of every table of a home, or None before the first release."""
    try:
        row = spark.read.schema(RELEASE).json(f"{home.rstrip('/')}/_commits/*").orderBy(F.desc("version")).select("paths").first()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else dict(row["paths"])


def publish_tables(tables: dict[str, DataFrame], home: str) -> dict[str, DataFrame]:
    """Replace several tables of a home together; returns them as written."""
    spark = next(iter(tables.values())).sparkSession
    paths = {name: write_version(df, home, name) for name, df in tables.items()}
    release(spark, paths, home)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def open_tables(spark: SparkSession, home: str, *names: str) -> dict[str, DataFrame]:
    """The named tables of a home, all from the same release."""
    paths = latest_paths(spark, home) or {}
    missing = [name for name in names if name not in paths]
    if missing:
        raise FileNotFoundError(f"not published under {home}: {', '.join(missing)}")
    return {name: spark.read.parquet(paths[name]) for name in names}
