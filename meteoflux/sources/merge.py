"""Upsert into a partitioned parquet table by rewriting only the partitions that change.

Without a transactional table format, an upsert is: read the rows of the touched partitions,
drop the ones whose key is being replaced, add the new rows, and overwrite just those
partitions (dynamic partition overwrite). An overwrite deletes old files before the new ones are
in place, so the merged rows are first published as a table of their own next to the target. A
run that stops inside the overwrite therefore loses nothing: the next upsert finishes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.sources.marts import latest_version_path, publish


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at path, or an empty one with `schema` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return False
        raise


def _replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _apply_merge(spark: SparkSession, merged_path: str, path: str, partition_col: str) -> None:
    """Put published merged rows in place and record that this is done."""
    _replace_partitions(spark.read.parquet(merged_path), path, partition_col)
    publish(spark.createDataFrame([(merged_path,)], "merged string"), f"{path}_state", "applied")


def finish_stopped_merge(spark: SparkSession, path: str, partition_col: str) -> None:
    """Put the merged rows of an upsert in place that stopped before it was done, if there is one."""
    merged = latest_version_path(spark, f"{path}_state", "merged")
    if merged is None:
        return
    applied = latest_version_path(spark, f"{path}_state", "applied")
    if applied is None or spark.read.parquet(applied).first()["merged"] != merged:
        _apply_merge(spark, merged, path, partition_col)


def merge_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
) -> None:
    """Replace rows of `path` whose keys appear in `updates` (which must carry partition_col)."""
    finish_stopped_merge(spark, path, partition_col)
    updates = updates.checkpoint(eager=True)  # used three times below
    # The touched partition values (dates or hash buckets) are few; filtering on them as
    # literals prunes the read to those partition folders.
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    carried = (
        read_or_empty(spark, path, updates.schema)
        .select(*updates.columns)
        .where(F.col(partition_col).isin(touched))
        .join(updates.select(*keys), keys, "left_anti")
    )
    merged = publish(carried.unionByName(updates), f"{path}_state", "merged")
    _apply_merge(spark, merged, path, partition_col)
