"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def stored(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """The rows, written below the shared checkpoint folder and read back.

    A lost executor takes none of them along, and what was computed without a fixed order, such as
    partition numbers, stays as it was written.
    """
    spark = rows.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/{purpose}-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
