"""Load raw reading files into the raw table, partitioned by fetch date.

The files must carry exactly the declared columns and types; a file set is rejected before anything
is written if any of its files has another type or column, or if all lack one. The table is partitioned by fetch_date and
written with dynamic partition overwrite, so a load replaces only the fetch dates it contains
(re-landing a day replaces that day) and leaves the others in place. Rows with a NULL fetch
date go to the default partition and read back as NULL.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflux.schemas import RAW_COLUMNS, RAW_SCHEMA


class SchemaMismatch(ValueError):
    """The input files do not carry the declared raw schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_declared_schema(found: T.StructType, declared: T.StructType = RAW_SCHEMA) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"input schema {found.simpleString()} differs from the declared {declared.simpleString()}"
        )


def ingest_raw_observations(
    spark: SparkSession, input_path: str, table_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load the files at input_path into the partitioned raw table; returns the table read back."""
    try:
        found = spark.read.format(file_format).option("mergeSchema", True).load(input_path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"the files at {input_path} have different types for a column") from error
    check_declared_schema(found)
    rows = spark.read.format(file_format).schema(RAW_SCHEMA).load(input_path)
    (
        # Rebalance on the partition column: each fetch date lands in few files, and AQE
        # splits a date that is much larger than the others instead of giving it one task.
        rows.hint("rebalance", "fetch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date")
        .parquet(table_path)
    )
    return read_raw_table(spark, table_path)


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The partitioned raw table with the declared schema and column order."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path).select(*RAW_COLUMNS)


# Reference SQL (DuckDB) for the tests: a load returns exactly the input rows.
RAW_ROWS_SQL = "SELECT * FROM historical_weather_data"
