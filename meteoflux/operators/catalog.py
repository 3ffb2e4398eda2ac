"""Column profiles of tables, for a data catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, exact number of distinct values, lowest and highest value as text.

    All columns are profiled in one aggregation, so the table is read once. Numbers compare as
    numbers, text by code point; an empty table has counts of 0 and no values.
    """
    measures = []
    for column in table.columns:
        value = F.col(f"`{column}`")
        measures.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_distinct(value).alias("distinct_count"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
            )
        )
    return table.agg(F.array(*measures).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several named tables."""
    return reduce(DataFrame.union, (profile_table(table, name) for name, table in tables.items()))


# Reference SQL (DuckDB) for the tests: the same profile of one stored column, to be filled in.
COLUMN_PROFILE_SQL = """
SELECT count(*) AS row_count, count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value
FROM read_parquet('{path}/*.parquet')
"""
