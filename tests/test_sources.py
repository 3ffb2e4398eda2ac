import datetime as dt

import pytest
from pyspark.sql import functions as F
from meteoflux.sources import merge
from meteoflux.sources.ingest import SchemaMismatch, ingest_raw_observations
from meteoflux.sources.marts import latest_version_path, publish, read_published
from rows import raw_rows


def test_ingest_rejects_other_schemas(spark, scratch):
    wrong = raw_rows(spark).withColumn("temperature", F.col("temperature").cast("string"))
    wrong.write.parquet(f"{scratch}/in")
    with pytest.raises(SchemaMismatch):
        ingest_raw_observations(spark, f"{scratch}/in", f"{scratch}/table")


@pytest.mark.parametrize("change", ["'7' AS temperature", "'north' AS station"])
def test_ingest_rejects_one_odd_file_among_others(spark, scratch, change):
    raw_rows(spark).write.parquet(f"{scratch}/in")
    odd = raw_rows(spark).drop(change.split()[-1]).selectExpr("*", change)
    odd.write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(SchemaMismatch):
        ingest_raw_observations(spark, f"{scratch}/in", f"{scratch}/table")


def test_ingest_replaces_only_the_dates_it_loads(spark, scratch):
    raw = raw_rows(spark)
    raw.write.parquet(f"{scratch}/first")
    first = ingest_raw_observations(spark, f"{scratch}/first", f"{scratch}/table")
    assert first.exceptAll(raw).count() == 0 and raw.exceptAll(first).count() == 0
    # A re-delivered 2024-01-09 batch with one row replaces that date only.
    again = raw_rows(spark, [(99, "2024-01-09 05:00", 7.0, "Mist", "2024-01-09")])
    again.write.parquet(f"{scratch}/second")
    table = ingest_raw_observations(spark, f"{scratch}/second", f"{scratch}/table")
    want = raw.where(F.col("fetch_date").isNull() | (F.col("fetch_date") != dt.date(2024, 1, 9))).unionByName(again)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_published_tables_switch_atomically(spark, scratch):
    first = raw_rows(spark).limit(3)
    publish(first, scratch, "t")
    assert read_published(spark, scratch, "t").count() == 3
    # A version written but never committed stays invisible to readers.
    raw_rows(spark).write.parquet(f"{scratch}/t/data/99999999999999999999-uncommitted")
    assert read_published(spark, scratch, "t").count() == 3
    publish(raw_rows(spark), scratch, "t")
    assert read_published(spark, scratch, "t").count() == raw_rows(spark).count()
    assert latest_version_path(spark, scratch, "missing") is None


def test_upsert_stopped_inside_the_overwrite_loses_no_row(spark, scratch, monkeypatch):
    path = f"{scratch}/readings"
    schema = "id int, value string, day int"
    merge.merge_partitions(spark, spark.createDataFrame([(1, "old", 7), (2, "kept", 7)], schema), path, ["id"], "day")
    batch = spark.createDataFrame([(1, "new", 7)], schema)

    def stop_after_deleting(rows, target, partition_col):
        rows.limit(0).write.mode("overwrite").parquet(target)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "_replace_partitions", stop_after_deleting)
        with pytest.raises(RuntimeError, match="stopped"):
            merge.merge_partitions(spark, batch, path, ["id"], "day")
    assert spark.read.schema(schema).parquet(path).count() == 0
    merge.merge_partitions(spark, batch, path, ["id"], "day")
    rows = spark.read.parquet(path).select("id", "value", "day").collect()
    assert sorted(map(tuple, rows)) == [(1, "new", 7), (2, "kept", 7)]
