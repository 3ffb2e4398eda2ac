"""Streaming jobs end with the same content as the batch jobs, also across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.staging import quarantine_rejected_rows, stage_observations
from meteoflux.streaming import jobs as streams
from rows import raw_rows


def land(spark, landing, parts=3):
    raw = raw_rows(spark, created_at=dt.datetime(2024, 1, 11))
    ids = F.coalesce(F.col("id"), F.lit(0))
    for k in range(parts):
        raw.where(ids % parts == k).coalesce(1).write.mode("append").parquet(landing)
    return raw


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_staging_and_quarantine(spark, scratch):
    raw = land(spark, f"{scratch}/landing")
    quarantine = streams.stream_quarantine(spark, f"{scratch}/landing", scratch)
    staged = spark.read.parquet(f"{scratch}/stg_weather_data")
    assert same(staged, stage_observations(raw))
    assert same(quarantine, quarantine_rejected_rows(raw))


def test_stream_restart_loses_and_repeats_nothing(spark, scratch):
    raw = land(spark, f"{scratch}/landing")
    out = streams.stream_restart_from_checkpoint(spark, f"{scratch}/landing", scratch, stop_after_batches=1)
    assert same(out, stage_observations(raw))


def test_stream_dedupe_ids_writes_each_id_once(spark, scratch):
    land(spark, f"{scratch}/landing")
    out = streams.stream_dedupe_ids(spark, f"{scratch}/landing", scratch)
    assert out.count() == out.select("id").distinct().count() == 18
    assert spark.read.parquet(f"{scratch}/quarantine_null_id").count() == 1


def test_stream_latest_and_hourly(spark, scratch):
    raw = land(spark, f"{scratch}/landing")
    latest = streams.stream_latest_reading(spark, f"{scratch}/landing", scratch)
    r = latest.first()
    assert (r.location_id, r.id, str(r.temperature_celsius)) == (1, 20, "-1.01")
    hourly = streams.stream_hourly_resample(spark, f"{scratch}/landing", scratch)
    assert hourly.count() == stage_observations(raw).select(F.date_trunc("hour", "observation_timestamp")).distinct().count()


def test_stream_freshness_counts_every_row(spark, scratch):
    from meteoflux.operators.quality import freshness_status

    raw = land(spark, f"{scratch}/landing")
    got = streams.stream_freshness_monitor(spark, f"{scratch}/landing", scratch)
    want = (
        raw.where(F.col("fetch_date").isNotNull())
        .groupBy("location_id", "fetch_date")
        .agg(
            F.count(F.lit(1)).alias("data_count"),
            F.min("observation_date").alias("min_obs"),
            F.max("observation_date").alias("max_obs"),
        )
        .withColumn("status", freshness_status(F.col("data_count")))
    )
    assert same(got, want.select(*got.columns))
