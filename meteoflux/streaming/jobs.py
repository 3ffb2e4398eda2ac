"""Streaming counterparts of the batch jobs.

Sinks and their exactly-once guarantees:
  - append sinks (staged rows, quarantine, de-duplicated raw rows, hourly windows) are parquet
    file sinks, whose commit log makes each micro-batch visible exactly once;
  - upsert sinks (daily mart, trends, freshness, latest reading, hourly means) are written by
    foreachBatch with meteoflux.sources.merge: a batch is identified by its batch id, its raw
    rows are landed under that id (overwritten on replay), and every upsert is recomputed from
    landed data, so replaying a batch after a restart writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions import cents, exact_mean
from meteoflux.operators.quality import freshness_status
from meteoflux.operators.rollups import hour_start
from meteoflux.operators.staging import quarantine_rejected_rows, stage_observations
from meteoflux.operators.trends import daily_trends
from meteoflux.plans.incremental import upsert_days
from pyspark.sql import types as T

from meteoflux.schemas import DAILY_COLUMNS, DAILY_DDL, RAW_SCHEMA, TREND_COLUMNS, TREND_DDL
from meteoflux.sources.merge import merge_partitions, read_or_empty

TREND_BUCKETS = 64


def raw_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw reading files landing in `landing`, with the declared schema, oldest first."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_files(df: DataFrame, path: str, checkpoint: str) -> None:
    _run(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


# Append sinks ---------------------------------------------------------------------------------


def stream_stage_observations(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stage raw rows as they land, appending to a staged table; returns the table."""
    path = f"{root}/stg_weather_data"
    _append_files(
        stage_observations(raw_stream(spark, landing, files_per_trigger)), path, f"{root}/_checkpoints/stage"
    )
    return spark.read.parquet(path)


def stream_quarantine(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Route rejected rows to a quarantine table next to the staged stream; returns quarantine."""
    stream_stage_observations(spark, landing, root, files_per_trigger)
    path = f"{root}/quarantine"
    _append_files(
        quarantine_rejected_rows(raw_stream(spark, landing, files_per_trigger)),
        path,
        f"{root}/_checkpoints/quarantine",
    )
    return spark.read.parquet(path)


def stream_dedupe_ids(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Write each non-NULL id once; rows with a NULL id go to a quarantine table.

    The set of seen ids is streaming state kept in the checkpoint, so a restart still drops
    ids written before it.
    """
    raw = raw_stream(spark, landing, files_per_trigger)
    _append_files(
        raw.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id")),
        f"{root}/quarantine_null_id",
        f"{root}/_checkpoints/null_id",
    )
    path = f"{root}/raw_dedup"
    _append_files(
        raw.where(F.col("id").isNotNull()).dropDuplicates(["id"]), path, f"{root}/_checkpoints/dedup"
    )
    return spark.read.parquet(path)


def wall_clock_instant(col: str) -> Column:
    """A zone-free wall-clock timestamp as the instant with the same UTC reading.

    Event-time watermarks need an instant type; taking the microseconds since 1970-01-01 on
    the wall clock keeps the conversion independent of the session time zone (no DST gaps).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def stream_hourly_windows_watermark(
    spark: SparkSession,
    landing: str,
    root: str,
    lateness: str = "2 hours",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Event-time hourly windows per location; readings later than the watermark are dropped.

    A window is emitted once the watermark (latest observation time seen minus `lateness`)
    passes its end, and its state is then freed, so the state stays bounded by the open
    windows. A reading older than the watermark of the previous micro-batch is dropped as too
    late; windows still open when the input ends are not emitted.
    """
    staged = stage_observations(raw_stream(spark, landing, files_per_trigger))
    windows = (
        staged.withColumn("_event", wall_clock_instant("observation_timestamp"))
        .withWatermark("_event", lateness)
        .groupBy("location_id", F.window("_event", "1 hour"))
        .agg(
            F.min(hour_start("observation_timestamp")).alias("window_start"),
            F.count(F.lit(1)).alias("readings"),
            F.sum(cents("temperature_celsius")).alias("_s"),
            F.min("temperature_celsius").alias("min_temperature"),
            F.max("temperature_celsius").alias("max_temperature"),
        )
        .select(
            "location_id",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "readings",
            exact_mean("_s", "readings").alias("mean_temperature"),
            "min_temperature",
            "max_temperature",
        )
    )
    path = f"{root}/hourly_windows"
    _append_files(windows, path, f"{root}/_checkpoints/hourly_windows")
    return spark.read.parquet(path)


def stream_restart_from_checkpoint(
    spark: SparkSession,
    landing: str,
    root: str,
    stop_after_batches: int = 1,
    files_per_trigger: int = 1,
    timeout_s: float = 600.0,
) -> DataFrame:
    """Run the staging stream, stop it mid-way, then restart it from its checkpoint to the end."""
    path = f"{root}/stg_weather_data"
    checkpoint = f"{root}/_checkpoints/stage"
    staged = stage_observations(raw_stream(spark, landing, files_per_trigger))
    query = (
        staged.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    deadline = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= stop_after_batches:
            break
        time.sleep(0.05)
    query.stop()
    _append_files(stage_observations(raw_stream(spark, landing, files_per_trigger)), path, checkpoint)
    return spark.read.parquet(path)


# Upsert sinks ---------------------------------------------------------------------------------


def _read_sink(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """An upsert sink with its declared columns; empty when no batch produced a row yet."""
    schema = T.StructType.fromDDL(ddl)
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


def _land_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Keep a micro-batch's raw rows, partitioned by fetch date and then by batch id.

    Dynamic partition overwrite replaces exactly the (fetch_date, landed_batch) folders of this
    batch, so a replayed batch rewrites its own rows and nothing else; the fetch-date level lets
    later recomputations read only the dates they need.
    """
    (
        batch.withColumn("landed_batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date", "landed_batch")
        .parquet(f"{root}/landed")
    )


def _read_landed(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("landed_batch", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/landed")


def trend_bucket(col: str = "location_id") -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(TREND_BUCKETS)).cast("int")


def _daily_upsert(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Land the batch and upsert its location days into the daily mart; returns affected keys."""
    _land_batch(batch, root, batch_id)
    all_raw = _read_landed(spark, root)
    affected = (
        all_raw.where(F.col("landed_batch") == batch_id)
        .where(F.col("fetch_date").isNotNull())
        .select("location_id", F.col("fetch_date").alias("data_date"))
        .distinct()
    )
    upsert_days(spark, all_raw.drop("landed_batch"), affected, f"{root}/daily_weather_summary")
    return affected


def stream_daily_summary(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Maintain the daily mart as batches land; late rows update their own fetch day."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _daily_upsert(spark, root, batch, batch_id)

    _run(raw_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/daily")
    return _read_sink(spark, f"{root}/daily_weather_summary", DAILY_DDL).select(*DAILY_COLUMNS)


def stream_trends_refresh(
    spark: SparkSession,
    landing: str,
    root: str,
    as_of: dt.date,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the trends mart current: after each daily upsert, rewrite the changed locations.

    The trends table is partitioned by a hash bucket of location_id; a batch recomputes the
    trends of its changed locations from the daily mart (windows see their whole history) and
    rewrites only their buckets, replacing all rows of those locations.
    """
    trends_path = f"{root}/weather_trends"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        affected = _daily_upsert(spark, root, batch, batch_id)
        locations = affected.select("location_id").distinct()
        mart = _read_sink(spark, f"{root}/daily_weather_summary", DAILY_DDL).select(*DAILY_COLUMNS)
        fresh = daily_trends(mart.join(locations, "location_id", "left_semi"), as_of)
        # Every stored row of a changed location is replaced by its fresh rows.
        merge_partitions(
            spark, fresh.withColumn("_bucket", trend_bucket()), trends_path, ["location_id"], "_bucket"
        )

    _run(raw_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(per_batch), f"{root}/_checkpoints/trends")
    return _read_sink(spark, trends_path, TREND_DDL).select(*TREND_COLUMNS)


def stream_freshness_monitor(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Running row counts per (location, fetch date) with their grade, as rows arrive.

    The counts are a streaming aggregation whose state lives in the checkpoint; each batch's
    changed groups (update mode) are upserted into a table partitioned by fetch date.
    """
    path = f"{root}/freshness"
    counts = (
        raw_stream(spark, landing, files_per_trigger)
        .where(F.col("fetch_date").isNotNull())
        .groupBy("location_id", "fetch_date")
        .agg(
            F.count(F.lit(1)).alias("data_count"),
            F.min("observation_date").alias("min_obs"),
            F.max("observation_date").alias("max_obs"),
        )
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("status", freshness_status(F.col("data_count")))
        merge_partitions(spark, rows, path, ["location_id", "fetch_date"], "fetch_date")

    _run(counts.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoints/freshness")
    return _read_sink(
        spark,
        path,
        "location_id bigint, fetch_date date, data_count bigint, min_obs timestamp_ntz, "
        "max_obs timestamp_ntz, status string",
    )


def text_desc_key(col: str) -> Column:
    """An ordering key that is larger for lower text (code-point order) and NULL for NULL text.

    The characters' codes are negated and a terminator greater than any negated code is
    appended, so that a prefix ranks above its extensions, as a lower text should.
    """
    chars = F.split(F.col(col), "")
    codes = F.transform(F.filter(chars, lambda c: c != ""), lambda c: -F.ascii(c))
    return F.when(F.col(col).isNotNull(), F.concat(codes, F.array(F.lit(1))))


def stream_latest_reading(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Current-conditions table: each location's most recent valid reading, upserted by location.

    The winner per location is a streaming max_by over one ordering key (observation time,
    delivery time, id with NULL lowest, reading, then the lowest condition with NULL last), so
    the state is one row per location and a late row only replaces it if it ranks higher.
    """
    path = f"{root}/latest_reading"
    staged = stage_observations(raw_stream(spark, landing, files_per_trigger))
    order = F.struct(
        "observation_timestamp",
        "record_created_at",
        "id",
        "temperature_celsius",
        text_desc_key("weather_condition").alias("_c"),
    )
    fields = [
        "observation_timestamp",
        "temperature_celsius",
        "weather_condition",
        "temperature_category",
        "id",
        "data_date",
    ]
    latest = staged.groupBy("location_id").agg(F.max_by(F.struct(*fields), order).alias("_r"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("location_id", "_r.*").withColumn("_bucket", trend_bucket())
        merge_partitions(spark, rows, path, ["location_id"], "_bucket")

    _run(latest.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoints/latest")
    return _read_sink(
        spark,
        path,
        "location_id bigint, observation_timestamp timestamp_ntz, temperature_celsius decimal(5,2), "
        "weather_condition string, temperature_category string, id bigint, data_date date",
    )


def stream_hourly_resample(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Hourly means per location from the stream, late readings included.

    A streaming aggregation keeps count, sum of cents and extremes per (location, hour) in the
    checkpointed state, so a late reading updates its hour; changed hours are upserted into a
    table partitioned by the hour's date.
    """
    path = f"{root}/hourly"
    staged = stage_observations(raw_stream(spark, landing, files_per_trigger))
    hourly = staged.groupBy("location_id", hour_start("observation_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(cents("temperature_celsius")).alias("_s"),
        F.min("temperature_celsius").alias("min_temperature"),
        F.max("temperature_celsius").alias("max_temperature"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "location_id",
            "hour_start",
            "readings",
            exact_mean("_s", "readings").alias("mean_temperature"),
            "min_temperature",
            "max_temperature",
            F.to_date("hour_start").alias("_day"),
        )
        merge_partitions(spark, rows, path, ["location_id", "hour_start"], "_day")

    _run(hourly.writeStream.outputMode("update").foreachBatch(per_batch), f"{root}/_checkpoints/hourly")
    return _read_sink(
        spark,
        path,
        "location_id bigint, hour_start timestamp_ntz, readings bigint, mean_temperature decimal(6,2), "
        "min_temperature decimal(5,2), max_temperature decimal(5,2)",
    )
