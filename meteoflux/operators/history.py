"""What the marts showed at any time in the past, rebuilt from the insert times of the raw rows.

A run takes place every day at 03:00 and sees the raw rows inserted before. So each row has a first
run that sees it, and a daily row can only change at the first runs of its own readings. Readings
are first summed up per location day, run and condition; these few partial sums are then carried on to the
later runs of the same day and added up. No run is rebuilt on its own.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.functions import cents, exact_mean
from meteoflux.operators.daily import CATEGORIES, finish_daily, hour_bit
from meteoflux.operators.quality import NOT_NULL_COLUMNS, freshness_status, implausible
from meteoflux.operators.readings import dedupe_refetched_readings
from meteoflux.operators.staging import stage_observations

RUN_HOUR = 3
VERSION_COLUMNS = (
    "location_id",
    "data_date",
    "valid_from",
    "valid_to",
    "avg_temperature",
    "total_observations",
    "predominant_condition",
    "data_quality_flag",
)
TESTS = {"id": "null_ids", "observation_date": "null_observation_dates", "temperature": "null_temperatures", "fetch_date": "null_fetch_dates"}


def first_run(inserted: str) -> Column:
    """Date of the first run that sees a row inserted at this time."""
    return F.date_add((F.col(inserted) - F.make_dt_interval(hours=F.lit(RUN_HOUR))).cast("date"), 1)


def mart_versions(raw: DataFrame) -> DataFrame:
    """All columns of each daily row, in every version, with the runs from which and to which it stood.

    valid_from is the date of the run that first published the version, valid_to that of the run that
    published the next one, null for the latest.
    """
    temp, day = F.col("temperature_celsius"), ["location_id", "data_date"]
    staged = stage_observations(raw).withColumn("seen", first_run("record_created_at"))
    partial = staged.groupBy(*day, "seen", "weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents(temp)).alias("s"),
        F.sum(cents(temp) * cents(temp)).alias("q"),
        F.min(temp).alias("min_temperature"),
        F.max(temp).alias("max_temperature"),
        F.bit_or(hour_bit("observation_hour")).alias("hours"),
        *[F.count_if(F.col("temperature_category") == category).alias(f"{category}_hours") for category in CATEGORIES],
    )
    sums = ("n", "s", "q", *(f"{category}_hours" for category in CATEGORIES))
    combined = [
        *[F.sum(name).alias(name) for name in sums],
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.bit_or("hours").alias("hours"),
    ]
    runs = F.collect_set("seen").over(Window.partitionBy(*day))
    later = F.filter("runs", lambda run: run >= F.col("seen"))
    carried = partial.withColumn("runs", runs).withColumn("run", F.explode(later)).drop("runs")
    by_condition = carried.groupBy(*day, "run", "weather_condition").agg(*combined)
    condition = F.col("weather_condition")
    most = F.min(F.when(condition.isNotNull(), F.struct((-F.col("n")).alias("rows"), condition.alias("text"))))
    daily = by_condition.groupBy(*day, "run").agg(
        most["text"].alias("predominant_condition"), F.count(condition).alias("condition_changes"), *combined
    )
    states = finish_daily(daily, ("location_id", "run"))
    runs_of_day = Window.partitionBy(*day).orderBy("run")
    values = F.struct(*[name for name in states.columns if name not in (*day, "run")])
    changed = ~values.eqNullSafe(F.lag(values).over(runs_of_day))
    changes = states.withColumn("changed", changed).where("changed").drop("changed")
    return changes.withColumn("valid_to", F.lead("run").over(runs_of_day)).withColumnRenamed("run", "valid_from")


def run_history(raw: DataFrame) -> DataFrame:
    """One row per run: the rows it saw, its batch, and the failures of the six data tests at that moment.

    Each failure is counted at the run where it appears, and an implausible day is taken back where
    a later version is plausible. The counts of all runs are then running totals over their dates.
    """
    seen = raw.withColumn("run", first_run("created_at"))
    nulls = [F.count_if(F.col(column).isNull()).alias(TESTS[column]) for column in NOT_NULL_COLUMNS]
    rows = seen.groupBy("run").agg(F.count(F.lit(1)).alias("raw_rows"), *nulls)
    # An id fails from the run that sees its second row, so two rows of each id are enough.
    second = F.row_number().over(Window.partitionBy("id").orderBy("run"))
    repeated = seen.where("id IS NOT NULL").select("id", "run").withColumn("row", second).where(F.col("row") <= 2)
    repeated = repeated.where("row = 2").groupBy("run").agg(F.count(F.lit(1)).alias("repeated_ids"))
    bad = mart_versions(raw).where(implausible())
    steps = F.array(F.struct(F.col("valid_from").alias("run"), F.lit(1).alias("step")), F.struct(F.col("valid_to").alias("run"), F.lit(-1).alias("step")))
    implausible_days = bad.select(F.inline(steps)).where("run IS NOT NULL").groupBy("run").agg(F.sum("step").alias("implausible_days"))
    in_time = F.greatest("run", F.date_add("fetch_date", 1)) == F.date_add("fetch_date", 1)
    batches = seen.where(in_time).groupBy(F.date_add("fetch_date", 1).alias("run")).agg(F.count(F.lit(1)).alias("batch_rows"))

    # From here on there is one row per calendar date.
    span = rows.agg(F.min("run").alias("first"), F.max("run").alias("last")).where("first IS NOT NULL")
    runs = span.select(F.explode(F.sequence("first", "last")).alias("run"))
    for counted in (rows, repeated, implausible_days, batches):
        runs = runs.join(counted, "run", "left")
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name)
    failures = ["repeated_ids", *(TESTS[column] for column in NOT_NULL_COLUMNS), "implausible_days"]
    batch = F.coalesce("batch_rows", F.lit(0).cast("long"))
    out = runs.select(
        F.col("run").alias("run_date"), total("raw_rows"), batch.alias("batch_rows"), freshness_status(batch).alias("batch_status"), *map(total, failures)
    )
    return out.withColumn("passed", F.greatest(*failures) == 0)


def _known_days(versions: pd.DataFrame) -> pd.DataFrame:
    """For each good day of one location, what the good days known a day earlier looked like.

    A location has a few versions per calendar day, however many readings it has.
    """
    changes = []
    for row in versions.itertuples(index=False):
        good = row.data_quality_flag in ("complete", "good")
        changes.append((row.valid_from, row.data_date, row.cents if good else None))
    changes.sort(key=lambda change: change[0])
    latest = versions[versions["valid_to"].isna() & versions["data_quality_flag"].isin(["complete", "good"])]
    days: list[dt.date] = []
    means: dict[dt.date, int] = {}
    at, out = 0, []
    for target in latest.sort_values("data_date").itertuples(index=False):
        run = target.data_date - dt.timedelta(days=1)
        while at < len(changes) and changes[at][0] <= run:
            _, day, mean = changes[at]
            at += 1
            if day in means:
                del days[bisect_left(days, day)], means[day]
            if mean is not None:
                insort(days, day)
                means[day] = mean
        known = bisect_left(days, target.data_date)
        recent = [means[day] for day in days[max(0, known - 7) : known]]
        out.append(
            (
                target.location_id,
                target.data_date,
                target.cents,
                known,
                days[known - 1] if known else None,
                recent[-1] if known else None,
                recent[-1] - recent[-2] if known > 1 else None,
                sum(recent) if known > 6 else None,
            )
        )
    columns = ["location_id", "data_date", "target", "known_days", "last_date", "last", "change", "week"]
    return pd.DataFrame(out, columns=columns).astype({name: "Int64" for name in ("target", "last", "change", "week")})


def forecast_training_rows(raw: DataFrame) -> DataFrame:
    """Each good day's mean next to the good days that the mart showed when the day before began.

    A day's batch that had landed only in part then counts as it stood. Raw rows that came later can
    change the mean to be forecast, but nothing that the forecast may use.
    """
    versions = mart_versions(raw).select(
        "location_id", "data_date", "valid_from", "valid_to", "data_quality_flag", cents("avg_temperature").alias("cents")
    )
    schema = "location_id long, data_date date, target long, known_days long, last_date date, last long, change long, week long"
    known = versions.groupBy("location_id").applyInPandas(_known_days, schema)
    one = F.lit(1).cast("long")
    return known.select(
        "location_id",
        "data_date",
        exact_mean("target", one).alias("target_avg"),
        "known_days",
        "last_date",
        exact_mean("last", one).alias("last_avg"),
        exact_mean("change", one).alias("last_change"),
        exact_mean("week", F.lit(7).cast("long")).alias("recent_avg"),
    )


def restate_by_observed_day(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Temperatures by the day the readings were taken, each reading once in its latest revision.

    The daily mart dates readings by fetch batch and counts re-fetched ones again. Its mean is put
    next to the restated one; days that only one side has keep nulls on the other.
    """
    temp = F.col("temperature_celsius")
    readings = dedupe_refetched_readings(staged).withColumn("weather_date", F.col("observation_timestamp").cast("date"))
    observed = readings.groupBy("location_id", "weather_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(temp).alias("min_temperature"),
        F.max(temp).alias("max_temperature"),
        F.sum(cents(temp)).alias("total"),
    )
    observed = observed.withColumn("avg_temperature", exact_mean("total", "readings")).drop("total")
    published = daily.select("location_id", F.col("data_date").alias("weather_date"), F.col("avg_temperature").alias("published_avg"))
    return observed.join(published, ["location_id", "weather_date"], "full").select(
        "location_id",
        "weather_date",
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        "min_temperature",
        "max_temperature",
        "avg_temperature",
        "published_avg",
        (F.col("published_avg") - F.col("avg_temperature")).cast("decimal(6,2)").alias("difference"),
    )
