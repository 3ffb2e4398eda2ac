"""Laws that hold for every input: invariants of the marts and the bounds of the approximate,
sampled and learned queries."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoflux.operators import readings
from meteoflux.operators.daily import daily_summary
from meteoflux.operators.readings import condition_transitions, sample_readings_by_location
from meteoflux.operators.rollups import approx_daily_quantiles, condition_frequency_by_month
from meteoflux.operators.spatial import climate_clusters, monthly_profiles
from meteoflux.operators.staging import quarantine_rejected_rows, stage_observations
from meteoflux.plans import jobs
from reference import data_dir

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_invariants(spark, scale):
    daily = jobs.daily_table(spark, data_dir(scale))
    bad = daily.where(
        (F.col("freezing_hours") + F.col("cold_hours") + F.col("mild_hours") + F.col("warm_hours")
         + F.col("hot_hours") != F.col("total_observations"))
        | (F.col("min_temperature") > F.col("avg_temperature"))
        | (F.col("avg_temperature") > F.col("max_temperature"))
        | (F.col("unique_hours_observed") > F.least(F.lit(24), F.col("total_observations")))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_staged_plus_quarantined_is_raw(spark, scale):
    raw = jobs.raw_table(spark, data_dir(scale))
    assert stage_observations(raw).count() + quarantine_rejected_rows(raw).count() == raw.count()


def test_keyed_run_equals_separate_runs(spark):
    staged = jobs.staged_table(spark, data_dir("odd"))
    together = daily_summary(staged)
    for loc in [r[0] for r in staged.select("location_id").distinct().limit(3).collect()]:
        alone = daily_summary(staged.where(F.col("location_id") == loc))
        part = together.where(F.col("location_id") == loc)
        assert alone.exceptAll(part).count() == 0 and part.exceptAll(alone).count() == 0


def test_repartitioning_changes_nothing(spark):
    staged = jobs.staged_table(spark, data_dir("odd"))
    a = daily_summary(staged)
    b = daily_summary(staged.repartition(5, "observation_hour"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_transitions_and_shares(spark, scale):
    staged = jobs.staged_table(spark, data_dir(scale))
    t = condition_transitions(staged)
    assert t.where(F.col("transitions") < F.col("distinct_conditions") - 1).count() == 0
    shares = condition_frequency_by_month(staged).groupBy("location_id", "month").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def _rank_ok(sorted_vals: np.ndarray, value: float, q: float) -> bool:
    n = len(sorted_vals)
    target = math.ceil(q * n)
    lo = int(np.searchsorted(sorted_vals, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, value, side="right"))
    slack = max(1, int(0.01 * n))
    return lo <= hi and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_bound(spark, scale):
    staged = jobs.staged_table(spark, data_dir(scale))
    got = {(r.location_id, r.data_date): r for r in approx_daily_quantiles(staged).collect()}
    values = staged.groupBy("location_id", "data_date").agg(
        F.sort_array(F.collect_list(F.col("temperature_celsius").cast("double"))).alias("v")
    ).collect()
    for r in values:
        v = np.array(r.v)
        g = got[(r.location_id, r.data_date)]
        assert g.readings == len(v)
        for q, val in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert _rank_ok(v, val, q), (r.location_id, r.data_date, q)


@pytest.mark.parametrize("scale", SCALES)
def test_lag_quantiles_within_rank_bound(spark, scale):
    base = data_dir(scale)
    got = {r.location_id: r for r in jobs.ingestion_lag_quantiles(spark, base).collect()}
    lags = (
        jobs.raw_table(spark, base)
        .where(F.col("observation_date").isNotNull())
        .select("location_id", (F.timestamp_diff("MICROSECOND", "observation_date", "created_at") / 1e6).alias("lag"))
        .groupBy("location_id").agg(F.sort_array(F.collect_list("lag")).alias("v"))
        .collect()
    )
    for r in lags:
        v = np.array(r.v)
        g = got[r.location_id]
        assert g.row_count == len(v)
        for q, val in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _rank_ok(v, val, q), (r.location_id, q)


def test_sample_is_reproducible_and_within_bounds(spark):
    staged = jobs.staged_table(spark, data_dir("sf0.01"))
    a = sample_readings_by_location(staged, 0.01, seed=11)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:  # smaller splits of the same files
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
        b = sample_readings_by_location(jobs.staged_table(spark, data_dir("sf0.01")), 0.01, seed=11).checkpoint()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = {r.location_id: r["count"] for r in staged.groupBy("location_id").count().collect()}
    k = {r.location_id: r["count"] for r in a.groupBy("location_id").count().collect()}
    for loc, total in n.items():
        f = 0.01
        bound = 4 * math.sqrt(total * f * (1 - f)) + 1
        assert abs(k.get(loc, 0) - total * f) <= bound, loc
    assert a.exceptAll(staged).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_clusters_are_a_fixed_point_of_k_means(spark, scale):
    daily = jobs.daily_table(spark, data_dir(scale))
    clusters = {r.location_id: (r.cluster, r.distance) for r in climate_clusters(daily).collect()}
    profiles = {r.location_id: np.array(r.profile) for r in monthly_profiles(daily).collect()}
    assert set(clusters) == set(profiles)
    labels = sorted({c for c, _ in clusters.values()})
    distinct = len({tuple(p) for p in profiles.values()})
    assert len(labels) == min(6, distinct)
    centroids = {c: np.mean([profiles[l] for l, (cc, _) in clusters.items() if cc == c], axis=0) for c in labels}
    for loc, (c, dist) in clusters.items():
        dists = {k: float(np.linalg.norm(profiles[loc] - v)) for k, v in centroids.items()}
        assert abs(dists[c] - dist) < 1e-6
        assert dists[c] <= min(dists.values()) + 1e-9


def _forecast_ratio(spark, scale):
    f = jobs.forecast_next_day_mean(spark, data_dir(scale))
    r = f.agg(
        F.avg(F.abs(F.col("predicted_avg") - F.col("actual_avg"))).alias("model"),
        F.avg(F.abs(F.col("persistence_avg") - F.col("actual_avg"))).alias("persistence"),
    ).first()
    return r.model / r.persistence


def test_forecast_clearly_beats_persistence(spark):
    assert _forecast_ratio(spark, "sf0.01") <= 0.96


def test_latest_of_equally_near_days_wins():
    search = readings._nearest_earlier_fn()
    hours = np.arange(24) * 37 % 101
    for shift in range(1, 200):
        profiles = [hours / 100, hours / 100, (hours + shift) / 100]
        found = search(pd.DataFrame({"location_id": 1, "data_date": [0, 1, 2], "profile": profiles}))
        assert found["analog_date"].tolist() == [0, 1]
