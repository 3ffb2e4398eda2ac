"""Operators across locations: spatial neighbours, zone pair correlations and climate clusters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.functions import cents, zone_key
from meteoflux.operators.trends import quality_days

EARTH_RADIUS_KM = 6371.0


def _unit_vector(lat: str, lon: str) -> list:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [
        (F.cos(phi) * F.cos(lam)).alias("_x"),
        (F.cos(phi) * F.sin(lam)).alias("_y"),
        F.sin(phi).alias("_z"),
    ]


def neighbor_pairs(locations: DataFrame, radius_km: float = 150.0) -> DataFrame:
    """Ordered pairs (location_id, neighbor_id) of distinct locations within radius_km.

    Locations are placed on the unit sphere and hashed into a cubic grid whose cell edge is the
    chord length of radius_km, so any neighbour lies in one of the 27 cells around a location.
    One side is replicated to those 27 cells and joined on the cell; the exact great-circle
    (haversine) test then filters the candidates. The work grows with the number of close
    pairs, not with the square of the number of locations, and needs no cross join.
    """
    chord = 2.0 * math.sin(radius_km / (2.0 * EARTH_RADIUS_KM))
    pts = locations.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select("location_id", "latitude", "longitude", *_unit_vector("latitude", "longitude"))
    cell = [F.floor(F.col(c) / chord).cast("long").alias(f"_c{c}") for c in ("_x", "_y", "_z")]
    home = pts.select("location_id", "latitude", "longitude", *cell)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probe = (
        home.select(
            F.col("location_id").alias("neighbor_id"),
            F.col("latitude").alias("_lat2"),
            F.col("longitude").alias("_lon2"),
            F.col("_c_x"),
            F.col("_c_y"),
            F.col("_c_z"),
        )
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            "neighbor_id",
            "_lat2",
            "_lon2",
            (F.col("_c_x") + F.col("_dx")).alias("_c_x"),
            (F.col("_c_y") + F.col("_dy")).alias("_c_y"),
            (F.col("_c_z") + F.col("_dz")).alias("_c_z"),
        )
    )
    cand = home.join(probe, ["_c_x", "_c_y", "_c_z"]).where(F.col("location_id") != F.col("neighbor_id"))
    p1, p2 = F.radians("latitude"), F.radians("_lat2")
    dphi = p2 - p1
    dlam = F.radians(F.col("_lon2") - F.col("longitude"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    dist = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    return cand.where(dist <= radius_km).select("location_id", "neighbor_id", dist.alias("distance_km"))


def neighbor_deviation(daily: DataFrame, locations: DataFrame, radius_km: float = 150.0) -> DataFrame:
    """Each daily mean against the mean of neighbouring locations' daily means that day."""
    pairs = neighbor_pairs(locations, radius_km)
    theirs = daily.select(
        F.col("location_id").alias("neighbor_id"), "data_date", F.col("avg_temperature").alias("_n_avg")
    )
    per_day = (
        pairs.join(theirs, "neighbor_id")
        .groupBy("location_id", "data_date")
        .agg(
            F.count(F.lit(1)).alias("neighbor_count"),
            (F.sum("_n_avg") / F.count("_n_avg")).cast("double").alias("neighbor_mean"),
        )
    )
    return daily.select("location_id", "data_date", "avg_temperature").join(
        per_day, ["location_id", "data_date"]
    ).select(
        "location_id",
        "data_date",
        "neighbor_count",
        "neighbor_mean",
        (F.col("avg_temperature").cast("double") - F.col("neighbor_mean")).alias("deviation"),
    )


def _block_pair_correlations(min_common: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # One group holds two blocks of one zone: side 'a' and side 'b' series in cents.
        out_cols = ["location_a", "location_b", "zone", "common_days", "correlation"]
        a = pdf[pdf["_side"] == "a"]
        b = pdf[pdf["_side"] == "b"]
        if a.empty or b.empty:
            return pd.DataFrame(columns=out_cols)
        days = np.union1d(a["_day"].unique(), b["_day"].unique())

        def matrix(part: pd.DataFrame):
            ids = np.sort(part["location_id"].unique())
            m = np.zeros((len(ids), len(days)))
            x = np.zeros((len(ids), len(days)))
            r = np.searchsorted(ids, part["location_id"].to_numpy())
            c = np.searchsorted(days, part["_day"].to_numpy())
            m[r, c] = 1.0
            x[r, c] = part["_c"].to_numpy(dtype="float64")
            return ids, m, x

        ia, ma, xa = matrix(a)
        ib, mb, xb = matrix(b)
        # Sums over common days of every (a, b) pair; integer cents keep them exact in doubles.
        n = ma @ mb.T
        sx = xa @ mb.T
        sy = ma @ xb.T
        sxy = xa @ xb.T
        sxx = (xa * xa) @ mb.T
        syy = ma @ (xb * xb).T
        va = n * sxx - sx * sx
        vb = n * syy - sy * sy
        cov = n * sxy - sx * sy
        with np.errstate(invalid="ignore", divide="ignore"):
            corr = np.where((va > 0) & (vb > 0), cov / np.sqrt(va * vb), np.nan)
        # Within one block each unordered pair appears twice; across blocks exactly once.
        diagonal = pdf["_ba"].iloc[0] == pdf["_bb"].iloc[0]
        keep = (ia[:, None] < ib[None, :]) if diagonal else np.ones(n.shape, dtype=bool)
        ra, rb = np.nonzero((n >= min_common) & keep)
        zone = pdf["zone"].iloc[0]
        res = pd.DataFrame(
            {
                "location_a": np.minimum(ia[ra], ib[rb]),
                "location_b": np.maximum(ia[ra], ib[rb]),
                "zone": zone,
                "common_days": n[ra, rb].astype("int64"),
                "correlation": corr[ra, rb],
            }
        )
        return res

    return run


def zone_pair_correlation(
    daily: DataFrame, locations: DataFrame, min_common: int = 30, block_size: int = 64
) -> DataFrame:
    """Pearson correlation of quality-day means for every pair of locations in the same zone.

    The output has one row per pair, so the work is quadratic in the locations of a zone, but
    it is spread as a block matrix product: the locations of a zone are hashed into blocks of about
    block_size, every block is sent to the block pairs it takes part in, and one grouped
    pandas task per block pair computes all pair sums with matrix products over the dates.
    No pair of readings and no cross join is materialised, and a task holds two blocks' series.
    """
    zoned = locations.where(F.col("climate_zone").isNotNull()).select(
        "location_id", zone_key("climate_zone").alias("zone")
    )
    series = quality_days(daily).select(
        "location_id",
        F.datediff("data_date", F.lit("1970-01-01").cast("date")).alias("_day"),
        cents("avg_temperature").alias("_c"),
    )
    # Blocks are hash buckets of location ids; the number of blocks of a zone follows from its
    # location count (a small aggregation), so no task ever numbers a whole zone.
    counts = zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("_nz"))
    nblk = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("_nz") / F.lit(block_size)).cast("long"))
    with_blocks = zoned.join(counts, "zone").select(
        "location_id",
        "zone",
        F.pmod(F.xxhash64("location_id"), nblk).alias("_blk"),
        (nblk - 1).alias("_nblk"),
    )
    # A block takes part as side 'a' in pairs (blk, j >= blk) and as side 'b' in pairs (i <= blk, blk).
    as_a = with_blocks.select(
        "location_id",
        "zone",
        F.col("_blk").alias("_ba"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nblk"))).alias("_bb"),
        F.lit("a").alias("_side"),
    )
    as_b = with_blocks.select(
        "location_id",
        "zone",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blk"))).alias("_ba"),
        F.col("_blk").alias("_bb"),
        F.lit("b").alias("_side"),
    )
    routed = as_a.unionByName(as_b).join(series, "location_id")
    schema = "location_a bigint, location_b bigint, zone string, common_days bigint, correlation double"
    return routed.groupBy("zone", "_ba", "_bb").applyInPandas(_block_pair_correlations(min_common), schema)


def monthly_profiles(daily: DataFrame) -> DataFrame:
    """Per location: the 12 month-of-year means of quality-day means; incomplete profiles dropped."""
    per_month = quality_days(daily).groupBy("location_id", F.month("data_date").alias("_m")).agg(
        (F.sum("avg_temperature") / F.count("avg_temperature")).cast("double").alias("_mean")
    )
    wide = per_month.groupBy("location_id").pivot("_m", list(range(1, 13))).agg(F.first("_mean"))
    cols = [str(m) for m in range(1, 13)]
    return wide.dropna(subset=cols).select(
        "location_id", F.array(*[F.col(c) for c in cols]).alias("profile")
    )


def climate_clusters(daily: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Group locations into k clusters of similar monthly temperature profiles (k-means).

    MLlib's distributed k-means finds the clustering; Lloyd rounds with DataFrame operations
    then make it exact: centroids are recomputed as the mean profile of their members and every
    location moves to its nearest centroid until nothing moves, so each centroid is its
    members' mean and each location's centroid is its nearest. Only the k centroids (12
    numbers each) reach the driver; they return to the executors as a literal array column, so
    the nearest-centroid search needs no join. Each round's assignment is checkpointed to the
    shared checkpoint folder, which keeps the lineage short.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    profiles = monthly_profiles(daily)
    distinct_profiles = profiles.select("profile").distinct().count()
    if distinct_profiles == 0:
        # No location has all twelve months: there is nothing to cluster.
        return daily.sparkSession.createDataFrame([], "location_id bigint, cluster int, distance double")
    k_eff = min(k, distinct_profiles)
    if k_eff == 1:
        assigned = profiles.select("location_id", "profile", F.lit(0).alias("cluster"))
    else:
        feats = profiles.select("location_id", "profile", array_to_vector("profile").alias("features"))
        model = KMeans(k=k_eff, seed=seed, maxIter=100, tol=0.0).fit(feats)
        assigned = model.transform(feats).select(
            "location_id", "profile", F.col("prediction").cast("int").alias("cluster")
        )
    assigned = assigned.checkpoint(eager=True)
    result = None
    while True:
        centroids = (
            assigned.groupBy("cluster")
            .agg(*[F.avg(F.col("profile")[i]).alias(f"m{i}") for i in range(12)])
            .orderBy("cluster")
            .collect()
        )
        centres = [[float(r[f"m{i}"]) for i in range(12)] for r in centroids]
        missing = k_eff - len(centres)
        if missing and result is not None:
            # A cluster that lost all its members starts again at the profile farthest from its centroid.
            far = result.groupBy("profile").agg(F.max("distance").alias("distance")).orderBy(F.desc("distance"), "profile")
            centres += [row["profile"] for row in far.limit(missing).collect()]
        table = F.array(
            *[F.array(*[F.lit(value) for value in centre]) for centre in centres]
        )
        dists = F.transform(
            table,
            lambda c: F.sqrt(
                F.aggregate(
                    F.zip_with("profile", c, lambda p, q: (p - q) * (p - q)),
                    F.lit(0.0),
                    lambda acc, v: acc + v,
                )
            ),
        )
        scored = assigned.select(
            "location_id", "profile", F.col("cluster").alias("_old"), dists.alias("_d")
        )
        result = scored.select(
            "location_id",
            "profile",
            "_old",
            (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("cluster"),
            F.array_min("_d").alias("distance"),
        ).checkpoint(eager=True)
        moved = result.where(F.col("_old") != F.col("cluster")).count()
        assigned = result.select("location_id", "profile", "cluster")
        if moved == 0 and not missing:
            break
    return result.select("location_id", "cluster", "distance")


# Reference SQL (DuckDB), for the tests: brute force over all location pairs.
def _daily() -> str:
    from meteoflux.operators.daily import daily_rows_sql

    return daily_rows_sql()


NEIGHBOR_DEVIATION_SQL = _daily() + """
, p AS (
    SELECT a.location_id, b.location_id AS neighbor_id
    FROM weather_locations a JOIN weather_locations b ON a.location_id <> b.location_id
    WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 150
      AND a.latitude BETWEEN -90 AND 90 AND b.latitude BETWEEN -90 AND 90
      AND a.longitude BETWEEN -180 AND 180 AND b.longitude BETWEEN -180 AND 180
), n AS (
    SELECT p.location_id, d.data_date, count(*) AS neighbor_count,
           CAST(sum(d.avg_temperature) AS DOUBLE) / count(*) AS neighbor_mean
    FROM p JOIN daily d ON d.location_id = p.neighbor_id GROUP BY 1, 2
)
SELECT n.location_id, n.data_date, neighbor_count, neighbor_mean,
       CAST(d.avg_temperature AS DOUBLE) - neighbor_mean AS deviation
FROM n JOIN daily d USING (location_id, data_date)
"""

ZONE_PAIR_CORRELATION_SQL = _daily() + """
, z AS (
    SELECT location_id, upper(regexp_replace(climate_zone, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS zone
    FROM weather_locations WHERE climate_zone IS NOT NULL
), q AS (
    SELECT d.location_id, d.data_date, CAST(d.avg_temperature * 100 AS DOUBLE) AS c, z.zone
    FROM daily d JOIN z USING (location_id) WHERE data_quality_flag IN ('complete', 'good')
)
SELECT a.location_id AS location_a, b.location_id AS location_b, a.zone, count(*) AS common_days,
       CASE WHEN var_pop(a.c) > 0 AND var_pop(b.c) > 0 THEN corr(a.c, b.c) END AS correlation
FROM q a JOIN q b ON a.zone = b.zone AND a.data_date = b.data_date AND a.location_id < b.location_id
GROUP BY 1, 2, 3 HAVING count(*) >= 30
"""
