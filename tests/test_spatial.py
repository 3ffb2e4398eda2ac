"""Neighbour search against brute force on made-up coordinates, including pairs across the
antimeridian and the pole, where a latitude/longitude grid would miss them."""

import datetime as dt
import math
from decimal import Decimal

from meteoflux.operators.spatial import neighbor_deviation, neighbor_pairs
from meteoflux.schemas import LOCATION_SCHEMA

POINTS = {
    1: (50.0, 14.0),
    2: (50.5, 14.5),    # ~66 km from 1
    3: (51.3, 14.0),    # ~145 km from 1
    4: (52.0, 14.0),    # ~222 km from 1
    5: (10.0, 179.9),
    6: (10.0, -179.5),  # ~66 km from 5 across the antimeridian
    7: (89.5, 0.0),
    8: (89.5, 180.0),   # ~111 km from 7 across the pole
    9: (-33.0, 151.0),
}


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dlam = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _locations(spark):
    rows = [
        (i, f"k{i}", f"C{i}", "XA", lat, lon, None, "UTC", "TEMPERATE", 1, dt.date(2020, 1, 1), None,
         dt.datetime(2024, 1, 1))
        for i, (lat, lon) in POINTS.items()
    ]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def test_neighbor_pairs_equal_brute_force(spark):
    got = {(r.location_id, r.neighbor_id) for r in neighbor_pairs(_locations(spark), 150.0).collect()}
    want = {
        (a, b) for a in POINTS for b in POINTS if a != b and haversine(POINTS[a], POINTS[b]) <= 150.0
    }
    assert got == want
    assert {(1, 2), (1, 3), (5, 6), (7, 8)} <= got and (1, 4) not in got


def test_neighbor_deviation_on_one_day(spark):
    day = dt.date(2024, 1, 7)
    means = {1: "10.00", 2: "12.00", 3: "16.00", 4: "30.00"}
    daily = spark.createDataFrame(
        [(i, day, Decimal(m)) for i, m in means.items()],
        "location_id bigint, data_date date, avg_temperature decimal(6,2)",
    )
    rows = {r.location_id: r for r in neighbor_deviation(daily, _locations(spark)).collect()}
    assert rows[1].neighbor_count == 2 and abs(rows[1].neighbor_mean - 14.0) < 1e-12
    assert abs(rows[1].deviation - (-4.0)) < 1e-12
    near4 = [b for b in means if b != 4 and haversine(POINTS[4], POINTS[b]) <= 150.0]
    assert rows[4].neighbor_count == len(near4) == 1
    assert abs(rows[4].neighbor_mean - float(means[near4[0]])) < 1e-12
