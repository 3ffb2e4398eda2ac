"""Hand-made cases for queries that the shared tables barely exercise. The rows are made up."""

import datetime as dt
from decimal import Decimal

from meteoflux.operators.ingestion import location_register_checks
from meteoflux.operators.series import freezing_streaks, heat_wave_episodes
from meteoflux.schemas import LOCATION_SCHEMA, ZONE_LIMITS_SCHEMA


def _days(spark, values, column):
    start = dt.date(2024, 7, 1)
    rows = [
        (1, start + dt.timedelta(days=i), Decimal(v), Decimal(v), Decimal(v))
        for i, v in enumerate(values) if v is not None
    ]
    return spark.createDataFrame(
        rows, "location_id bigint, data_date date, avg_temperature decimal(6,2), "
        "min_temperature decimal(5,2), max_temperature decimal(5,2)"
    )


def test_heat_waves_need_consecutive_days_at_the_threshold(spark):
    # 30.00 counts, 29.99 breaks a run, a missing day breaks a run.
    values = ["30.00", "31.00", "35.50", "29.99", "33.00", "34.00", None, "36.00", "30.00", "30.00", "30.01"]
    got = [(r.start_date.day, r.end_date.day, r.days, str(r.peak_max)) for r in heat_wave_episodes(_days(spark, values, "max")).collect()]
    assert sorted(got) == [(1, 3, 3, "35.50"), (8, 11, 4, "36.00")]


def test_freezing_streaks_stop_at_zero(spark):
    values = ["-1.00", "-0.01", "-5.00", "0.00", "-2.00", "-2.00", "-2.00"]
    got = sorted((r.start_date.day, r.days, str(r.coldest_avg)) for r in freezing_streaks(_days(spark, values, "avg")).collect())
    assert got == [(1, 3, "-5.00"), (5, 3, "-2.00")]


def test_register_checks_find_each_problem(spark):
    def loc(i, city, country="XA", zone="TEMPERATE", lat=50.0, lon=14.0, frm="2020-01-01", to=None):
        return (i, f"k{i}", city, country, lat, lon, None, "UTC", zone, 1, dt.date.fromisoformat(frm),
                None if to is None else dt.date.fromisoformat(to), dt.datetime(2024, 1, 1))

    locations = spark.createDataFrame(
        [
            loc(1, "Brno"),
            loc(2, "  brno "),           # same city after trimming and lower case
            loc(3, "Brno", country="XB"),     # other country: not a duplicate
            loc(4, "Ostrava", zone=None),
            loc(5, "Plzen", zone="Temperate"),  # case differs from the zone code
            loc(6, "Zlin", lat=91.0),
            loc(7, "Opava", frm="2024-01-02", to="2024-01-01"),
        ],
        LOCATION_SCHEMA,
    )
    zones = spark.createDataFrame(
        [("TEMPERATE", "Temperate", -40.0, 50.0, -30.0, 45.0, 40.0, dt.date(2022, 1, 1))], ZONE_LIMITS_SCHEMA
    )
    got = sorted((r.location_id, r.problem) for r in location_register_checks(locations, zones).collect())
    assert got == [
        (1, "duplicate_name"),
        (2, "duplicate_name"),
        (4, "null_zone"),
        (5, "unknown_zone"),
        (6, "bad_coordinates"),
        (7, "inactive_before_active"),
    ]
