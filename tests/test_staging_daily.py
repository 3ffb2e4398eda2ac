from decimal import Decimal

from pyspark.sql import functions as F

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.staging import quarantine_rejected_rows, stage_observations
from rows import d, raw_rows

# (id, expected temperature_celsius, expected category) for the rows that staging keeps.
STAGED = [
    (1, "0.00", "freezing"),
    (2, "0.00", "cold"),
    (3, "10.00", "cold"),
    (4, "10.00", "mild"),
    (5, "20.00", "mild"),
    (6, "30.00", "warm"),
    (7, "30.01", "hot"),
    (8, "50.00", "hot"),
    (9, "-40.00", "freezing"),
    (None, "5.00", "cold"),
    (15, "10.00", "cold"),
    (15, "10.00", "cold"),
    (17, "10.00", "cold"),
    (18, "10.01", "mild"),
    (19, "-1.00", "freezing"),
    (20, "-1.01", "freezing"),
]


def test_staging_keeps_casts_and_labels(spark):
    staged = stage_observations(raw_rows(spark))
    got = sorted(
        ((r.id, str(r.temperature_celsius), r.temperature_category) for r in staged.collect()),
        key=lambda x: (x[0] is None, x[0] or 0, x[1]),
    )
    want = sorted(STAGED, key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    assert got == want


def test_staging_text_hour_weekday(spark):
    staged = {r.id: r for r in stage_observations(raw_rows(spark)).where(F.col("id").isin(1, 9, 19)).collect()}
    assert staged[1].weather_condition == "Snow"
    assert staged[9].weather_condition == ""
    assert staged[1].observation_hour == 22
    assert staged[1].day_of_week == 0  # 2024-01-07 is a Sunday
    assert staged[19].day_of_week == 3


def test_staging_keeps_tabs_and_no_break_spaces(spark):
    rows = [(1, "2024-01-07 00:00", 1.0, "\tFog\u00a0 ", "2024-01-07")]
    staged = stage_observations(raw_rows(spark, rows)).first()
    assert staged.weather_condition == "\tFog\u00a0"


def test_nan_and_sentinels_are_rejected(spark):
    rows = [
        (1, "2024-01-07 00:00", float("nan"), "x", "2024-01-07"),
        (2, "2024-01-07 01:00", 9999.0, "x", "2024-01-07"),
        (3, "2024-01-07 02:00", -999.0, "x", "2024-01-07"),
    ]
    raw = raw_rows(spark, rows)
    assert stage_observations(raw).count() == 0
    reasons = {r.id: r.reason for r in quarantine_rejected_rows(raw).collect()}
    assert reasons == {1: "out_of_range", 2: "out_of_range", 3: "out_of_range"}


def test_quarantine_reasons_first_failing_rule(spark):
    q = {r.id: r.reason for r in quarantine_rejected_rows(raw_rows(spark)).collect()}
    assert q == {10: "out_of_range", 11: "null_temperature", 12: "null_observation_date", 13: "null_fetch_date"}


DAILY = {
    d("2024-01-07"): ("-40.00", "50.00", "12.22", "90.00", "25.39", 9, 8, "Cloudy", 4, (2, 2, 2, 1, 2), 0,
                      "weekend", "cold"),
    d("2024-01-08"): ("5.00", "5.00", "5.00", "0.00", None, 1, 1, None, 0, (0, 1, 0, 0, 0), 1, "weekday",
                      "cold"),
    d("2024-01-09"): ("10.00", "10.01", "10.00", "0.01", "0.01", 4, 3, "Rain", 2, (0, 3, 1, 0, 0), 2,
                      "weekday", "cold"),
    d("2024-01-10"): ("-1.01", "-1.00", "-1.01", "0.01", "0.01", 2, 2, "Snow", 2, (2, 0, 0, 0, 0), 3,
                      "weekday", "very_cold"),
}


def test_daily_rows_match_hand_computed_values(spark):
    daily = {r.data_date: r for r in daily_summary(stage_observations(raw_rows(spark))).collect()}
    assert set(daily) == set(DAILY)
    for day, want in DAILY.items():
        r = daily[day]
        got = (
            str(r.min_temperature), str(r.max_temperature), str(r.avg_temperature), str(r.temperature_range),
            None if r.temperature_std_dev is None else str(r.temperature_std_dev),
            r.total_observations, r.unique_hours_observed, r.predominant_condition, r.condition_changes,
            (r.freezing_hours, r.cold_hours, r.mild_hours, r.warm_hours, r.hot_hours),
            r.day_of_week, r.day_type, r.daily_temperature_assessment,
        )
        assert got == want, day
        assert r.data_quality_flag == "incomplete"


def _day_with(spark, temps, hours=None):
    hours = hours or [i % 24 for i in range(len(temps))]
    rows = [(i, f"2024-01-07 {h:02d}:00", t, "x", "2024-01-07") for i, (t, h) in enumerate(zip(temps, hours))]
    return daily_summary(stage_observations(raw_rows(spark, rows))).first()


def test_mean_is_rounded_once(spark):
    # 5,000 readings of 0.01 and 5,001 of 0.00: the exact mean 0.004999.. rounds to 0.00.
    r = _day_with(spark, [0.01] * 5000 + [0.0] * 5001)
    assert r.avg_temperature == Decimal("0.00")


def test_deviation_is_exact_decimal(spark):
    # Sample deviation of {10, 10, 10, 10.01} is 0.005 exactly: it rounds half up to 0.01.
    r = _day_with(spark, [10.0, 10.0, 10.0, 10.01])
    assert r.temperature_std_dev == Decimal("0.01")


def test_negative_mean_rounds_away_from_zero(spark):
    r = _day_with(spark, [-1.0, -1.01])
    assert r.avg_temperature == Decimal("-1.01")


def test_completeness_edges(spark):
    flags = {}
    for n in (11, 12, 19, 20):
        flags[n] = _day_with(spark, [1.0] * n, list(range(n))).data_quality_flag
    assert flags == {11: "incomplete", 12: "good", 19: "good", 20: "complete"}


def test_assessment_edges(spark):
    got = {}
    for mean in ("4.99", "15.00", "15.01", "25.00", "25.01", "30.00", "30.01"):
        got[mean] = _day_with(spark, [float(mean)]).daily_temperature_assessment
    assert got == {
        "4.99": "very_cold", "15.00": "cold", "15.01": "comfortable", "25.00": "comfortable",
        "25.01": "warm", "30.00": "warm", "30.01": "hot",
    }


def test_mode_ties_go_to_lowest_binary_text(spark):
    rows = [(i, f"2024-01-07 0{i}:00", 1.0, c, "2024-01-07") for i, c in enumerate(["apple", "Banana", "apple", "Banana"])]
    r = daily_summary(stage_observations(raw_rows(spark, rows))).first()
    assert r.predominant_condition == "Banana"
    assert r.condition_changes == 2


def test_transitions_across_minute_buckets_and_ties(spark):
    from meteoflux.operators.readings import condition_transitions

    rows = [
        (1, "2024-01-07 00:00:10", 1.0, "A", "2024-01-07"),
        (2, "2024-01-07 00:00:50", 1.0, "B", "2024-01-07"),
        (3, "2024-01-07 00:01:05", 1.0, "B", "2024-01-07"),
        (4, "2024-01-07 00:01:30", 1.0, "A", "2024-01-07"),
        (5, "2024-01-07 00:03:00", 1.0, "A", "2024-01-07"),
        # Two readings at the same instant are ordered by text: ... A, then C before D.
        (6, "2024-01-07 00:05:00", 1.0, "D", "2024-01-07"),
        (7, "2024-01-07 00:05:00", 1.0, "C", "2024-01-07"),
        (8, "2024-01-07 00:05:00", 1.0, None, "2024-01-07"),
    ]
    staged = stage_observations(raw_rows(spark, rows))
    # A->B, B->B, B->A, A->A, A->C, C->D: four changes, whether the day is cut into one-minute
    # buckets (changes across bucket edges) or ten-minute buckets (changes inside one bucket).
    for minutes in (1, 10):
        r = condition_transitions(staged, bucket_minutes=minutes).first()
        assert (r.readings, r.transitions, r.distinct_conditions) == (7, 4, 4), minutes
