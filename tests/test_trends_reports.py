import datetime as dt
from decimal import Decimal

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.reports import business_summary, report_distribution, report_recent_trends
from meteoflux.operators.staging import stage_observations
from rows import daily_rows, raw_rows

# data_date: (avg, rolling_avg, rolling_min, rolling_max, change_daily, change_weekly, trend, vs_recent)
TRENDS = {
    "2024-01-01": ("10.00", None, None, None, None, None, "stable", "normal"),
    "2024-01-02": ("13.00", None, None, None, "3.00", None, "stable", "normal"),
    "2024-01-03": ("16.01", None, None, None, "3.01", None, "warming", "normal"),
    "2024-01-05": ("13.01", None, None, None, "-3.00", None, "stable", "normal"),
    "2024-01-06": ("10.00", None, None, None, "-3.01", None, "cooling", "normal"),
    "2024-01-07": ("10.00", None, None, None, "0.00", None, "stable", "normal"),
    "2024-01-08": ("14.34", "12.34", "10.34", "15.34", "4.34", None, "warming", "normal"),
    "2024-01-10": ("20.00", "13.77", "11.77", "16.77", "5.66", "10.00", "warming", "above_average"),
    "2024-01-11": ("5.00", "12.62", "10.62", "15.62", "-15.00", "-8.00", "cooling", "below_average"),
    "2024-01-12": ("9.73", "11.73", "9.73", "14.73", "4.73", "-6.28", "warming", "normal"),
}


def _s(v):
    return None if v is None else str(v)


def _trend_map(df):
    return {
        r.data_date.isoformat(): (
            _s(r.avg_temperature), _s(r.rolling_avg_7day), _s(r.rolling_min_7day), _s(r.rolling_max_7day),
            _s(r.temp_change_daily), _s(r.temp_change_weekly), r.daily_trend, r.trend_vs_recent_average,
        )
        for r in df.collect()
    }


def test_distribution_counts_all_days_in_the_last_year(spark):
    # Cutoff 2024-01-05 (as_of minus one calendar year, inclusive); incomplete days count too.
    rows = report_distribution(daily_rows(spark), dt.date(2025, 1, 5)).collect()
    assert len(rows) == 1
    kept = ["13.01", "10.00", "10.00", "14.34", "20.00", "5.00", "9.73", "40.00"]
    assert rows[0].days == len(kept)
    assert abs(rows[0].avg_temp - float(sum(Decimal(v) for v in kept) / len(kept))) < 1e-12


def test_thresholds_are_strict_in_decimals(spark):
    from meteoflux.functions.labels import trend_label, vs_recent_label

    rows = [("15.76", "17.76", "-3.00"), ("15.75", "17.76", "-3.01"), ("17.76", "15.76", "3.00"), ("17.77", "15.76", "3.01")]
    frame = spark.createDataFrame(rows, "mean string, rolling string, change string").selectExpr(
        "7 AS seq", *(f"CAST({name} AS DECIMAL(6,2)) AS {name}" for name in ("mean", "rolling", "change"))
    )
    got = frame.select(vs_recent_label("seq", "mean", "rolling"), trend_label("change")).collect()
    assert [tuple(row) for row in got] == [("normal", "stable"), ("below_average", "cooling"), ("normal", "stable"), ("above_average", "warming")]
