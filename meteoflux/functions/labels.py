"""Label expressions. Band edges belong to the lower band (a reading of exactly 10 is 'cold')."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temperature_category(temp: Column | str) -> Column:
    """Category of one raw reading: freezing below 0, then cold/mild/warm up to 10/20/30, else hot."""
    t = _col(temp)
    return (
        F.when(t < 0, "freezing")
        .when(t <= 10, "cold")
        .when(t <= 20, "mild")
        .when(t <= 30, "warm")
        .otherwise("hot")
    )


def sunday_zero_weekday(day: Column | str) -> Column:
    """Weekday number with Sunday 0 and Saturday 6."""
    return (F.dayofweek(_col(day)) - 1).cast("int")


def day_type(dow: Column | str) -> Column:
    """'weekend' for Sunday (0) and Saturday (6), otherwise 'weekday'."""
    return F.when(_col(dow).isin(0, 6), "weekend").otherwise("weekday")


def daily_assessment(avg: Column | str) -> Column:
    """Assessment of a rounded daily mean: very_cold < 5, cold <= 15, comfortable <= 25, warm <= 30, hot."""
    a = _col(avg)
    return (
        F.when(a < 5, "very_cold")
        .when(a <= 15, "cold")
        .when(a <= 25, "comfortable")
        .when(a <= 30, "warm")
        .otherwise("hot")
    )


def completeness_flag(hours: Column | str, complete_at: int = 20, good_at: int = 12) -> Column:
    """Completeness grade of a day from its number of distinct observed hours."""
    h = _col(hours)
    return F.when(h >= complete_at, "complete").when(h >= good_at, "good").otherwise("incomplete")


def _decimal(value: Decimal | str) -> Column:
    # Differences of decimals are exact; a float threshold would turn the comparison into doubles.
    return F.lit(Decimal(value))


def trend_label(change: Column | str, threshold: Decimal | str = "3.00") -> Column:
    """'warming' above +threshold, 'cooling' below -threshold, else 'stable' (NULL change is stable)."""
    c, limit = _col(change), _decimal(threshold)
    return F.when(c > limit, "warming").when(c < -limit, "cooling").otherwise("stable")


def vs_recent_label(
    seq: Column | str, value: Column | str, rolling: Column | str, margin: Decimal | str = "2.00", warmup: int = 7
) -> Column:
    """Position of a day's mean against its rounded rolling mean once the window is full."""
    s, above, limit = _col(seq), _col(value) - _col(rolling), _decimal(margin)
    return (
        F.when((s >= warmup) & (above > limit), "above_average")
        .when((s >= warmup) & (above < -limit), "below_average")
        .otherwise("normal")
    )
