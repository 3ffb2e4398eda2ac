"""Operators over each location's series of daily rows: anomalies, degree days, streaks and
episodes, records, top-k, frost dates, smoothing, long-term slopes, decomposition and change
points.

Every window is partitioned by location (and sometimes month or year) and ordered by date, so
a task holds at most one location's daily rows, a size bounded by the calendar rather than by
the number of readings behind them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.operators.trends import quality_days

def by_location() -> Window:
    """Each location's rows in date order."""
    return Window.partitionBy("location_id").orderBy("data_date")


def seasonal_anomaly(daily: DataFrame) -> DataFrame:
    """Each quality day's mean against the location's mean for that calendar month, all years."""
    q = quality_days(daily)
    w = Window.partitionBy("location_id", F.month("data_date"))
    clim = (F.sum("avg_temperature").over(w) / F.count("avg_temperature").over(w)).cast("double")
    return q.select(
        "location_id",
        "data_date",
        "avg_temperature",
        clim.alias("climatology"),
        (F.col("avg_temperature").cast("double") - clim).alias("anomaly"),
    )


def degree_days(daily: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days with running totals per location and calendar year."""
    b = F.lit(base).cast("decimal(6,2)")
    avg = F.col("avg_temperature")
    hdd = F.greatest(b - avg, F.lit(0)).cast("decimal(6,2)")
    cdd = F.greatest(avg - b, F.lit(0)).cast("decimal(6,2)")
    running = (
        Window.partitionBy("location_id", F.year("data_date"))
        .orderBy("data_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("location_id", "data_date", hdd.alias("hdd"), cdd.alias("cdd")).select(
        "*",
        F.sum("hdd").over(running).cast("decimal(12,2)").alias("year_hdd"),
        F.sum("cdd").over(running).cast("decimal(12,2)").alias("year_cdd"),
    )


def runs_of_days(daily: DataFrame, condition: Column) -> DataFrame:
    """Group consecutive calendar dates meeting `condition` into runs (gaps and islands).

    Among the qualifying rows of a location, date minus row number is constant exactly along a
    run of consecutive dates; that constant names the run.
    """
    hits = daily.where(condition)
    return hits.withColumn(
        "_run", F.date_sub(F.col("data_date"), F.row_number().over(by_location()).cast("int"))
    )


def freezing_streaks(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive days with a daily mean below 0, at least min_days long."""
    runs = runs_of_days(daily, F.col("avg_temperature") < 0)
    return (
        runs.groupBy("location_id", "_run")
        .agg(
            F.min("data_date").alias("start_date"),
            F.max("data_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("avg_temperature").alias("coldest_avg"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )


def heat_wave_episodes(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive days whose maximum reached `threshold`."""
    runs = runs_of_days(daily, F.col("max_temperature") >= F.lit(threshold))
    return (
        runs.groupBy("location_id", "_run")
        .agg(
            F.min("data_date").alias("start_date"),
            F.max("data_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("max_temperature").alias("peak_max"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )


def record_highs_lows(daily: DataFrame) -> DataFrame:
    """Days that set a new running record high or low for their location."""
    before = by_location().rowsBetween(Window.unboundedPreceding, -1)
    with_prev = daily.select(
        "location_id",
        "data_date",
        "max_temperature",
        "min_temperature",
        F.max("max_temperature").over(before).alias("previous_high"),
        F.min("min_temperature").over(before).alias("previous_low"),
    )
    high = F.coalesce(F.col("max_temperature") > F.col("previous_high"), F.lit(False))
    low = F.coalesce(F.col("min_temperature") < F.col("previous_low"), F.lit(False))
    return with_prev.where(high | low).select(
        "location_id",
        "data_date",
        high.alias("record_high"),
        low.alias("record_low"),
        "max_temperature",
        "min_temperature",
        "previous_high",
        "previous_low",
    )


def top_hottest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest days of each location by daily maximum, later dates first on ties.

    row_number() <= k is planned as a WindowGroupLimit, which trims each partition to k rows per
    location before the shuffle.
    """
    w = Window.partitionBy("location_id").orderBy(F.desc("max_temperature"), F.desc("data_date"))
    return (
        daily.select(
            "location_id",
            F.row_number().over(w).alias("rank"),
            "data_date",
            "max_temperature",
            "avg_temperature",
        )
        .where(F.col("rank") <= k)
    )


def frost_dates(daily: DataFrame) -> DataFrame:
    """Last spring frost (before 1 July), first autumn frost (from 1 July) and frost days per year."""
    frost = F.col("min_temperature") < 0
    spring = frost & (F.month("data_date") < 7)
    autumn = frost & (F.month("data_date") >= 7)
    return daily.groupBy("location_id", F.year("data_date").cast("int").alias("year")).agg(
        F.max(F.when(spring, F.col("data_date"))).alias("last_spring_frost"),
        F.min(F.when(autumn, F.col("data_date"))).alias("first_autumn_frost"),
        F.count_if(frost).alias("frost_days"),
    )


def exponential_smoothing_daily(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily mean over each location's quality days (rows, not dates).

    The recurrence is sequential, so it runs as a grouped pandas function per location; a group
    is one location's quality days, bounded by the calendar.
    """
    q = quality_days(daily).select("location_id", "data_date", "avg_temperature")

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("data_date")
        x = pdf["avg_temperature"].astype("float64").to_numpy()
        s = np.empty_like(x)
        acc = 0.0
        for i, v in enumerate(x):
            acc = v if i == 0 else alpha * v + (1.0 - alpha) * acc
            s[i] = acc
        return pdf.assign(smoothed=s)

    schema = "location_id bigint, data_date date, avg_temperature decimal(6,2), smoothed double"
    return q.groupBy("location_id").applyInPandas(smooth, schema)


def linear_trend_per_location(daily: DataFrame, origin: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Least-squares slope (per year) and intercept of quality-day means against days since origin."""
    q = quality_days(daily).select(
        "location_id",
        F.datediff("data_date", F.lit(origin)).cast("double").alias("x"),
        F.col("avg_temperature").cast("double").alias("y"),
    )
    agg = q.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("_vx"),
    )
    # At least two distinct x values is the same as a positive spread of x.
    return agg.where(F.col("_vx") > 0).select(
        "location_id", "days", (F.col("_slope") * 365.25).alias("slope_per_year"), "intercept"
    )


def seasonal_decomposition(daily: DataFrame, half_window_days: int = 15) -> DataFrame:
    """Additive decomposition of each location's quality-day means.

    trend: centred moving mean over the days within +/- half_window_days (a calendar range, so
    gaps do not stretch it); seasonal: the location's mean detrended value for that calendar
    month over all years; residual: what is left. observed = trend + seasonal + residual.
    """
    q = quality_days(daily).select(
        "location_id",
        "data_date",
        F.col("avg_temperature").cast("double").alias("observed"),
        F.datediff("data_date", F.lit(dt.date(1970, 1, 1))).alias("_day"),
    )
    around = (
        Window.partitionBy("location_id")
        .orderBy("_day")
        .rangeBetween(-half_window_days, half_window_days)
    )
    with_trend = q.withColumn("trend", F.avg("observed").over(around))
    month = Window.partitionBy("location_id", F.month("data_date"))
    with_season = with_trend.withColumn(
        "seasonal", F.avg(F.col("observed") - F.col("trend")).over(month)
    )
    return with_season.select(
        "location_id",
        "data_date",
        "observed",
        "trend",
        "seasonal",
        (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def changepoint_detection(
    daily: DataFrame, span: int = 14, min_score: float = 3.0, min_shift: float = 3.0
) -> DataFrame:
    """Dates where a location's level or its within-day variability shifts abruptly.

    For every quality day the `span` rows before it are compared with the `span` rows starting
    at it: the shift of the mean daily mean (a regime change) and the ratio of the mean daily
    standard deviations (a change in sensor behaviour). A level change point is a day whose
    two-sample score |shift| / pooled standard error is at least min_score with |shift| at
    least min_shift degrees, and the highest score within +/- span rows; a variability change
    point is a day where the deviation ratio is at least 2 (or at most 1/2), again a local
    extreme. Both windows must be full.
    """
    w = Window.partitionBy("location_id").orderBy("data_date")
    before = w.rowsBetween(-span, -1)
    after = w.rowsBetween(0, span - 1)
    x = F.col("avg_temperature").cast("double")
    sd = F.col("temperature_std_dev").cast("double")
    q = quality_days(daily).select(
        "location_id",
        "data_date",
        F.count(x).over(before).alias("_nb"),
        F.count(x).over(after).alias("_na"),
        F.avg(x).over(before).alias("mean_before"),
        F.avg(x).over(after).alias("mean_after"),
        F.var_samp(x).over(before).alias("_vb"),
        F.var_samp(x).over(after).alias("_va"),
        F.avg(sd).over(before).alias("spread_before"),
        F.avg(sd).over(after).alias("spread_after"),
    ).where((F.col("_nb") == span) & (F.col("_na") == span))
    shift = F.col("mean_after") - F.col("mean_before")
    stderr = F.sqrt((F.col("_vb") + F.col("_va")) / F.lit(span))
    score = F.when(stderr > 0, F.abs(shift) / stderr)
    ratio = F.when(F.col("spread_before") > 0, F.col("spread_after") / F.col("spread_before"))
    scored = q.select(
        "location_id",
        "data_date",
        "mean_before",
        "mean_after",
        shift.alias("shift"),
        score.alias("score"),
        "spread_before",
        "spread_after",
        ratio.alias("spread_ratio"),
    )
    near = w.rowsBetween(-span, span)
    lr = F.abs(F.log(F.col("spread_ratio")))
    flagged = scored.select(
        "*",
        F.max("score").over(near).alias("_best"),
        F.max(lr).over(near).alias("_best_lr"),
        lr.alias("_lr"),
    )
    level = (
        (F.col("score") >= min_score)
        & (F.abs(F.col("shift")) >= min_shift)
        & (F.col("score") == F.col("_best"))
    )
    spread = (F.col("_lr") >= float(np.log(2.0))) & (F.col("_lr") == F.col("_best_lr"))
    kind = F.when(level, "level").when(spread, "variability")
    return flagged.where(level | spread).select(
        "location_id",
        "data_date",
        kind.alias("kind"),
        "mean_before",
        "mean_after",
        "shift",
        "score",
        "spread_before",
        "spread_after",
        "spread_ratio",
    )


# Reference SQL (DuckDB), for the tests.
def _daily() -> str:
    from meteoflux.operators.daily import daily_rows_sql

    return daily_rows_sql()


SEASONAL_ANOMALY_SQL = _daily() + """
, q AS (SELECT * FROM daily WHERE data_quality_flag IN ('complete', 'good'))
SELECT location_id, data_date, avg_temperature,
       CAST(sum(avg_temperature) OVER m AS DOUBLE) / count(*) OVER m AS climatology,
       CAST(avg_temperature AS DOUBLE) - climatology AS anomaly
FROM q WINDOW m AS (PARTITION BY location_id, month(data_date))
"""

DEGREE_DAYS_SQL = _daily() + """
, d AS (
    SELECT location_id, data_date,
           CAST(greatest(18.00 - avg_temperature, 0) AS DECIMAL(6,2)) AS hdd,
           CAST(greatest(avg_temperature - 18.00, 0) AS DECIMAL(6,2)) AS cdd
    FROM daily
)
SELECT *, CAST(sum(hdd) OVER y AS DECIMAL(12,2)) AS year_hdd, CAST(sum(cdd) OVER y AS DECIMAL(12,2)) AS year_cdd
FROM d WINDOW y AS (PARTITION BY location_id, year(data_date) ORDER BY data_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _runs_sql(condition: str, measure: str, name: str) -> str:
    return _daily() + f"""
, h AS (
    SELECT *, data_date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY data_date) AS INTEGER) AS grp
    FROM daily WHERE {condition}
)
SELECT location_id, min(data_date) AS start_date, max(data_date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, {measure} AS {name}
FROM h GROUP BY location_id, grp HAVING count(*) >= 3
"""


FREEZING_STREAKS_SQL = _runs_sql("avg_temperature < 0", "min(avg_temperature)", "coldest_avg")
HEAT_WAVES_SQL = _runs_sql("max_temperature >= 30", "max(max_temperature)", "peak_max")

RECORD_DAYS_SQL = _daily() + """
, p AS (
    SELECT location_id, data_date, max_temperature, min_temperature,
           max(max_temperature) OVER b AS previous_high, min(min_temperature) OVER b AS previous_low
    FROM daily
    WINDOW b AS (PARTITION BY location_id ORDER BY data_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT location_id, data_date,
       coalesce(max_temperature > previous_high, false) AS record_high,
       coalesce(min_temperature < previous_low, false) AS record_low,
       max_temperature, min_temperature, previous_high, previous_low
FROM p WHERE record_high OR record_low
"""

HOTTEST_DAYS_SQL = _daily() + """
SELECT * FROM (
    SELECT location_id,
           CAST(row_number() OVER (PARTITION BY location_id ORDER BY max_temperature DESC, data_date DESC)
                AS INTEGER) AS rank,
           data_date, max_temperature, avg_temperature
    FROM daily
) WHERE rank <= 10
"""

FROST_DATES_SQL = _daily() + """
SELECT location_id, CAST(year(data_date) AS INTEGER) AS year,
       max(data_date) FILTER (WHERE min_temperature < 0 AND month(data_date) < 7) AS last_spring_frost,
       min(data_date) FILTER (WHERE min_temperature < 0 AND month(data_date) >= 7) AS first_autumn_frost,
       count(*) FILTER (WHERE min_temperature < 0) AS frost_days
FROM daily GROUP BY 1, 2
"""

SMOOTHED_MEANS_SQL = _daily().replace("WITH ", "WITH RECURSIVE ", 1) + """
, q AS (
    SELECT location_id, data_date, avg_temperature,
           row_number() OVER (PARTITION BY location_id ORDER BY data_date) AS rn
    FROM daily WHERE data_quality_flag IN ('complete', 'good')
), r AS (
    SELECT location_id, rn, data_date, avg_temperature, CAST(avg_temperature AS DOUBLE) AS smoothed
    FROM q WHERE rn = 1
    UNION ALL
    SELECT q.location_id, q.rn, q.data_date, q.avg_temperature,
           0.3 * CAST(q.avg_temperature AS DOUBLE) + 0.7 * r.smoothed
    FROM r JOIN q ON q.location_id = r.location_id AND q.rn = r.rn + 1
)
SELECT location_id, data_date, avg_temperature, smoothed FROM r
"""

LINEAR_TREND_SQL = _daily() + """
, q AS (
    SELECT location_id, CAST(data_date - DATE '2023-01-01' AS DOUBLE) AS x,
           CAST(avg_temperature AS DOUBLE) AS y
    FROM daily WHERE data_quality_flag IN ('complete', 'good')
)
SELECT location_id, count(*) AS days, regr_slope(y, x) * 365.25 AS slope_per_year,
       regr_intercept(y, x) AS intercept
FROM q GROUP BY location_id HAVING var_pop(x) > 0
"""
