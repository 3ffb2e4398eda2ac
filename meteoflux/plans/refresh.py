"""The daily run as one Spark application: freshness gate, staging view, both marts, data tests
and the business summary.

Both marts are written as new versions (meteoflux.sources.marts) and then released together, so a
run stopped at any point leaves readers either both old or both new marts, and running again with
the same arguments publishes the same content. The daily mart is read back from storage for the
trends, checks and summary, which cuts the lineage to the raw scan: a lost executor recomputes
from the written mart, not from the raw table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.quality import (
    DataTestFailure,
    check_freshness,
    check_report,
    freshness_gate,
)
from meteoflux.operators.reports import business_summary
from meteoflux.operators.staging import stage_observations
from meteoflux.operators.trends import daily_trends
from meteoflux.sources.marts import release, write_version

log = logging.getLogger(__name__)

DAILY_MART = "daily_weather_summary"
TRENDS_MART = "weather_trends"
STAGED_VIEW = "stg_weather_data"
STAGES = ("gate", "staging", "daily", "trends", "checks")


class RunStopped(RuntimeError):
    """Raised by a run that was asked to stop after a given stage."""


def refresh_marts(
    spark: SparkSession,
    raw: DataFrame,
    locations: DataFrame,
    home: str,
    run_date: dt.date,
    as_of: dt.date,
    retention_days: int = 90,
    on_failed_check: str = "stop",
    stop_after: str | None = None,
) -> DataFrame:
    """Run the daily refresh and return the business summary over the freshly written marts.

    home is the folder where readers find the marts. on_failed_check: 'stop' ends the run with an
    error before the summary (the new marts stay published), 'report' logs the failed checks and goes
    on. A missing batch ends the run in both modes, before any mart changes. stop_after names a stage after which the run stops, to
    rehearse a restart.
    """
    if on_failed_check not in ("stop", "report"):
        raise ValueError("on_failed_check must be 'stop' or 'report'")

    def checkpoint(stage: str) -> None:
        if stop_after == stage:
            raise RunStopped(f"run stopped after stage {stage!r}")

    freshness = check_freshness(raw, locations, run_date)
    gate = freshness_gate(freshness, raw, run_date)
    if gate["limited"]:
        log.warning("freshness: %d location(s) delivered a limited batch", gate["limited"])
    checkpoint("gate")

    staged = stage_observations(raw)
    staged.createOrReplaceTempView(STAGED_VIEW)
    checkpoint("staging")

    daily_path = write_version(daily_summary(staged), home, DAILY_MART)
    daily = spark.read.parquet(daily_path)
    checkpoint("daily")

    trends_path = write_version(daily_trends(daily, as_of, retention_days), home, TRENDS_MART)
    trends = spark.read.parquet(trends_path)
    checkpoint("trends")
    release(spark, {DAILY_MART: daily_path, TRENDS_MART: trends_path}, home)

    report_failures(check_report(raw, daily), on_failed_check)
    checkpoint("checks")

    return business_summary(daily, trends)


def report_failures(report: DataFrame, on_failed_check: str) -> None:
    """Log the failed checks of a report (six rows), or raise an error that names them."""
    failed = ", ".join(f"{row['check_name']}={row['failures']}" for row in report.collect() if not row["passed"])
    if failed and on_failed_check == "stop":
        raise DataTestFailure(f"data tests failed after publishing: {failed}")
    if failed:
        log.warning("data tests failed after publishing: %s", failed)


def refresh_after_stop(
    spark: SparkSession,
    raw: DataFrame,
    locations: DataFrame,
    home: str,
    run_date: dt.date,
    as_of: dt.date,
    stop_after: str,
    **kwargs,
) -> DataFrame:
    """Stop a run after `stop_after`, then run again with the same arguments."""
    try:
        refresh_marts(spark, raw, locations, home, run_date, as_of, stop_after=stop_after, **kwargs)
    except RunStopped:
        log.info("run stopped after %s; running again", stop_after)
    return refresh_marts(spark, raw, locations, home, run_date, as_of, **kwargs)


__all__ = ["DAILY_MART", "STAGES", "TRENDS_MART", "RunStopped", "refresh_after_stop", "refresh_marts"]
