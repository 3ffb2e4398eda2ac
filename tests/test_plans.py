"""Physical plan shape: pushed-down scans, one shuffle for the daily mart, no Python rows."""

from meteoflux.operators.daily import daily_summary
from meteoflux.operators.readings import latest_reading_per_location
from meteoflux.operators.quality import check_freshness
from meteoflux.plans import jobs
from reference import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_mart_has_one_shuffle_and_no_python(spark):
    plan = plan_of(daily_summary(jobs.staged_table(spark, data_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_staging_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(daily_summary(jobs.staged_table(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(temperature), IsNotNull(observation_date), IsNotNull(fetch_date)" in plan
    scan = plan[plan.index("ReadSchema"):]
    assert "created_at" not in scan.split("\n")[0] and "id:" not in scan.split("\n")[0].replace("location_id", "")


def test_latest_reading_trims_before_the_shuffle(spark):
    plan = plan_of(latest_reading_per_location(jobs.staged_table(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan


def test_freshness_reads_only_the_expected_batch(spark):
    base = data_dir("sf0.001")
    plan = plan_of(check_freshness(jobs.raw_table(spark, base), jobs.locations_table(spark, base), "2024-06-02"))
    assert "EqualTo(fetch_date,2024-06-01)" in plan


def test_broadcast_only_below_the_row_bound(spark):
    from meteoflux.operators.joins import bounded_broadcast

    small = spark.range(5).withColumnRenamed("id", "k")
    hinted = bounded_broadcast(small, max_rows=5)._jdf.queryExecution().analyzed().toString()
    plain = bounded_broadcast(small, max_rows=4)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
