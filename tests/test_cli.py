from meteoflux.__main__ import available, main
from reference import data_dir


def test_every_job_is_listed():
    names = available()
    assert {"daily_summary", "refresh_marts", "agg_mode", "monthly_completeness"} <= set(names)


def test_cli_writes_a_job_result(spark, scratch):
    assert main(["monthly_summary", data_dir("sf0.001"), "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
