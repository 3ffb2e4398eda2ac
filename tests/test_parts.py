"""Each single-operator job matches its SQL projection."""

import pytest

from meteoflux.plans import parts
from reference import compare, data_dir

CASES = {
    "scan_source": parts.RAW_SQL, "scan_model": parts.DAILY_SQL, "sink_view": parts.STAGED_SQL,
    "sink_table": parts.DAILY_SQL, "project_cast_times": parts.CAST_TIMES_SQL,
    "project_cast_decimal": parts.CAST_DECIMAL_SQL, "filter_required": parts.REQUIRED_SQL,
    "filter_valid_range": parts.VALID_RANGE_SQL, "filter_quality_days": parts.QUALITY_DAYS_SQL,
    "filter_recent": parts.RECENT_DAYS_SQL, "filter_fetch_date": parts.YESTERDAYS_BATCH_SQL,
    "trim_condition": parts.TRIMMED_CONDITION_SQL, "extract_hour": parts.HOURS_SQL,
    "extract_day_of_week": parts.WEEKDAYS_SQL, "label_temperature": parts.CATEGORIES_SQL,
    "label_day_type": parts.DAY_TYPES_SQL, "label_assessment": parts.ASSESSMENTS_SQL,
    "label_completeness": parts.COMPLETENESS_SQL, "mask_warmup": parts.WARMUP_MASK_SQL,
    "delta_daily": parts.DAILY_CHANGE_SQL, "delta_weekly": parts.WEEKLY_CHANGE_SQL,
    "label_daily_trend": parts.DAILY_TREND_LABELS_SQL, "label_vs_recent": parts.VS_RECENT_LABELS_SQL,
    "format_range": parts.RANGE_TEXT_SQL, "agg_extremes": parts.EXTREMES_SQL, "agg_mean": parts.MEANS_SQL,
    "agg_range": parts.RANGES_SQL, "agg_stddev": parts.DEVIATIONS_SQL, "agg_count": parts.COUNTS_SQL,
    "agg_distinct_hours": parts.DISTINCT_HOURS_SQL, "agg_mode": parts.MODES_SQL,
    "agg_distinct_conditions": parts.DISTINCT_CONDITIONS_SQL, "agg_category_counts": parts.CATEGORY_COUNTS_SQL,
    "agg_batch_profile": parts.BATCH_PROFILE_SQL, "win_rolling_avg": parts.ROLLING_AVG_SQL,
    "win_rolling_min": parts.ROLLING_MIN_SQL, "win_rolling_max": parts.ROLLING_MAX_SQL,
    "win_lag_day": parts.LAG_DAY_SQL, "win_lag_week": parts.LAG_WEEK_SQL,
    "win_day_sequence": parts.DAY_SEQUENCE_SQL, "sort_by_date": parts.DAILY_SQL, "top_latest": parts.LATEST_DAY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_part_matches_sql(spark, name):
    base = data_dir("odd")
    problems = compare(getattr(parts, name)(spark, base), CASES[name], base)
    assert not problems, "\n".join(problems)


def test_batch_profile_of_an_empty_batch(spark):
    import datetime as dt

    r = parts.agg_batch_profile(spark, data_dir("odd"), run_date=dt.date(2030, 1, 1)).first()
    assert (r.data_count, r.min_obs, r.max_obs) == (0, None, None)
