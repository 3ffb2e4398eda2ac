"""Column expressions shared by the operators: labels, exact decimal statistics and text cleaning."""

from meteoflux.functions.exact import (
    cents,
    exact_mean,
    from_cents,
    with_exact_stddev,
)
from meteoflux.functions.labels import (
    completeness_flag,
    daily_assessment,
    day_type,
    sunday_zero_weekday,
    temperature_category,
    trend_label,
    vs_recent_label,
)
from meteoflux.functions.text import normalize_text, strip_spaces, zone_key

__all__ = [
    "cents",
    "completeness_flag",
    "daily_assessment",
    "day_type",
    "exact_mean",
    "from_cents",
    "normalize_text",
    "strip_spaces",
    "sunday_zero_weekday",
    "temperature_category",
    "trend_label",
    "vs_recent_label",
    "with_exact_stddev",
    "zone_key",
]
