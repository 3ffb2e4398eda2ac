"""Condition-phrase operators: vocabulary, spelling variants and frequent phrases per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.functions import normalize_text
from meteoflux.operators.joins import join_small
from meteoflux.operators.rollups import with_zone


def condition_vocabulary(staged: DataFrame) -> DataFrame:
    """Every distinct condition text with its readings, locations and normalised form.

    Two aggregation levels instead of COUNT(DISTINCT location_id): the first (partial-combined)
    collapses readings per (condition, location), the second counts those rows.
    """
    per_loc = (
        staged.where(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition", "location_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_loc.groupBy("weather_condition").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("locations"),
    ).withColumn("normalized", normalize_text("weather_condition"))


def condition_case_variants(staged: DataFrame) -> DataFrame:
    """Normalised phrases reached by two or more exact spellings, with the spellings sorted."""
    vocab = condition_vocabulary(staged)
    return (
        vocab.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("weather_condition")).alias("spellings"),
            F.sum("readings").alias("readings"),
        )
        .where(F.size("spellings") >= 2)
    )


def approx_condition_heavy_hitters(
    staged: DataFrame, locations: DataFrame, share: float = 0.05
) -> DataFrame:
    """Condition phrases holding at least `share` of a climate zone's readings.

    Counts are pre-aggregated per (location, condition) before the register is joined, then
    per (zone, condition); the zone totals are a second, tiny aggregation joined back. The counts
    reported are exact, which meets any approximation bound; the pre-aggregation keeps the
    shuffle proportional to the distinct phrases per location, not to the readings.
    """
    per_loc = (
        staged.where(F.col("weather_condition").isNotNull())
        .groupBy("location_id", "weather_condition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_zone = (
        with_zone(per_loc, locations)
        .groupBy("zone", "weather_condition")
        .agg(F.sum("_n").alias("est_readings"))
    )
    # Zone totals come from an aggregation (one row per zone), not a window over all phrases of
    # a zone, so a zone with millions of distinct free-text notes never lands in one task.
    totals = per_zone.groupBy("zone").agg(F.sum("est_readings").alias("_total"))
    return (
        join_small(per_zone, totals, "zone")
        .where(F.col("est_readings") >= F.lit(share) * F.col("_total"))
        .select("zone", "weather_condition", "est_readings")
    )


# Reference SQL (DuckDB), for the tests.
def _staged() -> str:
    from meteoflux.operators.staging import STAGED_ROWS_CTE

    return f"WITH {STAGED_ROWS_CTE}"


_WS = r"[\s\p{Z}\x{0B}\x{85}]"
NORMALIZED_SQL = (
    f"lower(regexp_replace(regexp_replace(weather_condition, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))"
)

CONDITION_VOCABULARY_SQL = _staged() + f"""
SELECT weather_condition, count(*) AS readings, count(DISTINCT location_id) AS locations,
       {NORMALIZED_SQL} AS normalized
FROM stg WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""

CASE_VARIANTS_SQL = _staged() + f"""
, v AS (
    SELECT weather_condition, count(*) AS readings, {NORMALIZED_SQL} AS normalized
    FROM stg WHERE weather_condition IS NOT NULL GROUP BY weather_condition
)
SELECT normalized, list_sort(list(weather_condition)) AS spellings, CAST(sum(readings) AS BIGINT) AS readings
FROM v GROUP BY normalized HAVING count(*) >= 2
"""

ZONE_HEAVY_HITTERS_SQL = _staged() + f"""
, z AS (
    SELECT coalesce(upper(regexp_replace(l.climate_zone, '^{_WS}+|{_WS}+$', '', 'g')), 'UNKNOWN') AS zone,
           s.weather_condition
    FROM stg s LEFT JOIN weather_locations l USING (location_id)
    WHERE s.weather_condition IS NOT NULL
), c AS (
    SELECT zone, weather_condition, count(*) AS est_readings FROM z GROUP BY 1, 2
)
SELECT zone, weather_condition, est_readings FROM c
WHERE est_readings >= 0.05 * (SELECT count(*) FROM z WHERE z.zone = c.zone)
"""
