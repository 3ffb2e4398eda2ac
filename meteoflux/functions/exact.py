"""Exact decimal statistics over readings held as decimal(5,2).

Spark's avg over a decimal rounds an intermediate quotient and stddev works in doubles, so a mean
or a deviation that sits next to a half cent can come out one cent off. These expressions work in
integer cents instead: the aggregates are plain sums and counts (map-side combinable, codegen
friendly) and the rounding is done once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(temp: Column | str) -> Column:
    """A decimal(5,2) reading as a whole number of hundredths (exact)."""
    return (_col(temp) * F.lit(100)).cast("long")


def from_cents(value: Column, precision: int = 6) -> Column:
    """Whole hundredths back to decimal(precision, 2)."""
    return (value.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(
        f"decimal({precision},2)"
    )


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for num >= 0 and den > 0, as long, without floating point."""
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("long")


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, for long num and positive long den."""
    mag = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -mag).otherwise(mag)


def exact_mean(sum_cents: Column | str, n: Column | str, precision: int = 6) -> Column:
    """Mean in the reading's unit, rounded half away from zero to two places; NULL when n is 0."""
    s, c = _col(sum_cents), _col(n)
    return F.when(c > 0, from_cents(rounded_quotient(s, F.greatest(c, F.lit(1))), precision))


def variance_floor4(sum_cents: Column | str, sum_sq_cents: Column | str, n: Column | str) -> Column:
    """floor(4 * sample variance in cents^2), exact, for n > 1 (0 otherwise).

    With s = sum of cents and q = sum of squared cents the variance is
    (n q - s^2) / (n (n - 1)); decimal(38,0) holds the products for any realistic n.
    """
    s = _col(sum_cents).cast("decimal(38,0)")
    q = _col(sum_sq_cents).cast("decimal(38,0)")
    c = _col(n).cast("decimal(38,0)")
    den = F.greatest(c * (c - 1), F.lit(1).cast("decimal(38,0)"))
    return floor_div(F.lit(4).cast("decimal(38,0)") * (c * q - s * s), den)


def isqrt(x: Column) -> Column:
    """Exact integer square root of a non-negative long below 2^52 (one correction step)."""
    r = F.floor(F.sqrt(x.cast("double"))).cast("long")
    return F.when(r * r > x, r - 1).when((r + 1) * (r + 1) <= x, r + 1).otherwise(r)


def with_exact_stddev(
    df: DataFrame, sum_cents: str, sum_sq_cents: str, n: str, out: str, precision: int = 6
) -> DataFrame:
    """Add `out`: the sample standard deviation rounded half away from zero to two places.

    The rounded deviation in cents is (isqrt(floor(4 variance)) + 1) div 2. The steps are
    separate projections so that each intermediate is computed once per row.
    """
    x4, root = f"_{out}_x4", f"_{out}_r"
    return (
        df.withColumn(x4, variance_floor4(sum_cents, sum_sq_cents, n))
        .withColumn(root, isqrt(F.col(x4)))
        .withColumn(
            out,
            F.when(F.col(n) > 1, from_cents(floor_div(F.col(root) + 1, F.lit(2).cast("long")), precision)),
        )
        .drop(x4, root)
    )
