"""The exact mean and deviation agree with high-precision decimal arithmetic on random groups
rich in ties (values drawn from a few cents apart, so halves are common)."""

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from meteoflux.functions import exact_mean, with_exact_stddev
from meteoflux.functions.exact import cents


def _expected(values):
    getcontext().prec = 60
    n = len(values)
    mean = sum(values) / n
    out_mean = mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if n < 2:
        return out_mean, None
    var = sum((v - mean) ** 2 for v in values) / (n - 1)
    sd = var.sqrt().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return out_mean, sd


def test_exact_mean_and_deviation_match_decimal_arithmetic(spark):
    rng = random.Random(20240107)
    rows, want = [], {}
    for g in range(400):
        base = rng.choice([-39.99, -5.0, -0.01, 0.0, 10.0, 25.55, 49.99])
        n = rng.choice([1, 2, 3, 4, 5, 7, 8, 10, 25, 101])
        vals = [Decimal(str(round(base + rng.choice([-0.02, -0.01, 0.0, 0.0, 0.01, 0.02, 0.03]), 2))) for _ in range(n)]
        vals = [min(max(v, Decimal("-40.00")), Decimal("50.00")) for v in vals]
        rows += [(g, v) for v in vals]
        want[g] = _expected(vals)
    df = spark.createDataFrame(rows, "g int, t decimal(5,2)")
    c = cents("t")
    agg = df.groupBy("g").agg(F.count("t").alias("n"), F.sum(c).alias("s"), F.sum(c * c).alias("q"))
    got = with_exact_stddev(agg.withColumn("mean", exact_mean("s", "n")), "s", "q", "n", "sd").collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.mean, r.sd) == want[r.g], r.g
