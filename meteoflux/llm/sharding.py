"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 50_000


def _numbered(rows: DataFrame, group: list[str], order: list[Column | str], place: Column, rows_total: int) -> DataFrame:
    """Number rows from 0 within each group, by `place` (0 to 1) and then `order`, in columns _rank and _size.

    Rows are numbered within narrow bins of `place` and moved up by the sizes of the bins before,
    so that no task needs a whole group.
    """
    bins = max(1, rows_total // ROWS_PER_BIN)
    binned = rows.withColumn("_bin", F.least(F.floor(place * bins), F.lit(bins - 1)).cast("int"))
    sizes = binned.groupBy(*group, "_bin").agg(F.count("*").alias("_in_bin"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *(F.col(name).alias(f"_of_{name}") for name in group),
        F.col("_bin").alias("_of_bin"),
        F.coalesce(F.sum("_in_bin").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_bin").over(whole).alias("_size"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, "_bin").orderBy(*order)) - 1
    same = F.col("_bin") == F.col("_of_bin")
    for name in group:
        same = same & F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    numbered = binned.withColumn("_inside", inside).join(sizes, same)
    return numbered.withColumn("_rank", F.col("_before") + F.col("_inside")).drop("_bin", "_of_bin", "_before", "_inside", *(f"_of_{name}" for name in group))


def interleave_by_source(documents: DataFrame, shards: int, *, seed: int = 0, source: str = "source") -> DataFrame:
    """Deal rows to shards so that row counts differ by one at most and every shard matches the mixture.

    Rows are shuffled by a seeded hash within each source; a row's rank as a fraction of its
    source's size is its place in the whole. Cutting that order into equal runs gives each shard
    its share of every source, to within one row or so. Adds `shard` and `slot`, the position within the
    shard, gapless from 0, in place of columns of these names. Null sources are one source; repeated rows are dealt like any others.
    """
    total = documents.count()
    data = [name for name in documents.columns if name not in ("shard", "slot")]
    tag = F.xxhash64(F.lit(seed), *data)
    rows = documents.select(F.struct(*data).alias("_row"), F.col(source).alias("_source"), tag.alias("_tag"))
    spread = (F.shiftrightunsigned("_tag", 11).cast("double")) / F.lit(2.0**53)
    ranked = _numbered(rows, ["_source"], ["_tag"], spread, total)
    place = (F.col("_rank") + F.lit(0.5)) / F.col("_size")
    ranked = ranked.select("_row", "_source", "_tag", place.alias("_place"))
    dealt = _numbered(ranked, [], ["_place", "_source", "_tag"], F.col("_place"), total)
    shard = F.expr(f"(_rank * {shards}L) div _size")
    first = F.expr(f"(_shard * _size + {shards - 1}L) div {shards}L")
    return dealt.withColumn("_shard", shard).select("_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_rank") - first).alias("slot"))
