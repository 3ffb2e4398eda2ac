"""Nearest vectors by inner product, over balanced posting lists.

Vectors lie in lists around centroids that are split until they are balanced; a vector near a
boundary lies in several lists. Centroids are few enough for memory and are searched by walking a
neighbour graph. A query reads the lists whose centroids are nearly as close as the closest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.llm.tokens import sample_rows

LINKS = 24  # neighbours of each centroid in the graph
PART = 2_000  # rows of a list that one task compares at a time


@dataclass
class ListIndex:
    """Centroids, their neighbour graph and entry points, and the longest vector's length.

    With one more coordinate, sqrt(longest^2 - length^2), all vectors are equally long. A query has 0
    there, so that the nearest by distance is the one of largest inner product.
    """

    centroids: np.ndarray
    graph: np.ndarray
    entries: np.ndarray
    longest: float

    def extend(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Queries as points to search from: their length does not change which vectors are best."""
        largest = np.abs(queries).max(axis=1, keepdims=True)
        scaled = queries / largest  # squares of very small or large numbers would leave the range
        lengths = np.sqrt((scaled**2).sum(axis=1, keepdims=True))
        return np.column_stack([scaled * (self.longest / lengths), np.zeros(len(queries))])

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` closest centroids found for each point, closest first, and squared distances."""
        beam = min(beam, len(self.centroids))
        norms = (self.centroids**2).sum(axis=1)
        out, far = np.zeros((len(points), beam), np.int64), np.zeros((len(points), beam))
        for first in range(0, len(points), 256):
            some = points[first : first + 256]
            distance = np.full((len(some), len(self.centroids)), np.inf)
            rows = np.arange(len(some))[:, None]
            reached = np.broadcast_to(self.entries, (len(some), len(self.entries)))
            walked = np.zeros(distance.shape, bool)
            for _ in range(len(self.centroids)):
                fresh = np.isinf(distance[rows, reached]).any(axis=0)
                reached = reached[:, fresh]
                distance[rows, reached] = norms[reached] - 2 * np.einsum("qd,qcd->qc", some, self.centroids[reached])
                best = np.argpartition(distance, beam - 1, axis=1)[:, :beam]
                todo = ~walked[rows, best] & np.isfinite(distance[rows, best])
                if not todo.any():
                    break
                # walk on from the closest open centroids of each point
                rank = np.argsort(np.where(todo, distance[rows, best], np.inf), axis=1)[:, :4]
                step = best[rows, rank]
                walked[rows, step] = True
                reached = self.graph[step].reshape(len(some), -1)
            order = np.argsort(distance[rows, best], axis=1)
            out[first : first + 256] = best[rows, order]
            far[first : first + 256] = distance[rows, best[rows, order]] + (some**2).sum(axis=1)[:, None]
        return out, np.maximum(far, 0)


def _split(points: np.ndarray, parts: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), parts, replace=False)]
    for _ in range(8):
        home = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        used = np.unique(home)
        centres = np.stack([points[home == part].mean(axis=0) for part in used])
    return centres, np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def fit_index(sample: np.ndarray, longest: float, lists: int, *, seed: int = 0) -> ListIndex:
    """Split a sample until no part holds more than its share of `lists` lists, and link the centroids."""
    index = ListIndex(np.zeros((1, sample.shape[1] + 1)), np.zeros((1, 1), np.int64), np.zeros(1, np.int64), longest)
    rng, points = np.random.default_rng(seed), index.extend(sample)
    share, open_parts, done = max(2, -(-len(points) // lists)), [points], []
    while open_parts:
        part = open_parts.pop()
        if len(part) <= share or (part == part[0]).all():
            done.append(part.mean(axis=0))
            continue
        centres, home = _split(part, min(8, -(-len(part) // share), len(part)), rng)
        pieces = [part[home == number] for number in range(len(centres)) if (home == number).any()]
        # points that will not part by distance are cut along their widest axis
        if len(pieces) == 1:
            pieces = np.array_split(part[np.argsort(part[:, part.var(axis=0).argmax()])], 2)
        open_parts += pieces
    index.centroids = np.stack(done)
    norms, count = (index.centroids**2).sum(axis=1), len(done)
    links = min(LINKS, count)
    near = [np.argpartition(norms - 2 * row @ index.centroids.T, links - 1)[:links] for row in index.centroids]
    index.graph = np.stack(near)
    index.entries = np.unique(np.linspace(0, count - 1, min(count, 64)).astype(np.int64))
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _posted(rows: DataFrame, index: ListIndex, ratio: float, fewest: int, most: int, *, queries: bool = False) -> DataFrame:
    """Each row once per list whose centroid is at most `ratio` times as far as the closest one.

    A row gets `fewest` lists at least: the closest centroid may be the row itself.
    """
    shared = rows.sparkSession.sparkContext.broadcast(index)  # its size is bounded by the fitting sample

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            place = shared.value.aim if queries else shared.value.extend
            lists, far = shared.value.nearest(place(_matrix(batch["vector"])), most)
            near = far <= far[:, :1] * ratio**2
            near[:, :fewest] = True
            row, column = np.nonzero(near)
            picked = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(lists[row, column].astype(np.int32)), picked["id"], picked["vector"]], ["list", "id", "vector"])

    return rows.mapInArrow(work, "list int, id long, vector array<double>")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, neighbours: int = 20, sample: int = 20_000, lists: int = 250, reach: float = 1.5, most_lists: int = 96
) -> DataFrame:
    """The `neighbours` rows of largest inner product found for every query, its own row left out.

    Both tables need vec_id and embedding; other columns are ignored. Rows with a null id, or a
    vector that is null, zero, of another length than most, or holds null or non-finite numbers
    take no part. The index is fitted to about `sample` vectors and then holds all of them.
    `reach` prunes lists by the ratio of centroid distances; a query reads at most `most_lists` of
    every `lists` lists, as uneven vectors are split into more. Returns query_id, rank (from 1),
    vec_id and score, in double precision; ties go to the smaller vec_id.
    """

    def sound(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where("id is not null and vector is not null").where(usable)

    rows, asked = sound(vectors), sound(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    shape = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.max(length).alias("longest")).orderBy(F.desc("rows"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows, asked = (table.where(F.size("vector") == shape["width"]) for table in (rows, asked))
    points = _matrix(sample_rows(rows, sample, "id").select("vector").toArrow()["vector"].combine_chunks())
    if not len(points):
        points = _matrix(rows.limit(sample).select("vector").toArrow()["vector"].combine_chunks())
    index = fit_index(points, shape["longest"], max(1, min(lists, shape["rows"] // 40)))

    # Of equal vectors only those of least id can be among the nearest, one more than asked for since
    # a query leaves itself out; equal queries are searched once.
    wanted = neighbours + 1
    least = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.distinct().withColumn("least", least).where(F.col("least") <= wanted).drop("least")
    posted = _posted(kept, index, 1.2, 1, 6).checkpoint()
    once = asked.groupBy("vector").agg(F.min("id").alias("id"))
    most = max(most_lists, -(-most_lists * len(index.centroids) // lists))
    reading = _posted(once.select("id", "vector"), index, reach, 32, most, queries=True)
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = posted.join(parts, "list").select("list", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id", "vector")
    reading = reading.join(parts, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector")

    def compare(stored: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if len(stored) and len(given):
            ids, base = stored["id"].to_numpy(), _matrix(stored["vector"].combine_chunks())
            for query, vector in zip(given["id"].to_numpy(), _matrix(given["vector"].combine_chunks()), strict=True):
                scores = (base * vector).sum(axis=1)  # equal vectors get equal sums, unlike in a matrix product
                some = np.flatnonzero(scores >= np.partition(scores, -wanted)[-wanted]) if len(scores) > wanted else np.arange(len(scores))
                some = some[np.lexsort((ids[some], -scores[some]))][:wanted]
                found.append((np.full(len(some), query), ids[some], scores[some]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query", "vec_id", "score"), columns, strict=True)))

    found = dealt.groupBy("list", "part").cogroup(reading.groupBy("list", "part")).applyInArrow(compare, "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted).drop("place")
    named = asked.distinct().join(once.withColumnRenamed("id", "query"), "vector").select(F.col("id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = named.join(found, "query").where("vec_id != query_id").withColumn("rank", rank)
    return near.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
