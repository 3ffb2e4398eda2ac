"""Ranked search by words: the best documents for each of many items, found by walking two trees at once.

Items and documents are vectors over the items' terms, and a score is their inner product. Both are
kept as trees whose nodes hold the greatest value of each coordinate below them, so that the product
of two nodes bounds every score between their items and documents. Where that is less than what
each of these items already has in its list, the whole batch of pairs is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.llm.stored import stored
from meteoflux.llm.tokens import LETTERS, Words, in_share, small_batches

TERM_SIGNS = LETTERS.copy()
TERM_SIGNS[0x30:0x3A] = True  # digits
FANOUT = 4
ITEM_BYTES = 200_000  # text of the items that are searched for in one pass over the documents
CELLS = 2_000_000  # coordinates of the documents that are searched at a time
PAIRS = 100_000  # items times documents that are searched at a time
PILOT = 10_000  # documents that give the first lists
LAST = 2**63 - 1


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, end to end."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class Nodes:
    """One level of the item tree: term numbers and greatest weights of each node, end to end."""

    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: list[dict[int, int]]) -> Nodes:
        sizes = np.array([len(vector) for vector in vectors], np.int64)
        flat = lambda parts: np.array([value for part in parts for value in part], np.int64)
        return cls(np.cumsum(sizes) - sizes, sizes, flat(vectors), flat(vector.values() for vector in vectors))

    def products(self, nodes: np.ndarray, others: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Inner product of each pair of a node here and a row of coordinates."""
        sizes = self.sizes[nodes]
        at = _ragged(self.starts[nodes], sizes)
        values = coordinates[np.repeat(others, sizes), self.terms[at]] * self.weights[at]
        return np.add.reduceat(values, np.cumsum(sizes) - sizes) if len(nodes) else values


@dataclass
class Query:
    """Items as a tree (leaves first), their numbers, and what scores need to know of the corpus."""

    numbers: np.ndarray
    levels: list[Nodes]
    terms: int
    documents: int
    words: int
    top: int

    @classmethod
    def of(cls, vectors: dict[int, dict[int, int]], terms: int, documents: int, words: int, top: int) -> Query:
        """Items that share frequent terms, which often means a language, become neighbours."""
        uses = np.bincount([term for vector in vectors.values() for term in vector], minlength=terms)
        numbers = sorted(vectors, key=lambda number: sorted((-int(uses[term]), term) for term in vectors[number])[:5])
        level = [vectors[number] for number in numbers]
        levels = [Nodes.of(level)]
        while len(level) > 1:
            runs = [level[first : first + FANOUT] for first in range(0, len(level), FANOUT)]
            level = [{term: max(vector.get(term, 0) for vector in run) for vector in run for term in vector} for run in runs]
            levels.append(Nodes.of(level))
        return cls(np.array(numbers, np.int64), levels, terms, documents, words, top)


def impacts(counts: np.ndarray, lengths: np.ndarray, query: Query) -> np.ndarray:
    """What a term counts in a document: more the oftener it occurs there, less the longer the document is."""
    norms = np.array([10 + 90 * length * query.documents // query.words for length in lengths.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


class Best:
    """The best documents of each item so far."""

    def __init__(self, query: Query, least: np.ndarray):
        self.query, self.least = query, least.copy()  # scores below `least` are of no use to an item
        self.items, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in found pairs; equal scores go by the lesser id."""
        items, scores, ids = (np.concatenate(pair) for pair in ((self.items, items), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, items))
        items, scores, ids = items[order], scores[order], ids[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.query.top - 1
        self.least[items[last]] = np.maximum(self.least[items[last]], scores[last])
        kept = rank < self.query.top
        self.items, self.scores, self.ids = items[kept], scores[kept], ids[kept]

    def search(self, ids: np.ndarray, coordinates: np.ndarray) -> None:
        """Descend from both roots to single items and documents, wherever a bound reaches an item's list."""
        documents = [coordinates]
        while len(documents[-1]) > 1:
            documents.append(np.maximum.reduceat(documents[-1], np.arange(0, len(documents[-1]), FANOUT)))
        least = [self.least]
        while len(least) < len(self.query.levels):
            least.append(np.minimum.reduceat(least[-1], np.arange(0, len(least[-1]), FANOUT)))
        up, over = len(self.query.levels) - 1, len(documents) - 1
        items, rows = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while True:
            bounds = self.query.levels[up].products(items, rows, documents[over])
            near = bounds >= least[up][items]
            items, rows = items[near], rows[near]
            if up == over == 0 or not len(items):
                self.add(items, bounds[near], ids[rows])
                return
            if up:
                items, rows = self._children(items, rows, len(self.query.levels[up - 1].sizes))
                up -= 1
            if over:
                rows, items = self._children(rows, items, len(documents[over - 1]))
                over -= 1

    @staticmethod
    def _children(nodes: np.ndarray, others: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Each pair once for every child of its first node."""
        counts = np.minimum(FANOUT, size - nodes * FANOUT)
        return _ragged(nodes * FANOUT, counts), np.repeat(others, counts)


def _term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Doc_id, number of words, and which terms of the vocabulary (sorted hashes) occur how often."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in small_batches(batch):
                words = Words(texts, TERM_SIGNS)
                hashes = words.prefix_hashes(1 << 40)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                lengths = np.diff(words.firsts)
                known = vocabulary[at] == hashes
                pairs = np.repeat(np.arange(len(texts)), lengths)[known] * len(vocabulary) + at[known]
                pairs, counts = np.unique(pairs, return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (pairs % len(vocabulary), counts)]
                ids = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths.astype(np.int64)), *lists], ["doc_id", "words", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, words long, terms array<int>, counts array<int>")


def _found(counted: DataFrame, query: Query, least: np.ndarray) -> DataFrame:
    """Each task's best documents of every item, as item number, doc_id and score."""
    room = max(16, min(CELLS // query.terms, PAIRS // len(query.numbers)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(query, least)
        for batch in batches:
            for first in range(0, len(batch), room):
                part = batch.slice(first, room)
                ids = part["doc_id"].fill_null(LAST).to_numpy()
                sizes = np.diff(part["terms"].offsets.to_numpy())
                rows = np.repeat(np.arange(len(part)), sizes)
                terms, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                values = impacts(counts, np.repeat(part["words"].to_numpy(), sizes), query)
                # Documents whose strongest term is the same become neighbours in the tree.
                order = np.lexsort((-values, rows))
                strongest = np.full(len(part), -1)
                strongest[rows[order][::-1]] = terms[order][::-1]
                place = np.empty(len(part), np.int64)
                place[np.argsort(strongest, kind="stable")] = np.arange(len(part))
                coordinates = np.zeros((len(part), query.terms), np.int64)
                coordinates[place[rows], terms] = values
                best.search(ids[np.argsort(place)], coordinates)
        ids = pa.array(best.ids, mask=best.ids == LAST)
        yield pa.RecordBatch.from_arrays([pa.array(query.numbers[best.items]), ids, pa.array(best.scores)], ["item", "doc_id", "score"])

    return counted.mapInArrow(work, "item long, doc_id long, score long")


def _search(documents: DataFrame, texts: list[str], top: int) -> DataFrame | None:
    """The best documents of a few items, which are named by their place in the list."""
    words = Words([text.encode() for text in texts], TERM_SIGNS)
    vocabulary, terms = np.unique(words.prefix_hashes(1 << 40), return_inverse=True)
    if not len(vocabulary):
        return None
    counted = stored(_term_counts(documents, vocabulary), "search")
    filled, total = counted.agg(F.count_if(F.col("words") > 0), F.sum("words")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the items
    weights = {term: math.floor(1000 * math.log((2 * filled + 2) / (2 * holders + 1))) for term, holders in holding.items()}
    own = [set(terms[first:last].tolist()) for first, last in zip(words.firsts, words.firsts[1:], strict=False)]
    vectors = {number: {term: weights[term] for term in sorted(mine) if weights.get(term)} for number, mine in enumerate(own)}
    vectors = {number: vector for number, vector in vectors.items() if vector}
    if not vectors:
        return None
    query = Query.of(vectors, len(vocabulary), filled, total, top)
    # What some documents score is a floor for the best of all, so most tasks have little to report.
    least = np.ones(len(query.numbers), np.int64)
    place = {number: at for at, number in enumerate(query.numbers.tolist())}
    pilot = counted.where(in_share(F.xxhash64("doc_id", F.lit("pilot")), PILOT / max(PILOT, filled))).repartition(1)
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    for row in _found(pilot, query, least).withColumn("rank", ranked).where(F.col("rank") == top).collect():  # a row per item
        least[place[row["item"]]] = row["score"]
    return _found(counted, query, least)


def rank_documents(documents: DataFrame, items: DataFrame, *, top: int = 10) -> DataFrame:
    """The `top` documents of highest score for each item, among all documents.

    documents needs an integer doc_id and text; items needs item_id and text. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case. An item's terms count once
    each, rare ones more, and for each what it counts in the document. Only scores above 0 are
    returned, as item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, null last.
    Null and empty texts match nothing. Repeated rows count as items or documents of their own.
    Items are searched for in passes of about ITEM_BYTES of their text, so neither their number nor
    that of the documents is limited.
    """
    spark = documents.sparkSession
    keyed = items.select("item_id", "text").where("text is not null")
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // ITEM_BYTES)
    kind = items.schema["item_id"].dataType.simpleString()
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for turn in range(passes):
        mine = keyed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()  # about ITEM_BYTES
        found = _search(documents, [row["text"] for row in mine], top)
        if found is not None:
            names = spark.createDataFrame([(number, row["item_id"]) for number, row in enumerate(mine)], f"item long, item_id {kind}")
            first = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            ranked = ranked.union(first.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
