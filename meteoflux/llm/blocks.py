"""Exact search for keys that occur more than once in a corpus, without moving the corpus again.

Documents are dealt once into blocks of a few megabytes. A block sends its 64-bit keys, sorted
and cut into one piece per key range; each range merges the pieces and answers every block with
those of its keys that also occur elsewhere. However often a text repeats, a block names a key
at most twice, so no range grows with the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000
ANSWERS = "block int, kind int, keys binary"


def in_blocks(documents: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """The rows with a `block` column that depends on their contents alone, and the number of key ranges.

    Each pass groups the rows by block; Spark shuffles the texts once and reuses that exchange in
    the later passes of the same job.
    """
    rows, size = documents.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-((size or 0) + 64 * rows) // BLOCK_BYTES))
    block = F.pmod(F.xxhash64(*documents.columns), F.lit(blocks)).cast("int")
    return documents.withColumn("block", block), max(1, min(blocks, max(partitions, blocks // 8)))


def as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per entry of `counts`, holding that many consecutive items of `values`."""
    ends = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts * values.itemsize, out=ends[1:])
    parts = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), parts)


def from_binary(column: pa.ChunkedArray, dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All items of a binary column in one array, and the number of items per row."""
    values, counts = [np.zeros(0, dtype)], [np.zeros(0, np.int64)]
    for chunk in column.chunks:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            size = np.dtype(dtype).itemsize
            data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
            values.append(data.copy().view(dtype))
            counts.append(np.diff(ends).astype(np.int64) // size)
    return np.concatenate(values), np.concatenate(counts)


def pieces(block: int, keys: np.ndarray, ranges: int, *, width: int = 1) -> pa.Table:
    """Cut keys (sorted; rows of `width` words, led by the key) into one row per key range."""
    lead = keys[::width] if width > 1 else keys
    home = ((lead >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)
    there, counts = np.unique(home, return_counts=True)
    return pa.table(
        {
            "block": pa.array(np.full(len(there), block, np.int32)),
            "range": pa.array(there.astype(np.int32)),
            "keys": as_binary(keys, counts * width),
        }
    )


PIECES = "block int, range int, keys binary"


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys; those that repeat are kept twice, which marks them as repeated."""
    keys = np.sort(keys)
    return keys[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]


def repeated_keys(sent: DataFrame, kind: int) -> DataFrame:
    """Answer each block with its keys that occur more than once over all blocks."""

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = from_binary(table["keys"])
        order = np.argsort(keys, kind="stable")
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[order[1:]] == keys[order[:-1]]
        found = np.zeros(len(keys), bool)
        found[order] = same[1:] | same[:-1]
        return answer(table["block"], kind, keys, counts, found)

    return sent.groupBy("range").applyInArrow(merge, ANSWERS)


def answer(blocks: pa.ChunkedArray, kind: int, keys: np.ndarray, counts: np.ndarray, found: np.ndarray) -> pa.Table:
    """The found keys of each piece, for the block that sent it."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    passed = np.concatenate([[0], np.cumsum(found)])
    left = np.diff(passed[ends])
    some = left > 0
    return pa.table(
        {
            "block": pa.array(blocks.to_numpy()[some].astype(np.int32)),
            "kind": pa.array(np.full(int(some.sum()), kind, np.int32)),
            "keys": as_binary(keys[found], left[some]),
        }
    )


def answers_of(table: pa.Table, kind: int) -> np.ndarray:
    """A block's answers of one kind, sorted."""
    mine = table.filter(pa.compute.equal(table["kind"], kind))
    return np.unique(from_binary(mine["keys"])[0])


def contains(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys, by binary search."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values


def per_block(rows: DataFrame, answers: DataFrame | None, work: Callable, schema: str) -> DataFrame:
    """Run work(documents, answers) on each block; answers is None in a first pass."""
    if answers is None:
        return rows.groupBy("block").applyInArrow(lambda documents: work(documents, None), schema)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda documents, given: work(documents, given), schema
    )
