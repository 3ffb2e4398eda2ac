"""Words of many texts at once, as positions in one byte buffer, with hashes of any part of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.hashing import BYTE_CODES, SequenceHash

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
PRINTED = np.ones(256, bool)
PRINTED[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words:
    """Runs of bytes of one class, in texts laid end to end with a space between."""

    def __init__(self, texts: list[bytes], of: np.ndarray = LETTERS):
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self.heads = np.cumsum([1, *(len(text) + 1 for text in texts)])
        inside = of[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.firsts = np.searchsorted(self.starts, self.heads)  # first word of each text, and the end
        self.hashes = SequenceHash(BYTE_CODES[LOWER[self.data]])

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of each word's first `length` bytes, or of all if it is shorter."""
        return self.hashes.slices(self.starts, np.minimum(self.ends - self.starts, length))


def in_parts(texts: list[bytes], limit: int = 2_000_000) -> Iterator[slice]:
    """Runs of about `limit` bytes, so that memory does not grow with the number of texts."""
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= limit or row == len(texts) - 1:
            yield slice(first, row + 1)
            first, size = row + 1, 0


def small_batches(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    """The batch's texts in small runs, with the rows they come from; nulls are empty."""
    texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
    for rows in in_parts(texts):
        yield rows, texts[rows]


def in_share(hashed: Column, share: float) -> Column:
    """Whether a 64-bit hash falls into this share of all hashes, however small the share is."""
    return F.lit(True) if share >= 1 else hashed.bitwiseAND(F.lit(2**63 - 1)) < F.lit(int(share * 2**63))


def sample_rows(rows: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """About `limit` rows, chosen by a hash of their key, the same ones in every run."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(in_share(F.xxhash64(key, F.lit("sample")), share))
