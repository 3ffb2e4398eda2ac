"""Removal of long word sequences that occur more than once, found at difference-cover anchors.

Only windows that start at positions from a difference cover (modulo its period) are hashed at
first. For any two positions the cover has a common shift below the period, so two equal long
windows always share an aligned anchor. Around repeated anchors the full windows are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflux.llm import blocks
from meteoflux.llm.hashing import BYTE_CODES, SequenceHash

PERIOD = 21
COVER = (3, 6, 7, 12, 14)  # every difference modulo 21 occurs between two of these

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word over all texts, and the index of each text's first word (one more at the end)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    heads = np.cumsum([1, *(len(text) + 1 for text in texts)])
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = SequenceHash(BYTE_CODES[data]).slices(starts, ends - starts)
    return hashes, np.searchsorted(starts, heads)


def _texts(documents: pa.Table) -> list[bytes]:
    return [text or b"" for text in documents["text"].cast(pa.binary()).to_pylist()]


def remove_repeated_passages(documents: DataFrame, *, window: int = 35) -> DataFrame:
    """Drop each word covered by a `window`-word sequence that also starts anywhere else.

    documents needs doc_id and text; other columns are ignored. Words are separated by ASCII
    white space. All windows are judged on the input, within one document each, and every copy
    goes, the first included. Returns one row per input row: doc_id, n_words, n_removed and
    kept_text, the remaining words joined by one space. Null and empty texts, and texts shorter
    than a window, lose nothing. `window` must be above 20 words.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    rows, ranges = blocks.in_blocks(documents.select("doc_id", "text"))

    def anchors(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        position = np.arange(len(hashes)) - np.repeat(firsts[:-1], np.diff(firsts))
        left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(hashes))
        at = np.flatnonzero(np.isin(position % PERIOD, COVER) & (left >= anchor))
        return at, SequenceHash(hashes).slices(at, anchor)

    def windows(hashes: np.ndarray, firsts: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, keys = anchors(hashes, firsts)
        hits = np.zeros(len(hashes) + window + 1, np.int64)
        hits[at + 1] = blocks.contains(repeated, keys)
        hits = np.cumsum(hits)
        starts = np.arange(len(hashes))
        near = hits[starts + PERIOD] > hits[starts]
        left = np.repeat(firsts[1:], np.diff(firsts)) - starts
        starts = np.flatnonzero(near & (left >= window))
        return starts, SequenceHash(hashes).slices(starts, window)

    def send_anchors(table: pa.Table, _: None) -> pa.Table:
        keys = anchors(*word_hashes(_texts(table)))[1]
        return blocks.pieces(table["block"][0].as_py(), blocks.at_most_twice(keys), ranges)

    def send_windows(table: pa.Table, given: pa.Table) -> pa.Table:
        if not len(table) or not len(given):
            return blocks.pieces(0, np.zeros(0, np.uint64), ranges)
        keys = windows(*word_hashes(_texts(table)), blocks.answers_of(given, 0))[1]
        return blocks.pieces(table["block"][0].as_py(), blocks.at_most_twice(keys), ranges)

    def remove(table: pa.Table, given: pa.Table) -> pa.Table:
        texts = _texts(table)
        hashes, firsts = word_hashes(texts)
        left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(hashes))
        starts = np.flatnonzero(left >= window)
        starts = starts[blocks.contains(blocks.answers_of(given, 1), SequenceHash(hashes).slices(starts, window))]
        change = np.zeros(len(hashes) + 1, np.int64)
        change[starts] += 1
        np.subtract.at(change, starts + window, 1)
        kept = np.cumsum(change[:-1]) == 0
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[firsts])
        n_words = np.diff(firsts)
        out = []
        for text, first, size, left in zip(texts, firsts, n_words, n_kept, strict=False):
            words = text.split()
            if left < size:
                words = [words[i] for i in np.flatnonzero(kept[first : first + size])]
            out.append(b" ".join(words))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(n_words),
                "n_removed": pa.array(n_words - n_kept),
                "kept_text": pa.array(out, pa.binary()).cast(pa.string()),
            }
        )

    anchored = blocks.repeated_keys(blocks.per_block(rows, None, send_anchors, blocks.PIECES), 0)
    repeated = blocks.repeated_keys(blocks.per_block(rows, anchored, send_windows, blocks.PIECES), 1)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return blocks.per_block(rows, repeated, remove, schema)
