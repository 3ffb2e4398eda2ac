"""Removal of long byte strings that occur more than once, by suffix arrays over shards.

Every run of windows that share their least-hashed 64-byte gram is a segment; equal windows
always lie in segments with the same gram. Segments whose gram occurs once need no more work and
equal segments settle each other, so only one copy of each differing segment is sorted: every
shard builds its suffix array by prefix doubling on unsorted groups, takes common prefixes of
neighbours, and the shards' distinct windows are merged by binary search over key ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflux.llm import blocks
from meteoflux.llm.hashing import BYTE_CODES, SequenceHash, mix

GRAM = 64
_REPEATED, _SORT = np.uint64(1), np.uint64(2)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first `depth` bytes at least.

    Larsson-Sadakane refinement: suffixes are ranked by eight bytes, then each group of equal
    rank is sorted by the rank of the suffix one sorted length further on, which doubles the
    sorted length; groups of one are left alone.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.zeros(size, np.uint64)
    for offset in range(8):
        first = (first << np.uint64(8)) | padded[offset : offset + size]
    order = np.argsort(first)
    ranks = np.zeros(size + 1, np.int64)  # of the last member of each group; past the end: 0
    same = first[order[1:]] == first[order[:-1]]
    ranks[order] = _group_ends(same) + 1
    open_slots = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if size else np.zeros(0, int)
    length = 8
    while len(open_slots) and length < depth:
        members = order[open_slots]
        group, following = ranks[members], ranks[np.minimum(members + length, size)]
        by = np.lexsort((following, group))
        members, group, following = members[by], group[by], following[by]
        order[open_slots] = members
        same = (group[1:] == group[:-1]) & (following[1:] == following[:-1])
        ranks[members] = open_slots[_group_ends(same)] + 1
        open_slots = open_slots[np.append(same, False) | np.insert(same, 0, False)]
        length *= 2
    return order


def _group_ends(same: np.ndarray) -> np.ndarray:
    """For each slot, the last slot of its run of equal neighbours."""
    ends = np.flatnonzero(np.append(~same, True))
    return np.repeat(ends, np.diff(np.insert(ends, 0, -1)))


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the prefix that each suffix in `order` shares with the one before it, up to `limit`.

    Walks in text order as Kasai does, with all suffixes side by side instead of one by one.
    """
    padded = np.concatenate([data, np.zeros(limit, np.uint8)])
    lengths = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    active = active[np.argsort(order[1:], kind="stable")]
    for offset in range(limit):
        active = active[padded[order[active] + offset] == padded[order[active - 1] + offset]]
        if not len(active):
            break
        lengths[active] = offset + 1
    ends = len(data) - np.maximum(order, np.insert(order[:-1], 0, 0))
    return np.minimum(lengths, ends)


class _Shard:
    """The texts of one block and their segments."""

    def __init__(self, table: pa.Table, window: int):
        self.texts = [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum([0, *map(len, self.texts)])
        self.hashes = SequenceHash(BYTE_CODES[self.data])
        self.window = window
        grams = self.hashes.windows(GRAM)
        # 34 bits of hash, then the position: the least value is the leftmost of the least grams
        least = (grams & ~np.uint64((1 << 30) - 1)) | np.arange(len(grams), dtype=np.uint64)
        span, width = window - GRAM + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        sizes = np.diff(self.ends)
        whole = np.ones(len(self.data) + 1, bool)[: max(0, len(self.data) - window + 1)]
        for end, size in zip(self.ends[1:], sizes, strict=True):
            whole[max(end - size, end - window + 1) : end] = False
        starts = np.flatnonzero(whole)
        at = (least[starts] & np.uint64((1 << 30) - 1)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
        heads = np.flatnonzero(new)
        self.starts = starts[heads]  # first window of each segment
        self.counts = np.diff(np.append(heads, len(starts)))  # windows in it
        self.grams = mix(grams[at[heads]])  # least hashes are small; mixed again, they spread over all ranges
        self.keys = mix(self.hashes.slices(self.starts, self.counts + window - 1) ^ self.grams) & ~np.uint64(3)

    def marked(self, answers: np.ndarray, flag: np.uint64) -> np.ndarray:
        keys = np.unique(answers[(answers & flag) > 0] & ~np.uint64(3))
        return blocks.contains(keys, self.keys)

    def windows_of(self, segments: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen segments."""
        starts, counts = self.starts[segments], self.counts[segments]
        return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _settle(table: pa.Table) -> pa.Table:
    """Tell blocks which segments occur elsewhere, and which must be sorted.

    A gram with one segment text only is settled by counting. Of several texts, each is sorted
    once, by the first block that holds it.
    """
    words, counts = blocks.from_binary(table["keys"])
    grams, keys = words[::2], words[1::2]
    order = np.lexsort((keys, grams))
    grams, keys = grams[order], keys[order]
    new_gram, new_key = np.ones(len(keys) + 1, bool), np.ones(len(keys) + 1, bool)
    new_gram[1:-1] = grams[1:] != grams[:-1]
    new_key[1:-1] = new_gram[1:-1] | (keys[1:] != keys[:-1])
    group = np.cumsum(new_gram[:-1]) - 1
    texts = np.bincount(group, weights=new_key[:-1]) if len(keys) else np.zeros(0)
    repeated = ~(new_key[:-1] & new_key[1:])
    to_sort = new_key[:-1] & (texts[group] > 1)
    keys = keys | repeated * _REPEATED | to_sort * _SORT
    found = np.zeros(len(keys), bool)
    back = np.zeros(len(keys), np.uint64)
    found[order], back[order] = repeated | to_sort, keys
    return blocks.answer(table["block"], 0, back, counts // 2, found)


def remove_repeated_strings(documents: DataFrame, *, window: int = 200) -> DataFrame:
    """Drop each byte covered by a `window`-byte string that also starts anywhere else.

    documents needs doc_id and text; other columns are ignored. Texts are UTF-8 bytes, matches
    never cross documents, overlapping ones count, all are judged on the input, and every copy
    goes. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept, the remaining bytes (binary: a cut may fall inside a character). Null, empty
    and short texts lose nothing. `window` must be above 64.
    """
    if window <= GRAM:
        raise ValueError(f"window must be above {GRAM} bytes")
    rows, ranges = blocks.in_blocks(documents.select("doc_id", "text"))
    none = np.zeros(0, np.uint64)

    def send_segments(table: pa.Table, _: None) -> pa.Table:
        shard = _Shard(table, window)
        order = np.lexsort((shard.keys, shard.grams))
        keys = shard.keys[order]  # a key fixes its gram
        order = order[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]
        pairs = np.stack([shard.grams[order], shard.keys[order]], axis=1).ravel()
        return blocks.pieces(table["block"][0].as_py(), pairs, ranges, width=2)

    def send_windows(table: pa.Table, given: pa.Table) -> pa.Table:
        if not len(table) or not len(given):
            return blocks.pieces(0, none, ranges)
        shard = _Shard(table, window)
        chosen = np.flatnonzero(shard.marked(blocks.answers_of(given, 0), _SORT))
        chosen = chosen[np.unique(shard.keys[chosen], return_index=True)[1]]
        wanted = np.sort(shard.windows_of(chosen))
        if not len(wanted):
            return blocks.pieces(0, none, ranges)
        cover = np.zeros(len(shard.data) + 1, np.int32)
        cover[wanted] += 1
        cover[wanted + window] -= 1  # starts differ, so do ends
        cover = np.cumsum(cover[:-1]) > 0
        places = np.flatnonzero(cover)
        data, is_start = shard.data[places], np.zeros(len(shard.data), bool)
        is_start[wanted] = True
        order = suffix_array(data, window)
        order = order[is_start[places[order]]]
        new = common_prefixes(data, order, window) < window
        keys = shard.hashes.slices(places[order[new]], window)
        sizes = np.diff(np.append(np.flatnonzero(new), len(new)))
        return blocks.pieces(table["block"][0].as_py(), np.sort(np.repeat(keys, np.minimum(sizes, 2))), ranges)

    def remove(table: pa.Table, given: pa.Table) -> pa.Table:
        shard = _Shard(table, window)
        repeated = shard.marked(blocks.answers_of(given, 0), _REPEATED)
        starts = shard.windows_of(np.flatnonzero(repeated))
        if len(found := blocks.answers_of(given, 1)):
            rest = shard.windows_of(np.flatnonzero(shard.marked(blocks.answers_of(given, 0), _SORT) & ~repeated))
            starts = np.concatenate([starts, rest[blocks.contains(found, shard.hashes.slices(rest, window))]])
        change = np.zeros(len(shard.data) + 1, np.int32)
        change[starts] += 1
        change[starts + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        kept, n_removed, n_spans = [], [], []
        for text, start in zip(shard.texts, shard.ends, strict=False):
            mine = gone[start : start + len(text)]
            n_removed.append(int(mine.sum()))
            n_spans.append(int((mine[1:] & ~mine[:-1]).sum() + mine[:1].sum()))
            kept.append(np.frombuffer(text, np.uint8)[~mine].tobytes() if n_spans[-1] else text)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(shard.ends)),
                "n_removed": pa.array(n_removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    settled = blocks.per_block(rows, None, send_segments, blocks.PIECES).groupBy("range").applyInArrow(_settle, blocks.ANSWERS).checkpoint()
    merged = blocks.repeated_keys(blocks.per_block(rows, settled, send_windows, blocks.PIECES), 1)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.per_block(rows, settled.union(merged), remove, schema)
