"""Byte-pair token ids of whole texts, and back: passages that documents share are encoded once.

Texts are cut where a rolling hash of the last bytes says so, so equal passages are cut alike
wherever they stand. Chunks that several blocks of documents hold are encoded by one of them, and
the others are given the result. A cut may go through a word, so the tokens at each cut are then
replaced: the text around it is encoded again, up to the next places on both sides where a token
must end whatever surrounds it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflux.llm.blocks import as_binary, from_binary, in_blocks
from meteoflux.llm.hashing import BYTE_CODES, SequenceHash
from meteoflux.llm.tokens import in_parts

WINDOW = 16  # bytes that decide about a cut
CHUNK = 1024  # bytes between cuts, on average; a power of two
PART_BYTES = 300_000  # text that is cut and put together at a time
AT_ONCE = 100  # texts that are encoded or decoded at a time
APART = 64  # a cut this close to another candidate is left out
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x0A]] = True
PRINTED = np.zeros(256, bool)
PRINTED[0x21:0x7F] = True


@dataclass
class Vocabulary:
    """A byte-level tokenizer, the bytes of each token, their number, and the tokens that stand for themselves in a text."""

    tokenizer: Tokenizer
    pieces: list[bytes]
    sizes: np.ndarray
    special: re.Pattern[bytes] | None

    @property
    def stored_as(self) -> type:
        """The smallest integers that hold all ids."""
        return np.uint16 if len(self.sizes) <= 1 << 16 else np.uint32

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text; a few texts at a time, as the tokenizer's own results are large."""
        out = []
        for first in range(0, len(texts), AT_ONCE):
            part = [text.decode() for text in texts[first : first + AT_ONCE]]
            out += [np.array(one.ids, np.uint32) for one in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return out


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file once per process; truncation and padding are switched off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Tokens are written with one printable character a byte: bytes that print stand for themselves,
    # the others are numbered from 256 on.
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}
    added = {number: token.content.encode() for number, token in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, number in tokenizer.get_vocab().items():
        pieces[number] = added[number] if number in added else bytes(byte_of[sign] for sign in token)
    special = re.compile(b"|".join(re.escape(text) for text in sorted(added.values(), key=len, reverse=True))) if added else None
    return Vocabulary(tokenizer, pieces, np.array([len(piece) for piece in pieces]), special)


def _in_order(*places: np.ndarray) -> np.ndarray:
    """The distinct places of a few sorted arrays."""
    merged = np.sort(np.concatenate(places), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]


class Chunks:
    """Texts laid end to end, the chunks that they fall into, and the places where a token surely begins."""

    def __init__(self, texts: list[bytes], special: re.Pattern[bytes] | None):
        self.data = b"".join(texts)
        self.heads = np.cumsum([0, *map(len, texts)])
        signs, size = np.frombuffer(self.data, np.uint8), len(self.data)
        hashes = SequenceHash(BYTE_CODES[signs])
        cuts = np.flatnonzero((hashes.windows(WINDOW) & np.uint64(CHUNK - 1)) == 0) + WINDOW
        cuts = cuts[np.diff(cuts, prepend=-APART) >= APART]
        cuts = cuts[cuts < size]
        cuts = cuts[(signs[cuts] & 0xC0) != 0x80]
        text = np.searchsorted(self.heads, cuts, side="right") - 1
        cuts = cuts[cuts - self.heads[text] >= WINDOW]
        self.edges = self.heads
        spans = [match.span() for match in special.finditer(self.data)] if special else []
        spans = np.array([span for span in spans if self._in_one_text(*span)], np.int64).reshape(-1, 2)
        if len(spans):
            self.edges = np.concatenate([self.heads, spans.ravel()])
            cuts = cuts[~self._inside(cuts, spans)]
        self.spans = spans
        self.starts = _in_order(self.edges, cuts)
        self.starts, self.ends = self.starts[:-1], self.starts[1:]
        self.names = hashes.slices(self.starts, self.ends - self.starts).view(np.int64)

    def sure_places(self) -> np.ndarray:
        """Where a token begins whatever stands before: none reaches from a printed character into white space."""
        signs = np.frombuffer(self.data, np.uint8)
        sure = np.flatnonzero(SPACES[signs[1:]] & PRINTED[signs[:-1]]) + 1
        if len(self.spans):
            sure = sure[~self._inside(sure, self.spans)]
        return _in_order(self.edges, sure)

    def _in_one_text(self, start: int, end: int) -> bool:
        return np.searchsorted(self.heads, start, side="right") == np.searchsorted(self.heads, end, side="left")

    @staticmethod
    def _inside(places: np.ndarray, spans: np.ndarray) -> np.ndarray:
        span = np.searchsorted(spans[:, 0], places, side="left") - 1
        return (span >= 0) & (places < spans[span, 1])

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the number in each part."""
    return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array([len(part) for part in parts], np.int64)


def bytes_of(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    """What the tokens stand for."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))


def encode_texts(texts: list[bytes], vocabulary: Vocabulary, known: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin (one more at the end).

    `known` holds the ids of chunks that were encoded before, and takes up those of new ones.
    """
    chunks = Chunks(texts, vocabulary.special)
    names, first, which = np.unique(chunks.names, return_index=True, return_inverse=True)
    own = chunks.texts(chunks.starts[first], chunks.ends[first])
    # Equal names of different chunks are most unlikely, but a foreign result is only used if it gives this text.
    given = [known.get(name) for name in names.tolist()]
    fits = [ids is not None and bytes_of(ids, vocabulary.pieces) == text for ids, text in zip(given, own, strict=True)]
    fresh = iter(vocabulary.encode([text for text, fit in zip(own, fits, strict=True) if not fit]))
    used = [old if fit else next(fresh) for old, fit in zip(given, fits, strict=True)]
    known.update(zip(names.tolist(), used, strict=True))
    ids, counts = _joined(used)
    begins, many = (np.cumsum(counts) - counts)[which], counts[which]
    ids = ids[np.repeat(begins - np.cumsum(many) + many, many) + np.arange(many.sum())]
    places = np.cumsum(vocabulary.sizes[ids]) - vocabulary.sizes[ids]

    sure = chunks.sure_places()
    torn = np.searchsorted(sure, chunks.starts, side="right") - 1
    torn = np.unique(torn[sure[torn] != chunks.starts])
    again = np.zeros(len(sure), bool)
    again[torn] = True
    kept = ~again[np.searchsorted(sure, places, side="right") - 1]
    starts, ends = sure[torn], sure[torn + 1] if len(torn) else torn
    mended, counts = _joined(vocabulary.encode(chunks.texts(starts, ends)))
    lengths = vocabulary.sizes[mended]
    runs = np.cumsum(lengths) - lengths
    base = starts - np.cumsum(ends - starts) + (ends - starts)
    ids, places = np.concatenate([ids[kept], mended]), np.concatenate([places[kept], runs + np.repeat(base, counts)])
    order = np.argsort(places, kind="stable")
    return ids[order], np.searchsorted(places[order], chunks.heads)


def _binary_texts(table: pa.Table) -> list[bytes]:
    return [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each whole text.

    documents needs doc_id and text; other columns are ignored. tokenizer_file is a byte-level
    byte-pair tokenizer that splits words at white space, readable under this path on every executor.
    The ids equal those of encoding each text at once, without special tokens around it; a special
    token's own text within a document becomes that token. Returns one row per input row: doc_id
    and ids (little-endian unsigned 32-bit integers, end to end). Null and empty texts have none.
    """
    blocks, _ = in_blocks(documents.select("doc_id", "text"))
    by_block = blocks.groupBy("block")

    def list_chunks(rows: pa.Table) -> pa.Table:
        special = load_vocabulary(tokenizer_file).special
        texts = _binary_texts(rows)
        names = np.unique(np.concatenate([Chunks(texts[part], special).names for part in in_parts(texts, PART_BYTES)]))
        return pa.table({"block": pa.array(np.full(len(names), rows["block"][0].as_py(), np.int32)), "chunk": pa.array(names)})

    held = by_block.applyInArrow(list_chunks, "block int, chunk long")
    holders = Window.partitionBy("chunk")
    shared = held.select("*", F.min("block").over(holders).alias("first"), F.max("block").over(holders).alias("last")).where("first < last")
    asked = shared.where("block = first").select("block", "chunk")

    def encode_shared(rows: pa.Table, asked: pa.Table) -> pa.Table:
        vocabulary = load_vocabulary(tokenizer_file)
        if not len(asked):
            return pa.table({"chunk": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
        texts, wanted = _binary_texts(rows), set(asked["chunk"].to_pylist())
        found: dict[int, bytes] = {}
        for part in in_parts(texts, PART_BYTES):
            chunks = Chunks(texts[part], vocabulary.special)
            mine = np.flatnonzero([name in wanted for name in chunks.names.tolist()])
            found.update(zip(chunks.names[mine].tolist(), chunks.texts(chunks.starts[mine], chunks.ends[mine]), strict=True))
        ids, counts = _joined(vocabulary.encode(list(found.values())))
        return pa.table({"chunk": pa.array(list(found), pa.int64()), "ids": as_binary(ids.astype(vocabulary.stored_as), counts)})

    encoded = by_block.cogroup(asked.groupBy("block")).applyInArrow(encode_shared, "chunk long, ids binary")
    given = shared.select("block", "chunk").join(encoded, "chunk")

    def encode_block(rows: pa.Table, given: pa.Table) -> pa.Table:
        vocabulary = load_vocabulary(tokenizer_file)
        ids, counts = from_binary(given["ids"], vocabulary.stored_as)
        ids = ids.astype(np.uint32)
        known = dict(zip(given["chunk"].to_pylist(), np.split(ids, np.cumsum(counts)[:-1]), strict=True)) if len(given) else {}
        texts, ids, counts = _binary_texts(rows), [], []
        for part in in_parts(texts, PART_BYTES):
            some, firsts = encode_texts(texts[part], vocabulary, known)
            ids.append(some)
            counts.append(np.diff(firsts))
        return pa.table({"doc_id": rows["doc_id"], "ids": as_binary(np.concatenate(ids), np.concatenate(counts))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(given.groupBy("block")).applyInArrow(encode_block, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts (column text) of encoded documents, next to their other columns; null ids give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file).pieces)  # one per token of the vocabulary

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(first, AT_ONCE) for large in batches for first in range(0, len(large), AT_ONCE)):
            texts = [bytes_of(np.frombuffer(ids or b"", "<u4"), pieces.value).decode(errors="replace") for ids in batch["ids"].to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    fields = [field for field in encoded.schema.fields if field.name != "text"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
    return encoded.select(*(field.name for field in fields)).mapInArrow(work, f"{schema}, text string")
