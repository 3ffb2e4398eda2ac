"""Text quality without hand labels: heuristics vote, their accuracies are estimated, a scorer learns the result."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflux.llm.hashing import mix
from meteoflux.llm.tokens import PRINTED, Words, in_parts, sample_rows, small_batches

FEATURES = 1 << 16
ABSTAIN, BAD, GOOD = 0, 1, 2

# Each heuristic labeller measures one thing: bad at or above the first limit, good at or below the second.
LABELLERS = {
    "capitals": (0.5, 0.2),  # capital letters among ASCII letters
    "symbols": (0.08, 0.03),  # marks such as # $ % * | among all bytes
    "marked_words": (0.3, 0.05),  # words that end in ! or another unusual mark
    "separators": (0.1, 0.01),  # words that are only marks
    "repeats": (0.3, 0.05),  # words equal to the one before
    "variety": (0.8, 0.6),  # share of words that are repeats of any earlier word
    "word_length": (12.0, 9.0),  # mean bytes per word
}

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LOWER = np.zeros(256, bool)
_LOWER[0x61:0x7B] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"#$%&*+/<=>@[]\\^_{|}~!")] = True
# Classes of bytes for word shapes: capital, small or non-ASCII letter, digit, sentence mark, other mark
_SHAPE = np.full(256, 5, np.uint8)
_SHAPE[_UPPER] = 1
_SHAPE[_LOWER] = 2
_SHAPE[0x80:] = 2
_SHAPE[0x30:0x3A] = 3
_SHAPE[list(b".,;:?'\"()-")] = 4


@dataclass
class QualityModel:
    """accuracies by labeller, the share of good texts, and the weights of the linear scorer."""

    accuracies: dict[str, float]
    good_share: float
    weights: np.ndarray


def _per_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Sums over the words of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[words.firsts])


def _measures(words: Words) -> np.ndarray:
    """One row per text, one column per labeller."""
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.heads])
    upper, lower, marks = _UPPER[words.data], _LOWER[words.data], _MARKS[words.data]
    count = np.maximum(np.diff(words.firsts), 1)
    size = np.maximum(np.diff(words.heads) - 1, 1)
    hashes = words.prefix_hashes(1 << 40)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    text = np.repeat(np.arange(len(count)), np.diff(words.firsts))
    distinct = np.bincount(text[np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)[1]], minlength=len(count))
    ends, starts = marks[words.ends - 1], marks[words.starts]
    only = np.concatenate([[0], np.cumsum(_SHAPE[words.data] >= 4)])
    only = only[words.ends] - only[words.starts] == words.ends - words.starts
    return np.stack(
        [
            sums(upper) / np.maximum(sums(upper | lower), 1),
            sums(marks) / size,
            _per_text(ends & ~(starts & only), words) / count,
            _per_text(only, words) / count,
            _per_text(same, words) / count,
            np.where(count >= 50, 1 - distinct / count, np.nan) * np.sqrt(np.minimum(1, 500 / count)),
            _per_text(words.ends - words.starts, words) / count,
        ],
        axis=1,
    )


def votes(words: Words) -> np.ndarray:
    """BAD, GOOD or ABSTAIN of every labeller on every text."""
    measured = _measures(words)
    bad, good = np.array(list(LABELLERS.values())).T
    cast = np.where(measured >= bad, BAD, np.where(measured <= good, GOOD, ABSTAIN))
    cast[np.diff(words.firsts) == 0] = ABSTAIN
    return cast


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, *, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over vote patterns (rows) and how many texts cast them.

    A labeller votes by its own table of chances for good and for bad texts, independent of the
    others. Returns the chance that each pattern's texts are good, each labeller's accuracy where
    it votes, and the share of good texts. Any one pattern starts from its majority.
    """
    cast = np.stack([patterns == vote for vote in (ABSTAIN, BAD, GOOD)], axis=2).astype(float)
    share_bad = (patterns == BAD).sum(axis=1) / np.maximum((patterns != ABSTAIN).sum(axis=1), 1)
    good = np.where(share_bad > 0.25, 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        table = np.einsum("cp,pjv->cjv", weight, cast) + 0.5
        table /= table.sum(axis=2, keepdims=True)
        odds = np.log(prior)[:, None] + np.einsum("cjv,pjv->cp", np.log(table), cast)
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    right = prior[0] * table[0, :, BAD] + prior[1] * table[1, :, GOOD]
    voted = right + prior[0] * table[0, :, GOOD] + prior[1] * table[1, :, BAD]
    return good, right / voted, float(prior[1])


def _pattern_numbers(cast: np.ndarray) -> np.ndarray:
    return cast @ (3 ** np.arange(cast.shape[1]))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shape of each word with that of the word before, and whole words: numbers and texts."""
    shape = _SHAPE[words.data]
    new = np.ones(len(shape), bool)
    new[1:] = shape[1:] != shape[:-1]
    # a word's shape: its runs of byte classes, its length and its last class
    sums = np.concatenate([[0], np.cumsum(np.where(new, shape.astype(np.int64) ** 3 + 7, 0))])
    long = np.minimum(np.log2(words.ends - words.starts), 5).astype(np.int64)
    shapes = sums[words.ends] - sums[words.starts] + 4096 * long + 65536 * shape[words.ends - 1].astype(np.int64)
    hashes = words.prefix_hashes(1 << 40)
    same = np.zeros(len(hashes), np.int64)
    same[1:] = hashes[1:] == hashes[:-1]
    shapes = mix((2 * shapes + same).astype(np.uint64))
    pairs = shapes.copy()
    pairs[1:] = mix(shapes[1:] ^ (shapes[:-1] >> np.uint64(1)))
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    mask = np.uint64(FEATURES - 1)
    return np.concatenate([shapes & mask, pairs & mask, hashes & mask]).astype(np.int64), np.tile(text, 3)


def _scores(weights: np.ndarray, words: Words) -> np.ndarray:
    numbers, texts = _features(words)
    count = np.maximum(np.diff(words.firsts), 1)
    return np.bincount(texts, weights=weights[numbers], minlength=len(count)) / count + weights[FEATURES]


def fit_scorer(texts: list[bytes], good: np.ndarray, *, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic scorer on hashed word features, fitted to chances instead of labels."""
    entries, repeats, count = [], [], []
    for rows in in_parts(texts):
        words = Words(texts[rows], PRINTED)
        numbers, owners = _features(words)
        # one entry per text and feature
        keys, times = np.unique((owners + rows.start) * FEATURES + numbers, return_counts=True)
        entries.append(keys)
        repeats.append(times)
        count.append(np.maximum(np.diff(words.firsts), 1))
    keys, times, count = np.concatenate(entries), np.concatenate(repeats), np.concatenate(count)
    owners, numbers = keys // FEATURES, keys % FEATURES
    values = times / count[owners]
    weights, scale = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 0.02), 0.5 / max(1 - good.mean(), 0.02))
    for _ in range(rounds):
        logit = np.bincount(owners, weights=weights[numbers] * values, minlength=len(count)) + weights[FEATURES]
        error = (good - 1 / (1 + np.exp(-np.clip(logit, -30, 30)))) * balance
        slope = np.append(np.bincount(numbers, weights=error[owners] * values, minlength=FEATURES), error.sum()) - 1e-4 * weights
        scale += slope**2
        weights += 0.5 * slope / np.sqrt(scale)
    return weights


def train(documents: DataFrame, *, limit: int = 6_000) -> QualityModel:
    """Estimate the labellers on all documents, then fit the scorer on about `limit` of them."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, texts in small_batches(batch):
                seen += np.bincount(_pattern_numbers(votes(Words(texts, PRINTED))), minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["pattern", "texts"])

    counted = documents.select("text").mapInArrow(count_patterns, "pattern long, texts long").groupBy("pattern").sum("texts").toArrow()
    numbers, counts = (column.to_numpy() for column in counted.columns)
    patterns = numbers[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good, accuracies, share = estimate_accuracies(patterns, counts)
    chance = np.full(3 ** len(LABELLERS), share)
    chance[numbers] = good
    rows = sample_rows(documents.where("text is not null").select("doc_id", "text"), limit).select("text").toArrow()
    texts = rows["text"].cast(pa.binary()).to_pylist()
    if not texts:
        return QualityModel(dict(zip(LABELLERS, accuracies.tolist(), strict=True)), share, np.zeros(FEATURES + 1))
    cast = np.concatenate([votes(Words(texts[rows], PRINTED)) for rows in in_parts(texts)])
    weights = fit_scorer(texts, chance[_pattern_numbers(cast)])
    return QualityModel(dict(zip(LABELLERS, accuracies.tolist(), strict=True)), share, weights)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score (0 to 1) of each whole text by the linear scorer, and the labellers' bad votes.

    documents needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, score, bad_votes. Null and empty texts have nothing to judge and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)  # FEATURES weights, whatever the corpus
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double, bad_votes int"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in small_batches(batch):
                words = Words(texts, PRINTED)
                score = 1 / (1 + np.exp(-np.clip(_scores(shared.value, words), -30, 30)))
                score[np.diff(words.firsts) == 0] = 0.0
                bad = (votes(words) == BAD).sum(axis=1).astype(np.int32)
                ids = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array(bad)], ["doc_id", "score", "bad_votes"])

    return documents.select("doc_id", "text").mapInArrow(work, schema)
