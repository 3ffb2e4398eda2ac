"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.tokens import Words, in_parts, in_share, sample_rows, small_batches

CHAIN = 256  # words per chain; longer texts are several chains
FEATURES = 1 << 18
PREFIXES = (4, 5, 7, 1 << 20)  # bytes; the last is the whole word
SPANS = "array<struct<start: int, end: int, probability: double>>"


@dataclass
class SpanModel:
    """weights per hashed word feature, transition factors (clean-toxic, toxic-clean, toxic-toxic), calibration."""

    weights: np.ndarray
    transitions: np.ndarray
    calibration: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Feature numbers, one row per word: where it starts with what, hashed."""
    mask = np.uint64(FEATURES - 1)
    return np.stack([(words.prefix_hashes(size) & mask).astype(np.int32) for size in PREFIXES], axis=1)


def _chains(firsts: np.ndarray) -> np.ndarray:
    """Slot of each word in a grid of chains (columns) by step (rows)."""
    position = np.arange(firsts[-1]) - np.repeat(firsts[:-1], np.diff(firsts))
    chain = np.cumsum((position % CHAIN) == 0) - 1
    return (position % CHAIN) * (int(chain[-1]) + 1 if len(chain) else 0) + chain


def _forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word of the grid is toxic, and expected counts of the three transitions."""
    to_toxic, to_clean, stay = transitions
    push = np.exp(np.clip(scores, -30, 30))
    steps, chains = push.shape
    ahead, behind = np.empty_like(push), np.ones_like(push)  # toxic share before, toxic-to-clean ratio after
    share = push[0] / (1 + push[0])
    ahead[0] = share
    for step in range(1, steps):
        toxic = ((1 - share) * to_toxic + share * stay) * push[step]
        share = toxic / (toxic + (1 - share) + share * to_clean)
        ahead[step] = share
    for step in range(steps - 2, -1, -1):
        later = push[step + 1] * behind[step + 1]
        behind[step] = (to_clean + stay * later) / (1 + to_toxic * later)
    toxic = ahead * behind
    marginals = toxic / (toxic + 1 - ahead)
    later = push[1:] * behind[1:]
    pairs = [(1 - ahead[:-1]) * to_toxic * later, ahead[:-1] * to_clean, ahead[:-1] * stay * later]
    total = (1 - ahead[:-1]) + sum(pairs)
    return marginals, np.array([(pair / total).sum() for pair in pairs])


def _marginals(model: SpanModel, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Chance of each word to be toxic."""
    slots = _chains(firsts)
    if not len(slots):
        return np.zeros(0)
    chains = int(np.ceil(np.diff(firsts) / CHAIN).sum())
    grid = np.full(CHAIN * chains, -30.0)
    grid[slots] = model.weights[features].sum(axis=1)
    return _forward_backward(grid.reshape(CHAIN, chains), model.transitions)[0].ravel()[slots]


def _evidence(marginals: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per document: a constant, the log odds of its most toxic word, and the log of expected toxic words."""
    padded = np.append(marginals, 0.0)
    some = np.diff(firsts) > 0
    top, total = np.zeros(len(some)), np.zeros(len(some))
    if some.any():
        at = firsts[:-1][some]
        top[some] = np.maximum.reduceat(padded[:-1], at)
        total[some] = np.add.reduceat(np.where(padded[:-1] > 0.1, padded[:-1], 0.0), at)
    top = np.clip(top, 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(some)), np.log(top / (1 - top)), np.log1p(total)], axis=1)


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients by damped Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - guess) - 0.1 * weights
        bend = (features * (guess * (1 - guess))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _label_words(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents that hardly occur in clean ones, by their most telling feature."""
    document = np.repeat(np.arange(len(toxic)), np.diff(firsts))
    telling = np.zeros(len(features), bool)
    for column in features.T:
        pairs = np.unique(document.astype(np.int64) * FEATURES + column)
        in_toxic = toxic[pairs // FEATURES]
        hits = np.bincount(pairs % FEATURES, weights=in_toxic, minlength=FEATURES)
        all_hits = np.bincount(pairs % FEATURES, minlength=FEATURES)
        telling |= ((hits >= 4) & (hits >= 0.9 * all_hits))[column]
    return telling & toxic[document]


def _all_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words, and the index of each text's first word (one more at the end)."""
    features, sizes = [np.zeros((0, len(PREFIXES)), np.int32)], [np.zeros(1, np.int64)]
    for rows in in_parts(texts):
        words = Words(texts[rows])
        features.append(_features(words))
        sizes.append(np.diff(words.firsts))
    return np.concatenate(features), np.cumsum(np.concatenate(sizes))


def fit_span_model(texts: list[bytes], toxic: np.ndarray, *, rounds: int = 60) -> SpanModel:
    """Fit on whole documents labelled toxic or not.

    Words are labelled first: toxic are those of toxic documents that begin like, or are, words
    hardly found in clean documents. The chain is fitted to these labels by gradient steps on all
    chains with a toxic word and as many again, threefold, without; the document score is then
    calibrated on all given documents.
    """
    toxic = np.asarray(toxic, bool)
    features, firsts = _all_features(texts)
    model = SpanModel(np.zeros(FEATURES), np.array([0.1, 1.0, 1.0]), np.zeros(3))
    model.weights[:] = -1.0
    if not toxic.any() or not len(features):
        model.calibration[0] = -3.0
        return model
    labels = _label_words(features, firsts, toxic)
    slots = _chains(firsts)
    chains = int(np.ceil(np.diff(firsts) / CHAIN).sum())
    chain = slots % chains
    marked = np.bincount(chain[labels], minlength=chains) > 0
    order = np.random.default_rng(0).permutation(np.flatnonzero(~marked))
    used = np.zeros(chains, bool)
    used[marked] = True
    used[order[: 3 * max(200, int(marked.sum()))]] = True
    column = np.cumsum(used) - 1
    mine = used[chain]
    width = int(used.sum())
    places = (slots[mine] // chains) * width + column[chain[mine]]
    every = features
    features, truth = features[mine], labels[mine].astype(float)
    grid_truth = np.zeros(CHAIN * width)
    grid_truth[places] = truth
    grid_truth = grid_truth.reshape(CHAIN, width)
    before, after = grid_truth[:-1], grid_truth[1:]
    seen = np.array([((1 - before) * after).sum(), (before * (1 - after)).sum(), (before * after).sum()])
    theta, weights = np.log(model.transitions), model.weights
    known = np.unique(features)
    weights[:] = 0.0
    weights[known] = -1.0
    scale, scale_theta = np.zeros(FEATURES), np.zeros(3)
    for _ in range(rounds):
        grid = np.full(CHAIN * width, -30.0)
        grid[places] = weights[features].sum(axis=1)
        marginals, expected = _forward_backward(grid.reshape(CHAIN, width), np.exp(theta))
        error = truth - marginals.ravel()[places]
        slope = np.bincount(features.ravel(), weights=np.repeat(error, len(PREFIXES)), minlength=FEATURES) - 0.01 * weights
        scale += slope**2
        weights += 0.5 * slope / np.sqrt(scale + 1e-8)
        slope_theta = seen - expected - 0.1 * theta
        scale_theta += slope_theta**2
        theta = np.clip(theta + 0.3 * slope_theta / np.sqrt(scale_theta + 1e-8), -8, 4)
    model.transitions = np.exp(theta)
    model.weights[np.setdiff1d(np.arange(FEATURES), known, assume_unique=True)] = -1.0
    model.calibration = _logistic(_evidence(_marginals(model, every, firsts), firsts), toxic.astype(float))
    return model


def train(documents: DataFrame, labels: DataFrame, *, limit: int = 5_000, most_bytes: int = 40_000_000) -> SpanModel:
    """Fit on about `limit` labelled documents, or on as many as have `most_bytes` of text, chosen by a hash of doc_id.

    labels needs doc_id and toxic (0 or 1); null labels and labels without a document are ignored,
    and a document labelled more than once is toxic if any label says so. The sample is fitted in
    one task, which returns only the model. Without labelled texts, nothing is found toxic.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    chosen = F.broadcast(sample_rows(labelled, limit))  # at most about `limit` rows
    rows = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    rows = rows.where(in_share(F.xxhash64("doc_id", F.lit("bytes")), most_bytes / size))

    def fit(table: pa.Table) -> pa.Table:
        texts, toxic = table["text"].cast(pa.binary()).to_pylist(), table["_toxic"].to_numpy() > 0
        order = sorted(range(len(texts)), key=texts.__getitem__)  # whatever the order in which rows arrive
        model = fit_span_model([texts[row] for row in order], toxic[order])
        return pa.table({"part": ["weights", "transitions", "calibration"], "numbers": [model.weights, model.transitions, model.calibration]})

    parts = rows.select("text", "_toxic").groupBy().applyInArrow(fit, "part string, numbers array<double>")
    fitted = {row["part"]: np.array(row["numbers"]) for row in parts.collect()}  # FEATURES numbers and a few
    return SpanModel(**fitted) if fitted else fit_span_model([], np.zeros(0, bool))


def score_toxicity(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Toxicity score (0 to 1) and offending spans of each whole text.

    documents needs doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, score and spans (code point offsets, end exclusive, of runs of words that are more
    likely toxic than not). Null and empty texts get the score of a text without toxic words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # FEATURES weights, whatever the corpus
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double, spans {SPANS}"
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in small_batches(batch):
                words = Words(texts)
                score, marginals = _score(shared.value, words)
                spans = _spans(words, marginals)
                ids = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array(spans, span)], ["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(work, schema)


def drop_toxic(documents: DataFrame, model: SpanModel, *, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below `threshold`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in small_batches(batch):
                clean = _score(shared.value, Words(texts))[0] < threshold
                yield batch.slice(rows.start, rows.stop - rows.start).filter(pa.array(clean))

    return documents.mapInArrow(work, documents.schema)


def _score(model: SpanModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text and chance of each word to be toxic."""
    marginals = _marginals(model, _features(words), words.firsts)
    logit = _evidence(marginals, words.firsts) @ model.calibration
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), marginals


def _spans(words: Words, marginals: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(len(words.firsts) - 1)]
    toxic = np.flatnonzero(marginals > 0.5)
    if not len(toxic):
        return out
    points = np.cumsum((words.data & 0xC0) != 0x80)  # code points up to each byte
    document = np.searchsorted(words.firsts, toxic, side="right") - 1
    new = np.ones(len(toxic), bool)
    new[1:] = (toxic[1:] != toxic[:-1] + 1) | (document[1:] != document[:-1])
    heads = np.flatnonzero(new)
    for first, last in zip(heads, np.append(heads[1:], len(toxic)) - 1, strict=True):
        home = document[first]
        base = points[words.heads[home] - 1]
        out[home].append(
            {
                "start": int(points[words.starts[toxic[first]] - 1] - base),
                "end": int(points[words.ends[toxic[last]] - 1] - base),
                "probability": float(marginals[toxic[first : last + 1]].max()),
            }
        )
    return out
