"""Repeated passages and strings against brute force, on odd texts."""

import random
from collections import Counter

import pytest

from meteoflux.llm import substring_dedup, suffix_dedup

WORDS = [f"w{number}ü" for number in range(400)]


def _texts():
    draw = random.Random(3)
    passage = " ".join(draw.choices(WORDS, k=60))
    some = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 120))) for _ in range(25)]
    mixed = [f"{a}\t{passage[draw.randrange(40):]} \n{b}" for a, b in zip(some[:8], some[8:16], strict=True)]
    return [None, "", " \n", "a", "la " * 90, "x" * 450, passage, passage, *some, *mixed, mixed[0]]


def _covered(items, window, counts):
    gone = [False] * len(items)
    for start in range(len(items) - window + 1):
        if counts[tuple(items[start : start + window])] > 1:
            gone[start : start + window] = [True] * window
    return gone


@pytest.mark.parametrize("kind", ["words", "bytes"])
def test_removes_what_brute_force_removes(documents, kind):
    texts = _texts()
    window = 35 if kind == "words" else 200
    split = [(text or "").encode().split() if kind == "words" else list((text or "").encode()) for text in texts]
    counts = Counter(tuple(items[start : start + window]) for items in split for start in range(len(items) - window + 1))
    want = {}
    for number, items in enumerate(split):
        left = [item for item, gone in zip(items, _covered(items, window, counts), strict=True) if not gone]
        want[number] = b" ".join(left).decode() if kind == "words" else bytes(left)
    if kind == "words":
        got = {row.doc_id: row.kept_text for row in substring_dedup.remove_repeated_passages(documents(texts)).collect()}
    else:
        got = {row.doc_id: bytes(row.kept) for row in suffix_dedup.remove_repeated_strings(documents(texts)).collect()}
    assert got == want


def test_no_documents(documents):
    assert substring_dedup.remove_repeated_passages(documents([])).count() == 0
    assert suffix_dedup.remove_repeated_strings(documents([])).count() == 0
