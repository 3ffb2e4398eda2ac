"""Ranked search against scores of all pairs."""

import math
import random
import re
from collections import Counter

import numpy as np

from meteoflux.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _expected(documents, items, top=10):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    holders = Counter(term for _, terms in counts for term in terms)
    filled, total = sum(bool(terms) for _, terms in counts), sum(terms.total() for _, terms in counts)
    out = []
    for item_id, text in items:
        weights = {term: math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1))) for term in set(_terms(text))}
        scores = []
        for doc_id, terms in counts:
            norm = 10 + 90 * terms.total() * filled // total
            score = sum(weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * norm)) for term, weight in weights.items())
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def _check(spark, documents, items):
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS score").repartition(5)
    found = search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row.item_id, row.rank, math.inf if row.doc_id is None else row.doc_id, row.score) for row in found) == _expected(documents, items)


def test_all_documents_compete(spark, monkeypatch):
    monkeypatch.setattr(search, "PILOT", 50)
    monkeypatch.setattr(search, "ITEM_BYTES", 4_000)  # several passes
    draw = random.Random(8)
    words = [f"w{number}" for number in range(400)]
    often = 1 / np.arange(1, 401)
    text = lambda size: " ".join(draw.choices(words, often, k=size))
    items = [(number, text(draw.randrange(1, 40))) for number in range(90)]
    documents = [(number, f"{text(draw.randrange(120))} {draw.choice(items)[1] if number % 9 == 0 else ''}") for number in range(1_500)]
    documents += [(5_000 + number, documents[3][1]) for number in range(40)]
    _check(spark, documents, items)


def test_odd_rows(spark):
    documents = [(1, "Ünder the sea"), (2, "under THE Sea 42"), (3, None), (4, ""), (None, "the sea"), (0, "the sea"), (9, "?! ..."), (7, "ünder " * 70_000), (8, "a b c d e f")]
    _check(spark, documents, [(1, "The sea, the SEA"), (2, "ünder"), (3, "nothing here"), (5, ""), (6, "42 !")])
    assert search.rank_documents(*(spark.createDataFrame([(1, None)], f"{key} long, text string") for key in ("doc_id", "item_id"))).collect() == []


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([(1, "some text")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert search.rank_documents(documents.limit(0), items).collect() == search.rank_documents(documents, items.limit(0)).collect() == []
