"""Operators on small rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from meteoflux.llm import decontamination, mixing, near_duplicates, neighbours, personal_data, quality, sharding, tokens, toxicity

DRAW = random.Random(5)
WORDS = [f"word{number}" for number in range(300)]


def _prose(size):
    return " ".join(DRAW.choices(WORDS, k=size))


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("write to ann.lee@mail.example.org now", [("email", "ann.lee@mail.example.org", False)]),
        ("write to ann (at) example [dot] org", [("email", "ann (at) example [dot] org", True)]),
        ("über: ann at example dot org", [("email", "ann at example dot org", True)]),
        ("host 10.0.0.256 or 10.0.0.7", [("ip", "10.0.0.7", False)]),
        ("card ４１１１ 1111 1111 1111", [("card", "４１１１ 1111 1111 1111", True)]),
        ("card 4111\xa01111\xa01111\xa01111", [("card", "4111\xa01111\xa01111\xa01111", True)]),
        ("plus one two one two 555 0 1 0 0 please", []),
        ("call +1 (212) 555-0100", [("phone", "+1 (212) 555-0100", False)]),
        ("look at the dot", []),
        ("1.2.3." + "0" * 5_000 + "1", [("ip", "1.2.3." + "0" * 5_000 + "1", False)]),
        ("", []),
    ],
)
def test_personal_data(text, found):
    spans = [(personal_data.KINDS[kind], text[start:end], disguised) for start, kind, end, disguised in personal_data.find_all(text)]
    assert [span for span in spans if span[0] != "phone" or not span[2]] == found


@pytest.mark.parametrize("number", ["+33\xa06\xa012\xa034\xa056\xa078", "plus 3 3 6 1 2 3 4 5 6 7 8", "+3,3,6,1,2,3,4,5,6,7,8"])
def test_disguised_phone_numbers_need_no_other_sign(number):
    """The numbers are made up for the test."""
    for text in (f"call {number}", f"“call” {number}"):
        assert [(text[start:end], disguised) for start, _, end, disguised in personal_data.find_all(text)] == [(number, True)]


def test_shards_hold_the_mixture(spark):
    rows = [(number, "big" if number % 3 else None) for number in range(500)] + [(7, "big")] * 4
    dealt = sharding.interleave_by_source(spark.createDataFrame(rows, "doc_id long, source string"), 7).collect()
    by_shard = Counter(row.shard for row in dealt)
    assert len(dealt) == 504 and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, size in by_shard.items():
        assert sorted(row.slot for row in dealt if row.shard == shard) == list(range(size))
    shares = Counter(row.shard for row in dealt if row.source is None)
    assert max(shares.values()) - min(shares.values()) <= 2


def test_benchmark_passages(spark, documents):
    item = _prose(14)
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny Item"), (3, None), (4, "?!")], "item_id long, text string")
    words = item.split()
    texts = [f"{_prose(30)} {' '.join(words[2:13]).upper()}, {_prose(3)}", " ".join(words[:9]), "a tiny, ITEM.", None, ""]
    found = {row.doc_id: (row.n_hit, row["items"]) for row in decontamination.find_benchmark_passages(documents(texts), benchmark).collect()}
    assert found == {0: (11, ["1"]), 1: (0, []), 2: (2, ["2"]), 3: (0, []), 4: (0, [])}
    assert {row.doc_id for row in decontamination.drop_contaminated(documents(texts), benchmark).collect()} == {1, 3, 4}


def test_near_duplicates(documents):
    first = _prose(200).split()
    edited = [*first[:100], "changed", *first[101:]]
    texts = [" ".join(first), " ".join(edited), _prose(200), "short one", "short one", None, None, ""]
    classes = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert {row.doc_id for row in near_duplicates.drop_near_duplicates(documents(texts)).collect()} == {0, 2, 3, 5, 6, 7}


def test_signatures_estimate_weighted_similarity():
    random_numbers = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        items = random_numbers.integers(0, 2**63, 50).astype(np.uint64)
        left, right = random_numbers.integers(1, 9, (2, 50))
        signed = near_duplicates.signatures(np.tile(items, 2), np.concatenate([left, right]), np.repeat([0, 1], 50), 2)
        errors.append((signed[0] == signed[1]).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum())
    assert abs(np.mean(errors)) < 0.03


def test_nearest_vectors_of_few_rows(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [-1.0, 0.0]), (7, [1.0, None])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in found] == [(1, 1, 1.0), (2, 2, 0.5), (3, 6, -1.0)]


def test_nearest_vectors_of_mixed_lengths(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(10_000, 16)) * random_numbers.lognormal(size=(10_000, 1))
    table = spark.createDataFrame([(number, row.tolist()) for number, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 200 = 0")).collect()
    scores = vectors[::200] @ vectors.T
    scores[np.arange(50), np.arange(0, 10_000, 200)] = -np.inf
    best = {(200 * query, int(row)) for query, order in enumerate(np.argsort(-scores, axis=1)) for row in order[:20]}
    assert len(best & {(row.query_id, row.vec_id) for row in found}) > 0.97 * len(best)


def test_toxic_words_are_found_in_unseen_texts():
    texts = [f"{_prose(40)} {'grumbleface' if number % 3 == 0 else ''} {_prose(20)}".encode() for number in range(300)]  # an insult made up for the test
    model = toxicity.fit_span_model(texts, np.arange(300) % 3 == 0)
    words = toxicity.Words([_prose(50).encode(), b"word1 grumbleface word2", b""])
    scores, chances = toxicity._score(model, words)
    assert scores[1] > 0.7 > max(scores[0], scores[2]) and chances[words.firsts[1] + 2] < 0.5


def test_toxicity_is_learned_from_labelled_rows(spark, documents):
    texts = [f"{_prose(30)} {'grumbleface' if number % 3 == 0 else ''} {_prose(9)}" for number in range(240)]  # an insult made up for the test
    table = documents([*texts, None, ""])
    labels = spark.createDataFrame([(number, int(number % 3 == 0)) for number in range(180)] + [(240, 1), (999, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(table, toxicity.train(table, labels)).collect()
    assert {row.doc_id for row in kept} == {number for number in range(242) if number % 3 or number == 240}
    assert toxicity.drop_toxic(table, toxicity.train(table, labels.limit(0))).count() == 242


def test_samples_of_many_rows_are_not_empty(spark):
    assert 2 <= tokens.sample_rows(spark.range(20_000_000), 10, "id").count() <= 25


def test_labeller_accuracies_are_recovered():
    random_numbers = np.random.default_rng(2)
    good = random_numbers.random(20_000) < 0.8
    right = random_numbers.random((20_000, 4)) < [0.95, 0.9, 0.85, 0.8]
    votes = np.where(right == good[:, None], quality.GOOD, quality.BAD)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, accuracies, share = quality.estimate_accuracies(patterns, counts)
    assert np.allclose(accuracies, [0.95, 0.9, 0.85, 0.8], atol=0.03) and abs(share - 0.8) < 0.03


def test_mixture_meets_targets(spark):
    rows = [(number, f"{'the of and' if number % 4 else 'der die und'} " * 10, "en" if number % 4 else "de") for number in range(200)] + [(900, None, None), (901, "", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged, domains = mixing.with_domain_chances(table, table, "lang")
    for least in (0.0, 1.0):
        rated = mixing.with_rates(judged.checkpoint(), domains, {"en": 0.5, "de": 0.5}, least=least).collect()
        german = sum(row.words * row.rate * row.chances[0] for row in rated) / sum(row.words * row.rate for row in rated)
        assert abs(german - 0.5) < 0.01 and min(row.rate for row in rated) >= least


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixture_meets_targets_of_rare_domains(spark, least):
    targets = {"de": 0.18, "en": 0.5, "es": 0.14, "fr": 0.18}
    random_numbers = np.random.default_rng(4)
    homes = np.append(random_numbers.choice([0, 1, 3], 1_997, p=[0.2, 0.6, 0.2]), [2, 2, 2])
    chances = 0.97 * np.eye(4)[homes] + 0.03 * random_numbers.dirichlet(np.ones(4) / 9, 2_000)
    chances[:, 2] *= np.where(homes == 2, 1, 0.01)
    chances /= chances.sum(axis=1, keepdims=True)
    judged = spark.createDataFrame([(100, row.tolist()) for row in chances], "words int, chances array<double>")
    rates = np.array([row.rate for row in mixing.with_rates(judged, sorted(targets), targets, least=least).collect()])
    assert np.allclose(rates @ chances / rates.sum(), [0.18, 0.5, 0.14, 0.18], atol=0.001) and rates.min() >= least


def test_mixture_refuses_targets_out_of_reach(spark):
    judged = spark.createDataFrame([(10, [0.6, 0.4]), (10, [0.5, 0.5])], "words int, chances array<double>")
    with pytest.raises(ValueError, match="cannot be met"):
        mixing.with_rates(judged, ["de", "en"], {"de": 0.1, "en": 0.9}, rounds=5)
    with pytest.raises(ValueError, match="fr"):
        mixing.with_rates(judged, ["de", "en"], {"de": 0.5, "fr": 0.5})
