import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from meteoflux.llm import near_duplicates


def test_large_buckets_lose_no_link(spark):
    random = np.random.default_rng(1)
    origin = [f"w{number}" for number in range(60)]
    texts = []
    for _ in range(50):
        words = list(origin)
        for place in random.integers(0, 60, 3):
            words[place] = f"x{random.integers(10**6)}"
        texts.append((" ".join(words),))
    shingled = near_duplicates._shingled(spark.createDataFrame(texts, "text string")).checkpoint()
    placed = shingled.select(F.lit(1).alias("band"), "content", F.hex("content").alias("class"))
    found = {(bytes(row["a"]), bytes(row["b"])) for row in near_duplicates._links_of_large_buckets(placed, shingled, 0.5).collect()}
    bags = sorted((bytes(row["content"]), set(row["shingles"])) for row in shingled.collect())
    similar = {(a, b) for (a, x), (b, y) in combinations(bags, 2) if len(x & y) >= 0.5 * len(x | y)}
    assert 0 < len(similar) < len(bags) * (len(bags) - 1) // 2
    assert found == similar


def _bag(text):
    words = text.lower().split()
    return Counter(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else Counter()


def test_classes_equal_those_of_all_pairs(spark, documents):
    """A few hundred texts made up for the test: copies with more and more words changed, and unrelated ones."""
    draw = random.Random(11)
    words = [f"w{number}" for number in range(5_000)]
    texts = []
    for _ in range(12):
        first = draw.choices(words, k=draw.randrange(60, 400))
        for _ in range(20):
            changed = list(first)
            for at in draw.sample(range(len(first)), draw.choice([0, 1, len(first) // 60, len(first) // 35, len(first) // 20])):
                changed[at] = draw.choice(words)
            texts.append(" ".join(changed))
    texts += [" ".join(draw.choices(words, k=50)) for _ in range(60)] + ["same"] * 3
    bags = [_bag(text) for text in texts]
    root = list(range(len(texts)))
    for left, bag in enumerate(bags):
        for right in range(left):
            if (bag & bags[right]).total() >= 0.8 * (bag | bags[right]).total():
                low, high = sorted((root[left], root[right]))
                root = [low if one == high else one for one in root]
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(documents(texts)).collect()}
    assert found == dict(enumerate(root))
