"""Rates at which to use documents so that every domain gets its share of the words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.decontamination import evaluate_once, words_of
from meteoflux.llm.tokens import in_share

BUCKETS = 4_096


def _buckets(text: Column) -> Column:
    """The hash bucket of every word, from 1."""
    return F.transform(words_of(text), lambda word: (F.pmod(F.xxhash64(word), F.lit(BUCKETS)) + 1).cast("int"))


def _constant(numbers: np.ndarray) -> Column:
    """An array literal: Spark folds the cast once, when it plans the query."""
    return F.split(F.lit(",".join(f"{number:.6g}" for number in numbers)), ",").cast("array<double>")


def with_domain_chances(documents: DataFrame, labelled: DataFrame, domain: str, *, limit: int = 5_000) -> tuple[DataFrame, list[str]]:
    """Add `words`, the length of each text, and `chances` that it belongs to each domain.

    A Bayes classifier on hashed words is trained on about `limit` rows of `labelled` (columns text
    and `domain`; rows with a null in either are left out). As words of a text are not independent,
    n of them count as much as the square root of n, which keeps memberships soft. Returns the table
    and the domains in the order of `chances`. Texts without words get the domains' shares. Without
    labelled rows there are no domains, and `chances` is empty.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col(domain).isNotNull()).select("text", F.col(domain).cast("string").alias("domain"))
    share = min(1.0, limit / max(1, usable.count()))
    chosen = usable.where(in_share(F.xxhash64("text"), share))
    words = chosen.select("domain", F.explode(_buckets(F.col("text"))).alias("bucket"))
    seen = {(row["domain"], row["bucket"]): row["count"] for row in words.groupBy("domain", "bucket").count().collect()}  # BUCKETS per domain at most
    texts = {row["domain"]: row["count"] for row in chosen.groupBy("domain").count().collect()}
    domains = sorted(texts)
    if not domains:
        size = F.size(_buckets(F.col("text")))
        return documents.withColumn("words", size).withColumn("chances", F.array().cast("array<double>")), domains
    counts = np.array([[seen.get((name, bucket), 0) + 0.1 for bucket in range(1, BUCKETS + 1)] for name in domains])
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.log(np.array([texts[name] for name in domains]) / sum(texts.values()))

    def judge(buckets: Column) -> Column:
        size = F.size(buckets)
        damped = F.sqrt(F.greatest(size, F.lit(1)))
        logs = [_log_chance(buckets, row) / damped + F.lit(float(start)) for row, start in zip(weights, prior, strict=True)]
        return F.struct(size.alias("words"), F.array(*logs).alias("logs"))

    judged = documents.withColumn("_judged", evaluate_once(_buckets(F.col("text")), judge))
    scaled = evaluate_once(F.col("_judged.logs"), lambda logs: F.transform(logs, lambda x: F.exp(x - F.array_max(logs))))
    chances = evaluate_once(scaled, lambda parts: F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))
    return judged.withColumn("words", F.col("_judged.words")).withColumn("chances", chances).drop("_judged"), domains


def _log_chance(buckets: Column, weights: np.ndarray) -> Column:
    known = _constant(weights)
    return F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + F.element_at(known, bucket))


def with_rates(judged: DataFrame, domains: list[str], targets: dict[str, float], *, least: float = 0.0, tolerance: float = 0.002, rounds: int = 100) -> DataFrame:
    """Add `rate`, how often to use each document, so that expected words per domain meet the targets.

    judged comes from with_domain_chances and should be stored, as every round reads it. targets
    are shares of all words by domain, scaled to one. No rate falls below `least`; of all rates that
    meet the targets, those nearest to 1 are taken. If `least` is 0, the total is that of the input
    and a domain without a target gets none; else the total follows from the rates, and a domain
    without a target is left as it is and does not count. Raises ValueError if a target is not met.
    Without any domains, and for an empty table, all rates are 1.

    A document's rate depends on its chances alone, so the state is one number per domain. It is
    found by Newton steps, which rare domains do not slow down.
    """
    if not domains:
        return judged.withColumn("rate", F.lit(1.0))
    missing = sorted(name for name, target in targets.items() if target > 0 and name not in domains)
    if missing:
        raise ValueError(f"no labelled documents of domains with a target: {', '.join(missing)}")
    share = np.array([max(0.0, targets.get(name, 0.0)) for name in domains])
    if not share.sum():
        raise ValueError("no target names a domain of the labelled documents")
    counted = np.flatnonzero(share) if least else np.arange(len(domains))
    share = share[counted] / share.sum()
    chances = [F.col("chances")[int(number)] for number in counted]
    first, second = np.triu_indices(len(counted))

    def pull(steps: np.ndarray) -> Column:
        return sum((chance * float(step) for chance, step in zip(chances, steps, strict=True)), F.lit(0.0))

    def sums(columns: list[Column]) -> np.ndarray:
        row = judged.agg(*(F.sum(F.col("words") * column) for column in columns)).first()
        return np.array([value or 0.0 for value in row])

    steps, total = np.zeros(len(counted)), None
    for _ in range(rounds):
        free = 1.0 - pull(steps)
        rate = F.greatest(F.lit(float(least)), free)
        moving = (free >= least).cast("double")
        found = sums([rate * chance for chance in chances] + [moving * chances[a] * chances[b] for a, b in zip(first, second, strict=True)])
        reached = found[: len(counted)]
        total = reached.sum() if least or total is None else total
        if not total:
            return judged.withColumn("rate", F.lit(1.0))
        wanted = share * total
        if (np.abs(reached - wanted) < tolerance * np.maximum(wanted, 0.001 * total)).all():
            return judged.withColumn("rate", rate)
        slopes = np.zeros((len(counted) + 1, len(counted) + 1))
        slopes[first, second] = slopes[second, first] = found[len(counted) :] / total
        slopes[:-1, :-1] += 1e-9 * np.eye(len(counted))  # a domain whose rates are all at `least` has no slope
        # the last row keeps the total free to change, or leaves it alone
        slopes[-1, :-1] = slopes[:-1, -1] = share if least else 0.0
        slopes[-1, -1] = 0.0 if least else 1.0
        step = np.linalg.solve(slopes, np.append((reached - wanted) / total, 0.0))[:-1]
        # The rates sought have the least cost; a full step can miss it where rates meet `least`.
        lengths = 4.0 ** -np.arange(16)
        rates = [free - pull(step) * float(length) for length in lengths]
        costs = sums([least * rate + F.pow(F.greatest(F.lit(0.0), rate - least), F.lit(2.0)) / 2 for rate in rates])
        steps = steps + lengths[np.argmin(costs + lengths * (wanted @ step))] * step
    shares = ", ".join(f"{domains[number]} {part:.4f} instead of {target:.4f}" for number, part, target in zip(counted, reached / total, share, strict=True))
    raise ValueError(f"the targets cannot be met: {shares}")


def copies(key: Column) -> Column:
    """Whole number of uses of a row with a `rate`: rounded up or down by a hash of its key."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
