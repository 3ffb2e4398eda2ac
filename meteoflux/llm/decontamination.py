"""Passages of benchmark items in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5


def words_of(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; only A to Z are lowered."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _starts(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once per row, even where a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _grams(hashes: Column, size: int) -> Column:
    """A hash for every run of `size` words."""

    def all_runs(given: Column) -> Column:
        return F.transform(_starts(F.size(given) - size + 1), lambda start: F.xxhash64(*(F.get(given, start - 1 + i) for i in range(size))))

    return evaluate_once(hashes, all_runs)


def _prints(words: Column, window: int, short: list[int]) -> Column:
    """The least gram hash of every window, and the hashes of all runs as long as a short item."""
    span = window - GRAM + 1

    def least(grams: Column) -> Column:
        return F.transform(_starts(F.size(grams) - span + 1), lambda start: F.array_min(F.slice(grams, start, span)))

    return evaluate_once(
        _hashes(words),
        lambda hashes: F.array_distinct(F.concat(evaluate_once(_grams(hashes, GRAM), least), *(_grams(hashes, size) for size in short))),
    )


def _passages(words: Column, starts: Column, size: Column | int) -> Column:
    """The runs of `size` words at the given starts."""
    return F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice(words, start, size).alias("passage")))


def _shared_passages(words: Column, shared: Column, window: int, short: list[int]) -> Column:
    """Windows that hold a gram whose hash is shared, and all runs as long as a short item."""

    def touched(grams: Column) -> Column:
        hit = lambda start: F.arrays_overlap(F.slice(grams, start, window - GRAM + 1), shared)
        return F.filter(_starts(F.size(grams) - (window - GRAM)), hit)

    def found(given: Column) -> Column:
        near = _passages(given, evaluate_once(_grams(_hashes(given), GRAM), touched), window)
        return F.concat(near, *(_passages(given, _starts(F.size(given) - size + 1), size) for size in short))

    return evaluate_once(words, found)


def _text_key(text: Column) -> list[Column]:
    """Two hashes that name a text."""
    return [F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2")]


def _row_key(columns: list[str]) -> list[Column]:
    """The key of a row's text; rows without one go by these columns, so that they do not all meet in one task."""
    own = F.xxhash64(*(F.col(f"`{name}`") for name in columns))
    return [F.when(F.col("text").isNotNull(), key).otherwise(own).alias(name) for name, key in zip(("_k1", "_k2"), _text_key(F.col("text")), strict=True)]


def _leaks(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Words hit and items found of every text with a shared passage, by text key."""
    if window <= GRAM:
        raise ValueError(f"window must be above {GRAM} words")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    short = sorted(row[0] for row in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())
    passages = (
        items.select("item", F.explode(evaluate_once(F.col("words"), lambda words: _passages(words, _starts(F.size(words) - F.least(F.size(words), F.lit(window)) + 1), F.least(F.size(words), F.lit(window))))).alias("at"))
        .groupBy("at.passage")
        .agg(F.collect_set("item").alias("found"))
    )
    sizes = F.size("words")
    item_prints = items.where(sizes >= window).select(F.explode(_prints(F.col("words"), window, [])).alias("print"))
    for size in short:
        item_prints = item_prints.union(items.where(sizes == size).select(F.explode(_grams(_hashes(F.col("words")), size))))

    # Equal texts share one answer, so hits are keyed by two hashes of the text.
    text = F.col("text")
    keyed = documents.where(text.isNotNull()).select(*_text_key(text), "text")
    prints = keyed.select("_k1", "_k2", F.explode(_prints(words_of(text), window, short)).alias("print"))
    hits = prints.join(item_prints.distinct(), "print").groupBy("_k1", "_k2").agg(F.collect_set("print").alias("shared"))

    near = keyed.join(hits, ["_k1", "_k2"]).select("_k1", "_k2", F.explode(_shared_passages(words_of(text), F.col("shared"), window, short)).alias("at"))
    covered = F.flatten(F.transform("runs", lambda run: F.sequence(run["start"], run["start"] + run["size"] - 1)))
    return (
        near.select("_k1", "_k2", "at.start", "at.passage")
        .join(passages, "passage")
        .groupBy("_k1", "_k2")
        .agg(F.collect_set(F.struct("start", F.size("passage").alias("size"))).alias("runs"), F.collect_set("found").alias("found"))
        .select("_k1", "_k2", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"))
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """Words of each document that lie in a `window`-word passage of a benchmark item.

    documents needs doc_id and text, benchmark item_id and text. An item with fewer words is one
    passage; one without words has none. Of every window only the least 5-word hash is compared at
    first, which still finds every shared window; around these hits whole windows are compared
    word by word. Returns one row per document row: doc_id, n_words, n_hit (words inside shared
    windows) and items (their distinct ids as sorted strings). Null texts have no words.
    """
    text = F.col("text")
    counted = documents.select("doc_id", *_row_key(["doc_id"]), F.size(words_of(text)).cast("long").alias("n_words"))
    return counted.join(_leaks(documents, benchmark, window), ["_k1", "_k2"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents, with all their columns, that share no `window`-word passage with a benchmark item.

    Null and empty texts stay, as do repeated rows. With an empty benchmark nothing goes.
    """
    keyed = documents.select(F.struct(*documents.columns).alias("document"), *_row_key(documents.columns))
    return keyed.join(_leaks(documents, benchmark, window), ["_k1", "_k2"], "left_anti").select("document.*")
