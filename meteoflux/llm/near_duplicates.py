"""Groups of nearly equal texts: weighted min-wise signatures, banding, and exact overlap of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.llm.hashing import SequenceHash, mix
from meteoflux.llm.stored import stored
from meteoflux.llm.tokens import PRINTED, Words, small_batches

SHINGLE = 5  # words
BANDS, PER_BAND = 22, 6  # texts of similarity 0.8 share a band with a chance of 0.998
REGISTERS = BANDS * PER_BAND
CENTRES = 32  # members of a bucket that others are compared with, in each turn
SKETCH = -(-REGISTERS // 64)  # words that hold one bit of each register
COUNTERS = 1 << 20  # shingles are counted by this many values of their hash
PARTS = 256  # in which tasks send their counts
TOP = 1 << 31  # above the numbers of classes there
MARKS = 1 << 19  # bits for the names that begin with one byte, 16 MB for all bytes together


def shingles_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs of each text and the text they come from; shorter texts are one run."""
    words = Words(texts, PRINTED)
    hashes = SequenceHash(words.prefix_hashes(1 << 40))
    count = np.diff(words.firsts)
    runs = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), runs)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.firsts[:-1][text]
    return hashes.slices(starts, np.minimum(count[text], SHINGLE)), text


def signatures(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """BagMinHash: two bags agree in a register with the chance of their weighted Jaccard similarity.

    Every item has a Poisson process in time for each dyadic range of weights (0-1, 1-2, 2-4, ...).
    A point falls into one register and, by halving, on one unit of weight; it counts for a bag if
    the item's weight there reaches that unit. A register holds the earliest point that counts.
    Processes are followed only as long as a register of the bag may still be open.
    """
    total = np.bincount(owner, weights=weights, minlength=owners)
    out = np.full(owners * REGISTERS, np.inf)
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    item = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    patience = np.log(REGISTERS) + 4.0
    seeds = mix(items[item] + level.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    pending = np.ones(owners, bool)
    while pending[owner].any():
        active = np.flatnonzero(pending[owner[item]])
        state, time = seeds[active], np.zeros(len(active))
        while len(active):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / (REGISTERS * width[active])
            bag = owner[item[active]]
            open_still = time * total[bag] <= patience
            active, state, time, bag = active[open_still], state[open_still], time[open_still], bag[open_still]
            place = mix(state ^ np.uint64(0xD1B54A32D192ED03))
            register = ((place >> np.uint64(32)) % np.uint64(REGISTERS)).astype(np.int64)
            unit = np.where(level[active] > 0, width[active] + np.floor((place & np.uint64(0xFFFFFFFF)).astype(float) / 2.0**32 * width[active]), 0)
            counts = unit < weights[item[active]]
            np.minimum.at(out, (bag * REGISTERS + register)[counts], time[counts])
        pending = np.isinf(out.reshape(owners, REGISTERS)).any(axis=1) & (total > 0)
        patience *= 2
    return out.reshape(owners, REGISTERS)


def _bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text with their counts, sorted by text."""
    hashes, text = shingles_of(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    return hashes[heads], np.diff(np.append(heads, len(text))), text[heads]


def _contents(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int) -> pa.Array:
    """128 bits that name each bag; null for empty ones."""
    out = np.zeros((owners, 2), np.uint64)
    for part in (0, 1):
        marked = mix(mix(items + np.uint64(part)) + weights.astype(np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marked, dtype=np.uint64)])
        ends = np.searchsorted(owner, np.arange(owners + 1))
        out[:, part] = mix(sums[ends[1:]] - sums[ends[:-1]])
    filled = np.bincount(owner, minlength=owners) > 0
    return pa.array([row.tobytes() if some else None for row, some in zip(out, filled, strict=True)], pa.binary())


def _signed(documents: DataFrame) -> DataFrame:
    """Doc_id, row tag, content name, band hashes and one bit of each register of each row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in small_batches(batch):
                bags = _bags(texts)
                registers = signatures(*bags, len(texts)).view(np.uint64).reshape(len(texts), BANDS, PER_BAND)
                bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for part in range(PER_BAND):
                    bands = mix(bands ^ registers[:, :, part])
                ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
                lists = pa.ListArray.from_arrays(ends, pa.array(bands.view(np.int64).ravel()))
                bits = np.zeros((len(texts), SKETCH * 64), np.uint8)
                bits[:, :REGISTERS] = mix(registers.reshape(len(texts), REGISTERS)) >> np.uint64(63)
                ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * SKETCH)
                sketches = pa.ListArray.from_arrays(ends, pa.array(np.packbits(bits, axis=1).view(np.int64).ravel()))
                ids = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                tags = batch["row"].slice(rows.start, rows.stop - rows.start)
                named = {"doc_id": ids, "row": tags, "content": _contents(*bags, len(texts)), "bands": lists, "sketch": sketches}
                yield pa.RecordBatch.from_arrays(list(named.values()), list(named))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(work, f"doc_id {kind}, row long, content binary, bands array<long>, sketch array<long>")


def _place(name: bytes) -> int:
    return int.from_bytes(name[1:5], "big") % MARKS


def _marks(contents: DataFrame) -> dict[int, np.ndarray]:
    """A table of fixed size that has a mark for each of these contents, by the first byte of their name.

    It lets most other contents be left out before a shuffle. The more contents there are, the more
    others pass, so a join has to follow.
    """

    def mark(rows: pa.Table) -> pa.Table:
        names = rows["content"].to_pylist()
        bits = np.zeros(MARKS, np.uint8)
        bits[[_place(name) for name in names]] = 1
        return pa.table({"first": pa.array([names[0][0]], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    marked = contents.groupBy(F.substring("content", 1, 1)).applyInArrow(mark, "first int, bits binary")
    return {row["first"]: np.frombuffer(row["bits"], np.uint8) for row in marked.collect()}  # 256 rows of MARKS bits


def _is_marked(name: bytes | None, marks: dict[int, np.ndarray]) -> bool:
    return name is not None and name[0] in marks and bool(marks[name[0]][_place(name) >> 3] >> (7 - _place(name) % 8) & 1)


def _shingled(documents: DataFrame, marks: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Content and its shingles; the n-th occurrence of a shingle is an item of its own, so sets suffice.

    With marks, other contents than the marked ones are left out.
    """
    wanted = documents.sparkSession.sparkContext.broadcast(marks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in small_batches(batch):
                items, weights, owner = bags = _bags(texts)
                copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                items = mix(np.repeat(items, weights) + copy.astype(np.uint64)).astype(np.uint32).view(np.int32)
                ends = np.searchsorted(np.repeat(owner, weights), np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(items))
                contents = _contents(*bags, len(texts))
                found = pa.RecordBatch.from_arrays([contents, lists], ["content", "shingles"])
                yield found if wanted.value is None else found.filter(pa.array([_is_marked(name, wanted.value) for name in contents.to_pylist()]))

    return documents.select("text").mapInArrow(work, "content binary, shingles array<int>")


def _components(edges: DataFrame) -> DataFrame:
    """The least node (root) reachable from every node of an undirected graph with columns a and b.

    Labels move to neighbours and then jump to their label's label, which halves the way each time.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).select(F.col("a").alias("node"), "root"))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = stored(moved.join(jump, "next", "left").select("node", "root", F.least("next", "beyond").alias("next")))
        labels = moved.select("node", F.col("next").alias("root"))
        if moved.where("root != next").isEmpty():
            return labels


def _fits(size: Column, other: Column, similarity: float) -> Column:
    """Whether bags of these sizes can be alike enough at all."""
    return F.least(size, other) >= similarity * F.greatest(size, other)


def _similar(pairs: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """The pairs (columns a and b) whose shingle bags overlap by `similarity` of their union or more."""
    left = shingled.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
    right = shingled.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    fitting = pairs.join(left, "a").join(right, "b").where(_fits(F.size("of_a"), F.size("of_b"), similarity))
    return fitting.where(common >= similarity * (F.size("of_a") + F.size("of_b") - common)).select(*pairs.columns)


def _distance(sketch: Column, other: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return sum(F.bit_count(sketch[word].bitwiseXOR(other[word])) for word in range(SKETCH))


def _may_be_similar(sketch: Column, other: Column, similarity: float) -> Column:
    """Whether sketches differ in few enough bits.

    A register differs with a chance of 1 - similarity, its bit with half of that. Eight standard
    deviations more are allowed, so that one similar pair in billions is taken for a different one.
    """
    chance = (1 - similarity) / 2
    limit = REGISTERS * chance + 8 * (REGISTERS * chance * (1 - chance)) ** 0.5
    return _distance(sketch, other) <= limit


def _similar_centres(placed: DataFrame, centres: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b, class_a, class_b) from texts to similar centres of other classes in their buckets.

    Only sketches are compared in the buckets. Of the pairs that may be similar, one is checked first
    for any two classes, and the others only if that one is no link. Where a bucket has more texts
    than centres, a text is only listed with the nearest centre; what that misses is found at the end.
    """
    gathered = centres.groupBy("band").agg(F.collect_list(F.struct("content", "class", "sketch")).alias("centres"))
    near = lambda centre: (centre["class"] != F.col("class")) & _may_be_similar(F.col("sketch"), centre["sketch"], similarity)
    named = lambda centre: F.struct(_distance(F.col("sketch"), centre["sketch"]).alias("distance"), centre["content"].alias("content"), centre["class"].alias("class"))
    found = F.transform(F.filter("centres", near), named)
    met = placed.join(gathered, "band").select("content", "class", F.size("centres").alias("centres"), found.alias("to")).where(F.size("to") > 0)
    met = met.withColumn("to", F.when(F.col("centres") < CENTRES, F.col("to")).otherwise(F.array(F.array_min("to"))))
    # Similar texts meet in many buckets, but each pair is listed once.
    met = met.groupBy("content", "class").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("to")).withColumn("to", F.explode("to"))
    classes = ["class_a", "class_b"]
    pairs = stored(met.select(F.col("content").alias("a"), F.col("to.content").alias("b"), F.col("class").alias("class_a"), F.col("to.class").alias("class_b")))
    tried = pairs.groupBy(*classes).agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.a", "pair.b", *classes)
    linked = stored(_similar(tried, shingled, similarity))
    others = pairs.join(linked.select(*classes), classes, "left_anti").join(tried, ["a", "b", *classes], "left_anti")
    return linked.union(_similar(others, shingled, similarity))


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often shingles occur and whether texts of two classes hold them, by the last bits of their hash.

    Each class has a number below TOP. The second row holds the largest number seen and the third the
    largest of what is left to TOP, so the two add up to TOP where a single class was seen. Each task
    sends sums only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, COUNTERS), np.int64)
        for batch in batches:
            items = batch["shingles"].flatten().to_numpy() & (COUNTERS - 1)
            number = np.repeat(batch["number"].to_numpy(), batch["shingles"].value_lengths().to_numpy())
            sums[0] += np.bincount(items, minlength=COUNTERS)
            np.maximum.at(sums[1], items, number)
            np.maximum.at(sums[2], items, TOP - number)
        if sums.any():
            rows = [part.tobytes() for part in np.minimum(sums, TOP - 1).astype(np.int32).reshape(3, PARTS, -1).transpose(1, 0, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.array(rows)], ["part", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        sent = np.stack([np.frombuffer(row, np.int32).reshape(3, -1) for row in rows["counts"].to_pylist()])
        total = np.vstack([np.minimum(sent[:, 0].sum(axis=0, dtype=np.int64), TOP - 1)[None], sent[:, 1:].max(axis=0)])
        return pa.table({"part": rows["part"][:1], "counts": [total.astype(np.int32).tobytes()]})

    number = F.pmod(F.xxhash64("class"), F.lit(TOP - 1)) + 1
    parts = texts.select("shingles", number.alias("number")).mapInArrow(count, "part int, counts binary")
    counts = np.zeros((3, PARTS, COUNTERS // PARTS), np.int32)
    for row in parts.groupBy("part").applyInArrow(add, "part int, counts binary").collect():  # PARTS rows at most
        counts[:, row["part"]] = np.frombuffer(row["counts"], np.int32).reshape(3, -1)
    return counts.reshape(3, COUNTERS)


def _rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Content, class, size and one of the rarest shingles with its place, for as many as similar texts must share one of.

    A text that overlaps with another by `similarity` lacks at most the rest of its own shingles
    there. So whatever the order of shingles, if it is the same for all texts, the first ones of
    both meet. Rare ones first makes for few meetings, and those that a single class holds stay out,
    as they meet nothing.
    """
    times, largest, rest = _shingle_counts(texts)
    seen = texts.sparkSession.sparkContext.broadcast((times, largest.astype(np.int64) + rest != TOP))  # COUNTERS numbers each

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, shared = seen.value
        for batch in batches:
            for row in range(len(batch)):
                items = batch["shingles"][row].values.to_numpy()
                needed = len(items) - int(np.ceil(similarity * len(items) - 1e-9)) + 1
                first = items[np.lexsort((items, times[items & (COUNTERS - 1)]))[:needed]]
                places = np.flatnonzero(shared[first & (COUNTERS - 1)])
                named = [pa.repeat(value, len(places)) for value in (batch["content"][row], batch["class"][row], len(items))]
                yield pa.RecordBatch.from_arrays([*named, pa.array(first[places]), pa.array(places)], ["content", "class", "size", "shingle", "place"])

    return texts.select("content", "class", "shingles").mapInArrow(work, "content binary, class string, size long, shingle int, place long")


def _meetings(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes at shingles that can be the first they share, if they are similar."""
    sizes = rare.groupBy("shingle", "class").count().groupBy("shingle")
    mixed = sizes.agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    met = stored(rare.join(mixed.select("shingle", "largest"), "shingle"))
    named = lambda side: [F.col(old).alias(new) for old, new in (("content", side), *((name, f"{name}_{side}") for name in ("class", "size", "place")))]
    left, right = met.where("class != largest").select("shingle", *named("a")), met.select("shingle", *named("b"))
    # No more can be shared than what follows the first shared shingle in either text, and itself.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = most + 1e-6 >= similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b"))
    return left.join(right, "shingle").where((F.col("class_a") != F.col("class_b")) & enough).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _links_of_large_buckets(placed: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """All links (a, b) between texts of different classes in buckets of CENTRES texts or more."""
    large = placed.groupBy("band").count().where(F.col("count") >= CENTRES)
    texts = stored(placed.join(large, "band", "left_semi").select("content", "class").distinct().join(shingled, "content"))
    return _similar(_meetings(stored(_rarest_shingles(texts, similarity)), similarity).distinct(), shingled, similarity)


def _classes(documents: DataFrame, similarity: float) -> DataFrame:
    """Doc_id, row tag and class (the name of one of its contents) of each row."""
    tagged = documents.select("doc_id", F.xxhash64(*documents.columns).alias("row"), "text")
    signed = stored(_signed(tagged))
    distinct = signed.where("content is not null").select("content", "bands", "sketch").dropDuplicates(["content"])
    bucket = Window.partitionBy("band")
    in_bands = distinct.select("content", F.explode("bands").alias("band")).withColumn("size", F.count("*").over(bucket))
    members = stored(in_bands.where("size > 1"))
    # Classes are named so that the text with the most others in its buckets comes first: in a
    # large group that is its common origin or close to it, and most others are similar to it.
    rarity = F.lpad(F.hex(F.lit(2**62) - F.sum("size")), 16, "0")
    labels = stored(members.groupBy("content").agg(rarity.alias("rarity")).select("content", F.concat("rarity", F.hex("content")).alias("class")))
    shingled = stored(_shingled(documents, _marks(labels)).join(labels.select("content"), "content").dropDuplicates(["content"]))
    placed = stored(members.select("band", "content").join(labels.join(distinct.select("content", "sketch"), "content"), "content"))

    # Each text is first compared with the first text of all its buckets, if it may be similar.
    first = placed.groupBy("band").agg(F.min(F.struct("class", "content", "sketch")).alias("first"))
    near = placed.join(first, "band").where((F.col("content") != F.col("first.content")) & _may_be_similar(F.col("sketch"), F.col("first.sketch"), similarity))
    pairs = near.groupBy("content", "class").agg(F.min("first").alias("first"))
    pairs = pairs.select(F.col("content").alias("a"), F.col("first.content").alias("b"), F.col("class").alias("class_a"), F.col("first.class").alias("class_b"))
    links = stored(_similar(pairs, shingled, similarity))
    every, turn = links.select("a", "b"), 0
    while turn == 0 or not links.isEmpty():
        turn += 1
        # Each linked class joins the first one next to it, which is enough to skip settled pairs in
        # later turns. Classes only grow, so a bucket that holds a single one is settled for good.
        joined = links.select(F.greatest("class_a", "class_b").alias("class"), F.least("class_a", "class_b").alias("root"))
        joined = joined.groupBy("class").agg(F.min("root").alias("root"))
        placed = placed.join(joined, "class", "left").select("band", "content", "sketch", F.coalesce("root", "class").alias("class"))
        sizes = placed.groupBy("band", "class").count().groupBy("band")
        unsettled = sizes.agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
        open_still = stored(placed.join(unsettled.select("band", "largest"), "band"))
        placed = open_still.drop("largest")
        # There, all but the largest class meet up to CENTRES members, other ones each turn. A bucket
        # of fewer texts is thereby compared in full.
        rank = F.row_number().over(Window.partitionBy("band").orderBy(F.xxhash64("content", F.lit(turn))))
        centres = placed.withColumn("rank", rank).where(F.col("rank") <= CENTRES).drop("rank")
        links = stored(_similar_centres(open_still.where("class != largest"), centres, shingled, similarity))
        every = every.union(links.select("a", "b"))
    # Classes that are still apart in larger buckets may hold similar texts that were never centres.
    every = every.union(_links_of_large_buckets(placed, shingled, similarity))
    roots = _components(every).select(F.col("node").alias("content"), F.col("root").alias("class"))
    alone = F.concat(F.lit("row"), F.col("row").cast("string")).cast("binary")
    return signed.join(roots, "content", "left").select("doc_id", "row", F.coalesce("class", "content", alone).alias("class"))


def near_duplicate_classes(documents: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """Class of nearly equal texts that each document belongs to.

    documents needs doc_id and text; other columns only tell repeated rows apart. Texts are bags
    of five-word shingles (a shorter text is one shingle), words being separated by white space
    and compared without ASCII case. Texts whose bags share `similarity` of their union are linked,
    and linked texts, directly or by way of others, are one class. Returns one row per input row:
    doc_id and class_id, the least doc_id of the class. Texts without words, null or not, are
    classes of their own.
    """
    rows = _classes(documents, similarity)
    least = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(least, "class").select("doc_id", "class_id")


def drop_near_duplicates(documents: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """One document of each class of nearly equal texts, with all its columns: the one of least doc_id.

    Texts without words, null or not, are all kept; of rows that are equal in every column, one is. An
    empty table stays empty.
    """
    rows = _classes(documents, similarity)
    kept = rows.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    packed = documents.select(F.xxhash64(*documents.columns).alias("row"), F.struct(*documents.columns).alias("document"))
    return packed.join(kept.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("document.*")
