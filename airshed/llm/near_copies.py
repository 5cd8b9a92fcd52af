"""Near copies of texts by weighted MinHash.

A text is a multiset of five-word shingles. Its signature comes from Poisson
processes: each weight level of a shingle is a process in time whose points
fall into random registers, and a register keeps its earliest point. Two texts
agree in a register with the probability of their weighted Jaccard similarity.
Points come in order of time, so only the first few of each process are made.
Texts that agree in a whole band of registers are compared exactly. Where very
many share a band, a few leading texts are compared with all others. This links
most copies. Texts of such bands that no chain connects yet meet again by their
rarest shingles: two similar texts always share one among the first of them, and
few others do. Where many share even such a shingle, those with the fewest
shingles of their own lead, pass by pass, until nothing is left to compare.

Equal texts form one class before anything is compared. A null text belongs to
no class and stays alone; texts without words count as equal to each other. A
text of fewer than five words is one shingle. A ``doc_id`` should name one text;
where it has several, equal ones are still found, but only one of them, any, is
compared. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.tables import broadcast_if_small, stored
from airshed.llm.words import words

SHINGLE = 5
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
# Discretised weights: exact up to 8, then in steps of about a quarter, rounded down.
LEVELS = np.array([*range(9), 10, 12, 16, 20, 25, 32, 40, 50, 64, 80, 100, 128, 160, 200, 256, 512, 1024, 4096, 16384])
# A group of texts that share a band and is larger than this is compared by way of leaders.
ALL_PAIRS = 32
LEADERS = 4
# Pairs are small rows but costly to compare, so tasks are cut by their number.
PAIRS_PER_TASK = 20_000
# Shingles are ordered by how many fall into the same of these buckets, a table of fixed size.
RARITY_BUCKETS = 1 << 18
# Bytes of shingles that one task counts. Each task gives a row for every bucket it meets, so small tasks sum up little.
COUNTED_PER_TASK = 128 << 20
# Document ids that may be broadcast, about 20 MB.
BROADCAST_IDS = 1_000_000

# Word hashes and texts that a Python worker holds at a time.
CACHE_WORDS = 100_000
TEXTS_AT_ONCE = 500

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE)], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """A 64-bit hash of each word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        value = self[word] = (zlib.crc32(word) << 32) | zlib.crc32(word[::-1] + b"\1")
        return value


def shingles(hashes: WordHashes, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text as hashes, and how often each occurs."""
    text_words = words(text)
    codes = np.fromiter(map(hashes.__getitem__, text_words), dtype=np.uint64, count=len(text_words))
    width = min(SHINGLE, max(len(codes), 1))
    codes = np.append(codes, np.uint64(0)) if not len(codes) else codes
    count = len(codes) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total += codes[k : k + count] * _FACTORS[k]
    return np.unique(_mix(total), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row per text: the earliest point in each register, over all weight levels of all shingles."""
    items = np.concatenate([item for item, _ in texts])
    level = np.searchsorted(LEVELS, np.concatenate([count for _, count in texts]), side="right") - 1
    # One process for each level a weight reaches; its rate is the height of the level.
    step = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level)
    seeds = _mix(np.repeat(items, level) + step.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    rate = np.diff(LEVELS)[step].astype(np.float64)
    text = np.repeat(np.repeat(np.arange(len(texts)), [len(item) for item, _ in texts]), level)
    now = np.zeros(len(seeds))
    until = REGISTERS * (np.log(REGISTERS) + 2) / np.bincount(text, rate)
    registers = np.full(len(texts) * REGISTERS, np.inf)
    while True:
        live = np.flatnonzero(now <= until[text])
        while len(live):
            point = seeds[live] = _mix(seeds[live] + np.uint64(0x9E3779B97F4A7C15))
            gap = -np.log(((point >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            time = now[live] = now[live] + gap / rate[live]
            register = (_mix(point) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, text[live] * REGISTERS + register, time)
            live = live[time <= until[text[live]]]
        # All points up to a text's time are made, so every register below it is final.
        late = registers.reshape(len(texts), REGISTERS).max(axis=1) > until
        if not late.any():
            return registers.reshape(len(texts), REGISTERS)
        until[late] *= 2


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are unpacked at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and one hash for each band of registers."""
    hashes = WordHashes()
    for batch in _slices(batches):
        texts = batch.column("text").to_pylist()
        at = 0
        while at < len(texts):
            start, size, group = at, 0, []
            while at < len(texts) and size < 200_000:
                group.append(shingles(hashes, texts[at]))
                size += len(group[-1][0])
                at += 1
            bits = signatures(group).view(np.uint64).reshape(len(group), BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)[None, :]
            for row in range(ROWS):
                key = _mix(key + bits[:, :, row])
            offsets = np.arange(0, key.size + 1, BANDS, dtype=np.int32)
            bands = pa.ListArray.from_arrays(offsets, key.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:at], bands], ["doc_id", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the shingles of a text as packed hashes.

    A repeated shingle gets one hash for each time it occurs, so that texts can
    be compared as sets.
    """
    hashes = WordHashes()
    for batch in _slices(batches):
        bags = []
        for text in batch.column("text").to_pylist():
            items, counts = shingles(hashes, text)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            bags.append(_mix(np.repeat(items, counts) + nth.astype(np.uint64)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bags, pa.binary())], ["doc_id", "bag"])


def _similar(threshold: float):
    """Exact weighted Jaccard similarity of pairs of texts, given as bags."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = (np.frombuffer(bag.as_buffer(), dtype=np.uint64) for bag in (left, right))
                # Texts of too different lengths can't be similar.
                similar = min(len(a), len(b)) >= threshold * max(len(a), len(b))
                if similar:
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    similar = shared >= threshold * (len(a) + len(b) - shared)
                keep.append(similar)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "similar"]
            )

    return run


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts fall into each bucket, and the least and greatest component they are from."""
    seen = np.zeros(RARITY_BUCKETS, np.int64)
    least = np.full(RARITY_BUCKETS, np.iinfo(np.int64).max)
    most = np.full(RARITY_BUCKETS, np.iinfo(np.int64).min)
    for batch in batches:
        for bag, component in zip(batch.column("bag"), batch.column("component").to_pylist(), strict=True):
            at = np.frombuffer(bag.as_buffer(), np.uint64) % np.uint64(RARITY_BUCKETS)
            np.add.at(seen, at, 1)
            least[at] = np.minimum(least[at], component)
            most[at] = np.maximum(most[at], component)
    used = np.flatnonzero(seen)
    columns = [pa.array(column) for column in (used, seen[used], least[used], most[used])]
    yield pa.RecordBatch.from_arrays(columns, ["bucket", "n", "least", "most"])


def _rarest(counts, threshold: float):
    """The shingles of each text, from rare to common, of which a similar text must share one.

    Shingles whose whole bucket lies within one component meet nothing new and
    are left out; ``places`` says where in the order the others stand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, shared = counts.value
        for batch in batches:
            sizes, places, kept = [], [], []
            for bag in batch.column("bag"):
                items = np.frombuffer(bag.as_buffer(), np.uint64)
                order = np.lexsort((items, seen[items % np.uint64(RARITY_BUCKETS)]))
                first = items[order[: len(items) - math.ceil(threshold * len(items) - 1e-9) + 1]]
                place = np.flatnonzero(shared[first % np.uint64(RARITY_BUCKETS)])
                sizes.append(len(items))
                places.append(place)
                kept.append(first[place].view(np.int64))
            lists = [pa.array(column, pa.list_(pa.int64())) for column in (places, kept)]
            arrays = [batch.column("doc_id"), batch.column("component"), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "component", "size", "places", "items"])

    return run


def _by_rare_shingles(open_texts: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """``band, id, component, size, place``: texts grouped anew, each ``band`` being a rare shingle of its texts.

    ``open_texts`` has ``doc_id, component``. ``place`` counts the rarer
    shingles of the text, out of ``size``.
    """
    open_texts = stored(open_texts, "open-ids", bags.count())
    bags = stored(bags.join(open_texts, "doc_id").select("doc_id", "component", "bag"), "open-texts")
    size = bags.agg(F.sum(F.octet_length("bag"))).first()[0] or 0
    counted = bags.select("component", "bag").coalesce(1 + size // COUNTED_PER_TASK)
    buckets = counted.mapInArrow(_count_buckets, "bucket long, n long, least long, most long")
    totals = buckets.groupBy("bucket").agg(F.sum("n").alias("n"), (F.min("least") != F.max("most")).alias("shared")).toArrow()
    seen, shared = np.zeros(RARITY_BUCKETS, np.int64), np.zeros(RARITY_BUCKETS, bool)
    at = totals.column("bucket").to_numpy()
    seen[at], shared[at] = totals.column("n").to_numpy(), totals.column("shared").to_numpy()
    counts = bags.sparkSession.sparkContext.broadcast((seen, shared))
    placed = "id long, component long, size long, places array<long>, items array<long>"
    rare = bags.mapInArrow(_rarest(counts, threshold), placed)
    each = rare.select("id", "component", "size", F.explode(F.arrays_zip("places", "items")).alias("met"))
    return each.select(F.col("met.items").alias("band"), "id", "component", "size", F.col("met.places").alias("place"))


def _may_be_similar(threshold: float) -> Column:
    """Whether two texts can share enough shingles, if the one they meet by is the first they share."""
    left, right = (F.col(f"{side}.size") - F.col(f"{side}.place") for side in ("x", "y"))
    needed = (F.col("x.size") + F.col("y.size")) * (threshold / (1 + threshold))
    return F.least(left, right) >= needed - 1e-6


def _candidates(members: DataFrame, leaders: int, threshold: float) -> tuple[DataFrame, DataFrame, int]:
    """Pairs to compare in every group, the members that stay open after that, and how many members there were.

    ``members`` has ``band, id, component, size, place``. Only texts of
    different components are paired. A small group gives all its pairs. In a
    large one, ``leaders`` texts lead: they are compared with all texts of other
    components and then leave the group, since nothing about them is open any
    more. Of two similar texts the smaller one has their shared shingle early,
    so only such texts need to lead, and a group without any is settled.
    """
    early = F.col("place") <= F.col("size") * (1 - 2 * threshold / (1 + threshold)) + 1e-6
    members = members.withColumn("early", early)
    groups = members.groupBy("band").agg(
        F.count("*").alias("n"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
        F.max("early").alias("open"),
    )
    sized = members.join(groups.where("least != most AND open").select("band", "n"), "band")
    sized = stored(sized, "groups", members.count())
    rows = sized.count()
    small, large = sized.where(F.col("n") <= ALL_PAIRS), sized.where(F.col("n") > ALL_PAIRS)
    # Texts with few rarer shingles of their own are nearest to the others.
    in_component = large.groupBy("band", "component").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("band").orderBy(F.try_divide("place", "size"), "texts", "component", "id")
    leading = large.where("early").join(in_component, ["band", "component"]).withColumn("k", F.row_number().over(order))
    leading = stored(leading.where(F.col("k") <= leaders).select(*members.columns), "leading-texts", rows)
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
    apart = apart & _may_be_similar(threshold)
    by_leader = large.alias("x").join(leading.alias("y"), apart)
    by_pair = small.alias("x").join(small.alias("y"), apart & (F.col("x.id") < F.col("y.id")))
    pairs = by_pair.select("x.id", F.col("y.id").alias("other")).union(by_leader.select("x.id", "y.id"))
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    rest = large.join(leading.select("band", "id"), ["band", "id"], "left_anti")
    return pairs, rest.select("band", "id", "component", "size", "place"), rows


def group_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every document.

    Documents share a class if a chain of equal or similar texts connects them;
    ``class_id`` is the least ``doc_id`` of the class. Two texts are similar if
    their shingle multisets overlap by ``threshold``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    content = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text")).otherwise("")
    keyed = stored(docs.select("doc_id", F.when(F.isnotnull("text"), content).alias("content")), "contents")
    firsts = keyed.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts, "first-copies")
    members = keyed.join(firsts, "content", "left").select("doc_id", F.coalesce("first", "doc_id").alias("copy_of"))
    members = stored(members, "copies")
    texts = docs.where("text IS NOT NULL")
    signed = texts.mapInArrow(_bands, "doc_id long, bands array<long>")
    signed = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = stored(signed.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id")), "bands")
    # Texts that meet in a band may be similar whatever their sizes.
    whole = F.lit(0).cast("long")
    groups = bands.select("band", "id", whole.alias("size"), whole.alias("place"), F.col("id").alias("component"))
    leaders = LEADERS
    compared = named = None
    while True:
        pairs, rest, rows = _candidates(groups, leaders, threshold)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        # Meeting is cheap: a task takes many more meetings than rows.
        pairs = stored(pairs, "pairs", rows * max(1, leaders // 64))
        rest = stored(rest, "open-groups", rows)
        if compared is None:
            # Whatever is compared later is in one of these groups too.
            needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(rest.select("id")).distinct()
            bags = stored(_bags_of(stored(needed, "compared-ids", 2 * pairs.count() + rows), texts), "compared-texts")
        linked = named is None
        if linked or not pairs.isEmpty():
            links = stored(_verified(pairs, bags, threshold), "links")
            linked = linked or not links.isEmpty()
        if linked:
            # A known component counts as links to the node that names it.
            known = [] if named is None else [named.where("node != component").toDF("a", "b")]
            named = connected_components(reduce(DataFrame.union, known, links))
        if rest.isEmpty():
            break
        if compared is None:
            groups = stored(_by_rare_shingles(_still_apart(rest, named), bags, threshold), "rare-shingles")
        else:
            groups = _renamed(rest, named) if linked else rest
        leaders *= 16
        compared = pairs if compared is None else compared.union(pairs)
    return members.join(named, F.col("copy_of") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "copy_of").alias("class_id")
    )


def _renamed(members: DataFrame, named: DataFrame) -> DataFrame:
    """The members with the component that each text belongs to by now."""
    ids = members.select("id").distinct().join(named, F.col("id") == F.col("node"))
    now = ids.select("id", F.col("component").alias("now"))
    placed = members.join(now, "id", "left").withColumn("component", F.coalesce("now", "component"))
    return placed.drop("now")


def _still_apart(members: DataFrame, named: DataFrame) -> DataFrame:
    """``doc_id, component`` of the texts in groups that no chain of links holds together yet."""
    placed = _renamed(members, named)
    groups = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    apart = placed.join(groups.where("least != most"), "band", "left_semi")
    return apart.select(F.col("id").alias("doc_id"), "component").distinct()


def _bags_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id, bag`` of the texts with the given stored ids."""
    wanted = broadcast_if_small(ids, ids.count(), BROADCAST_IDS)
    texts = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return texts.mapInArrow(_bags, "doc_id long, bag binary")


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    left = bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("left"))
    right = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("right"))
    tasks = 1 + pairs.count() // PAIRS_PER_TASK
    both = pairs.repartition(tasks).join(left, "a").join(right, "b").coalesce(tasks)
    return both.mapInArrow(_similar(threshold), "a long, b long, similar boolean").where("similar").select("a", "b")
