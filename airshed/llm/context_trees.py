"""Scoring texts with context-tree weighting, beside a word-frequency baseline.

A text is read as its words with A-Z in lower case, one space between them and
an end mark. Every byte is eight binary decisions. Each decision has a
Krichevsky-Trofimov estimate in the context of the last 0, 1, ... ``DEPTH``
bytes, and context-tree weighting mixes these estimates by how well each
context predicted the training texts. The score is the log10 probability of
the whole text.

Training texts are those whose ``crc32`` of the id as text leaves another
remainder by 5 than 1; the others are held out. A null text counts as empty:
it has only the end mark. A null id counts as an empty id. Repeated rows are
scored one by one. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored
from airshed.llm.words import lower_words

DEPTH = 5
END = b"\n"
CHUNK_BYTES = 6_000_000
# Contexts with a next byte that are broadcast at once. A larger model is
# broadcast in slices, each with its own pass over the texts.
SLICE = 8_000_000
# Frequent words whose counts are broadcast; the others are joined.
FREQUENT_WORDS = 100_000
_SLOT_BITS = 24


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 5 == 1


def word_key(word: bytes) -> int:
    """A signed 64-bit hash of a word."""
    key = (zlib.crc32(word) << 32) | zlib.crc32(word[::-1] + b"\1")
    return key - (1 << 64) if key >> 63 else key


def _contexts(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` bytes before it, as one number; and how many each text has."""
    sizes = np.array([len(stream) for stream in streams], dtype=np.int64)
    flat = np.frombuffer(b"".join(END * DEPTH + stream for stream in streams), dtype=np.uint8)
    codes = np.zeros(len(flat) - DEPTH, dtype=np.int64)
    for k in range(DEPTH + 1):
        codes <<= 8
        codes |= flat[k : k + len(codes)]
    inside = np.ones(len(codes), dtype=bool)
    starts = np.cumsum(sizes + DEPTH)[:-1]  # windows that reach into the next text
    for k in range(1, DEPTH + 1):
        inside[starts - k] = False
    return codes[inside], sizes


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of texts, a bounded number of bytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(lower_words(text))
            size += len(text or "")
            if size > CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of words, and of contexts with their next byte.

    Contexts of held-out texts are listed with count 0, so that the model can be
    worked out for every context it will be asked about.
    """
    for ids, texts in _chunks(batches):
        trained = np.array([not held_out(doc_id) for doc_id in ids])
        found: Counter[bytes] = Counter()
        for text, use in zip(texts, trained, strict=True):
            if use:
                found.update(text)
        codes, sizes = _contexts([b" ".join(text) + END for text in texts])
        codes, n = np.unique(codes * 2 + np.repeat(trained, sizes), return_counts=True)
        keys = np.array([*map(KEYS.__getitem__, found), KEYS[END]], dtype=np.int64)
        counts = np.array([*found.values(), trained.sum()], dtype=np.int64)
        for is_word, key, value in ((True, keys, counts), (False, codes >> 1, n * (codes & 1))):
            kind = pa.array(np.full(len(key), is_word))
            yield pa.RecordBatch.from_arrays([kind, pa.array(key), pa.array(value)], ["is_word", "key", "n"])


def _log_gamma(x: Column) -> Column:
    """Stirling's series after three steps up; the error is below 2e-6 for x of 0.5 or more."""
    y = x + 3
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2))


def _estimate(nodes: DataFrame) -> DataFrame:
    """Add the log probability that the Krichevsky-Trofimov estimator gives a node's decisions."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)
    return nodes.withColumn("log_kt", log_kt)


def _decisions(grams: DataFrame) -> DataFrame:
    """The eight binary decisions of each context's next byte: ``node`` is the context and the bits before."""
    step = F.explode(F.array(*map(F.lit, range(8))))
    byte = F.col("key").bitwiseAND(255)
    made = grams.select("key", "n", step.alias("i"))
    bits = F.expr("shiftright(key & 255, 8 - i)") + F.expr("shiftleft(1L, i)")
    return made.select(
        "key",
        "n",
        (F.col("key") - byte + bits).alias("node"),
        F.expr("shiftright(key & 255, 7 - i) & 1").alias("bit"),
    )


def byte_log_probabilities(grams: DataFrame) -> DataFrame:
    """``key, log10`` for every context and next byte, mixed over all context lengths."""
    decisions = _decisions(grams)
    one = F.when(F.col("bit") == 1, F.col("n")).otherwise(0)
    deepest = decisions.groupBy("node").agg(F.sum(F.col("n") - one).alias("zeros"), F.sum(one).alias("ones"))
    levels = [stored(_estimate(deepest).withColumn("log_mixed", F.col("log_kt")).withColumn("own", F.lit(1.0)), "tree")]
    for depth in range(DEPTH, 0, -1):
        parents = levels[-1].groupBy(F.col("node").bitwiseAND((1 << 8 * depth) - 1).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log_mixed").alias("longer")
        )
        gap = F.col("longer") - F.col("log_kt")
        larger = F.greatest("longer", "log_kt")
        mixed = larger + F.log1p(F.exp(-F.abs(gap))) - math.log(2)
        nodes = _estimate(parents).withColumn("log_mixed", mixed).withColumn("own", 1 / (1 + F.exp(gap)))
        levels.append(stored(nodes.drop("longer"), "tree"))
    chance = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    # From the shortest context down: what is settled so far, and the weight left for longer contexts.
    known = levels.pop().select("node", (F.col("own") * chance).alias("p"), (1 - F.col("own")).alias("left"))
    for depth in range(1, DEPTH + 1):
        # Stored levels look small to Spark, as they compress well; merging never holds one in memory.
        above = known.withColumnsRenamed({"node": "_up", "p": "_p", "left": "_left"}).hint("merge")
        known = (
            levels.pop()
            .join(above, F.col("node").bitwiseAND((1 << 8 * depth) - 1) == F.col("_up"))
            .select(
                "node",
                (F.col("_p") + F.col("_left") * F.col("own") * chance).alias("p"),
                (F.col("_left") * (1 - F.col("own"))).alias("left"),
            )
        )
    taken = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return decisions.join(known.hint("merge"), "node").groupBy("key").agg(F.sum(F.log10(taken)).alias("log10"))


class ByteModel:
    """Log probabilities by context and next byte, found by hash in a table of fixed size.

    Every key that is asked for is in the model or belongs to another slice, so
    slots hold no keys. Keys that share a slot are looked up in a sorted list.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, part: int, parts: int):
        self.part, self.parts = part, parts
        at = self._slot(keys)
        self.table = np.zeros(1 << _SLOT_BITS, dtype=np.float32)
        self.table[at] = values
        shared = np.bincount(at, minlength=1 << _SLOT_BITS)[at] > 1
        self.table[at[shared]] = np.nan
        order = np.argsort(keys[shared])
        self.keys, self.values = keys[shared][order], values[shared][order]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        found = self.table[self._slot(keys)]
        shared = np.flatnonzero(np.isnan(found))
        found[shared] = self.values[np.searchsorted(self.keys, keys[shared]).clip(max=len(self.keys) - 1)]
        if self.parts > 1:
            found[keys % self.parts != self.part] = 0
        return found


SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double,"
    " rare array<long>"
)


def _score(model, frequent, total: int, distinct: int):
    """Score texts; words outside the frequent ones are listed in ``rare`` for a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = ByteModel(*model.value), frequent.value
        rows = count(TaskContext.get().partitionId() << 40)
        floor = math.log10(total + 0.5 * (distinct + 1))
        logs = FrequentLogs({key: math.log10(n + 0.5) - floor for key, n in counts.items()})
        for ids, texts in _chunks(batches):
            codes, sizes = _contexts([b" ".join(text) + END for text in texts])
            scores = np.add.reduceat(part.of(codes).astype(np.float64), np.cumsum(sizes) - sizes)
            out: list[list] = [[] for _ in range(8)]
            for doc_id, text, score in zip(ids, texts, scores.tolist(), strict=True):
                logs.rare = rare = []
                base = math.fsum(map(logs.__getitem__, (*text, END)))
                n = len(text) + 1
                row = (next(rows), doc_id, held_out(doc_id), n, n - len(rare), base, score, rare)
                for column, value in zip(out, row, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, kind) for c, kind in zip(out, [*kinds, pa.list_(pa.int64())], strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in SCORED.split(",")])

    return run


class _Keys(dict):
    """Word hashes, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        key = self[word] = word_key(word)
        return key


KEYS = _Keys()


class FrequentLogs(dict):
    """Log probabilities of frequent words; any other word counts 0 and its key goes to ``rare``."""

    def __init__(self, by_key: dict[int, float]):
        super().__init__()
        self.by_key = by_key
        self.rare: list[int] = []

    def __missing__(self, word: bytes) -> float:
        key = KEYS[word]
        if key in self.by_key:
            value = self[word] = self.by_key[key]
            return value
        self.rare.append(key)
        return 0.0


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``base_score`` is the log10 probability under smoothed word frequencies of
    the training texts; ``n_known`` counts the tokens that these texts hold.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    gathered = docs.mapInArrow(_gather, "is_word boolean, key long, n long")
    gathered = stored(gathered.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "context-counts")
    seen = gathered.where("is_word AND n > 0").select("key", "n")
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = gathered.where("NOT is_word").select("key", "n")
    parts = max(1, -(-grams.count() // SLICE))
    if parts > 1:
        docs = stored(docs, "scored-texts")  # every pass must see the rows in the same order
    chances = stored(byte_log_probabilities(grams), "byte-model")
    top = seen.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in top.columns), strict=True)))
    scored = None
    for part in range(parts):
        table = chances.where(F.pmod("key", F.lit(parts)) == part).toArrow()
        keys, values = (column.to_numpy() for column in table.columns)
        model = spark.sparkContext.broadcast((keys, values.astype(np.float32), part, parts))
        found = stored(docs.mapInArrow(_score(model, frequent, total, distinct), SCORED), "scores")
        if scored is None:
            scored = found
        else:
            more = found.select("row", F.col("score").alias("_more"))
            scored = scored.join(more, "row").withColumn("score", F.col("score") + F.col("_more")).drop("_more")
    floor = math.log10(total + 0.5 * (distinct + 1))
    n = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(seen.hint("merge"), "key", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + 0.5) - floor).alias("_base"), F.count("n").alias("_known"))
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", zero)).alias("base_score"),
        "score",
    )
