"""Finds stretches of a text that repeat themselves with a fixed period, exactly.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, with the smallest such period, that no neighbouring word extends.  Runs
shorter than 24 words or three periods are left out.

The words of many texts are compressed together into a run-length grammar:
first every block of one repeated symbol becomes a symbol, then pairs of
neighbours do, and so on.  Equal stretches are compressed alike except at their
ends, so the grammar tells how far two positions agree in a few steps per
level.  A run of period q makes a long row of positions agree with those q
further on.  One position on a grid as wide as that row is always among them,
so testing the grid of every period finds every run; there are about n log n
grid points for n words.

A null or empty text has no words and no runs.  Texts are never cut, rows that
repeat each give their own row, and only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.words import words

MIN_WORDS = 24
MIN_PERIODS = 3

# Texts are compressed together up to this many words; a longer text goes alone.
WORDS_AT_ONCE = 500_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """One string of the grammar, and how its symbols are grouped into those of the next."""

    symbols: np.ndarray
    blocks: bool  # grouped by blocks of one symbol, else by pairs
    first: np.ndarray  # the first symbol of every group
    size: np.ndarray  # the number of symbols in every group
    group: np.ndarray  # the group of every symbol


def compress_words(ids: np.ndarray) -> list[Level]:
    """The grammar of a string of non-negative numbers, by alternate block and pair compression."""
    levels: list[Level] = []
    s, names = ids, int(ids.max()) + 1
    while True:
        blocks = len(levels) % 2 == 0
        if blocks:
            starts = np.append(True, s[1:] != s[:-1])
        else:
            # A bit of its scrambled name makes a symbol a left or a right one; pairs are left then right.
            scrambled = (s + len(levels)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            left = (scrambled >> np.uint64(40)) & np.uint64(1) == 1
            starts = np.append(True, ~(left[:-1] & ~left[1:]))
        first = np.flatnonzero(starts)
        size = np.diff(np.append(first, len(s)))
        levels.append(Level(s, blocks, first, size, np.cumsum(starts) - 1))
        if len(s) < 32:
            return levels
        above = s[first]
        grouped = np.flatnonzero(size > 1)
        second = size[grouped] if blocks else s[first[grouped] + 1]
        rules, named = np.unique(above[grouped] * max(names, len(s) + 1) + second, return_inverse=True)
        above[grouped] = names + named
        s, names = above, names + len(rules)


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``i`` and ``j`` on, going right (step 1) or left (step -1).

    Every pair of positions must differ somewhere before the end of the string.
    """
    a, b, who = i, j, np.arange(len(i))
    differing = []
    # Upwards, as long as both positions agree: whole groups are compared as one symbol of the next level.
    for level in levels[:-1]:
        same = level.symbols[a] == level.symbols[b]
        apart = [(a[~same], b[~same], who[~same])]
        a, b, who = a[same], b[same], who[same]
        sizes, rests = [], []
        for at in (a, b):
            group = level.group[at]
            passed = at - level.first[group]
            sizes.append(level.size[group])
            rests.append(sizes[-1] - passed if step == 1 else passed + 1)
        entering = (rests[0] == sizes[0]) & (rests[1] == sizes[1])
        move = np.where(entering, 0, np.minimum(*rests)) * step
        a, b = a + move, b + move
        uneven = ~entering & (rests[0] != rests[1])  # one left its group, the other has more of the same
        apart.append((a[uneven], b[uneven], who[uneven]))
        differing.append([np.concatenate(part) for part in zip(*apart)])
        a, b, who = level.group[a[~uneven]], level.group[b[~uneven]], who[~uneven]
    top = levels[-1].symbols
    while (same := top[a] == top[b]).any():
        a, b = a + same * step, b + same * step
    # Downwards: two different symbols may still begin alike, by one part or by the shorter block.
    for level, (more_a, more_b, more_who) in zip(levels[-2::-1], differing[::-1]):
        ends = [level.first[g] if step == 1 else level.first[g] + level.size[g] - 1 for g in (a, b)]
        shared = np.minimum(level.size[a], level.size[b]) if level.blocks else 1
        move = np.where(level.symbols[ends[0]] == level.symbols[ends[1]], shared, 0) * step
        a, b = np.append(ends[0] + move, more_a), np.append(ends[1] + move, more_b)
        who = np.append(who, more_who)
    agreeing = np.empty(len(i), np.int64)
    agreeing[who] = (a - i[who]) * step
    return agreeing


def find_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in ``ids``, by start and period.

    ``ids`` holds texts of at most ``longest`` words, each between two numbers
    that occur nowhere else.
    """
    found = []
    for period in range(1, longest // MIN_PERIODS + 1):
        # A run makes at least this many positions in a row agree with those one period on.
        grid = max(MIN_WORDS, MIN_PERIODS * period) - period
        at = np.flatnonzero(ids[:-period:grid] == ids[period::grid]) * grid
        # One of the neighbours agrees too; most chance matches end here.
        near = (ids[at + 1] == ids[np.minimum(at + 1 + period, len(ids) - 1)]) | (ids[at - 1] == ids[at - 1 + period])
        at = at[near]
        if len(at):
            found.append((at, np.full(len(at), period)))
    if not found:
        return np.empty((0, 3), np.int64)
    at, period = (np.concatenate(part) for part in zip(*found))
    levels = compress_words(ids)
    end = at + period + common_extension(levels, at, at + period, 1)
    start = at + 1 - common_extension(levels, at, at + period, -1)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.unique(np.stack([start, end, period], axis=1)[long], axis=0)
    # A stretch with a smaller period also has its multiples; the smallest comes first.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of every text, and its words without the repetitions."""
    names: dict[bytes, int] = {}
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    ids = np.empty(int(starts[-1] + sizes[-1]) + 1, np.int64)
    for text, start in zip(texts, starts):
        ids[start : start + len(text)] = [names.setdefault(word, len(names)) for word in text]
    borders = np.append(starts - 1, len(ids) - 1)
    ids[borders] = len(names) + np.arange(len(borders))

    runs = find_runs(ids, int(sizes.max()))
    repeated = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.cumsum(repeated) == 0
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(ids)))
    for text, start, low, high in zip(texts, starts, cuts, cuts[1:]):
        spans = [{"start": s - start, "length": e - s, "period": p} for s, e, p in runs[low:high].tolist()]
        yield spans, b" ".join(compress(text, kept[start:]) if spans else text)


def _in_groups(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups that are compressed together."""
    group, size = [], 0
    for text in texts:
        found = words(text)
        if group and size + len(found) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(found)
        size += len(found)
    if group:
        yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists ``start, length, period`` in words, by start and period.
    ``collapsed`` is the text with one period left of every run, its words
    joined by single spaces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for group in _in_groups(batch.column("text").to_pylist()) for row in _collapse(group)]
            runs = pa.array([spans for spans, _ in rows], pa.list_(RUN))
            texts = pa.array([text for _, text in rows], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, texts], ["doc_id", "runs", "collapsed"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
