"""Finding benchmark questions in documents, also with other numbers, names and units.

Words become templates: numbers, units and names turn into typed placeholders.
Eight-word template windows of the documents are joined with those of the
benchmark by hash. Windows are joined by their exact words too, as templates of
few literal words say nothing, and a word is a name or not by what comes before
it.

An occurrence counts the windows with equal values, and those whose other values
map one to one between question and document. So a question with changed values
is found, and few windows count in a text of the same mould with unrelated ones.
Words put in or left out only cost the windows they touch.

A null or empty text has no windows. A benchmark text of fewer than eight words
is one window, and documents are also searched in windows of its width.
Repeated rows are matched alike. Of the documents only ``doc_id`` and
``text`` are read, of the benchmark ``item_id`` and ``text``.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored
from airshed.llm.words import words

WINDOW = 8
# Words of a window that must be literal: placeholders alone say nothing.
LITERAL_WORDS = 5
# Bits of the filter that spares windows no benchmark has the shuffle.
FILTER_BITS = 26
CACHE_WORDS = 500_000

NUMBER = re.compile(rb"[+-]?[$\xe2\x82\xac\xc2\xa3]*\d[\d.,:/]*%?")
NUMBER_WORDS = frozenset(
    b"zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    b" sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    b" hundred thousand million".split()
)
UNITS = frozenset(
    b"mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg lb lbs oz"
    b" grams kilograms pounds ounces ml l liters litres gallons s sec min h hr hours minutes seconds days"
    b" weeks months years cents dollars euros usd eur mph kph".split()
)
EDGES = b".,;:!?\"'()[]"
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3
WINDOWS = "id long, position long, width int, window long, slots array<string>"
LEAKS = "doc_id long, item_id long, share double, reworded boolean"
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)


class Templates(dict):
    """The template code of each word, remembered.

    A code holds a hash of the word, two bits for a number or unit, one for a
    capital letter and one for a word that ends a sentence.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        bare = word.strip(EDGES)
        lower = bare.lower()
        if NUMBER.fullmatch(bare) or lower in NUMBER_WORDS:
            slot = NUMBER_SLOT
        elif lower in UNITS:
            slot = UNIT_SLOT
        else:
            slot = 0
        exact = ((zlib.crc32(lower) << 26) ^ zlib.crc32(lower[::-1])) + NAME_SLOT + 1
        code = self[word] = exact * 16 + slot * 4 + 2 * bare[:1].isupper() + word.endswith((b".", b"!", b"?", b":"))
        return code

    def kinds(self, text_words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word, and what stands for the word in templates."""
        codes = np.fromiter(map(self.__getitem__, text_words), dtype=np.int64, count=len(text_words))
        exact = codes >> 4
        slots = codes >> 2 & 3
        kinds = np.where(slots > 0, slots, exact)
        starts_sentence = np.concatenate(([True], (codes[:-1] & 1).astype(bool)))
        # A capital letter marks a name, unless the word opens a sentence.
        kinds[(codes & 2).astype(bool) & ~starts_sentence & (kinds > NAME_SLOT)] = NAME_SLOT
        return exact, kinds


def _hashes(kinds: np.ndarray, width: int) -> np.ndarray:
    """Hash of the window at each position."""
    count = len(kinds) - width + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        hashes += kinds[k : k + count].astype(np.uint64) * _FACTORS[k]
    return (hashes ^ hashes >> np.uint64(29)).view(np.int64)


def _both_hashes(exact: np.ndarray, kinds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the template window and of the exact window at each position; 0 where one is not used."""
    templates, words_only = _hashes(kinds, width), _hashes(exact, width)
    literal = np.concatenate(([0], np.cumsum(kinds > NAME_SLOT)))
    literal = literal[width:] - literal[:-width]
    templates[literal < min(LITERAL_WORDS, width)] = 0
    # Without slots both are the same window, which is listed once.
    words_only[literal == width] = 0
    return templates, words_only


def _windows(filter_bits: Broadcast | None = None, widths: list[int] | None = None):
    """Template windows of texts with the values in their slots, and exact windows, whose ``slots`` are null.

    With a filter, only windows whose bit is set, at each of the given widths.
    Otherwise all of them, as wide as the text allows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits.value if filter_bits is not None else None
        templates = Templates()
        for batch in batches:
            ids, positions, sizes, hashes, values = [], [], [], [], []
            for row, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text_words = words(text)
                if not text_words:
                    continue
                exact, kinds = templates.kinds(text_words)
                for width in widths or [min(WINDOW, len(kinds))]:
                    if width > len(kinds):
                        continue
                    for found, valued in zip(_both_hashes(exact, kinds, width), (True, False), strict=True):
                        wanted = found != 0
                        if bits is not None:
                            at = found & ((1 << FILTER_BITS) - 1)
                            wanted &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                        for i in np.flatnonzero(wanted).tolist():
                            ids.append(row)
                            positions.append(i)
                            sizes.append(width)
                            hashes.append(int(found[i]))
                            inside = (text_words[j].strip(EDGES) for j in range(i, i + width) if kinds[j] <= NAME_SLOT)
                            values.append([value.decode("utf-8", "replace") for value in inside] if valued else None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(positions, pa.int64()),
                    pa.array(sizes, pa.int32()),
                    pa.array(hashes, pa.int64()),
                    pa.array(values, pa.list_(pa.string())),
                ],
                ["id", "position", "width", "window", "slots"],
            )

    return run


def _occurrences(matches: list[dict], reach: int) -> Iterator[list[dict]]:
    """Matches that lie equally far from their place in the item, then all within ``reach`` of the next such group."""
    by_shift = defaultdict(list)
    for match in matches:
        by_shift[match["position"] - match["at"]].append(match)
    together, last = [], None
    for shift in sorted(by_shift):
        yield by_shift[shift]
        if last is not None and shift - last > reach:
            yield together
            together = []
        together += by_shift[shift]
        last = shift
    yield together


def _share(matches: list[dict], windows: int, templates: int) -> tuple[float, bool]:
    """Share of an item's windows that one occurrence holds, and whether values differ."""
    options = defaultdict(list)
    for match in matches:
        options[match["at"]].append(set(zip(match["asked"] or (), match["slots"] or (), strict=True)))
    equal = set()
    for at, found in options.items():
        if same := [pairs for pairs in found if all(a == b for a, b in pairs)]:
            options[at] = same
            equal.add(at)
    support = Counter(pair for found in options.values() for pair in set().union(*found))
    given, taken = {}, set()
    for asked, value in sorted(support, key=lambda pair: (-support[pair], pair[0] != pair[1], pair)):
        if asked not in given and value not in taken:
            given[asked] = value
            taken.add(value)
    held = equal | {at for at, found in options.items() if any(all(given.get(a) == b for a, b in pairs) for pairs in found)}
    of_templates = len(held & {match["at"] for match in matches if match["asked"] is not None})
    return max(len(held) / windows, of_templates / max(templates, 1)), len(equal) < len(options)


def _leaks(min_share: float):
    """Items of which one occurrence holds enough windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for row in batch.to_pylist():
                shares = [_share(m, row["windows"], row["templates"]) for m in _occurrences(row["matches"], row["windows"])]
                enough = [(share, changed) for share, changed in shares if share >= min_share]
                if enough:
                    reworded = all(changed for _, changed in enough)
                    leaks.append((row["doc_id"], row["item_id"], max(enough)[0], reworded))
            columns = zip(*leaks, strict=True) if leaks else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "share", "reworded"]
            )

    return run


def _filter(items: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each benchmark window."""
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    slot = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    for row in items.select(slot.alias("at")).distinct().toLocalIterator():
        bits[row["at"] >> 3] |= 1 << (row["at"] & 7)
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    Returns ``doc_id, item_id, share, reworded``: ``share`` of the item's
    windows, or of its template windows if that is more, stand close together
    in the document, at least ``min_share``; ``reworded`` is true if numbers, units or names differ.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_windows(), WINDOWS), "benchmark-windows"
    )
    bits = docs.sparkSession.sparkContext.broadcast(_filter(items))
    widths = sorted({WINDOW, *(row["width"] for row in items.select("width").distinct().collect())})
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_windows(bits, widths), WINDOWS)
    template_at = F.when(F.isnotnull("slots"), F.col("position"))
    totals = items.groupBy("id").agg(
        F.countDistinct("position").alias("windows"), F.countDistinct(template_at).alias("templates")
    )
    items = items.join(totals, "id").select(
        F.col("id").alias("item_id"), F.col("position").alias("at"), "window", F.col("slots").alias("asked"), "windows", "templates"
    )
    matches = F.collect_set(F.struct("at", "position", "asked", "slots"))
    least = F.when(F.col("templates") > 0, F.col("templates")).otherwise(F.col("windows")) * min_share
    return (
        found.join(items, "window")
        .groupBy(F.col("id").alias("doc_id"), "item_id", "windows", "templates")
        .agg(matches.alias("matches"))
        .where(F.size(F.array_distinct("matches.at")) >= least)
        .mapInArrow(_leaks(min_share), LEAKS)
    )
