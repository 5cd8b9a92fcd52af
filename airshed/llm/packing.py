"""Packing tokenised documents into fixed-length training sequences.

Each task tokenises its documents and packs the pieces best-fit as it goes.
Bins that are nearly full are final. The others become items of the next
round, where bins from many tasks meet and are packed best-fit again, until a
round no longer saves bins. Only bin sizes move between rounds, never tokens.

A null text counts as empty and gives one piece with the end token. Rows that
repeat are packed once each. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count as count_from

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import stored

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, bin_offset long"
)
# Pieces or bins packed together at once; bounds the memory of a task.
GROUP_ITEMS = 50_000


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary file, as the tokenizers library gives them.

    Texts in the scripts where both libraries split words alike are encoded by
    tiktoken with the same vocabulary, which is several times faster. All other
    texts, and those that hold a special token, go to the tokenizers library.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    # Latin, Cyrillic, kana, common Han and punctuation, but no unusual spaces.
    USUAL = "\t\n\r -~¡-¬®-ſЀ-џ‐-‧€ぁ-ゖァ-ヺ一-龥"

    def __init__(self, path: str):
        import json
        import re

        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        # Byte-level vocabularies write each byte as a printable character: printable
        # Latin-1 as itself, the other bytes in order from U+0100.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unusual = re.compile(f"[^{self.USUAL}]|" + "|".join(map(re.escape, special)))

    def encode(self, text: str) -> np.ndarray:
        if self.unusual.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack items best-fit, largest first; the bin and offset of each item, and the number of bins."""
    bins = np.zeros(len(sizes), dtype=np.int64)
    offsets = np.zeros(len(sizes), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    open_rooms: list[int] = []  # free spaces that some bin has, ascending
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(open_rooms, size)
        if at == len(open_rooms):
            target, free = count, capacity
            count += 1
        else:
            free = open_rooms[at]
            target = room[free].pop()
            if not room[free]:
                open_rooms.pop(at)
        bins[item] = target
        offsets[item] = capacity - free
        left = free - size
        if left:
            if not room[left]:
                insort(open_rooms, left)
            room[left].append(target)
    return bins, offsets, count


def _new_bins(level: int) -> Iterator[int]:
    """Bin numbers no other task or round uses, and that a repeated attempt gives again."""
    return count_from((level << 56) + (TaskContext.get().partitionId() << 32))


def _tokenise(tokenizer_path: str, end_token: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(tokenizer_path)
        numbers = _new_bins(0)
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            doc_id, piece, start, length, crc = zip(*rows, strict=True)
            bins, offsets, count = best_fit(np.array(length), capacity)
            names = np.array([next(numbers) for _ in range(count)], dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_id, pa.int64()),
                    pa.array(piece, pa.int32()),
                    *(pa.array(column, pa.int64()) for column in (start, length, crc, names[bins], offsets)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "bin", "bin_offset"],
            )

        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_token)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    crc = zlib.crc32(ids[start:stop].tobytes())
                    rows.append((doc_id, piece, start, stop - start, crc))
                if len(rows) >= GROUP_ITEMS:
                    yield packed()
                    rows.clear()
        if rows:
            yield packed()

    return run


def _merge(capacity: int, level: int):
    """Pack whole bins as items: each keeps its name and learns its new bin and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _new_bins(level)
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            items = pa.Table.from_batches(held)
            fill = items["fill"].to_numpy()
            bins, offsets, count = best_fit(fill, capacity)
            names = np.array([next(numbers) for _ in range(count)], dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (items["bin"].to_numpy(), fill, names[bins], offsets)],
                ["item", "fill", "bin", "bin_offset"],
            )

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= GROUP_ITEMS:
                yield packed()
                held.clear()
        if held:
            yield packed()

    return run


def pack(
    docs: DataFrame, tokenizer_path: str, end_token: int = 2, capacity: int = 1024, nearly_full: float = 0.995
) -> DataFrame:
    """Place every piece of every document in a training sequence.

    Documents are tokenised, closed with ``end_token`` and, only if longer than
    ``capacity``, cut into pieces of ``capacity`` tokens with the shorter piece
    first. Returns ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``: the piece holds tokens ``start`` to ``start + length`` of its
    document, ``ids_crc32`` checks them as little-endian 32-bit ids, and it lies
    at ``offset`` of its sequence without gaps.
    """
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenise(tokenizer_path, end_token, capacity), PIECES),
        "packed-pieces",
    )
    full = int(capacity * nearly_full)
    underfull = pieces.groupBy("bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < full)
    moves = None  # where each underfull bin of the first round has gone
    before = underfull.count()
    for level in range(1, 100):
        if before < 2:
            break
        tasks = -(-before // GROUP_ITEMS)
        merged = stored(
            underfull.repartition(tasks).mapInArrow(
                _merge(capacity, level), "item long, fill long, bin long, bin_offset long"
            ),
            "packed-bins",
        )
        step = merged.select("item", F.col("bin").alias("to"), F.col("bin_offset").alias("shift"))
        moves = step if moves is None else _then(moves, step)
        underfull = merged.groupBy("bin").agg(F.sum("fill").alias("fill")).where(F.col("fill") < full)
        after = underfull.count()
        if tasks == 1 or after > 0.9 * before:
            break
        before = after
    offset = F.col("bin_offset")
    if moves is None:
        return pieces.withColumnsRenamed({"bin": "sequence_id", "bin_offset": "offset"})
    return pieces.join(moves, F.col("bin") == F.col("item"), "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("to", "bin").alias("sequence_id"),
        (offset + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _then(moves: DataFrame, step: DataFrame) -> DataFrame:
    """Follow bins that one more round has put inside other bins."""
    step = step.withColumnsRenamed({"item": "_at", "to": "_to", "shift": "_shift"})
    return moves.join(step, F.col("to") == F.col("_at"), "left").select(
        "item", F.coalesce("_to", "to").alias("to"), (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")
    )
