"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two word ends into prefix, middle and suffix.  Its output puts
the middle last, with a mark before each part: prefix, suffix, middle or
suffix, prefix, middle.  About half of the texts stay plain, as do empty ones
and those that contain a mark themselves, so the original can always be rebuilt
from the output and its form.  Cuts and forms follow from a hash of the
document id alone, not from the order or number of tasks.

Texts travel as pieces of some thousand words, keyed by document and position
in the output.  One shuffle brings the pieces of a document together and
sorting puts them in order; tasks then read them as a stream and never hold a
whole output.  Restoring sorts the same pieces again where they are.

Null texts count as empty.  Repeated rows, and rows with a repeated or null
``doc_id``, each give their own result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Where the part behind each mark belongs in the original text.
RANKS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

# Words in one piece, each with the white space before it.
PIECE_WORDS = 4096

# Bounds of what a task holds between two batches.
BATCH_BYTES = 4_000_000
BATCH_ROWS = 5_000

PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def word_ends(text: bytes) -> np.ndarray:
    """Where each word of a text ends; white space after the last word counts as one more."""
    if not text:
        return np.empty(0, np.int64)
    space = _SPACES[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(text))


def n_chars(text: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return len(text.decode("utf-8", "replace"))


def plan(doc_id: object, text: bytes, n_words: int, seed: int) -> tuple[str, int, int]:
    """The form of a document's output, and after how many words its prefix and its middle end."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    cut, other, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((cut % (n_words + 1), other % (n_words + 1)))
    if not text or any(mark in text for mark in RANKS) or form % 100 >= PLAIN_PERCENT:
        return "plain", first, second
    return ("spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"), first, second


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; the last column holds the content."""
    types = to_arrow_schema(schema)
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size > BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), types)], schema=types)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), types)], schema=types)


def _with_id(docs: DataFrame, before: str, after: str) -> StructType:
    return StructType.fromDDL(f"{before}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {after}".strip(", "))


def _pieces(doc_id: object, text: bytes, seed: int) -> Iterator[tuple]:
    """``position, form, n_words, prefix_chars, middle_chars, content`` of a document's output."""
    ends = word_ends(text)
    form, first, second = plan(doc_id, text, len(ends), seed)
    at = np.append(0, ends)
    if form == "plain":
        parts, chars = [(b"", 0, len(ends))], (None, None)
    else:
        prefix, suffix = (PREFIX, 0, first), (SUFFIX, second, len(ends))
        parts = [*((suffix, prefix) if form == "spm" else (prefix, suffix)), (MIDDLE, first, second)]
        chars = n_chars(text[: at[first]]), n_chars(text[at[first] : at[second]])
    position = 0
    for mark, low, high in parts:
        for start in range(low, max(high, low + 1), PIECE_WORDS):
            content = text[at[start] : at[min(start + PIECE_WORDS, high)]]
            yield position, form, len(ends), *chars, (mark if start == low else b"") + content
            position += 1


def output_pieces(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The outputs of all documents, as pieces in order.

    ``spread, row, doc_id, position, form, n_words, prefix_chars, middle_chars,
    content``.  The contents of a document, in the order in which they come,
    are its output.  All pieces of a document are in one partition: ``spread``
    is a hash of the whole row by which pieces are dealt out, and ``row`` tells
    equal rows apart.
    """
    schema = _with_id(
        docs,
        "spread long, row long",
        "position int, form string, n_words long, prefix_chars long, middle_chars long, content binary",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = TaskContext.get().partitionId() << 40
        pieces = (
            (spread, row, doc_id, *piece)
            for row, (spread, doc_id, text) in enumerate(_rows(batches), first_row)
            for piece in _pieces(doc_id, text, seed)
        )
        return _batches(pieces, schema)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text), "doc_id", text.cast("binary"))
    return rows.mapInArrow(run, schema).repartition("spread").sortWithinPartitions("spread", "row", "position")


def rearranged_texts(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``form, doc_id, text``: the whole output of every document, for training."""
    schema = _with_id(docs, "form string", "text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def outputs() -> Iterator[tuple]:
            for _, pieces in groupby(_rows(batches), key=itemgetter(0, 1)):
                first = next(pieces)
                yield first[4], first[2], b"".join((first[-1], *(piece[-1] for piece in pieces)))

        return _batches(outputs(), schema)

    return output_pieces(docs, seed).mapInArrow(run, schema)


def restored_digests(pieces: DataFrame) -> DataFrame:
    """Digests of every output and of the text rebuilt from it, as a proof that nothing is lost.

    ``doc_id, n_words, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``.  ``pieces`` is :func:`output_pieces`.  The first pass
    reads outputs in order, finds the marks and notes where each piece belongs
    in the original; the second reads the same pieces sorted by that.
    """
    about = "form string, n_words long, prefix_chars long, middle_chars long"
    placed = _with_id(pieces, "spread long, row long", f"{about}, rank int, position int, content binary")
    result = _with_id(pieces, "", f"{about}, output_sha256 string, restored_sha256 string")

    def read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for key, output in groupby(_rows(batches), key=itemgetter(0, 1)):
                digest, rank = hashlib.sha256(), 0
                for _, _, doc_id, position, form, *sizes, content in output:
                    digest.update(content)
                    if form != "plain" and content[:3] in RANKS:
                        rank, content = RANKS[content[:3]], content[3:]
                    yield *key, doc_id, form, *sizes, rank, position, content
                yield *key, doc_id, form, *sizes, len(RANKS), 0, digest.hexdigest().encode()

        return _batches(parts(), placed)

    def read_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for _, original in groupby(_rows(batches), key=itemgetter(0, 1)):
                digest = hashlib.sha256()
                for _, _, doc_id, form, *sizes, rank, _, content in original:
                    if rank < len(RANKS):
                        digest.update(content)
                yield doc_id, form, *sizes, content.decode(), digest.hexdigest()

        return _batches(digests(), result)

    by_origin = pieces.mapInArrow(read_outputs, placed).sortWithinPartitions("spread", "row", "rank", "position")
    return by_origin.mapInArrow(read_originals, result)
