"""Formatting conversations as training text with a loss mask.

A template declares the marker strings, which role may follow which, and whose
texts carry loss. Control strings inside texts and roles are escaped, so the
formatted text always splits back into the same turns.

Turns are ordered by ``turn``, then role, then text, so ties and repeated rows
have a fixed place. A null text or role counts as empty. Rows with a null
``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, position long, segment long, text string, loss boolean, order_ok boolean"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, order_ok boolean"
)
_ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the given Spark columns."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(","))])
    arrays = [[row[i] for row in rows] for i in range(len(schema))]
    return pa.RecordBatch.from_arrays([pa.array(a, f.type) for a, f in zip(arrays, schema, strict=True)], schema=schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


@dataclass(frozen=True)
class Template:
    """Markers, allowed role order and loss roles of a chat format."""

    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "<|end|>\n"
    # Control strings of other chat formats, which a model may have learned to obey.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: frozenset[str] = frozenset({"assistant"})
    # The roles that may follow each role; "" stands for the start.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def escape(self, text: str) -> str:
        """Text in which no control string occurs."""
        text = text.replace("\\", "\\\\")
        for mark in (self.open_turn, self.open_text, self.close_turn.rstrip("\n"), *self.foreign):
            text = text.replace(mark, f"{mark[0]}\\.{mark[1:]}")
        return text

    def unescape(self, text: str) -> str:
        """The text that :meth:`escape` was given."""
        parts = text.split("\\\\")
        return "\\".join(part.replace("\\.", "") for part in parts)


def _segments(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), "", 0
        for batch in batches:
            out = []
            for conv_id, role, text in _rows(batch):
                role, text = role or "", text or ""
                if conv_id != conversation:
                    conversation, state, position = conv_id, "", 0
                ok = role in template.follows.get(state, ())
                state = role
                header = template.open_turn + template.escape(role) + template.open_text
                out += [
                    (conv_id, position, 0, header, False, ok),
                    (conv_id, position, 1, template.escape(text), role in template.loss_roles, ok),
                    (conv_id, position, 2, template.close_turn, False, ok),
                ]
                position += 1
            yield _batch(out, SEGMENTS)

    return run


def format_turns(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Text segments of every conversation, in order, each with its loss flag.

    ``order_ok`` is false for turns whose role may not follow the one before.
    The rows of a conversation lie together and in order within one partition,
    and stream through the task that formats them.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.select("conv_id", "role", "text").mapInArrow(_segments(template or Template()), SEGMENTS)


class _Readback:
    """Digests of one conversation, taken turn by turn from its formatted text."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.order_ok = True
        self.pending = ""

    def add(self, template: Template, text: str, loss: bool, order_ok: bool) -> None:
        self.formatted_chars += len(text)
        self.order_ok &= order_ok
        if loss:
            learned = template.unescape(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode("utf-8", "replace"))
        self.pending += text
        if text == template.close_turn:
            role, body = self.pending.removeprefix(template.open_turn).split(template.open_text)
            body = template.unescape(body.removesuffix(template.close_turn))
            self.turns.update(f"{template.unescape(role)}\n{body}\n".encode("utf-8", "replace"))
            self.n_turns += 1
            self.pending = ""

    def row(self) -> tuple:
        return (
            self.conv_id,
            self.n_turns,
            self.turns.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
            self.order_ok,
        )


def read_back(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation, read from the output of :func:`format_turns`.

    Digests of all turns and of the text under the loss mask let a training job
    check that formatting lost nothing.
    """
    template = template or Template()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Readback | None = None
        for batch in batches:
            done = []
            for conv_id, text, loss, ok in _rows(batch):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Readback(conv_id)
                current.add(template, text, loss, ok)
            yield _batch(done, DIGESTS)
        if current:
            yield _batch([current.row()], DIGESTS)

    return segments.select("conv_id", "text", "loss", "order_ok").mapInArrow(run, DIGESTS)
