"""Token counts of whole texts under a sentencepiece vocabulary, without shuffling words.

A vocabulary that has no piece with a space after a letter never merges across
the start of a word, so a text has as many tokens as its words have together.
Lengths of frequent words are broadcast as one table of bounded size; each
worker encodes every other word once and remembers it, up to a bound.

A null or empty text has no tokens. Rows that repeat are counted alike, and
only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that one task reports as frequent, words in the broadcast table, and
# words that a worker remembers besides. They bound memory, not the result.
TASK_WORDS = 5_000
TABLE_WORDS = 50_000
CACHE_WORDS = 500_000

SPACE = "▁"  # how sentencepiece writes a space


class WordLengths(dict):
    """Token counts by word: frequent ones from a table, others encoded once."""

    def __init__(self, model_path: str, frequent: dict[str, int]):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.additive = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.frequent = frequent
        super().__init__(frequent)

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
            self.update(self.frequent)
        n = self[word] = len(self.model.encode(word))
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        # Runs of spaces are tokens of their own kind; the library counts such texts whole.
        if not self.additive or "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, text.split(" ")))


def _task_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of a task's texts, with their counts."""
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(text.split(" "))
            if len(seen) > CACHE_WORDS:
                seen = Counter(dict(seen.most_common(TABLE_WORDS)))
    top = seen.most_common(TASK_WORDS)
    yield pa.RecordBatch.from_pydict(
        {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
    )


def frequent_lengths(docs: DataFrame, model_path: str) -> dict[str, int]:
    """Token counts of the most frequent words over all documents."""
    texts = docs.select("text").where("text IS NOT NULL")
    top = (
        texts.mapInArrow(_task_words, "word string, n long")
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(TABLE_WORDS)
    )
    lengths = WordLengths(model_path, {})
    return {row["word"]: lengths[row["word"]] for row in top.select("word").toLocalIterator()}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(model_path, table.value)
        for batch in batches:
            counts = pa.array(map(lengths.count, batch.column("text").to_pylist()), pa.int64())
            columns = [batch.column("doc_id"), batch.column("n_bytes"), counts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
