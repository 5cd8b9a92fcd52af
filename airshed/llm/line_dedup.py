"""Removing lines that repeat, exactly or within one edit, across all documents.

Two lines one edit apart agree in one of two halves, so every line is listed
under each half, for its own length and for a partner one longer. Lines listed
together are compared by banded edit distance. Where many lines share a half,
they are listed again under ever larger parts of themselves, until only lines
that differ in one small place meet. So a common half costs no comparison of
all pairs, and no pair is missed.

The first occurrence by ``doc_id`` and line number stays. Lines without a word
always stay, and lines shorter than ``min_chars`` are only matched exactly.
Null texts stay null. Repeated rows count as one document. All other columns
pass through; columns named ``n_lines`` or ``n_dropped`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import broadcast_if_small, stored

# Parts a line is cut into: a pair agrees in all parts but one.
PARTS = (2, 16, 128)
# Lines that may share a part before larger parts are used.
COMMON = 32
# Line hashes that may be broadcast, about 20 MB.
BROADCAST_HASHES = 1_000_000


def _listings(line: Column, parts: int) -> Column:
    """Hashes of a line without each of its parts, for its own length and the next.

    ``longer`` marks listings for a partner that has one character more.
    """
    size = F.length(line)

    def listing(part: Column, more: int) -> Column:
        total = size + more
        start = F.floor(part * total / parts).cast("int")
        rest = total - F.floor((part + 1) * total / parts).cast("int")
        key = F.xxhash64(total, part, F.left(line, start), F.right(line, rest))
        return F.struct(key.alias("key"), F.lit(more == 1).alias("longer"))

    numbers = F.array(*map(F.lit, range(parts)))
    return F.concat(F.transform(numbers, lambda p: listing(p, 0)), F.transform(numbers, lambda p: listing(p, 1)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id, content, line_no, line, hash``."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("hash", F.xxhash64("line"))
    )


def _texts(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """The lines with the given stored hashes, once each; other lines are not shuffled while the hashes are few."""
    wanted = broadcast_if_small(hashes, hashes.count(), BROADCAST_HASHES)
    return lines.select("hash", "line").join(wanted, "hash", "left_semi").dropDuplicates(["hash"])


def _close_pairs(lines: DataFrame, different: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of hashes of different lines that are one edit apart."""
    listed = different.where("listings IS NOT NULL").select("hash", F.inline("listings"))
    found = None
    for parts in PARTS:
        groups = listed.groupBy("key").agg(F.count("*").alias("n"), F.every("longer").alias("none")).where("n > 1 AND NOT none")
        last = parts == PARTS[-1]
        groups = stored(groups.select("key", (F.lit(not last) & (F.col("n") > COMMON)).alias("common")), "line-groups")
        shared = stored(listed.join(groups, "key"), "shared-lines")
        left = shared.where("NOT common").select("key", F.col("hash").alias("a"), F.col("longer").alias("_longer"))
        right = shared.where("NOT common").select("key", F.col("hash").alias("b"), "longer")
        pairs = left.join(right, "key").where("a < b AND NOT (longer AND _longer)").select("a", "b").distinct()
        found = pairs if found is None else found.union(pairs)
        again = stored(shared.where("common").select("hash").distinct(), "common-lines")
        if last or again.isEmpty():
            break
        texts = _texts(lines, again)
        listed = texts.select("hash", F.inline(_listings(F.col("line"), PARTS[PARTS.index(parts) + 1])))
    found = stored(found.distinct(), "line-pairs")
    needed = found.select(F.col("a").alias("hash")).union(found.select("b")).distinct()
    texts = stored(_texts(lines, stored(needed, "paired-lines")), "line-texts")
    left = texts.select(F.col("hash").alias("a"), F.col("line").alias("_a"))
    right = texts.select(F.col("hash").alias("b"), F.col("line").alias("_b"))
    return found.join(left, "a").join(right, "b").where(F.levenshtein("_a", "_b", 1) >= 0).select("a", "b")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Documents without lines that equal or nearly equal an earlier one.

    Adds ``n_lines``, the lines a text had, and ``n_dropped``, those taken out.
    A document whose lines all came earlier keeps its row with an empty text.
    """
    lines = _lines(docs)
    near = F.when(F.length("line") >= min_chars, _listings(F.col("line"), PARTS[0]))
    different = stored(
        lines.groupBy("hash").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"), F.any_value(near).alias("listings")
        ),
        "different-lines",
    )
    pairs = _close_pairs(lines, different)
    order = different.select("hash", "first")
    both = pairs.join(order.select(F.col("hash").alias("a"), F.col("first").alias("_a")), "a").join(
        order.select(F.col("hash").alias("b"), F.col("first").alias("_b")), "b"
    )
    later = both.select(F.when(F.col("_a") > F.col("_b"), F.col("a")).otherwise(F.col("b")).alias("hash")).distinct()
    repeated = different.join(later.withColumn("near", F.lit(True)), "hash", "left").where("n > 1 OR near")
    place = F.struct("doc_id", "line_no")
    dropped = (
        lines.select("doc_id", "content", "line_no", "hash")
        .join(repeated.select("hash", "first", "near"), "hash")
        .where(F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
        .agg(F.collect_set("line_no").alias("_dropped"))
    )
    text_lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), F.col("_dropped"))
    # The caller's columns travel as one, so that no name can clash with those used here.
    documents = docs.select("doc_id", "text", F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content"))
    cleaned = (
        documents.join(dropped, same, "left")
        .withColumn("n_lines", F.when(F.isnotnull("text"), F.size(text_lines)).otherwise(0).cast("long"))
        .withColumn("n_dropped", F.when(F.isnotnull("_dropped"), F.size("_dropped")).otherwise(0).cast("long"))
        .withColumn("_lines", text_lines)
        .withColumn("_stay", F.when(F.isnotnull("_dropped"), stay))
        .withColumn(
            "text",
            F.when(F.isnull("_stay"), F.col("text")).otherwise(
                F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n")
            ),
        )
    )
    added = ["n_lines", "n_dropped"]
    kept = ["text" if c == "text" else f"document.`{c}`" for c in docs.columns if c not in added]
    return cleaned.select(*kept, *added)
