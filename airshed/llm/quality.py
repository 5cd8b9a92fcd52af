"""Quality rules as a short-circuit cascade.

Each rule is a boolean column that is true for documents to reject. A sample
gives every rule's cost and how many documents it rejects; the rules then run
in order of rejections per second, and a document meets no further rule once
one rejects it. The order changes the time a run takes, never its result.

Rules see the columns of :func:`measure`. A null text counts as empty. Rows
with equal texts get equal verdicts, and all other columns pass through;
columns named like a measure are replaced.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Column


def measure(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of every whole text.

    ``n_words`` words of ``word_chars`` code points, ``n_symbols`` markup
    characters, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words inside three-word windows that occur at least
    twice in the text. ``_words`` holds the words themselves.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.slice(
        F.transform(
            "_hashes",
            lambda w, i: F.xxhash64(w, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
        F.lit(1),
        F.greatest(F.size("_hashes") - 2, F.lit(0)),
    )
    # Most texts repeat no window, so only the others are sorted to find where.
    by_window = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<w:bigint,i:int>>"))
    repeated = F.filter(
        "_sorted",
        lambda e, k: (F.get("_sorted", k - 1)["w"] == e["w"]) | (F.get("_sorted", k + 1)["w"] == e["w"]),
    )
    starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return (
        docs.withColumn("_words", F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumn("_windows", windows)
        .withColumn("_sorted", by_window)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": covered.cast("long"),
            }
        )
        .drop("_hashes", "_windows", "_sorted", "_lines")
    )


def base_rules() -> list[Rule]:
    """Too short to learn from, or mostly repeated phrases."""
    return [
        Rule("few_words", F.col("n_words") < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ]


def form_rules() -> list[Rule]:
    """Markup debris, shouting, odd word lengths and copied lines."""
    text = F.col("text")
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return [
        Rule("symbols", 5 * F.col("n_symbols") > F.col("n_words")),
        Rule("capitals", 10 * capitals > 4 * F.col("word_chars")),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("copied_lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
    ]


def abuse_rule(lexicon: list[str]) -> Rule:
    """Reject texts that use a word of an abuse lexicon."""
    terms = F.split(F.lower("text"), r"[^\p{L}]+")
    return Rule("abuse", F.arrays_overlap(terms, F.lit(lexicon) if lexicon else F.array().cast("array<string>")))


def abuse_lexicon(docs: DataFrame, labels: DataFrame, max_labels: int = 10_000, max_words: int = 5_000) -> list[str]:
    """Words that mark abusive texts, learned from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_labels``
    labelled rows are used, chosen by a hash of their id. A word belongs to the
    lexicon if one in a hundred different abusive texts uses it, five at least,
    and at most one in twenty of the texts that use it is harmless.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select(F.col("doc_id").alias("_id"), "toxic")
        .orderBy(F.xxhash64("_id"), "_id", "toxic")
        .limit(max_labels)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    terms = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = (
        labelled.dropDuplicates(["text"])
        .select("toxic", F.explode(terms).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("abusive"), F.count("*").alias("texts"))
    )
    abusive_texts = labelled.where("toxic = 1").select("text").distinct().count()
    enough = F.col("abusive") >= max(5, abusive_texts // 100)
    found = counts.where(enough & (20 * (F.col("texts") - F.col("abusive")) <= F.col("texts")))
    found = found.orderBy(F.desc("abusive"), "word")
    return [row["word"] for row in found.limit(max_words).collect()]


def order_by_rejection_per_cost(docs: DataFrame, rules: list[Rule], sample_rows: int = 2_000) -> list[Rule]:
    """Rules sorted by documents rejected per second on a sample of at most ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measure(docs.select("text").sample(share, seed=7).limit(sample_rows)).persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            test = sample.agg(F.count_if(rule.rejects).alias("n"))
            test.collect()  # compiles the expression, so that the timed run measures only its work
            start = time.perf_counter()
            rejected = test.collect()[0]["n"]
            gain[rule.name] = rejected / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, or null; later rules are not evaluated."""
    verdict = F.when(rules[0].rejects, rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects, rule.name)
    return verdict


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document with its measures and ``rejected_by``, null for documents to keep."""
    ordered = order_by_rejection_per_cost(docs, rules)
    # The caller's columns travel as one, so that no name can clash with those used on the way.
    judged = measure(docs.select("text", F.struct("*").alias("document")))
    judged = judged.withColumn("rejected_by", first_rejection(ordered))
    others = [f"document.`{name}`" for name in docs.columns if name not in [*MEASURES, "rejected_by"]]
    # A filter on the verdict must not be merged into the measures, which would
    # repeat their work for every word; it can't move below a generator.
    verdict = F.explode(F.array(F.struct(*MEASURES, "rejected_by"))).alias("verdict")
    return judged.select("document", verdict).select(*others, "verdict.*")


def judge_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`judge` with all rules, the abuse lexicon learned from labelled documents."""
    return judge(docs, [*base_rules(), *form_rules(), abuse_rule(abuse_lexicon(docs, labels))])
