"""Periodic runs and collapsed texts against a brute-force search."""

from __future__ import annotations

import random

import pytest

from airshed.llm import periodic_runs
from airshed.llm.queries import run_digests

SCHEMA = "doc_id long, text string, runs long, collapsed string"


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        agree = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(agree):
            if not same:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    runs = sorted((start, end - start, period) for (start, end), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts from few words, with repetitions inside each other, cut short and next to each other."""
    pick = random.Random(3)
    made = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "x\n" * 5000, ("a b " * 12 + "c ") * 4]
    for _ in range(250):
        words = []
        for _ in range(pick.randint(1, 6)):
            phrase = [str(pick.randrange(pick.choice([2, 3, 40]))) for _ in range(pick.randint(1, 30))]
            words += (phrase * pick.randint(1, 9))[: pick.randint(1, 200)]
        made.append(" ".join(words))
    return [*made, made[-1], " ".join(map(str, range(9000))) + " repeated end" * 30]


@pytest.fixture(scope="module")
def found(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)] + [(None, "b " * 30, 1, None)], SCHEMA)
    return periodic_runs.collapse_runs(docs.repartition(3)).cache()


def test_runs_and_collapsed_texts_match_brute_force(found, texts):
    by_id = {row["doc_id"]: row for row in found.collect()}
    assert by_id.pop(None)["collapsed"] == "b"
    assert len(by_id) == len(texts)
    several = 0
    for i, text in enumerate(texts):
        runs, collapsed = brute_force((text or "").split())
        assert [tuple(run) for run in by_id[i]["runs"]] == runs
        assert by_id[i]["collapsed"] == collapsed
        several += len(runs) > 1
    assert several > 20


def test_texts_compressed_together_or_apart_give_the_same(texts, monkeypatch):
    def all_runs():
        return [runs for group in periodic_runs._in_groups(texts) for runs, _ in periodic_runs._collapse(group)]

    together = all_runs()
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    assert all_runs() == together


def test_the_most_repeated_run_is_reported(spark):
    text = "start " + "a b c " * 10 + "stop " + "d e " * 15 + "d"
    docs = spark.createDataFrame([(1, text, 0, ""), (2, "no runs", 0, "")], SCHEMA)
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 32, 31, 2, 15500)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0
