"""Fill-in-middle outputs against a direct version on whole strings, and the way back."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from airshed.llm import fill_in_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, content string, form int"

# Made-up texts with odd white space, marks inside, other scripts, repeated rows and more words than one piece holds.
TEXTS = [None, "", " ", "\n one  two\tthree \n", "one", "marks <P> inside <M>", "<", "äö ü ß 漢字 🙂 end", "x" * 30_000]
TEXTS += [" ".join(f"w{i % 97}" for i in range(10_000)) + "\n"] * 3 + [f"text number {i} has  few words" for i in range(60)]


def direct(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return "plain", text, len(units), None, None
    if h[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), len(prefix), len(middle)


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(TEXTS), (20, TEXTS[20]), (21, "same id, other text"), (None, "no id"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", None, 7) for i, t in rows], SCHEMA).repartition(3)


def test_outputs_equal_the_direct_version(docs, rows):
    expected = Counter((direct(i, t)[0], i, direct(i, t)[1]) for i, t in rows)
    assert len({form for form, _, _ in expected}) == 3
    assert Counter(tuple(r) for r in fill_in_middle.rearranged_texts(docs).collect()) == expected


def test_the_original_is_rebuilt_from_the_output(docs, rows):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for i, text in rows:
        form, output, n, prefix, middle = direct(i, text)
        expected[i, form, n, prefix, middle, sha(output), sha(text or "")] += 1
    digests = fill_in_middle.restored_digests(fill_in_middle.output_pieces(docs))
    assert Counter(tuple(r) for r in digests.collect()) == expected


def test_long_texts_travel_in_several_pieces(docs):
    pieces = fill_in_middle.output_pieces(docs)
    assert pieces.where("doc_id = 9").count() >= 3
    assert pieces.sparkSession.createDataFrame([], SCHEMA).transform(fill_in_middle.rearranged_texts).count() == 0
