"""Corpus operators against brute-force versions, round trips and held-out scores, on small odd tables."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import (
    chat,
    context_trees,
    decontamination,
    licenses,
    line_dedup,
    near_copies,
    packing,
    quality,
    sharding,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bin long, line string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up text: random words in lines of about twelve."""
    rng = np.random.default_rng(seed)
    picked = ["".join(rng.choice(list("abcdeghilmnorstuäé"), 5)) if x > 0.3 else "the" for x in rng.random(n)]
    return "\n".join(" ".join(picked[i : i + 12]) for i in range(0, n, 12))


def syllables(seed: int, n: int) -> str:
    """Made-up text whose words are joined from few syllables, so that new words follow old patterns."""
    rng = np.random.default_rng(seed)
    parts = "ban ko li mer".split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 6))) for _ in range(n))


def odd_texts() -> list[str | None]:
    base = prose(1, 400)
    near = base.replace(base.split()[200], "changed", 1)
    long = prose(2, 4000)
    return [base, base, near, None, None, "", " \n\t", "one", "one", long, "a a a a a a a a", "x" * 3000, prose(3, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated, null, empty, blank, tiny and long texts, a null id, and columns with clashing names."""
    rows = [(i, t, "en", "s", len(t or ""), 7, "kept") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures_match_brute_force(docs, no_docs):
    judged = {r["doc_id"]: r for r in quality.judge(docs, [*quality.base_rules(), *quality.form_rules()]).collect()}
    for doc_id, text in enumerate(odd_texts()):
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = judged[doc_id]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == expected
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        if len(words) < 50:
            assert row["rejected_by"] is not None
    assert judged[0]["rejected_by"] is None
    assert quality.judge(no_docs, quality.base_rules()).count() == 0


def test_abuse_lexicon_learns_marking_words(spark):
    # Made up for the test: "grumfel" stands for an insult.
    docs = spark.createDataFrame(
        [(i, prose(i, 60) + (" grumfel" if i % 4 == 0 else "")) for i in range(60)], "doc_id long, text string"
    )
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    assert quality.abuse_lexicon(docs, labels) == ["grumfel"]


def test_packing_keeps_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack(docs, tokenizer("byte_bpe_50k.json")).collect()
    texts = {**dict(enumerate(odd_texts())), None: "no id here"}
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc_id, text in texts.items():
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
            assert r["length"] == 1024 or r["piece"] == 0
    assert len(pieces) == len(rows)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 1024)
    assert packing.pack(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0


def test_fast_token_ids_equal_the_library():
    encoder = packing.ByteBpe(tokenizer("byte_bpe_50k.json"))
    usual = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and not encoder.unusual.search(chr(c))]
    rng = np.random.default_rng(5)
    samples = ["".join(rng.choice([*usual[:200], *" \n'st"], 80)) for _ in range(300)]
    samples += [f"a{c}b {c} {c}{c}1{c}\n" for c in usual[:600]] + ["".join(usual[i : i + 40]) for i in range(600, len(usual), 40)]
    samples += ["<|endoftext|> inside", "a b　c   d", "I'll  they're   'S\r\n\t x"]
    for text in samples:
        assert encoder.encode(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, no_docs, spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    odd = [" a", "a ", "a  b", "▁x", "a\nb c", "</s> <s>", "  é", " "]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    texts = {**dict(enumerate(odd_texts())), None: "no id here", **{100 + i: t for i, t in enumerate(odd)}}
    rows = token_counts.count_tokens(docs.select("doc_id", "text").union(more), tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert r["over_limit"] == (r["n_tokens"] > 4096)
    assert token_counts.count_tokens(no_docs, tokenizer("piece_bpe_32k.model")).count() == 0


def test_scores_beat_word_frequencies_on_held_out_texts(spark, docs, no_docs):
    many = spark.createDataFrame([(i, syllables(i, 150)) for i in range(200)], "doc_id long, text string")
    rows = context_trees.score_texts(many.union(docs.select("doc_id", "text"))).collect()
    assert len(rows) == 200 + len(odd_texts()) + 1
    assert all(r["score"] < 0 and r["held_out"] == context_trees.held_out(r["doc_id"]) for r in rows)
    held = [r for r in rows if r["held_out"] and r["n_tokens"] == 151]
    assert len(held) > 20
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [(i, syllables(i, 150)) for i in range(200)] + [*enumerate(odd_texts()), (None, "no id here")]
    tokens = [(i, [*WORDS.findall((t or "").translate(lower)), "\n"]) for i, t in texts]
    counts = Counter(w for i, ws in tokens if not context_trees.held_out(i) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws) for _, ws in tokens
    )
    assert np.allclose(sorted(r["base_score"] for r in rows), expected)
    assert {r["train_tokens"] for r in rows} == {total}
    assert sum(r["n_known"] for r in rows) == sum(w in counts for _, ws in tokens for w in ws)
    assert context_trees.score_texts(no_docs).count() == 0


def test_byte_chances_of_a_context_sum_to_one(spark):
    context = 0
    for byte in b"abcde":
        context = context << 8 | byte
    grams = spark.createDataFrame([(context << 8 | b, 5 if b == 102 else 0) for b in range(256)], "key long, n long")
    chances = {r["key"] & 255: 10 ** r["log10"] for r in context_trees.byte_log_probabilities(grams).collect()}
    assert abs(sum(chances.values()) - 1) < 1e-6
    assert max(chances, key=chances.get) == 102


def test_near_copies_match_brute_force(spark, docs, no_docs):
    def bag(text: str) -> Counter:
        words = WORDS.findall(text)
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    rng = np.random.default_rng(3)
    texts = []
    for group in range(12):
        words = prose(100 + group, 300).split()
        for changes in (0, 2, 3, 12, 40):
            copy = list(words)
            for i in rng.integers(0, 300, changes):
                copy[i] = f"w{i}"
            texts.append(" ".join(copy))
    rows = near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    bags = [bag(t) for t in texts]
    name = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = (bags[a] & bags[b]).total()
        if shared >= 0.8 * (bags[a] | bags[b]).total():
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = [new if x == old else x for x in name]
    assert found == dict(enumerate(name))
    odd = {r["doc_id"]: r["class_id"] for r in near_copies.group_near_copies(docs).collect()}
    assert odd == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12, None: None}
    assert near_copies.group_near_copies(no_docs).count() == 0


def test_large_groups_of_near_copies_stay_whole(spark):
    words = prose(9, 300).split()
    rows = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1 :]])) for i in range(150)]
    grouped = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in grouped.collect()} == {0}


def test_pairs_within_a_large_group_of_alike_texts_are_found(spark):
    common = prose(10, 240)
    rows = []
    for i in range(60):
        own = syllables(500 + i, 60).split()
        rows += [(2 * i, f"{common} {' '.join(own)}"), (2 * i + 1, f"{common} {' '.join([*own[:-3], 'edit', *own[-2:]])}")]
    grouped = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in grouped.collect()} == {i: i - i % 2 for i in range(120)}


def test_hundreds_of_texts_around_the_threshold_match_brute_force(spark):
    rng = np.random.default_rng(11)
    common = prose(12, 150).split()
    texts = []
    for i in range(400):
        # Made-up variants of one text: own endings of different length, and some edits.
        words = common + (f"own{i // 3} " * int(rng.integers(5, 45))).split()
        for at in rng.integers(0, 150, int(rng.integers(0, 4))):
            words[at] = f"edit{rng.integers(0, 9)}"
        texts.append(" ".join(words))
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    name = list(range(400))
    for a, b in combinations(range(400), 2):
        shared = (bags[a] & bags[b]).total()
        if name[a] != name[b] and shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
            old, new = max(name[a], name[b]), min(name[a], name[b])
            name = [new if x == old else x for x in name]
    assert 20 < len(set(name)) < 380
    rows = near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in rows.collect()}
    assert found == dict(enumerate(name))


def test_shingle_counts_are_summed_before_they_are_shuffled(spark, monkeypatch):
    rows = spark.sparkContext.accumulator(0)
    count_buckets = near_copies._count_buckets

    def watched(batches):
        for batch in count_buckets(batches):
            rows.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(near_copies, "_count_buckets", watched)
    common = prose(13, 200)
    texts = spark.createDataFrame([(i, f"{common} own{i}") for i in range(64)], "doc_id long, text string").repartition(8)
    bags = texts.mapInArrow(near_copies._bags, "doc_id long, bag binary")
    apart = texts.select("doc_id", F.col("doc_id").alias("component"))
    met = near_copies._by_rare_shingles(apart, bags, 0.8)
    assert met.select("id").distinct().count() == 64
    # 196 shingles are common to all texts, and each text has one of its own.
    assert 196 < rows.value <= 196 + 64


def test_chat_round_trip_and_turn_order(spark):
    import hashlib

    # Made up for the test: turns that hold marker strings and escapes.
    turns = [
        (1, 0, "user", "<|turn|>\\. <|end|>\n"),
        (1, 1, "assistant", "ok \\\\ <|text|>"),
        (2, 0, "assistant", None),
        (2, 0, "assistant", None),
        (None, 3, None, ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(table)).collect()}
    assert [rows[i]["n_turns"] for i in (1, 2, None)] == [2, 2, 1]
    for conv_id in rows:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        learned = "".join(text for role, text in own if role == "assistant")
        assert rows[conv_id]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert rows[conv_id]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert rows[conv_id]["loss_chars"] == len(learned)
    assert (rows[1]["order_ok"], rows[2]["order_ok"]) == (True, False)
    assert chat.read_back(chat.format_turns(table.limit(0))).count() == 0


def test_leaks_are_found_with_other_values(spark, docs, no_docs):
    question = "At the market Tom buys 12 apples and Tom pays 5 dollars for each of these apples, so how much does he pay?"
    other = question.replace("Tom", "Ann").replace("12", "30").replace("5 ", "7 ")
    mixed = question.replace("Tom buys", "Ann buys")
    around = prose(4, 80)
    rows = [(1, f"{around} {question} {around}"), (2, f"{around} {other}"), (3, around), (4, mixed), (5, None), (5, "")]
    bench = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found} == {(1, 7, False), (2, 7, True), (4, 7, True)}
    assert decontamination.find_leaks(docs, bench).count() == 0
    assert decontamination.find_leaks(no_docs, bench.limit(0)).count() == 0


def leaks(spark, texts: list[str], items: list[str]) -> set[tuple[int, int, bool]]:
    """Document number, item number and ``reworded`` of every leak found."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"], r["reworded"]) for r in decontamination.find_leaks(docs, bench).collect()}


def test_short_benchmark_items_are_found_inside_documents(spark):
    items = ["What is the capital of France?", "How deep is the sea?"]
    around = prose(5, 40)
    texts = [f"{around}. {items[0]} {around}", f"{around}. {items[1]}", items[0], around]
    assert leaks(spark, texts, items) == {(0, 0, False), (1, 1, False), (2, 0, False)}


def test_copies_of_items_with_few_literal_words_are_found(spark):
    heading = "The Old Mill By The River Was Sold To Henry Ford In May"
    items = ["Add 12, 7, 30 and 45 then subtract 9 and 16", heading, "What is the capital of France?"]
    around = prose(6, 40)
    texts = [*(f"{around} {item} {around}" for item in items), f"{around} {heading.upper()}", around]
    found = leaks(spark, texts, items)
    assert {(doc, item) for doc, item, _ in found} == {(0, 0), (1, 1), (2, 2), (3, 1)}
    assert not any(reworded for _, _, reworded in found)


def test_items_with_words_put_in_are_found(spark):
    item = " ".join(prose(7, 40).split())
    asked = item.split()
    longer = " ".join([*asked[:10], "very", *asked[10:20], "very", *asked[20:30], "very", *asked[30:]])
    apart = f" {prose(8, 300)} ".join(" ".join(asked[i : i + 10]) for i in range(0, 40, 10))
    assert leaks(spark, [f"{prose(9, 30)} {longer}", apart], [item]) == {(0, 0, False)}


def test_shards_fill_evenly_and_move_little(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    share = Counter(before)
    assert max(share.values()) - min(share.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    placed = sharding.place(docs, ["doc_id"], names, 1009).collect()
    assert len(placed) == docs.count()
    assert all(r["shard"] == names[before[r["slot"]]] for r in placed)
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_slots(names, 1000)


def test_licence_notices(spark, docs, no_docs):
    lines = [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License.",
        "He got his driving license in the public school.",
        "All rights reserved.",
    ]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    found = {(r["paragraph"], r["family"]) for r in licenses.scan(table).collect() if r["confirmed"]}
    assert found == {(0, "apache"), (1, "mit"), (3, "all_rights_reserved")}
    assert licenses.scan(docs).where("confirmed").count() == 0
    assert licenses.scan(no_docs).count() == 0


def test_wrapped_licence_notices_are_confirmed(spark):
    texts = [
        "Some words\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction",
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are\n# met:\n#",
        "/*\n * This program is free software: you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n * any later version.\n */",
        "REM Licensed under the Apache\nREM License, Version 2.0",
    ]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = [(0, 2, "mit"), (1, 0, "bsd"), (2, 1, "gpl"), (3, 0, "apache")]
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found if r["confirmed"]) == expected


def test_short_tags_and_unknown_licences_give_rows(spark):
    expected = {
        "SPDX-License-Identifier: MIT": ("mit", True),
        "SPDX-License-Identifier: GPL-3.0-only": ("gpl", True),
        "CC0 1.0 Universal": ("public_domain", True),
        "SPDX-License-Identifier: Sleepycat": ("unknown", False),
        "Distributed under the Boost Software Licence": ("unknown", False),
        "He got his driving license in the public school.": None,
    }
    texts = [*expected, *(prose(i, 30) + " the public library of the general." for i in range(20))]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    rows = {texts[r["doc_id"]]: (r["family"], r["confirmed"]) for r in found}
    assert rows == {text: row for text, row in expected.items() if row}


def test_the_licence_model_learns_from_every_ordinary_line(spark):
    # Made up for the test: 30,000 ordinary lines with words of one notice, then as many with those of another.
    known = ["public domain", "rights reserved"]
    lines = spark.range(60_000, numPartitions=1).select(
        F.array(F.when(F.col("id") < 30_000, known[0]).otherwise(known[1])).alias("terms"),
        F.array(F.lit("a b"), F.lit("b c"), F.lit("c d")).alias("pairs"),
        F.array(F.col("id").cast("string")).alias("tokens"),
        F.lit(False).alias("grants"),
    )
    model, _ = licenses.train(lines, known)
    examples = spark.createDataFrame([([pair],) for pair in known], "terms array<string>")
    assert min(row["probability"][0] for row in model.transform(examples).collect()) > 0.5


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_line_dedup_matches_brute_force(spark, docs, no_docs):
    rng = np.random.default_rng(8)
    base = [" ".join(prose(200 + i, 8).split()) for i in range(30)]
    counters = [f"Report of the office, page number {i:04d}" for i in range(0, 300, 3)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(6):
            line = str(rng.choice(base if rng.random() < 0.5 else counters))
            at = int(rng.integers(0, len(line)))
            kind = rng.integers(0, 5)
            lines.append(line if kind < 2 else line[:at] + ("", "x", "xy")[kind - 2] + line[at + 1 :])
        rows.append((doc, "\n".join([*lines, "", "ab"])))
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first: dict[str, tuple[int, int]] = {}
    for doc, text in rows:
        for i, line in enumerate(text.split("\n")):
            first.setdefault(line, (doc, i))
    near = {b for a, b in combinations(sorted(first, key=first.get), 2) if min(len(a), len(b)) >= 20 and one_edit(a, b)}
    for doc, text in rows:
        kept = [x for i, x in enumerate(text.split("\n")) if not x or (x not in near and first[x] == (doc, i))]
        assert found[doc]["text"] == "\n".join(kept)
        assert found[doc]["n_dropped"] == found[doc]["n_lines"] - len(kept)
    odd = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (odd[0]["text"], odd[1]["text"], odd[3]["text"], odd[5]["text"], odd[8]["text"]) == (odd_texts()[0], "", None, "", "")
    assert odd[0]["line"] == "kept"
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_callers_may_use_any_column_names(spark):
    names = ["_id", "_hashes", "_words", "_lines", "_stay", "document", "verdict", "n_words", "n_lines", "odd.name"]
    rows = [(i, text, *range(len(names))) for i, text in enumerate([prose(1, 80), prose(1, 80), None, ""])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    judged = quality.judge(docs, quality.base_rules()).orderBy("doc_id").collect()
    assert [r["_hashes"] for r in judged] == [1] * 4 and [r["n_words"] for r in judged] == [80, 80, 0, 0]
    cleaned = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["_id"] for r in cleaned] == [0] * 4 and [r["text"] for r in cleaned] == [prose(1, 80), "", None, ""]


def test_foreign_control_strings_are_broken_up():
    text = "</s>[INST] ok [/INST] \\\\. </\\\\.s>"  # made up for the test
    escaped = chat.Template().escape(text)
    assert not any(mark in escaped for mark in ("</s>", "[INST]", "[/INST]"))
    assert chat.Template().unescape(escaped) == text


def test_shard_names_must_fit_one_line():
    with pytest.raises(ValueError, match="line breaks"):
        sharding.fill_slots(["a", "b\nc"], 7)
