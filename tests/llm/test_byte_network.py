"""The byte network: gradients, whole-text scoring and accuracy on texts not learned from."""

from __future__ import annotations

import numpy as np
import pytest

from airshed.llm import byte_network as bn

SCHEMA = "doc_id long, text string, score string, quality string"


def made_text(rng, good: bool) -> str:
    """Made-up prose; bad texts carry shouting or symbols somewhere."""
    words = ["".join(rng.choice(list("aeionrst"), rng.integers(2, 9))) for _ in range(rng.integers(20, 400))]
    if not good:
        at = rng.integers(0, len(words) // 2)
        spoil = (lambda w: w.upper() + "!!") if rng.random() < 0.5 else (lambda w: w + "$$$")
        words[at:] = map(spoil, words[at:])
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = np.random.default_rng(5)
    return [(i, made_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(900)]


@pytest.fixture(scope="module")
def network(spark, labelled):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t, _ in labelled], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled if i % 3], "doc_id long, quality int")
    return bn.fit(docs, labels)


def test_held_out_texts_are_told_apart(spark, labelled, network):
    held_out = {i: (t, q) for i, t, q in labelled if i % 3 == 0}
    docs = spark.createDataFrame([(i, t, None, None) for i, (t, _) in held_out.items()], SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in bn.score_quality(docs, network).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, (_, q) in held_out.items()]
    assert len(right) == 300 and np.mean(right) > 0.97


def test_scores_equal_a_direct_convolution_of_the_whole_text(network):
    rng = np.random.default_rng(6)
    long = " ".join(made_text(rng, k % 5 > 0) for k in range(60))
    texts = [None, "", "a", "ü" * 255, "b" * 256, "c" * 257, "d" * 512, "e" * 513, "f" * 768, made_text(rng, True), long]

    def direct(text):
        content = np.frombuffer((text or "").encode() or b"\0", np.uint8)
        padded = np.append(content, np.zeros(bn.WINDOW - 1, np.uint8))
        answers = np.stack([sum(network.filters[w][padded[i + w]] for w in range(bn.WINDOW)) for i in range(len(content))])
        starts = range(0, max(len(content) - bn.STRIDE, 1), bn.STRIDE)
        chunks = [np.maximum(answers[s : s + bn.CHUNK].max(axis=0) + network.bias, 0) for s in starts]
        return network.score(np.mean(chunks, axis=0))

    together = bn.Scorer(network).score(texts)
    assert np.allclose(together, [direct(t) for t in texts], atol=1e-5)
    assert np.allclose(together, [bn.Scorer(network).score([t])[0] for t in texts], atol=1e-5)


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(7)
    network = bn.new_network(rng)
    network = bn.Network(*[a.astype(np.float64) for a in network.arrays()])
    cut = [bn.training_chunks(made_text(rng, k % 2 > 0)) for k in range(6)]
    chunks = np.frombuffer(b"".join(c for text, _ in cut for c in text), np.uint8).reshape(-1, bn.CHUNK + bn.WINDOW - 1)
    sizes = np.concatenate([s for _, s in cut])
    count = np.array([len(s) for _, s in cut])
    labels, docs = np.array([0, 1, 0, 1, 0, 1]), np.arange(6)

    def loss():
        total = 0
        for i in docs:
            rows = range(count[:i].sum(), count[: i + 1].sum())
            kept = []
            for r in rows:
                answers = sum(network.filters[w][chunks[r][w : w + sizes[r]]] for w in range(bn.WINDOW))
                kept.append(np.maximum(answers.max(axis=0) + network.bias, 0))
            p = network.score(np.mean(kept, axis=0))
            total -= np.log(p if labels[i] else 1 - p) / len(docs)
        return total

    gradients = bn._gradients(network, chunks, sizes, np.cumsum(count), count, docs, labels)
    for array, gradient in zip(network.arrays(), gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        array[at] += 1e-5
        above = loss()
        array[at] -= 2e-5
        below = loss()
        array[at] += 1e-5
        assert gradient[at] == pytest.approx((above - below) / 2e-5, rel=1e-3)


def test_odd_tables(spark, labelled, network):
    docs = spark.createDataFrame([(1, None, "", ""), (1, None, "", ""), (None, "x", None, None)], SCHEMA)
    assert bn.score_quality(docs, network).count() == 3
    assert bn.score_quality(docs.limit(0), network).count() == 0
    no_labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r["score"] for r in bn.score_quality(docs, bn.fit(docs, no_labels)).collect()} == {0.5}
