"""A small convolutional network over bytes that tells good texts from bad ones.

Learned filters look at eight bytes at a time, everywhere in the text.  Each
chunk of 512 positions, overlapping the next by half, keeps the strongest
answer of every filter; their average over all chunks of the text feeds one
logistic unit.  The score is the probability that a text is good.  Whole texts
are scored, in slabs of bounded size, however long they are.

A filter is a table with a weight for every byte at every place in its window,
which is what a convolution over one-hot bytes amounts to; applying it takes
look-ups instead of multiplications.

Training takes at most ``TRAINING_ROWS`` labelled texts, chosen by a hash of
their id, and at most ``TRAINING_CHUNKS`` chunks of each, evenly spread.  They
fit one task, and the result is the same on every run.

Null and empty texts are scored as a single zero byte.  Repeated rows are
scored alike.  Without any label every score is 0.5.  Only ``doc_id``, ``text``
and ``quality`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
FILTERS = 16
CHUNK = 512
STRIDE = CHUNK // 2

TRAINING_ROWS = 10_000
TRAINING_CHUNKS = 6

# Texts seen in training, counting those seen again: three rounds, and more when there are few texts.
TEXTS_SEEN = 8_000
ROUNDS = (3, 20)
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.01

# Strides whose answers are held at once.
SLAB = 128


@dataclass
class Network:
    """Filters ``(WINDOW, 256, FILTERS)`` with their bias, and the weights and bias of the last unit."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    last_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, self.last_bias]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """The probability of being good, from each text's average answers."""
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.last_bias[0])))


def new_network(rng: np.random.Generator) -> Network:
    filters = rng.normal(0, 0.1, (WINDOW, 256, FILTERS)).astype(np.float32)
    weights = rng.normal(0, 0.1, FILTERS).astype(np.float32)
    return Network(filters, np.zeros(FILTERS, np.float32), weights, np.zeros(1, np.float32))


def training_chunks(text: str | None) -> tuple[list[bytes], list[int]]:
    """Chunks spread over a text, padded with zeros, and the number of positions in each."""
    content = (text or "").encode("utf-8", "replace") or b"\0"
    n = max(-(-len(content) // STRIDE) - 1, 1)
    picked = np.unique(np.linspace(0, n - 1, min(n, TRAINING_CHUNKS)).astype(int)) * STRIDE
    chunks = [content[start : start + CHUNK + WINDOW - 1].ljust(CHUNK + WINDOW - 1, b"\0") for start in picked]
    return chunks, [min(CHUNK, len(content) - int(start)) for start in picked]


def train(texts: list[tuple[list[bytes], list[int]]], good: list[int]) -> Network:
    """Fit a network to the chunks of labelled texts, by stochastic gradient descent with adaptive steps."""
    rng = np.random.default_rng(0)
    network = new_network(rng)
    if not texts:
        return Network(*[np.zeros_like(a) for a in network.arrays()])
    count = np.array([len(sizes) for _, sizes in texts])
    ends = np.cumsum(count)
    chunks = np.frombuffer(b"".join(c for text, _ in texts for c in text), np.uint8).reshape(-1, CHUNK + WINDOW - 1)
    sizes = np.concatenate([sizes for _, sizes in texts])
    labels = np.array(good, np.float32)
    rounds = int(np.clip(TEXTS_SEEN // len(texts), *ROUNDS))
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in network.arrays()]
    steps = [
        order[i : i + TEXTS_PER_STEP]
        for order in (rng.permutation(len(texts)) for _ in range(rounds))
        for i in range(0, len(texts), TEXTS_PER_STEP)
    ]
    for step, docs in enumerate(steps, 1):
        rate = LEARNING_RATE * (1 + np.cos(np.pi * step / len(steps))) / 2
        for array, gradient, (mean, square) in zip(
            network.arrays(), _gradients(network, chunks, sizes, ends, count, docs, labels[docs]), moments
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            array -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _gradients(
    network: Network,
    chunks: np.ndarray,
    sizes: np.ndarray,
    ends: np.ndarray,
    count: np.ndarray,
    docs: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """How the log loss of some texts changes with each of the network's arrays."""
    rows = np.concatenate([np.arange(ends[d] - count[d], ends[d]) for d in docs])
    n = count[docs]
    seen = chunks[rows]
    answers = sum(network.filters[w][seen[:, w : w + CHUNK]] for w in range(WINDOW))
    answers[np.arange(CHUNK) >= sizes[rows][:, None]] = -np.inf
    best = answers.argmax(axis=1)
    strongest = np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + network.bias
    kept = np.maximum(strongest, 0)
    pooled = np.add.reduceat(kept, np.cumsum(n) - n, axis=0) / n[:, None]
    error = (network.score(pooled) - labels) / len(docs)
    to_answers = np.repeat(error / n, n)[:, None] * network.weights * (strongest > 0)
    # Only the window with the strongest answer of each filter has a part in the result.
    windows = seen[np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(WINDOW)]
    to_filters = np.zeros_like(network.filters)
    np.add.at(to_filters, (np.arange(WINDOW), windows, np.arange(FILTERS)[:, None]), to_answers[:, :, None])
    return [to_filters, to_answers.sum(axis=0), error @ pooled, error.sum(keepdims=True)]


class Scorer:
    """Applies a network to whole texts; two neighbouring bytes share one look-up."""

    def __init__(self, network: Network):
        self.network = network
        f = network.filters
        self.pairs = [(f[w][:, None] + f[w + 1]).reshape(65536, FILTERS) for w in range(0, WINDOW, 2)]

    def strides(self, content: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter from each start up to the next; the last start ends the rest."""
        found = np.empty((len(starts) - 1, FILTERS), np.float32)
        for i in range(0, len(found), SLAB):
            bounds = starts[i : i + SLAB + 1]
            low, high = bounds[0], bounds[-1]
            part = content[low : high + WINDOW - 1].astype(np.intp)
            pairs = part[:-1] * 256 + part[1:]
            answers = self.pairs[0][pairs[: high - low]]
            for k in range(1, WINDOW // 2):
                answers += self.pairs[k][pairs[2 * k : 2 * k + high - low]]
            found[i : i + SLAB] = np.maximum.reduceat(answers, bounds[:-1] - low, axis=0)
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of every text."""
        if not texts:
            return np.empty(0)
        gap = b"\0" * (WINDOW - 1)
        contents = [(text or "").encode("utf-8", "replace") or b"\0" for text in texts]
        size = np.array([len(content) for content in contents])
        begin = np.cumsum(size + len(gap)) - size - len(gap)
        # Each text has its strides and then one stretch of padding, which is left out again.
        n = -(-size // STRIDE)
        first = np.cumsum(n + 1) - n - 1
        within = np.arange(int((n + 1).sum())) - np.repeat(first, n + 1)
        starts = np.repeat(begin, n + 1) + np.minimum(within * STRIDE, np.repeat(size, n + 1))
        content = np.frombuffer(gap.join(contents) + 2 * gap, np.uint8)
        strongest = self.strides(content, np.append(starts, begin[-1] + size[-1] + len(gap)))
        # A chunk is two strides; a text of a single stride is one chunk.
        following = np.maximum(strongest, np.append(strongest[1:], strongest[-1:], axis=0))
        following[first[n == 1]] = strongest[first[n == 1]]
        n_chunks = np.maximum(n - 1, 1)
        chunk = within < np.repeat(n_chunks, n + 1)
        kept = np.maximum(following[chunk] + self.network.bias, 0)
        pooled = np.add.reduceat(kept, np.cumsum(n_chunks) - n_chunks, axis=0) / n_chunks[:, None]
        return self.network.score(pooled)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Learn from ``labels`` (``doc_id, quality``) which texts are good; at most ``rows`` labels are used."""
    order = F.xxhash64("doc_id")
    sample = labels.select("doc_id", "quality").where("quality IS NOT NULL").orderBy(order, "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(order.alias("o"), "quality", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [training_chunks(text) for text in batch.column("text").to_pylist()]
            chunks, sizes = (pa.array([f[i] for f in found], pa.list_(t)) for i, t in enumerate((pa.binary(), pa.int64())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], chunks, sizes], ["o", "quality", "chunks", "sizes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        rows.sort()
        network = train([(chunks, sizes) for _, _, chunks, sizes in rows], [quality for _, quality, _, _ in rows])
        yield pa.RecordBatch.from_pydict({"array": [a.astype(np.float32).tobytes() for a in network.arrays()]})

    cuts = labelled.mapInArrow(cut, "o long, quality int, chunks array<binary>, sizes array<long>")
    learned = cuts.coalesce(1).mapInArrow(learn, "array binary").collect()
    shapes = [a.shape for a in new_network(np.random.default_rng(0)).arrays()]
    return Network(*[np.frombuffer(row["array"], np.float32).reshape(shape) for row, shape in zip(learned, shapes)])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` of every document: the probability that it is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for batch in batches:
            scores = pa.array(scorer.score(batch.column("text").to_pylist()).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")
