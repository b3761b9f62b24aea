"""Score text quality with a small convolutional network over bytes.

Learned filters of ``WIDTH`` bytes slide over the whole text. A byte's symbol
also says whether its four bytes occurred shortly before, which shows repeated
words. The strongest response of each filter is taken over overlapping chunks of
``2 * BLOCK`` bytes. The largest and the mean chunk response of every filter are
combined into one probability.

Training needs a bounded sample of labelled texts and runs in plain numpy;
scoring runs in tasks over whole Arrow columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectlake.llm.text import text_slices

WIDTH, STRIDE, BLOCK, FILTERS = 8, 4, 256, 24
LONGEST_ECHO = 24
#: Zero bytes after each text, more than any look back, so that neighbours never mix.
GAP = 32
TRAINING_DOCS = 4_000
#: Small samples are gone through more often, until this many texts were seen.
MIN_TEXTS_SEEN = 40_000


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols of all texts laid out in whole blocks, first block of each text and the total)."""
    sizes = np.diff(offsets)
    blocks = np.concatenate([[0], np.cumsum(-(-(sizes + GAP) // BLOCK))])
    laid = np.zeros(blocks[-1] * BLOCK + WIDTH, np.uint16)
    laid[np.arange(len(data)) + np.repeat(blocks[:-1] * BLOCK - offsets[:-1], sizes)] = data
    four = laid[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= laid[k : len(laid) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    echo = np.zeros(len(four), bool)
    for lag in range(2, LONGEST_ECHO + 1):
        echo[lag:] |= four[lag:] == four[:-lag]
    laid[:-3] += np.uint16(256) * (echo & (four != 0))
    return laid, blocks


class ByteNetwork:
    """Weights of the network, with its forward pass and training."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.25, (WIDTH, 512, FILTERS)).astype(np.float32),
            "thresholds": np.zeros(FILTERS, np.float32),
            "combine": rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }

    def _responses(self, laid: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Filter responses (block, place in block, filter)."""
        n = int(blocks[-1]) * BLOCK
        out = np.zeros((n // STRIDE, FILTERS), np.float32)
        for k in range(WIDTH):
            out += self.weights["filters"][k][laid[k : n + k : STRIDE]]
        out[blocks[1:] * (BLOCK // STRIDE) - 1] = -np.inf  # this window reaches into the next text
        return out.reshape(-1, BLOCK // STRIDE, FILTERS)

    def _combine(self, best: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """(chunk features, their largest and mean per text, probabilities)."""
        last = np.zeros(len(best), bool)
        last[blocks[1:] - 1] = True
        after = np.where(last[:, None], best, np.roll(best, -1, axis=0))
        chunks = np.maximum(np.maximum(best, after) + self.weights["thresholds"], 0)
        largest = np.maximum.reduceat(chunks, blocks[:-1], axis=0)
        mean = np.add.reduceat(chunks, blocks[:-1], axis=0) / np.diff(blocks)[:, None]
        logit = np.concatenate([largest, mean], axis=1) @ self.weights["combine"] + self.weights["offset"]
        return after, chunks, largest, mean, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        laid, blocks = symbols(data, offsets)
        return self._combine(self._responses(laid, blocks).max(axis=1), blocks)[-1]

    def gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; only a chunk's strongest window passes any back to a filter."""
        laid, blocks = symbols(data, offsets)
        responses = self._responses(laid, blocks)
        place = responses.argmax(axis=1)
        best = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        after, chunks, largest, mean, p = self._combine(best, blocks)
        error = ((p - labels) / len(labels)).astype(np.float32)
        text = np.repeat(np.arange(len(labels)), np.diff(blocks))
        up, across = self.weights["combine"][:FILTERS], self.weights["combine"][FILTERS:]
        back = (chunks == largest[text]) * up + across / np.diff(blocks)[text][:, None]
        back = back * error[text][:, None] * (chunks > 0)
        block = np.arange(len(best))[:, None] + (after > best)
        window = (block * (BLOCK // STRIDE) + place[block, np.arange(FILTERS)]) * STRIDE
        size = 512 * FILTERS
        filters = [
            np.bincount((laid[window + k] * np.int64(FILTERS) + np.arange(FILTERS)).ravel(), back.ravel(), size)
            for k in range(WIDTH)
        ]
        return {
            "filters": np.stack(filters).reshape(WIDTH, 512, FILTERS),
            "thresholds": back.sum(axis=0),
            "combine": error @ np.concatenate([largest, mean], axis=1),
            "offset": error.sum(keepdims=True),
        }

    @classmethod
    def train(
        cls, texts: list[bytes], labels: list[int], epochs: int = 14, batch: int = 64, rate: float = 0.01
    ) -> ByteNetwork:
        """Fit with Adam; without texts the untrained network is returned."""
        if not texts:
            return cls()
        net, rng = cls(), np.random.default_rng(5)
        wanted = np.array(labels, np.float32)
        first = {k: np.zeros_like(v) for k, v in net.weights.items()}
        second = {k: np.zeros_like(v) for k, v in net.weights.items()}
        step = 0
        epochs = max(epochs, MIN_TEXTS_SEEN // max(1, len(texts)))
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for lo in range(0, len(texts), batch):
                some = order[lo : lo + batch]
                data = np.frombuffer(b"".join(texts[i] for i in some), np.uint8)
                offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])]).astype(np.int64)
                step += 1
                pace = rate * (1 - epoch / epochs)
                for name, grad in net.gradients(data, offsets, wanted[some]).items():
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad**2
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                    net.weights[name] = (net.weights[name] - pace * move).astype(np.float32)
        return net


def is_held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned: a quarter, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> ByteNetwork:
    """A network trained on at most ``limit`` labelled documents, picked by id hash, none of them held out.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1);
    rows without a label are ignored.
    """
    known = labels.where(F.col("quality").isNotNull() & ~is_held_out())
    some = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")  # at most ``limit`` rows
    found = sorted((r.doc_id, r.quality, (r.text or "").encode()) for r in rows.toLocalIterator())
    return ByteNetwork.train([text for *_, text in found], [quality for _, quality, _ in found])


def score_quality(docs: DataFrame, net: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs`` (doc_id, text; other columns are ignored).

    Every byte of a text counts. Null texts score as empty ones.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                ids = batch.column("doc_id").slice(row, len(offsets) - 1)
                scores = pa.array(net.score(data, offsets).astype(np.float64))
                yield pa.RecordBatch.from_arrays([ids, scores], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def keep_good(docs: DataFrame, net: ByteNetwork, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch):
                yield batch.slice(row, len(offsets) - 1).filter(pa.array(net.score(data, offsets) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
