"""Document quality from a byte-level convolutional network.

The network reads UTF-8 bytes. A document is cut into overlapping chunks that together cover all
of it, learned filters slide over every chunk, and each filter keeps its strongest response per
chunk. The mean and the maximum of these responses over the chunks are combined into one
probability. Fitting needs a few thousand labelled texts and runs on the driver; scoring is one
pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import LabelledTexts, labelled_texts

WIDTH = 8        # bytes a filter sees
STRIDE = 4       # bytes between two positions of a filter
POSITIONS = 256  # positions in a chunk
FILTERS = 16
CHUNK = STRIDE * (POSITIONS - 1) + WIDTH
STEP = STRIDE * POSITIONS
BLOCK = 256      # chunks convolved at once, which bounds memory


@dataclass
class ByteConvNet:
    """``filters[k, b]`` is what byte ``b`` at offset ``k`` adds to each filter's response."""

    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    offset: float

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document ``data[start:end]``."""
        if not len(starts):
            return np.zeros(0)
        chunks, ends, first = _chunks(starts, ends)
        peaks = np.concatenate([
            self._respond(_bytes(data, chunks[i:i + BLOCK], ends[i:i + BLOCK])).max(axis=1)
            for i in range(0, len(chunks), BLOCK)])
        return 1 / (1 + np.exp(-np.clip(self._logits(_pooled(peaks, first)), -30, 30)))

    def _respond(self, chunks: np.ndarray) -> np.ndarray:
        """Responses by chunk, position and filter."""
        total = self.filters[0][chunks[:, 0:STEP:STRIDE]]
        for k in range(1, WIDTH):
            total += self.filters[k][chunks[:, k:k + STEP - STRIDE + 1:STRIDE]]
        return total

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled + self.bias) @ self.combine + self.offset


def _chunks(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each chunk, end of its document, and each document's first chunk.

    Chunks overlap by ``CHUNK - STEP`` bytes, so every filter position lies in one of them. An
    empty document has one chunk without bytes.
    """
    counts = np.maximum(1, -(-(ends - starts) // STEP))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    owner = np.repeat(np.arange(len(starts)), counts)
    return starts[owner] + (np.arange(len(owner)) - first[owner]) * STEP, ends[owner], first


def _bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The chunks' bytes, zero beyond the end of a document."""
    at = starts[:, None] + np.arange(CHUNK)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0)


def _pooled(peaks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum of the chunks' peaks per document."""
    counts = np.diff(np.append(first, len(peaks)))[:, None]
    return np.hstack([np.add.reduceat(peaks, first) / counts, np.maximum.reduceat(peaks, first)])


def fit(sample: LabelledTexts, epochs: int = 12, batch: int = 64, rate: float = 0.01,
        seed: int = 7) -> ByteConvNet:
    """Fit the network with Adam on weighted log loss.

    Without both classes in the sample every document gets the share of label 1 (0.5 if there
    are no labels at all).
    """
    rng = np.random.default_rng(seed)
    share = np.average(sample.labels, weights=sample.weights) if len(sample.labels) else 0.5
    share = float(np.clip(share, 1e-3, 1 - 1e-3))
    net = ByteConvNet(rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(2 * FILTERS, np.float32),
                      np.zeros(2 * FILTERS, np.float32), np.log(share / (1 - share)))
    if len(np.unique(sample.labels)) < 2:
        return net
    net.combine = rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
    raw = [t.encode("utf-8", "replace") for t in sample.texts]
    data = np.frombuffer(b"".join(raw) + b"\0", np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    starts = ends - [len(r) for r in raw]
    params = {"filters": net.filters, "bias": net.bias, "combine": net.combine}
    moments = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in params.items()}
    step, total = 0, epochs * -(-len(raw) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(raw))
        for i in range(0, len(order), batch):
            pick = order[i:i + batch]
            grads, offset = _gradients(net, data, starts[pick], ends[pick], sample.labels[pick],
                                       sample.weights[pick])
            step += 1
            now = rate * (1 - step / (total + 1))
            net.offset -= now * offset
            for name, p in params.items():
                m, v = moments[name]
                m += 0.1 * (grads[name] - m)
                v += 0.001 * (grads[name] ** 2 - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _gradients(net: ByteConvNet, data, starts, ends, labels, weights):
    """Gradients of the mean log loss; a maximum passes its gradient to the winner alone."""
    at, limits, first = _chunks(starts, ends)
    chunks = _bytes(data, at, limits)
    peaks = np.empty((len(chunks), FILTERS), np.float32)
    winners = np.empty((len(chunks), FILTERS), np.int64)
    for i in range(0, len(chunks), BLOCK):
        responses = net._respond(chunks[i:i + BLOCK])
        winners[i:i + BLOCK] = responses.argmax(axis=1)
        peaks[i:i + BLOCK] = responses.max(axis=1)
    pooled = _pooled(peaks, first)
    hidden = np.tanh(pooled + net.bias)
    logits = np.clip(hidden @ net.combine + net.offset, -30, 30)
    error = ((1 / (1 + np.exp(-logits)) - labels) * weights / len(labels)).astype(np.float32)
    inner = error[:, None] * net.combine * (1 - hidden ** 2)
    counts = np.diff(np.append(first, len(peaks)))
    owner = np.repeat(np.arange(len(starts)), counts)
    to_peaks = inner[owner, :FILTERS] / counts[owner, None]
    to_peaks += inner[owner, FILTERS:] * (peaks == pooled[owner, FILTERS:])
    grad = 1e-5 * net.filters
    columns = np.broadcast_to(np.arange(FILTERS), winners.shape)
    rows = np.arange(len(chunks))[:, None]
    for k in range(WIDTH):
        np.add.at(grad[k], (chunks[rows, winners * STRIDE + k], columns), to_peaks)
    return ({"filters": grad, "bias": inner.sum(axis=0), "combine": hidden.T @ error},
            float(error.sum()))


def quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000,
                  max_bytes: int = 32768) -> ByteConvNet:
    """Fit on at most ``per_class`` labelled texts of each class of ``labels.quality``."""
    return fit(labelled_texts(docs, labels, "quality", per_class, max_bytes))


def quality_score(net: ByteConvNet, text: Column | str) -> Column:
    """Probability between 0 and 1 that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = utf8(texts)
            yield pa.array(net.score(data, offsets[:-1], offsets[1:]).astype(np.float64))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array without nulls (a zero byte added), and offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return np.append(data[offsets[0]:offsets[-1]], np.uint8(0)), offsets - offsets[0]
