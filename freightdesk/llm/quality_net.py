"""Quality classifier: a small convolutional network over the bytes of a text, in numpy.

Every byte becomes a short learned vector, with one more input that marks bytes of a word
equal to the word before it. Learned filters slide over overlapping chunks from the first
byte to the last; each filter keeps its strongest answer anywhere in the text (max pooling)
and a last layer combines these into one probability. Nothing is cut off: a text of any
length gives the same few pooled numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import in_small_batches, span_hashes, text_slices, word_spans

WIDTH, STRIDE, DEPTH, FILTERS = 16, 8, 6, 16
#: Chunks filtered at a time.
BLOCK_CHUNKS = 1 << 14
#: Labelled texts used for fitting: so many of each label, none longer than this.
FIT_TEXTS, FIT_CHARS = 600, 20_000


@dataclass
class Net:
    embed: np.ndarray  # 256 x DEPTH - 1
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    #: Answer when there was nothing to learn from, or only one label.
    constant: float | None = None


def _repeated(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1 for each byte of a word that equals the word before it in the same text."""
    starts, ends, text = word_spans(data, bounds)
    hashes, mark = span_hashes(data, starts, ends), np.zeros(len(data) + 1, np.float32)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1
    mark[starts[again]] += 1
    mark[ends[again]] -= 1
    return np.cumsum(mark[:-1])


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each chunk, and the first chunk of each text; every text has one or more.

    The texts are laid out with ``WIDTH`` empty bytes after each, so a chunk never reaches
    into the next text.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-(sizes - WIDTH) // STRIDE) + 1)
    heads = np.concatenate(([0], np.cumsum(counts)))
    begin = bounds[:-1] + WIDTH * np.arange(len(sizes))
    within = np.arange(heads[-1]) - np.repeat(heads[:-1], counts)
    return np.repeat(begin, counts) + within * STRIDE, heads[:-1]


def _inputs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte values (0 in the gaps) and repeat marks of texts laid out with gaps."""
    at = np.arange(len(data)) + WIDTH * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    laid = np.zeros(len(data) + WIDTH * len(bounds), np.uint8)
    marks = np.zeros(len(laid), np.float32)
    laid[at], marks[at] = data, _repeated(data, bounds)
    return laid, marks


def _windows(net: Net, laid: np.ndarray, marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    rows = np.concatenate((net.embed[laid], marks[:, None]), axis=1)
    view = np.lib.stride_tricks.sliding_window_view(rows.reshape(-1), WIDTH * DEPTH)
    return view[first * DEPTH]


def _pooled(net: Net, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    laid, marks = _inputs(data, bounds)
    first, heads = _chunks(data, bounds)
    answers = np.concatenate([_windows(net, laid, marks, first[i:i + BLOCK_CHUNKS]) @ net.filters
                              for i in range(0, len(first), BLOCK_CHUNKS)])
    return np.maximum(np.maximum.reduceat(answers, heads, axis=0) + net.bias, 0)


def probabilities(net: Net, texts: pa.Array) -> np.ndarray:
    """The probability of the good label for each text; null counts as empty."""
    if net.constant is not None:
        return np.full(len(texts), net.constant)
    found = [_pooled(net, data, bounds) @ net.out + net.out_bias
             for _, _, data, bounds in text_slices(texts)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))) if found else np.zeros(0)


def fit(sample: list[tuple[int, str]], steps: int = 480, seed: int = 5) -> Net:
    """Fit by Adam on log loss, both labels weighing the same.

    The gradient of max pooling goes only to the chunk that answered strongest, so a step
    touches one chunk per text and filter.
    """
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    net = Net(draw(256, DEPTH - 1), draw(WIDTH * DEPTH, FILTERS) / 8, np.zeros(FILTERS, np.float32),
              draw(FILTERS) / 4, 0.0)
    labels = np.array([label for label, _ in sample], np.float32)
    if not len(labels) or labels.min() == labels.max():
        net.constant = float(labels.mean()) if len(labels) else 0.5
        return net
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    state = {k: [0.0, 0.0] for k in ("embed", "filters", "bias", "out", "out_bias")}
    step, epochs = 0, max(1, round(steps * 32 / len(sample)))
    for epoch in range(epochs):
        order = random.permutation(len(sample))
        for i in range(0, len(order), 32):
            batch = order[i:i + 32]
            texts = pa.array([sample[j][1] for j in batch], pa.large_string())
            _, _, data, bounds = next(text_slices(texts, 1 << 40))
            laid, marks = _inputs(data, bounds)
            first, heads = _chunks(data, bounds)
            answers = _windows(net, laid, marks, first) @ net.filters
            ends = [*heads[1:], len(first)]
            best = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(heads, ends, strict=True)])
            pooled = np.take_along_axis(answers, best, axis=0) + net.bias
            active = np.maximum(pooled, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ net.out + net.out_bias, -30, 30)))
            d = ((p - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = d[:, None] * net.out * (pooled > 0)
            seen = _windows(net, laid, marks, first[best.reshape(-1)]).reshape(*best.shape, -1)
            grads = {"out": active.T @ d, "out_bias": float(d.sum()), "bias": back.sum(0),
                     "filters": np.einsum("bf,bfk->kf", back, seen), "embed": np.zeros_like(net.embed)}
            inner = (back[:, :, None] * net.filters.T).reshape(*best.shape, WIDTH, DEPTH)[..., :-1]
            np.add.at(grads["embed"], laid[first[best][..., None] + np.arange(WIDTH)], inner)
            step += 1
            for k, g in grads.items():
                g = g + 1e-4 * getattr(net, k)
                m, v = state[k] = [0.9 * state[k][0] + 0.1 * g, 0.999 * state[k][1] + 0.001 * g * g]
                rate = 0.01 * (1 - epoch / epochs) / (1 - 0.9**step) * np.sqrt(1 - 0.999**step)
                setattr(net, k, getattr(net, k) - rate * m / (np.sqrt(v) + 1e-8))
    for k in ("embed", "filters", "bias", "out"):
        setattr(net, k, getattr(net, k).astype(np.float32))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS,
                chars: int = FIT_CHARS) -> Net:
    """Fit on a bounded sample of ``docs`` whose doc_id ``labels`` (doc_id, quality) marks."""
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    return fit(labelled_sample(docs, marked, "quality", texts, chars))


def score_quality(docs: DataFrame, net: Net, cutoff: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the cutoff on).

    A null text is scored as an empty one. Columns of these two names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(probabilities(held.value, pa.array(part, pa.large_string())))

    return (in_small_batches(docs).withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= cutoff).cast("int")))


def good_quality(docs: DataFrame, net: Net, cutoff: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the classifier takes for good ones, columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), net, cutoff)
    return scored.where("predicted = 1").select("row.*")
