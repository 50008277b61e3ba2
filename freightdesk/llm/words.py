"""Words of whole texts as numpy arrays, for operators that count or compare words.

Texts come as Arrow string columns. They are handled in slices of a quarter megabyte, so
memory follows the slice (or the one longest text), not the batch. A word is a run of
bytes other than ASCII white space; since every byte of a multi-byte UTF-8 character is
above 0x7F, words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
#: Most rows and bytes that Spark sends to a Python worker at once.
BATCH_ROWS, BATCH_BYTES = "1000", "4m"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Random weights per byte and the base of the polynomial that hashes a span of bytes.
_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to send rows to Python in batches of a few megabytes.

    Spark's default of 10,000 rows is tens of megabytes of text, held several times over by
    every task. The setting stays, since Spark reads it when a result is computed.
    """
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) for runs of texts of about ``limit`` bytes.

    A null text is empty. ``bounds`` has one more entry than the run has rows.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; no word crosses from one text to the next."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = word[heads], word[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHTS[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words in order; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + hashes[k:k + n])
    return out


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted set of a text's word windows; a shorter text is one window as a whole."""
    if not len(hashes):
        return hashes
    found = np.sort(windows(hashes, min(width, len(hashes))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
