"""Best-fit packing: fill token sequences one by one, each with the least slack possible.

Documents are packed whole; only those longer than a sequence are cut. Packing works on the
histogram of piece lengths (minimum bin slack): the next sequence takes the longest length left
and, by subset sums kept as the bits of one number, the lengths that fill the rest best. That
combination is taken out of the histogram as often as it holds. Every time at least one length
runs short, so the number of steps depends on the number of lengths, not of documents. A piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .spaced_words import tokenizer_words
from .words import in_small_batches

#: Ranks within a length are below this.
_RANKS = 1 << 48


def whole_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, nth) for the pieces of each document.

    The ids of a document are its text's ids and ``end_id``; a null text is empty. A document of
    more than ``length`` ids is cut so that all pieces but the first are full. ``nth`` numbers the
    pieces of equal length within a task's ``part``.
    """
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, seen, encoder = TaskContext.get().partitionId(), Counter(), tokenizer_words(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")),
                                strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length)
                    size = end - start
                    rows.append((doc, piece, start, size, zlib.crc32(ids[start:end]), part, seen[size]))
                    seen[size] += 1
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else
                                  [pa.array([], pa.int64())] * len(names), names=list(names))

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, ", ".join(f"{name} long" for name in names)))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, each at most as often as ``counts`` has it, whose sum comes closest to ``room``.

    Bit ``n`` of a number tells whether some of the lengths seen so far add up to ``n``. Long
    lengths come first, and the search ends once ``room`` can be filled, so short ones are kept for
    later sequences.
    """
    sums, steps = 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, copies = min(counts[size], room // size), 1
        while left and not sums >> room & 1:
            copies = min(copies, left)
            steps.append((size, copies, sums))
            sums |= (sums << size * copies) & ((2 << room) - 1)
            left, copies = left - copies, 2 * copies
    total, chosen = sums.bit_length() - 1, []
    for size, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [size] * copies
            total -= size * copies
    return chosen


def fill_sequences(counts: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) that hold ``counts`` pieces of each length."""
    left, found = {s: n for s, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *fullest({s: n for s, n in left.items() if n}, length - longest)]
        left[longest] += 1
        used = Counter(lengths)
        number = min(left[s] // n for s, n in used.items())
        found.append((number, lengths))
        for size, n in used.items():
            left[size] -= n * number
            if not left[size]:
                del left[size]
    return found


def _slots(sequences: list[tuple[int, list[int]]]) -> np.ndarray:
    """Sorted rows (length and first rank, first sequence, offset), each for a run of ranks.

    There are at most ``length`` slots a step and few thousand steps, however many documents.
    """
    used, rows, sequence = Counter(), [], 0
    for number, lengths in sequences:
        offset = 0
        for size in lengths:
            rows.append((size * _RANKS + used[size], sequence, offset))
            used[size] += number
            offset += size
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_tightly(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset per piece.

    ``docs`` needs doc_id and text; other columns are ignored. Every row is packed, rows with null
    or repeated ids too; a null or empty text is ``end_id`` alone. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """
    pieces = cut_lineage(whole_pieces(docs, tokenizer, length, end_id), "whole-pieces")
    counts = pieces.groupBy("part", "length").count()
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())  # at most ``length`` rows
    slots = _slots(fill_sequences(histogram, length))
    before = counts.select("part", "length", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("length").to_numpy() * _RANKS + batch.column("rank").to_numpy()
            first, sequence, offset = slots[np.searchsorted(slots[:, 0], wanted, "right") - 1].T
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + wanted - first), pa.array(offset)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece long, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long").withColumn("piece", F.col("piece").cast("int"))
