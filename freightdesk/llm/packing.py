"""Packing: fill fixed-length token sequences from documents with little padding.

Documents are tokenized and cut into pieces of at most one sequence. Packing then works on
the histogram of piece lengths alone (shortest-pack-first): lengths are placed from the
longest to the shortest, each onto the open packs with the fewest tokens that still have
room, where "a pack" is a pattern of lengths with a count. The number of steps depends on the
number of lengths, not of documents. Every piece then finds its place by its rank among the
pieces of its length, so nothing but the histogram is ever gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .spaced_words import tokenizer_words
from .words import in_small_batches

END_OF_TEXT = 1


def token_pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, part, place) for pieces of each document.

    The ids of a document are its text's ids and the end-of-text id. ``part`` and ``place``
    number the pieces within a task. A null text is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = tokenizer_words(tokenizer), ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
        for batch in batches:
            out: dict[str, list] = {name: [] for name in names}
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")),
                                strict=True):
                ids = np.append(ids, END_OF_TEXT).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    for name, value in zip(names, (doc, start, len(piece), zlib.crc32(piece), len(ids)),
                                           strict=True):
                        out[name].append(value)
            yield pa.record_batch([pa.array(v, pa.int64()) for v in out.values()], names=list(names))

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
            .select("*", F.spark_partition_id().alias("part"),
                    F.monotonically_increasing_id().alias("place")))


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """(number of packs, lengths in each) that hold ``counts`` pieces of each length.

    Each length goes to the packs with the most room left that it fits in, and opens new
    packs when there are none.
    """
    open_packs: dict[int, list[list]] = {}  # room left -> [number, lengths]
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = max((r for r in open_packs if r >= size), default=None)
            if room is None:
                number, lengths = left, []
            else:
                number, lengths = open_packs[room].pop()
                if not open_packs[room]:
                    del open_packs[room]
                if number > left:
                    open_packs.setdefault(room, []).append([number - left, lengths])
                    number = left
            # Equal pieces fill a pack together as long as there are enough for each.
            room = length if room is None else room
            each = 1
            if not lengths:
                each = max(1, min(room // size, left)) if room // size > 1 and left >= room // size else 1
                number = max(1, left // each)
            open_packs.setdefault(room - each * size, []).append([number, lengths + [size] * each])
            left -= number * each
    return [(number, lengths) for packs in open_packs.values() for number, lengths in packs]


def _places(packs: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each slot of each pattern."""
    used: dict[int, int] = {}
    places, sequence = [], 0
    for number, lengths in packs:
        offset = 0
        for size in lengths:
            first = used.get(size, 0)
            places.append((size, first, first + number, sequence, offset))
            used[size] = first + number
            offset += size
        sequence += number
    return places


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset per piece.

    ``docs`` needs doc_id and text; other columns are ignored. Every row is packed, rows
    with null or repeated ids too; a null or empty text is its end-of-text id alone.
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, length), "pieces")
    counts = pieces.groupBy("part", "length").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    spark = docs.sparkSession
    packs = pack_histogram(histogram, length)
    places = spark.createDataFrame(
        _places(packs) or [(0, 0, 0, 0, 0)],
        "size long, first_rank long, end_rank long, first_sequence long, offset long")
    # Rank among the pieces of a length: those of earlier parts, then the order within the part.
    before = (counts.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .select("part", "length", F.coalesce("before", F.lit(0)).alias("before")))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("part", "length").orderBy("place")) - 1)
        .join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before")))
    # At most a few slots per pack pattern, and there are at most as many patterns as steps
    # over the lengths up to ``length``: the table is small however many documents there are.
    slots = (places.groupBy("size").agg(F.sort_array(F.collect_list(F.struct(
        "first_rank", "end_rank", "first_sequence", "offset"))).alias("slots")))
    slot = F.filter("slots", lambda s: (s.first_rank <= F.col("rank")) & (F.col("rank") < s.end_rank))[0]
    return (ranked.join(F.broadcast(slots), F.col("length") == F.col("size")).withColumn("slot", slot)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("slot.first_sequence") + F.col("rank") - F.col("slot.first_rank"))
                    .alias("sequence_id"), F.col("slot.offset").alias("offset")))
