"""Byte-level BPE for a whole corpus: every distinct word is encoded once.

Documents are read in blocks. A block keeps, for each text, the positions of its words as
numbers into the block's own list of distinct words, and only that list is shuffled: words
meet their copies from other blocks, each distinct word is encoded once, and its ids go back
to the blocks that asked. There the texts are put together again by position. Text itself
never crosses the network, and a word that a third of all texts use travels once per block.

Decoding looks every id up in the table of token bytes, whose size is the vocabulary's.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spaced_words import is_usual, spaced_words
from .words import span_hashes, text_slices

#: Splits a text into the runs that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it, and what it never merges across: a run of white
#: space without its last character (whole at the end of a text), and a word with that character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]?[^{_SPACE}]+")
BLOCK_BYTES = 8 << 20
_BUCKETS_PER_TASK = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table for decoding: all tokens' bytes, where each id's begin, and how many it has."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sizes = np.array([len(t) for t in table])
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes, sizes


def _gather(flat: np.ndarray, heads: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``heads``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.arange(int(sizes.sum())) + np.repeat(heads - before, sizes)]


def decode(ids: np.ndarray, path: str) -> bytes:
    flat, heads, sizes = token_bytes(path)
    return _gather(flat, heads[ids], sizes[ids]).tobytes()


def _pieces(text: bytes) -> np.ndarray:
    """Where the words of a text with any white space begin, but for the first; and its end."""
    sizes = [len(piece.encode()) for piece in _PIECE.findall(text.decode())]
    return np.cumsum(sizes, dtype=np.int64)


def _words(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes], np.ndarray, np.ndarray]]:
    """Per block: first row, checksum, distinct words, and numbers and bounds of each text's words.

    Where white space comes in runs, all of a run but its last character is a word of its own.
    """
    for row, _, data, bounds in text_slices(texts, BLOCK_BYTES):
        raw, cuts = data.tobytes(), bounds.tolist()
        usual = np.array([is_usual(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        starts, ends, first = spaced_words(data, bounds)
        inside = np.repeat(usual, np.diff(first))
        others = [_pieces(raw[cuts[i]:cuts[i + 1]]) + cuts[i] for i in np.flatnonzero(~usual)]
        starts = np.concatenate([starts[inside], *(x[:-1] for x in others)])
        ends = np.concatenate([ends[inside], *(x[1:] for x in others)])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        # What stands before a text's first white space is a word too.
        filled = bounds[:-1] < bounds[1:]
        heads = bounds[:-1][filled]
        at = np.searchsorted(starts, heads)
        stops = np.where(at < len(starts), starts[np.minimum(at, len(starts) - 1)] if len(starts) else 0, len(data))
        stops = np.minimum(stops, bounds[1:][filled])
        starts, ends = np.insert(starts, at, heads), np.insert(ends, at, stops)
        some = starts < ends
        starts, ends = starts[some], ends[some]
        _, index, numbers, often = np.unique(span_hashes(data, starts, ends), return_index=True,
                                             return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")  # small numbers for frequent words pack well
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        index, numbers = index[order], place[numbers]
        words = [raw[a:b] for a, b in zip(starts[index].tolist(), ends[index].tolist(), strict=True)]
        yield row, zlib.crc32(raw), words, numbers, np.searchsorted(starts, bounds)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers up to 32 bits, compressed byte by byte: their upper bytes are mostly zero."""
    import zstandard
    return zstandard.ZstdCompressor(level=1).compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    import zstandard
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _bucket(word: bytes, buckets: int) -> int:
    return zlib.crc32(word) % buckets


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded) per row of ``docs``: ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file that every executor can read. A null text is empty.
    Only doc_id and text are read; rows with equal or null ids stay apart. ``docs`` is read twice
    and must give the same rows in the same order, as a table of files does; else the job fails.
    """
    spark = docs.sparkSession
    buckets = _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per block and bucket with the words whose ids the block needs."""
        import zstandard
        from pyspark import TaskContext
        part, number, packer = TaskContext.get().partitionId(), 0, zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for _, checksum, words, _, _ in _words(batch.column("text")):
                mine = np.array([_bucket(w, buckets) for w in words], np.int64)
                order = np.argsort(mine, kind="stable")
                used, first = np.unique(mine[order], return_index=True)
                runs = np.split(order, first[1:]) if len(used) else []
                yield pa.record_batch({
                    "block": [f"{part}-{number}-{checksum}"] * len(used), "bucket": used,
                    "numbers": pa.array([_pack(run) for run in runs], pa.binary()),
                    "sizes": pa.array([_pack(np.array([len(words[i]) for i in run])) for run in runs], pa.binary()),
                    "words": pa.array([packer.compress(b"".join([words[i] for i in run])) for run in runs],
                                      pa.binary())})
                number += 1

    def answer(table: pa.Table) -> pa.Table:
        """Encode the distinct words of a bucket, and give each block the ids of its words."""
        import zstandard
        encoding, opener = _encoding(ranks), zstandard.ZstdDecompressor()
        asked = []
        for sizes, words in zip(table.column("sizes").to_pylist(), table.column("words").to_pylist(), strict=True):
            ends = np.concatenate(([0], np.cumsum(_unpack(sizes)))).astype(np.int32)
            asked.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                None, pa.py_buffer(ends), pa.py_buffer(opener.decompress(words))]))
        coded = pa.concat_arrays(asked).dictionary_encode()
        found = [np.array(encoding.encode_ordinary(w.decode()), np.uint32) for w in coded.dictionary.to_pylist()]
        sizes = np.array([len(f) for f in found])
        flat, heads = np.concatenate(found), np.cumsum(sizes) - sizes
        mine = np.split(coded.indices.to_numpy(), np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "block": table.column("block"), "numbers": table.column("numbers"),
            "sizes": pa.array([_pack(sizes[x]) for x in mine], pa.binary()),
            "ids": pa.array([_pack(_gather(flat, heads[x], sizes[x])) for x in mine], pa.binary())})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per block with its texts as numbers of its words."""
        from pyspark import TaskContext
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, checksum, words, numbers, bounds in _words(batch.column("text")):
                texts = len(bounds) - 1
                yield pa.record_batch({
                    "block": [f"{part}-{number}-{checksum}"], "distinct": pa.array([len(words)], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(row, texts).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([_pack(np.diff(bounds))], pa.binary()),
                    "positions": pa.array([_pack(numbers)], pa.binary())})
                number += 1

    def assemble(answers: pa.Table, block: pa.Table) -> pa.Table:
        """Put the ids of a block's texts together by position, and decode them."""
        if len(block) != 1:
            raise ValueError("the table gave other rows when it was read again")
        block = block.to_pylist()[0]
        none = [np.zeros(0, np.uint32)]
        numbers, lengths, flat = (np.concatenate([_unpack(x) for x in answers.column(c).to_pylist()] or none)
                                  for c in ("numbers", "sizes", "ids"))
        if len(numbers) != block["distinct"]:
            raise ValueError("the table gave other rows when it was read again")
        sizes, heads = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        sizes[numbers], heads[numbers] = lengths, np.cumsum(lengths, dtype=np.int64) - lengths
        texts = np.split(_unpack(block["positions"]), np.cumsum(_unpack(block["lengths"]), dtype=np.int64)[:-1])
        ids = [_gather(flat, heads[at], sizes[at]).astype("<u4") for at in texts]
        return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()),
                         "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                         "decoded": pa.array([decode(x, ranks) for x in ids], pa.binary())})

    answers = (docs.mapInArrow(ask, "block string, bucket long, numbers binary, sizes binary, words binary")
               .groupBy("bucket").applyInArrow(answer, "block string, numbers binary, sizes binary, ids binary"))
    placed = docs.mapInArrow(place, "block string, distinct long, doc_ids array<long>, lengths binary, "
                                    "positions binary")
    return (answers.groupBy("block").cogroup(placed.groupBy("block"))
            .applyInArrow(assemble, "doc_id long, ids binary, decoded binary"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded bytes."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
