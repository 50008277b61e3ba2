"""Cross-tokenizer alignment: where the tokens of two tokenizers end together.

Both tokenizers cut the same bytes, so each gives a rising list of token ends. The shorter list
drives a galloping search in the longer one. The common ends cut both token lists into groups that
cover the same bytes, and the difference between the ranks of neighbouring common ends says how
many tokens each side has in a group. Two tokens that end together are linked.

How often two ids are linked in the whole corpus is counted over blocks of documents: a block
keeps its distinct links once, asks for their counts, and adds them up per document. A link that
every document has so travels once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .spaced_words import SpacedWords, is_usual_after_space, tokenizer_words
from .words import in_small_batches

_COMMA, _BAR, _SEMICOLON = b",|;"


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> pa.Array:
    """The bytes of every id of a byte-level tokenizer, whose entries write each byte as a character.

    Printable characters of Latin-1 stand for themselves, the other bytes for those from U+0100 on.
    """
    from tokenizers import Tokenizer
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in set(plain))}
    tokenizer = Tokenizer.from_file(path)
    entries = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[c] for c in entry) for entry in entries], pa.binary())


@lru_cache(maxsize=2)
def piece_words(path: str) -> tuple[SpacedWords, pa.Array]:
    """Ids of texts led by a space, by a sentence-piece model, and the bytes of every id.

    The model writes a space as U+2581. As no piece has one after another character, words can be
    encoded one by one; texts that have that character themselves are encoded as they are.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    apart = not any("▁" in name.lstrip("▁") for name in names)
    mark = "▁".encode()

    def encode(text: str) -> list[int]:
        # The model puts a space before the text. A word after a line break has none.
        return model.encode(text[1:]) if text[:1] == " " else model.encode(text)[1:]

    return SpacedWords(encode, np.array([p[:1] in (b" ", b"\n") for p in pieces]),
                       usual=lambda text: apart and is_usual_after_space(text) and mark not in text), \
        pa.array(pieces, pa.binary())


@lru_cache(maxsize=1)
def _decimals(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each number below ``most`` in decimal digits, padded with zero bytes, and its digit count."""
    text = np.array([str(i) for i in range(most)], "S")
    return np.pad(text.view(np.uint8).reshape(most, -1), ((0, 0), (0, 1))), np.char.str_len(text)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of the rising list ``short``, the first index of ``long`` that isn't below it.

    Every value starts at its share of the way and widens its steps until it has passed its place,
    then halves the range. All values step together.
    """
    end = len(long)
    low = np.arange(len(short)) * end // max(1, len(short))
    high, step = low.copy(), 1
    while True:
        left = (low > 0) & (long[np.maximum(low, 1) - 1] >= short)
        right = (high < end) & (long[np.minimum(high, end - 1)] < short)
        if not (left | right).any():
            break
        high[left], low[right] = low[left] - 1, high[right] + 1
        low[left], high[right] = np.maximum(low[left] - step, 0), np.minimum(high[right] + step, end)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        below = (low < high) & (long[np.minimum(middle, end - 1)] < short)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that both rising lists have stand in each of them."""
    if len(a_ends) > len(b_ends):
        return common_ends(b_ends, a_ends)[::-1]
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = gallop(a_ends, b_ends)
    both = np.flatnonzero(b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends)
    return both, at[both]


def written_groups(a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> bytes:
    """Groups as text, such as ``a1,a2|b1;a3|b2,b3``, from ids and the last index of each group."""
    if not len(a_at):
        return b""
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), _COMMA, np.uint8)
    # A token comes after all of its own side before it, and the groups of the other side before it.
    a_place = np.arange(len(a)) + np.repeat(np.append(0, b_at[:-1] + 1), np.diff(a_at, prepend=-1))
    b_place = np.arange(len(b)) + np.repeat(a_at + 1, np.diff(b_at, prepend=-1))
    ids[a_place], ids[b_place] = a, b
    marks[a_place[a_at]], marks[b_place[b_at]] = _BAR, _SEMICOLON
    digits, sizes = _decimals(1 << 17)
    text = digits[ids]
    text[np.arange(len(ids)), sizes[ids]] = marks
    return text[text != 0].tobytes()[:-1]


def _joined(ids: np.ndarray, tokens: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of the ids one after the other, and where each ends."""
    taken = tokens.take(pa.array(ids))
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int32)[1:len(ids) + 1]
    return data.to_pybytes()[:ends[-1]] if len(ids) else b"", ends


def align_tokens(docs: DataFrame, byte_tokenizer: str, pieces: str) -> DataFrame:
    """Per document doc_id, n_a, n_b, n_groups, n_links and the groups as text, and its links.

    Side A are the ids of a space and the text by the byte-level tokenizer, side B those of the text
    by the sentence-piece model, which puts the space there itself. Special tokens that are spelled
    out in a text are ordinary text. A text that is null or empty, or that one of the tokenizers
    doesn't give back byte by byte, has no tokens: its counts are 0 and its groups empty.

    ``block`` and ``links`` are for ``with_link_counts``: links are little-endian unsigned 32-bit
    numbers of entries in ``pairs`` (A id * 2^32 + B id), which the first row of a block carries
    with how often the block has each. Both paths name files that every executor can read. Only
    doc_id and text are read; rows with equal or null ids stay apart.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        sides = (tokenizer_words(byte_tokenizer, led_by_space=True), byte_level_tokens(byte_tokenizer)), \
            piece_words(pieces)
        for number, batch in enumerate(batches):
            if batch.num_rows:
                yield _aligned_block(batch, (part << 32) + number, *sides)

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
               "links binary, pairs array<long>, times array<long>")


def _aligned_block(batch: pa.RecordBatch, block: int, a_side: tuple[SpacedWords, pa.Array],
                   b_side: tuple[SpacedWords, pa.Array]) -> pa.RecordBatch:
    texts = pa.array([" " + (text or "") for text in batch.column("text").to_pylist()], pa.large_string())
    rows, links = [], []
    for text, a, b in zip(texts, a_side[0].encode(texts), b_side[0].encode(texts), strict=True):
        raw = text.as_py().encode()
        (a_raw, a_ends), (b_raw, b_ends) = _joined(a, a_side[1]), _joined(b, b_side[1])
        if len(raw) == 1 or a_raw != raw or b_raw != raw:
            a, b, a_ends, b_ends = a[:0], b[:0], a_ends[:0], b_ends[:0]
        a_at, b_at = common_ends(a_ends, b_ends)
        # Every token has a byte at least, so one token of each side ends at a common end.
        links.append((a[a_at].astype(np.int64) << 32) + b[b_at])
        rows.append((len(a), len(b), len(a_at), len(a_at), written_groups(a, b, a_at, b_at).decode()))
    pairs, numbers, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    each = np.split(numbers.astype("<u4"), np.cumsum([len(x) for x in links])[:-1])
    counts = [pa.array(x, pa.int64()) for x in list(zip(*rows, strict=True))[:4]]
    rest = [None] * (len(rows) - 1)
    return pa.record_batch(
        [batch.column("doc_id"), *counts, pa.array([r[4] for r in rows], pa.string()),
         pa.array([block] * len(rows), pa.int64()), pa.array([x.tobytes() for x in each], pa.binary()),
         pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([times, *rest], pa.list_(pa.int64()))],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "pairs", "times"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The documents of ``align_tokens`` with n_best and count_sum instead of their links.

    The count of a link is how often its two ids are linked in all of ``aligned``. ``count_sum`` adds
    up the counts of a document's links; ``n_best`` is how many of them no other A id exceeds for
    their B id. Drop columns that aren't needed before: the rest is written once.
    """
    aligned = cut_lineage(aligned, "aligned")
    asked = aligned.where(F.col("pairs").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")).select(
        F.col("block").alias("asker"), "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = asked.groupBy("pair").agg(F.sum("times").alias("count"))
    # A group has at most as many rows as side A has ids.
    rivals = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(rivals))
    answers = asked.join(counts, "pair").select("asker", "place", "count", "best")
    own = [f for f in aligned.schema.fields if f.name not in ("block", "links", "pairs", "times")]
    names = [f.name for f in own]

    def add_up(answers: pa.Table, docs: pa.Table) -> pa.Table:
        at = answers.column("place").to_numpy()
        counts, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        counts[at], best[at] = answers.column("count").to_numpy(), answers.column("best").to_numpy()
        links = [np.frombuffer(x, "<u4") for x in docs.column("links").to_pylist()]
        return docs.select(names).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())) \
            .append_column("count_sum", pa.array([int(counts[x].sum()) for x in links], pa.int64()))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own), "n_best long", "count_sum long"])
    return answers.groupBy("asker").cogroup(aligned.select("block", "links", *names).groupBy("block")) \
        .applyInArrow(add_up, schema)
