"""Tight packing: no token lost, no sequence overfull, and as few sequences as can be.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightdesk.llm import bin_slack

SCHEMA = "doc_id long, text string, length int, part string, nth string"


@pytest.mark.parametrize("seed", range(20))
def test_fullest_combination(seed):
    r = random.Random(seed)
    counts = {r.randrange(1, 40): r.randrange(1, 4) for _ in range(5)}
    room = r.randrange(0, 60)
    pieces = [s for s, n in counts.items() for _ in range(n)]
    sums = {sum(c) for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n)}
    chosen = bin_slack.fullest(counts, room)
    assert not Counter(chosen) - Counter(pieces)
    assert sum(chosen) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("counts", [{}, {1024: 5}, {1: 3000}, {513: 40, 511: 39}, {700: 1}, {300: 7, 1: 1}])
def test_sequences_of_few_lengths(counts):
    found = bin_slack.fill_sequences(counts, 1024)
    used = Counter()
    for number, lengths in found:
        assert sum(lengths) <= 1024
        for size in lengths:
            used[size] += number
    assert used == Counter(counts)


def test_steps_follow_lengths_not_documents():
    r = np.random.default_rng(5)
    counts = {size: int(n) for size, n in enumerate(r.integers(1, 10**10, 1024), 1)}
    found = bin_slack.fill_sequences(counts, 1024)
    tokens = sum(size * n for size, n in counts.items())
    assert len(found) < 2000
    assert sum(n for n, _ in found) < 1.02 * max(-(-tokens // 1024), sum(n for s, n in counts.items() if s > 512))


def test_every_piece_has_its_place(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(4)
    texts = [" ".join(r.choice(("bill", "port", "crane")) for _ in range(r.choice((1, 5, 30, 63, 64, 200))))
             for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (1, None), (1, ""), (2, "a\n\n b\t"), (3, "x" * 9000),
            (4, "a <|endoftext|> b"), (5, "é 漢 \U0001F600")]
    docs = spark.createDataFrame([(i, t, 1, "p", "n") for i, t in rows], SCHEMA).repartition(4)
    got = bin_slack.pack_tightly(docs, path, 64, 2).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want, total = Counter(), 0
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want.update((doc, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(itertools.pairwise(cuts)))
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in got) == want
    sequences = defaultdict(list)
    for p in got:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 64
    assert len(sequences) <= 1.02 * total / 64 + 1


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert bin_slack.pack_tightly(spark.createDataFrame([], SCHEMA), path, 64, 2).collect() == []
