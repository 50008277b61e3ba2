"""Groups and links of two tokenizers equal those of a plain walk over both token lists.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightdesk.llm import token_alignment

SCHEMA = "doc_id long, text string, block string, links int, pairs int"
TEXTS = [
    "The vessel's unloading fee, 1,250.00 USD, is overdue.", "Containers\nunloaded at 7:30\nby crane", None, "", " ",
    "two  spaces\t\ttab \n", "漢字 été \U0001F600\U0001F468‍\U0001F469 naïve", "x" * 3000,
    "a ▁ mark", "a▁b", "<s> <0x41> <|endoftext|> </s>", " leading space", "nul \x00 byte", "\n", "a"]
rises = st.lists(st.integers(1, 400), unique=True, max_size=60).map(sorted)


@given(rises, rises)
@settings(max_examples=200, deadline=None)
def test_common_ends(a, b):
    a_at, b_at = token_alignment.common_ends(np.array(a, np.int32), np.array(b, np.int32))
    both = sorted(set(a) & set(b))
    assert [a[i] for i in a_at] == both and [b[i] for i in b_at] == both


@pytest.fixture(scope="module")
def tokens():
    """Ids and their bytes from both libraries, for a text."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as lines:
        raw = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}

    def piece(i: int) -> bytes:
        name = model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    return lambda text: ([(i, raw[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids],
                         [(i, piece(i)) for i in model.encode(text)])


def _walk(a: list, b: list) -> list[tuple[list, list]]:
    """Groups of tokens that cover the same bytes."""
    groups, ours, theirs, ahead = [], [], [], 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if ahead <= 0:
            i, raw = a.pop()
            ours, ahead = [*ours, i], ahead + len(raw)
        else:
            i, raw = b.pop()
            theirs, ahead = [*theirs, i], ahead - len(raw)
        if not ahead:
            groups.append((ours, theirs))
            ours, theirs = [], []
    return groups


def test_alignment_equals_a_plain_walk(spark, tokens):
    rows = [*enumerate(TEXTS * 3), (None, TEXTS[0]), (1, TEXTS[1])]
    want, counts, best = [], Counter(), defaultdict(int)
    for doc, text in rows:
        a, b = tokens(text) if text else ([], [])
        if any(b"".join(raw for _, raw in side) != b" " + (text or "").encode() for side in (a, b)):
            a = b = []
        groups = _walk(a, b)
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        want.append((doc, len(a), len(b), links, ";".join(
            ",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(i, t, "b", 1, 2) for i, t in rows], SCHEMA).repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    got = token_alignment.with_link_counts(token_alignment.align_tokens(
        docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(map(tuple, got.collect())) == Counter(
        (doc, a, b, len(links), len(links), groups, sum(counts[x] == best[x[1]] for x in links),
         sum(counts[x] for x in links)) for doc, a, b, links, groups in want)
    assert any(a and groups for _, a, _, _, groups in want) and any(t and not a for (_, t), (_, a, *_) in zip(
        rows, want, strict=True))


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.json",
                                           f"{folder}/piece_bpe_32k.model")
    assert token_alignment.with_link_counts(aligned).collect() == []
