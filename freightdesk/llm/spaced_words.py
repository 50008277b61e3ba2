"""Token ids of whole texts from the ids of their distinct words.

Byte-level BPE splits a text before merging, and never merges across a single space or line
break and the word after it. So a text's ids are the ids of its first word and of its spaced
words (a word with the one white-space character before it), one after the other, and a word
that comes a thousand times needs encoding once. Texts where this doesn't hold (runs of
white space, tabs, Unicode spaces) are encoded as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import span_hashes, text_slices

#: White space other than single spaces and line breaks between words.
_UNUSUAL = re.compile(rb"[ \n][ \n]|[\t\x0b-\x0d]|^[ \n]|[ \n]\Z|\xc2[\x85\xa0]|\xe1\x9a\x80"
                      rb"|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def is_usual(text: bytes) -> bool:
    return not _UNUSUAL.search(text)


def is_usual_after_space(text: bytes) -> bool:
    """Whether a text that a space was put before can be put together from its spaced words."""
    return len(text) > 1 and is_usual(text[1:])


def spaced_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every spaced word, and for each text (and the end) its first one."""
    starts = np.flatnonzero((data == 0x20) | (data == 0x0A))
    first = np.searchsorted(starts, bounds)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    last = first[1:][first[1:] > first[:-1]] - 1
    ends[last] = bounds[1:][first[1:] > first[:-1]]
    return starts, ends, first


class SpacedWords:
    """Encodes texts, remembering the ids of up to ``most`` words."""

    def __init__(self, encode: Callable[[str], list[int]], opens: np.ndarray, most: int = 1_000_000,
                 usual: Callable[[bytes], bool] = is_usual):
        #: opens: for each id, whether its bytes begin with a space or line break.
        #: usual: whether a text can be put together from its spaced words.
        self.encode_text, self.opens, self.most, self.usual = encode, opens, most, usual
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.heads, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``count`` spaced words standing one after the other, and how many each has."""
        ids = np.array(self.encode_text(words.decode()), np.uint32)
        heads = np.flatnonzero(self.opens[ids])
        if len(heads) != count:
            raise ValueError("a token crosses the start of a word")
        return ids, np.diff(np.append(heads, len(ids)))

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode the words that aren't known yet."""
        if len(self.hashes) > self.most:
            self.clear()
        new, at = np.unique(hashes, return_index=True)
        if len(self.hashes):
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, new), len(self.hashes) - 1)] == new
            new, at = new[~known], at[~known]
        if not len(new):
            return
        raw = data.tobytes()
        ids, sizes = self.encode_words(b"".join([raw[a:b] for a, b in zip(
            starts[at].tolist(), ends[at].tolist(), strict=True)]), len(new))
        heads = len(self.ids) + np.cumsum(sizes) - sizes
        merged = np.concatenate((self.hashes, new))
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.heads = np.concatenate((self.heads, heads))[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for _, _, data, bounds in text_slices(texts, 4 << 20):  # fewer, larger lists of new words
            raw, cuts = data.tobytes(), bounds.tolist()
            usual = np.array([self.usual(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            starts, ends, first = spaced_words(data, bounds)
            chosen = np.repeat(usual, np.diff(first))
            starts, ends = starts[chosen], ends[chosen]
            first = np.searchsorted(starts, bounds)
            hashes = span_hashes(data, starts, ends)
            self.learn(data, starts, ends, hashes)
            at = np.searchsorted(self.hashes, hashes)
            sizes = self.sizes[at]
            sums = np.concatenate(([0], np.cumsum(sizes)))
            flat = self.ids[np.arange(sums[-1]) + np.repeat(self.heads[at] - sums[:-1], sizes)]
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                mine = slice(first[row], first[row + 1])
                lead = b if not usual[row] or mine.start == mine.stop else int(starts[mine.start])
                alone = np.array(self.encode_text(raw[a:lead].decode()) if lead > a else [], np.uint32)
                yield np.concatenate((alone, flat[sums[mine.start]:sums[mine.stop]])) if usual[row] else alone


@lru_cache(maxsize=4)
def tokenizer_words(path: str, led_by_space: bool = False) -> SpacedWords:
    """Ids by the tokenizers library; words seen before in the task aren't encoded again.

    ``led_by_space`` is for texts that a space was put before.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return SpacedWords(lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
                       np.array([p[:1] in ("Ġ", "Ċ") for p in pieces]),
                       usual=is_usual_after_space if led_by_space else is_usual)
