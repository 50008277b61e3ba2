"""Language identification in two steps: the family first, then the language within it.

A text's features are the shares of its hashed letter pairs and triples, counted over the
whole text. Linear support vector machines, one for every two classes, vote: a first set
tells language families apart, a second set the close relatives within the family that won.
A language only has to be told from its relatives, so few machines run per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import in_small_batches, lower_ascii, text_slices

FEATURES = 1 << 12
#: Labelled texts used for fitting: so many of each language, none longer than this.
FIT_TEXTS, FIT_CHARS = 500, 20_000
#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
}
UNKNOWN = "und"
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[97:123] = _NOT_LETTER[128:] = False


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES shares per text; ASCII letters count in lower case.

    Bytes that are not letters count as one blank, so word starts and ends show.
    """
    rows = []
    for _, _, data, bounds in text_slices(texts):
        data = lower_ascii(data)
        data = np.where(_NOT_LETTER[data], 32, data).astype(np.uint32)
        pairs = data[:-1] * 257 + data[1:]
        found = np.zeros((len(bounds) - 1, FEATURES), np.float32)
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            two = pairs[a:max(a, b - 1)]
            three = two[:-1] * np.uint32(65599) + data[a + 2:b] if b - a > 2 else two[:0]
            for grams, salt in ((two, 0x9E3779B1), (three, 0x85EBCA6B)):
                slots = (grams * np.uint32(salt)) >> np.uint32(32 - 12)
                found[row] += np.bincount(slots, minlength=FEATURES)
        found = np.sqrt(found)
        rows.append(found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9))
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES), np.float32)


@dataclass
class Voters:
    """Support vector machines for every two of ``names``."""

    names: list[str]
    weights: np.ndarray  # FEATURES + 1 x pairs

    def votes(self, rows: np.ndarray) -> np.ndarray:
        """Share of each name in the votes of its machines, softened by their margins."""
        if len(self.names) == 1:
            return np.ones((len(rows), 1))
        margins = rows @ self.weights[:-1] + self.weights[-1]
        sure = 1 / (1 + np.exp(-np.clip(4 * margins, -30, 30)))
        votes = np.zeros((len(rows), len(self.names)))
        for k, (i, j) in enumerate(combinations(range(len(self.names)), 2)):
            votes[:, i] += sure[:, k]
            votes[:, j] += 1 - sure[:, k]
        return votes / votes.sum(axis=1, keepdims=True) * min(2, len(self.names)) / 2 \
            if len(self.names) == 2 else votes / (len(self.names) - 1)


def _machine(rows: np.ndarray, sides: np.ndarray, passes: int = 300) -> np.ndarray:
    """Linear machine with squared hinge loss, both sides weighing the same, by Nesterov steps."""
    rows = np.concatenate((rows, np.ones((len(rows), 1), np.float32)), axis=1)
    weight = np.where(sides > 0, 0.5 / (sides > 0).sum(), 0.5 / (sides < 0).sum()).astype(np.float32)
    now = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(passes):
        short = np.maximum(0, 1 - sides * (rows @ ahead))
        slope = 1e-4 * ahead - 2 * (weight * short * sides) @ rows
        new = ahead - 0.25 * slope
        ahead = new + step / (step + 3) * (new - now)
        now = new
    return now


def _fit(rows: np.ndarray, labels: np.ndarray) -> Voters:
    names = sorted(set(labels.tolist()))
    machines = []
    for a, b in combinations(names, 2):
        chosen = (labels == a) | (labels == b)
        machines.append(_machine(rows[chosen], np.where(labels[chosen] == a, 1, -1).astype(np.float32)))
    return Voters(names, np.stack(machines, axis=1) if machines else np.zeros((FEATURES + 1, 0)))


@dataclass
class Languages:
    families: Voters | None
    within: dict[str, Voters]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        rows = features(texts)
        langs, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
        if self.families is None or not len(rows):
            return langs, scores
        votes = self.families.votes(rows)
        best = votes.argmax(axis=1)
        for k in np.unique(best):
            chosen = np.flatnonzero(best == k)
            voters = self.within[self.families.names[k]]
            inner = voters.votes(rows[chosen])
            langs[chosen] = np.array(voters.names, object)[inner.argmax(axis=1)]
            scores[chosen] = votes[chosen, k] * inner.max(axis=1)
        return langs, np.clip(scores, 0, 1)


def fit(sample: list[tuple[str, str]]) -> Languages:
    if not sample:
        return Languages(None, {})
    rows = features(pa.array([text for _, text in sample], pa.large_string()))
    labels = np.array([label for label, _ in sample], object)
    families = np.array([family_of(x) for x in labels], object)
    return Languages(_fit(rows, families), {name: _fit(rows[families == name], labels[families == name])
                                            for name in set(families.tolist())})


def fit_languages(docs: DataFrame, texts: int = FIT_TEXTS, chars: int = FIT_CHARS) -> Languages:
    """Fit on a bounded sample of ``docs`` (doc_id, text, lang) with a language."""
    return fit(labelled_sample(docs, docs.select("doc_id", "lang"), "lang", texts, chars))


def identify_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or hold no letter of any script are ``und`` with score 0, and so are
    all texts if there was nothing to learn from. Columns of these two names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            langs, scores = held.value.predict(pa.array(part, pa.large_string()))
            yield pd.DataFrame({"lang": langs, "score": scores})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (in_small_batches(docs).withColumn("found", predict("text"))
            .withColumn("lang_pred", F.when(lettered, F.col("found.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(lettered, F.col("found.score")).otherwise(0.0)).drop("found"))
