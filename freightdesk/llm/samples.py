"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of the hash range that decides which rows are sampled.
_PARTS = 1 << 30


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text leaves ``fold`` when divided by ``folds``.

    A row without a key is in no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int) -> list:
    """About ``per_label`` pairs (label, text) of each label, chosen by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label. Rows without label or text,
    and texts longer than ``max_chars``, are not used, so the sample is bounded by
    ``per_label * max_chars`` characters a label. The same rows come out on every run. Rows
    are chosen by id and length, so only the chosen texts travel.
    """
    sizes = docs.where(F.length("text") <= max_chars).select("doc_id")
    rows = sizes.join(labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label")),
                      "doc_id")
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items()
                           for x in (k, int(_PARTS * min(1.0, per_label / n)))])
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_PARTS)) < share[F.col("label")]
    label_of = {r.doc_id: r.label for r in rows.where(chosen).collect()}
    texts = (docs.where(F.col("doc_id").isin(list(label_of)) & (F.length("text") <= max_chars))
             .select("doc_id", "text").collect())
    return sorted(((label_of[r.doc_id], r.text) for r in texts), key=lambda r: (str(r[0]), r[1]))
