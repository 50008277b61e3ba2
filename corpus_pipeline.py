"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, folder) and works on everything the one before it
kept. ``folder`` holds the labels that the first two stages learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightdesk.llm import ngram_join, packing, quality_net, quality_rules
from freightdesk.session import cut_lineage


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_net.good_quality(docs, quality_net.fit_quality(docs, labels))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that break a quality rule."""
    return quality_rules.rule_abiding(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_per_group(docs, width=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048, a row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("quality rules", drop_rule_breakers),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
