"""One function per operator that applies it to a folder's whole tables.

Each takes a session and the folder that holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (
    bin_slack,
    byte_bpe,
    centroids,
    html_text,
    language_id,
    ngram_join,
    packing,
    quality_net,
    quality_rules,
    spot_signatures,
    token_alignment,
    url_filters,
    warc,
)
from .samples import in_fold

#: Host and path rules that come before the URL vocabulary.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; every fourth or so is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next document, so a
    fingerprint can be judged by a change of known size.
    """
    pairs = spot_signatures.with_next(_table(spark, folder, "documents"), spot_signatures.signatures(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", 1, F.length("text") - half), F.substring("next_text", 1, half))
    found = (pairs.withColumn("edited", edited)
             .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                     F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                     F.col("found").alias("own"), F.col("next_found").alias("next"),
                     spot_signatures.signatures(F.col("edited")).alias("changed")))
    return found.select("doc_id", "n_chars", "edited_sha256",
                        spot_signatures.fingerprint(F.col("own")).alias("fingerprint"),
                        spot_signatures.fingerprint(F.col("changed")).alias("edited_fingerprint"),
                        spot_signatures.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        spot_signatures.likeness(F.col("own"), F.col("next")).alias("near_next"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_bpe.token_digests(byte_bpe.encode_documents(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken")))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = quality_rules.measured_table(docs)
    cutoffs = quality_rules.learn_cutoffs(measured, _table(spark, folder, "labels"))
    return measured.select("doc_id", *[F.col("measures")[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.base_failed().alias("base_failed"), quality_rules.passes(cutoffs).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from WARC archives, copies as revisits."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    archive = scratch_path(spark, "warc")
    written = warc.write_archives(warc.with_first_copies(pages), archive, warc.train_dictionary(pages))
    return warc.read_archives(written, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"), width=3, percent=90)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; every fifth or so is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    net = quality_net.fit_quality(docs.where(~held_out), _table(spark, folder, "labels"))
    return quality_net.score_quality(docs.withColumn("held_out", held_out), net) \
        .select("doc_id", "held_out", "score", "predicted")


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of at most 1024 tokens as can be, a row per piece."""
    return bin_slack.pack_tightly(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                  length=1024, end_id=2)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                           _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all usable vectors after ten rounds, with how tight they are."""
    vectors = centroids.whole_vectors(_table(spark, folder, "embeddings"), "embedding", size=64, scale=1024)
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = centroids.first_centroids(vectors, "embedding", order, k=8)
    found, ends = centroids.cluster_vectors(vectors, "vec_id", "embedding", start, rounds=10)
    return centroids.with_inertia(found, ends)
