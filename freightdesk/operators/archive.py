"""Where extracted invoices and their bills of lading are filed.

Instead of moving files, the jobs produce a manifest: for each document, its folder
and a unique target name. Nothing here deletes or moves input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import safe_name
from .ordering import with_ordinal

DOC_KEY = ("message_id", "attachment_idx")


def pair_bills_of_lading(routes: DataFrame, headers: DataFrame) -> DataFrame:
    """Each BL gets the HBL of its message's first successfully extracted invoice.

    BL documents are those labelled BL, plus UNKNOWN ones that yielded no invoice.
    BLs in a message with no extracted invoice are not archived.
    """
    extracted = headers.select(*DOC_KEY, F.lit(True).alias("extracted"))
    bls = (routes.where(F.col("doc_type").isin(rules.BL, rules.UNKNOWN)).join(extracted, list(DOC_KEY), "left")
           .where((F.col("doc_type") == rules.BL) | F.col("extracted").isNull()).select(*DOC_KEY))
    first = headers.groupBy("message_id").agg(
        F.min(F.struct("attachment_idx", "hbl")).alias("f"))
    return bls.join(first, "message_id", "inner").select(
        *DOC_KEY, F.col("f.attachment_idx").alias("invoice_attachment_idx"),
        F.col("f.hbl").alias("hbl"))


def archive_rows(headers: DataFrame, pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Folder and base name of every archived document, before de-duplication.

    A document is filed once. One that yielded charge lines is an extracted invoice,
    even if its first page read as a bill of lading, so it is not filed as a BL too.
    """
    inv = (headers.join(names, list(DOC_KEY), "left")
           .select(*DOC_KEY, F.lit(rules.INVOICE_FOLDER).alias("folder"),
                   F.when(F.col("archive_key").isNotNull(),
                          F.concat(F.lit("invoice "), F.col("archive_key"), F.lit(".pdf")))
                   .otherwise(F.col("filename")).alias("base_name")))
    bl = (pairs.join(headers.select(*DOC_KEY), list(DOC_KEY), "left_anti")
          .join(names, list(DOC_KEY), "left")
          .select(*DOC_KEY, F.lit(rules.BL_FOLDER).alias("folder"),
                  F.when(F.col("hbl").isNotNull(),
                         F.concat(F.lit("BL "), F.col("hbl"), F.lit(".pdf")))
                  .otherwise(F.concat(F.lit(rules.UNKNOWN_BL_PREFIX), F.col("filename")))
                  .alias("base_name")))
    both = inv.unionByName(bl)
    return both.withColumn("base_name", safe_name("base_name"))


def suffix_duplicate_names(rows: DataFrame) -> DataFrame:
    """Unique names per folder: the n-th repeat (from 0) of a name gets '_n' before
    its extension, in arrival order (message, then attachment).

    The rank inside a (folder, name) group is the row's global ordinal minus the
    group's smallest, so a name shared by a third of all documents is still numbered
    across many tasks.
    """
    order = ["folder", "base_name", "message_id", "attachment_idx"]
    ranked = with_ordinal(rows, order, "__ord")
    first = ranked.groupBy("folder", "base_name").agg(F.min("__ord").alias("__first"))
    n = F.col("__ord") - F.col("__first")
    name = F.col("base_name")
    has_ext = name.contains(".")
    stem = F.when(has_ext, F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(name)
    ext = F.when(has_ext, F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))
    target = F.when(n == 0, name).otherwise(F.concat(stem, F.lit("_"), n.cast("string"), ext))
    # A null name is a group too. The key is computed on both sides, so that each side has a
    # shuffle of its own and a name that many documents share can be split over tasks.
    key = F.to_json(F.struct("folder", "base_name")).alias("__key")
    return (ranked.withColumn("__key", key).join(first.select(key, "__first"), "__key")
            .select(*DOC_KEY, "folder", target.alias("target_name")))
