"""Mail intake: messages, attachments, page texts, document types and routing.

Repeated landings of one message are identical, so de-duplication keys on the message
id. Binary payloads never cross a shuffle: the message-level jobs read only scalar
columns and file names (nested-column pruning keeps payloads out of the scan), and the
document path decodes each attachment where it was read and drops the payload before
de-duplicating the decoded text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import (booking_number, clean_body, contains_any, order_number, safe_name,
                         strip_ws)
from ..sources.pdf import decode_pdf

DOC_KEY = ("message_id", "attachment_idx")


# ---------------------------------------------------------------- messages

def messages(mail: DataFrame) -> DataFrame:
    """One row per message id with its text fields and attachment names (no payloads)."""
    return (mail.select("message_id", "received_at", "mailbox", "sender", "subject", "text",
                        "html", F.col("attachments.filename").alias("filenames"))
            .dropDuplicates(["message_id"]))


def read_mail_archive(mail: DataFrame) -> DataFrame:
    """Each message with its body: text, else HTML, else ''; an empty text still wins."""
    m = messages(mail)
    return m.select("message_id", "received_at", "subject",
                    F.coalesce("text", "html", F.lit("")).alias("body"),
                    F.coalesce(F.size("filenames"), F.lit(0)).cast("int").alias("n_attachments"))


def supplier_type(subject: Column | str, text: Column | str) -> Column:
    """SRTS when the subject or raw text body contains it in any case, else OTHER."""
    joined = F.upper(F.concat_ws(" ", F.coalesce(F.col(subject) if isinstance(subject, str)
                                                 else subject, F.lit("")),
                                 F.coalesce(F.col(text) if isinstance(text, str) else text,
                                            F.lit(""))))
    return F.when(joined.contains(rules.SRTS), F.lit(rules.SRTS)).otherwise(F.lit("OTHER"))


def tag_supplier(mail: DataFrame) -> DataFrame:
    return messages(mail).select("message_id",
                                 supplier_type("subject", "text").alias("supplier_type"))


def clean_message_bodies(mail: DataFrame) -> DataFrame:
    """Bodies with HTML entities decoded, invisible characters dropped, odd spaces plain."""
    body = read_mail_archive(mail).select("message_id", "body")
    return body.select("message_id", clean_body("body").alias("clean_body"))


def extract_booking_numbers(mail: DataFrame) -> DataFrame:
    """Booking number by the four prioritised patterns over the cleaned body."""
    return clean_message_bodies(mail).select(
        "message_id", booking_number("clean_body").alias("booking_no"))


def extract_order_numbers(mail: DataFrame) -> DataFrame:
    return messages(mail).select("message_id", order_number("subject").alias("order_no"))


def message_context(mail: DataFrame) -> DataFrame:
    """Per message: booking number, supplier type and attachment names."""
    m = messages(mail).select("message_id", "subject", "text", "html", "filenames")
    staged = m.withColumn("__body", clean_body(F.coalesce("text", "html", F.lit(""))))
    return staged.select("message_id", booking_number("__body").alias("booking_no"),
                         supplier_type("subject", "text").alias("supplier_type"), "filenames")


# ---------------------------------------------------------------- attachments

def explode_attachments(mail: DataFrame) -> DataFrame:
    """One row per attachment of each distinct message, with its 0-based position."""
    files = mail.select("message_id", F.posexplode("attachments").alias("attachment_idx", "a"))
    return (files.select("message_id", F.col("attachment_idx").cast("int"),
                         F.col("a.filename").alias("filename"),
                         F.length("a.payload").cast("int").alias("payload_bytes"))
            .dropDuplicates(list(DOC_KEY)))


def attachment_names(mail: DataFrame) -> DataFrame:
    """(message, position, filename) without touching payloads."""
    return (messages(mail)
            .select("message_id", F.posexplode("filenames").alias("attachment_idx", "filename"))
            .withColumn("attachment_idx", F.col("attachment_idx").cast("int")))


def is_pdf_name(name: Column) -> Column:
    """A PDF that is not a bank-detail sheet, by file name, any case."""
    low = F.lower(name)
    return (name.isNotNull() & low.endswith(".pdf")
            & ~contains_any(low, rules.BANK_DETAIL_NAMES))


def filter_pdf_attachments(mail: DataFrame) -> DataFrame:
    return attachment_names(mail).where(is_pdf_name(F.col("filename")))


def safe_file_names(mail: DataFrame) -> DataFrame:
    return attachment_names(mail).select(*DOC_KEY, "filename",
                                         safe_name("filename").alias("safe_name"))


# ---------------------------------------------------------------- documents

def decoded_documents(mail: DataFrame, decoder=None) -> DataFrame:
    """Kept PDF attachments decoded where they are read; payloads dropped at once.

    The name filter runs before the decoder, which Catalyst cannot push through a
    Python function on its own. ``decoder`` is a column function from
    ``sources.pdf.payload_decoder``; the default reads landed text PDFs.
    """
    decoder = decoder or decode_pdf
    files = mail.select("message_id", F.posexplode("attachments").alias("attachment_idx", "a"))
    kept = files.where(is_pdf_name(F.col("a.filename")))
    decoded = kept.select("message_id", F.col("attachment_idx").cast("int"),
                          F.col("a.filename").alias("filename"),
                          decoder(F.col("a.payload")).alias("d"))
    return (decoded.select(*DOC_KEY, "filename", "d.pages", "d.error")
            .dropDuplicates(list(DOC_KEY)))


def decode_pages(mail: DataFrame, decoder=None) -> DataFrame:
    """One row per page (page_no from 1); an unreadable file gives one error row."""
    pages = F.when(F.col("error").isNull(), F.col("pages"))
    rows = decoded_documents(mail, decoder).select(
        *DOC_KEY, "filename", F.posexplode_outer(pages).alias("page", "text"), "error")
    return (rows.where(F.col("page").isNotNull() | F.col("error").isNotNull())
            .select(*DOC_KEY, "filename", (F.col("page") + 1).cast("int").alias("page_no"), "text", "error"))


def assembled(docs: DataFrame) -> DataFrame:
    """Full text (non-blank pages in order, each + newline) and page 1 per document."""
    kept = F.filter("pages", lambda p: strip_ws(p) != "")
    joined = F.array_join(F.transform(kept, lambda p: F.concat(p, F.lit("\n"))), "")
    readable = F.col("error").isNull()
    return docs.select(
        *DOC_KEY, "filename",
        F.when(readable, F.get(F.col("pages"), 0)).alias("first_page"),
        F.when(readable & (F.size(kept) > 0), joined).alias("full_text"),
        F.when(readable, F.size("pages")).otherwise(F.lit(0)).cast("int").alias("n_pages"),
        readable.alias("readable"))


def assemble_document_text(mail: DataFrame) -> DataFrame:
    return assembled(decoded_documents(mail))


def doc_type(first_page: Column, filename: Column, readable: Column) -> Column:
    """INVOICE, BL, IGNORE or UNKNOWN from page 1 and the file name; first rule wins."""
    t, n = F.upper(first_page), F.coalesce(F.upper(filename), F.lit(""))
    inv, bl = contains_any(t, rules.INVOICE_WORDS), contains_any(t, rules.BL_WORDS)
    money = contains_any(t, rules.MONEY_WORDS)
    bl_title = F.substring(t, 1, rules.BL_TITLE_WINDOW).contains("BILL OF LADING")
    named_bl = (n.contains("HBL") | n.contains("MBL")) & ~n.contains("INVOICE")
    return (F.when(~readable | first_page.isNull(), F.lit(rules.UNKNOWN))
            .when(t.contains(rules.IGNORE_WORD), F.lit(rules.IGNORE))
            .when(named_bl, F.lit(rules.BL))
            .when(inv & bl, F.when(bl_title, F.lit(rules.BL))
                  .when(money, F.lit(rules.INVOICE)).otherwise(F.lit(rules.BL)))
            .when(inv, F.lit(rules.INVOICE))
            .when(bl, F.lit(rules.BL))
            .otherwise(F.lit(rules.UNKNOWN)))


def classified(texts: DataFrame) -> DataFrame:
    return texts.withColumn("doc_type", doc_type(F.col("first_page"), F.col("filename"),
                                                 F.col("readable")))


def classify_documents(mail: DataFrame) -> DataFrame:
    return classified(assemble_document_text(mail)).select(*DOC_KEY, "filename", "doc_type")


def routed(classified_docs: DataFrame) -> DataFrame:
    """Drops IGNORE; UNKNOWN is a candidate both for extraction and for BL archiving."""
    t = F.col("doc_type")
    return (classified_docs.where(t != rules.IGNORE)
            .withColumn("is_invoice", t.isin(rules.INVOICE, rules.UNKNOWN))
            .withColumn("is_bl", t.isin(rules.BL, rules.UNKNOWN)))


def route_documents(mail: DataFrame) -> DataFrame:
    return routed(classified(assemble_document_text(mail))).select(
        *DOC_KEY, "doc_type", "is_invoice", "is_bl")


def messages_with_documents(mail: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """Per message: routed documents, invoice and BL candidates, valid, to extract."""
    routes = routes if routes is not None else route_documents(mail)
    counts = routes.groupBy("message_id").agg(
        F.count("*").alias("n_documents"), F.count_if("is_invoice").alias("n_invoice"),
        F.count_if("is_bl").alias("n_bl"))
    ids = messages(mail).select("message_id")
    out = ids.join(counts, "message_id", "left").na.fill(0, ["n_documents", "n_invoice", "n_bl"])
    return out.select("message_id", *[F.col(c).cast("int").alias(c)
                                      for c in ("n_documents", "n_invoice", "n_bl")],
                      (F.col("n_documents") > 0).alias("valid"),
                      (F.col("n_invoice") > 0).alias("to_extract"))


def intake_stats(mail: DataFrame, booking_cells: DataFrame) -> DataFrame:
    """What one intake saw, as (kind, scope, metric, value) rows."""
    names = attachment_names(mail)
    per_msg = messages_with_documents(mail)
    mail_counts = per_msg.agg(
        F.count("*").alias("messages"), F.count_if("valid").alias("valid_messages"),
        F.sum("n_invoice").alias("invoice_candidates"), F.sum("n_bl").alias("bl_candidates"))
    file_counts = names.agg(F.count("*").alias("attachments"),
                            F.count_if(is_pdf_name(F.col("filename"))).alias("pdfs"))
    mail_rows = (mail_counts.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("bigint")
                 .alias("value")) for m in ("messages", "valid_messages", "invoice_candidates",
                                            "bl_candidates")])))
        .unionByName(file_counts.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
            for m in ("attachments", "pdfs")])))))
    mail_rows = mail_rows.select(F.lit("mail").alias("kind"),
                                 F.lit(None).cast("string").alias("scope"), "metric", "value")
    sheets = (booking_cells.groupBy("workbook", "sheet_idx")
              .agg(F.countDistinct("row_no").alias("value"))
              .select(F.lit("booking_sheet").alias("kind"),
                      F.concat_ws("#", "workbook", F.col("sheet_idx").cast("string")).alias("scope"),
                      F.lit("rows").alias("metric"), F.col("value").cast("bigint")))
    return mail_rows.unionByName(sheets)


def intake_funnel(mail: DataFrame, lines: DataFrame) -> DataFrame:
    """Per mailbox and arrival month: messages, messages with a usable document,
    invoice candidates, documents that yielded charge lines, and charge lines.

    Everything is first reduced to one row per message, so the final grouping joins on
    the unique message id and aggregates partially on every executor.
    """
    per_msg = messages_with_documents(mail).select("message_id", "valid", "n_invoice")
    extracted = (lines.groupBy("message_id")
                 .agg(F.countDistinct("attachment_idx").alias("docs"),
                      F.count("*").alias("n_lines")))
    m = (messages(mail).select("message_id", "mailbox",
                               F.date_format("received_at", "yyyyMM").alias("month"))
         .join(per_msg, "message_id", "left").join(extracted, "message_id", "left"))
    return (m.groupBy("mailbox", "month")
            .agg(F.count("*").alias("messages"),
                 F.count_if("valid").alias("with_documents"),
                 F.coalesce(F.sum("n_invoice"), F.lit(0)).cast("bigint").alias("invoice_candidates"),
                 F.coalesce(F.sum("docs"), F.lit(0)).cast("bigint").alias("extracted_documents"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("charge_lines")))
