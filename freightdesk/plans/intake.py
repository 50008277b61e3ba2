"""The intake run: landed mail and stored model replies to a charge ledger, an archive
manifest and a run summary, all one lazy plan per output.

messages -> attachments -> PDF filter -> decode -> page text -> classify -> route
replies  -> final reply -> charge lines -> supplier overrides -> message context
         -> port codes -> 26-column ledger
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import clean_text, with_dates
from ..operators import archive, documents, extraction, ports
from ..operators.ordering import with_ordinal
from ..session import cut_lineage

# A document's lines are numbered in a list, whose positions have 31 bits.
LINE_BITS = 31


@dataclass
class IntakeResult:
    ledger: DataFrame
    manifest: DataFrame
    summary: DataFrame


def context_lines(mail: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed charge lines with supplier overrides and their message's context."""
    ctx = documents.message_context(mail)
    j = lines.join(ctx, "message_id", "left")
    srts = F.col("supplier_type") == rules.SRTS
    return j.select(
        *lines.columns,
        F.get(F.col("filenames"), F.col("attachment_idx")).alias("file_name"),
        F.col("booking_no").alias("message_booking_no"), "supplier_type",
        F.when(srts, F.lit(rules.SRTS)).otherwise(F.col("supplier_name")).alias("supplier"),
        F.when(srts, F.lit(rules.SRTS_CURRENCY)).otherwise(F.col("currency")).alias("cur"))


def with_line_ids(lines: DataFrame, after: int = 0) -> DataFrame:
    """``lines`` plus ``line_id``, which rises in order of arrival: message, attachment, line.

    Documents are numbered without gaps, and a line's position follows its document's number, so
    ids are exact for message ids of any size, and the same lines always get the same ids. All of
    them are above ``after``, such as the largest id of the ledger so far.
    """
    docs = with_ordinal(lines.select(*documents.DOC_KEY).distinct(), list(documents.DOC_KEY), "document_no")
    line_id = F.lit(after) + F.shiftleft("document_no", LINE_BITS) + F.col("line_idx")
    return lines.join(docs, list(documents.DOC_KEY)).withColumn("line_id", line_id).drop("document_no")


def build_ledger(lines: DataFrame, dictionary: DataFrame, run_id: str | None = None,
                 run_date: dt.date | None = None) -> DataFrame:
    """Project context-enriched charge lines into the ledger layout.

    FILENO is the invoice number, else the file number; currency defaults to USD; port
    codes come from the dictionary; dates are parsed leniently. Without a given run,
    each line's run is its message's arrival day.
    """
    coded = ports.attach_port_codes(lines, dictionary)
    dated = with_dates(coded, {"d_invoice": "invoice_date", "d_etd": "etd", "d_eta": "eta"},
                       lenient=True)
    day = F.lit(run_date) if run_date else F.to_date("received_at")
    rid = F.lit(run_id) if run_id else F.concat(F.lit("run-"), F.date_format(day, "yyyyMMdd"))
    inv, fno = clean_text("invoice_no"), clean_text("original_file_no")
    out = dated.select(
        "line_id", F.lit(rules.LEDGER_NO).alias("no"),
        rid.alias("run_id"), day.alias("run_date"), "file_name",
        F.coalesce(inv, fno).alias("fileno"), fno.alias("file_no"),
        F.col("d_invoice").alias("invoice_date"), clean_text("carrier").alias("carrier"),
        clean_text("vessel_voyage").alias("vessel_voyage"),
        clean_text("loading_port").alias("loading_port"),
        F.col("pol_code").alias("loading_port_code"),
        clean_text("destination").alias("destination"),
        F.col("pod_code").alias("destination_code"),
        F.col("d_etd").alias("etd"), F.col("d_eta").alias("eta"),
        clean_text("receipt").alias("receipt"), clean_text("obl").alias("obl"),
        clean_text("hbl").alias("hbl"), clean_text("mbl").alias("mbl"),
        clean_text("item").alias("item"), clean_text("quantity").alias("quantity"),
        clean_text("unit_price").alias("unit_price"),
        clean_text("container_type").alias("container_type"),
        clean_text("amount").alias("amount"), F.col("message_booking_no").alias("booking_no"),
        clean_text("supplier").alias("supplier_name"), clean_text("due_date").alias("due_date"),
        F.coalesce(clean_text("cur"), F.lit(rules.DEFAULT_CURRENCY)).alias("currency"),
        "message_id", "attachment_idx", "line_idx")
    return out


def stored_lines(replies: DataFrame) -> DataFrame:
    """Charge lines of the final replies, written once for all that read them."""
    return cut_lineage(extraction.parsed_lines(replies, extra=True), "charge-lines")


def build_ledger_from_lines(mail: DataFrame, lines: DataFrame, port_names: DataFrame, run_id: str | None = None,
                            run_date: dt.date | None = None, after: int = 0) -> DataFrame:
    """The ledger of charge lines as ``stored_lines`` returns them; ``after`` as in ``with_line_ids``."""
    placed = context_lines(mail, with_line_ids(lines, after)).join(
        documents.messages(mail).select("message_id", "received_at"), "message_id", "left")
    return build_ledger(placed, ports.load_port_dictionary(port_names), run_id, run_date)


def manifest(mail: DataFrame, lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Where each extracted invoice and paired BL would be filed."""
    headers = cut_lineage(extraction.invoice_headers(lines), "invoice-headers")
    pairs = archive.pair_bills_of_lading(routes, headers)
    names = documents.attachment_names(mail)
    return archive.suffix_duplicate_names(archive.archive_rows(headers, pairs, names))


def run_summary(mail: DataFrame, lines: DataFrame, routes: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Start time, messages with documents, charge lines extracted, and status."""
    valid = documents.messages_with_documents(mail, routes).agg(F.count_if("valid").alias("messages"))
    counted = lines.agg(F.count("*").alias("charge_lines"))
    row = valid.select(F.lit(1).alias("k"), "messages").join(
        counted.select(F.lit(1).alias("k"), "charge_lines"), "k")
    return row.select(F.lit(started_at).cast("timestamp_ntz").alias("started_at"),
                      F.col("messages").cast("bigint"), F.col("charge_lines").cast("bigint"),
                      F.when(F.col("charge_lines") > 0, F.lit("success"))
                      .otherwise(F.lit("no data")).alias("status"))


def mail_to_ledger(mail: DataFrame, replies: DataFrame, port_names: DataFrame,
                   started_at: dt.datetime, run_id: str | None = None,
                   run_date: dt.date | None = None, booking_cells: DataFrame | None = None,
                   rate_cells: DataFrame | None = None, after: int = 0) -> IntakeResult:
    """The whole intake run; client and rate enrichment are applied when given.

    Attachments are decoded and replies parsed once; all outputs read the stored results. ``after``
    is the largest line id so far (see ``with_line_ids``).
    """
    from .enrich import enrich
    lines = stored_lines(replies)
    routes = cut_lineage(documents.route_documents(mail), "document-routes")
    ledger = build_ledger_from_lines(mail, lines, port_names, run_id, run_date, after)
    if booking_cells is not None or rate_cells is not None:
        # Both matches read the new ledger twice; materialising it once in the shared
        # checkpoint folder keeps body decoding from running four times, and a lost
        # executor restarts from the stored ledger.
        ledger = enrich(cut_lineage(ledger), booking_cells, rate_cells, keep_all=True)
    return IntakeResult(ledger, manifest(mail, lines, routes), run_summary(mail, lines, routes, started_at))


def write_run(run: IntakeResult, path: str) -> IntakeResult:
    """Write the run's ledger, manifest and summary under ``path``; return them read back."""
    written = {}
    for name in ("ledger", "manifest", "summary"):
        table = getattr(run, name)
        table.write.mode("errorifexists").parquet(f"{path}/{name}")
        written[name] = table.sparkSession.read.schema(table.schema).parquet(f"{path}/{name}")
    return IntakeResult(**written)


def invoice_candidates(mail: DataFrame) -> DataFrame:
    """Documents routed to extraction, with their full text."""
    texts = documents.assembled(documents.decoded_documents(mail))
    routes = documents.routed(documents.classified(texts))
    return routes.where("is_invoice").select(*documents.DOC_KEY, "filename", "full_text")

