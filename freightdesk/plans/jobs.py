"""Runnable jobs: each takes a session and the folder holding the landed tables
(``mail_messages``, ``extract_replies``, ``charge_ledger``, ``booking_cells``,
``rate_cells``, ``port_names`` as Parquet) and returns the job's result DataFrame.

Jobs that write (enrichment, partitions, CSV, manifests, stream intake, stored
replies) write under a fresh folder in the session's shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import archive, documents, extraction, matching, ports
from ..operators import ledger as L
from ..operators import rates as R
from ..operators import payments, reports, reviews
from ..operators.graph import shipment_link_groups as _link_groups
from ..operators.ordering import with_ordinal
from ..session import cut_lineage, scratch_path
from ..sources.tables import read_table, table_path
from ..streaming.intake import run_intake_stream
from . import enrich as E
from . import intake, model_calls, reporting

# Start time stamped on the intake summary when a job runs without one.
DEFAULT_STARTED_AT = dt.datetime(2026, 6, 19, 8, 0, 0)
DEFAULT_REQUESTED_AT = dt.datetime(2026, 6, 19, 8, 0, 0)
# Day of the aging report when a job runs without one.
DEFAULT_AS_OF = dt.date(2026, 3, 31)


def _t(spark, d, name):
    return read_table(spark, d, name)


def _ledger(spark, d):
    return _t(spark, d, "charge_ledger")


def _mail(spark, d):
    # Mail lands in many files, written by others.
    return read_table(spark, d, "mail_messages", every_file=True)


def _replies(spark, d):
    return _t(spark, d, "extract_replies")


def _lines(spark, d):
    return extraction.parse_extraction_replies(_replies(spark, d))


def _rate_matches(spark, d):
    return E.rate_matches(_ledger(spark, d), _t(spark, d, "rate_cells"))


def _client_matches(spark, d):
    return E.client_matches(_ledger(spark, d), _t(spark, d, "booking_cells"))


# ---------------------------------------------------------------- ledger, per line

def clean_ledger_text(spark: SparkSession, d: str) -> DataFrame:
    return L.clean_ledger_text(_ledger(spark, d))


def parse_ledger_money(spark: SparkSession, d: str) -> DataFrame:
    return L.parse_ledger_money(_ledger(spark, d))


def parse_due_dates(spark: SparkSession, d: str) -> DataFrame:
    return L.parse_due_dates(_ledger(spark, d))


def due_dates(spark: SparkSession, d: str) -> DataFrame:
    return L.due_dates(_ledger(spark, d))


def etd_month_keys(spark: SparkSession, d: str) -> DataFrame:
    return L.etd_month_keys(_ledger(spark, d))


def invoice_references(spark: SparkSession, d: str) -> DataFrame:
    return L.invoice_references(_ledger(spark, d))


def currency_codes(spark: SparkSession, d: str) -> DataFrame:
    return L.currency_codes(_ledger(spark, d))


def impute_unit_price(spark: SparkSession, d: str) -> DataFrame:
    return L.impute_unit_price(_ledger(spark, d))


def line_totals(spark: SparkSession, d: str) -> DataFrame:
    return L.line_totals(_ledger(spark, d))


def spread_by_container(spark: SparkSession, d: str) -> DataFrame:
    return L.spread_by_container(_ledger(spark, d))


def normalize_container_rates(spark: SparkSession, d: str) -> DataFrame:
    return L.normalize_container_rates(_ledger(spark, d))


def normalize_container_report(spark: SparkSession, d: str) -> DataFrame:
    return L.normalize_container_report(_ledger(spark, d))


def standardize_carriers(spark: SparkSession, d: str) -> DataFrame:
    return L.standardize_carriers(_ledger(spark, d))


def supplier_contacts(spark: SparkSession, d: str) -> DataFrame:
    return L.supplier_contacts(_ledger(spark, d))


def flag_priceable(spark: SparkSession, d: str) -> DataFrame:
    return L.flag_priceable(_ledger(spark, d))


def conform_ledger_headers(spark: SparkSession, d: str) -> DataFrame:
    return L.conform_ledger(_ledger(spark, d))


def read_reviewed_ledger(spark: SparkSession, d: str) -> DataFrame:
    return reporting.read_reviewed_ledger(_ledger(spark, d),
                                          scratch_path(spark, "ledger-quarantine"))


def write_ledger_partition(spark: SparkSession, d: str) -> DataFrame:
    """Write the ledger partitioned by run and read it back."""
    path = scratch_path(spark, "ledger")
    ledger = _ledger(spark, d)
    E.write_runs(ledger, path)
    return spark.read.schema(ledger.schema).parquet(path).select("line_id", "run_id", "run_date", "file_name",
                                           "item", "amount")


# ---------------------------------------------------------------- ledger aggregates

def duplicate_charge_lines(spark: SparkSession, d: str) -> DataFrame:
    return A.duplicate_charge_lines(_ledger(spark, d))


def approx_distinct_bookings(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_distinct_bookings(_ledger(spark, d))


def shipment_link_groups(spark: SparkSession, d: str) -> DataFrame:
    return _link_groups(_ledger(spark, d))


def payables_schedule(spark: SparkSession, d: str) -> DataFrame:
    return A.payables_schedule(_ledger(spark, d))


def bill_totals(spark: SparkSession, d: str) -> DataFrame:
    """Per accounting bill: invoiced total against the total the import carries."""
    return A.bill_totals(_ledger(spark, d))


def invoice_lag_by_supplier(spark: SparkSession, d: str) -> DataFrame:
    """Per supplier and departure month: how late charges reach the ledger."""
    return A.invoice_lag_by_supplier(_ledger(spark, d))


def carrier_lane_volume(spark: SparkSession, d: str) -> DataFrame:
    return A.carrier_lane_volume(_ledger(spark, d))


def client_freight_spend(spark: SparkSession, d: str) -> DataFrame:
    return A.client_freight_spend(_ledger(spark, d), _client_matches(spark, d))


def unpriced_lanes(spark: SparkSession, d: str) -> DataFrame:
    return A.unpriced_lanes(_ledger(spark, d), _rate_matches(spark, d))


def rate_variance_by_lane(spark: SparkSession, d: str) -> DataFrame:
    return A.rate_variance_by_lane(_ledger(spark, d), _rate_matches(spark, d))


# ---------------------------------------------------------------- payments and claims

def reconcile_payments(spark: SparkSession, d: str) -> DataFrame:
    return payments.reconcile_payments(_ledger(spark, d), _t(spark, d, "bill_payments"))


def supplier_invoice_aging(spark: SparkSession, d: str) -> DataFrame:
    return payments.supplier_invoice_aging(_ledger(spark, d), _t(spark, d, "bill_payments"), DEFAULT_AS_OF)


def supplier_claims(spark: SparkSession, d: str) -> DataFrame:
    freight = _ledger(spark, d).where(L.is_ocean_freight())
    return reviews.supplier_claims(_ledger(spark, d), E.rate_matches(freight, _t(spark, d, "rate_cells")))


def booking_costs(spark: SparkSession, d: str) -> DataFrame:
    return reviews.booking_costs(index_booking_rows(spark, d), _ledger(spark, d))


def resent_invoices(spark: SparkSession, d: str) -> DataFrame:
    return reviews.resent_invoices(_lines(spark, d), _mail(spark, d))


def extraction_accuracy(spark: SparkSession, d: str) -> DataFrame:
    return reviews.extraction_accuracy(_replies(spark, d), _ledger(spark, d))


# ---------------------------------------------------------------- ports

def load_port_dictionary(spark: SparkSession, d: str) -> DataFrame:
    return ports.load_port_dictionary(_t(spark, d, "port_names"))


def attach_port_codes(spark: SparkSession, d: str) -> DataFrame:
    dictionary = ports.load_port_dictionary(_t(spark, d, "port_names"))
    return (ports.attach_port_codes(_ledger(spark, d).select("line_id", "loading_port",
                                                             "destination"), dictionary)
            .select("line_id", "pol_code", "pod_code"))


# ---------------------------------------------------------------- booking lists

def index_booking_rows(spark: SparkSession, d: str) -> DataFrame:
    return matching.index_booking_rows(_t(spark, d, "booking_cells"))


def match_clients(spark: SparkSession, d: str) -> DataFrame:
    return _client_matches(spark, d)


def client_match_stats(spark: SparkSession, d: str) -> DataFrame:
    return matching.client_match_stats(_client_matches(spark, d))


# ---------------------------------------------------------------- rate cards

def clean_rate_headers(spark: SparkSession, d: str) -> DataFrame:
    return R.clean_rate_headers(_t(spark, d, "rate_cells"))


def union_rate_sheets(spark: SparkSession, d: str) -> DataFrame:
    return R.union_rate_sheets(_t(spark, d, "rate_cells"))


def resolve_rate_columns(spark: SparkSession, d: str) -> DataFrame:
    cells = _t(spark, d, "rate_cells")
    R.rate_layout(cells)
    return R.resolve_rate_columns(cells)


def resolve_price_columns(spark: SparkSession, d: str) -> DataFrame:
    return R.resolve_price_columns(_t(spark, d, "rate_cells"))


def normalize_rates(spark: SparkSession, d: str) -> DataFrame:
    return R.normalize_rates(_t(spark, d, "rate_cells"))


def rate_card_overlaps(spark: SparkSession, d: str) -> DataFrame:
    return R.rate_card_overlaps(R.normalize_rates(_t(spark, d, "rate_cells")))


def rate_lane_history(spark: SparkSession, d: str) -> DataFrame:
    return R.rate_lane_history(R.sheet_rates(_t(spark, d, "rate_cells")))


def rate_card_coverage(spark: SparkSession, d: str) -> DataFrame:
    ledger, own = _ledger(spark, d), R.sheet_rates(_t(spark, d, "rate_cells"))
    return R.rate_card_coverage(normalize_rates(spark, d), own, _rate_matches(spark, d),
                                E.own_rate_matches(ledger, own))


def match_rates(spark: SparkSession, d: str) -> DataFrame:
    return _rate_matches(spark, d)


def rate_match_stats(spark: SparkSession, d: str) -> DataFrame:
    return matching.rate_match_stats(_rate_matches(spark, d))


def enrich_ledger(spark: SparkSession, d: str) -> DataFrame:
    out = E.enrich_ledger(_ledger(spark, d), _t(spark, d, "booking_cells"),
                          _t(spark, d, "rate_cells"), scratch_path(spark, "enriched-ledger"))
    return out.select("line_id", "run_id", *E.ENRICHED)


# ---------------------------------------------------------------- reports

def booking_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.booking_report(_ledger(spark, d), _client_matches(spark, d))


def accounting_bills(spark: SparkSession, d: str) -> DataFrame:
    return reports.accounting_bills(_ledger(spark, d))


def write_bill_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the bills as CSV import files, one or more per run, and read the files back."""
    bills = reports.with_import_file(reports.accounting_bills(_ledger(spark, d), keep=("run_id",)))
    path = reports.write_csv(bills, scratch_path(spark, "bills"), per=("run_id", "file_no"))
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("multiLine", True).option("escape", '"').csv(path).drop("run_id", "file_no"))


def generate_reports(spark: SparkSession, d: str) -> DataFrame:
    return reporting.generate_reports(_ledger(spark, d), _t(spark, d, "booking_cells"),
                                      scratch_path(spark, "reports"))


# ---------------------------------------------------------------- mail intake

def read_mail_archive(spark: SparkSession, d: str) -> DataFrame:
    return documents.read_mail_archive(_mail(spark, d))


def explode_attachments(spark: SparkSession, d: str) -> DataFrame:
    return documents.explode_attachments(_mail(spark, d))


def filter_pdf_attachments(spark: SparkSession, d: str) -> DataFrame:
    return documents.filter_pdf_attachments(_mail(spark, d))


def safe_file_names(spark: SparkSession, d: str) -> DataFrame:
    return documents.safe_file_names(_mail(spark, d))


def decode_pages(spark: SparkSession, d: str) -> DataFrame:
    return documents.decode_pages(_mail(spark, d))


def assemble_document_text(spark: SparkSession, d: str) -> DataFrame:
    return documents.assemble_document_text(_mail(spark, d))


def classify_documents(spark: SparkSession, d: str) -> DataFrame:
    return documents.classify_documents(_mail(spark, d))


def route_documents(spark: SparkSession, d: str) -> DataFrame:
    return documents.route_documents(_mail(spark, d))


def tag_supplier(spark: SparkSession, d: str) -> DataFrame:
    return documents.tag_supplier(_mail(spark, d))


def clean_message_bodies(spark: SparkSession, d: str) -> DataFrame:
    return documents.clean_message_bodies(_mail(spark, d))


def extract_booking_numbers(spark: SparkSession, d: str) -> DataFrame:
    return documents.extract_booking_numbers(_mail(spark, d))


def extract_order_numbers(spark: SparkSession, d: str) -> DataFrame:
    return documents.extract_order_numbers(_mail(spark, d))


def messages_with_documents(spark: SparkSession, d: str) -> DataFrame:
    return documents.messages_with_documents(_mail(spark, d))


def intake_stats(spark: SparkSession, d: str) -> DataFrame:
    return documents.intake_stats(_mail(spark, d), _t(spark, d, "booking_cells"))


def intake_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Per mailbox and month: how much landed mail became extracted charge lines."""
    return documents.intake_funnel(_mail(spark, d), _lines(spark, d))


def stream_mail_intake(spark: SparkSession, d: str) -> DataFrame:
    """Run the checkpointed intake stream over the landed mail until it is caught up."""
    root = scratch_path(spark, "mail-intake")
    return run_intake_stream(spark, table_path(d, "mail_messages"), f"{root}/table",
                             f"{root}/checkpoint")


# ---------------------------------------------------------------- extraction

def parse_extraction_replies(spark: SparkSession, d: str) -> DataFrame:
    return _lines(spark, d)


def parse_extracted_dates(spark: SparkSession, d: str) -> DataFrame:
    return extraction.parse_extracted_dates(_lines(spark, d))


def reply_retry_stats(spark: SparkSession, d: str) -> DataFrame:
    return extraction.reply_retry_stats(_replies(spark, d))


def apply_supplier_overrides(spark: SparkSession, d: str) -> DataFrame:
    return extraction.apply_supplier_overrides(_lines(spark, d),
                                               documents.tag_supplier(_mail(spark, d)))


def attach_message_context(spark: SparkSession, d: str) -> DataFrame:
    return extraction.attach_message_context(_lines(spark, d),
                                             documents.message_context(_mail(spark, d)))


def extraction_failures(spark: SparkSession, d: str) -> DataFrame:
    mail = _mail(spark, d)
    routes = documents.routed(documents.classified(documents.assemble_document_text(mail)))
    return extraction.extraction_failures(routes, _replies(spark, d), _lines(spark, d))


def invoice_headers(spark: SparkSession, d: str) -> DataFrame:
    return extraction.invoice_headers(_lines(spark, d))


def split_charge_descriptions(spark: SparkSession, d: str) -> DataFrame:
    texts = documents.classified(documents.assemble_document_text(_mail(spark, d)))
    return extraction.split_charge_lines(texts.where(F.col("doc_type") == "INVOICE"))


def extract_charge_lines_labels(spark: SparkSession, d: str) -> DataFrame:
    mail = _mail(spark, d)
    # Written once, since lines are read from the texts in two layouts.
    texts = cut_lineage(intake.invoice_candidates(mail).where("full_text is not null"), "invoice-texts")
    return extraction.label_lines(texts, documents.tag_supplier(mail))


def extract_with_model(spark: SparkSession, d: str) -> DataFrame:
    """Call the rule-based stand-in model on every invoice candidate; store replies."""
    docs = intake.invoice_candidates(_mail(spark, d))
    replies = model_calls.call_model(docs, model_calls.labelled_text_model, "labels-v1",
                                     DEFAULT_REQUESTED_AT)
    return model_calls.store_replies(replies, scratch_path(spark, "model-replies"))


def build_ledger_from_replies(spark: SparkSession, d: str) -> DataFrame:
    return intake.build_ledger_from_lines(_mail(spark, d), intake.stored_lines(_replies(spark, d)),
                                          _t(spark, d, "port_names"))


def mail_to_ledger(spark: SparkSession, d: str) -> DataFrame:
    """Write the run's ledger, archive manifest and summary; return the ledger."""
    run = intake.mail_to_ledger(_mail(spark, d), _replies(spark, d), _t(spark, d, "port_names"),
                                DEFAULT_STARTED_AT, booking_cells=_t(spark, d, "booking_cells"),
                                rate_cells=_t(spark, d, "rate_cells"))
    return intake.write_run(run, scratch_path(spark, "intake-run")).ledger


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    mail = _mail(spark, d)
    return intake.run_summary(mail, _lines(spark, d), documents.route_documents(mail), DEFAULT_STARTED_AT)


def lines_in_arrival_order(spark: SparkSession, d: str) -> DataFrame:
    lines = _lines(spark, d).select("message_id", "attachment_idx", "line_idx", "item")
    ranked = with_ordinal(lines, ["message_id", "attachment_idx", "line_idx"])
    return (ranked.select("ordinal", "message_id", "attachment_idx", "line_idx", "item")
            .orderBy("ordinal"))


# ---------------------------------------------------------------- archive

def _archive_manifest(spark, d):
    mail = _mail(spark, d)
    # Written first, since numbering the names reads its input twice.
    routes = cut_lineage(documents.route_documents(mail), "document-routes")
    return intake.manifest(mail, _lines(spark, d), routes)


def pair_bills_of_lading(spark: SparkSession, d: str) -> DataFrame:
    return archive.pair_bills_of_lading(documents.route_documents(_mail(spark, d)),
                                        extraction.invoice_headers(_lines(spark, d)))


def suffix_duplicate_names(spark: SparkSession, d: str) -> DataFrame:
    return _archive_manifest(spark, d)


def archive_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Write the manifest table and return it read back."""
    return cut_lineage(_archive_manifest(spark, d), "archive-manifest")
