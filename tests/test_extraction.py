"""Extraction without a model, calls to a supplied model, and charge-line splitting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from freightdesk.functions import parse_lenient
from freightdesk.operators.extraction import label_lines
from freightdesk.plans import jobs, model_calls

FIELDS = ("invoice_no", "original_file_no", "hbl", "obl", "item", "quantity", "amount",
          "unit_price", "carrier", "loading_port", "destination")


def test_label_extraction_agrees_with_stored_replies(spark, sf001):
    """Held-out check: the stored model replies for the same invoices are the yardstick.

    Label rules must find the same charge lines and agree on the fields a model reads
    verbatim; dates are compared after parsing, since replies reformat them.
    """
    key = ["message_id", "attachment_idx", "line_idx"]
    lab = jobs.extract_charge_lines_labels(spark, sf001).alias("a")
    rep = jobs.parse_extraction_replies(spark, sf001).alias("b")
    both = lab.join(rep, key)
    n = both.count()
    assert n >= 0.9 * rep.count()
    for c in FIELDS:
        same = both.where(F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
                          | (F.col(f"a.{c}").try_cast("double")
                             == F.col(f"b.{c}").try_cast("double"))).count()
        assert same >= 0.97 * n, c
    etd = both.where(parse_lenient(F.col("a.etd")).eqNullSafe(parse_lenient(F.col("b.etd"))))
    assert etd.count() >= 0.97 * n


def test_each_supplier_type_has_its_own_labels(spark):
    # A made-up invoice with a label of the SRTS layout and one that only other suppliers use.
    text = "Invoice #: X9\nInvoice No: S1\nOrigin: Genoa\nFREIGHT 2 X USD 10.00/40HQ 20.00"
    docs = spark.createDataFrame([(1, 0, text), (2, 0, text)],
                                 "message_id long, attachment_idx int, full_text string")
    tags = spark.createDataFrame([(1, "SRTS"), (2, "OTHER")], "message_id long, supplier_type string")
    got = {r.message_id: (r.invoice_no, r.loading_port) for r in label_lines(docs, tags).collect()}
    assert got == {1: ("S1", None), 2: ("X9", "Genoa")}


def test_split_charge_round_trip(spark):
    # Made-up SRTS-style charge lines rendered from known values, then read back.
    lines = [("OCEAN FREIGHT", "4", "2,337.250", "40GP", "9,349.00"),
             ("TELEX RELEASE FEE", "1", "78.790", None, "78.79"),
             ("BUNKER ADJ FACTOR", "2.5", "100", "40' HQ", "250")]
    text = "Description  Qty  Rate  Amount\n" + "\n".join(
        f"{item}   {q} X USD {u}{'/' + ct if ct else ''}   {a}" for item, q, u, ct, a in lines) \
        + "\nBAD LINE x X USD 1 2\n"
    docs = spark.createDataFrame([(1, 0, text)], "message_id long, attachment_idx int, full_text string")
    from freightdesk.operators.extraction import split_charge_lines
    got = [(r.line_no, r.item, r.quantity, r.unit_price, r.container_type, r.amount)
           for r in split_charge_lines(docs).orderBy("line_no").collect()]
    assert got == [(0, "OCEAN FREIGHT", Decimal("4"), Decimal("2337.25"), "40GP", Decimal("9349")),
                   (1, "TELEX RELEASE FEE", Decimal("1"), Decimal("78.79"), None, Decimal("78.79")),
                   (2, "BUNKER ADJ FACTOR", Decimal("2.5"), Decimal("100"), "40' HQ", Decimal("250"))]


def test_model_calls_retry_and_never_stop(spark):
    # A made-up model that fails on texts mentioning FAIL and answers JSON otherwise.
    def model(text: str) -> str:
        if "FAIL" in text:
            raise TimeoutError("no answer within 60 s")
        return '[{"InvoiceNo": "%s"}]' % text.split()[0]

    docs = spark.createDataFrame([(1, 0, "INV1 ok"), (1, 1, "FAIL always"), (2, 0, "INV3 ok")],
                                 "message_id long, attachment_idx int, full_text string")
    t0 = dt.datetime(2025, 1, 1)
    replies = model_calls.call_model(docs, model, "stand-in", t0, max_attempts=3).collect()
    by_doc = {}
    for r in replies:
        by_doc.setdefault((r.message_id, r.attachment_idx), []).append(r)
    assert len(by_doc[(1, 0)]) == 1 and by_doc[(1, 0)][0].content == '[{"InvoiceNo": "INV1"}]'
    failed = by_doc[(1, 1)]
    assert len(failed) == 3 and all(r.content is None and "TimeoutError" in r.error for r in failed)
    assert len({r.reply_id for r in replies}) == len(replies)


def test_extract_with_model_job_stores_replies(spark, sf001):
    stored = jobs.extract_with_model(spark, sf001)
    candidates = jobs.route_documents(spark, sf001).where("is_invoice").join(
        jobs.assemble_document_text(spark, sf001).where("full_text is not null"),
        ["message_id", "attachment_idx"], "left_semi")
    assert stored.select("message_id", "attachment_idx").distinct().count() == candidates.count()


def test_intake_ledger_properties(spark, sf001):
    """One ledger row per parsed charge line, unique ids, and the projection rules."""
    ledger = jobs.build_ledger_from_replies(spark, sf001)
    lines = jobs.parse_extraction_replies(spark, sf001)
    assert ledger.count() == lines.count()
    assert ledger.select("line_id").distinct().count() == ledger.count()
    joined = ledger.join(lines.select("message_id", "attachment_idx", "line_idx", "invoice_no",
                                      "original_file_no"),
                         ["message_id", "attachment_idx", "line_idx"])
    bad_fileno = joined.where(~F.col("fileno").eqNullSafe(
        F.coalesce(F.nullif(F.trim("invoice_no"), F.lit("")),
                   F.nullif(F.trim("original_file_no"), F.lit("")))))
    assert bad_fileno.count() == 0
    assert ledger.where(F.col("currency").isNull()).count() == 0
    tags = jobs.tag_supplier(spark, sf001)
    srts = ledger.join(tags, "message_id").where(F.col("supplier_type") == "SRTS")
    assert srts.where((F.col("supplier_name") != "SRTS") | (F.col("currency") != "USD")).count() == 0
