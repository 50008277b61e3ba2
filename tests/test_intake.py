"""Mail intake on small messages built here: decoding, classification, booking numbers,
stored replies, the checkpointed stream and run partitions. All content is made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from freightdesk.plans import jobs
from freightdesk.sources.tables import read_table

from .builders import folder, ledger_row, write

T0 = dt.datetime(2025, 1, 2, 9, 0, 0)


def pdf(*pages: str, tail: bytes = b"\x00\xff\xfe binary objects") -> bytes:
    return b"%PDF-1.4\n" + "\f".join(pages).encode("utf-8") + b"\n%%EOF\n" + tail


def message(mid, attachments, subject="", text=None, html=None, at=T0):
    return {"message_id": mid, "received_at": at, "mailbox": "ap", "sender": "a@b.example",
            "subject": subject, "text": text, "html": html,
            "attachments": [{"filename": n, "payload": p} for n, p in attachments]}


LONG = "x" * 600
MAIL = [
    message(1, [("inv.pdf", pdf("INVOICE\nTOTAL 10", "page two")),
                ("bank details.pdf", pdf("BANK DETAILS")),
                ("photo.jpg", b"\xff\xd8"),
                ("x.PDF", None),
                ("y.pdf", b"%PDF-1.4\n\n%%EOF\nrest"),
                ("z.pdf", b"not a pdf at all")],
            subject="ORDER NO AB12 srts", text="ORDER nbr : abc-12345"),
    message(2, [("a.pdf", pdf("Remit to BANK DETAILS\nINVOICE")),
                ("HBL 77.pdf", pdf("whatever")),
                ("hbl invoice.pdf", pdf("INVOICE\nTELEX RELEASE FEE")),
                ("b.pdf", pdf("BILL OF LADING\nINVOICE\nTOTAL")),
                ("c.pdf", pdf("INVOICE " + LONG + " BILL OF LADING TOTAL")),
                ("d.pdf", pdf("DEBIT NOTE")),
                ("e.pdf", pdf("SEA WAYBILL")),
                ("f.pdf", pdf("hello")),
                ("g.pdf", pdf("", "  ", "INVOICE on page three"))],
            subject="Booking", text="Booking confirmation"),
    message(3, [], text=None, html="Booking&nbsp;No:&#8203; bk-99887 &amp; more"),
    message(4, [], text="Booking No.: X12345"),
    message(5, [], text="Booking #=XY1234 and Booking Ref ZZZZ99"),
    message(6, [], text="Booking Ref ABCD123"),
]


@pytest.fixture(scope="module")
def mail_dir(spark):
    path = folder()
    write(spark, path, "mail_messages", MAIL + [MAIL[0]])  # message 1 landed twice
    return path


def test_decode_pages_error_rows_and_pages(spark, mail_dir):
    rows = {(r.message_id, r.attachment_idx, r.page_no): (r.text, r.error)
            for r in jobs.decode_pages(spark, mail_dir).where("message_id = 1").collect()}
    assert rows[(1, 0, 1)] == ("INVOICE\nTOTAL 10", None)
    assert rows[(1, 0, 2)] == ("page two", None)
    for idx in (3, 4, 5):
        text, error = rows[(1, idx, None)]
        assert text is None and error
    assert not any(k[1] in (1, 2) for k in rows)   # bank-detail sheet and JPEG are skipped
    assert len(rows) == 5


def test_assemble_skips_blank_pages(spark, mail_dir):
    r = (jobs.assemble_document_text(spark, mail_dir)
         .where("message_id = 2 and attachment_idx = 8").collect()[0])
    assert r.full_text == "INVOICE on page three\n"
    assert r.first_page == "" and r.n_pages == 3 and r.readable


def test_classify_every_rule(spark, mail_dir):
    got = {(r.message_id, r.attachment_idx): r.doc_type
           for r in jobs.classify_documents(spark, mail_dir).collect()}
    assert got == {
        (1, 0): "INVOICE", (1, 3): "UNKNOWN", (1, 4): "UNKNOWN", (1, 5): "UNKNOWN",
        (2, 0): "IGNORE", (2, 1): "BL", (2, 2): "BL", (2, 3): "BL", (2, 4): "INVOICE",
        (2, 5): "INVOICE", (2, 6): "BL", (2, 7): "UNKNOWN", (2, 8): "UNKNOWN",
    }


def test_routes_and_messages(spark, mail_dir):
    routes = {(r.message_id, r.attachment_idx): (r.is_invoice, r.is_bl)
              for r in jobs.route_documents(spark, mail_dir).collect()}
    assert (2, 0) not in routes and routes[(2, 7)] == (True, True)
    per = {r.message_id: (r.n_documents, r.valid, r.to_extract)
           for r in jobs.messages_with_documents(spark, mail_dir).collect()}
    assert per[1] == (4, True, True) and per[3] == (0, False, False)
    assert len(per) == 6


def test_booking_numbers(spark, mail_dir):
    got = {r.message_id: r.booking_no
           for r in jobs.extract_booking_numbers(spark, mail_dir).collect()}
    assert got == {1: "ABC-12345", 2: "CONFIRMATION", 3: "BK-99887", 4: None, 5: "XY1234",
                   6: "ABCD123"}


def test_order_numbers_and_supplier(spark, mail_dir):
    orders = {r.message_id: r.order_no
              for r in jobs.extract_order_numbers(spark, mail_dir).collect()}
    assert orders[1] == "AB12" and orders[2] is None
    tags = {r.message_id: r.supplier_type for r in jobs.tag_supplier(spark, mail_dir).collect()}
    assert tags[1] == "SRTS" and tags[2] == "OTHER"


REPLIES = [
    # reply_id, message, attachment, minutes after T0, content, error
    (1, 1, 0, 0, '[{"InvoiceNo": "A1", "USD": 100}]', None),
    (2, 1, 0, 5, '```json\n[{"InvoiceNo": "A2", "XUSD": "2"}, {"InvoiceNo": "A2"}]\n```', None),
    (3, 1, 3, 0, '{"InvoiceNo": " B ", "invoiceno": "ignored"}', None),
    (4, 1, 3, 9, None, "Timeout after 60 s"),
    (5, 2, 0, 0, 'Here is the data: [{"InvoiceNo": "C"}]', None),
    (6, 2, 1, 0, "[]", None),
    (7, 2, 2, 0, '[{"InvoiceNo": "D"}, 5]', None),
    (8, 2, 3, 0, '[{"InvoiceNo": "E"', None),
    (9, 2, 4, 0, '[{"InvoiceNo": "F1"}]', None),
    (10, 2, 4, 0, '[{"InvoiceNo": "F2"}]', None),
]


@pytest.fixture(scope="module")
def reply_dir(spark, mail_dir):
    write(spark, mail_dir, "extract_replies", [
        {"reply_id": i, "message_id": m, "attachment_idx": a,
         "requested_at": T0 + dt.timedelta(minutes=t), "model": "m1", "content": c, "error": e}
        for i, m, a, t, c, e in REPLIES])
    return mail_dir


def test_parse_replies(spark, reply_dir):
    got = {(r.message_id, r.attachment_idx, r.line_idx): (r.invoice_no, r.quantity, r.amount)
           for r in jobs.parse_extraction_replies(spark, reply_dir).collect()}
    assert got == {(1, 0, 0): ("A2", "2", None), (1, 0, 1): ("A2", None, None),
                   (1, 3, 0): (" B ", None, None), (2, 4, 0): ("F2", None, None)}


def test_extraction_failures(spark, reply_dir):
    got = {(r.message_id, r.attachment_idx): (r.reason, r.n_calls, r.last_error)
           for r in jobs.extraction_failures(spark, reply_dir).collect()}
    assert got[(1, 4)] == ("unreadable", 0, None)
    assert got[(2, 5)] == ("no_reply", 0, None)
    assert (1, 0) not in got and (1, 3) not in got


def test_stream_restart_adds_nothing(spark, mail_dir):
    from freightdesk.streaming.intake import run_intake_stream
    src, out = folder(), folder()
    first = MAIL[:3]
    write(spark, src, "mail_messages", first + [first[0]])
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    source = os.path.join(src, "mail_messages.parquet")
    run_intake_stream(spark, source, table, ckpt)
    # A second landing: one new message, one repeat of an already ingested message.
    more = folder()
    write(spark, more, "mail_messages", [MAIL[3], MAIL[0]])
    import shutil
    shutil.copy(next(p for p in _files(f"{more}/mail_messages.parquet")),
                os.path.join(source, "part-more.parquet"))
    result = run_intake_stream(spark, source, table, ckpt).collect()
    again = run_intake_stream(spark, source, table, ckpt).collect()
    ids = sorted(r.message_id for r in result)
    assert ids == [1, 2, 3, 4] and sorted(again) == sorted(result)
    row = {r.message_id: r for r in result}[1]
    assert (row.supplier_type, row.n_attachments, row.n_pdf) == ("SRTS", 6, 4)


def _files(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def test_run_partitions_rewrite_only_their_run(spark):
    from freightdesk.plans.enrich import write_runs
    path, out = folder(), folder()
    rows = [ledger_row(1, run_id="r1"), ledger_row(2, run_id="r1"),
            ledger_row(3, run_id="r2", run_date=dt.date(2025, 2, 1))]
    write(spark, path, "charge_ledger", rows)
    ledger = read_table(spark, path, "charge_ledger")
    write_runs(ledger, out)
    write_runs(ledger.where("run_id = 'r1'"), out)
    write_runs(ledger.where("run_id = 'r1' and line_id = 1"), out)
    back = sorted((r.line_id, r.run_id) for r in spark.read.parquet(out).collect())
    assert back == [(1, "r1"), (3, "r2")]
