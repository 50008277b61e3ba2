"""Payments, claims, booking costs, resent invoices, extraction accuracy and rate history, each
against rows written by hand. All suppliers, numbers, mails and replies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from freightdesk.plans import jobs
from freightdesk.plans.enrich import client_matches
from freightdesk.sources.tables import read_table

from .builders import cells, folder, ledger_row, write

D = Decimal


@pytest.fixture(scope="module")
def case(spark):
    path = folder()
    day, due = dt.date(2026, 1, 1), "15/02/2026"
    sea = {"item": "Ocean Freight", "carrier": "ZIM", "loading_port_code": "CNSHA", "destination_code": "USLAX",
           "etd": dt.date(2026, 1, 10), "container_type": "20GP"}
    write(spark, path, "charge_ledger", [
        ledger_row(1, supplier_name="Acme", file_no="f1", fileno="INV1", amount="100", quantity="1", due_date=due,
                   invoice_date=day, booking_no="B1", obl="O1", carrier="Zim"),
        ledger_row(2, supplier_name=" Acme ", file_no="F1", fileno="INV1", amount="1.2.3", obl="O1", booking_no="TBA",
                   invoice_date=day, due_date=due),
        ledger_row(3, supplier_name="Acme", file_no="f1", fileno="INV1", amount="100", quantity="1", due_date=due,
                   invoice_date=day, booking_no="B9", obl="O1", carrier="Zim"),
        ledger_row(4, supplier_name="Acme", file_no="F2", amount="50", invoice_date=day, currency="EUR",
                   booking_no="B2", obl="B1"),
        ledger_row(5, file_no="F3", amount="-20", booking_no="TBA"),
        ledger_row(6, supplier_name="Acme", file_no="F4", amount="2400", quantity="2", unit_price="1200",
                   invoice_date=dt.date(2026, 5, 1), **sea),
    ])
    payments = [(1, dt.date(2026, 2, 1), "acme", "USD", "F1/O1", "200"),
                (2, dt.date(2026, 2, 1), "Acme", "$", " f1/o1 ", "60"),
                (3, dt.date(2026, 6, 1), "Acme", "EUR", "F2/B1", "50"),
                (4, dt.date(2026, 2, 1), "Acme", None, None, "n/a")]
    spark.createDataFrame(payments, "payment_id long, paid_on date, supplier_name string, currency string, "
                          "bill_ref string, amount string").write.parquet(f"{path}/bill_payments.parquet")
    write(spark, path, "booking_cells", cells("b.xlsx", 0, "Jan", ["Client", "Booking", "OBL"], [
        ["Rik", "B1", "O1"], ["Vor", "TBA", "B2"], ["Sol", "TBA", None]]))
    write(spark, path, "rate_cells",
          cells("r.xlsx", 0, "A", ["Month", "Carrier", "POL Code", "POD Code", "20GP", "Effective Date", "Expiry Date"],
                [["1", "ZIM", "CNSHA", "USLAX/USOAK, USLAX", "1000", "2026-01-01", "2026-01-31"],
                 ["2", "ZIM", "CNSHA", "USLAX", "900", "2026-02-01", "2026-02-28"]])
          + cells("r.xlsx", 1, "B", ["Month", "Line", "POL", "POD", "20FT", "生效日期", "到期日期"],
                  [["3", "Zim", "CNSHA", "USLAX", "1100", "2026-03-01", "2026-03-31"]]))
    write(spark, path, "mail_messages", [
        {"message_id": 7, "received_at": dt.datetime(2026, 1, 2), "mailbox": "in", "attachments": []},
        {"message_id": 7, "received_at": dt.datetime(2026, 1, 2), "mailbox": "in", "attachments": []},
        {"message_id": 8, "received_at": dt.datetime(2026, 1, 1), "mailbox": "in", "attachments": []}])

    def reply(n, message, *lines):
        return {"reply_id": n, "message_id": message, "attachment_idx": 0, "model": "m",
                "requested_at": dt.datetime(2026, 1, 3), "content": json.dumps(lines)}

    write(spark, path, "extract_replies", [
        reply(1, 7, {"InvoiceNo": "inv1", "USD": "10", "Carrier": "ZIM", "OBL": "X", "OriginalFileNo": "F1",
                     "DATE": "01/01/2026"}, {"InvoiceNo": "INV1 ", "USD": "5"}),
        reply(2, 8, {"InvoiceNo": "INV1", "USD": "bad 1.2.3"}), reply(3, 9, {"InvoiceNo": "INV1", "USD": "7"}),
        reply(4, 9 + 1, {"InvoiceNo": "INV2"}), reply(5, 11, {"InvoiceNo": " "})])
    return path


def test_payments_settle_bills(spark, case):
    rows = {(r.contact_name, r.bill_ref, r.currency_code): r for r in jobs.reconcile_payments(spark, case).collect()}
    got = {k: (r.billed, r.payments, r.paid, r.open_amount, r.status) for k, r in rows.items()}
    assert got == {
        ("Acme", "F1/O1", "USD"): (D(200), 1, D(60), D(140), "part_paid"),
        ("acme", "F1/O1", "USD"): (D(0), 1, D(200), D(-200), "no_bill"),
        ("Acme", "F2/B1", "EUR"): (D(50), 1, D(50), D(0), "settled"),
        (None, "F3", "USD"): (D(-20), 0, D(0), D(-20), "credit"),
        ("Acme", "F4", "USD"): (D(2400), 0, D(0), D(2400), "unpaid"),
        ("Acme", "", "USD"): (D(0), 1, D(0), D(0), "no_bill")}
    assert rows["Acme", "F1/O1", "USD"].due_on == dt.date(2026, 2, 15)


def test_aging_knows_only_what_was_there_on_the_day(spark, case):
    rows = {(r.contact_name, r.currency_code): r for r in jobs.supplier_invoice_aging(spark, case).collect()}
    assert set(rows) == {("Acme", "USD"), ("Acme", "EUR"), (None, "USD")}
    usd, eur, none = rows["Acme", "USD"], rows["Acme", "EUR"], rows[None, "USD"]
    assert (usd.open_bills, usd.days_31_60, usd.total_open) == (1, D(140), D(140))   # 44 days late
    assert (eur.open_bills, eur.days_31_60) == (1, D(50))                           # paid only in June
    assert (none.open_bills, none.no_due_date, none.total_open) == (1, D(-20), D(-20))


def test_claims_for_repeats_and_high_freight(spark, case):
    rows = {r.invoice_ref: r for r in jobs.supplier_claims(spark, case).collect()}
    assert set(rows) == {"f1/O1", "F4"}
    assert (rows["f1/O1"].repeated_lines, rows["f1/O1"].claim) == (1, D(100))
    assert (rows["F4"].overcharged_lines, rows["F4"].overcharge, rows["F4"].claim) == (1, D(400), D(400))


def test_costs_count_a_line_once_per_booking_row(spark, case):
    got = {(r.client, r.currency_code): (r.lines, r.amount) for r in jobs.booking_costs(spark, case).collect()}
    assert got == {("Rik", "USD"): (3, D(200)), ("Rik", "EUR"): (1, D(50)), ("Vor", "EUR"): (1, D(50)),
                   ("Sol", None): (0, D(0))}


def test_invoice_in_three_documents(spark, case):
    row, = jobs.resent_invoices(spark, case).collect()
    assert tuple(row) == ("INV1", 3, 3, 8, 0, dt.datetime(2026, 1, 1), D(0), D(15))


def test_accuracy_against_the_ledger(spark, case):
    got = {r.field: (r.documents, r.agreed, r.missed, r.wrong) for r in jobs.extraction_accuracy(spark, case).collect()}
    assert len(got) == 10
    assert got["carrier"] == (3, 3, 0, 0)        # one ledger line lacks a carrier, like two replies
    assert got["obl"] == (3, 0, 2, 1) and got["file_no"] == (3, 1, 2, 0)
    assert got["invoice_date"] == (3, 1, 2, 0) and got["etd"] == (3, 3, 0, 0)


def test_history_reads_each_sheet_under_its_own_headers(spark, case):
    rows = jobs.rate_lane_history(spark, case).orderBy("pod_code", "period_no").collect()
    assert [(r.pod_code, r.period_no, r.price_20gp, r.change_20gp, r.rate_rows) for r in rows] == [
        ("USLAX", 1, D(1000), None, 1), ("USLAX", 2, D(900), D(-100), 1), ("USLAX", 3, D(1100), D(200), 1),
        ("USOAK", 1, D(1000), None, 1)]
    coverage = {r.sheet_idx: tuple(r)[2:] for r in jobs.rate_card_coverage(spark, case).collect()}
    assert coverage == {0: (2, 2, 2, 1, 1), 1: (1, 0, 1, 0, 0)}


def test_client_match_splits_a_frequent_key(spark, case):
    """Both sides of the join on keys are shuffled for it, so Spark can split a skewed key."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = client_matches(read_table(spark, case, "charge_ledger"), read_table(spark, case, "booking_cells"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(shared" in plan


def test_display_headers_of_an_edited_ledger_are_known(spark):
    from freightdesk.operators.ledger import conform_ledger
    df = spark.createDataFrame([("a", "b", "c", "d", "e")],
                               ["Loading Port", "UNIT PRICE", "Booking No.", "my notes", "Supplier Name"])
    got = conform_ledger(df)
    assert set(got.columns) == {"loading_port", "unit_price", "booking_no", "my notes", "supplier_name"}


def test_ledger_without_booking_numbers_is_refused(spark, case):
    from freightdesk.plans.reporting import UnusableLedger, check_ledger
    with pytest.raises(UnusableLedger, match="booking_no"):
        check_ledger(read_table(spark, case, "charge_ledger").drop("booking_no"))


def test_line_ids_are_exact_for_places_of_any_size(spark):
    from freightdesk.plans.intake import with_line_ids
    places = [(m, a, n) for m in (-5, 0, 7, 1 << 50, (1 << 63) - 1) for a in (0, 1, 5000) for n in (0, 1, 100_000)]
    lines = spark.createDataFrame(places, "message_id long, attachment_idx int, line_idx int")
    ids = {tuple(r)[:3]: r.line_id for r in with_line_ids(lines.repartition(3), 1000).collect()}
    again = {tuple(r)[:3]: r.line_id for r in with_line_ids(lines.repartition(5), 1000).collect()}
    assert ids == again and set(ids) == set(places)
    assert [ids[p] for p in sorted(places)] == sorted(set(ids.values())) and min(ids.values()) > 1000


def test_text_free_documents_are_not_sent_and_attempts_are_ordered(spark):
    from freightdesk.plans.model_calls import call_model

    def broken(text):
        raise ValueError("no answer")

    docs = spark.createDataFrame([(1, 0, "invoice"), (2, 0, None), (3, 0, "  ")],
                                 "message_id long, attachment_idx int, full_text string")
    rows = call_model(docs, broken, "m", dt.datetime(2026, 1, 1), max_attempts=3).collect()
    assert {r.message_id for r in rows} == {1} and len({r.requested_at for r in rows}) == 3
