"""Readers for landed files and the pluggable options of lookup and matching.
All files, names and codes here are made up for the tests."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

from freightdesk.operators import documents, matching, ports
from freightdesk.plans import enrich
from freightdesk.sources.pdf import payload_decoder
from freightdesk.sources import sheets
from freightdesk.sources.sheets import read_csv_sheets, read_port_json
from freightdesk.sources.tables import read_table

import pytest

from .builders import cells as sheet_cells
from .builders import folder, ledger_row, write
from .test_intake import MAIL
from .test_rate_matching import CARD, HEADERS, LINES, d


@pytest.fixture(scope="module")
def priced_dir(spark):
    path = folder()
    write(spark, path, "rate_cells", sheet_cells("card.xlsx", 0, "Rates", HEADERS, CARD))
    write(spark, path, "charge_ledger", [
        ledger_row(i, carrier=c, loading_port_code=pol, destination_code=pod,
                   etd=d(etd) if etd else None, container_type=ct)
        for i, c, pol, pod, etd, ct in LINES])
    return path


def test_csv_sheets_round_trip(spark):
    root = folder()
    book = os.path.join(root, "bookings_2025.xlsx")
    os.makedirs(book)
    with open(os.path.join(book, "0_Jan.csv"), "w", encoding="utf-8-sig") as f:
        f.write('Customer,Booking No,Remark\nAcme Trading,BK1,"a, b"\n,BK2\n')
    with open(os.path.join(book, "1_Feb.csv"), "w", encoding="utf-8") as f:
        f.write("CLIENT,HBL\n")
    got = sorted(tuple(r) for r in read_csv_sheets(spark, root).collect())
    assert got == [
        ("bookings_2025.xlsx", 0, "Jan", 2, 0, "Customer", "Acme Trading"),
        ("bookings_2025.xlsx", 0, "Jan", 2, 1, "Booking No", "BK1"),
        ("bookings_2025.xlsx", 0, "Jan", 2, 2, "Remark", "a, b"),
        ("bookings_2025.xlsx", 0, "Jan", 3, 0, "Customer", None),
        ("bookings_2025.xlsx", 0, "Jan", 3, 1, "Booking No", "BK2"),
        ("bookings_2025.xlsx", 0, "Jan", 3, 2, "Remark", None),
    ]
    index = matching.index_booking_rows(read_csv_sheets(spark, root))
    assert {(r.token, r.client, r.position) for r in index.collect()} == {
        ("ACME TRADING", "Acme Trading", "Jan-row2"), ("BK1", "Acme Trading", "Jan-row2"),
        ("A, B", "Acme Trading", "Jan-row2"), ("BK2", None, "Jan-row3")}


def test_sheet_files_come_back_unchanged(spark):
    root = folder()
    values = ["007", " outer ", 'say "x", ok', "two\r\nlines\nthree", "漢字", "x" * 200_000, " \t", "", '"']
    headers = ["No", "", "Ref", "Ref", " Ref ", "a;b", "h", "i", "j"]
    place = os.path.join(root, "one", "workbook=a%2Fb.xlsx", "sheet_idx=12", "sheet=__HIVE_DEFAULT_PARTITION__")
    os.makedirs(place)
    with open(os.path.join(place, "part-0.txt"), "w", encoding="utf-8", newline="") as file:
        out = csv.writer(file, delimiter=";", lineterminator="\n")
        out.writerow(headers)
        file.write("\n\n")
        out.writerows([values, values])
    os.makedirs(os.path.join(root, "two", "book"))
    for name, text in (("0_empty.csv", ""), ("1_header.csv", "A;B\n"), ("_SUCCESS", "A\n1\n"), ("notes.md", "A\n1\n")):
        with open(os.path.join(root, "two", "book", name), "w") as file:
            file.write(text)
    one, two = os.path.join(root, "one"), os.path.join(root, "two")
    got = sorted(map(tuple, sheets.load_sheet_files(spark, {"x": one, "y": two}, ";").collect()))
    assert got == sorted(("x", "a/b.xlsx", 12, "", row, c, headers[c], value) for row in (4, 5)
                         for c, value in enumerate(values) if value.strip())
    with pytest.raises(sheets.NoSheets):
        sheets.load_sheet_files(spark, {"y": two}, ";")


def test_sheets_are_read_in_blocks(monkeypatch):
    root = folder()
    for name, rows in (("a.csv", 3), ("b.csv", 50), ("c.csv", 1), ("d.csv", 1)):
        with open(os.path.join(root, name), "w") as file:
            file.write("h,i\n" + "1,2\n" * rows)
    monkeypatch.setattr(sheets, "BLOCK_CELLS", 7)
    monkeypatch.setattr(sheets, "TASK_BYTES", 40)
    reader = sheets.SheetReader(root, ",")
    tasks = reader.partitions()
    assert [[os.path.basename(p)[0] for p in t.paths] for t in tasks] == [["a"], ["b"], ["c", "d"]]
    blocks = [b for t in tasks for b in reader.read(t)]
    assert max(b.num_rows for b in blocks) == 7 and sum(b.num_rows for b in blocks) == 110


def test_port_json_with_byte_order_mark(spark):
    path = os.path.join(folder(), "ports.json")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('{"SHANGHAI": "CNSHA", "LOSANGELES": "USLAX", "Ningbo": "CNNGB"}')
    got = {r.name: r.code for r in read_port_json(spark, path).collect()}
    assert got == {"SHANGHAI": "CNSHA", "LOSANGELES": "USLAX", "Ningbo": "CNNGB"}
    assert read_port_json(spark, os.path.join(folder(), "missing.json")).count() == 0


def test_squashed_port_lookup(spark):
    names = spark.createDataFrame([("LOSANGELES", "USLAX"), ("SHANGHAI", "CNSHA")],
                                  "name string, code string")
    lines = spark.createDataFrame([(1, "Los Angeles", "shanghai "), (2, "Los-Angeles, US", None)],
                                  "line_id long, loading_port string, destination string")
    strict = {r.line_id: (r.pol_code, r.pod_code) for r in ports.attach_port_codes(
        lines, ports.load_port_dictionary(names)).collect()}
    loose = {r.line_id: (r.pol_code, r.pod_code) for r in ports.attach_port_codes(
        lines, ports.load_port_dictionary(names, squash=True), squash=True).collect()}
    assert strict == {1: (None, "CNSHA"), 2: (None, None)}
    assert loose == {1: ("USLAX", "CNSHA"), 2: (None, None)}


def test_plugged_in_decoder(spark):
    path = folder()
    write(spark, path, "mail_messages", MAIL[:1])
    mail = read_table(spark, path, "mail_messages")

    def upper_pages(payload):
        if payload is None:
            raise ValueError("nothing to read")
        return [bytes(payload)[:8].decode("latin-1").upper()], None

    rows = {(r.attachment_idx, r.page_no): (r.text, r.error)
            for r in documents.decode_pages(mail, payload_decoder(upper_pages)).collect()}
    assert rows[(0, 1)] == ("%PDF-1.4", None)
    assert rows[(3, None)][0] is None and "ValueError" in rows[(3, None)][1]


def test_report_container_rule_for_pricing(spark, priced_dir):
    from freightdesk.functions import container_type_report
    ledger = read_table(spark, priced_dir, "charge_ledger")
    cells = read_table(spark, priced_dir, "rate_cells")
    default = {r.line_id: r.standard_price for r in enrich.rate_matches(ledger, cells).collect()}
    report = {r.line_id: r.standard_price
              for r in enrich.rate_matches(ledger, cells, container_type_report).collect()}
    assert default[1] == Decimal("2000") and report[1] == Decimal("2100")   # 40HC
