"""Rate cards and rate matching on small cards and ledgers built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from freightdesk.plans import jobs

from .builders import cells, folder, ledger_row, write

HEADERS = ["Month", "Carrier", "POL Code", "POD Code", "20GP", "40GP", "40 HQ",
           "Effective Date", "Expiry Date"]
CARD = [
    ["202501", "MAERSK", "CNSHA", "USLAX, USLGB", "1000", "2,000", "2100",
     "2025-01-01", "2025-01-31"],
    ["202501", "MAERSK", "CNSHA", "USLAX", "1100", "2200", "", "2025-01-15", "2025-02-28"],
    ["open", "YANG MING", "CNSHA", "DEHAM", "USD 900", "N/A", "1900", "",
     "until further notice"],
    ["202503", "ONE", "CNSHA", "USNYC", "1200", "2400", "2500", "2025/03/01 00:00:00",
     "31/03/2025"],
    # Effective after expiry: an empty validity range that overlaps and prices nothing.
    ["202502", "MAERSK", "CNSHA", "USLAX", "1", "2", "3", "2025-02-10", "2025-02-01"],
    # Overlaps row 3 (same lane, February); row 3 comes first and keeps deciding.
    ["202502", "MSK", "CNSHA", "USLAX", "1150", "2250", "2350", "2025-02-01", "2025-03-31"],
]


def d(s):
    return dt.date.fromisoformat(s)


LINES = [
    # line_id, carrier, pol code, pod code, etd, container type
    (1, "Maersk Line", " cnsha ", "USLGB", "2025-01-20", "40HC"),
    (2, "MSK", "CNSHA", "USLAX", "2025-02-10", "40HQ"),
    (3, "YangMing Line", "CNSHA", "DEHAM", "2030-01-01", "20GP"),
    (4, "MAERSK", "CNSHA", "USLAX", None, "20GP"),
    (5, "MAERSK", "CNSHA", "USLAX", "2025-01-20", "LCL"),
    (6, "ONE", "CNSHA", "USNYC", "2025-03-31", "40' HQ"),
    (7, "ONE", "CNSHA", "USNYC", "2025-04-01", "40HQ"),
    (8, "STONE LINE", "CNSHA", "USNYC", "2025-03-15", "20GP"),
    (9, "MAERSK", "CNSHA", "USL", "2025-01-20", "20FT"),
    (10, "MAERSK", "CNSHA", "US.AX", "2025-01-20", "20GP"),
    (11, "   ", "CNSHA", "USLAX", "2025-01-20", "20GP"),
    (12, "YANG MING", "CNSHA", "DEHAM", "1901-06-01", "40GP"),
    (13, "MAERSK", "CNSHA", "USLAX", "2025-01-01", "40GP"),
]

# line_id -> (status, price, rate row)
EXPECTED = {
    1: ("matched", Decimal("2000"), 2),
    2: ("blank_price", None, 3),
    3: ("matched", Decimal("900"), 4),
    4: ("missing_key", None, None),
    5: ("unknown_container", None, None),
    6: ("matched", Decimal("2500"), 5),
    7: ("no_rate", None, None),
    8: ("matched", Decimal("1200"), 5),
    9: ("matched", Decimal("1000"), 2),
    10: ("no_rate", None, None),
    11: ("missing_key", None, None),
    12: ("blank_price", None, 4),
    13: ("matched", Decimal("2000"), 2),
}


@pytest.fixture(scope="module")
def card_dir(spark):
    path = folder()
    write(spark, path, "rate_cells", cells("card.xlsx", 0, "Rates", HEADERS, CARD))
    write(spark, path, "charge_ledger", [
        ledger_row(i, carrier=c, loading_port_code=pol, destination_code=pod,
                   etd=d(etd) if etd else None, container_type=ct)
        for i, c, pol, pod, etd, ct in LINES])
    return path


def test_normalize_rates_types_and_open_ends(spark, card_dir):
    rows = {r.row_no: r for r in jobs.normalize_rates(spark, card_dir).collect()}
    assert rows[2].pod == "USLAX, USLGB" and rows[2].price_40gp == Decimal("2000")
    assert rows[2].price_40hq == Decimal("2100")
    assert rows[3].price_40hq is None
    assert rows[4].carrier == "YANG MING" and rows[4].price_20gp == Decimal("900")
    assert rows[4].price_40gp is None
    assert (rows[4].effective, rows[4].expiry) == (d("1900-01-01"), d("2100-12-31"))
    assert (rows[5].effective, rows[5].expiry) == (d("2025-03-01"), d("2025-03-31"))
    assert rows[2].month == "202501"


def test_price_columns_resolve_through_spaces(spark, card_dir):
    got = {r.container_type: (r.clean_header, r.tier)
           for r in jobs.resolve_price_columns(spark, card_dir).collect()}
    assert got == {"20GP": ("20GP", 1), "40GP": ("40GP", 1), "40HQ": ("40 HQ", 1)}


def test_match_rates_every_outcome(spark, card_dir):
    got = {r.line_id: (r.rate_status, r.standard_price, r.rate_row_no)
           for r in jobs.match_rates(spark, card_dir).collect()}
    assert got == EXPECTED


def test_match_rates_agrees_with_brute_force(spark, card_dir):
    """A nested loop over the normalised card reproduces the distributed plan."""
    from freightdesk.sources.tables import read_table
    from freightdesk.operators.ledger import prepare_ledger
    rates = jobs.normalize_rates(spark, card_dir).collect()
    keys = prepare_ledger(read_table(spark, card_dir, "charge_ledger")).select(
        "line_id", "carrier_code", "pol_code", "pod_code", "etd", "container_rate_type").collect()

    from freightdesk.functions import carrier_code
    codes = dict(spark.createDataFrame([(r.carrier,) for r in rates if r.carrier], "c string")
                 .select("c", carrier_code("c").alias("k")).collect())
    brute = {}
    for k in keys:
        if None in (k.carrier_code, k.pol_code, k.pod_code, k.etd):
            brute[k.line_id] = "missing_key"
            continue
        if k.container_rate_type == "Unknown":
            brute[k.line_id] = "unknown_container"
            continue
        hits = sorted((r for r in rates if r.carrier and codes.get(r.carrier) == k.carrier_code
                       and r.pol == k.pol_code and r.pod and k.pod_code in r.pod
                       and r.effective <= k.etd <= r.expiry),
                      key=lambda r: (r.workbook, r.sheet_idx, r.row_no))
        if not hits:
            brute[k.line_id] = "no_rate"
            continue
        price = getattr(hits[0], "price_" + k.container_rate_type.lower())
        brute[k.line_id] = "matched" if price is not None else "blank_price"
    got = {r.line_id: r.rate_status for r in jobs.match_rates(spark, card_dir).collect()}
    assert got == brute


def test_inverted_validity_overlaps_nothing(spark, card_dir):
    got = {r.row_no: (r.overlaps, r.shadowed)
           for r in jobs.rate_card_overlaps(spark, card_dir).collect()}
    assert got == {3: (1, False), 7: (1, True)}


def test_rate_match_stats_add_up(spark, card_dir):
    stats = {r.rate_status: r.lines for r in jobs.rate_match_stats(spark, card_dir).collect()}
    assert sum(stats.values()) == len(LINES)
    assert stats["matched"] == 6


def test_no_price_column(spark):
    path = folder()
    headers = ["Month", "Carrier", "POL Code", "POD Code", "20GP", "40GP",
               "Effective Date", "Expiry Date"]
    write(spark, path, "rate_cells", cells("card.xlsx", 0, "Rates", headers, [
        ["m", "OOCL", "CNSHA", "USLAX", "1", "2", "2025-01-01", "2025-12-31"]]))
    write(spark, path, "charge_ledger", [
        ledger_row(1, carrier="OOCL", loading_port_code="CNSHA", destination_code="USLAX",
                   etd=d("2025-06-01"), container_type="40HQ"),
        ledger_row(2, carrier="OOCL", loading_port_code="CNSHA", destination_code="USLAX",
                   etd=d("2025-06-01"), container_type="40GP")])
    got = {r.line_id: r.rate_status for r in jobs.match_rates(spark, path).collect()}
    assert got == {1: "no_price_column", 2: "matched"}


def test_overlaps_agree_with_brute_force(spark, card_dir):
    from freightdesk.functions import carrier_code
    rates = [r for r in jobs.normalize_rates(spark, card_dir).collect()
             if r.carrier and r.pol and r.pod]
    codes = dict(spark.createDataFrame([(r.carrier,) for r in rates], "c string")
                 .select("c", carrier_code("c").alias("k")).collect())
    want = {}
    for a in rates:
        others = [b for b in rates if b is not a and codes[a.carrier] == codes[b.carrier]
                  and a.pol == b.pol and a.pod == b.pod
                  and max(a.effective, b.effective) <= min(a.expiry, b.expiry)]
        if others:
            key = (a.workbook, a.sheet_idx, a.row_no)
            want[key] = (len(others), any((b.workbook, b.sheet_idx, b.row_no) < key
                                          for b in others))
    got = {(r.workbook, r.sheet_idx, r.row_no): (r.overlaps, r.shadowed)
           for r in jobs.rate_card_overlaps(spark, card_dir).collect()}
    assert got == want


RATE_STATEMENTS = ["union_rate_sheets", "resolve_price_columns", "resolve_rate_columns",
                   "normalize_rates", "match_rates", "rate_match_stats", "unpriced_lanes",
                   "rate_card_overlaps"]


def test_matches_read_the_ledger_once(spark):
    path = folder()
    write(spark, path, "charge_ledger", [ledger_row(1, hbl="H1", carrier="MSK", loading_port_code="CNSHA",
                                                    destination_code="USLAX", etd=d("2025-01-20"))])
    write(spark, path, "booking_cells", cells("bookings.xlsx", 0, "Jan", ["Customer", "HBL"], [["Acme", "h1"]]))
    write(spark, path, "rate_cells", cells("rates.xlsx", 0, "Jan", HEADERS, CARD))
    for job in (jobs.match_clients, jobs.match_rates):
        # The keys are written on the way, so nothing reads the ledger again.
        found = job(spark, path)
        assert not [file for file in found.inputFiles() if "charge_ledger" in file]
        assert found.count() == 1
