"""Table-driven cases for the column rules: money, dates, containers, carriers,
currencies, suppliers, file names and mail bodies."""

from __future__ import annotations

import datetime as dt
import html
import random
from decimal import Decimal
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from freightdesk import functions as fx
from freightdesk.functions.money import money_status


def evaluate(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


MONEY = [("$1,000.50", Decimal("1000.5"), "ok"), ("USD 300.00", Decimal("300"), "ok"),
         ("-50.00", Decimal("-50"), "ok"), ("1,312.20", Decimal("1312.2"), "ok"),
         ("2061.127", Decimal("2061.127"), "ok"), ("0", Decimal("0"), "ok"),
         ("", Decimal("0"), "blank"), (None, Decimal("0"), "blank"), ("n/a", Decimal("0"), "blank"),
         ("1.2.3", None, "malformed"), ("1.234,56", Decimal("1.2346"), "ok"),
         ("USD -1.00005", Decimal("-1.0001"), "ok")]


def test_money(spark):
    values = [m[0] for m in MONEY]
    assert evaluate(spark, fx.parse_money, values) == [m[1] for m in MONEY]
    assert evaluate(spark, money_status, values) == [m[2] for m in MONEY]


DATES = [("2024/01/15", dt.date(2024, 1, 15)), ("2024-1-5", dt.date(2024, 1, 5)),
         ("2024.12.31", dt.date(2024, 12, 31)), ("05/01/2024", dt.date(2024, 1, 5)),
         ("12/25/2024", dt.date(2024, 12, 25)), ("31/02/2025", None), ("25-12-2024", dt.date(2024, 12, 25)),
         (" 2024/02/29 ", dt.date(2024, 2, 29)), ("Net 30", None), ("TBA", None), ("", None),
         ("24/1/5", None), ("2024/01-05", None)]


def test_day_first_dates(spark):
    assert evaluate(spark, fx.parse_day_first, [d[0] for d in DATES]) == [d[1] for d in DATES]


def test_lenient_dates(spark):
    values = ["30 Dec 2025", "December 30, 2025", "december 3, 2025", "2025-12-30 14:05",
              "30/12/2025 9:05:01", "30 Sept 2025", "Dec 30 2025"]
    want = [dt.date(2025, 12, 30)] * 2 + [dt.date(2025, 12, 3)] + [dt.date(2025, 12, 30)] * 2 \
        + [None, None]
    assert evaluate(spark, fx.parse_lenient, values) == want


def test_days_are_calendar_days(spark):
    # 2024/01/15 plus 45 days is 2024/02/29 (a leap year), not 03/01.
    df = spark.createDataFrame([(dt.date(2024, 1, 15),)], "d date")
    assert df.select(fx.as_date_text(F.date_add("d", 45))).first()[0] == "2024/02/29"


CONTAINERS = [("40HC", "40GP", "40HQ"), ("40' HQ", "40HQ", "40HQ"), ("45HQ", "Unknown", "40HQ"),
              ("20x40HQ", "40HQ", "20GP"), ("TEU", "Unknown", "20GP"), ("FEU", "Unknown", "40GP"),
              ("LCL", "Unknown", "Unknown"), (None, "Unknown", "Unknown"),
              ("40 high cube", "40HQ", "40HQ"), ("20GP", "20GP", "20GP"), ("HC", "Unknown", "40HQ")]


def test_container_buckets(spark):
    values = [c[0] for c in CONTAINERS]
    assert evaluate(spark, fx.container_type_rates, values) == [c[1] for c in CONTAINERS]
    assert evaluate(spark, fx.container_type_report, values) == [c[2] for c in CONTAINERS]


CARRIERS = [("Maersk Line", "MSK"), ("MSK", "MSK"), (" zim ", "ZIM"), ("STONE LINE", "ONE"),
            ("OCEAN NETWORK EXPRESS", "OCEAN NETWORK EXPRESS"), ("YangMing", "YML"),
            ("Yang Ming Marine", "YML"), ("Hyundai Merchant Marine", "HMM"),
            ("EVERGREEN LINE", "EMC"), ("cma cgm", "CMA"), ("  ", None), (None, None)]


def test_carrier_codes(spark):
    assert evaluate(spark, fx.carrier_code, [c[0] for c in CARRIERS]) == [c[1] for c in CARRIERS]


def test_currency_and_supplier(spark):
    assert evaluate(spark, fx.currency_code, ["usd", " EUR ", "$", "€", "¥", "US$", None, "", "RMB"]) == \
        ["USD", "EUR", "USD", "EUR", "CNY", "USD", "USD", "USD", "RMB"]
    assert evaluate(spark, fx.supplier_contact, ["srts far east", " Other Co ", "", None]) == \
        ["SRTS Far East Ltd", "Other Co", None, None]


def test_text_helpers(spark):
    # U+3000 and U+00A0 count as white space; inner spaces stay.
    assert evaluate(spark, fx.clean_text, ["　a b ", "   ", None]) == ["a b", None, None]
    assert evaluate(spark, fx.safe_name, ['a<b>c:d"e/f\\g|h?i*j.pdf', "发票 1.PDF"]) == \
        ["a_b_c_d_e_f_g_h_i_j.pdf", "发票 1.PDF"]
    df = spark.createDataFrame([("FILE123", None, "HBL456"), (" ", "", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(fx.join_nonblank(["a", "b", "c"])).collect()] == \
        ["FILE123/HBL456", ""]


def test_mail_body_cleaning(spark):
    # Made-up mail fragments with entities, invisible and odd space characters.
    bodies = ["Booking&nbsp;No:&#8203; AB-1", "a\u200bb\ufeffc\ufffd", "x\u00a0y\u2009z",
              "<b>&amp;&lt;</b>", None]
    assert evaluate(spark, fx.clean_body, bodies) == \
        ["Booking No: AB-1", "abc", "x y z", "<b>&<</b>", None]


def test_character_references(spark):
    r = random.Random(8)
    texts = [f"&{name}{end}" for name in html5 for end in ("", "x", "; y")]
    numbers = [*range(300), 0xD7FF, 0xD800, 0xDFFF, 0xFDCF, 0xFDD0, 0xFDEF, 0xFFFD, 0xFFFE, 0x1F600, 0x1FFFF,
               0x10FFFD, 0x10FFFF, 0x110000, 10**8, 10**9, 2**64, 10**40]
    texts += [form.format(n) for n in numbers for form in ("&#{};", "&#{}z", "&#x{:x};", "&#X000000000{:X} ")]
    parts = ["&", "&amp", ";", "&#", "x", "12", "&notit;", "&not", "in;", " ", "\n", "&nbsp;", "&#x", "<b>", "é", "&#38;"]
    texts += ["".join(r.choices(parts, k=r.randrange(12))) for _ in range(2000)]
    texts += ["&" * 50_000, "&" + "a" * 50_000 + ";", None]
    assert evaluate(spark, fx.html_unescape, texts) == \
        [t and html.unescape(t) for t in texts]


@pytest.mark.parametrize("body,want", [
    ("ORDER nbr : abc-12345", "ABC-12345"), ("Booking confirmation", "CONFIRMATION"),
    ("Booking No.: X12345", None), ("Booking #=XY1234", "XY1234"),
    ("Booking Ref ABCD123", "ABCD123"), ("ORDER NO NO", None), ("booking: ab/12-3", "AB/12-3"),
])
def test_booking_patterns(spark, body, want):
    assert evaluate(spark, fx.booking_number, [body]) == [want]
