"""Business constants of freight accounts payable.

Every list here is a rule a forwarder's accounts team works by: which words mark an
invoice, how carriers are abbreviated on rate cards, which supplier has its own payment
terms. They are plain data so that a team can change them without touching the jobs.
"""

from __future__ import annotations

# Words on page 1 that mark a document as an invoice, a bill of lading, or a bill
# that talks about money.
INVOICE_WORDS = ("INVOICE", "DEBIT NOTE", "TAX RECEIPT", "PAYMENT REQUEST", "CREDIT NOTE")
BL_WORDS = ("BILL OF LADING", "WAYBILL", "TELEX RELEASE", "CARGO RECEIPT")
MONEY_WORDS = ("TOTAL", "BALANCE", "AMOUNT DUE")
# A bank-detail page is never a document to process.
IGNORE_WORD = "BANK DETAILS"
# Document type labels.
INVOICE, BL, IGNORE, UNKNOWN = "INVOICE", "BL", "IGNORE", "UNKNOWN"
# Characters into the text within which a BILL OF LADING title means the file is a BL.
BL_TITLE_WINDOW = 500

# Attachment names that are bank-detail sheets, never documents.
BANK_DETAIL_NAMES = ("bank detail", "bank_detail")

# The one supplier with its own extraction profile and payment terms.
SRTS = "SRTS"
SRTS_CONTACT = "SRTS Far East Ltd"
SRTS_CURRENCY = "USD"
SRTS_DUE_DAYS = 7
DEFAULT_DUE_DAYS = 30

# What announces a booking number in a mail: a word, perhaps a tag, perhaps a separator.
BOOKING_WORDS = ("order", "booking")
BOOKING_TAGS = ("nbr", "no", "ref", "#")
BOOKING_SEPARATORS = ":.="
# Tokens that are the keyword itself, not a booking number.
BOOKING_STOP_TOKENS = ("NBR", "NO", "REF", "ORDER", "BOOKING")
# What announces an order number in a subject.
ORDER_NUMBER_WORDS = "order no"

# Carrier names as printed, to the codes rate cards use: first substring hit wins.
CARRIER_RULES = (
    (("YANG MING", "YANGMING"), "YML"),
    (("HYUNDAI", "HMM"), "HMM"),
    (("EVERGREEN",), "EMC"),
    (("MAERSK", "MSK"), "MSK"),
    (("COSCO",), "COSCO"),
    (("ONE",), "ONE"),
    (("CMA",), "CMA"),
    (("MSC",), "MSC"),
    (("OOCL",), "OOCL"),
)

# Container buckets.
C20GP, C40GP, C40HQ, CUNKNOWN = "20GP", "40GP", "40HQ", "Unknown"
CONTAINER_TYPES = (C20GP, C40GP, C40HQ)
# Words that mean a high-cube box, as pricing reads them and as reports read them.
HIGH_CUBE_WORDS_RATES = ("HQ", "HIGH", "CUBE")
HIGH_CUBE_WORDS_REPORT = ("HQ", "HC", "HIGH", "CUBE")
# Price-column aliases per container type, tried in order.
PRICE_ALIASES = {
    C40HQ: ("40HC", "40HIGH"),
    C20GP: ("20GP", "20FT"),
    C40GP: (),
}

# Currency symbols to codes; anything else defaults to USD.
CURRENCY_SYMBOLS = (("$", "USD"), ("€", "EUR"), ("¥", "CNY"))
DEFAULT_CURRENCY = "USD"

# Booking-list headers that name the client column.
CLIENT_HEADER_WORDS = ("client", "customer", "cnee", "consignee")
NO_CLIENT = "no client mapping"

# Rate-card header roles: keyword tests (all parts of a tuple must appear; a plain
# string with a leading '=' must equal the header), then the fallback.
RATE_ROLE_TESTS = {
    "carrier": (("carrier",), ("船公司",), ("line",)),
    "pol": (("pol", "code"), ("pol", "port"), ("origin", "code"), ("=pol",)),
    "pod": (("pod", "code"), ("pod", "port"), ("destination", "code"),
            ("discharge", "code"), ("=pod",)),
    "effective": (("effective", "date"), ("生效日期",)),
    "expiry": (("expiry date",), ("expiry_date",), ("到期日期",), ("expire", "date"),
               ("valid until",), ("valid_until",)),
}
RATE_ROLE_FALLBACK_POSITION = {"carrier": 2, "pol": 3, "pod": 8}
RATE_ROLES = ("carrier", "pol", "pod", "effective", "expiry")
# Open ends of a rate's validity.
OPEN_START = "1900-01-01"
OPEN_END = "2100-12-31"

# Characters Windows forbids in file names.
WINDOWS_FORBIDDEN = '<>:"/\\|?*'

# Archive folders and name patterns.
INVOICE_FOLDER = "Invoice附件"
BL_FOLDER = "BL附件"
UNKNOWN_BL_PREFIX = "BL_未知_"

# Accounting import constants.
ACCOUNT_CODE = "310"
TAX_TYPE = "Tax on Purchases"
TAX_AMOUNT = "0"
CHECK_RATE_TEXT = "Checked/correct"
LEDGER_NO = "2"

# Charge items that are ocean freight.
OCEAN_FREIGHT_WORD = "OCEANFREIGHT"
OCEAN_FREIGHT_SHORT = "O/F"

# Text markers of a landed PDF payload.
PDF_HEADER = b"%PDF-1.4\n"
PDF_END = b"\n%%EOF\n"
PAGE_BREAK = "\f"
