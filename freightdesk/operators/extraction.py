"""Charge-line extraction: stored model replies, label-driven extraction, overrides.

A model reply is parsed with ``from_json`` on the executors; a reply that is not a
JSON array of objects (or a lone object) yields no lines and never fails the job.
Label extraction reads the labelled invoice layouts with regular expressions, so
invoices can be turned into lines without a model at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules
from ..functions import strip_ws, with_dates

DOC_KEY = ("message_id", "attachment_idx")
LINE_KEY = (*DOC_KEY, "line_idx")

# Reply keys (case-sensitive) and the column each becomes, in output order.
REPLY_FIELDS = (
    ("InvoiceNo", "invoice_no"), ("OriginalFileNo", "original_file_no"),
    ("DATE", "invoice_date"), ("Carrier", "carrier"), ("loadingport", "loading_port"),
    ("Destination", "destination"), ("Vessel_Voyage", "vessel_voyage"), ("ETD", "etd"),
    ("ETADate", "eta"), ("OBL", "obl"), ("HBL", "hbl"), ("Receipt", "receipt"),
    ("DueDate", "due_date"), ("SupplierName", "supplier_name"), ("OCEANFREIGHT", "item"),
    ("XUSD", "quantity"), ("USD", "amount"), ("Currency", "currency"),
    ("Unit_Price", "unit_price"), ("Container_Type", "container_type"),
)
# Read when present, though extraction never asks for it.
EXTRA_FIELDS = (("MBL", "mbl"),)
LINE_COLUMNS = tuple(c for _, c in REPLY_FIELDS)
_LINE_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(k, T.StringType()) for k, _ in REPLY_FIELDS + EXTRA_FIELDS]))


# ---------------------------------------------------------------- stored replies

def final_replies(replies: DataFrame) -> DataFrame:
    """Per document, the successful reply with the latest request time (ties: larger id)."""
    ok = replies.where(F.col("content").isNotNull() & F.col("error").isNull())
    last = F.max(F.struct("requested_at", "reply_id", "model", "content")).alias("r")
    return (ok.groupBy(*DOC_KEY).agg(last)
            .select(*DOC_KEY, "r.reply_id", "r.model", "r.content"))


def reply_lines(content: Column) -> Column:
    """Charge lines of a reply: fences removed, an array of objects, or one object.

    The reply must be exactly one JSON value. A parser stops after the first value, so text
    behind it would pass unseen; put into an object and into an array, such a reply no
    longer parses, or counts as more than one value. An array with anything but objects,
    null included, gives no lines.
    """
    text = strip_ws(F.replace(F.replace(content, F.lit("```json"), F.lit("")),
                              F.lit("```"), F.lit("")))
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "bad"}
    inside = F.from_json(F.concat(F.lit('{"reply":'), text, F.lit("}")), "reply string, bad string", strict)
    many = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_LINE_SCHEMA), strict)
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _LINE_SCHEMA, strict)
    lines = (F.when(text.startswith("[") & (F.size(many) == 1), F.get(many, F.lit(0)))
             .when(text.startswith("{") & (F.size(one) == 1), one))
    whole = inside.getField("reply").isNotNull() & inside.getField("bad").isNull()
    return F.when(whole & ~F.exists(lines, lambda x: x.isNull()), lines)


def parsed_lines(replies: DataFrame, extra: bool = False) -> DataFrame:
    """One row per charge line of each document's final reply."""
    finals = final_replies(replies)
    lines = finals.select(*DOC_KEY, "model",
                          F.posexplode(reply_lines(F.col("content"))).alias("line_idx", "l"))
    fields = REPLY_FIELDS + (EXTRA_FIELDS if extra else ())
    return lines.select(*DOC_KEY, F.col("line_idx").cast("int"),
                        *[F.col("l").getField(k).alias(c) for k, c in fields],
                        *(["model"] if extra else []))


def parse_extraction_replies(replies: DataFrame) -> DataFrame:
    return parsed_lines(replies)


def parse_extracted_dates(lines: DataFrame) -> DataFrame:
    """Invoice, departure and arrival dates parsed leniently, per row, day-first."""
    out = with_dates(lines.select(*LINE_KEY, "invoice_date", "etd", "eta"),
                     {"d_invoice": "invoice_date", "d_etd": "etd", "d_eta": "eta"}, lenient=True)
    return out.select(*LINE_KEY, F.col("d_invoice").alias("invoice_date"),
                      F.col("d_etd").alias("etd"), F.col("d_eta").alias("eta"))


def reply_retry_stats(replies: DataFrame) -> DataFrame:
    """Calls, failures, documents, retried documents and parsed documents per model."""
    per_doc = (replies.groupBy("model", *DOC_KEY)
               .agg(F.count("*").alias("calls"), F.count_if(F.col("content").isNull())
                    .alias("failed")))
    parsed = (parsed_lines(replies, extra=True).select(*DOC_KEY, "model").distinct()
              .withColumn("parsed", F.lit(1)))
    joined = per_doc.join(parsed, ["model", *DOC_KEY], "left")
    return joined.groupBy("model").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count("*").alias("documents"),
        F.count_if(F.col("calls") > 1).alias("retried"),
        F.count_if(F.col("parsed") == 1).alias("parsed"))


# ---------------------------------------------------------------- per-line context

def apply_supplier_overrides(lines: DataFrame, tags: DataFrame) -> DataFrame:
    """SRTS mail: supplier 'SRTS' and currency 'USD'; other mail keeps extracted values."""
    j = lines.join(tags, "message_id", "left")
    srts = F.col("supplier_type") == rules.SRTS
    return j.select(*LINE_KEY, "supplier_type",
                    F.when(srts, F.lit(rules.SRTS)).otherwise(F.col("supplier_name"))
                    .alias("supplier_name"),
                    F.when(srts, F.lit(rules.SRTS_CURRENCY)).otherwise(F.col("currency"))
                    .alias("currency"))


def attach_message_context(lines: DataFrame, context: DataFrame) -> DataFrame:
    """The message's booking number, supplier type and the attachment's file name."""
    j = lines.join(context, "message_id", "left")
    name = F.get(F.col("filenames"), F.col("attachment_idx"))
    return j.select(*LINE_KEY, name.alias("file_name"), "booking_no", "supplier_type")


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Archive key (file number, else invoice number) and HBL of each invoice's first line."""
    first = F.min(F.struct("line_idx", "original_file_no", "invoice_no", "hbl")).alias("f")
    g = lines.groupBy(*DOC_KEY).agg(first, F.count("*").cast("int").alias("n_lines"))
    def trimmed(c):
        s = strip_ws(c)
        return F.when(s != "", s)
    return g.select(*DOC_KEY,
                    F.coalesce(trimmed("f.original_file_no"), trimmed("f.invoice_no"))
                    .alias("archive_key"),
                    trimmed("f.hbl").alias("hbl"), "n_lines")


def extraction_failures(routes: DataFrame, replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice candidates that yielded no line, with the reason, call count, last error."""
    cands = (routes.where("is_invoice").select(*DOC_KEY, "readable")
             .join(lines.select(*DOC_KEY).distinct(), list(DOC_KEY), "left_anti"))
    calls = replies.groupBy(*DOC_KEY).agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("content").isNotNull()).alias("n_ok"),
        F.max(F.struct("requested_at", "reply_id", F.col("content").isNull().alias("empty"),
                       "error")).alias("last"))
    j = cands.join(calls, list(DOC_KEY), "left")
    reason = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(F.col("n_calls").isNull(), F.lit("no_reply"))
              .when(F.col("n_ok") == 0, F.lit("call_failed"))
              .otherwise(F.lit("unparseable")))
    return j.select(*DOC_KEY, reason.alias("reason"),
                    F.coalesce("n_calls", F.lit(0)).cast("int").alias("n_calls"),
                    F.when(F.col("last.empty"), F.col("last.error"))
                    .alias("last_error"))


# ---------------------------------------------------------------- label extraction

# Labels per header field on SRTS invoices, which have one layout. Labels are found in any case.
SRTS_LABELS = {
    "invoice_no": ("INVOICE NO",),
    "original_file_no": ("FILE NO.",),
    "invoice_date": ("DATE",),
    "carrier": ("Carrier",),
    "loading_port": ("Loading port",),
    "destination": ("Destination", "Discharge port"),
    "vessel_voyage": ("Vessel", "Vessel / Voyage"),
    "etd": ("ETD",),
    "eta": ("ETA Date",),
    "obl": ("OBL",),
    "hbl": ("HBL",),
    "receipt": ("Receipt",),
    "due_date": ("Due Date", "Payment Due Date", "Due"),
}
# Labels per header field on invoices of any other supplier.
HEADER_LABELS = {
    "invoice_no": ("INVOICE NO", "Invoice Number", "Invoice #"),
    "original_file_no": ("FILE NO.", "File Number", "File #", "Reference No"),
    "invoice_date": ("DATE", "Invoice Date", "Voucher Date", "Document Date", "Billing Date",
                     "Issue Date"),
    "carrier": ("Carrier", "Shipping Line", "Vessel Operator"),
    "loading_port": ("Loading port", "Port of Loading", "POL", "Origin"),
    "destination": ("Destination", "Discharge port", "Port of Discharge", "POD",
                    "Final Destination"),
    "vessel_voyage": ("Vessel", "Vessel / Voyage", "Vessel/Voyage", "Ship Name", "Voyage No"),
    "etd": ("ETD", "Estimated Time of Departure", "Departure Date"),
    "eta": ("ETA Date", "ETA", "Estimated Time of Arrival", "Arrival Date"),
    "obl": ("OBL", "Ocean Bill of Lading", "B/L No"),
    "hbl": ("HBL", "House Bill of Lading", "House B/L"),
    "receipt": ("Receipt", "Place of Receipt", "Receipt Place"),
    "due_date": ("Due Date", "Payment Due Date", "Due", "Payment Terms",
                 "Invoice payable until"),
}
# The issuer line of a generic invoice.
ISSUER_LABELS = ("From", "Shipper", "Vendor")
# An SRTS charge line: item, quantity 'X USD' unit price[/container], amount.
SRTS_LINE = (r"^(.*?)\s+(\d+(?:\.\d+)?)\s+X USD\s+([0-9][0-9,]*(?:\.[0-9]+)?)"
             r"(?:/(.*?))?\s+([0-9][0-9,]*(?:\.[0-9]+)?)\s*$")
# A generic charge line: item | qty | unit price | container | amount | currency.
PIPE_LINE = r"^([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)$"


def _lines(text: Column) -> Column:
    """The lines of a text, which any line break of Unicode ends."""
    return F.split(text, r"\r\n|[\n\r\x{85}\x{2028}\x{2029}]")


def _labelled(text: Column, labels: dict[str, tuple[str, ...]]) -> Column:
    """(field, value) of the lines 'label: value' in text order, for the labels of each field."""
    fields = F.create_map(*[F.lit(x) for field, names in labels.items() for name in names
                            for x in (name.lower(), field)])
    pairs = F.transform(F.filter(_lines(text), lambda line: line.contains(":")), lambda line: F.struct(
        F.try_element_at(fields, F.lower(F.btrim(F.substring_index(line, ":", 1), F.lit(" \t")))).alias("field"),
        F.btrim(F.substring(line, F.instr(line, ":") + 1, F.length(line)), F.lit(" \t")).alias("value")))
    return F.filter(pairs, lambda pair: pair.field.isNotNull())


def _field(pairs: Column, name: str) -> Column:
    """The value of the field's first line, NULL if there is none or it is empty."""
    value = F.get(F.filter(pairs, lambda pair: pair.field == name), 0).value
    return F.when(value != "", value)


def _last_word(text: Column) -> Column:
    """What follows the last white space."""
    return F.element_at(F.split(text, r"\s"), -1)


def _without_end(text: Column, end: Column) -> Column:
    return strip_ws(F.left(text, F.length(text) - F.length(end)))


def split_charge_lines(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """SRTS-style 'ITEM n X USD price[/type] amount' lines split into their parts.

    ``line_no`` counts candidate lines (those containing ' X USD ') per document from 0;
    candidates whose numbers do not parse are then skipped.
    """
    lines = F.transform(F.split(F.col("full_text"), "\n"),
                        lambda s, i: F.struct(i.alias("text_line"), s.alias("line")))
    lines = F.filter(lines, lambda s: s.line.contains(" X USD "))
    c = (docs.select(*DOC_KEY, F.posexplode(lines).alias("line_no", "at"))
         .select(*DOC_KEY, "line_no", "at.text_line", "at.line"))
    left = F.substring_index(F.col("line"), " X USD ", 1)
    right = F.expr("substring(line, length(substring_index(line, ' X USD ', 1)) + 8)")
    parts = c.select(*DOC_KEY, "line_no", *keep, strip_ws(left).alias("__l"), strip_ws(right).alias("__r"))
    parts = parts.select("*", _last_word(F.col("__l")).alias("__q"), _last_word(F.col("__r")).alias("__a"),
                         F.regexp_extract("__r", "^([0-9,.]+)", 1).alias("__u"))
    rest = F.substring("__r", F.length("__u") + 1, F.length("__r"))
    # The amount ends the text behind the slash, unless nothing stands between them.
    inside = F.substring("__r", F.length("__u") + 2, F.length("__r"))
    container = F.when(F.length(inside) > F.length("__a"), _without_end(inside, F.col("__a"))).otherwise(inside)
    money = "decimal(18,4)"
    out = parts.select(
        *DOC_KEY, F.col("line_no").cast("int"), *keep, _without_end(F.col("__l"), F.col("__q")).alias("item"),
        F.when(F.col("__q").rlike(r"^\d+(\.\d+)?$"), F.col("__q").try_cast(money)).alias("quantity"),
        F.when(F.col("__u") != "", F.replace("__u", F.lit(","), F.lit("")).try_cast(money))
        .alias("unit_price"),
        F.when(rest.startswith("/"), container).alias("container_type"),
        F.replace("__a", F.lit(","), F.lit("")).try_cast(money).alias("amount"))
    return out.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                     & F.col("amount").isNotNull())


def label_lines(docs: DataFrame, tags: DataFrame) -> DataFrame:
    """Charge lines read from labelled invoice text, in the stored-reply line layout.

    Header fields repeat on every line. SRTS mail uses the SRTS labels and line layout and
    its fixed supplier and currency; other mail uses the wider set of labels and also reads
    pipe-separated charge tables and the issuer line.
    """
    text = F.col("full_text")
    labels = F.when(F.col("supplier_type") == rules.SRTS, _labelled(text, SRTS_LABELS)).otherwise(
        _labelled(text, {**HEADER_LABELS, "issuer": ISSUER_LABELS}))
    rows = F.filter(F.transform(F.split(text, "\n"), lambda s, i: F.struct(i.alias("pos"), s.alias("row"))),
                    lambda s: s.row.rlike(PIPE_LINE))
    read = docs.join(tags, "message_id", "left").select(
        *DOC_KEY, "supplier_type", labels.alias("labels"), rows.alias("pipe_rows"))
    d = read.select(*DOC_KEY, "supplier_type", "pipe_rows",
                    *[_field(F.col("labels"), name).alias(name) for name in (*HEADER_LABELS, "issuer")])
    srts = (split_charge_lines(docs.select(*DOC_KEY, "full_text"), keep=("text_line",))
            .select(*DOC_KEY, F.col("text_line").alias("pos"), "item",
                    F.col("quantity").cast("string").alias("quantity"),
                    F.col("unit_price").cast("string").alias("unit_price"), "container_type",
                    F.col("amount").cast("string").alias("amount"),
                    F.lit(None).cast("string").alias("currency")))
    cells = F.split(F.col("row"), r"\|")
    piped = (d.where(F.col("supplier_type").isNull() | (F.col("supplier_type") != rules.SRTS))
             .select(*DOC_KEY, F.inline("pipe_rows"))
             .select(*DOC_KEY, "pos",
                     *[strip_ws(F.get(cells, i)).alias(n) for i, n in enumerate(
                         ("item", "quantity", "unit_price", "container_type", "amount",
                          "currency"))])
             .where(F.lower("item") != "item"))
    both = srts.unionByName(piped)
    lines = both.join(d.drop("pipe_rows"), list(DOC_KEY), "inner")
    srts_mail = F.col("supplier_type") == rules.SRTS
    # Line order within one document: a window over that document's lines only.
    w = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("pos")) - 1
    out = lines.select(
        *DOC_KEY, w.cast("int").alias("line_idx"),
        *[F.col(k) for k in HEADER_LABELS],
        F.when(srts_mail, F.lit(rules.SRTS)).otherwise(F.col("issuer")).alias("supplier_name"),
        "item", "quantity", "amount",
        F.when(srts_mail, F.lit(rules.SRTS_CURRENCY)).otherwise(F.nullif(F.col("currency"),
                                                                         F.lit("")))
        .alias("currency"),
        "unit_price", F.nullif(F.col("container_type"), F.lit("")).alias("container_type"))
    return out.select(*LINE_KEY, *LINE_COLUMNS)
