"""Batch extraction through a caller-supplied model: text in, JSON reply text out.

Calls run inside ``mapInPandas`` on the executors, one document at a time per task
slot, with retries; a call that keeps failing is stored as a reply row with its error
and no content, so the run goes on. Replies are written out before anything parses
them, because a retried task may call the model again and stored replies are the one
record of what came back.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.extraction import HEADER_LABELS, PIPE_LINE, SRTS_LINE

REPLY_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("attachment_idx", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("model", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
])


def call_model(docs: DataFrame, model: Callable[[str], str], model_name: str,
               requested_at: dt.datetime, max_attempts: int = 3) -> DataFrame:
    """One reply row per call: content on success, the error text on failure.

    Documents without text are not sent. Attempts on one document are a microsecond apart from
    ``requested_at`` on, so its latest reply is the last attempt.
    """
    def calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for mid, idx, text in zip(pdf["message_id"], pdf["attachment_idx"],
                                      pdf["full_text"]):
                for attempt in range(1, max_attempts + 1):
                    try:
                        content, error = model(text), None
                    except Exception as exc:  # any model failure is recorded, not raised
                        content, error = None, f"{type(exc).__name__}: {exc}"
                    at = requested_at + dt.timedelta(microseconds=attempt - 1)
                    out.append((mid, idx, attempt, at, model_name, content, error))
                    if error is None:
                        break
            yield pd.DataFrame(out, columns=[f.name for f in REPLY_SCHEMA.fields])
    replies = docs.where(F.trim("full_text") != "").select("message_id", "attachment_idx", "full_text").mapInPandas(
        calls, REPLY_SCHEMA)
    return replies.withColumn(
        "reply_id", F.xxhash64("message_id", "attachment_idx", "attempt", "model")).select(
        "reply_id", "message_id", "attachment_idx", "requested_at", "model", "content", "error")


def store_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write replies (append) and return them read back, so parsing never re-calls."""
    replies.write.mode("append").parquet(path)
    return replies.sparkSession.read.parquet(path)


def _label(text: str, labels) -> str | None:
    alts = "|".join(re.escape(x) for x in sorted(labels, key=len, reverse=True))
    m = re.search(r"(?im)^[ \t]*(?:" + alts + r")[ \t]*:[ \t]*(.*?)[ \t]*$", text)
    return m.group(1) if m and m.group(1) else None


def labelled_text_model(text: str) -> str:
    """A rule-based stand-in for a hosted model: reads labelled invoice text and
    answers in the model's reply format (a JSON array of charge lines)."""
    if not text:
        raise ValueError("empty document")
    keys = {"invoice_no": "InvoiceNo", "original_file_no": "OriginalFileNo",
            "invoice_date": "DATE", "carrier": "Carrier", "loading_port": "loadingport",
            "destination": "Destination", "vessel_voyage": "Vessel_Voyage", "etd": "ETD",
            "eta": "ETADate", "obl": "OBL", "hbl": "HBL", "receipt": "Receipt",
            "due_date": "DueDate"}
    header = {keys[k]: _label(text, v) for k, v in HEADER_LABELS.items()}
    lines = []
    for row in text.split("\n"):
        m = re.match(SRTS_LINE, row)
        if m:
            unit, ctype = m.group(3), m.group(4)
            lines.append({"OCEANFREIGHT": m.group(1).strip(), "XUSD": m.group(2),
                          "USD": m.group(5).replace(",", ""), "Unit_Price": unit,
                          "Container_Type": ctype.strip() if ctype else None})
        elif re.match(PIPE_LINE, row):
            cells = [c.strip() for c in row.split("|")]
            if cells[0].lower() != "item":
                lines.append({"OCEANFREIGHT": cells[0], "XUSD": cells[1],
                              "Unit_Price": cells[2], "Container_Type": cells[3] or None,
                              "USD": cells[4], "Currency": cells[5] or None})
    return json.dumps([{**header, **line} for line in lines])
