"""Decoding landed PDF payloads into page texts.

A landed payload is the bytes ``%PDF-1.4\\n``, then UTF-8 page texts separated by form
feeds, then ``\\n%%EOF\\n`` and binary objects. Decoding runs as an Arrow-batched pandas
UDF on the executors, one attachment per row; an unreadable payload yields an error
text instead of failing the task, so one bad file never stops an intake.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules

DECODED = T.StructType([
    T.StructField("pages", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def decode_payload(payload: bytes | None) -> tuple[list[str] | None, str | None]:
    """(pages, None) for a readable payload, else (None, reason)."""
    if payload is None:
        return None, "no payload"
    data = bytes(payload)
    if not data.startswith(rules.PDF_HEADER):
        return None, "not a PDF"
    body = data[len(rules.PDF_HEADER):]
    end = body.find(rules.PDF_END)
    if end >= 0:
        body = body[:end]
    if not body:
        return None, "no text"
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not UTF-8 text"
    return text.split(rules.PAGE_BREAK), None


def payload_decoder(decode: Callable[[bytes | None], tuple[list[str] | None, str | None]]):
    """An Arrow-batched column function from a per-payload ``decode`` returning
    ``(pages, None)`` or ``(None, reason)``; use it to plug in another document decoder.

    A decoder that raises is caught per payload, so one bad file gives an error row.
    """
    def safe(p):
        try:
            return decode(p)
        except Exception as exc:  # a decoder failure is the file's error, not the job's
            return None, f"{type(exc).__name__}: {exc}"

    @F.pandas_udf(DECODED)
    def run(payloads: pd.Series) -> pd.DataFrame:
        decoded = [safe(p) for p in payloads]
        return pd.DataFrame({"pages": [d[0] for d in decoded], "error": [d[1] for d in decoded]})
    return run


# The decoder for landed text PDFs.
decode_pdf = payload_decoder(decode_payload)
