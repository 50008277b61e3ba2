"""Small landed tables built by the tests, written as Parquet into a fresh folder.

All names, codes, prices and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from freightdesk.sources.tables import SCHEMAS


def folder() -> str:
    return tempfile.mkdtemp(prefix="freightdesk-case-")


def write(spark, path: str, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    (spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite")
     .parquet(f"{path}/{name}.parquet"))


def ledger_row(line_id: int, **values) -> dict:
    row = {"line_id": line_id, "run_id": "run-1", "run_date": dt.date(2025, 1, 1),
           "file_name": f"doc{line_id}.pdf"}
    row.update(values)
    return row


def cells(workbook: str, sheet_idx: int, sheet: str, headers: list[str],
          rows: list[list]) -> list[dict]:
    """One cell row per (data row, column); data rows start at spreadsheet row 2."""
    out = []
    for r, values in enumerate(rows):
        for c, header in enumerate(headers):
            out.append({"workbook": workbook, "sheet_idx": sheet_idx, "sheet": sheet,
                        "row_no": r + 2, "col_idx": c, "header": header,
                        "value": values[c] if c < len(values) else None})
    return out
