"""Explicit schemas of the landed tables and readers that enforce them.

A reader compares the file's own schema with the expected one (a footer read, no data
scan) and refuses a mismatch, then reads with the explicit schema so no job ever
depends on inference.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_S = T.StringType()

MAIL_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("mailbox", _S),
    T.StructField("sender", _S),
    T.StructField("subject", _S),
    T.StructField("text", _S),
    T.StructField("html", _S),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("filename", _S),
        T.StructField("payload", T.BinaryType()),
    ]))),
])

EXTRACT_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("attachment_idx", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("model", _S),
    T.StructField("content", _S),
    T.StructField("error", _S),
])

_LEDGER_TEXT = ("file_name", "fileno", "file_no")
CHARGE_LEDGER = T.StructType(
    [T.StructField("line_id", T.LongType()),
     T.StructField("run_id", _S),
     T.StructField("run_date", T.DateType())]
    + [T.StructField(n, _S) for n in _LEDGER_TEXT]
    + [T.StructField("invoice_date", T.DateType())]
    + [T.StructField(n, _S) for n in ("carrier", "vessel_voyage", "loading_port",
                                      "loading_port_code", "destination", "destination_code")]
    + [T.StructField("etd", T.DateType()), T.StructField("eta", T.DateType())]
    + [T.StructField(n, _S) for n in ("receipt", "obl", "hbl", "mbl", "item", "quantity",
                                      "unit_price", "container_type", "amount", "booking_no",
                                      "supplier_name", "due_date", "currency")]
)

CELLS = T.StructType([
    T.StructField("workbook", _S),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet", _S),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("header", _S),
    T.StructField("value", _S),
])

PORT_NAMES = T.StructType([T.StructField("name", _S), T.StructField("code", _S)])

BILL_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("paid_on", T.DateType()),
    *[T.StructField(n, _S) for n in ("supplier_name", "currency", "bill_ref", "amount")],
])

SCHEMAS = {
    "mail_messages": MAIL_MESSAGES,
    "extract_replies": EXTRACT_REPLIES,
    "charge_ledger": CHARGE_LEDGER,
    "booking_cells": CELLS,
    "rate_cells": CELLS,
    "port_names": PORT_NAMES,
    "bill_payments": BILL_PAYMENTS,
}


class SchemaMismatch(ValueError):
    """A landed file does not have the columns or types a job needs."""


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType,
                 strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; refuse files whose schema differs."""
    if strict:
        found = _shape(spark.read.parquet(path).schema)
        wanted = _shape(schema)
        bad = {k: (v, found.get(k)) for k, v in wanted.items() if found.get(k) != v}
        if bad:
            raise SchemaMismatch(f"{path}: expected vs found {bad}")
    return spark.read.schema(schema).parquet(path)


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Refuse the Parquet table at ``path`` if any of its files lacks ``schema``'s columns or types.

    Spark itself looks at one file and reads a column that another one lacks as NULL. Here the
    executors read the footers of all files, several at a time, and only those that differ reach
    the driver. Columns that no job reads may differ. A table of one file needs no such look.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) < 2:
        return
    arrow = to_arrow_schema(schema)

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for file in batch.column("file").to_pylist():
                store, place = fs.FileSystem.from_uri(file)
                with store.open_input_file(place) as stream:
                    found = pq.read_schema(stream)
                wrong = [field.name for field in arrow
                         if found.get_field_index(field.name) < 0
                         or _plain(found.field(field.name).type) != _plain(field.type)]
                if wrong:
                    bad.append((file, ", ".join(wrong)))
            yield pa.record_batch([pa.array(column, pa.string()) for column in (zip(*bad) if bad else ([], []))],
                                  names=["file", "columns"])

    tasks = min(len(files), 8 * spark.sparkContext.defaultParallelism)
    bad = (spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
           .mapInArrow(differing, "file string, columns string").orderBy("file").limit(5).collect())
    if bad:
        raise SchemaMismatch("; ".join(f"{row.file}: {row.columns}" for row in bad))


def _plain(kind: pa.DataType) -> str:
    """A type's name without what Spark doesn't tell apart: list item names, large types, time units."""
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list<{_plain(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(f'{f.name}: {_plain(f.type)}' for f in kind)}>"
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz is None else "timestamp with zone"
    return str(kind).removeprefix("large_")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, every_file: bool = False) -> DataFrame:
    """One of the landed tables under ``data_dir``, read with its explicit schema.

    ``every_file`` checks the schema of all files, which suits tables that others write into.
    """
    path = table_path(data_dir, name)
    if every_file:
        check_every_file(spark, path, SCHEMAS[name])
    return read_parquet(spark, path, SCHEMAS[name])


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: for a single file return its folder and its name
    (to use as a glob filter), for a folder the folder itself and None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None
