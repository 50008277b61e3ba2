"""Workbook sheets and dictionaries landed as files, read into the tables the jobs use.

A sheet is one delimited text file: row 1 is the header, data starts at row 2. Sheets are read
through a Spark data source of their own, ``sheets``, which gives one row per cell of a data row,
as in ``booking_cells`` and ``rate_cells``. A task walks through its files and hands on blocks of
cells, so it never holds a whole sheet. Small files share a task.
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions import is_blank
from .tables import CELLS, PORT_NAMES

SUFFIXES = (".csv", ".txt")
#: A block ends after so many cells or characters.
BLOCK_CELLS, BLOCK_CHARS = 10_000, 4 << 20
#: Files of one task together, in bytes; a larger file has a task of its own.
TASK_BYTES = 32 << 20
# What Spark writes as the folder of an empty name.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"


class NoSheets(ValueError):
    """A folder of sheets holds no sheet with data."""


def sheet_place(path: str) -> tuple[str, int, str]:
    """Workbook, position and name of the sheet in the file at ``path``.

    They stand in folders such as ``workbook=a.xlsx/sheet_idx=1/sheet=Feb``, as Spark writes
    partitions, or else in the path itself: ``a.xlsx/1_Feb.csv``, or ``a.xlsx/Feb.csv`` for the
    first sheet.
    """
    parent, name = posixpath.split(path)
    stem = name.rsplit(".", 1)[0]
    idx, _, sheet = stem.partition("_")
    if not (idx.isdigit() and sheet):
        idx, sheet = "0", stem
    found = {"workbook": posixpath.basename(parent), "sheet_idx": idx, "sheet": sheet}
    for folder in parent.split("/"):
        key, equals, value = folder.partition("=")
        if equals and key in found:
            found[key] = "" if value == _NO_NAME else unquote(value)
    return found["workbook"], int(found["sheet_idx"]), found["sheet"]


def sheet_cells(lines: Iterator[str], separator: str = ",") -> Iterator[tuple[int, int, str, str | None]]:
    """(row_no, col_idx, header, value) for every cell below the header.

    Cells to the right of the last header have an empty one; they may hold a shipment's keys.
    """
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(lines, delimiter=separator)
    header = next(rows, [])
    for row_no, values in enumerate(rows, start=2):
        for col_idx in range(max(len(header), len(values))):
            yield (row_no, col_idx, header[col_idx] if col_idx < len(header) else "",
                   (values[col_idx] or None) if col_idx < len(values) else None)


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class SheetReader(DataSourceReader):
    def __init__(self, root: str, separator: str):
        self.root, self.separator = root, separator

    def partitions(self) -> list[_Files]:
        """Files in tasks of at most ``TASK_BYTES``, by name, so that every run is dealt alike."""
        store, root = fs.FileSystem.from_uri(self.root)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        tasks, room = [], 0
        for file in sorted(files, key=lambda f: f.path):
            hidden = any(part[:1] in ("_", ".") for part in file.path[len(root):].split("/"))
            if not file.is_file or hidden or not file.path.lower().endswith(SUFFIXES):
                continue
            if not tasks or file.size > room:
                tasks.append([])
                room = TASK_BYTES
            tasks[-1].append(file.path)
            room -= file.size
        return [_Files(paths) for paths in tasks] or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.root)
        for path in partition.paths:
            place = sheet_place(path)
            with store.open_input_stream(path) as stream:
                lines = io.TextIOWrapper(io.BufferedReader(stream), encoding="utf-8-sig", newline="")
                block, chars = [], 0
                for cell in sheet_cells(lines, self.separator):
                    block.append(cell)
                    chars += len(cell[3] or "")
                    if len(block) == BLOCK_CELLS or chars >= BLOCK_CHARS:
                        yield self._batch(place, block)
                        block, chars = [], 0
                if block:
                    yield self._batch(place, block)

    @staticmethod
    def _batch(place: tuple[str, int, str], cells: list[tuple]) -> pa.RecordBatch:
        row_no, col_idx, header, value = zip(*cells, strict=True)
        columns = [*([name] * len(cells) for name in place), row_no, col_idx, header, value]
        return pa.record_batch([pa.array(column, pa.string() if field.dataType.typeName() == "string" else pa.int32())
                                for column, field in zip(columns, CELLS.fields, strict=True)], names=CELLS.names)


class SheetFiles(DataSource):
    """``spark.read.format("sheets").load(folder)``, after ``spark.dataSource.register(SheetFiles)``.

    Reads every .csv and .txt file under the folder, or one file. ``sep`` is the separator, a comma
    by default. The store must be one that Arrow can open: local or mounted, HDFS, S3 or GCS.
    """

    @classmethod
    def name(cls) -> str:
        return "sheets"

    def schema(self):
        return CELLS

    def reader(self, schema) -> SheetReader:
        return SheetReader(self.options["path"], self.options.get("sep", ","))


def read_csv_sheets(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Cells of every sheet file under ``path``, blank ones included, with where each stood.

    Sheets without data rows give nothing; a folder where no file holds data is an error.
    """
    spark.dataSource.register(SheetFiles)
    cells = spark.read.format(SheetFiles.name()).option("sep", separator).load(path)
    if cells.isEmpty():
        raise NoSheets(f"no sheet with data under {path}")
    return cells


def load_sheet_files(spark: SparkSession, folders: dict[str, str], separator: str = ",") -> DataFrame:
    """Every filled cell of the sheet files in ``folders``, which maps a source's name to its folder.

    Cells that are empty or only white space are left out; all others come back unchanged, those
    under blank or repeated headers too. One source may be empty, but not all of them.
    """
    spark.dataSource.register(SheetFiles)
    reader = spark.read.format(SheetFiles.name()).option("sep", separator)
    loaded = None
    for source, folder in folders.items():
        cells = reader.load(folder).select(F.lit(source).alias("source"), *CELLS.names).where(~is_blank("value"))
        loaded = cells if loaded is None else loaded.unionByName(cells)
    if loaded is None or loaded.isEmpty():
        raise NoSheets(f"no sheet with data under {', '.join(folders.values())}")
    return loaded


def read_port_json(spark: SparkSession, path: str) -> DataFrame:
    """Port dictionary from a JSON object of name to code (a leading byte-order mark is
    allowed); a missing or unreadable file gives an empty dictionary."""
    try:
        text = spark.read.text(path, wholetext=True)
    except Exception:  # no such file: an empty dictionary, as a missing file means
        return spark.createDataFrame([], PORT_NAMES)
    body = F.regexp_replace(F.col("value"), "^\\x{FEFF}", "")
    mapping = F.from_json(body, "map<string,string>")
    return (text.select(F.explode(mapping).alias("name", "code"))
            .where(F.col("name").isNotNull() & F.col("code").isNotNull()))
