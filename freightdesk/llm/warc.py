"""WARC archives compressed with Zstandard: a writer and a reader.

Layout of an archive file: a skippable frame that holds the dictionary, then one frame per
record, so any record can be decoded alone. A page whose payload was already archived becomes
a ``revisit`` record: it keeps its headers and points to the record with the payload.

Files are written and read in tasks, through Arrow's file systems, in the shared folder the
caller names. A task writes to a name of its own and renames the file when it is whole, so a
repeated task replaces its file with an equal one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
#: Html of sampled pages that a dictionary is trained on, and its size.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 32 << 10
READ_BYTES = 1 << 20
_LINE = b"\r\n"


class BadArchive(ValueError):
    """An archive that breaks the format, with the place where it does."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)]
    return _LINE.join(line.encode() for line in lines) + 2 * _LINE


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 place: str = "") -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out.

    Without a ``page_id`` the record's id is made from its ``place``: the file and its number there.
    """
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + 2 * _LINE


def _split(raw: bytes, where: str) -> tuple[str, dict[str, str], bytes]:
    head, found, rest = raw.partition(2 * _LINE)
    if not found:
        raise BadArchive(f"{where}: headers without an end")
    first, *lines = head.decode().split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise BadArchive(f"{where}: not a header: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    return first, fields, rest


def parse_record(raw: bytes, where: str) -> dict:
    """A record's fields, after checking its headers, lengths and digest."""
    version, fields, rest = _split(raw, where)
    if not version.startswith("WARC/1."):
        raise BadArchive(f"{where}: not a WARC record")
    for name in ("warc-type", "warc-record-id", "content-length", "warc-payload-digest"):
        if name not in fields:
            raise BadArchive(f"{where}: no {name}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(2 * _LINE):
        raise BadArchive(f"{where}: the block isn't as long as Content-Length says")
    _, http, payload = _split(rest[:-4], where)
    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise BadArchive(f"{where}: the payload doesn't match its length or digest")
    page = lambda name: None if fields[name].startswith("<urn:uuid:") else int(
        fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"),
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": page("warc-refers-to") if revisit else None}


def read_archive(stream, where: str) -> Iterator[dict]:
    """The records of an archive, one at a time; memory follows the largest record."""
    import zstandard
    held = stream.read(8)
    if len(held) < 8:
        raise BadArchive(f"{where}: no dictionary frame")
    magic, size = struct.unpack("<II", held)
    if magic != DICTIONARY_FRAME:
        raise BadArchive(f"{where}: no dictionary frame")
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise BadArchive(f"{where}: the dictionary is cut off")
    if dictionary[:4] == FRAME:  # it may be compressed itself
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left, number = b"", 0
    while left or (left := stream.read(READ_BYTES)):
        number += 1
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not left and not (left := stream.read(READ_BYTES)):
                raise BadArchive(f"{where}, record {number}: the frame is cut off")
            try:
                parts.append(frame.decompress(left))
            except zstandard.ZstdError as e:
                raise BadArchive(f"{where}, record {number}: {e}") from e
            left = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(parts), f"{where}, record {number}")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; empty if they are too few or too alike."""
    import zstandard
    sample = [r[0].encode() for r in pages.where(F.length("html").between(1, SAMPLE_CHARS))
              .select("html").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes() if len(sample) > 20 else b""
    except zstandard.ZstdError:
        return b""


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page_id with an equal payload, or null.

    Null for that page itself, for payloads under ``least_bytes`` and for rows without an id.
    Only digests travel to find copies, and only repeated ones come back. Rows may share an id:
    each is a copy by its own payload.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    digests = pages.select("page_id", digest.alias("digest"),
                           F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    digests = digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1"))
    # The key is computed anew on both sides, so that a join on a hot digest can be split.
    key = F.concat("digest", F.lit("|")).alias("key")
    copies = (digests.select("page_id", "digest", key).join(first.select(key, "refers_to"), "key")
              .where("page_id > refers_to").groupBy("page_id", "digest").agg(F.min("refers_to").alias("refers_to")))
    rows = pages.drop("refers_to").select(F.struct("*").alias("row"), "page_id", digest.alias("digest"))
    return rows.join(copies, ["page_id", "digest"], "left").select("row.*", "refers_to")


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"") -> DataFrame:
    """Write page_id, url, html and refers_to as records, a file per task; returns (path, records).

    ``folder`` is a URI or path that all executors reach. A null html is an empty payload.
    A row without a page_id becomes a record with an id of its own, and is read back without one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext
        files, root = fs.FileSystem.from_uri(folder)
        part = f"{root}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        made, count = f"{part}.{uuid.uuid4().hex}", 0
        packer = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with files.open_output_stream(made, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(packer.compress(record_bytes(page, url, (html or "").encode(), refers_to,
                                                         f"{part}/{count}")))
                    count += 1
        files.move(made, part)
        yield pa.record_batch({"path": [part], "records": pa.array([count], pa.int64())})

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    columns = pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long"))
    return cut_lineage(columns.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the archives listed in ``archives`` (path), a task per file.

    Every frame is decoded and its headers, lengths and digest are checked; a broken archive
    fails the job with its path and record. Without ``payloads`` that column is null.
    """
    names = ("page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to")
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)],
                               names=list(names))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for record in read_archive(stream, path):
                        held += len(record["payload"] or b"")
                        rows.append(record if payloads else record | {"payload": None})
                        if len(rows) == 2000 or payloads and held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    spark: SparkSession = archives.sparkSession
    paths = archives.select("path")
    return (paths.repartition(max(1, min(paths.count(), 4 * spark.sparkContext.defaultParallelism)), "path")
            .mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, "
                              "payload_digest string, record_type string, refers_to long"))
