"""Web pages as WARC archives, written in parallel and read back in byte ranges.

Each record is a gzip member of its own, as the WARC standard (ISO 28500) recommends, so an archive can be
read from the middle: a task searches its range for the bytes that begin a gzip member, takes a
place for real only if a WARC header can be decoded there, and reads the records that start inside
its range, the last one to its end.  Pages with equal content are stored once, and the others refer
to that record.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.runtime import checkpoint

LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 32 << 20
BATCH_BYTES = 8 << 20

_MEMBER = b"\x1f\x8b\x08"
_STEP = 64 << 10
_BLANK_LINE = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder or file, as Arrow names it, and the path there."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def page_record_id(page_id: str | None, digest: str) -> str:
    """The URI of a page's record; rows with the same page_id and content share it."""
    return f"<urn:page:{quote(page_id or '', safe='')}:{digest}>"


def encode_page(page_id: str | None, url: str | None, html: str | None, digest: str, first_id: str | None, date: str) -> bytes:
    """A page's record: a revisit of the page ``first_id`` if that is given, or else a response."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first_id is None else http
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": page_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]|")
    if first_id is not None:
        fields |= {"WARC-Refers-To": page_record_id(first_id, digest), "WARC-Profile": _SAME_PAYLOAD}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + _BLANK_LINE, 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to new archives in ``folder``: path, length and records of each file.

    The payload is the page's html in UTF-8.  Of pages with equal payloads of at least 100 bytes,
    that with the smallest page_id is a response and the others revisit it; all other pages are
    responses.  Null html counts as empty.  Pages without page_id revisit an equal page that has one.
    Rows that repeat page_id and html have equal records.  Only the files listed in the result
    count: a task that was lost may leave others.  Other columns are ignored, and an empty table
    gives no files.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("page_key"), "page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    # Written out, so that Spark can split the join when one payload holds a large part of all pages.
    firsts = checkpoint(
        rows.filter(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").cast("string").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    first_id = F.when(~F.col("page_key").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id")
    records = rows.join(firsts.hint("merge"), "digest", "left").select("page_key", "url", "html", "digest", first_id)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = _file_system(folder)
        files.create_dir(where, recursive=True)
        stream, name, length, count = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            stream.close()
            return pa.record_batch([[f"{folder}/{name}"], [length], [count]], ["path", "length", "records"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if stream is None:
                    name, length, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = files.open_output_stream(f"{where}/{name}", compression=None)
                record = encode_page(*row, date)
                stream.write(record)
                length, count = length + len(record), count + 1
                if length >= ARCHIVE_BYTES:
                    yield finished()
                    stream = None
        if stream is not None:
            yield finished()

    return checkpoint(records.mapInArrow(write, "path string, length long, records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """path and length of all archives below a folder, without reading them."""
    files = spark.read.format("binaryFile").options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True).load(folder)
    return files.select("path", "length")


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def decode_record(record: bytes) -> dict[str, object]:
    """A record's fields and payload; a record that refers to another has no payload of its own."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _fields(header.partition(b"\r\n")[2])
    payload, http = rest[: int(fields.get("content-length", len(rest)))], {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(_BLANK_LINE)
        http = _fields(head.partition(b"\r\n")[2])
    revisit = fields.get("warc-type") == "revisit"
    length = http.get("content-length") if revisit else len(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": None if revisit else payload,
        "payload_bytes": None if length is None else int(length),
        "payload_digest": fields.get("warc-payload-digest"),
    }


def _starts_record(head: bytes) -> bool:
    """Whether a gzip member with a WARC header begins here."""
    try:
        return zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
    except zlib.error:
        return False


def records_from(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start in the bytes from ``start`` to before ``end``."""
    data = file.read_at(end - start + len(_MEMBER) - 1, start)
    at = data.find(_MEMBER)
    while 0 <= at < end - start:
        if not _starts_record(data[at : at + _STEP] if at + _STEP <= len(data) else file.read_at(_STEP, start + at)):
            at = data.find(_MEMBER, at + 1)
            continue
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            step = data[at : at + _STEP] or file.read_at(_STEP, start + at)
            if not step:
                raise ValueError(f"an archive ends inside the record before byte {start + at}")
            parts.append(member.decompress(step))
            at += len(step)
        yield b"".join(parts)
        at = data.find(_MEMBER, at - len(member.unused_data))


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of gzip-compressed archives, given by path and length.

    Returns record_id, record_type, target_uri, refers_to, payload, payload_bytes and
    payload_digest.  A revisit has no payload, but the size and digest of the one that it refers to.
    What stands between records is passed over; an archive that ends inside a record, or whose
    record is damaged, raises an error.  A payload that itself holds such an archive must be
    compressed, or its records are taken for records too.  Fields that a record lacks are null, and
    without archives there are no rows.
    """
    ranges = archives.filter("length > 0").select("path", "length", F.explode(F.expr(f"sequence(0, length - 1, {range_bytes})")).alias("start"))
    schema = to_arrow_schema(StructType.fromDDL(_RECORD))
    tasks = archives.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                files, where = _file_system(row["path"])
                with files.open_input_file(where) as file:
                    for record in records_from(file, row["start"], min(row["start"] + range_bytes, row["length"])):
                        held.append(decode_record(record))
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.repartition(int(tasks)).mapInArrow(read, _RECORD)


def read_pages(archives: DataFrame, id_type: str = "long", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Pages that ``write_archives`` stored: page_id, payload_bytes, payload_digest, record_type and refers_to.

    The digest (SHA-256, lower-case hex) and size of a response are those of the payload as read;
    those of a revisit are as recorded.  ``refers_to`` is the page_id whose payload a revisit shares.
    """
    page_id = lambda record: F.nullif(F.url_decode(F.split_part(record, F.lit(":"), F.lit(3))), F.lit("")).cast(id_type)
    return read_records(archives, range_bytes).select(
        page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page_id(F.col("refers_to")).alias("refers_to"),
    )
