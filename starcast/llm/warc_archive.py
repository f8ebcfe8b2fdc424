"""Archiving pages as WARC files whose records are compressed with a dictionary of their own.

Each task writes its pages to archives in the shared storage.  An archive
starts with a skippable Zstandard frame that holds a dictionary built from the
archive's own records; each record is then a Zstandard frame of its own, so
one record can be read without the others and short pages still compress well.
Of pages with equal payloads, one is stored and the others refer to it.

Defined results: a null payload is archived as an empty one.  Of equal payloads
the page with the smallest page_id is the response; if its row is repeated, so
is the response.  Pages without a page_id are responses only if no page with
the same payload has one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.storage import job_dir, open_file, sized, stored, write_file

#: Uncompressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 32_000_000
#: Size of an archive's dictionary, and of the records that it is built from.
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000

#: Magic number of the skippable frame that holds the dictionary of a .warc.zst file.
DICTIONARY_FRAME = 0x184D2A5D
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_IDS, NO_PAGE_ID = 1, 2


def record_id(page_id: int | None) -> str:
    """A record's URN; the page's id can be read from it again."""
    kind = NO_PAGE_ID if page_id is None else PAGE_IDS
    return f"<urn:uuid:{uuid.UUID(int=kind << 64 | (page_id or 0) & (1 << 64) - 1)}>"


def page_of(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>")).int
    if number >> 64 == NO_PAGE_ID:
        return None
    number &= (1 << 64) - 1
    return number - (1 << 64 if number >> 63 else 0)


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),
    }
    if first is not None:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": record_id(first)}
        payload = b""
    fields |= {"Content-Type": "text/html", "Content-Length": len(payload)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def archive(records: list[bytes]) -> list[bytes]:
    """The frames of an archive: the dictionary, then one for each record."""
    sample, size = [], 0
    for record in records[:: max(1, sum(map(len, records)) // SAMPLE_BYTES)]:
        sample.append(record)
        size += len(record)
        if size > SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from
        compress = zstandard.ZstdCompressor().compress
        return [compress(record) for record in records]
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    raw = dictionary.as_bytes()
    return [struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw, *map(compress, records)]


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an archive."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1]))
        start = b""
    source = io.BytesIO(start + stream.read())
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        source, read_across_frames=True))
    while reader.readline():
        fields = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, reader.read(int(fields["Content-Length"]))
        reader.read(4)


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, html, first in zip(*(batch[c] for c in ("page_id", "url", "html", "first"))):
                records.append(warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                           first.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": [write_file(folder, archive(records))]})
                    records, size = [], 0
        if records:
            yield pa.record_batch({"archive": [write_file(folder, archive(records))]})
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder``; one row an archive."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    shared = stored(
        pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1 and first is not null").select("digest", "first"), f"{folder}/shared-payloads")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(
        pages.join(sized(shared), "digest", "left").select("page_id", "url", "html", refers.alias("first"))
        .mapInArrow(_writer(f"{folder}/archives", date), "archive string"), f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["archive"].to_pylist():
            rows = []
            with open_file(uri) as stream:
                for fields, block in read_records(stream):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        if base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {uri}")
                    refers = fields.get("WARC-Refers-To")
                    rows.append((page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                                 int(fields["Payload-Length"]), digest, fields["WARC-Type"],
                                 refers and page_of(refers), block.decode() if refers is None else None))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 2, pa.int64(), pa.string()))],
                names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])


def read_archives(index: DataFrame) -> DataFrame:
    """The records of the archives that ``index`` lists; ``html`` is null for revisits."""
    return index.repartition(max(1, index.count())).mapInArrow(
        _read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to bigint, html string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared storage and return the records read back from there."""
    return read_archives(write_archives(pages, job_dir(pages.sparkSession, "warc")))
