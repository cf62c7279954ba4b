"""WARC archives of web pages.

Crawlers often compress an archive as one gzip stream, which can only be read
from its start.  The normaliser here inflates such a file once, writes every
record again as a gzip member of its own, and lists where each record lies,
so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import match, small_batches, stored, to_batch, whole_text

CHUNK = 1 << 20
READ_BYTES = 1 << 16  # compressed bytes at a time, which inflate to 64 MB at most
GZIP = 31  # zlib's window size for gzip members
LEVEL = 6
RECORD = "urn:page:"

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])
PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])
FILE = pa.schema([("file", pa.string())])


def open_output(folder: str, ending: str) -> tuple[str, BinaryIO]:
    """A new file in the shared folder; a task that is run again gets another one."""
    file = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = stores.FileSystem.from_uri(file)
    return file, store.open_output_stream(path, compression=None)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the HTTP response, or for a revisit only its header."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD}{name}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Each page with its payload, SHA-1 and, for later copies of a payload, the smallest page_id that has it."""
    payload = F.encode(whole_text("html"), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    firsts = pages.filter(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    return match(pages, firsts, ["sha1"]).withColumn("first", F.when(later, F.col("first")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a WARC record for each page, each archive being one gzip stream, and list the files.

    Of pages with equal payloads of at least ``least_bytes``, the one with
    the smallest page_id is stored as response and the others as revisits of
    it; rows that share that page_id are all responses.  A null html is an
    empty payload, and a page without page_id gets a record without number.
    """
    small_batches(pages.sparkSession)
    store, path = stores.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, files, written = None, [], 0
        for batch in batches:
            for page_id, url, payload, sha1, first in zip(*(batch[c] for c in ("page_id", "url", "payload", "sha1", "first"))):
                if out is None or written > archive_bytes:
                    if out:
                        out.write(packer.flush())
                        out.close()
                    file, out = open_output(folder, ".warc.gz")
                    packer, written = zlib.compressobj(LEVEL, wbits=GZIP), 0
                    files.append([file])
                data = record(page_id.as_py(), url.as_py(), payload.as_py(), base64.b32encode(sha1.as_py()).decode(), first.as_py())
                out.write(packer.compress(data))
                written += len(data)
        if out:
            out.write(packer.flush())
            out.close()
            yield to_batch(files, FILE)

    return stored(with_originals(pages, least_bytes).mapInArrow(write, "file string"), f"{folder}/list")


class Inflated:
    """The inflated content of a gzip file, of one member or many, read in pieces."""

    def __init__(self, source: BinaryIO):
        self.source, self.buffer, self.rest = source, bytearray(), b""
        self.inflater = zlib.decompressobj(GZIP)

    def more(self) -> bool:
        data = self.rest or self.source.read(READ_BYTES)
        if not data:
            return False
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(GZIP)
        self.buffer += self.inflater.decompress(data)
        self.rest = self.inflater.unused_data
        return True

    def header(self) -> bytes | None:
        """The next record's header with its empty line, or None at the end."""
        while (end := self.buffer.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        return self.take(end + 4)

    def take(self, size: int) -> bytes:
        data = bytes(self.buffer[:size])
        del self.buffer[:size]
        return data

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.buffer and not self.more():
                raise EOFError("the archive ends inside a record")
            data = self.take(min(size, CHUNK))
            size -= len(data)
            yield data


def header_value(header: bytes, name: str) -> str | None:
    found = re.search(rf"(?im)^{name}: *(.*?)\r?$", header.decode())
    return found[1] if found else None


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member, and return their index.

    ``files`` has a column file; each is inflated once, in pieces, whatever
    its members are.  The index (file, offset, length, record_id) is written
    beside the new archives and names only complete ones.
    """
    store, path = stores.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for old in (f for batch in batches for f in batch["file"].to_pylist()):
            source_store, source_path = stores.FileSystem.from_uri(old)
            new, out = open_output(folder, ".warc.gz")
            offset, rows = 0, []
            with source_store.open_input_file(source_path) as source, out:
                archive = Inflated(source)
                while header := archive.header():
                    packer, length = zlib.compressobj(LEVEL, wbits=GZIP), 0
                    for piece in (header, *archive.pieces(int(header_value(header, "Content-Length")) + 4)):
                        length += out.write(packer.compress(piece))
                    length += out.write(packer.flush())
                    rows.append([new, offset, length, header_value(header, "WARC-Record-ID").strip("<>")])
                    offset += length
            for i in range(0, len(rows), 4096):
                yield to_batch(rows[i : i + 4096], INDEX)

    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    return stored(spread.mapInArrow(rewrite, "file string, offset long, length long, record_id string"), f"{folder}/index")


def page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each on its own.

    Returns page_id, url, payload_bytes, payload_digest (both of the full
    payload, which for a revisit stands in the record it refers to),
    record_type and refers_to.  A response whose payload doesn't match its
    digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if file != opened:
                    store, path = stores.FileSystem.from_uri(file)
                    opened, source = file, store.open_input_file(path)
                source.seek(offset)
                header, http, payload = zlib.decompress(source.read(length), GZIP)[:-4].split(b"\r\n\r\n", 2)
                kind, digest = header_value(header, "WARC-Type"), header_value(header, "WARC-Payload-Digest").removeprefix("sha1:")
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file} is damaged at {offset}")
                rows.append([page_number(header_value(header, "WARC-Record-ID")), header_value(header, "WARC-Target-URI"),
                             int(header_value(http, "Content-Length")), digest, kind,
                             page_number(header_value(header, "WARC-Refers-To"))])
            if rows:
                yield to_batch(rows, PAGES)

    return index.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
