"""Web pages in WARC archives, each compressed with a Zstandard dictionary of its own.

An archive starts with a skippable frame that holds the dictionary, built from
the archive's records, followed by one compressed frame per record. Pages whose
payload is archived already become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 32 << 20  # uncompressed records of one archive
PAGE_URN = "urn:page:"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; Spark writes local URIs with one slash."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record; a revisit of page ``first_id``, without the payload, if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first_id is None else http
    fields = {"WARC-Type": "response" if first_id is None else "revisit",
              "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if first_id is not None:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{first_id}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Compress records one by one with a dictionary built from records spread over the archive."""
    step = max(1, sum(map(len, records)) // (100 * DICTIONARY_BYTES))
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step])
    except zstandard.ZstdError:  # too few or too equal records: their first bytes serve as they are
        trained = zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = trained.as_bytes()
    trained.precompute_compress(level=3)  # digested once, not for each record
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an open archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    with decompressor.stream_reader(source, read_across_frames=True) as stream:
        held = b""
        while True:
            while b"\r\n\r\n" not in held:
                if not (more := stream.read(1 << 16)):
                    return
                held += more
            head, _, held = held.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"]) + 4
            parts, there = [held], len(held)
            while there < length:
                parts.append(stream.read(length - there))
                there += len(parts[-1])
            held = b"".join(parts)
            yield fields, held[:length - 4]
            held = held[length:]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        part, held, size, written = TaskContext.get().partitionId(), [], 0, 0

        def close() -> pa.RecordBatch:
            # The same rows get the same name, so a task that runs again replaces its own files.
            name = f"part-{part:06d}-{written:06d}.warc.zst"
            with system.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(archive(held))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(held)], pa.int64())],
                                              ["path", "n_records"])

        for batch in batches:
            for page, url, html, first in zip(*(batch.column(i) for i in range(4))):
                held.append(record(page.as_py(), url.as_py(), (html.as_py() or "").encode("utf-8"), first.as_py(), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    held, size, written = [], 0, written + 1
        if held:
            yield close()

    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page below ``folder``, which every executor must reach.

    Of equal payloads of at least ``min_bytes``, the page with the smallest id is
    archived and the others revisit it. Null pages are empty; a page without an id
    is archived in full. Returns a lazy row (``path``, ``n_records``) per archive:
    writing it out writes the archives.
    """
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = F.when((F.octet_length("html") >= min_bytes) & (F.col("id") != F.col("first")), F.col("first"))
    marked = rows.join(firsts, "digest", "left").select("id", "url", "html", first.alias("first"))
    return marked.sortWithinPartitions("id").mapInArrow(_write(folder, when), "path string, n_records long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def number(field: str) -> int | None:
        digits = field.strip("<>").removeprefix(PAGE_URN)
        return int(digits) if digits else None

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, place = _file_system(path)
            rows, size = [], 0
            with system.open_input_stream(place, compression=None) as source:
                for fields, block in read_archive(source):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and digest(payload) != stated:
                        raise ValueError(f"{path}: damaged payload of {fields['WARC-Record-ID']}")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 number(fields.get("WARC-Refers-To", "")), stated, length, payload))
                    size += len(payload)
                    if size >= 4 << 20:
                        yield out(rows)
                        rows, size = [], 0
            if rows:
                yield out(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in the ``path`` column: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes and payload, which is empty for revisits."""
    return archives.select("path").mapInArrow(_read, "page_id long, url string, record_type string, refers_to long, "
                                              "payload_digest string, payload_bytes long, payload binary")
