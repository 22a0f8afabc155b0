"""Web archives of separately compressed records that share a dictionary.

Each file is a ``.warc.zst`` archive: a leading skippable frame holds a Zstandard
dictionary that was built from the file's own records, and every record is a frame of
its own.  Pages with equal payloads are stored once; the others refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.binary_files import read_binary, write_binary
from hourglass.operators.joins import join_lookup

DICTIONARY_BYTES = 1 << 16
#: The dictionary is built from so many bytes of a file's first records.
SAMPLE_BYTES = 1 << 22
_DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which Zstandard readers pass over.
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _record(page: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One record; a revisit has the headers of the response but not its payload."""
    revisit = first is not None and first != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(page, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{quote(first, safe='')}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _archiver(date: str):
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(page, url, payload, first, date)
            for batch in batches
            for page, url, payload, first in zip(*(column.to_pylist() for column in batch.columns))
        )
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        frames: list[bytes] = []
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
            frames.append(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
        except zstandard.ZstdError:  # too few records to learn from
            dictionary = None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        size = 0
        for record in chain(sample, records):
            frames.append(compressor.compress(record))
            size += len(frames[-1])
            if size >= SAMPLE_BYTES:
                yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])
                frames, size = [], 0
        yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])

    return archive


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record for every page to archives in the new folder ``path``.

    Of pages with equal payloads the one with the smallest id is the response, and the
    others are revisits that refer to it.  A null payload is archived as an empty one,
    a null URL as ``about:blank``; pages without an id are responses of their own.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    keyed = rows.withColumn("key", F.when(F.col("id").isNotNull(), F.sha2("payload", 256)))
    first = keyed.filter("key is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    keyed = join_lookup(keyed, first.filter("times > 1").drop("times"), "key", "left")
    ready = keyed.select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "payload", F.col("first").cast("string"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_binary(ready.mapInArrow(_archiver(date), "frame binary"), path, _EMPTY_FRAME)


def _records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in the columns of ``_SCHEMA``."""
    dictionary, start = None, 0
    magic, size = struct.unpack_from("<II", content)
    if magic == _DICTIONARY_FRAME:
        dictionary, start = zstandard.ZstdCompressionDict(content[8 : 8 + size]), 8 + size
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(memoryview(content)[start:]), read_across_frames=True
    )
    stream = io.BufferedReader(frames, 1 << 16)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the beginning of a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        kind = fields["warc-type"]
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        named = [fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") or None for f in ("warc-record-id", "warc-refers-to")]
        yield named[0], fields["warc-target-uri"], kind, named[1], digest, length, payload if kind == "response" else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column(1):
            rows, size = [], 0
            for row in chain(_records(content.as_py()), [None]):
                if row:
                    rows.append(row)
                    size += len(row[-1] or b"")
                if rows and (row is None or size > SAMPLE_BYTES):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: ids, URL, type, payload digest and length, and payload.

    ``record_type`` is response or revisit; a revisit has no payload but names, in
    ``refers_to``, the page that has it.  Payload digests are verified.
    """
    return read_binary(spark, path).mapInArrow(_read, _SCHEMA)
