"""Write web pages as WARC files, and split WARC files into hashed records, tolerating corrupt data."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    replace,
    substring_index,
)

from tillflow.llm.runtime import Batches, map_partitions

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.\d\r\n|\x1f\x8b\x08")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID_PATTERN = re.compile(
    rb"\r\nWARC-Record-ID:[ \t]*<?([^\r\n>]*)", re.IGNORECASE
)
_MAX_HEADER_BYTES = 2**16
_INFLATE_CHUNK_BYTES = 2**14
_RECORD_DIGEST_SCHEMA = pa.schema(
    {
        "offset": "int64",
        "length": "int64",
        "record_id": "utf8",
        "digest": "utf8",
        "warc_file": "utf8",
    }
)


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, records_per_file: int = 1_000
) -> None:
    """Write each row's ``html`` as a WARC 1.1 resource record to a new directory, without a shuffle.

    ``captured_at`` is in UTC. The record id is derived from ``page_id``. A null id, ``url`` or ``html`` is written as
    an empty string. Line breaks in URLs are percent-encoded, rows are not deduplicated, and other columns are ignored.
    """
    body = coalesce("html", lit(""))
    target_uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    header_template = (
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%s>\r\n"
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    )
    fields = [
        coalesce(field, lit(""))
        for field in (col("page_id").cast("string"), target_uri)
    ]
    records = pages.select(
        concat(format_string(header_template, *fields, octet_length(body)), body)
    )
    records.write.option("maxRecordsPerFile", records_per_file).text(
        path, lineSep=_BLANK_LINE.decode()
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the name (``warc_file``) and ``content`` of every file in a directory. Tasks load one file at a time."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(substring_index("path", "/", -1).alias("warc_file"), "content")


def hash_records(files: DataFrame) -> DataFrame:
    """Return the ``offset``, ``length``, ``record_id`` and SHA-256 ``digest`` of every record in each ``warc_file``.

    Records may be uncompressed or gzip members, and are hashed as stored. Unparseable bytes up to the next record
    start count as one record, so every byte is hashed exactly once. Null or empty content yields one empty record.
    """

    def hash_files(batches: Batches) -> Batches:
        for batch in batches:
            for file_name, content in zip(
                batch["warc_file"].to_pylist(), batch["content"]
            ):
                content = content.as_py() or b""
                view = memoryview(content)
                records = [
                    (
                        start,
                        end - start,
                        record_id,
                        hashlib.sha256(view[start:end]).hexdigest(),
                        file_name,
                    )
                    for start, end, record_id in split_records(content)
                ]
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_DIGEST_SCHEMA)

    schema = (
        "offset long, length long, record_id string, digest string, warc_file string"
    )
    return map_partitions(files.select("warc_file", "content"), hash_files, schema)


def split_records(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Yield (start, end, record id) for each record, covering the whole file without gaps."""
    start = 0
    while True:
        read_record = (
            _read_gzip_member
            if content.startswith(_GZIP_START, start)
            else _read_plain_record
        )
        end, header = read_record(content, start)
        if end is None:
            next_record = _RECORD_START_PATTERN.search(content, start + 1)
            end = next_record.start() if next_record else len(content)
        id_match = _RECORD_ID_PATTERN.search(header)
        yield start, end, id_match[1].decode(errors="replace") if id_match else None
        if (start := end) == len(content):
            return


def _read_plain_record(content: bytes, start: int) -> tuple[int | None, bytes]:
    """Return an uncompressed record's end offset (None if truncated or malformed) and header."""
    header_end = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0 or not content.startswith(_PLAIN_START, start):
        return None, b""
    header = content[start : header_end + 2]
    if length_match := _CONTENT_LENGTH_PATTERN.search(header):
        body_end = header_end + len(_BLANK_LINE) + int(length_match[1])
        if content.startswith(_BLANK_LINE, body_end):
            return body_end + len(_BLANK_LINE), header
    return None, header


def _read_gzip_member(content: bytes, start: int) -> tuple[int | None, bytes]:
    """Decompress a gzip member in chunks to find its end offset (None if truncated or corrupt) and WARC header."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = start
    try:
        while not decompressor.eof and end < len(content):
            chunk = content[end : end + _INFLATE_CHUNK_BYTES]
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
            end += len(chunk)
    except zlib.error:
        return None, b""
    return (
        end - len(decompressor.unused_data) if decompressor.eof else None
    ), prefix.partition(_BLANK_LINE)[0]
