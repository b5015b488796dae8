"""Build and parse WARC 1.1 records (ISO 28500) as Spark columns, and read and write WARC files.

A record consists of `head`, `payload` and two trailing CRLFs. `head` contains the WARC header
and, for HTTP records, the HTTP header, each including its terminating blank line.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.batches import MEBIBYTE, ColumnBatch, map_batches

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_SCHEMA = "record_key string, head binary, payload binary"


def build_page_header(
    record_id: Column,
    url: Column,
    date: str,
    digest: Column,
    length: Column,
    refers_to: Column,
) -> Column:
    """Build the WARC and HTTP headers for a fetched page.

    The record is a revisit of `refers_to`, or a response if `refers_to` is null. Control
    characters and spaces in the URL are replaced with `%20` so they cannot terminate the field.
    A null URL is written as `about:blank`.
    """
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": length},
    )
    is_revisit = refers_to.isNotNull()
    target_uri = F.coalesce(
        F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(length),
    }
    return F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")


def get_header_field(header: Column | str, name: str) -> Column:
    """Return the value of the first header field matching `name` (case-insensitive), or null."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.concat(header).cast("string"), pattern, 1), F.lit("")
    )


def write_warc_files(
    records: DataFrame, location: str, records_per_file: int = 10_000
) -> None:
    """Write the binary `record` column verbatim to gzipped WARC files in a new directory."""
    without_terminator = F.substring("record", 1, F.length("record") - len(RECORD_END))
    writer = records.select(without_terminator.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        location, compression="gzip", lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into `record_key`, `head` and `payload` columns.

    Each task holds one raw file in memory and decompresses it record by record. A malformed or
    truncated record fails the job instead of silently dropping the rest of the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from _read_file(path, content.as_py())

    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return map_batches(files, parse_files, _FILE_SCHEMA)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _read_file(path: str, content: bytes) -> Iterator[ColumnBatch]:
    stream = (
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    keys = []
    headers = []
    payloads = []
    last_flush_offset = 0
    while record := _read_record(stream, key := f"{path}#{stream.tell()}"):
        keys.append(key)
        headers.append(record[0])
        payloads.append(record[1])
        if stream.tell() - last_flush_offset >= MEBIBYTE:
            yield {"record_key": keys, "head": headers, "payload": payloads}
            keys = []
            headers = []
            payloads = []
            last_flush_offset = stream.tell()
    yield {"record_key": keys, "head": headers, "payload": payloads}


def _read_record(stream: BinaryIO, record_key: str) -> tuple[bytes, bytes] | None:
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1].strip():
        lines.append(stream.readline())
    parts = (line.lower().partition(b":") for line in lines)
    fields = {name: value.strip() for name, _, value in parts}
    length = fields.get(b"content-length", b"")
    if not lines[0].startswith(b"WARC/") or not length.isdigit():
        raise ValueError(f"no WARC header at {record_key}")
    block = stream.read(int(length))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError(
            f"the record at {record_key} does not end where its header says"
        )

    is_http = fields.get(b"content-type", b"").startswith(b"application/http")
    http_header, separator, payload = (
        block.partition(RECORD_END) if is_http else (b"", b"", block)
    )
    return b"".join([*lines, http_header, separator]), payload
