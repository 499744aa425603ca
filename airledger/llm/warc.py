"""Read WARC web archives (ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.tasks import prepare_workers

# Maps output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "url": "warc-target-uri",
    "time": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
    "segment": "warc-segment-number",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,10}")
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Parse all files under ``path`` with ``parse_warc``. Each task holds a whole file in memory."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ``content`` into one row per record, keeping the source ``path``.

    Each record has ``record_id``, ``type``, ``url``, ``time``, ``profile``, ``truncated`` and
    ``segment``, which are null if missing or unparseable. HTTP responses also have ``status`` and
    ``headers``, and their ``payload`` is the raw, undecoded body; for other records it is the whole
    content block. Corrupt records are returned with the reason in ``damage``, and parsing resumes
    at the next record that can be found. Null or empty content yields no records, and duplicate
    input rows yield duplicate records. Extra columns are ignored.
    """
    prepare_workers(archives.sparkSession)
    contents_df = archives.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    records_df = contents_df.mapInArrow(
        _parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("time", F.try_to_timestamp("time"))


def header(headers: Column, name: str) -> Column:
    """Return the first value of the HTTP header ``name`` (given in lowercase), or null if absent."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in (
                _iter_records(content.as_buffer()) if content.is_valid else ()
            ):
                buffered_records.append(record | {"path": path})
                buffered_bytes += _HEADER_BYTES + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, _RECORD_SCHEMA)
                    buffered_records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_records, _RECORD_SCHEMA)


def _iter_records(content: pa.Buffer) -> Iterator[dict[str, Any]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"damage": "broken compression"}


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    fields = {name.lower(): value for name, value in _parse_headers(stream, "utf-8")}
    record = {
        column: fields[key].strip("<>")
        for column, key in _HEADER_FIELDS.items()
        if key in fields
    }
    length = fields.get("content-length", "")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(length):
        return record | {"damage": "no length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        record["damage"] = "cut short"
    body = io.BytesIO(block)
    if status_match := _STATUS_LINE.match(block):
        body.readline()
        record |= {
            "status": int(status_match[1]),
            "headers": _parse_headers(body, "latin-1"),
        }
    return record | {"payload": body.read()}


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse (name, value) pairs up to the next empty line, unfolding indented continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields
