"""Tests for reading WARC archives and resolving revisit records. All records are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from random import Random

from airledger.llm.revisits import canonical_url, resolve_revisits
from airledger.llm.warc import parse_warc, read_warc
from tests.support.compare import values

URL = "http://a.test/"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    name: str,
    kind: str,
    timestamp: int,
    block: bytes,
    url: str = URL,
    **extra_fields: str,
) -> bytes:
    fields = {
        "Type": kind,
        "Record-ID": f"<{name}>",
        "Date": f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}",
        "Target-URI": url,
    }
    header = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in (fields | extra_fields).items()
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def http(status: int, headers: tuple[str, ...], body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def response(
    name: str, timestamp: int, *headers: str, status: int = 200, **extra_fields: str
) -> bytes:
    return record(
        name,
        "response",
        timestamp,
        http(status, headers, name.encode()),
        **extra_fields,
    )


def revisit(name: str, timestamp: int, *headers: str, **extra_fields: str) -> bytes:
    return record(
        name,
        "revisit",
        timestamp,
        http(304, headers),
        Profile=REVISIT_PROFILE,
        **extra_fields,
    )


def resolved(spark, *archives: bytes | None):
    rows = [("file", content, 0) for content in archives]
    files_df = spark.createDataFrame(
        rows, "path string, content binary, url int"
    ).coalesce(2)
    return resolve_revisits(
        parse_warc(files_df).selectExpr("*", "0 as full", "0 as outcome")
    )


def test_reads_uncompressed_gzipped_and_corrupt_files(spark, tmp_path):
    payload = response("inner", 0) + bytes(range(256)) * 20_000
    outer_record = record(
        "a", "response", 1, http(200, ("X: 1,", "\t2", "X: é"), payload)
    )
    (tmp_path / "plain.warc").write_bytes(
        outer_record + record("b", "warcinfo", 2, b"")
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(response(n, 3)) for n in "cd")
    )
    # Deliberately corrupt: a missing Content-Length, a truncated record and a truncated gzip member.
    no_length_record = b"junk\nWARC/1.0\r\nWARC-Record-ID: e\r\n\r\n"
    (tmp_path / "broken.warc").write_bytes(
        no_length_record + response("f", 4) + response("ggg", 5)[:-6]
    )
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(outer_record)[:500])
    records = {row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    errors = {record_id: row.damage for record_id, row in records.items() if row.damage}
    assert errors == {"e": "no length", "ggg": "cut short", None: "broken compression"}
    assert [records[record_id].payload for record_id in "abcdf"] == [
        payload,
        b"",
        b"c",
        b"d",
        b"f",
    ]
    assert [records[record_id].status for record_id in "ab"] == [200, None]
    assert records["a"].headers[0] == ("X", "1, 2")


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user@A.Test:80?b=2&utm_source=x&a=1#top": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path?": "https://a.test/Path",
        "https://a.test:80/a@b?utmost=1": "https://a.test:80/a@b?utmost=1",
        "a.test/": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(values(urls_df, "url", canonical_url("url"))) == expected


def test_cache_validators_determine_payload_reuse(spark):
    etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    cases = {
        ((etag,), (etag,)): "resolved",
        ((etag,), (weak_etag,)): "resolved",
        ((weak_etag,), (etag,)): "changed",
        ((etag, last_modified), (other_etag, last_modified)): "changed",
        ((etag, last_modified), (last_modified,)): "resolved",
        ((last_modified,), ("Last-Modified: Friday",)): "changed",
        ((etag,), (last_modified,)): "unverified",
        ((), ()): "resolved",
    }
    archives = [
        response("old", 1, *old_headers, url=f"{URL}{n}")
        + revisit("new", 2, *new_headers, url=f"{URL}{n}#x")
        for n, (old_headers, new_headers) in enumerate(cases)
    ]
    actual = [
        row[1:]
        for row in values(resolved(spark, *archives), "url", "outcome", "payload")
    ]
    assert actual == [
        (outcome, b"old" if outcome == "resolved" else None)
        for outcome in cases.values()
    ]


def test_only_permitted_headers_are_updated(spark):
    original_record = response(
        "old", 1, "Content-Length: 3", "Vary: a", "vary: b", "Expires: soon"
    )
    revisit_record = revisit(
        "new", 2, "Content-Length: 0", "VARY: c", "Connection: close", "Age: 5"
    )
    expected = [
        ("Content-Length", "3"),
        ("Expires", "soon"),
        ("VARY", "c"),
        ("Age", "5"),
    ]
    assert resolved(spark, original_record, revisit_record).first().headers == expected


def test_edge_case_records_have_expected_outcomes(spark):
    archives = [
        *[
            response("a", 5),
            response("b", 5),
            response("b", 5),
            response("same time", 9),
        ],
        *[None, b""],
        *[response("partial", 6, status=206), response("cut", 7, Truncated="length")],
        *[revisit("early", 5), revisit("twice", 9), revisit("twice", 9)],
        *[revisit("no url", 9, url=""), revisit("no time", 9, Date="never")],
        record("bare", "revisit", 8, b"", Profile=REVISIT_PROFILE),
        record(
            "same digest",
            "revisit",
            9,
            http(200, ()),
            Profile="identical-payload-digest",
        ),
    ]
    assert values(
        resolved(spark, *archives), "record_id", "outcome", "original_id"
    ) == [
        ("bare", "resolved", "b"),
        ("early", "no_original", None),
        ("no time", "unusable", None),
        ("no url", "unusable", None),
        ("twice", "resolved", "b"),
        ("twice", "resolved", "b"),
    ]
    assert resolved(spark).collect() == []


def test_resolves_hot_url_across_slices(crowded):
    rng = Random(0)
    response_times = rng.sample(range(1000), 6)
    revisit_times = rng.choices(range(1000), k=200)
    records = [response(str(ts), ts) for ts in response_times] + [
        revisit(str(ts), ts) for ts in revisit_times
    ]
    archive = b"".join(records)
    actual_df = resolved(crowded, archive).selectExpr(
        "int(record_id) as at", "int(original_id) as of"
    )
    expected = [
        (ts, max((t for t in response_times if t < ts), default=None))
        for ts in revisit_times
    ]
    assert values(actual_df, "at", "of") == sorted(expected, key=lambda pair: pair[0])
