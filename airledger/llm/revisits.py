"""Resolve "not modified" WARC revisit records to their original payloads.

A crawler stores no body for an HTTP 304 response. The body is recovered from the latest earlier
full response for the same URL, provided their cache validators match as described in RFC 9111.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import store
from airledger.llm.warc import header
from airledger.operators.running import with_preceding_aggregates
from airledger.operators.skew import lookup

# Headers that a 304 may update. All others describe the stored body or are connection-specific.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters that track the traffic source and do not affect the content.
TRACKING_PARAMETERS = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|\\z)"

_URL_PATTERN = (
    "(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\\??([^#]*)"
)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, and removes user info, default ports, the fragment and tracking
    parameters. Remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(origin, "^(http://.*):80\\z|^(https://.*):443\\z", "$1$2")
    params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base_url = F.concat(origin, F.when(path == "", "/").otherwise(path))
    return F.when(scheme != "", F.concat_ws("?", base_url, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit in ``records`` (``parse_warc`` output) to its original.

    Returns one row per revisit with its ``record_id``, ``url``, ``canonical_url`` and ``time``, the
    ``original_id`` and ``original_time`` of the latest strictly earlier full response, and an
    ``outcome``:

    - ``resolved``: ``payload`` and ``headers`` come from the original, with the revisit's permitted
      headers merged in. Both are null for every other outcome.
    - ``changed``: the ETags differ or, if either is missing, the Last-Modified values differ.
    - ``unverified``: validators exist, but none is present on both records.
    - ``no_original``: there is no earlier full response.
    - ``unusable``: the revisit is corrupt, or its URL or time is null or malformed.

    A full response has status 200 and is not truncated, segmented or corrupt. Timestamp ties are
    broken by highest record id, then highest hash. Duplicate revisits each produce a row. Extra
    columns are ignored, and input without revisits gives empty output. URLs with very many captures
    are split into time ranges to handle skew.
    """
    is_revisit = (F.col("type") == "revisit") & (
        F.col("profile").endswith("/server-not-modified") | (F.col("status") == 304)
    )
    is_intact = F.coalesce("truncated", "segment", "damage").isNull()
    is_full = (F.col("type") == "response") & (F.col("status") == 200) & is_intact
    captures = store(
        records.filter(is_revisit | is_full).select(
            F.monotonically_increasing_id().alias("number"),
            (F.col("type") == "response").alias("full"),
            F.xxhash64("headers", "payload").alias("digest"),
            canonical_url("url").alias("canonical_url"),
            *("record_id", "url", "time", "damage", "headers", "payload"),
        )
    )
    is_valid = (
        F.col("canonical_url").isNotNull()
        & F.col("time").isNotNull()
        & F.isnull("damage")
    )
    candidate = F.when(F.col("full"), F.struct("time", "record_id", "digest", "number"))
    # Exclude payloads from the running aggregation and join them back after matching revisits.
    metadata = captures.drop("payload").withColumn(
        "headers", F.expr("if(full, null, headers)")
    )
    timeline = with_preceding_aggregates(
        metadata.filter(is_valid),
        ["canonical_url"],
        ["time", "full", "number"],
        sums={},
        maxima={"latest": candidate},
    )
    revisits = store(
        timeline.unionByName(metadata.filter(~is_valid), allowMissingColumns=True)
        .filter(~F.col("full"))
        .withColumn("original", F.col("latest.number"))
    )
    originals = captures.filter("full").select(
        F.col("number").alias("original"), F.col("headers").alias("stored"), "payload"
    )
    joined = lookup(revisits, originals, ["original"])
    outcome = (
        F.when(~is_valid, "unusable")
        .when(F.col("original").isNull(), "no_original")
        .otherwise(_compare_validators(F.col("stored"), F.col("headers")))
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        *("record_id", "url", "canonical_url", "time", "outcome"),
        F.col("latest.record_id").alias("original_id"),
        F.col("latest.time").alias("original_time"),
        F.when(is_resolved, _merge_headers(F.col("stored"), F.col("headers"))).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _compare_validators(old_headers: Column, new_headers: Column) -> Column:
    old_etag = header(old_headers, "etag")
    new_etag = header(new_headers, "etag")
    old_time = header(old_headers, "last-modified")
    new_time = header(new_headers, "last-modified")
    # A weak revisit ETag matches a strong stored ETag with the same value, but not vice versa.
    etag_matches = (new_etag == old_etag) | (
        new_etag == F.concat(F.lit("W/"), old_etag)
    )
    matches = F.coalesce(etag_matches, new_time == old_time)
    no_validators = F.coalesce(old_etag, new_etag, old_time, new_time).isNull()
    return (
        F.when(matches | no_validators, "resolved")
        .when(~matches, "changed")
        .otherwise("unverified")
    )


def _merge_headers(old_headers: Column, new_headers: Column) -> Column:
    old_headers = F.coalesce(old_headers, F.array())
    new_headers = F.coalesce(new_headers, F.array())
    updates = F.filter(
        new_headers, lambda field: F.lower(field["name"]).isin(*PERMITTED_HEADERS)
    )
    updated_names = F.transform(updates, lambda field: F.lower(field["name"]))
    unchanged = F.filter(
        old_headers,
        lambda field: ~F.array_contains(updated_names, F.lower(field["name"])),
    )
    return F.concat(unchanged, updates)
