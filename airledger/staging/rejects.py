"""Quarantine and error logging for records that are not staged.

The quarantine stores each of these records in full so it can be corrected and redelivered. The
error log holds a human-readable entry for each record that violated a business rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.rules import describe_rule, first_matching_rule
from airledger.operators.parallel import union_all
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)
from airledger.sources.tables import ERROR_LOG, Table
from airledger.sources.warehouse import Snapshot, Transaction
from airledger.staging.screening import REJECTED, is_rejected, is_staged

QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "file_date": "date",
        "outcome": "string",
        "record": "map<string,string>",
        "quarantined_at": "timestamp_ntz",
    },
    stamped=("quarantined_at",),
)

# The fields and delimiter used to format each feed's records in the error log.
_LOG_RECORD_FORMATS = {
    SUBSCRIBER_FEED: (SUBSCRIBER_FEED.field_names, ","),
    TARIFF_FEED: (TARIFF_FEED.field_names[1:], ","),
    ENROLMENT_FEED: (ENROLMENT_FEED.field_names[:-1], ", "),
    CDR_FEED: (CDR_FEED.field_names[:-1], ","),
}


def set_aside(tx: Transaction, screened: Mapping[Feed, DataFrame]) -> None:
    """Quarantine unstaged records, then log the rejects from that smaller set."""
    entries = quarantine(tx, screened)
    log_rejects(tx, {feed: _to_feed_records(entries, feed) for feed in screened})


def quarantine(tx: Transaction, screened: Mapping[Feed, DataFrame]) -> DataFrame:
    """Append unstaged records and their outcomes to the quarantine, and return the new entries."""

    def build_entries(feed: Feed, records: DataFrame) -> DataFrame:
        field_values = F.array(
            *[F.col(name).cast("string") for name in feed.field_names]
        )
        record = F.map_from_arrays(F.lit(feed.field_names), field_values)
        return records.filter(~is_staged()).select(
            F.lit(feed.name).alias("feed"),
            "file_date",
            "outcome",
            record.alias("record"),
        )

    return tx.append(
        QUARANTINE, union_all(build_entries(*item) for item in screened.items())
    )


def read_quarantined_records(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return a feed's quarantined records with their original columns and ``outcome``."""
    return _to_feed_records(snapshot.read(QUARANTINE), feed)


def _to_feed_records(entries: DataFrame, feed: Feed) -> DataFrame:
    fields = [F.col("record")[name].alias(name) for name in feed.field_names]
    return entries.filter(F.col("feed") == feed.name).select(
        "file_date", *fields, "outcome"
    )


def log_rejects(tx: Transaction, screened: Mapping[Feed, DataFrame]) -> DataFrame:
    """Append an error log entry for each rejected record, and return the entries."""

    def build_entries(feed: Feed, records: DataFrame) -> DataFrame:
        field_names, separator = _LOG_RECORD_FORMATS[feed]
        return records.filter(is_rejected()).select(
            F.lit(f"stage_{feed.name}").alias("process"),
            "file_date",
            F.lit(feed.staging.name.upper()).alias("affected_table"),
            F.col("outcome").alias("reason"),
            F.array_join(F.array(*field_names), separator, null_replacement="").alias(
                "raw_record"
            ),
            F.col("source_file_name").alias("source_file"),
        )

    rejects = union_all(
        build_entries(feed, records) for feed, records in screened.items()
    )
    log_entries = rejects.withColumn(
        "error_message", describe_rule(F.col("reason"), REJECTED)
    )
    return tx.append(ERROR_LOG, log_entries)


def find_first_invalid_fields(feed: Feed, records: DataFrame) -> DataFrame:
    """Return the first invalid field and the invalid field count for each unreadable record."""
    field_checks = [
        F.struct(
            F.lit(field.name).alias("field"),
            first_matching_rule(field.problems()).alias("problem"),
            F.col(field.name).alias("field_value"),
        )
        for field in feed.fields
    ]
    failed_checks = F.filter(
        F.array(*field_checks), lambda check: check["problem"].isNotNull()
    )
    return (
        records.filter(feed.unreadable())
        .select("file_date", failed_checks.alias("all"))
        .select(
            "file_date", F.get("all", 0).alias("first"), F.size("all").alias("faults")
        )
        .select(F.lit(feed.name).alias("feed"), "file_date", "first.*", "faults")
    )
