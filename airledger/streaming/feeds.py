"""Streaming ingestion of feed files directly into the core tables, bypassing staging.

Each date is loaded in full once its delivery is complete, regardless of how its files are split
across micro-batches. Each stream tracks the files it has processed: redelivered files are
ignored, and new files for an already loaded date are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airledger.merging.cdrs import insert_new_cdrs
from airledger.merging.outcome import MergeOutcome, log_merges
from airledger.merging.subscribers import upsert_subscribers
from airledger.operators.parallel import run_in_parallel
from airledger.sources.feeds import CDR_FEED, SUBSCRIBER_FEED, Feed
from airledger.sources.inbox import Inbox
from airledger.sources.scratch import materialize
from airledger.sources.tables import SUBSCRIBERS, Table
from airledger.sources.warehouse import Transaction, Warehouse
from airledger.staging.late_files import (
    LATE_DELIVERY,
    LandedFile,
    list_landed_files,
    note_taken,
    quarantine_late,
    filter_unprocessed_files,
)
from airledger.staging.rejects import set_aside
from airledger.staging.screening import (
    STAGED,
    validate_cdrs,
    validate_cdrs_against_core,
    screen_subscribers,
    select_staged_rows,
)
from airledger.streaming.sink import build_warehouse_writer

DISPOSITIONS = Table(
    "cdr_dispositions",
    {"file_date": "date", "disposition": "string", "records": "bigint"},
)
SUBSCRIBER_LISTINGS = Table(
    "subscriber_listings",
    {"msisdn": "string", "last_file_date": "date", "times_staged": "bigint"},
)

# The number of records per file date and outcome.
DispositionCounts = dict[tuple[date, str], int]


def ingest_cdrs(
    warehouse: Warehouse, inbox: Inbox, known_subscribers: DataFrame | None = None
) -> DataStreamWriter:
    """Validate CDR files, insert new records, and store record counts by disposition.

    Records may reference any MSISDN in the subscriber table, unless ``known_subscribers`` supplies
    the valid ``msisdn`` values for each ``file_date``. Files must arrive in date order; there is
    no lateness cutoff for individual records.
    """

    def validate(records: DataFrame) -> DataFrame:
        if known_subscribers is None:
            return validate_cdrs_against_core(records, warehouse.read(SUBSCRIBERS))
        return validate_cdrs(records, known_subscribers)

    def merge(
        tx: Transaction, staged: DataFrame, counts: DispositionCounts
    ) -> MergeOutcome:
        outcome = insert_new_cdrs(tx, staged, _get_file_dates(counts))
        tx.append_records(DISPOSITIONS, _build_dispositions(counts, outcome))
        return outcome

    def record_late_counts(tx: Transaction, late_counts: Mapping[date, int]) -> None:
        tx.append_records(
            DISPOSITIONS,
            _counts_to_records(
                {(file_date, LATE_DELIVERY): n for file_date, n in late_counts.items()}
            ),
        )

    return _load(warehouse, inbox, CDR_FEED, validate, merge, record_late_counts)


def ingest_subscribers(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    """Upsert subscribers as files arrive. Older files never overwrite values from newer ones."""

    def merge(
        tx: Transaction, staged: DataFrame, counts: DispositionCounts
    ) -> MergeOutcome:
        existing_listings = tx.read(SUBSCRIBER_LISTINGS)
        last_file_date = F.col("last_file_date")
        newer_records = staged.join(existing_listings, "msisdn", "left").filter(
            last_file_date.isNull() | (F.col("file_date") > last_file_date)
        )
        updated_listings = (
            existing_listings.union(staged.select("msisdn", "file_date", F.lit(1)))
            .groupBy("msisdn")
            .agg(
                F.max(last_file_date).alias("last_file_date"),
                F.sum("times_staged").alias("times_staged"),
            )
        )
        return run_in_parallel(
            tx.spark,
            partial(upsert_subscribers, tx, newer_records, _get_file_dates(counts)),
            partial(tx.replace, SUBSCRIBER_LISTINGS, updated_listings),
        )[0]

    return _load(warehouse, inbox, SUBSCRIBER_FEED, screen_subscribers, merge)


def _load(
    warehouse: Warehouse,
    inbox: Inbox,
    feed: Feed,
    validate: Callable[[DataFrame], DataFrame],
    merge: Callable[[Transaction, DataFrame, DispositionCounts], MergeOutcome],
    record_late_counts: Callable[
        [Transaction, Mapping[date, int]], None
    ] = lambda tx, late_counts: None,
) -> DataStreamWriter:
    process_name = f"streamed_{feed.name}"

    def load_files(tx: Transaction, files: list[LandedFile]) -> None:
        validated = materialize(
            validate(inbox.read_files(feed, [file.name for file in files]))
        )
        count_rows = validated.groupBy("file_date", "outcome").count().collect()
        if counts := {
            (file_date, outcome): count for file_date, outcome, count in count_rows
        }:
            run_in_parallel(
                tx.spark,
                lambda: log_merges(
                    tx, merge(tx, select_staged_rows(feed, validated), counts)
                ),
                partial(set_aside, tx, {feed: validated}),
            )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        loaded_dates, pending_dates = (
            set(map(date.fromisoformat, tx.progress.get(key, [])))
            for key in (process_name, f"{process_name}_landing")
        )
        candidate_dates = pending_dates | {
            row.file_date for row in batch.distinct().collect()
        }
        if late_files := filter_unprocessed_files(
            tx,
            process_name,
            list_landed_files(inbox, feed, candidate_dates & loaded_dates),
        ):
            record_late_counts(tx, quarantine_late(tx, inbox, process_name, late_files))
        if files := list_landed_files(
            inbox, feed, candidate_dates - loaded_dates, complete=True
        ):
            run_in_parallel(
                tx.spark,
                partial(load_files, tx, files),
                partial(note_taken, tx, process_name, files),
            )
        loaded_dates |= {file.file_date for file in files}
        tx.progress[process_name] = sorted(map(date.isoformat, loaded_dates))
        tx.progress[f"{process_name}_landing"] = sorted(
            map(date.isoformat, candidate_dates - loaded_dates)
        )

    return build_warehouse_writer(
        warehouse, feed.name, inbox.watch(feed), process_batch
    )


def _get_file_dates(counts: DispositionCounts) -> list[date]:
    return sorted({file_date for file_date, _ in counts})


def _build_dispositions(counts: DispositionCounts, outcome: MergeOutcome) -> list[dict]:
    """Build disposition records, splitting staged counts into inserted, skipped and rolled back."""
    final_counts = dict(counts)
    for file_date in outcome.rolled_back:
        final_counts[file_date, "ROLLED_BACK"] = final_counts.pop(
            (file_date, STAGED), 0
        )
    for file_date, inserted_count in outcome.applied.items():
        final_counts[file_date, "INSERTED"] = inserted_count
        final_counts[file_date, "SKIPPED"] = (
            final_counts.pop((file_date, STAGED), 0) - inserted_count
        )
    return _counts_to_records(final_counts)


def _counts_to_records(counts: DispositionCounts) -> list[dict]:
    return [
        {"file_date": file_date, "disposition": disposition, "records": count}
        for (file_date, disposition), count in counts.items()
        if count
    ]
