"""Track processed files and quarantine those that arrive after their date was loaded.

Each date is merged or rolled back atomically and later dates depend on it, so it is never
reprocessed. Records from a late-arriving file are quarantined instead, with entries in the import
and error logs. Files are identified by name, so a redelivered file is not considered late.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import functions as F

from airledger.sources.feeds import Feed
from airledger.sources.inbox import Inbox
from airledger.sources.tables import ERROR_LOG, IMPORT_LOG, Table
from airledger.sources.warehouse import Snapshot, Transaction
from airledger.staging.rejects import quarantine

LATE_DELIVERY = "LATE_DELIVERY"
PROCESSED_FILES = Table(
    "files_taken",
    {
        "process": "string",
        "file_date": "date",
        "file_name": "string",
        "taken_at": "timestamp_ntz",
    },
    stamped=("taken_at",),
)

_LATE_FILE_MESSAGE = (
    "The file came after its date was loaded; its lines are in the quarantine."
)


class LandedFile(NamedTuple):
    """A CSV file whose ``name`` is its path relative to the inbox."""

    feed: Feed
    file_date: date
    name: str


def list_landed_files(
    inbox: Inbox, feed: Feed, dates: Iterable[date], complete: bool = False
) -> list[LandedFile]:
    """List a feed's files for the given dates, optionally only from ``complete`` deliveries."""
    dates = [dt for dt in sorted(dates) if not complete or inbox.is_complete(feed, dt)]
    return [
        LandedFile(feed, dt, name) for dt in dates for name in inbox.files(feed, dt)
    ]


def note_taken(tx: Transaction, process: str, files: Sequence[LandedFile]) -> None:
    entries = [
        {"process": process, "file_date": dt, "file_name": name}
        for _, dt, name in files
    ]
    tx.append_records(PROCESSED_FILES, entries)


def filter_unprocessed_files(
    snapshot: Snapshot, process: str, files: Sequence[LandedFile]
) -> list[LandedFile]:
    if not files:
        return []
    date_filter = F.col("file_date").isin(*{file.file_date for file in files})
    processed_df = snapshot.read(PROCESSED_FILES).filter(
        date_filter & (F.col("process") == process)
    )
    processed_names = {name for (name,) in processed_df.select("file_name").collect()}
    return [file for file in files if file.name not in processed_names]


def quarantine_late(
    tx: Transaction, inbox: Inbox, process: str, files: Sequence[LandedFile]
) -> Counter[date]:
    """Quarantine and log all records in the late files, and return the record count per date."""
    feed_dfs = {
        feed: inbox.read_files(feed, [file.name for file in files if file.feed is feed])
        for feed in {file.feed for file in files}
    }
    quarantined_df = quarantine(
        tx,
        {
            feed: feed_dfs[feed].withColumn("outcome", F.lit(LATE_DELIVERY))
            for feed in feed_dfs
        },
    )
    counts = {
        (feed, dt): n
        for feed, dt, n in quarantined_df.groupBy("feed", "file_date").count().collect()
    }
    counts_by_date, import_entries = Counter(), []
    for feed, dt in dict.fromkeys(file[:2] for file in files):
        counts_by_date[dt] += (late_count := counts.get((feed.name, dt), 0))
        import_entries.append(_build_import_log_entry(feed, dt, late_count))
    tx.append_records(IMPORT_LOG, import_entries)
    tx.append_records(ERROR_LOG, [_build_error_log_entry(file) for file in files])
    note_taken(tx, process, files)
    return counts_by_date


def _build_import_log_entry(feed: Feed, file_date: date, late_count: int) -> dict:
    return {
        "file_date": file_date,
        "source": f"LATE_{feed.stem.upper()}_FILE",
        "record_count": 0,
        "error_count": late_count,
        "status": "COMPLETED_WITH_ERRORS",
        "error_message": _LATE_FILE_MESSAGE,
    }


def _build_error_log_entry(file: LandedFile) -> dict:
    return {
        "process": f"stage_{file.feed.name}",
        "file_date": file.file_date,
        "affected_table": file.feed.staging.name.upper(),
        "reason": LATE_DELIVERY,
        "error_message": _LATE_FILE_MESSAGE,
        "source_file": file.name,
    }
