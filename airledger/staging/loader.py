"""Load dated feed files from an inbox into the staging tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import day
from airledger.operators.parallel import run_in_parallel, union_all
from airledger.sources.failures import logged_transaction
from airledger.sources.feeds import FEEDS, SUBSCRIBER_FEED, TARIFF_FEED, Feed
from airledger.sources.inbox import Inbox
from airledger.sources.scratch import materialize
from airledger.sources.tables import ERROR_LOG, IMPORT_LOG, STAGING_TABLES
from airledger.sources.warehouse import Transaction, Warehouse
from airledger.staging.archive import archive_queued_files, queue_files_for_archive
from airledger.staging.rejects import set_aside
from airledger.staging.screening import (
    is_rejected,
    is_staged,
    reject_already_staged,
    validate_feed,
    select_staged_rows,
)

_PARENT_FEEDS = (SUBSCRIBER_FEED, TARIFF_FEED)
_REJECTS_MESSAGE = "Some records were rejected; the error log says why."


class LoadFailed(RuntimeError):
    """A date's files could not be loaded. The failure is recorded in the error log."""


@dataclass(frozen=True)
class FileStats:
    """Record counts for one file, by validation outcome."""

    records: int = 0
    readable: int = 0
    staged: int = 0
    rejects: int = 0


@dataclass(frozen=True)
class StagingRun:
    """The result of a staging load.

    Attributes:
        screened: Every record that was read, with its validation outcome.
        tallies: Record counts by feed and file date, for non-empty files.
        failed_dates: The dates whose tariff file had no readable record.
    """

    screened: Mapping[Feed, DataFrame]
    tallies: Mapping[tuple[Feed, date], FileStats]
    failed_dates: list[date]


def stage_all(
    warehouse: Warehouse, inbox: Inbox, run_date: date, clear_staging: bool = False
) -> StagingRun:
    """Load all four feeds for one date and archive the files without rejects.

    Raises:
        LoadFailed: The tariff file has no readable record. Subscribers remain staged, and the
            enrolment and usage files are skipped.
    """
    run = stage_dates(
        warehouse, inbox, [run_date], FEEDS, clear_staging, needs_tariffs=True
    )
    return _raise_if_failed(run)


def stage_feed(
    warehouse: Warehouse, inbox: Inbox, feed: Feed, run_date: date
) -> StagingRun:
    """Append one file to staging; enrolments and usage are validated against staged data."""
    return _raise_if_failed(
        stage_dates(warehouse, inbox, [run_date], [feed], clear_staging=False)
    )


def stage_dates(
    warehouse: Warehouse,
    inbox: Inbox,
    dates: list[date],
    feeds: Sequence[Feed] = FEEDS,
    clear_staging: bool = True,
    needs_tariffs: bool = False,
) -> StagingRun:
    """Run ``load_staging`` in its own transaction and archive the files without rejects.

    Each date replaces the previous one in staging, so only the latest date is retained.

    Raises:
        LoadFailed: A multi-part delivery is missing its completion marker. Nothing is loaded.
    """
    with logged_transaction(warehouse, "staging") as tx:
        for feed in feeds:
            arrivals = inbox.arrivals(feed)
            if incomplete_dates := [dt for dt in dates if arrivals.get(dt) is False]:
                raise LoadFailed(
                    f"{feed.file_name(incomplete_dates[0])} is not complete yet"
                )
        run = load_staging(tx, inbox, dates, feeds, clear_staging, needs_tariffs)
        clear_staged_dates(tx, sorted(dates)[:-1])
    archive_queued_files(warehouse, inbox)
    return run


def empty_staging(warehouse: Warehouse) -> None:
    """Truncate all staging tables, e.g. to discard stale rows that would be rolled back daily."""
    with warehouse.transaction() as tx:
        for table in STAGING_TABLES:
            tx.clear(table)


def clear_staged_dates(tx: Transaction, dates: Iterable[date]) -> None:
    partitions = [dt.isoformat() for dt in dates]
    for table in STAGING_TABLES:
        tx.clear(table, partitions)


def load_staging(
    tx: Transaction,
    inbox: Inbox,
    dates: list[date],
    feeds: Sequence[Feed] = FEEDS,
    clear_staging: bool = True,
    needs_tariffs: bool = False,
) -> StagingRun:
    """Validate files and write to the staging tables, quarantine, import log and error log.

    All dates are read in a single pass, but each is validated independently.

    Args:
        clear_staging: Truncate staging first. If False, exactly one date is required, and existing
            rows count as staged on that date for duplicate key and referential integrity checks.
        needs_tariffs: Skip the enrolment and usage files for dates whose tariff load failed.
    """
    if clear_staging:
        for table in STAGING_TABLES:
            tx.clear(table)
    elif len(dates) != 1:
        raise ValueError("staging can be kept only while loading a single date")

    validated_dfs, file_stats, parent_keys = _validate_parent_feeds(
        tx, inbox, dates, feeds
    )
    tariff_dates = {
        dt
        for (feed, dt), stats in file_stats.items()
        if feed is TARIFF_FEED and stats.readable
    }
    failed_dates = [
        dt for dt in dates if TARIFF_FEED in feeds and dt not in tariff_dates
    ]
    valid_dates = [dt for dt in dates if dt not in failed_dates]
    dates_by_feed = dict.fromkeys(feeds, valid_dates if needs_tariffs else dates)
    dates_by_feed |= {
        feed: valid_dates if feed is TARIFF_FEED else dates for feed in validated_dfs
    }

    def validate_child_feed(feed: Feed) -> None:
        validated_dfs[feed] = materialize(
            validate_feed(feed, inbox.read(feed, dates_by_feed[feed]), parent_keys)
        )

    child_feeds = [feed for feed in feeds if feed not in _PARENT_FEEDS]
    run_in_parallel(
        tx.spark, *[partial(validate_child_feed, feed) for feed in child_feeds]
    )

    def log_imports() -> None:
        file_stats.update(
            _collect_file_stats({feed: validated_dfs[feed] for feed in child_feeds})
        )
        tx.append_records(
            IMPORT_LOG, _build_import_log_entries(dates, dates_by_feed, file_stats)
        )

    def write_to_staging(feed: Feed) -> None:
        # Staged rows are short-lived, so reducing the file count is not worth a shuffle.
        tx.append(
            feed.staging, select_staged_rows(feed, validated_dfs[feed]), rebalance=False
        )

    run_in_parallel(
        tx.spark,
        log_imports,
        *[partial(write_to_staging, feed) for feed in feeds],
        partial(set_aside, tx, validated_dfs),
    )
    tx.append_records(ERROR_LOG, [_build_failure_log_entry(dt) for dt in failed_dates])
    for feed in feeds:
        loaded_dates = set(dates_by_feed[feed]) & set(inbox.dates([feed]))
        clean_dates = [
            dt
            for dt in loaded_dates
            if not file_stats.get((feed, dt), FileStats()).rejects
        ]
        queue_files_for_archive(tx, map(feed.file_name, clean_dates))
    return StagingRun(validated_dfs, file_stats, failed_dates)


def count_outcomes(validated_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per file: ``feed``, ``file_date``, ``file_name`` and ``FileStats`` counts."""
    return union_all(
        df.groupBy("file_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("outcome") != "UNREADABLE").alias("readable"),
            F.count_if(is_staged()).alias("staged"),
            F.count_if(is_rejected()).alias("rejects"),
        )
        .withColumns({"feed": F.lit(feed.name), "file_name": feed.file_name_column()})
        for feed, df in validated_dfs.items()
    )


def _validate_parent_feeds(
    tx: Transaction, inbox: Inbox, dates: list[date], feeds: Sequence[Feed]
) -> tuple[
    dict[Feed, DataFrame], dict[tuple[Feed, date], FileStats], dict[Feed, DataFrame]
]:
    """Validate subscribers and tariffs; return their records, stats and keys for child feeds."""
    validated_dfs = {}
    file_stats = {}
    parent_keys = {}

    def validate_parent_feed(feed: Feed) -> None:
        has_staged_rows = bool(tx.partitions(feed.staging))
        staged_df = tx.read(feed.staging)
        key_columns = ["file_date", feed.staging.key]
        parent_keys[feed] = staged_df.select(key_columns)
        if has_staged_rows:
            parent_keys[feed] = (
                parent_keys[feed].withColumn("file_date", day(dates[0])).distinct()
            )
        if feed in feeds:
            df = validate_feed(feed, inbox.read(feed, dates), {})
            validated_dfs[feed] = materialize(
                reject_already_staged(feed, df, staged_df) if has_staged_rows else df
            )
            file_stats.update(_collect_file_stats({feed: validated_dfs[feed]}))
            parent_keys[feed] = parent_keys[feed].union(
                select_staged_rows(feed, validated_dfs[feed]).select(key_columns)
            )

    run_in_parallel(
        tx.spark, *[partial(validate_parent_feed, feed) for feed in _PARENT_FEEDS]
    )
    return validated_dfs, file_stats, parent_keys


def _collect_file_stats(
    validated_dfs: Mapping[Feed, DataFrame],
) -> dict[tuple[Feed, date], FileStats]:
    feeds = {feed.name: feed for feed in validated_dfs}
    rows = count_outcomes(validated_dfs).collect() if validated_dfs else []
    return {
        (feeds[row.feed], row.file_date): FileStats(
            row.records, row.readable, row.staged, row.rejects
        )
        for row in rows
    }


def _build_import_log_entries(
    dates: list[date],
    dates_by_feed: Mapping[Feed, list[date]],
    file_stats: Mapping[tuple[Feed, date], FileStats],
) -> list[dict]:
    """Build one entry per loaded file, plus a total for each date with all four feeds loaded."""

    def build_entry(file_date: date, source: str, feeds: Sequence[Feed]) -> dict:
        feed_stats = [file_stats.get((feed, file_date), FileStats()) for feed in feeds]
        reject_count = sum(stats.rejects for stats in feed_stats)
        return {
            "file_date": file_date,
            "source": source,
            "record_count": sum(stats.staged for stats in feed_stats),
            "error_count": reject_count,
            "status": "COMPLETED_WITH_ERRORS" if reject_count else "SUCCESS",
            "error_message": _REJECTS_MESSAGE if reject_count else None,
        }

    entries = []
    for dt in dates:
        loaded_feeds = [
            feed for feed, feed_dates in dates_by_feed.items() if dt in feed_dates
        ]
        entries += [
            build_entry(dt, f"{feed.stem.upper()}_FILE", [feed])
            for feed in loaded_feeds
        ]
        if len(loaded_feeds) == len(FEEDS):
            entries.append(build_entry(dt, "FULL_LOAD", loaded_feeds))
    return entries


def _build_failure_log_entry(file_date: date) -> dict:
    return {
        "process": f"stage_{TARIFF_FEED.name}",
        "file_date": file_date,
        "affected_table": TARIFF_FEED.staging.name.upper(),
        "reason": "NO_READABLE_RECORD",
        "error_message": "The load failed: the tariff file is missing or has no readable record.",
        "source_file": TARIFF_FEED.file_name(file_date),
    }


def _raise_if_failed(run: StagingRun) -> StagingRun:
    if run.failed_dates:
        raise LoadFailed(
            f"{TARIFF_FEED.file_name(run.failed_dates[0])} has no readable record"
        )
    return run
