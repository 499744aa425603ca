"""Resumable daily load from the inbox to the core tables.

Each date moves through the states *staged*, *merged* and *done*. Every step commits its progress
atomically with its data, so an interrupted run can resume from storage alone and each file is
processed exactly once. Files that arrive after their date is done are quarantined; late usage
records can be released from the quarantine.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from airledger.merging.core_load import DailyMergeStats, close_dates, merge_staging
from airledger.operators.parallel import run_in_parallel
from airledger.sources.failures import logged_transaction
from airledger.sources.feeds import FEEDS
from airledger.sources.inbox import Inbox
from airledger.sources.warehouse import Snapshot, Warehouse
from airledger.staging.archive import archive_queued_files
from airledger.staging.late_files import (
    LandedFile,
    list_landed_files,
    note_taken,
    quarantine_late,
    filter_unprocessed_files,
)
from airledger.staging.loader import load_staging, clear_staged_dates

STAGED = "STAGED"
MERGED = "MERGED"
DONE = "DONE"
FAILED = "FAILED"

_PROGRESS_KEY = "daily_load"


@dataclass
class DailyLoad:
    """Loads every date in the inbox that has not been loaded yet.

    Attributes:
        keep_staging: Do not clear staging before each date, so rows left by a rolled-back merge
            are retried with the next date. Dates are then loaded one at a time.
        needs_tariffs: Fail a date without merging it if its tariff file has no readable record.
        usage_once: Deduplicate usage by key, and quarantine records with a negative cost instead
            of rolling back their date.
        dates_per_batch: Maximum number of backlog dates to load per batch. Does not affect the
            results.
    """

    warehouse: Warehouse
    inbox: Inbox
    keep_staging: bool = False
    needs_tariffs: bool = False
    usage_once: bool = False
    dates_per_batch: int = 31

    def run(self, through: date = date.max) -> list[date]:
        """Complete any interrupted batch, then load the pending dates and return them."""
        self._finish()
        self.quarantine_late_files()
        pending_dates = [
            file_date for file_date in self.waiting_dates() if file_date <= through
        ]
        batch_size = 1 if self.keep_staging else self.dates_per_batch
        for start in range(0, len(pending_dates), batch_size):
            self.stage(pending_dates[start : start + batch_size])
            self._finish()
        return pending_dates

    def states(self) -> dict[date, str]:
        """Return the load state of each date."""
        entries = self.warehouse.snapshot().progress.get(_PROGRESS_KEY, {})
        return {
            date.fromisoformat(iso_date): entry["state"]
            for iso_date, entry in entries.items()
        }

    def waiting_dates(self) -> list[date]:
        """Return the unstarted dates, stopping before the first with an incomplete delivery."""
        states = self.states()
        arrivals = [
            arrival for feed in FEEDS for arrival in self.inbox.arrivals(feed).items()
        ]
        incomplete_dates = [
            file_date
            for file_date, complete in arrivals
            if not complete and file_date not in states
        ]
        if incomplete_dates:
            logging.getLogger(__name__).warning(
                "waiting for a delivery of %s", min(incomplete_dates)
            )
        new_dates = {file_date for file_date, _ in arrivals} - set(states)
        return sorted(
            file_date
            for file_date in new_dates
            if all(file_date < cutoff for cutoff in incomplete_dates)
        )

    def late_files(self) -> list[str]:
        """Return the names of unprocessed files that arrived after their date was done."""
        return [file.name for file in self._late()]

    def quarantine_late_files(self) -> None:
        if late_files := self._late():
            with logged_transaction(self.warehouse, "staging") as tx:
                quarantine_late(tx, self.inbox, _PROGRESS_KEY, late_files)

    def stage(self, dates: list[date]) -> None:
        """Stage the files for ``dates``. Can also be used to retry a failed date."""
        states = self.states()
        if {STAGED, MERGED} & set(states.values()):
            raise RuntimeError(
                "an earlier batch is still open; run the load to finish it"
            )
        if loaded_dates := [
            file_date.isoformat()
            for file_date in dates
            if states.get(file_date) == DONE
        ]:
            raise ValueError(f"already loaded: {', '.join(loaded_dates)}")
        files = [
            file
            for feed in FEEDS
            for file in list_landed_files(self.inbox, feed, dates, complete=True)
        ]
        with logged_transaction(self.warehouse, "staging") as tx:
            options = FEEDS, not self.keep_staging, self.needs_tariffs
            staging_result, _ = run_in_parallel(
                tx.spark,
                partial(load_staging, tx, self.inbox, dates, *options),
                partial(note_taken, tx, _PROGRESS_KEY, files),
            )
            failed_dates = staging_result.failed_dates if self.needs_tariffs else []
            clear_staged_dates(tx, set(failed_dates) - {max(dates)})
            for file_date in dates:
                tx.progress.setdefault(_PROGRESS_KEY, {})[file_date.isoformat()] = {
                    "state": FAILED if file_date in failed_dates else STAGED,
                    "followed": file_date < max(dates),
                }

    def merge(self) -> None:
        """Merge the staged dates into the core tables."""
        if dates := self._dates_in(STAGED):
            with logged_transaction(self.warehouse, "core_load") as tx:
                stats_by_date = merge_staging(
                    tx, dates, self.keep_staging, self.usage_once
                )
                for file_date, stats in stats_by_date.items():
                    _get_progress_entry(tx, file_date).update(state=MERGED, total=stats)

    def close(self, through: date = date.max) -> None:
        """Log the totals of the merged dates, clean up staging and mark the dates as done.

        Rows left in staging by a rollback are cleared by the next date, even within one batch.
        """
        if dates := [
            file_date for file_date in self._dates_in(MERGED) if file_date <= through
        ]:
            with logged_transaction(self.warehouse, "core_load") as tx:
                stats_by_date = {
                    file_date: DailyMergeStats(
                        *_get_progress_entry(tx, file_date)["total"]
                    )
                    for file_date in dates
                }
                close_dates(tx, stats_by_date, whole_staging=self.keep_staging)
                clear_staged_dates(
                    tx,
                    [
                        file_date
                        for file_date in dates
                        if _get_progress_entry(tx, file_date).get("followed")
                    ],
                )
                for file_date in dates:
                    _get_progress_entry(tx, file_date)["state"] = DONE

    def _finish(self) -> None:
        archive_queued_files(self.warehouse, self.inbox)
        self.merge()
        self.close()

    def _late(self) -> list[LandedFile]:
        loaded_dates = set(self._dates_in(DONE))
        dates_by_feed = {
            feed: loaded_dates & set(self.inbox.arrivals(feed))
            for feed in FEEDS
            if loaded_dates
        }
        files = [
            file
            for feed, dates in dates_by_feed.items()
            for file in list_landed_files(self.inbox, feed, dates)
        ]
        return filter_unprocessed_files(self.warehouse.snapshot(), _PROGRESS_KEY, files)

    def _dates_in(self, state: str) -> list[date]:
        return sorted(
            file_date
            for file_date, current_state in self.states().items()
            if current_state == state
        )


def _get_progress_entry(snapshot: Snapshot, file_date: date) -> dict:
    return snapshot.progress[_PROGRESS_KEY][file_date.isoformat()]
