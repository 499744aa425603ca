"""Loading staged data into the four core tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from airledger.functions.calendar import day
from airledger.merging.cdrs import insert_cdrs_once, insert_new_cdrs
from airledger.merging.enrolments import upsert_enrolments
from airledger.merging.outcome import MergeOutcome, count_by_date, log_merges
from airledger.merging.subscribers import upsert_subscribers
from airledger.merging.tariffs import get_plan_availability_dates, upsert_tariffs
from airledger.operators.parallel import run_in_parallel
from airledger.sources import tables
from airledger.sources.failures import logged_transaction
from airledger.sources.tables import HISTORY_TABLES, IMPORT_LOG, STAGING_TABLES, Table
from airledger.sources.warehouse import Transaction, Warehouse
from airledger.staging.rejects import QUARANTINE

MERGES = {
    tables.SUBSCRIBERS: (tables.STAGED_SUBSCRIBERS, upsert_subscribers),
    tables.TARIFFS: (tables.STAGED_TARIFFS, upsert_tariffs),
    tables.ENROLMENTS: (tables.STAGED_ENROLMENTS, upsert_enrolments),
    tables.CDRS: (tables.STAGED_CDRS, insert_new_cdrs),
}
TOTAL_SOURCE = "ALL_STAGING_TABLES"

MergeFunction = Callable[[Transaction, DataFrame, list[date]], MergeOutcome]

_ROLLBACK_MESSAGE = "Some merges were rolled back; the error log says why."


class DailyMergeStats(NamedTuple):
    """The number of rows written and merges rolled back for one date."""

    rows: int
    rollbacks: int


def load_core(warehouse: Warehouse, run_date: date) -> DailyMergeStats:
    """Merge all staged rows as the ``run_date`` batch; clear staging if nothing is rolled back."""
    with logged_transaction(warehouse, "core_load") as tx:
        stats_by_date = merge_staging(tx, [run_date], whole_staging=True)
        close_dates(tx, stats_by_date, whole_staging=True)
    return stats_by_date[run_date]


def load_core_table(warehouse: Warehouse, table: Table, run_date: date) -> MergeOutcome:
    """Merge one staging table as the ``run_date`` batch, leaving staging unchanged."""
    staging_table, merge_fn = MERGES[table]
    with logged_transaction(warehouse, "core_load") as tx:
        outcome = merge_fn(
            tx,
            _read_staged_batch(tx, staging_table, [run_date], whole_staging=True),
            [run_date],
        )
        log_merges(tx, outcome)
    return outcome


def merge_staging(
    tx: Transaction,
    dates: list[date],
    whole_staging: bool = False,
    deduplicate_cdrs: bool = False,
) -> dict[date, DailyMergeStats]:
    """Run and log the four merges. A rollback or failure in one does not block the others.

    With ``whole_staging``, ``dates`` must hold a single date, whose batch is all staged rows,
    including any left from earlier runs. With ``deduplicate_cdrs``, CDRs are merged by
    ``insert_cdrs_once``.
    """

    def merge_table(
        table: Table, merge_fn: MergeFunction | None = None, *extra_tables: Table
    ) -> list[MergeOutcome]:
        staging_table, default_merge_fn = MERGES[table]
        target_tables = [
            table,
            *extra_tables,
            *([HISTORY_TABLES[table]] if table in HISTORY_TABLES else []),
        ]

        def try_merge(batch_dates: list[date]) -> list[MergeOutcome]:
            try:
                with tx.attempt(*target_tables):
                    return [
                        (merge_fn or default_merge_fn)(
                            tx,
                            _read_staged_batch(
                                tx, staging_table, batch_dates, whole_staging
                            ),
                            batch_dates,
                        )
                    ]
            except Exception as error:
                if len(batch_dates) > 1:
                    # Retry each date separately so that one bad date does not fail the others.
                    return [
                        outcome for dt in batch_dates for outcome in try_merge([dt])
                    ]
                failure_details = [
                    dict.fromkeys(batch_dates, text)
                    for text in ("MERGE_FAILED", str(error))
                ]
                return [
                    MergeOutcome(
                        table,
                        staging_table,
                        tx.read(table).limit(0),
                        {},
                        *failure_details,
                    )
                ]

        return try_merge(dates)

    def merge_tariffs_and_enrolments() -> list[MergeOutcome]:
        existing_tariffs = tx.read(tables.TARIFFS)
        tariff_outcomes = merge_table(tables.TARIFFS)
        applied_dates = [dt for outcome in tariff_outcomes for dt in outcome.applied]
        applied_tariffs = _read_staged_batch(
            tx,
            tables.STAGED_TARIFFS,
            applied_dates,
            whole_staging and bool(applied_dates),
        )
        merge_enrolments = partial(
            upsert_enrolments,
            plans=get_plan_availability_dates(existing_tariffs, applied_tariffs),
        )
        return [*tariff_outcomes, *merge_table(tables.ENROLMENTS, merge_enrolments)]

    subscriber_outcomes, plan_outcomes, cdr_outcomes = run_in_parallel(
        tx.spark,
        partial(merge_table, tables.SUBSCRIBERS),
        merge_tariffs_and_enrolments,
        partial(
            merge_table,
            tables.CDRS,
            _merge_new_cdrs if deduplicate_cdrs else None,
            QUARANTINE,
        ),
    )
    outcomes = [*subscriber_outcomes, *plan_outcomes, *cdr_outcomes]
    log_merges(tx, *outcomes)
    return {dt: _summarize_outcomes(dt, outcomes) for dt in dates}


def _merge_new_cdrs(
    tx: Transaction, staged: DataFrame, dates: list[date]
) -> MergeOutcome:
    new_cdrs = insert_cdrs_once(tx, staged)
    return MergeOutcome(
        tables.CDRS, tables.STAGED_CDRS, new_cdrs, count_by_date(new_cdrs, dates), {}
    )


def close_dates(
    tx: Transaction,
    stats_by_date: Mapping[date, DailyMergeStats],
    whole_staging: bool = False,
) -> None:
    """Log each date's totals and clear the staged rows for dates with no rollbacks.

    ``whole_staging`` means that rows from other dates were also merged, so they are cleared too.
    """
    entries = [
        {
            "file_date": dt,
            "source": TOTAL_SOURCE,
            "record_count": stats.rows,
            "error_count": stats.rollbacks,
            "status": "PARTIAL_SUCCESS" if stats.rollbacks else "SUCCESS",
            "error_message": _ROLLBACK_MESSAGE if stats.rollbacks else None,
        }
        for dt, stats in stats_by_date.items()
    ]
    tx.append_records(IMPORT_LOG, entries)
    if successful_dates := [
        dt.isoformat() for dt, stats in stats_by_date.items() if not stats.rollbacks
    ]:
        for table in STAGING_TABLES:
            tx.clear(table, None if whole_staging else successful_dates)


def _read_staged_batch(
    tx: Transaction, staging_table: Table, dates: list[date], whole_staging: bool
) -> DataFrame:
    if whole_staging:
        (run_date,) = dates
        return tx.read(staging_table).withColumn("file_date", day(run_date))
    return tx.read(staging_table, [dt.isoformat() for dt in dates])


def _summarize_outcomes(
    file_date: date, outcomes: Iterable[MergeOutcome]
) -> DailyMergeStats:
    return DailyMergeStats(
        rows=sum(outcome.applied.get(file_date, 0) for outcome in outcomes),
        rollbacks=sum(file_date in outcome.rolled_back for outcome in outcomes),
    )
