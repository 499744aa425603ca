"""Queries that merge the staged rows of all file dates into a warehouse export."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.merging.cdrs import insert_cdrs_once, insert_new_cdrs
from airledger.merging.enrolments import find_duplicate_enrolments, upsert_with_tariffs
from airledger.merging.outcome import MergeOutcome, log_merges, merge_action
from airledger.merging.subscribers import upsert_subscribers, build_scd2_history
from airledger.merging.suspense import reprocess_suspended_usage
from airledger.merging.tariffs import validate_tariff_changes, upsert_tariffs
from airledger.operators.parallel import run_in_parallel
from airledger.operators.running import number_without_gaps
from airledger.sources.dataset import AS_OF, Dataset
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)
from airledger.sources.scratch import materialize
from airledger.sources.tables import (
    CDR_DETAILS,
    CDR_HISTORY,
    CDR_KEY,
    CDRS,
    ENROLMENT_DETAILS,
    ENROLMENT_HISTORY,
    ENROLMENTS,
    SUBSCRIBER_DETAILS,
    SUBSCRIBER_HISTORY,
    SUBSCRIBERS,
    TARIFF_DETAILS,
    TARIFFS,
)
from airledger.sources.warehouse import Snapshot
from airledger.staging.queries import build_warehouse_with_suspended_usage
from airledger.staging.screening import validate_feeds, select_staged_rows

_ENROLMENT_FEEDS = (SUBSCRIBER_FEED, TARIFF_FEED, ENROLMENT_FEED)


def merge_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber table after merging all daily files, with each row's merge action."""
    snapshot, outcome = _merge_subscribers(Dataset(spark, data_dir))
    return _join_affected_rows(snapshot, outcome, "is_new").select(
        "msisdn",
        "subscriber_id",
        *SUBSCRIBER_DETAILS,
        "created_at",
        "updated_at",
        merge_action(),
    )


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber merge's audit trail, with the after-image of each affected row."""
    snapshot, _ = _merge_subscribers(Dataset(spark, data_dir))
    return snapshot.read(SUBSCRIBER_HISTORY).select(
        "msisdn",
        "file_date",
        "change_type",
        "subscriber_id",
        *SUBSCRIBER_DETAILS,
        "changed",
    )


def subscriber_versions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily subscriber files as SCD Type 2 validity intervals."""
    data = Dataset(spark, data_dir)
    return build_scd2_history(
        data.read(SUBSCRIBERS), _build_staged_rows(data, SUBSCRIBER_FEED), as_of
    )


def merge_tariff_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariff table after merging all daily files, with each plan's last file date."""
    data = Dataset(spark, data_dir)
    with data.open_warehouse(TARIFFS).transaction() as tx:
        outcome = upsert_tariffs(tx, *staged_batch(data, TARIFF_FEED))
        log_merges(tx, outcome)
    merged = _join_affected_rows(tx, outcome, "last_file_date")
    return merged.select("plan_id", *TARIFF_DETAILS, "last_file_date")


def merge_subscriber_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment table after merging all daily files, with each row's merge action."""
    snapshot, outcome = _merge_enrolments(Dataset(spark, data_dir))
    merged = _join_affected_rows(snapshot, outcome, "is_new")
    return merged.select("subscriber_plan_id", *ENROLMENT_DETAILS, merge_action())


def subscriber_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment merge's audit trail, with the end date before each update."""
    snapshot, _ = _merge_enrolments(Dataset(spark, data_dir))
    return snapshot.read(ENROLMENT_HISTORY).select(
        "file_date",
        "change_type",
        "subscriber_plan_id",
        *ENROLMENT_DETAILS,
        "previous_end_date",
    )


def ambiguous_plan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments duplicated within a file, and whether they block that file's merge."""
    data = Dataset(spark, data_dir)
    return find_duplicate_enrolments(
        _build_staged_rows(data, *_ENROLMENT_FEEDS), data.read(ENROLMENTS)
    )


def merge_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records inserted into the CDR table from the daily files."""
    _, outcome = _merge_cdrs(Dataset(spark, data_dir))
    return outcome.touched.select("cdr_id", "file_date", *CDR_FEED.field_names)


def cdr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDR merge's audit trail, with the values of each inserted record."""
    snapshot, _ = _merge_cdrs(Dataset(spark, data_dir))
    return snapshot.read(CDR_HISTORY).select(
        "cdr_id", "file_date", "change_type", *CDR_DETAILS, "changed_by"
    )


def merge_cdrs_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated CDRs inserted by an idempotent load, with their occurrence counts."""
    data = Dataset(spark, data_dir)
    with data.open_warehouse(CDRS).transaction() as tx:
        inserted = insert_cdrs_once(
            tx, materialize(_build_staged_rows(data, SUBSCRIBER_FEED, CDR_FEED))
        )
    return inserted.select(
        *CDR_KEY, "file_date", "copies", "call_duration_sec", "call_cost"
    )


def release_suspended_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspended CDRs released because their MSISDN is in the subscriber table."""
    released = reprocess_suspended_usage(
        build_warehouse_with_suspended_usage(Dataset(spark, data_dir))
    )
    return released.select(*CDR_KEY, "file_date", "copies")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless ids to all staged CDRs, starting after the CDR table's maximum id."""
    data = Dataset(spark, data_dir)
    order_cols = ["file_date", "call_start_time", "subscriber_msisdn"]
    staged, (max_id,) = run_in_parallel(
        spark,
        partial(
            materialize,
            _build_staged_rows(data, SUBSCRIBER_FEED, CDR_FEED).select(order_cols),
        ),
        data.read(CDRS).agg(F.max("cdr_id")).first,
    )
    return number_without_gaps(staged, order_cols, "cdr_id", first=(max_id or 0) + 1)


def staged_batch(data: Dataset, *feeds: Feed) -> tuple[DataFrame, list[date]]:
    """Return the materialized staged rows and the file dates of the last feed in ``feeds``."""
    staged, dates = run_in_parallel(
        data.spark,
        lambda: materialize(_build_staged_rows(data, *feeds)),
        partial(data.file_dates, feeds[-1]),
    )
    return staged, dates


def _build_staged_rows(data: Dataset, *feeds: Feed) -> DataFrame:
    return select_staged_rows(
        feeds[-1], validate_feeds(data.all_records(feeds))[feeds[-1]]
    )


def _merge_subscribers(data: Dataset) -> tuple[Snapshot, MergeOutcome]:
    with data.open_warehouse(SUBSCRIBERS).transaction() as tx:
        staged = _build_staged_rows(data, SUBSCRIBER_FEED)
        dates = data.file_dates(SUBSCRIBER_FEED)
        outcome = upsert_subscribers(tx, staged, dates)
        log_merges(tx, outcome)
    return tx, outcome


def _merge_enrolments(data: Dataset) -> tuple[Snapshot, MergeOutcome]:
    with data.open_warehouse(TARIFFS, ENROLMENTS).transaction() as tx:
        tariff_changes, batch = run_in_parallel(
            data.spark,
            lambda: validate_tariff_changes(
                tx.read(TARIFFS), *staged_batch(data, TARIFF_FEED)
            ),
            partial(staged_batch, data, *_ENROLMENT_FEEDS),
        )
        tariff_outcome, outcome = upsert_with_tariffs(tx, *batch, tariff_changes)
        log_merges(tx, tariff_outcome, outcome)
    return tx, outcome


def _merge_cdrs(data: Dataset) -> tuple[Snapshot, MergeOutcome]:
    with data.open_warehouse(CDRS).transaction() as tx:
        outcome = insert_new_cdrs(tx, *staged_batch(data, SUBSCRIBER_FEED, CDR_FEED))
        log_merges(tx, outcome)
    return tx, outcome


def _join_affected_rows(
    snapshot: Snapshot, outcome: MergeOutcome, column: str
) -> DataFrame:
    """Left-join ``column`` from the affected rows to the merged table; other rows get null."""
    key = outcome.table.key
    return snapshot.read(outcome.table).join(
        outcome.touched.select(key, column), key, "left"
    )
