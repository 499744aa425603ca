"""Staging jobs that run on an exported billing dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.parallel import union_all
from airledger.operators.running import with_preceding_aggregates
from airledger.sources.dataset import Dataset
from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    FEEDS,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)
from airledger.sources.inbox import ARCHIVE_SUFFIX
from airledger.sources.tables import (
    CDRS,
    IMPORT_LOG,
    SUBSCRIBER_DETAILS,
    SUBSCRIBERS,
    TARIFF_DETAILS,
)
from airledger.sources.warehouse import Warehouse
from airledger.staging.archive import ARCHIVE_LEDGER
from airledger.staging.loader import StagingRun, count_outcomes, stage_dates
from airledger.staging.rejects import (
    find_first_invalid_fields,
    log_rejects,
    quarantine,
    read_quarantined_records,
)
from airledger.staging.reports import (
    build_file_inventory,
    compute_outcome_trend,
    summarize_unmatched_usage,
)
from airledger.staging.screening import is_staged, validate_feeds, cast_staging_columns


def stage_subscriber_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all subscriber files and return each line's outcome and staged values."""
    lines = _load_validated_lines(Dataset(spark, data_dir), [SUBSCRIBER_FEED])
    staged_cols = _columns_if_staged(SUBSCRIBER_FEED, list(SUBSCRIBER_DETAILS))
    return lines.select("record_no", "file_date", "msisdn", "outcome", *staged_cols)


def stage_tariff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all tariff files and return each line's outcome and staged values."""
    lines = _load_validated_lines(Dataset(spark, data_dir), [TARIFF_FEED])
    staged_cols = _columns_if_staged(TARIFF_FEED, ["plan_id", *TARIFF_DETAILS])
    return lines.select("record_no", "file_date", "outcome", *staged_cols)


def stage_plan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each date's enrolments after its subscribers and tariffs; return one row per line."""
    lines = _load_validated_lines(
        Dataset(spark, data_dir), [SUBSCRIBER_FEED, TARIFF_FEED, ENROLMENT_FEED]
    )
    staged_cols = _columns_if_staged(
        ENROLMENT_FEED, ["plan_id", "plan_start_date", "plan_end_date"]
    )
    return lines.select("file_date", "subscriber_msisdn", "outcome", *staged_cols)


def stage_cdr_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each date's CDRs after its subscribers; return one row per line."""
    lines = _load_validated_lines(Dataset(spark, data_dir), [SUBSCRIBER_FEED, CDR_FEED])
    staged_cols = _columns_if_staged(CDR_FEED, CDR_FEED.field_names[1:])
    return lines.select("file_date", "subscriber_msisdn", "outcome", *staged_cols)


def stage_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full staging load for every date, and return the import log."""
    warehouse, _ = _stage(Dataset(spark, data_dir), FEEDS, needs_tariffs=True)
    return warehouse.read(IMPORT_LOG).drop("log_id", "import_time", "error_message")


def archive_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all files and return each file's record count, reject count and archive status."""
    warehouse, run = _stage(Dataset(spark, data_dir), FEEDS)
    archived_name = F.concat("file_name", F.lit(ARCHIVE_SUFFIX)).alias("archived_name")
    archived_files = warehouse.read(ARCHIVE_LEDGER).filter(
        F.col("error_message").isNull()
    )
    return (
        count_outcomes(run.screened)
        .join(archived_files.select("file_name", archived_name), "file_name", "left")
        .withColumn("archived", F.col("archived_name").isNotNull())
        .select("file_name", "records", "rejects", "archived", "archived_name")
    )


def scan_dated_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated CSV files of all feeds, and count each file's readable lines."""
    inbox = Dataset(spark, data_dir).open_inbox()
    return build_file_inventory({feed: inbox.read(feed) for feed in FEEDS})


def unreadable_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable records from all feeds and report the first invalid field in each."""
    dataset = Dataset(spark, data_dir)
    unreadable_by_feed = {
        feed: records.filter(feed.unreadable()).withColumn(
            "outcome", F.lit("UNREADABLE")
        )
        for feed, records in dataset.all_records().items()
    }
    with dataset.open_warehouse().transaction() as tx:
        quarantine(tx, unreadable_by_feed)
    return union_all(
        find_first_invalid_fields(feed, read_quarantined_records(tx, feed))
        for feed in FEEDS
    )


def load_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error log for all staging loads, with one entry per rejected record."""
    dataset = Dataset(spark, data_dir)
    with dataset.open_warehouse().transaction() as tx:
        entries = log_rejects(tx, validate_feeds(dataset.all_records()))
    return entries.drop("process", "error_time", "error_message")


def unknown_subscriber_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CDRs with no staged subscriber and report their totals and causes."""
    dataset = Dataset(spark, data_dir)
    quarantined_cdrs = read_quarantined_records(
        build_warehouse_with_suspended_usage(dataset).snapshot(), CDR_FEED
    )
    return summarize_unmatched_usage(
        quarantined_cdrs, dataset.records(SUBSCRIBER_FEED), dataset.read(SUBSCRIBERS)
    )


def etl_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily outcome counts for each feed, alongside the counts for its previous date."""
    return compute_outcome_trend(validate_feeds(Dataset(spark, data_dir).all_records()))


def build_warehouse_with_suspended_usage(dataset: Dataset) -> Warehouse:
    """Build a warehouse with the ``UNKNOWN_SUBSCRIBER`` CDRs already quarantined."""
    validated = validate_feeds(dataset.all_records([SUBSCRIBER_FEED, CDR_FEED]))[
        CDR_FEED
    ]
    warehouse = dataset.open_warehouse(SUBSCRIBERS, CDRS)
    with warehouse.transaction() as tx:
        quarantine(
            tx, {CDR_FEED: validated.filter(F.col("outcome") == "UNKNOWN_SUBSCRIBER")}
        )
    return warehouse


def _stage(
    dataset: Dataset, feeds: Sequence[Feed], needs_tariffs: bool = False
) -> tuple[Warehouse, StagingRun]:
    warehouse = dataset.open_warehouse()
    inbox = dataset.open_inbox(feeds)
    run = stage_dates(
        warehouse, inbox, inbox.dates(), feeds, needs_tariffs=needs_tariffs
    )
    return warehouse, run


def _load_validated_lines(dataset: Dataset, feeds: Sequence[Feed]) -> DataFrame:
    """Stage ``feeds`` and return the last feed's lines with their validation outcomes.

    Files do not contain ``record_no``, so for ordered feeds it is recovered by joining on line
    number and file date.
    """
    feed = feeds[-1]
    validated = _stage(dataset, feeds)[1].screened[feed]
    if not feed.ordered:
        return validated

    def with_line_numbers(records: DataFrame) -> DataFrame:
        return with_preceding_aggregates(
            records, ["file_date"], ["position"], sums={"line": F.lit(1)}
        )

    source_positions = with_line_numbers(
        dataset.records(feed).select("file_date", "position")
    )
    return with_line_numbers(validated).join(
        source_positions.withColumnRenamed("position", "record_no"),
        ["line", "file_date"],
    )


def _columns_if_staged(feed: Feed, column_names: Sequence[str]) -> list[Column]:
    typed_cols = cast_staging_columns(feed)
    return [F.when(is_staged(), typed_cols[name]).alias(name) for name in column_names]
