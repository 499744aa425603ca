"""Streaming jobs that replay an exported billing dataset.

The input arrives in two parts. Each stream stops after the first part, then restarts from its
checkpoint to process the second.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airledger.functions.calendar import moment, month_label
from airledger.functions.money import zero_if_null
from airledger.operators.parallel import run_in_parallel
from airledger.sources.dataset import BILLING_DATE, Dataset
from airledger.sources.feeds import CDR_FEED, SUBSCRIBER_FEED, Feed
from airledger.sources.files import Files
from airledger.sources.inbox import Inbox
from airledger.sources.scratch import materialize
from airledger.sources.tables import (
    CDRS,
    ENROLMENTS,
    INVOICES,
    NOTIFICATIONS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    SUBSCRIBER_DETAILS,
    SUBSCRIBERS,
    TARIFFS,
    Table,
)
from airledger.staging.screening import screen_subscribers, select_staged_rows
from airledger.streaming import alerts, feeds, payments, usage
from airledger.streaming.replay import Replay
from airledger.streaming.sink import run_until_caught_up

_USAGE_FIELDS = ("subscriber_msisdn", "call_type", "call_start_time")


def stream_cdr_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CDR files as they arrive and return record counts by date and disposition."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(CDRS)
    staged_subscribers = select_staged_rows(
        SUBSCRIBER_FEED, screen_subscribers(dataset.records(SUBSCRIBER_FEED))
    )
    known_subscribers = materialize(staged_subscribers.select("file_date", "msisdn"))
    _land_files(
        dataset,
        CDR_FEED,
        lambda inbox: feeds.ingest_cdrs(warehouse, inbox, known_subscribers),
    )
    return warehouse.read(feeds.DISPOSITIONS)


def stream_subscriber_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily subscriber files, newest first, and return the subscriber table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(SUBSCRIBERS)
    _land_files(
        dataset,
        SUBSCRIBER_FEED,
        lambda inbox: feeds.ingest_subscribers(warehouse, inbox),
        newest_first=True,
    )
    return (
        warehouse.read(SUBSCRIBERS)
        .select("msisdn", *SUBSCRIBER_DETAILS)
        .join(warehouse.read(feeds.SUBSCRIBER_LISTINGS), "msisdn", "left")
        .withColumn("times_staged", zero_if_null("times_staged"))
    )


def stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process payment requests as they arrive and summarize the results by invoice."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(INVOICES, PAYMENTS, NOTIFICATIONS)
    requests = dataset.read(PAYMENT_REQUESTS)
    is_early = (
        F.col("request_no") <= requests.agg(F.avg("request_no").cast("bigint")).scalar()
    )
    replay = Replay(requests, is_early, f"{dataset.run_folder}/{PAYMENT_REQUESTS.name}")
    _run_replays([replay], payments.process_payment_requests(warehouse, replay.stream))
    return payments.summarize_requests_by_invoice(warehouse.snapshot())


def stream_unconfirmed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and notifications, and return payments with no receipt delivered in time."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(INVOICES)
    notification_fields = ("subscriber_id", "notification_type", "status")
    payment_replay, notification_replay = run_in_parallel(
        spark,
        lambda: _build_replay(
            dataset, PAYMENTS, "created_at", ("payment_id", "invoice_id")
        ),
        lambda: _build_replay(dataset, NOTIFICATIONS, "sent_date", notification_fields),
    )
    _run_replays(
        [payment_replay, notification_replay],
        payments.track_unconfirmed_payments(
            warehouse, payment_replay.stream, notification_replay.stream
        ),
    )
    return warehouse.read(payments.UNCONFIRMED_PAYMENTS)


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by hour and service, counting late records and writing them separately."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse()
    cdrs = _build_replay(dataset, CDRS, "created_at", CDRS.columns)
    _run_replays(
        [cdrs],
        usage.total_by_hour(warehouse, cdrs.stream),
        usage.write_late_records(
            warehouse, cdrs.stream, f"{dataset.run_folder}/late_usage"
        ),
    )
    return warehouse.read(usage.HOURLY_USAGE)


def stream_running_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-to-date charges per MSISDN, alerting once when they exceed the spending limit."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(ENROLMENTS, TARIFFS)
    cdrs = _build_replay(
        dataset, CDRS, "created_at", (*_USAGE_FIELDS, "call_duration_sec")
    )
    _run_replays([cdrs], usage.track_monthly_charges(warehouse, cdrs.stream))
    return warehouse.read(usage.RUNNING_CHARGES).withColumn(
        "month", month_label("month")
    )


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each MSISDN's data usage records as they arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse()
    cdrs = _build_replay(
        dataset, CDRS, "created_at", (*_USAGE_FIELDS, "call_duration_sec")
    )
    _run_replays([cdrs], usage.join_sessions(warehouse, cdrs.stream))
    return warehouse.read(usage.SESSIONS)


def stream_call_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour windows where an MSISDN called many distinct numbers; alert once for each."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse()
    fields = (*_USAGE_FIELDS, "call_direction", "destination_number")
    cdrs = _build_replay(dataset, CDRS, "created_at", fields)
    _run_replays([cdrs], alerts.detect_call_bursts(warehouse, cdrs.stream))
    return warehouse.read(alerts.CALL_BURSTS)


def _build_replay(
    dataset: Dataset, table: Table, arrival_col: str, fields: Sequence[str]
) -> Replay:
    """Build a replay of the given fields, split on ``arrival_col`` at the billing month's start."""
    rows = dataset.read(table).select(*dict.fromkeys([*fields, arrival_col]))
    return Replay(
        rows,
        F.col(arrival_col) < moment(BILLING_DATE),
        f"{dataset.run_folder}/{table.name}",
    )


def _run_replays(replays: Sequence[Replay], *writers: DataStreamWriter) -> None:
    for part in Replay.PARTS:
        for replay in replays:
            replay.land(part)
        run_until_caught_up(*writers)


def _land_files(
    dataset: Dataset,
    feed: Feed,
    build_writer: Callable[[Inbox], DataStreamWriter],
    newest_first: bool = False,
) -> None:
    source_inbox = dataset.open_inbox([feed])
    watched_inbox = Inbox(dataset.spark, f"{dataset.run_folder}/watched")
    file_names = sorted(map(feed.file_name, source_inbox.dates()), reverse=newest_first)
    midpoint = len(file_names) // 2
    for part in (file_names[:midpoint], file_names[midpoint:]):
        for name in part:
            Files(dataset.spark).move(
                f"{source_inbox.folder}/{name}", f"{watched_inbox.folder}/{name}"
            )
        run_until_caught_up(build_writer(watched_inbox))
