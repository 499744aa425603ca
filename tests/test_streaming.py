"""Tests for exactly-once stream processing across restarts and late-arriving records."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.billing.payments import REFUSED_PAYMENTS
from airledger.maintenance.compaction import compact
from airledger.sources import tables
from airledger.sources.feeds import CDR_FEED, SUBSCRIBER_FEED
from airledger.sources.tables import CDRS, NOTIFICATIONS, PAYMENT_REQUESTS, PAYMENTS
from airledger.staging.late_files import LATE_DELIVERY
from airledger.staging.rejects import QUARANTINE
from airledger.streaming import alerts, feeds, payments, usage
from airledger.streaming.sink import run_until_caught_up
from tests.support import rows
from tests.support.compare import values
from tests.support.exports import to_arrow_table
from tests.support.rows import (
    ANN,
    BEN,
    DAY_1,
    DAY_2,
    cdr,
    mark_delivery_complete,
    deliver,
    write_feed_part,
)


class FileStreamSource:
    """A Parquet file stream source for a single table."""

    def __init__(self, spark, folder, table):
        self._folder = folder / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = spark.readStream.schema(table.schema).parquet(str(self._folder))

    def land(self, *records):
        pq.write_table(
            to_arrow_table(self._table.columns, records), self._folder / uuid4().hex
        )


@pytest.fixture
def source(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


@pytest.fixture
def stumble_through(stop_in):
    """Return a runner that fails a stream before and just after its commit, then lets it finish."""

    def run(writer):
        for failure_point in (
            "warehouse.Transaction.as_commit",
            "files.Files.publish_text",
        ):
            with stop_in(f"airledger.sources.{failure_point}", StreamingQueryException):
                run_until_caught_up(writer)
        run_until_caught_up(writer)

    return run


def test_cdr_file_is_ingested_exactly_once(stocked, inbox, stumble_through):
    warehouse = stocked(subscribers=[rows.subscriber(1, ANN)])
    deliver(inbox, CDR_FEED, DAY_1, f"{ANN},SMS,2025-06-01 10:00:00", f"{ANN},SMS")
    stumble_through(feeds.ingest_cdrs(warehouse, inbox))
    output_tables = (
        CDRS,
        tables.CDR_HISTORY,
        tables.IMPORT_LOG,
        tables.ERROR_LOG,
        QUARANTINE,
    )
    assert [warehouse.read(table).count() for table in output_tables] == [1] * 5
    dispositions = values(warehouse.read(feeds.DISPOSITIONS), "disposition")
    assert dispositions == ["INSERTED", "MISSING_START"]


def test_multipart_delivery_is_ingested_when_complete_and_late_part_is_quarantined(
    stocked, inbox
):
    warehouse = stocked(subscribers=[rows.subscriber(1, ANN)])

    def write_part_and_restart(part):
        write_feed_part(
            inbox, CDR_FEED, DAY_1, part, f"{ANN},SMS,2025-06-01 1{part}:00:00"
        )
        run_until_caught_up(feeds.ingest_cdrs(warehouse, inbox))
        return values(warehouse.read(feeds.DISPOSITIONS), "disposition", "records")

    assert write_part_and_restart(0) == write_part_and_restart(1) == []
    mark_delivery_complete(inbox, CDR_FEED, DAY_1)
    assert write_part_and_restart(1) == [("INSERTED", 2)]
    assert (
        write_part_and_restart(2)
        == write_part_and_restart(2)
        == [("INSERTED", 2), (LATE_DELIVERY, 1)]
    )
    assert [
        warehouse.read(table).count() for table in (CDRS, QUARANTINE, tables.ERROR_LOG)
    ] == [2, 1, 1]


def test_older_or_redelivered_feed_does_not_overwrite_subscribers(
    warehouse, inbox, tmp_path
):
    writer = feeds.ingest_subscribers(warehouse, inbox)
    newer_path = deliver(inbox, SUBSCRIBER_FEED, DAY_2, f"{ANN},New,Ash")
    run_until_caught_up(writer)

    # Redeliver the same date, this time as a folder of part files.
    first_delivery = newer_path.rename(tmp_path / "first delivery")
    newer_path.mkdir()
    Path(newer_path, "part-0.csv").write_text(
        first_delivery.read_text().replace("New", "Again")
    )
    mark_delivery_complete(inbox, SUBSCRIBER_FEED, DAY_2)
    deliver(inbox, SUBSCRIBER_FEED, DAY_1, f"{ANN},Old,Ash")
    run_until_caught_up(writer)
    assert values(warehouse.read(tables.SUBSCRIBERS), "first_name") == ["New"]
    assert values(
        warehouse.read(feeds.SUBSCRIBER_LISTINGS), "last_file_date", "times_staged"
    ) == [(DAY_2, 2)]


def test_payment_request_is_processed_exactly_once(stocked, source, stumble_through):
    warehouse = stocked(invoices=[rows.invoice(1, 1, 10)])
    request_source = source(PAYMENT_REQUESTS)
    request_source.land(
        rows.make_payment_request(1, 1, 3), rows.make_payment_request(2, 1, 8)
    )
    stumble_through(payments.process_payment_requests(warehouse, request_source.stream))
    totals = payments.summarize_requests_by_invoice(warehouse.snapshot()).collect()
    assert totals == [(1, 7, "PARTIALLY_PAID", 1, 1, 3)]
    assert [
        warehouse.read(t).count() for t in (PAYMENTS, NOTIFICATIONS, REFUSED_PAYMENTS)
    ] == [1, 1, 1]


def test_minutes_are_rounded_per_month_and_limit_alert_fires_once(
    stocked, source, stumble_through
):
    warehouse = stocked(
        tariff_plans=[rows.make_tariff()],
        subscriber_plans=[rows.make_enrolment(1, ANN)],
    )
    cdr_source = source(CDRS)
    writer = usage.track_monthly_charges(warehouse, cdr_source.stream, limit=1)
    cdr_source.land(cdr(1, "2025-06-20", secs=70))
    stumble_through(writer)
    cdr_source.land(cdr(2, "2025-06-01", secs=50), cdr(3, "2025-05-31", secs=60))
    run_until_caught_up(writer)
    charges = values(
        warehouse.read(usage.RUNNING_CHARGES), "records", "charge", "over_limit"
    )
    assert charges == [(1, 1, False), (2, 2, True)]
    assert values(warehouse.read(alerts.USAGE_ALERTS), "period_start") == [
        datetime(2025, 6, 1)
    ]


def test_concurrent_streams_commit_to_one_warehouse_without_conflict(warehouse, source):
    cdr_source = source(CDRS)
    cdr_source.land(cdr(1, "2025-06-01", "DATA"))
    run_until_caught_up(
        *[
            job(warehouse, cdr_source.stream)
            for job in (usage.total_by_hour, usage.join_sessions)
        ]
    )
    assert [
        warehouse.read(t).count() for t in (usage.HOURLY_USAGE, usage.SESSIONS)
    ] == [1, 1]


def test_late_records_are_written_intact_to_separate_folder(
    spark, warehouse, source, tmp_path
):
    cdr_source = source(CDRS)
    folder = str(tmp_path / "late")
    arrival_times = [None, "2025-06-03 00:00:00", "2025-06-03 00:00:01"]
    cdr_source.land(
        *[cdr(i, "2025-06-01", created_at=ts) for i, ts in enumerate(arrival_times)]
    )
    for _ in range(2):
        run_until_caught_up(
            usage.write_late_records(warehouse, cdr_source.stream, folder)
        )
    assert values(spark.read.parquet(folder), "cdr_id", "subscriber_msisdn") == [
        (2, ANN)
    ]


def test_late_record_merges_sessions_across_month_boundary(warehouse, source):
    cdr_source = source(CDRS)
    writer = usage.join_sessions(warehouse, cdr_source.stream)
    cdr_source.land(
        cdr(1, "2025-05-31 23:40", "DATA"), cdr(2, "2025-06-01 00:40", "DATA")
    )
    run_until_caught_up(writer)
    assert warehouse.read(usage.SESSIONS).count() == 2
    cdr_source.land(cdr(3, "2025-06-01 00:10", "DATA"))
    run_until_caught_up(writer)
    assert values(warehouse.read(usage.SESSIONS), "records", "data_mb") == [(3, 180)]


def test_call_burst_accumulates_across_batches_and_alerts_once(warehouse, source):
    cdr_source = source(CDRS)
    writer = alerts.detect_call_bursts(warehouse, cdr_source.stream)
    for start, destinations in (
        ("05-31 23:45", "123"),
        ("06-01 00:15", "3456"),
        ("05-31 23:30", "7"),
    ):
        cdr_source.land(
            *[cdr(0, f"2025-{start}", destination_number=dest) for dest in destinations]
        )
        run_until_caught_up(writer)
    window_start = datetime(2025, 5, 31, 23, 30)
    assert warehouse.read(alerts.CALL_BURSTS).collect() == [
        (ANN, window_start, 7, 8, 0)
    ]
    raised_alerts = values(
        warehouse.read(alerts.USAGE_ALERTS), "notification_type", "period_start"
    )
    assert raised_alerts == [("Fraud alert", window_start)]


def test_receipt_confirms_payment_regardless_of_arrival_order(stocked, source):
    warehouse = stocked(invoices=[rows.invoice(1, 1, 0)])
    payment_source = source(PAYMENTS)
    notification_source = source(NOTIFICATIONS)
    writer = payments.track_unconfirmed_payments(
        warehouse, payment_source.stream, notification_source.stream
    )

    def make_receipt(sent_date, status):
        notification = {"subscriber_id": 1, "notification_type": "Payment alert"}
        return notification | {"sent_date": sent_date, "status": status}

    payment_source.land(
        {"payment_id": 1, "invoice_id": 1, "created_at": "2024-12-31 23:30"}
    )
    notification_source.land(
        make_receipt("2025-01-01 00:10", "FAILED"),
        make_receipt("2025-06-01 00:00", "READ"),
    )
    run_until_caught_up(writer)
    assert values(
        warehouse.read(payments.UNCONFIRMED_PAYMENTS), "payment_id", "failed_notices"
    ) == [(1, 1)]

    payment_source.land(
        {"payment_id": 2, "invoice_id": 1, "created_at": "2025-05-31 23:00"}
    )
    notification_source.land(make_receipt("2025-01-01 00:30", "SENT"))
    run_until_caught_up(writer)
    assert warehouse.read(payments.UNCONFIRMED_PAYMENTS).isEmpty()


STORED_DAYS = [
    f"2025-{month}-{day}" for month in ("04", "05") for day in ("10", "11", "12")
]
STORED_TIMES = [f"{day} {hour}:00" for day in STORED_DAYS for hour in range(10, 20, 2)]


def count_rows_written(writer, warehouse):
    """Run the stream and return the number of rows written to each table."""
    existing_files = set(Path(warehouse.root).rglob("part-*.parquet"))
    run_until_caught_up(writer)
    row_counts = Counter()
    for file in set(Path(warehouse.root).rglob("part-*.parquet")) - existing_files:
        row_counts[file.relative_to(warehouse.root).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    return +row_counts


def test_late_record_rewrites_only_affected_session(warehouse, source):
    cdr_source = source(CDRS)
    writer = usage.join_sessions(warehouse, cdr_source.stream)
    cdr_source.land(
        *[
            cdr(0, ts, "DATA", subscriber_msisdn=msisdn)
            for ts in STORED_TIMES
            for msisdn in (ANN, BEN)
        ]
    )
    run_until_caught_up(writer)
    cdr_source.land(cdr(0, "2025-04-10 10:20", "DATA"))
    assert count_rows_written(writer, warehouse) == {usage.SESSIONS.revisions.name: 2}
    assert values(warehouse.read(usage.SESSIONS), "records") == [1] * 59 + [2]
    assert values(compact(warehouse, usage.SESSIONS), "records") == [1] * 59 + [2]


def test_late_call_rewrites_only_affected_windows(warehouse, source):
    cdr_source = source(CDRS)
    writer = alerts.detect_call_bursts(warehouse, cdr_source.stream)
    cdr_source.land(
        *[
            cdr(0, ts, destination_number=dest)
            for ts in STORED_TIMES
            for dest in "123456"
        ]
    )
    run_until_caught_up(writer)
    cdr_source.land(cdr(0, STORED_TIMES[0], destination_number="7"))
    expected = {alerts.DIALLED_NUMBERS.name: 1, alerts.CALL_BURSTS.revisions.name: 2}
    assert count_rows_written(writer, warehouse) == expected
    assert (
        values(warehouse.read(alerts.CALL_BURSTS), "destinations") == [6] * 58 + [7] * 2
    )


def test_late_record_rewrites_only_affected_charge(stocked, source):
    msisdns = [f"+271{i:08d}" for i in range(50)]
    enrolments = [rows.make_enrolment(*row) for row in enumerate(msisdns)]
    warehouse = stocked(tariff_plans=[rows.make_tariff()], subscriber_plans=enrolments)
    cdr_source = source(CDRS)
    writer = usage.track_monthly_charges(warehouse, cdr_source.stream)
    cdr_source.land(
        *[
            cdr(0, day, subscriber_msisdn=msisdn)
            for day in STORED_DAYS
            for msisdn in msisdns
        ]
    )
    run_until_caught_up(writer)
    cdr_source.land(cdr(0, STORED_DAYS[0]))
    assert count_rows_written(writer, warehouse) == {
        usage.RUNNING_CHARGES.revisions.name: 1
    }
    assert values(warehouse.read(usage.RUNNING_CHARGES), "charge") == [3] * 99 + [4]


def test_payment_rewrites_only_affected_invoice(stocked, source):
    warehouse = stocked(
        invoices=[rows.invoice(invoice_id, 1, 10) for invoice_id in range(100)]
    )
    request_source = source(PAYMENT_REQUESTS)
    request_source.land(rows.make_payment_request(1, 7, 3))
    row_counts = count_rows_written(
        payments.process_payment_requests(warehouse, request_source.stream), warehouse
    )
    assert set(row_counts.values()) == {1}
    assert (
        values(warehouse.read(tables.INVOICES), "total_amount_due") == [7] + [10] * 99
    )


def test_late_receipt_rewrites_only_affected_payment(stocked, source):
    warehouse = stocked(invoices=[rows.invoice(1, 1, 0)])
    payment_source = source(PAYMENTS)
    notification_source = source(NOTIFICATIONS)
    writer = payments.track_unconfirmed_payments(
        warehouse, payment_source.stream, notification_source.stream
    )
    payment_times = enumerate(STORED_TIMES)
    payment_source.land(
        *[
            {"payment_id": i, "invoice_id": 1, "created_at": ts}
            for i, ts in payment_times
        ]
    )
    run_until_caught_up(writer)
    receipt = {
        "subscriber_id": 1,
        "notification_type": "Payment alert",
        "status": "SENT",
    }
    notification_source.land(receipt | {"sent_date": STORED_TIMES[0]})
    expected = {
        payments.RECEIPTS_SEEN.name: 1,
        payments.UNCONFIRMED_PAYMENTS.revisions.name: 1,
    }
    assert count_rows_written(writer, warehouse) == expected
    assert values(warehouse.read(payments.UNCONFIRMED_PAYMENTS), "payment_id") == list(
        range(1, 30)
    )
