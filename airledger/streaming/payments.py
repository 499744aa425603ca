"""Streaming payment processing and receipt tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airledger.billing.payments import REFUSED_PAYMENTS, apply_requests
from airledger.functions.calendar import minute_interval
from airledger.functions.money import AMOUNT_TYPE, total
from airledger.merging.history import INSERT
from airledger.operators.parallel import run_in_parallel
from airledger.operators.running import with_lookahead_sums
from airledger.operators.skew import lookup, build_pruning_filter
from airledger.sources.scratch import materialize
from airledger.sources.tables import INVOICES, PAYMENT_HISTORY, PartitionSpec, Table
from airledger.sources.warehouse import Snapshot, Transaction, Warehouse
from airledger.streaming.sink import build_warehouse_writer

RECEIPT_TIMEOUT_MINUTES = 60

RECEIPTS_SEEN = Table(
    "receipts_seen",
    {"subscriber_id": "bigint", "sent_date": "timestamp_ntz", "status": "string"},
    split_by={"sent_day": PartitionSpec("sent_date", "day")},
)
UNCONFIRMED_PAYMENTS = Table(
    "unconfirmed_payments",
    {
        "payment_id": "bigint",
        "subscriber_id": "bigint",
        "created_at": "timestamp_ntz",
        "failed_notices": "bigint",
    },
    split_by={"booking_day": PartitionSpec("created_at", "day")},
)


def process_payment_requests(
    warehouse: Warehouse, requests: DataFrame
) -> DataStreamWriter:
    """Apply requests arriving in ``request_no`` order. Balances are stored in the invoice table."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        apply_requests(
            tx,
            batch,
            tx.read(INVOICES).filter(build_pruning_filter(batch, "invoice_id")),
        )

    return build_warehouse_writer(
        warehouse, "payment_requests", requests, process_batch
    )


def summarize_requests_by_invoice(snapshot: Snapshot) -> DataFrame:
    """Return the amount due, status and request totals for each invoice with a payment request."""
    accepted = snapshot.read(PAYMENT_HISTORY).filter(F.col("change_type") == INSERT)
    refused = snapshot.read(REFUSED_PAYMENTS).filter(
        F.col("outcome") != "UNKNOWN_INVOICE"
    )
    amount = F.col("payment_amount")
    totals = (
        accepted.select("invoice_id", amount)
        .unionByName(refused.select("invoice_id"), allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            F.count(amount).alias("accepted"),
            F.count_if(amount.isNull()).alias("refused"),
            total(amount).cast(AMOUNT_TYPE).alias("paid_amount"),
        )
    )
    invoices = snapshot.read(INVOICES).select(
        "invoice_id", "total_amount_due", "status"
    )
    return invoices.join(totals, "invoice_id")


def track_unconfirmed_payments(
    warehouse: Warehouse, payments: DataFrame, notifications: DataFrame
) -> DataStreamWriter:
    """Maintain the table of payments with no receipt delivered to the payer within an hour.

    A payment is added immediately and removed whenever its receipt arrives. A stream-stream join
    would pair every payment with every notification for a high-volume account, and would need a
    watermark that drops late rows, so the streams are unioned instead. Each micro-batch reads
    only its own subscribers from the daily partitions around its events, and writes only the
    payments whose state changes.
    """
    timeout = minute_interval(RECEIPT_TIMEOUT_MINUTES)
    event_time = F.col("time")
    receipts = notifications.filter(F.col("notification_type") == "Payment alert")
    events = payments.select(
        "payment_id", "invoice_id", F.col("created_at").alias("time")
    )
    events = events.unionByName(
        receipts.select("subscriber_id", "status", F.col("sent_date").alias("time")),
        allowMissingColumns=True,
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch.filter(event_time.isNotNull()))
        new_receipts = batch.filter("payment_id is null").withColumn(
            "sent_date", event_time
        )
        lookback_bounds = new_receipts.select(
            "subscriber_id",
            F.explode(F.array(event_time - timeout, event_time)).alias("time"),
        )
        new_payments, existing_unconfirmed, _ = run_in_parallel(
            tx.spark,
            partial(_with_payers, tx, batch.filter("payment_id is not null")),
            lambda: materialize(
                _read_matching_subscriber_days(
                    tx, UNCONFIRMED_PAYMENTS, lookback_bounds
                )
            ),
            partial(tx.append, RECEIPTS_SEEN, new_receipts),
        )
        pending_payments = new_payments.unionByName(
            existing_unconfirmed.drop("failed_notices")
        )
        lookahead_bounds = F.explode(
            F.array("created_at", F.col("created_at") + timeout)
        ).alias("time")
        candidate_receipts = _read_matching_subscriber_days(
            tx,
            RECEIPTS_SEEN,
            pending_payments.select("subscriber_id", lookahead_bounds),
        )
        tx.revise(
            UNCONFIRMED_PAYMENTS,
            find_unconfirmed_payments(pending_payments, candidate_receipts),
            instead_of=existing_unconfirmed,
        )

    return build_warehouse_writer(
        warehouse, UNCONFIRMED_PAYMENTS.name, events, process_batch
    )


def find_unconfirmed_payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return payments with no receipt delivered within the timeout, adding ``failed_notices``."""
    status = F.col("status")
    with_receipt_counts = with_lookahead_sums(
        payments,
        receipts.withColumnRenamed("sent_date", "created_at"),
        "subscriber_id",
        "created_at",
        minute_interval(RECEIPT_TIMEOUT_MINUTES),
        {
            "delivered": status.isin("SENT", "READ").cast("int"),
            "failed_notices": (status == "FAILED").cast("int"),
        },
    )
    return with_receipt_counts.filter(F.col("delivered") == 0).drop("delivered")


def _with_payers(books: Snapshot, booked: DataFrame) -> DataFrame:
    invoices = books.read(INVOICES).filter(build_pruning_filter(booked, "invoice_id"))
    payments = booked.select(
        "payment_id", "invoice_id", F.col("time").alias("created_at")
    )
    enriched_payments = lookup(
        payments,
        invoices.select("invoice_id", "subscriber_id"),
        ["invoice_id"],
        "inner",
    )
    return materialize(enriched_payments.drop("invoice_id"))


def _read_matching_subscriber_days(
    tx: Transaction, table: Table, events: DataFrame
) -> DataFrame:
    """Read rows for the subscribers in ``events`` from the partitions covering their ``time``."""
    partitions = tx.partitions_in(
        table, events.withColumnRenamed("time", table.partitioning.column)
    )
    subscriber_ids = events.select("subscriber_id").distinct()
    return tx.read(
        table,
        partitions,
        lambda df: lookup(df, subscriber_ids, subscriber_ids.columns, "left_semi"),
    )
