"""Dunning: mark overdue invoices and send payment reminders. Both jobs are idempotent."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.ledger import is_open
from airledger.billing.notices import with_notice_fields, send_notices
from airledger.functions.calendar import day, moment
from airledger.functions.messages import reminder_message
from airledger.functions.money import total
from airledger.merging.history import UPDATE, record_history
from airledger.operators.parallel import run_in_parallel
from airledger.sources.scratch import materialize
from airledger.sources.tables import INVOICES, NOTIFICATIONS, SUBSCRIBERS
from airledger.sources.warehouse import Warehouse

DAYS_BETWEEN_REMINDERS = 14


def mark_overdue(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Set unpaid and partially paid invoices that were due before ``as_of`` to OVERDUE.

    Returns the updated invoices, with their previous status in ``old_status``.
    """
    is_overdue = (
        F.col("old_status").isin("UNPAID", "PARTIALLY_PAID")
        & (F.col("total_amount_due") > 0)
        & (F.col("due_date") < day(as_of))
    )
    with warehouse.transaction() as tx:
        updates = {
            "status": F.lit("OVERDUE"),
            "updated_at": tx.now,
            "updated_by": tx.user,
        }
        existing_invoices = tx.read(INVOICES).withColumn("old_status", F.col("status"))
        invoices = existing_invoices.withColumns(
            {
                name: F.when(is_overdue, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        overdue_invoices = invoices.filter(is_overdue)
        run_in_parallel(
            tx.spark,
            partial(tx.replace, INVOICES, invoices, rebalance=False),
            partial(record_history, tx, INVOICES, overdue_invoices, UPDATE),
        )
    return overdue_invoices


def send_reminders(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Send a payment reminder to each subscriber with overdue debt, unless recently reminded."""
    with warehouse.transaction() as tx:
        recently_reminded = get_recently_notified(
            tx.read(NOTIFICATIONS), "Payment reminder", as_of, DAYS_BETWEEN_REMINDERS
        )
        email_addresses = tx.read(SUBSCRIBERS).select("subscriber_id", "email_address")
        debtors = (
            tx.read(INVOICES)
            .filter(is_open() & (F.col("due_date") < day(as_of)))
            .groupBy("subscriber_id")
            .agg(
                F.count("*").alias("overdue_invoices"),
                total("total_amount_due").alias("overdue_amount"),
                F.min("due_date").alias("oldest_due_date"),
            )
            .join(recently_reminded, "subscriber_id", "left_anti")
            .join(email_addresses, "subscriber_id", "left")
        )
        channel = F.when(F.col("email_address").isNotNull(), "EMAIL").otherwise("SMS")
        message = reminder_message(
            F.col("overdue_invoices"), F.col("overdue_amount"), F.col("oldest_due_date")
        )
        reminders = materialize(
            with_notice_fields(debtors, "Payment reminder", channel, message)
        )
        send_notices(tx, reminders.withColumn("sent_date", moment(as_of)))
    return reminders


def get_recently_notified(
    notifications: DataFrame, notification_type: str, as_of: date, lookback_days: int
) -> DataFrame:
    """Return subscribers with a SENT or READ notice of the given type in the lookback window.

    The window covers ``lookback_days`` days, up to and including ``as_of``.
    """
    window_end = as_of + timedelta(days=1)
    sent_date = F.col("sent_date")
    return (
        notifications.filter(F.col("notification_type") == notification_type)
        .filter(F.col("status").isin("SENT", "READ"))
        .filter(
            (sent_date >= moment(window_end - timedelta(days=lookback_days)))
            & (sent_date < moment(window_end))
        )
        .select("subscriber_id")
        .distinct()
    )
