"""Build customer notices and send them by appending to the notifications table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.usage import PAYMENT_TERM_DAYS
from airledger.functions.messages import bill_message, receipt_message
from airledger.functions.rules import first_matching_rule
from airledger.operators.parallel import run_in_parallel
from airledger.quality.constraints import build_violation_conditions
from airledger.sources.tables import ERROR_LOG, TABLE_LABELS, NOTIFICATIONS
from airledger.sources.warehouse import Transaction

NOTICE_FIELDS = ["subscriber_id", "notification_type", "channel", "status", "message"]


def with_notice_fields(
    df: DataFrame, notification_type: str, channel: Column | str, message: Column
) -> DataFrame:
    """Add the notice columns to a DataFrame that has a ``subscriber_id`` column."""
    return df.withColumns(
        {
            "notification_type": F.lit(notification_type),
            "channel": F.lit(channel),
            "status": F.lit("SENT"),
            "message": message,
        }
    )


def build_bill_alerts(invoices: DataFrame) -> DataFrame:
    """Build an email billing alert for each invoice."""
    due_date = F.date_add("billing_period_end", PAYMENT_TERM_DAYS)
    message = bill_message(
        F.col("billing_period_start"), F.col("total_amount_due"), due_date
    )
    alerts = with_notice_fields(invoices, "Billing alert", "EMAIL", message)
    return alerts.select("invoice_id", *NOTICE_FIELDS)


def build_receipts(payments: DataFrame) -> DataFrame:
    """Build an SMS receipt for each payment. Requires a ``subscriber_id`` column."""
    alerts = with_notice_fields(
        payments, "Payment alert", "SMS", receipt_message(F.col("payment_amount"))
    )
    return alerts.select("payment_id", *NOTICE_FIELDS)


def send_notices(tx: Transaction, notices: DataFrame) -> DataFrame:
    """Append notices and return the stored rows. ``sent_date`` defaults to the current time.

    Notices that violate a table constraint go to the error log instead, without failing the job.
    """
    validated_notices = notices.withColumn(
        "reason", first_matching_rule(build_violation_conditions(NOTIFICATIONS))
    )
    errors = validated_notices.filter(F.col("reason").isNotNull()).select(
        F.lit("send_notices").alias("process"),
        F.lit(TABLE_LABELS[NOTIFICATIONS]).alias("affected_table"),
        "reason",
        F.lit("The notice was not sent.").alias("error_message"),
        F.to_json(F.struct(*NOTICE_FIELDS)).alias("raw_record"),
    )
    sent_notices, _ = run_in_parallel(
        tx.spark,
        partial(
            tx.append, NOTIFICATIONS, validated_notices.filter(F.col("reason").isNull())
        ),
        partial(tx.append, ERROR_LOG, errors),
    )
    return sent_notices
