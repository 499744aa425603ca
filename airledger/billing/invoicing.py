"""Billing runs that generate invoices.

An invoice, its history row and its notice are committed atomically. A run that fails between those
writes issues no invoices and is safe to retry.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.accounts import (
    UNBILLABLE_REASONS,
    build_accounts,
    filter_billable,
    is_active,
)
from airledger.billing.notices import build_bill_alerts, send_notices
from airledger.billing.usage import BillingPeriod, rate, read_usage
from airledger.functions.rules import describe_rule
from airledger.merging.history import INSERT, record_history
from airledger.operators.parallel import run_in_parallel
from airledger.sources.failures import logged_transaction
from airledger.sources.tables import (
    ENROLMENTS,
    ERROR_LOG,
    INVOICES,
    TABLE_LABELS,
    SUBSCRIBERS,
    TARIFFS,
)
from airledger.sources.warehouse import Transaction, Warehouse

BILL_COLUMNS = [
    "subscriber_id",
    "invoice_id",
    "plan_id",
    "billing_period_start",
    "billing_period_end",
    "voice_secs",
    "data_mb",
    "sms_count",
    "total_amount_due",
    "due_date",
    "status",
]


def bill_month(
    warehouse: Warehouse,
    billing_date: date,
    skip_invoiced: bool = False,
    whole_last_day: bool = False,
) -> DataFrame:
    """Invoice every active subscriber for the month of ``billing_date`` and return the new bills.

    Unbillable subscribers are written to the error log without failing the run.

    Args:
        skip_invoiced: Skip subscribers already invoiced for exactly this period. This resumes
            a partial run and makes reruns idempotent.
        whole_last_day: Also charge usage after 00:00:00 on the last day of the month.
    """
    period = BillingPeriod.month_of(billing_date, whole_last_day)
    with logged_transaction(warehouse, "billing") as tx:
        subscribers = tx.read(SUBSCRIBERS).filter(is_active())
        if skip_invoiced:
            invoices = tx.read(INVOICES, [f"{period.start:%Y-%m}"])
            subscribers = subscribers.join(
                count_invoices_per_subscriber(invoices, period),
                "subscriber_id",
                "left_anti",
            )
        accounts = build_accounts(subscribers, tx.read(ENROLMENTS), tx.read(TARIFFS))
        return _issue_invoices(tx, rate(accounts, read_usage(tx, period), period))


def bill_number(warehouse: Warehouse, msisdn: str, start: date, end: date) -> DataFrame:
    """Invoice a single MSISDN for any period, regardless of subscriber status.

    Returns the bill. If the MSISDN is unbillable, the result is empty and only the reason is
    written, to the error log.
    """
    period = BillingPeriod(start, end)
    matches_msisdn = F.col("subscriber_msisdn") == msisdn
    with logged_transaction(warehouse, "billing") as tx:
        # A global aggregation returns one row even if no subscriber matches the MSISDN.
        subscriber = (
            tx.read(SUBSCRIBERS)
            .filter(F.col("msisdn") == msisdn)
            .agg(
                F.max("subscriber_id").alias("subscriber_id"),
                F.max("msisdn").alias("msisdn"),
            )
            .fillna({"msisdn": msisdn})
        )
        account = build_accounts(
            subscriber, tx.read(ENROLMENTS).filter(matches_msisdn), tx.read(TARIFFS)
        )
        no_subscriber_reason = F.when(F.col("subscriber_id").isNull(), "NO_SUBSCRIBER")
        account = account.withColumn(
            "reason", F.coalesce(no_subscriber_reason, "reason")
        )
        return _issue_invoices(
            tx, rate(account, read_usage(tx, period).filter(matches_msisdn), period)
        )


def count_invoices_per_subscriber(
    invoices: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Count invoices per subscriber for exactly this period, omitting subscribers with none."""
    period_invoices = invoices.filter(period.is_invoice_period())
    return period_invoices.groupBy("subscriber_id").agg(
        F.count("*").alias("period_invoices")
    )


def _issue_invoices(tx: Transaction, drafts: DataFrame) -> DataFrame:
    draft_columns = [name for name in BILL_COLUMNS if name != "invoice_id"]
    drafts = tx.number(
        INVOICES, drafts.select(*draft_columns, "subscriber_msisdn", "reason")
    )
    bills = filter_billable(drafts).withColumns(
        {"generated_date": tx.now, "created_by": F.lit("SYSTEM")}
    )
    errors = drafts.filter(F.col("reason").isNotNull()).select(
        F.lit("billing").alias("process"),
        F.lit(TABLE_LABELS[INVOICES]).alias("affected_table"),
        "reason",
        describe_rule(F.col("reason"), UNBILLABLE_REASONS).alias("error_message"),
        F.concat_ws(
            ",", "subscriber_msisdn", "billing_period_start", "billing_period_end"
        ).alias("raw_record"),
    )
    run_in_parallel(
        tx.spark,
        partial(tx.append, INVOICES, bills),
        partial(record_history, tx, INVOICES, bills, INSERT),
        partial(send_notices, tx, build_bill_alerts(bills)),
        partial(tx.append, ERROR_LOG, errors),
    )
    return bills.select(BILL_COLUMNS)
