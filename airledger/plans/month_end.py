"""Month-end pipeline: load feed files, issue invoices and post payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.invoicing import bill_month
from airledger.billing.payments import ACCEPTED, book_payments
from airledger.functions.money import as_total
from airledger.plans.daily_load import DailyLoad
from airledger.sources.inbox import Inbox
from airledger.sources.tables import INVOICES, SUBSCRIBERS
from airledger.sources.warehouse import Warehouse


def run_month_end(
    warehouse: Warehouse,
    inbox: Inbox,
    billing_date: date,
    payment_requests: DataFrame,
    skip_invoiced: bool = False,
) -> DataFrame:
    """Load pending files, bill the month, post payments and return each subscriber's balance.

    The payment requests predate this run, so they are never applied to an invoice that it issues,
    even if the invoice ID happens to match.
    """
    DailyLoad(warehouse, inbox).run()
    existing_invoices_df = warehouse.read(INVOICES)
    new_invoices_df = bill_month(warehouse, billing_date, skip_invoiced)
    outcomes_df = book_payments(warehouse, payment_requests, existing_invoices_df)

    billed_df = new_invoices_df.select(
        "subscriber_id", F.col("total_amount_due").alias("bill_amount")
    )
    paid_df = (
        outcomes_df.filter(F.col("outcome") == ACCEPTED)
        .groupBy(F.col("invoice.subscriber_id").alias("subscriber_id"))
        .agg(F.sum("payment_amount").alias("paid_amount"))
    )
    balances_df = (
        warehouse.read(INVOICES)
        .groupBy("subscriber_id")
        .agg(F.sum("total_amount_due").alias("open_balance"))
    )
    return (
        warehouse.read(SUBSCRIBERS)
        .join(billed_df, "subscriber_id", "left")
        .join(paid_df, "subscriber_id", "left")
        .join(balances_df, "subscriber_id", "left")
        .withColumns({name: as_total(name) for name in ("paid_amount", "open_balance")})
        .select("msisdn", "status", "bill_amount", "paid_amount", "open_balance")
    )
