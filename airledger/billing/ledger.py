"""Derive billed and paid amounts, since an invoice stores only its outstanding balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.payments import status_after_payment
from airledger.functions.calendar import start_of_day
from airledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE, as_total, total
from airledger.merging.history import INSERT, UPDATE
from airledger.operators.running import with_preceding_aggregates
from airledger.operators.skew import lookup, materialize_if_large
from airledger.sources.tables import INVOICE_DETAILS


def is_open() -> Column:
    """Check whether an invoice has an outstanding balance and is not marked as paid."""
    return (F.col("total_amount_due") > 0) & ~F.col("status").eqNullSafe("PAID")


def compute_subscriber_debt(invoices: DataFrame) -> DataFrame:
    """Return the total ``debt`` of each subscriber with an open invoice."""
    open_invoices = invoices.filter(is_open())
    return open_invoices.groupBy("subscriber_id").agg(
        total("total_amount_due").alias("debt")
    )


def with_billed_amounts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid`` (total payments) and ``billed`` (payments plus balance) to each invoice."""
    payment_totals = payments.groupBy("invoice_id").agg(
        F.sum("payment_amount").alias("paid")
    )
    return (
        invoices.join(payment_totals, "invoice_id", "left")
        .withColumn("paid", as_total("paid"))
        .withColumn("billed", as_total(F.col("total_amount_due") + F.col("paid")))
    )


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Return the total ``paid_amount`` per invoice and ``paid_on`` date.

    This yields few rows even for an invoice with many payments.
    """
    paid_on = F.col("payment_date").cast("date").alias("paid_on")
    return payments.groupBy("invoice_id", paid_on).agg(
        total("payment_amount").alias("paid_amount")
    )


def build_invoice_versions(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Rebuild each invoice as issued (``version`` 0) and after each payment, in posting order."""
    issued_invoices = with_billed_amounts(invoices, payments).select(
        "invoice_id", *INVOICE_DETAILS, "billed", "created_at"
    )
    running_payments = with_preceding_aggregates(
        payments.select("invoice_id", "payment_id", "payment_amount", "created_at"),
        ["invoice_id"],
        ["payment_id"],
        sums={"earlier": F.lit(1), "paid_earlier": F.col("payment_amount")},
    )
    balance = F.col("billed") - F.col("paid_earlier") - F.col("payment_amount")
    initial_versions = issued_invoices.withColumns(
        {
            "version": F.lit(0),
            "change_type": F.lit(INSERT),
            "payment_id": F.lit(None).cast("bigint"),
            "total_amount_due": F.col("billed").cast(AMOUNT_TYPE),
            "status": F.lit("UNPAID"),
        }
    )
    updated_versions = lookup(
        running_payments, issued_invoices.drop("created_at"), ["invoice_id"], "inner"
    ).withColumns(
        {
            "version": (F.col("earlier") + 1).cast("int"),
            "change_type": F.lit(UPDATE),
            "total_amount_due": balance.cast(AMOUNT_TYPE),
            "status": status_after_payment(balance),
        }
    )
    versions = initial_versions.union(
        updated_versions.select(initial_versions.columns)
    ).drop("billed")
    return versions.withColumnRenamed("created_at", "change_timestamp")


def build_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each subscriber's invoices and payments in time order, with a running balance.

    Invoices are dated at the end of their billing period and sort before payments with the same
    timestamp. Payments with a null date sort last.
    """
    invoice_entries = with_billed_amounts(invoices, payments).select(
        "subscriber_id",
        F.lit("INVOICE").alias("entry_type"),
        F.col("invoice_id").alias("entry_id"),
        start_of_day("billing_period_end").alias("entry_time"),
        F.col("billed").alias("amount"),
    )
    payment_entries = lookup(
        payments.select("invoice_id", "payment_id", "payment_date", "payment_amount"),
        invoices.select("invoice_id", "subscriber_id"),
        ["invoice_id"],
        "inner",
    ).select(
        "subscriber_id",
        F.lit("PAYMENT"),
        "payment_id",
        "payment_date",
        -F.col("payment_amount"),
    )
    entries = with_preceding_aggregates(
        materialize_if_large(invoice_entries.union(payment_entries)).withColumn(
            "undated", F.col("entry_time").isNull()
        ),
        ["subscriber_id"],
        ["undated", "entry_time", "entry_type", "entry_id"],
        sums={"earlier": F.lit(1), "carried": F.col("amount")},
    )
    return entries.select(
        "subscriber_id",
        (F.col("earlier") + 1).cast("int").alias("line_no"),
        *invoice_entries.columns[1:],
        (F.col("carried") + F.col("amount")).cast(TOTAL_TYPE).alias("balance"),
    )
