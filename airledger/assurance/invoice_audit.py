"""Audit invoices for payment status mismatches and overlapping billing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.ledger import with_billed_amounts
from airledger.functions.rules import all_matching_rules
from airledger.operators.intervals import (
    Interval,
    split_intervals_by_month,
    collect_distinct_months,
)
from airledger.operators.skew import lookup

_START = "billing_period_start"
_END = "billing_period_end"
_PERIOD_KEYS = ["subscriber_id", _START, _END]


def invoice_findings(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per invoice and failed audit check."""
    status = F.col("status")
    balance = F.col("total_amount_due")
    paid = F.col("paid")
    audit_rules = {
        "NO_STATUS": status.isNull(),
        "PAID_WITH_BALANCE": (status == "PAID") & (balance > 0),
        "SETTLED_NOT_PAID": (status != "PAID") & (balance == 0) & (paid > 0),
        "UNPAID_WITH_PAYMENTS": (status == "UNPAID") & (paid > 0),
        "PARTIAL_WITHOUT_PAYMENTS": (status == "PARTIALLY_PAID") & (paid == 0),
        "BILLED_TWICE": F.col("first_invoice_id") < F.col("invoice_id"),
    }
    audited_invoices = invoices.select(
        "invoice_id", *_PERIOD_KEYS, "status", "total_amount_due"
    )
    other_invoice_id = F.when(
        F.col("finding") == "BILLED_TWICE", F.col("first_invoice_id")
    )
    return (
        with_billed_amounts(
            lookup(
                audited_invoices,
                _find_first_overlapping_invoice(invoices),
                _PERIOD_KEYS,
            ),
            payments,
        )
        .withColumn("finding", F.explode(all_matching_rules(audit_rules)))
        .select(
            "invoice_id",
            "finding",
            balance,
            paid,
            other_invoice_id.alias("other_invoice_id"),
        )
    )


def _find_first_overlapping_invoice(invoices: DataFrame) -> DataFrame:
    """Return the lowest overlapping invoice ID for each subscriber and billing period.

    Two overlapping periods both contain the later start date, so only months in which a period
    starts are searched.
    """
    months = collect_distinct_months(invoices, _START)
    period = Interval.of_days(_START, _END)
    min_invoice_id = F.min("invoice_id").alias("invoice_id")
    monthly_intervals = split_intervals_by_month(
        invoices, "subscriber_id", period, months, [min_invoice_id]
    )
    return (
        invoices.select(_PERIOD_KEYS)
        .distinct()
        .withColumn("month", F.explode(period.months_among(months)))
        .join(monthly_intervals, ["subscriber_id", "month"])
        .groupBy(_PERIOD_KEYS)
        .agg(
            F.min(F.array_min(period.summaries_met()["invoice_id"])).alias(
                "first_invoice_id"
            )
        )
    )
