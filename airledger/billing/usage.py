"""Billing periods, usage aggregation and rating."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import (
    day,
    start_of_day,
    moment,
    month_bounds,
    month_labels,
)
from airledger.functions.money import zero_if_null
from airledger.functions.rating import usage_charge, usage_totals
from airledger.sources.tables import CDRS
from airledger.sources.warehouse import Snapshot

PAYMENT_TERM_DAYS = 14


@dataclass(frozen=True)
class BillingPeriod:
    """The date range covered by an invoice.

    Usage is billed from 00:00 on ``start`` to 00:00 on ``end``, inclusive. The rest of the last
    day is not billed unless ``whole_last_day`` is set.
    """

    start: date
    end: date
    whole_last_day: bool = False

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a billing period must end after it starts: {self.start}, {self.end}"
            )

    @classmethod
    def month_of(
        cls, reference_date: date, whole_last_day: bool = False
    ) -> BillingPeriod:
        return cls(*month_bounds(reference_date), whole_last_day)

    def holds_record(self) -> Column:
        call_start = F.col("call_start_time")
        if self.whole_last_day:
            return (call_start >= moment(self.start)) & (
                call_start < moment(self.end + timedelta(days=1))
            )
        return call_start.between(moment(self.start), moment(self.end))

    def is_invoice_period(self) -> Column:
        same_start = F.col("billing_period_start") == day(self.start)
        return same_start & (F.col("billing_period_end") == day(self.end))


def in_standard_billing_period() -> Column:
    """Check whether a CDR falls within the standard billing period of the month it starts in."""
    call_start = F.col("call_start_time")
    return call_start <= start_of_day(F.last_day(call_start.cast("date")))


def read_usage(snapshot: Snapshot, period: BillingPeriod) -> DataFrame:
    """Read the CDRs for a billing period, pruning the partitions of other months."""
    return snapshot.read(CDRS, month_labels(period.start, period.end)).filter(
        period.holds_record()
    )


def aggregate_usage_per_number(
    cdrs: DataFrame, period: BillingPeriod, *extra_aggs: Column
) -> DataFrame:
    """Aggregate a period's inbound and outbound usage per MSISDN, plus any ``extra_aggs``."""
    return (
        cdrs.filter(period.holds_record())
        .groupBy("subscriber_msisdn")
        .agg(*usage_totals(), F.count("*").alias("usage_records"), *extra_aggs)
    )


def with_usage(
    subscribers: DataFrame, cdrs: DataFrame, period: BillingPeriod, *extra_aggs: Column
) -> DataFrame:
    """Left-join ``aggregate_usage_per_number`` onto one row per MSISDN, defaulting usage to 0."""
    usage = aggregate_usage_per_number(cdrs, period, *extra_aggs)
    joined = subscribers.join(usage, "subscriber_msisdn", "left")
    return joined.withColumns({name: zero_if_null(name) for name in usage.columns[1:]})


def rate(
    accounts: DataFrame, cdrs: DataFrame, period: BillingPeriod, *extra_aggs: Column
) -> DataFrame:
    """Build a draft invoice for each account. Drafts with a non-null ``reason`` cannot be issued.

    Only usage is charged; the monthly fee and allowances are ignored.
    """
    amount = F.col("total_amount_due")
    invoice_columns = {
        "billing_period_start": day(period.start),
        "billing_period_end": day(period.end),
        "total_amount_due": usage_charge(),
        "due_date": day(period.end + timedelta(days=PAYMENT_TERM_DAYS)),
        "status": F.lit("UNPAID"),
    }
    return (
        with_usage(accounts, cdrs, period, *extra_aggs)
        .withColumns(invoice_columns)
        .withColumn(
            "reason", F.coalesce("reason", F.when(amount.isNull(), "AMOUNT_TOO_LARGE"))
        )
    )
