"""Detect revenue leakage by reconciling billing with usage.

The ``accounts`` arguments are expected to contain active subscribers only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.billing.accounts import get_active_accounts, filter_billable
from airledger.billing.ledger import with_billed_amounts
from airledger.billing.usage import BillingPeriod, in_standard_billing_period, rate
from airledger.functions.calendar import days, month_label, month_start
from airledger.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    as_total,
    zero_if_null,
    total,
)
from airledger.functions.rating import USAGE, usage_charge, usage_totals
from airledger.functions.rules import first_matching_rule
from airledger.operators.intervals import collect_distinct_months
from airledger.reports.usage import aggregate_monthly_usage
from airledger.sources import tables
from airledger.sources.tables import CALL_TYPES, PartitionSpec, Table
from airledger.sources.warehouse import Warehouse

RATED_MONTHS = Table(
    "rated_months",
    {
        "subscriber_id": "bigint",
        "billing_period_start": "date",
        "plan_id": "bigint",
        "rated_amount": AMOUNT_TYPE,
        "invoiced_amount": TOTAL_TYPE,
        "difference": TOTAL_TYPE,
    },
    split_by={"billing_month": PartitionSpec("billing_period_start")},
)

# Flag a bill if it differs from the network cost by more than both this tolerance and half the
# larger of the two amounts.
COST_TOLERANCE = 10


def backfill(warehouse: Warehouse, months: Sequence[str] | None = None) -> DataFrame:
    """Write ``rerate_months`` for all usage, or overwrite only the given ``yyyy-MM`` partitions."""
    with warehouse.transaction() as tx:
        accounts = get_active_accounts(
            tx.read(tables.SUBSCRIBERS),
            tx.read(tables.ENROLMENTS),
            tx.read(tables.TARIFFS),
        )
        cdrs = tx.read(tables.CDRS, months)
        invoices = tx.read(tables.INVOICES, months)
        rated_months = rerate_months(accounts, cdrs, invoices, tx.read(tables.PAYMENTS))
        return tx.replace(RATED_MONTHS, rated_months, months)


def rerate_months(
    accounts: DataFrame, cdrs: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Rerate each month of usage at current plans and prices, and compare with invoiced amounts."""
    month = F.col("billing_period_start")
    invoiced_totals = (
        with_billed_amounts(invoices, payments)
        .filter(
            (month == month_start(month))
            & (F.col("billing_period_end") == F.last_day(month))
        )
        .groupBy("subscriber_id", month.alias("month"))
        .agg(total("billed").alias("invoiced_amount"))
    )
    usage = aggregate_monthly_usage(cdrs.filter(in_standard_billing_period()))
    difference = F.col("rated_amount") - zero_if_null("invoiced_amount")
    return (
        filter_billable(accounts)
        .withColumn(
            "month", F.explode(days(collect_distinct_months(cdrs, "call_start_time")))
        )
        .join(usage, ["subscriber_msisdn", "month"], "left")
        .fillna(0, list(USAGE))
        .select(
            "subscriber_id", "month", "plan_id", usage_charge().alias("rated_amount")
        )
        .join(invoiced_totals, ["subscriber_id", "month"], "left")
        .withColumn("difference", difference.cast(TOTAL_TYPE))
        .withColumnRenamed("month", "billing_period_start")
    )


def summarise_usage_by_cause(accounts: DataFrame, cdrs: DataFrame) -> DataFrame:
    """Aggregate CDRs by month and billing exclusion cause (or ``BILLED``), counting each once."""
    call_type = F.col("call_type")
    record_cause = first_matching_rule(
        {
            "LAST_DAY": ~in_standard_billing_period(),
            "NO_TYPE": call_type.isNull() | ~call_type.isin(*CALL_TYPES),
            "NO_DURATION": (call_type != "SMS") & F.col("call_duration_sec").isNull(),
        },
        "BILLED",
    )
    account_cause = first_matching_rule(
        {
            "NOT_ACTIVE": F.col("subscriber_id").isNull(),
            "NOT_BILLABLE": F.col("reason").isNotNull(),
        }
    )
    month = month_start("call_start_time").alias("month")
    return (
        cdrs.groupBy("subscriber_msisdn", month, record_cause.alias("own_cause"))
        .agg(F.count("*").alias("records"), F.sum("call_cost").alias("cost"))
        .join(accounts, "subscriber_msisdn", "left")
        .groupBy("month", F.coalesce(account_cause, "own_cause").alias("cause"))
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("subscriber_msisdn").alias("subscribers"),
            total("cost").alias("network_cost"),
        )
        .withColumn("month", month_label("month"))
    )


def compute_late_adjustments(accounts: DataFrame, cdrs: DataFrame) -> DataFrame:
    """Compute monthly bill adjustments for late-arriving CDRs (loaded after their usage month)."""
    month = month_start("call_start_time")
    is_late = F.coalesce(month_start("created_at") > month, F.lit(False))
    on_time_amount = usage_charge(prefix="on_time_")
    full_amount = usage_charge()
    return (
        cdrs.filter(in_standard_billing_period())
        .groupBy("subscriber_msisdn", month.alias("month"))
        .agg(
            F.count_if(is_late).alias("late_records"),
            *usage_totals(),
            *usage_totals(~is_late, prefix="on_time_"),
        )
        .filter(F.col("late_records") > 0)
        .join(filter_billable(accounts), "subscriber_msisdn")
        .select(
            "subscriber_id",
            month_label("month").alias("month"),
            "late_records",
            on_time_amount.alias("on_time_amount"),
            full_amount.alias("full_amount"),
            (full_amount - on_time_amount).cast(AMOUNT_TYPE).alias("adjustment"),
        )
    )


def reconcile_costs(
    accounts: DataFrame, cdrs: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Compare each bill with the network cost of the same usage and flag large discrepancies."""
    cost_aggregates = [
        F.sum("call_cost").alias("network_cost"),
        F.count_if(F.col("call_cost").isNull()).alias("uncosted_records"),
    ]
    rated_amount = F.col("total_amount_due")
    cost = as_total("network_cost")
    abs_diff = F.abs(rated_amount - cost)
    return filter_billable(rate(accounts, cdrs, period, *cost_aggregates)).select(
        "subscriber_id",
        rated_amount.alias("rated_amount"),
        cost.alias("network_cost"),
        "uncosted_records",
        as_total(rated_amount - cost).alias("margin"),
        (
            (abs_diff > COST_TOLERANCE)
            & (abs_diff * 2 > F.greatest(rated_amount, cost))
        ).alias("flagged"),
    )
