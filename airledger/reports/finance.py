"""Reports on revenue and debt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.billing.accounts import select_billing_plans
from airledger.billing.ledger import (
    compute_subscriber_debt,
    is_open,
    aggregate_daily_payments,
    with_billed_amounts,
)
from airledger.functions.calendar import day, month_label, month_start
from airledger.functions.money import ratio, total
from airledger.sources.scratch import materialize

COLLECTION_HORIZONS = (7, 14, 30, 60, 90)


def compute_monthly_revenue(payments: DataFrame) -> DataFrame:
    """Sum payments per calendar month. Undated payments are grouped under a null month."""
    return (
        payments.groupBy(month_start("payment_date").alias("month"))
        .agg(total("payment_amount").alias("revenue"), F.count("*").alias("payments"))
        .withColumn("month", month_label("month"))
    )


def summarize_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate billed, collected and outstanding amounts per billing period and status."""
    return (
        with_billed_amounts(invoices, payments)
        .groupBy("billing_period_start", "billing_period_end", "status")
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("subscriber_id").alias("subscribers"),
            total("billed").alias("billed"),
            total("paid").alias("collected"),
            total("total_amount_due").alias("outstanding"),
            F.count_if(F.col("billed") == 0).alias("zero_bills"),
        )
    )


def compute_receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Bucket each subscriber's open balances by days past due."""
    days_past_due = F.datediff(day(as_of), "due_date")
    balance = F.col("total_amount_due")
    buckets = {
        "not_due": days_past_due <= 0,
        "days_1_30": days_past_due.between(1, 30),
        "days_31_60": days_past_due.between(31, 60),
        "days_61_90": days_past_due.between(61, 90),
        "over_90": days_past_due > 90,
    }
    return (
        invoices.filter(is_open())
        .groupBy("subscriber_id")
        .agg(
            F.count("*").alias("open_invoices"),
            *[
                total(F.when(condition, balance)).alias(name)
                for name, condition in buckets.items()
            ],
            total(balance).alias("total_due"),
            F.max(days_past_due).alias("max_age"),
        )
    )


def compute_collection_curve(
    invoices: DataFrame,
    payments: DataFrame,
    horizons: Sequence[int] = COLLECTION_HORIZONS,
) -> DataFrame:
    """Compute cumulative collections per billing month at each horizon (days after period end)."""
    days_to_payment = F.datediff("paid_on", "billing_period_end")
    paid = F.col("paid_amount")
    billed = F.col("billed")
    per_invoice = (
        invoices.join(aggregate_daily_payments(payments), "invoice_id", "left")
        .groupBy("invoice_id", month_start("billing_period_end").alias("billing_month"))
        .agg(
            (F.max("total_amount_due") + total(paid)).alias("billed"),
            *[
                total(F.when(days_to_payment <= n, paid)).alias(f"within_{n}")
                for n in horizons
            ],
        )
    )

    def build_curve_point(days: int) -> Column:
        collected = F.col(f"within_{days}")
        return F.struct(
            F.lit(days).alias("horizon_days"),
            total(billed).alias("billed"),
            total(collected).alias("collected"),
            ratio(total(collected), total(billed)).alias("collected_share"),
            F.count_if((billed > 0) & (collected >= billed)).alias("settled_invoices"),
        )

    curves = per_invoice.groupBy("billing_month").agg(
        F.array(*map(build_curve_point, horizons)).alias("curve")
    )
    return curves.select(
        month_label("billing_month").alias("billing_month"), F.inline("curve")
    )


def find_top_debtors(
    invoices: DataFrame, subscribers: DataFrame, enrolments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` debtors per billing plan, with their share of the plan's total debt.

    Subscribers without exactly one billing plan are grouped under a null plan. Spark applies the
    limit within each input partition before the shuffle, so a popular plan does not cause skew.
    """
    msisdns = subscribers.select(
        "subscriber_id", F.col("msisdn").alias("subscriber_msisdn")
    )
    debtors = materialize(
        compute_subscriber_debt(invoices)
        .join(msisdns, "subscriber_id")
        .join(select_billing_plans(enrolments), "subscriber_msisdn", "left")
        .select("plan_id", "subscriber_id", "debt")
    )
    by_debt = Window.partitionBy("plan_id").orderBy(F.desc("debt"), "subscriber_id")
    plan_totals = debtors.groupBy(F.col("plan_id").alias("plan")).agg(
        F.sum("debt").alias("plan_debt")
    )
    return (
        debtors.withColumn("debt_rank", F.row_number().over(by_debt))
        .filter(F.col("debt_rank") <= top_n)
        .join(plan_totals, F.col("plan_id").eqNullSafe(F.col("plan")))
        .withColumn("plan_share", ratio(F.col("debt"), F.col("plan_debt")))
        .select("plan_id", "debt_rank", "subscriber_id", "debt", "plan_share")
    )
