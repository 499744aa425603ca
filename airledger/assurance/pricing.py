"""What-if pricing: rerate usage under alternative billing rules or tariffs."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.accounts import filter_billable, date_range_contains, is_active
from airledger.billing.usage import BillingPeriod, rate, with_usage
from airledger.functions.calendar import month_label
from airledger.functions.money import AMOUNT_TYPE, zero_if_null, total
from airledger.functions.rating import (
    RATE_COLUMNS,
    USAGE,
    has_all_rates,
    price,
    ceil_minutes,
    usage_charge,
)
from airledger.operators.skew import lookup
from airledger.reports.usage import aggregate_usage_by_effective_plan
from airledger.sources.scratch import materialize
from airledger.sources.tables import CALL_TYPES

OFFERS_PER_BLOCK = 1000


def compute_bills_with_allowances(
    accounts: DataFrame, cdrs: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Compute bills as the monthly fee plus overage charges above the plan's allowances."""
    usage_and_limits = {
        "extra_minutes": (ceil_minutes(F.col("voice_secs")), "voice_limit_minutes"),
        "extra_mb": (F.col("data_mb"), "data_limit_mb"),
        "extra_sms": (F.col("sms_count"), "sms_limit"),
    }
    overages = {
        name: F.greatest(usage - zero_if_null(limit_column), F.lit(0))
        for name, (usage, limit_column) in usage_and_limits.items()
    }
    amount = (F.col("monthly_fee") + F.col("usage_charge")).try_cast(AMOUNT_TYPE)
    return (
        with_usage(filter_billable(accounts), cdrs, period)
        .withColumns(overages)
        .withColumn(
            "usage_charge", price(*map(F.col, overages), F.struct(*RATE_COLUMNS))
        )
        .select("subscriber_id", "plan_id", "monthly_fee", *overages, "usage_charge")
        .withColumn("total_amount_due", amount)
    )


def compute_charges_by_effective_plan(
    cdrs: DataFrame, enrolments: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Rate usage on the plan in effect on the usage date, splitting the month on plan changes."""
    usage = aggregate_usage_by_effective_plan(
        cdrs.filter(F.col("call_type").isin(*CALL_TYPES)), enrolments
    )
    return lookup(usage, tariffs.select("plan_id", *RATE_COLUMNS), ["plan_id"]).select(
        "subscriber_msisdn",
        month_label("month").alias("month"),
        "plan_id",
        *USAGE,
        usage_charge().alias("charge"),
    )


def find_cheapest_offers(
    subscribers: DataFrame,
    tariffs: DataFrame,
    cdrs: DataFrame,
    as_of: date,
    offers_per_block: int = OFFERS_PER_BLOCK,
) -> DataFrame:
    """Return the two cheapest available tariffs for each active subscriber's monthly usage.

    To avoid a cross join of subscribers and tariffs, the offers are counted and hashed into blocks
    of roughly ``offers_per_block`` or fewer. Each pass sends one block to the tasks as an array
    and updates a running top two per subscriber.
    """
    offers = tariffs.filter(
        has_all_rates()
        & (F.col("monthly_fee") > 0)
        & date_range_contains("valid_from", "valid_to", as_of)
    )
    offer_count = offers.count()
    block_count = ceil(offer_count / offers_per_block) or 1

    def build_quote(offer: Column) -> Column:
        amount = (offer["monthly_fee"] + usage_charge(offer)).try_cast(AMOUNT_TYPE)
        is_overflow = amount.isNull().alias("too_large")
        return F.struct(
            is_overflow, amount.alias("price"), offer["plan_id"].alias("plan_id")
        )

    def update_best_quotes(df: DataFrame, block_index: int) -> DataFrame:
        block_offers = offers.filter(
            F.pmod(F.xxhash64("plan_id"), F.lit(block_count)) == block_index
        )
        offer_array = block_offers.agg(
            F.collect_list(F.struct("plan_id", "monthly_fee", *RATE_COLUMNS))
        ).scalar()
        quotes = F.transform("offers", build_quote)
        sorted_quotes = F.sort_array(
            F.concat("best", quotes) if block_index else quotes
        )
        return df.withColumn("offers", offer_array).select(
            *base_columns, F.slice(sorted_quotes, 1, 2).alias("best")
        )

    base_columns = ["subscriber_id", *USAGE]
    active_subscribers = subscribers.filter(is_active()).withColumnRenamed(
        "msisdn", "subscriber_msisdn"
    )
    best_quotes = update_best_quotes(
        with_usage(
            active_subscribers, cdrs, BillingPeriod.month_of(as_of, whole_last_day=True)
        ),
        0,
    )
    for block_index in range(1, block_count):
        best_quotes = update_best_quotes(materialize(best_quotes), block_index)
    return best_quotes.filter(F.lit(offer_count > 0)).select(
        "subscriber_id",
        *[
            F.get("best", position)[field].alias(f"{prefix}_{field}")
            for position, prefix in enumerate(("best", "next"))
            for field in ("plan_id", "price")
        ],
    )


def compute_repricing_impact(
    accounts: DataFrame, cdrs: DataFrame, period: BillingPeriod, new_tariffs: DataFrame
) -> DataFrame:
    """Summarise the impact of new rates on a period's bills, per plan.

    Bills are unchanged unless the new tariff has all three rates. A repriced bill that overflows
    the invoice amount type counts as raised, but is excluded from ``new_total`` and
    ``max_increase``.
    """
    complete_tariffs = new_tariffs.dropna(subset=RATE_COLUMNS)
    new_rates = complete_tariffs.select(
        "plan_id", F.struct(*RATE_COLUMNS).alias("new_rates")
    )
    bills = filter_billable(rate(accounts, cdrs, period)).select(
        "plan_id", *USAGE, "total_amount_due"
    )
    old_amount = F.col("total_amount_due")
    new_amount = F.col("repriced")
    rates = F.col("new_rates")
    return (
        lookup(bills, new_rates, ["plan_id"])
        .withColumn(
            "repriced",
            F.when(rates.isNull(), old_amount).otherwise(usage_charge(rates)),
        )
        .groupBy("plan_id")
        .agg(
            F.count("*").alias("bills"),
            total(old_amount).alias("old_total"),
            total(new_amount).alias("new_total"),
            F.count_if(new_amount.isNull() | (new_amount > old_amount)).alias("raised"),
            F.count_if(new_amount < old_amount).alias("lowered"),
            F.max(new_amount - old_amount).cast(AMOUNT_TYPE).alias("max_increase"),
        )
    )
