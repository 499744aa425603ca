"""Resolve each MSISDN's billing plan and identify unbillable accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import day
from airledger.functions.money import zero_if_null
from airledger.functions.rating import RATE_COLUMNS, has_all_rates
from airledger.functions.rules import first_matching_rule
from airledger.operators.skew import lookup
from airledger.sources.tables import ALLOWANCES

UNBILLABLE_REASONS = {
    "NO_SUBSCRIBER": "No subscriber has this number.",
    "NO_PLAN": "The number has no enrolment.",
    "TIED_PLANS": "Several enrolments of the number rank first.",
    "NO_TARIFF": "The number's plan is not in the price list.",
    "NULL_RATE": "The number's tariff lacks a rate.",
    "AMOUNT_TOO_LARGE": "The bill is too large for an invoice.",
}


def is_active() -> Column:
    return F.col("status") == "ACTIVE"


def date_range_contains(start_column: str, end_column: str, as_of: date) -> Column:
    """Check whether a date range contains ``as_of``. The end is inclusive; null is open-ended."""
    return (F.col(start_column) <= day(as_of)) & (
        F.col(end_column).isNull() | (F.col(end_column) >= day(as_of))
    )


def select_billing_plans(enrolments: DataFrame) -> DataFrame:
    """Select each MSISDN's top-ranked enrolment by latest start, then earliest end (nulls last).

    The enrolment need not be in effect. ``first_ranked`` counts the rows at the top rank, and
    ``plan_id`` is null on a tie, even if all tied rows have the same plan.
    """
    end_date = F.col("plan_end_date")
    sort_key = F.struct("plan_start_date", end_date.isNotNull(), -F.unix_date(end_date))
    untied_plan_id = F.when(F.count("*") == 1, F.min("plan_id"))
    plan_struct = F.struct(
        "plan_id", "plan_start_date", "plan_end_date", "first_ranked"
    )
    return (
        enrolments.groupBy("subscriber_msisdn", "plan_start_date", "plan_end_date")
        .agg(untied_plan_id.alias("plan_id"), F.count("*").alias("first_ranked"))
        .groupBy("subscriber_msisdn")
        .agg(F.max_by(plan_struct, sort_key).alias("first"))
        .select("subscriber_msisdn", "first.*")
    )


def get_plan_states(
    enrolments: DataFrame, tariffs: DataFrame, as_of: date
) -> DataFrame:
    """Return billing plans with their enrolment state and tariff validity on ``as_of``."""
    tariff_validity = tariffs.select(
        "plan_id",
        date_range_contains("valid_from", "valid_to", as_of).alias("tariff_valid"),
    )
    state = first_matching_rule(
        {
            "FUTURE": F.col("plan_start_date") > day(as_of),
            "LAPSED": F.col("plan_end_date") < day(as_of),
        },
        "IN_FORCE",
    )
    return lookup(
        select_billing_plans(enrolments).withColumn("state", state),
        tariff_validity,
        ["plan_id"],
    )


def get_priced_plans(enrolments: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Join billing plans to their tariff prices, setting ``reason`` for unbillable plans."""
    prices = tariffs.select(
        "plan_id",
        "monthly_fee",
        *RATE_COLUMNS,
        *ALLOWANCES,
        F.lit(True).alias("_listed"),
    )
    reason = first_matching_rule(
        {
            "TIED_PLANS": F.col("first_ranked") > 1,
            "NO_TARIFF": F.col("_listed").isNull(),
            "NULL_RATE": ~has_all_rates(),
        }
    )
    plans = select_billing_plans(enrolments).drop("plan_start_date", "plan_end_date")
    return (
        lookup(plans, prices, ["plan_id"]).withColumn("reason", reason).drop("_listed")
    )


def build_accounts(
    subscribers: DataFrame, enrolments: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return one row per subscriber with their priced plan; ``reason`` is null if billable."""
    has_no_plan = F.col("first_ranked").isNull()
    return (
        subscribers.select("subscriber_id", F.col("msisdn").alias("subscriber_msisdn"))
        .join(get_priced_plans(enrolments, tariffs), "subscriber_msisdn", "left")
        .withColumn("reason", F.when(has_no_plan, "NO_PLAN").otherwise(F.col("reason")))
        .withColumn("first_ranked", zero_if_null("first_ranked"))
    )


def get_active_accounts(
    subscribers: DataFrame, enrolments: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return the accounts of active subscribers, which the monthly billing run covers."""
    return build_accounts(subscribers.filter(is_active()), enrolments, tariffs)


def filter_billable(df: DataFrame) -> DataFrame:
    """Filter accounts, plans or bills to billable rows (those with a null ``reason``)."""
    return df.filter(F.col("reason").isNull())
