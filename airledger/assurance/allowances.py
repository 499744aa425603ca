"""Detect when subscribers exceed their plan's monthly allowances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.billing.accounts import get_priced_plans
from airledger.functions.calendar import date_of, month_label, month_start
from airledger.functions.money import zero_if_null
from airledger.operators.running import preceding_rows_window, with_preceding_aggregates
from airledger.operators.skew import lookup, materialize_if_large
from airledger.sources.scratch import materialize
from airledger.sources.tables import CALL_TYPES

_DAILY_USAGE_KEYS = ["subscriber_msisdn", "call_type", "usage_date"]


def find_allowance_breach_records(
    cdrs: DataFrame, enrolments: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return the first CDR that takes usage over the allowance, per MSISDN, month and call type.

    Allowances come from the MSISDN's billing plan, in seconds, megabytes or messages. Daily
    totals identify the breach date first, so only that day's CDRs need to be sorted.
    """
    call_type = F.col("call_type")
    usage = (
        cdrs.filter(call_type.isin(*CALL_TYPES))
        .withColumn("usage_date", date_of("call_start_time"))
        .withColumn(
            "units",
            F.when(call_type == "SMS", 1).otherwise(zero_if_null("call_duration_sec")),
        )
        .filter(F.col("units") > 0)
        .select(*_DAILY_USAGE_KEYS, "call_start_time", "cdr_id", "units")
    )
    breach_days = materialize(
        _find_allowance_breach_days(usage, get_priced_plans(enrolments, tariffs))
    )
    running_usage = with_preceding_aggregates(
        materialize_if_large(lookup(usage, breach_days, _DAILY_USAGE_KEYS, "inner")),
        _DAILY_USAGE_KEYS,
        ["call_start_time", "cdr_id"],
        sums={"used_that_day": F.col("units")},
    )
    return running_usage.filter(
        _crosses_allowance(F.col("used_before") + F.col("used_that_day"))
    ).select(
        "subscriber_msisdn",
        month_label("usage_date").alias("month"),
        "call_type",
        "allowance",
        "cdr_id",
        F.col("call_start_time").alias("exceeded_at"),
        "month_total",
    )


def _find_allowance_breach_days(usage: DataFrame, plans: DataFrame) -> DataFrame:
    call_type = F.col("call_type")
    total_units = F.sum("units")
    allowance = (
        F.when(call_type == "VOICE", F.col("voice_limit_minutes") * 60)
        .when(call_type == "DATA", F.col("data_limit_mb"))
        .otherwise(F.col("sms_limit"))
    )
    partition_keys = ["subscriber_msisdn", "call_type", "month"]
    return (
        usage.groupBy(_DAILY_USAGE_KEYS)
        .agg(total_units.alias("units"))
        .join(plans, "subscriber_msisdn")
        .withColumns({"allowance": allowance, "month": month_start("usage_date")})
        .withColumn(
            "used_before",
            zero_if_null(
                total_units.over(preceding_rows_window(partition_keys, ["usage_date"]))
            ),
        )
        .withColumn("month_total", total_units.over(Window.partitionBy(partition_keys)))
        .filter(_crosses_allowance(F.col("used_before")))
        .select(*_DAILY_USAGE_KEYS, "allowance", "used_before", "month_total")
    )


def _crosses_allowance(prior_usage: Column) -> Column:
    return (prior_usage <= F.col("allowance")) & (
        prior_usage + F.col("units") > F.col("allowance")
    )
