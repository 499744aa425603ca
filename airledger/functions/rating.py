"""Usage aggregation and rating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.money import AMOUNT_TYPE, integer_sum

USAGE = ("voice_secs", "data_mb", "sms_count")
RATE_COLUMNS = ("call_rate_per_minute", "data_rate_per_mb", "sms_rate_per_message")


def usage_totals(condition: Column | None = None, prefix: str = "") -> list[Column]:
    """Return aggregates for voice seconds, data megabytes and SMS count, each defaulting to 0.

    Data records store their megabytes in the duration column.
    """
    call_type = (
        F.col("call_type")
        if condition is None
        else F.when(condition, F.col("call_type"))
    )
    duration = F.col("call_duration_sec")
    return [
        integer_sum(F.when(call_type == "VOICE", duration)).alias(
            f"{prefix}voice_secs"
        ),
        integer_sum(F.when(call_type == "DATA", duration)).alias(f"{prefix}data_mb"),
        F.count_if(call_type == "SMS").alias(f"{prefix}sms_count"),
    ]


def ceil_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounding up with integer arithmetic."""
    return F.call_function("div", seconds + 59, F.lit(60))


def price(
    minutes: Column, megabytes: Column, sms_count: Column, rates: Column
) -> Column:
    """Compute the total price of the given usage from a ``rates`` struct.

    The result is null if any rate is null or the price overflows the invoice amount type.
    """
    return (
        minutes * rates["call_rate_per_minute"]
        + megabytes * rates["data_rate_per_mb"]
        + sms_count * rates["sms_rate_per_message"]
    ).try_cast(AMOUNT_TYPE)


def usage_charge(rates: Column | None = None, prefix: str = "") -> Column:
    """Compute the charge for a row's usage totals. ``rates`` defaults to the row's rate columns.

    Voice usage is rounded up to minutes once on the total, not per call.
    """
    seconds, megabytes, sms_count = (F.col(prefix + name) for name in USAGE)
    rates = F.struct(*RATE_COLUMNS) if rates is None else rates
    return price(ceil_minutes(seconds), megabytes, sms_count, rates)


def has_all_rates() -> Column:
    has_voice_rate, has_data_rate, has_sms_rate = (
        F.col(name).isNotNull() for name in RATE_COLUMNS
    )
    return has_voice_rate & has_data_rate & has_sms_rate
