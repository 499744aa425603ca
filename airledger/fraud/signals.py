"""Per-MSISDN usage signals that indicate SIM cloning or account takeover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import (
    date_of,
    floor_time,
    minute_interval,
    seconds_between,
)
from airledger.functions.formats import is_foreign
from airledger.functions.money import as_total, zero_if_null, ratio, total, integer_sum
from airledger.operators.running import with_preceding_aggregates
from airledger.operators.skew import materialize_if_large

# A spike is a daily cost of at least SPIKE_MIN_COST and over SPIKE_FACTOR times the lookback mean.
SPIKE_MIN_COST = 50
SPIKE_FACTOR = 10
SPIKE_LOOKBACK_DAYS = 28

# A burst is at least BURST_DESTINATIONS distinct destinations within two consecutive time slots.
BURST_DESTINATIONS = 6
SLOT_MINUTES = 30


def is_outgoing_call() -> Column:
    return (F.col("call_type") == "VOICE") & (F.col("call_direction") == "OUTBOUND")


def detect_overlapping_calls(cdrs: DataFrame) -> DataFrame:
    """Return outgoing calls that start while an earlier call from the same MSISDN is active.

    Records are deduplicated by MSISDN, start time and end time. A sweep line avoids a self-join:
    each call emits +1 at its start and -1 at its end. End events sort first on ties, so
    back-to-back calls do not count as overlapping.
    """
    start = F.col("call_start_time")
    end = F.col("call_end_time")
    delta = F.col("step")
    calls = materialize_if_large(
        cdrs.filter(is_outgoing_call() & (end > start))
        .groupBy("subscriber_msisdn", start, end)
        .agg(F.min("cdr_id").alias("cdr_id"))
    )
    events = calls.withColumn("step", F.explode(F.lit([1, -1])))
    running_counts = with_preceding_aggregates(
        events.withColumn("time", F.when(delta > 0, start).otherwise(end)),
        ["subscriber_msisdn"],
        ["time", "step", "cdr_id"],
        sums={"running_calls": delta},
        maxima={"busy_until": end},
    )
    return running_counts.filter((delta > 0) & (F.col("running_calls") > 0)).select(
        "cdr_id",
        "subscriber_msisdn",
        start,
        "running_calls",
        seconds_between(start, F.least(end, "busy_until")).alias("overlap_secs"),
    )


def detect_spend_spikes(cdrs: DataFrame) -> DataFrame:
    """Return the days on which an MSISDN's cost far exceeds its trailing daily mean.

    Days without usage count as 0. A day is evaluated only if the CDR table covers its full
    lookback window.
    """
    day_cost = F.col("day_cost")
    prior_cost = F.col("prior_cost")
    daily_window = Window.partitionBy("subscriber_msisdn").orderBy("day_number")

    def cumulative_cost_before(days_back: int) -> Column:
        preceding_window = daily_window.rangeBetween(
            Window.unboundedPreceding, -days_back - 1
        )
        return zero_if_null(F.sum(day_cost).over(preceding_window))

    first_eligible_date = F.date_add(
        date_of(F.min("call_start_time")), SPIKE_LOOKBACK_DAYS
    )
    return (
        cdrs.groupBy(
            "subscriber_msisdn", date_of("call_start_time").alias("usage_date")
        )
        .agg(total("call_cost").alias("day_cost"))
        .withColumn("day_number", F.unix_date("usage_date"))
        .withColumn(
            "prior_cost",
            as_total(
                cumulative_cost_before(0) - cumulative_cost_before(SPIKE_LOOKBACK_DAYS)
            ),
        )
        .drop("day_number")
        .filter(
            (day_cost >= SPIKE_MIN_COST)
            & (day_cost * SPIKE_LOOKBACK_DAYS > prior_cost * SPIKE_FACTOR)
        )
        .filter(F.col("usage_date") >= cdrs.agg(first_eligible_date).scalar())
        .withColumn("ratio", ratio(day_cost * SPIKE_LOOKBACK_DAYS, prior_cost))
    )


def count_calls_per_slot(cdrs: DataFrame) -> DataFrame:
    """Count outgoing ``calls`` per MSISDN, destination and half-hour ``slot``."""
    slot = floor_time("call_start_time", SLOT_MINUTES).alias("slot")
    return (
        cdrs.filter(is_outgoing_call() & F.col("destination_number").isNotNull())
        .groupBy("subscriber_msisdn", slot, "destination_number")
        .agg(F.count("*").alias("calls"))
    )


def assign_sliding_windows(slot_counts: DataFrame) -> DataFrame:
    """Explode each row into the two one-hour windows containing its slot, adding ``window_start``."""
    slot = F.col("slot")
    return slot_counts.withColumn(
        "window_start", F.explode(F.array(slot - minute_interval(SLOT_MINUTES), slot))
    )


def detect_bursts(windowed_counts: DataFrame) -> DataFrame:
    """Return windows where an MSISDN called at least ``BURST_DESTINATIONS`` distinct numbers."""
    foreign_calls = F.when(is_foreign(F.col("destination_number")), F.col("calls"))
    return (
        windowed_counts.groupBy("subscriber_msisdn", "window_start")
        .agg(
            F.count_distinct("destination_number").alias("destinations"),
            F.sum("calls").alias("calls"),
            integer_sum(foreign_calls).alias("foreign_calls"),
        )
        .filter(F.col("destinations") >= BURST_DESTINATIONS)
    )
