"""An incrementally refreshed summary table of usage per MSISDN, day and call type."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import MIN_DATE, date_of, moment
from airledger.functions.money import total, integer_sum
from airledger.functions.rules import first_matching_rule
from airledger.sources.tables import CDRS, PartitionSpec, Table
from airledger.sources.warehouse import Snapshot, Warehouse

DAILY_USAGE = Table(
    "daily_usage",
    {
        "subscriber_msisdn": "string",
        "usage_date": "date",
        "call_type": "string",
        "records": "bigint",
        "total_secs": "bigint",
        "total_cost": "decimal(18,2)",
        "first_refresh": "int",
        "last_refresh": "int",
    },
    split_by={"usage_month": PartitionSpec("usage_date")},
)

_INITIAL_WATERMARK = {
    "refreshes": 0,
    "top_id": None,
    "loaded_before": MIN_DATE.isoformat(),
}


def refresh_summary(
    warehouse: Warehouse, loaded_before: datetime | None = None
) -> None:
    """Add unprocessed CDRs to the summary, re-aggregating only the affected days.

    A watermark tracks the load time and highest id processed, so each record is counted once
    across reruns. ``loaded_before`` defers later records to another run; records without a load
    time are never deferred. A record stays counted even if it is deleted later.
    """
    with warehouse.transaction() as tx:
        watermark = tx.progress.get(DAILY_USAGE.name, _INITIAL_WATERMARK)
        unprocessed = tx.read(CDRS).filter(~_is_within_watermark(watermark))
        max_id, max_load_time, usage_dates = unprocessed.agg(
            F.max("cdr_id"),
            F.max("created_at"),
            F.collect_set(date_of("call_start_time")),
        ).first()
        new_watermark = _advance_watermark(
            watermark, max_id, loaded_before or _add_microsecond(max_load_time)
        )
        tx.progress[DAILY_USAGE.name] = new_watermark

        refresh_id = F.lit(new_watermark["refreshes"])
        new_usage = unprocessed.filter(_is_within_watermark(new_watermark)).select(
            "subscriber_msisdn",
            date_of("call_start_time").alias("usage_date"),
            "call_type",
            F.lit(1).alias("records"),
            F.col("call_duration_sec").alias("total_secs"),
            F.col("call_cost").alias("total_cost"),
            refresh_id.alias("first_refresh"),
            refresh_id.alias("last_refresh"),
        )
        if months := {dt.isoformat()[:7] for dt in usage_dates}:
            existing = tx.read(DAILY_USAGE, months)
            is_affected = F.expr(
                PartitionSpec("usage_date", "day").holds(
                    dt.isoformat() for dt in usage_dates
                )
            )
            aggregated = _aggregate_daily_usage(
                existing.filter(is_affected).unionByName(new_usage)
            ).hint("rebalance", "usage_date")
            rows = existing.filter(~is_affected).unionByName(aggregated)
            tx.replace(DAILY_USAGE, rows, months, rebalance=False)


def read_summary(snapshot: Snapshot) -> DataFrame:
    """Return the summary with each row's ``refresh_action`` from the latest refresh."""
    latest_refresh = snapshot.progress.get(DAILY_USAGE.name, _INITIAL_WATERMARK)[
        "refreshes"
    ]
    action = first_matching_rule(
        {
            "INSERTED": F.col("first_refresh") == latest_refresh,
            "UPDATED": F.col("last_refresh") == latest_refresh,
        },
        "KEPT",
    )
    summary = snapshot.read(DAILY_USAGE).withColumn("refresh_action", action)
    return summary.drop("first_refresh", "last_refresh")


def _is_within_watermark(watermark: dict) -> Column:
    """Return a predicate matching the records covered by ``watermark``."""
    if watermark["top_id"] is None:
        return F.lit(False)
    load_time = F.col("created_at")
    within_cutoff = load_time.isNull() | (
        load_time < moment(datetime.fromisoformat(watermark["loaded_before"]))
    )
    return (F.col("cdr_id") <= watermark["top_id"]) & within_cutoff


def _advance_watermark(
    watermark: dict, max_id: int | None, loaded_before: datetime | None
) -> dict:
    previous_cutoff = datetime.fromisoformat(watermark["loaded_before"])
    return {
        "refreshes": watermark["refreshes"] + 1,
        "top_id": max({watermark["top_id"], max_id} - {None}, default=None),
        "loaded_before": max(
            previous_cutoff, loaded_before or previous_cutoff
        ).isoformat(),
    }


def _add_microsecond(timestamp: datetime | None) -> datetime | None:
    return timestamp + timedelta(microseconds=1) if timestamp else None


def _aggregate_daily_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy("subscriber_msisdn", "usage_date", "call_type").agg(
        F.sum("records").alias("records"),
        integer_sum("total_secs").alias("total_secs"),
        total("total_cost").alias("total_cost"),
        F.min("first_refresh").alias("first_refresh"),
        F.max("last_refresh").alias("last_refresh"),
    )
