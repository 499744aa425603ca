"""Streaming alerts on usage records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airledger.fraud.signals import (
    SLOT_MINUTES,
    detect_bursts,
    count_calls_per_slot,
    assign_sliding_windows,
)
from airledger.functions.calendar import minute_interval
from airledger.functions.messages import fraud_message
from airledger.operators.parallel import run_in_parallel
from airledger.operators.skew import lookup
from airledger.sources.scratch import materialize
from airledger.sources.tables import PartitionSpec, Table
from airledger.sources.warehouse import Transaction, Warehouse
from airledger.streaming.sink import build_warehouse_writer

USAGE_ALERTS = Table(
    "usage_alerts",
    {
        "subscriber_msisdn": "string",
        "notification_type": "string",
        "period_start": "timestamp_ntz",
        "message": "string",
        "raised_at": "timestamp_ntz",
    },
    stamped=("raised_at",),
    split_by={"period_month": PartitionSpec("period_start")},
)
DIALLED_NUMBERS = Table(
    "dialled_per_slot",
    {
        "subscriber_msisdn": "string",
        "slot": "timestamp_ntz",
        "destination_number": "string",
        "calls": "bigint",
    },
    split_by={"slot_day": PartitionSpec("slot", "day")},
)
CALL_BURSTS = Table(
    "call_bursts",
    {
        "subscriber_msisdn": "string",
        "window_start": "timestamp_ntz",
        "destinations": "bigint",
        "calls": "bigint",
        "foreign_calls": "bigint",
    },
    identified_by=("subscriber_msisdn", "window_start"),
)

_WINDOW_KEY = ["subscriber_msisdn", "window_start"]


def raise_once(
    tx: Transaction, rows: DataFrame, kind: str, period: str, message: Column
) -> None:
    """Append an alert for each row unless one exists for the same MSISDN, type and period.

    ``period`` names the column holding the period start.
    """
    alerts = rows.select(
        "subscriber_msisdn",
        F.lit(kind).alias("notification_type"),
        F.col(period).cast("timestamp_ntz").alias("period_start"),
    )
    existing_alerts = tx.read(
        USAGE_ALERTS, tx.partitions_in(USAGE_ALERTS, alerts)
    ).select(alerts.columns)
    new_alerts = lookup(alerts, existing_alerts, alerts.columns, "left_anti")
    tx.append(USAGE_ALERTS, new_alerts.withColumn("message", message))


def detect_call_bursts(warehouse: Warehouse, cdrs: DataFrame) -> DataStreamWriter:
    """Upsert detected call bursts and raise one fraud alert for each.

    Windows never close, so call counts per destination are stored in a table partitioned by day
    rather than in streaming state. Each micro-batch recomputes only the windows it affects,
    reading only their partitions.
    """
    slot_interval = minute_interval(SLOT_MINUTES)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        new_counts = tx.append(DIALLED_NUMBERS, count_calls_per_slot(batch))
        adjacent_slots = F.explode(
            F.array(F.col("slot") - slot_interval, F.col("slot") + slot_interval)
        ).alias("slot")
        slot_counts = tx.read(
            DIALLED_NUMBERS,
            tx.partitions_in(DIALLED_NUMBERS, new_counts.select(adjacent_slots)),
        )
        affected_windows = (
            assign_sliding_windows(new_counts).select(_WINDOW_KEY).distinct()
        )
        bursts = materialize(
            detect_bursts(
                lookup(
                    assign_sliding_windows(slot_counts),
                    affected_windows,
                    _WINDOW_KEY,
                    "left_semi",
                )
            )
        )
        message = fraud_message(F.lit("many calls in a short time"))
        run_in_parallel(
            tx.spark,
            partial(tx.revise, CALL_BURSTS, bursts),
            partial(raise_once, tx, bursts, "Fraud alert", "window_start", message),
        )

    return build_warehouse_writer(warehouse, CALL_BURSTS.name, cdrs, process_batch)
