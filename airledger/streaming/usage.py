"""Streaming usage aggregations: hourly totals, running charges and data sessions.

Records can arrive weeks late and must still be billed, so no watermark may drop them. Totals live
in streaming aggregation state, with one row per hour and call type, or per subscriber and month.
Sessions grow with record volume, so they are stored in a table that each batch prunes by day.
Each batch writes only the changed rows, as revisions that are later merged by compaction.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airledger.billing.accounts import filter_billable, get_priced_plans
from airledger.functions.calendar import floor_time, minute_interval
from airledger.functions.messages import spending_message
from airledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total, integer_sum
from airledger.functions.rating import usage_charge
from airledger.operators.intervals import merge_intervals
from airledger.operators.parallel import run_in_parallel
from airledger.operators.skew import lookup, build_pruning_filter
from airledger.reports.usage import aggregate_monthly_usage
from airledger.sources.scratch import materialize, materialize_with_metric
from airledger.sources.tables import ENROLMENTS, TARIFFS, PartitionSpec, Table
from airledger.sources.warehouse import Transaction, Warehouse
from airledger.streaming.alerts import raise_once
from airledger.streaming.sink import build_checkpointed_writer, build_warehouse_writer

LATENESS_THRESHOLD_MINUTES = 48 * 60
SPENDING_LIMIT = Decimal("200.00")
SESSION_GAP_MINUTES = 30

HOURLY_USAGE = Table(
    "hourly_usage",
    {
        "hour_start": "timestamp_ntz",
        "call_type": "string",
        "records": "bigint",
        "total_secs": "bigint",
        "total_cost": TOTAL_TYPE,
        "late_records": "bigint",
    },
)
RUNNING_CHARGES = Table(
    "running_charges",
    {
        "subscriber_msisdn": "string",
        "month": "date",
        "plan_id": "bigint",
        "records": "bigint",
        "charge": AMOUNT_TYPE,
        "over_limit": "boolean",
    },
    split_by={"charge_month": PartitionSpec("month")},
    identified_by=("subscriber_msisdn", "month"),
)
SESSIONS = Table(
    "data_sessions",
    {
        "subscriber_msisdn": "string",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
        "records": "bigint",
        "data_mb": "bigint",
    },
    split_by={"last_day": PartitionSpec("last_start", "day")},
    identified_by=("subscriber_msisdn", "first_start", "last_start"),
)


def is_late() -> Column:
    """Flag records loaded past the lateness threshold. A null load time counts as on time."""
    deadline = F.col("call_start_time") + minute_interval(LATENESS_THRESHOLD_MINUTES)
    return F.coalesce(F.col("created_at") > deadline, F.lit(False))


def total_by_hour(warehouse: Warehouse, cdrs: DataFrame) -> DataStreamWriter:
    """Maintain totals by hour and call type. Late records only count towards ``late_records``."""
    on_time = ~is_late()
    totals = cdrs.groupBy(
        floor_time("call_start_time", 60).alias("hour_start"), "call_type"
    ).agg(
        F.count_if(on_time).alias("records"),
        integer_sum(F.when(on_time, F.col("call_duration_sec"))).alias("total_secs"),
        total(F.when(on_time, F.col("call_cost"))).alias("total_cost"),
        F.count_if(~on_time).alias("late_records"),
    )

    def upsert_totals(tx: Transaction, batch_df: DataFrame) -> None:
        tx.upsert(HOURLY_USAGE, materialize(batch_df), ["hour_start", "call_type"])

    return build_warehouse_writer(
        warehouse, HOURLY_USAGE.name, totals, upsert_totals
    ).outputMode("update")


def write_late_records(
    warehouse: Warehouse, cdrs: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Write late records unchanged to a separate Parquet directory."""
    writer = build_checkpointed_writer(warehouse, "late_usage", cdrs.filter(is_late()))
    return writer.format("parquet").option("path", output_dir)


def track_monthly_charges(
    warehouse: Warehouse, cdrs: DataFrame, limit: Decimal = SPENDING_LIMIT
) -> DataStreamWriter:
    """Maintain each subscriber's month-to-date charge and alert once when it exceeds ``limit``.

    The state holds seconds rather than amounts, so minutes are rounded once per month. Charges
    use the subscriber's billing plan as stored in the warehouse when a record arrives.
    """

    def update_charges(tx: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        msisdns = batch_df.select("subscriber_msisdn").distinct()
        enrolments = tx.read(ENROLMENTS).filter(
            build_pruning_filter(msisdns, "subscriber_msisdn")
        )
        enrolments = lookup(enrolments, msisdns, msisdns.columns, "left_semi")
        plans = filter_billable(get_priced_plans(enrolments, tx.read(TARIFFS)))
        charge_overflowed = F.col("charge").isNull()
        charges = materialize(
            plans.join(batch_df, "subscriber_msisdn")
            .withColumn("charge", usage_charge())
            .withColumn("over_limit", charge_overflowed | (F.col("charge") > limit))
            .select(*RUNNING_CHARGES.columns)
        )
        over_limit_df = charges.filter("over_limit")
        run_in_parallel(
            tx.spark,
            partial(tx.revise, RUNNING_CHARGES, charges),
            partial(
                raise_once,
                tx,
                over_limit_df,
                "Billing alert",
                "month",
                spending_message(F.lit(limit)),
            ),
        )

    writer = build_warehouse_writer(
        warehouse, RUNNING_CHARGES.name, aggregate_monthly_usage(cdrs), update_charges
    )
    return writer.outputMode("update")


def join_sessions(warehouse: Warehouse, cdrs: DataFrame) -> DataStreamWriter:
    """Sessionize data records starting at most 30 minutes apart. Late records can merge sessions.

    A subscriber's records in one 30-minute bucket always share a session, so they are
    pre-aggregated before sorting. This limits even the busiest subscriber to 48 rows per day.
    """
    start = F.col("call_start_time")
    gap = minute_interval(SESSION_GAP_MINUTES)

    def merge_sessions(tx: Transaction, batch_df: DataFrame) -> None:
        intervals = (
            batch_df.filter(F.col("call_type") == "DATA")
            .groupBy("subscriber_msisdn", floor_time(start, SESSION_GAP_MINUTES))
            .agg(
                F.min(start).alias("first_start"),
                F.max(start).alias("last_start"),
                F.count("*").alias("records"),
                integer_sum("call_duration_sec").alias("data_mb"),
            )
            .select(*SESSIONS.columns)
        )
        time_range = F.array(F.min("first_start") - gap, F.max("last_start") + gap)
        intervals, (since, until) = materialize_with_metric(
            intervals, time_range.cast("array<string>")
        )
        if since:
            candidates = materialize(
                _read_candidate_sessions(tx, intervals, since, until)
            )
            bound_cols = ("first_start", "last_start")
            sum_cols = ("records", "data_mb")
            merged = merge_intervals(
                intervals.unionByName(candidates),
                ["subscriber_msisdn"],
                *bound_cols,
                gap,
                sum_cols,
            )
            tx.revise(SESSIONS, merged, instead_of=candidates)

    return build_warehouse_writer(warehouse, SESSIONS.name, cdrs, merge_sessions)


def _read_candidate_sessions(
    tx: Transaction, intervals: DataFrame, since: str, until: str
) -> DataFrame:
    """Read the stored sessions that could merge with each subscriber's ``intervals``.

    All intervals lie between ``since`` and ``until``. A session may end on any later day, so later
    partitions cannot be pruned, but the scan skips files whose sessions all start after ``until``.
    """
    first_start = F.col("first_start")
    last_start = F.col("last_start")
    gap = minute_interval(SESSION_GAP_MINUTES)
    time_ranges = intervals.groupBy("subscriber_msisdn").agg(
        (F.min(first_start) - gap).alias("since"),
        (F.max(last_start) + gap).alias("until"),
    )
    overlaps = (last_start >= F.col("since")) & (first_start <= F.col("until"))

    def filter_candidates(sessions: DataFrame) -> DataFrame:
        started_sessions = sessions.filter(
            first_start <= F.lit(until).cast("timestamp_ntz")
        )
        return lookup(
            started_sessions,
            time_ranges,
            ["subscriber_msisdn"],
            "left_semi",
            also=overlaps,
        )

    partitions = [
        day for day in tx.partitions(SESSIONS) if day >= since.partition(" ")[0]
    ]
    return tx.read(SESSIONS, partitions, filter_candidates)
