"""Approximate distinct counts using HyperLogLog sketches, whose size is bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import date_of
from airledger.functions.money import zero_if_null
from airledger.sources.tables import CDRS, PartitionSpec, Table
from airledger.sources.warehouse import Warehouse

# A sketch has 2 ** 14 buckets: at most 16 KB, for a standard error of 0.8 percent.
HLL_PRECISION = 14

DAILY_ACTIVITY = Table(
    "daily_activity",
    {"usage_date": "date", "records": "bigint", "numbers": "binary"},
    split_by={"usage_month": PartitionSpec("usage_date")},
)


def estimate_daily_reach(cdrs: DataFrame) -> DataFrame:
    """Count records and estimate distinct subscribers and destinations per day and call type."""
    return cdrs.groupBy(
        date_of("call_start_time").alias("usage_date"), "call_type"
    ).agg(
        F.count("*").alias("records"),
        _estimate_cardinality(_build_sketch("subscriber_msisdn")).alias("subscribers"),
        _estimate_cardinality(_build_sketch("destination_number")).alias(
            "destinations"
        ),
    )


def write_daily_sketches(
    warehouse: Warehouse, months: Sequence[str] | None = None
) -> None:
    """Write daily sketches of active MSISDNs for the given ``yyyy-MM`` months (default: all)."""
    with warehouse.transaction() as tx:
        daily_sketches = (
            tx.read(CDRS, months)
            .groupBy(date_of("call_start_time").alias("usage_date"))
            .agg(
                F.count("*").alias("records"),
                _build_sketch("subscriber_msisdn").alias("numbers"),
            )
        )
        tx.replace(DAILY_ACTIVITY, daily_sketches, months)


def estimate_rolling_activity(daily_sketches: DataFrame) -> DataFrame:
    """Estimate trailing 7- and 30-day active MSISDNs for each day, including days without usage."""
    age = F.col("age")
    rolling_metrics = (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("usage_date", age).alias("usage_date"))
        .agg(
            _estimate_union_cardinality(F.when(age < 7, F.col("numbers"))).alias(
                "active_7d"
            ),
            _estimate_union_cardinality(F.col("numbers")).alias("active_30d"),
            F.sum("records").alias("records_30d"),
        )
    )
    date_range = daily_sketches.agg(
        F.sequence(F.min("usage_date"), F.max("usage_date")).alias("days")
    )
    return (
        date_range.select(F.explode("days").alias("usage_date"))
        .join(rolling_metrics, "usage_date", "left")
        .withColumns({name: zero_if_null(name) for name in rolling_metrics.columns[1:]})
    )


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because a string sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def _estimate_union_cardinality(sketches: Column) -> Column:
    return _estimate_cardinality(F.hll_union_agg(sketches))


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
