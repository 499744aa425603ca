"""Call duration and destination distributions, computed without sorting or shuffling raw CDRs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import month_label, month_start

# Tracking this many destinations keeps the sketch's error per count below 0.022% of all records.
TRACKED_DESTINATIONS = 10_000
_SKETCH_MERGE_GROUPS = 256


def compute_duration_percentiles(
    cdrs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute monthly percentiles of call duration and data volume.

    Durations have at most five digits, so a histogram of the values is as compact as a sketch.
    It is also exact and cheaper to build.
    """
    duration = F.col("call_duration_sec")
    count = F.col("count")
    group_window = Window.partitionBy("month", "call_type")

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to") * 100 >= F.col("records") * percent
        return F.min(F.when(reaches_percentile, duration)).alias(f"p{percent}")

    return (
        cdrs.filter(F.col("call_type").isin("VOICE", "DATA") & duration.isNotNull())
        .groupBy(month_start("call_start_time").alias("month"), "call_type", duration)
        .count()
        .withColumn("up_to", F.sum(count).over(group_window.orderBy(duration)))
        .withColumn("records", F.sum(count).over(group_window))
        .groupBy("month", "call_type", "records")
        .agg(*map(percentile, percentiles), F.max(duration).alias("max_secs"))
        .withColumn("month", month_label("month"))
    )


def estimate_top_destinations(cdrs: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return destinations whose estimated share of outbound records is at least ``min_share``.

    Each task builds a fixed-size frequent-items sketch. The sketches are merged in groups first,
    so that no single task has to read them all.
    """
    is_outbound = (F.col("call_direction") == "OUTBOUND") & F.col(
        "destination_number"
    ).isNotNull()
    max_items = F.lit(TRACKED_DESTINATIONS)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("destination_number"), max_items
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("summary"), max_items)
    counts = F.call_function("approx_top_k_estimate", merged_sketch, max_items)
    return (
        cdrs.filter(is_outbound)
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("summary"), F.count("*").alias("records"))
        # Group by a constant so that empty input yields no group; merging zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(counts.alias("counts"), F.sum("records").alias("total_records"))
        .select(F.inline("counts"), "total_records")
        .toDF("destination_number", "estimated_records", "total_records")
        .filter(F.col("estimated_records") >= F.col("total_records") * min_share)
    )
