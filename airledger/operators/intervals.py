"""Point-in-interval lookups and interval merging without a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import MAX_DATE, day, days, start_of_day, month_start
from airledger.operators.running import preceding_rows_window


class Interval(NamedTuple):
    """A half-open time interval ``[since, until)``."""

    since: Column
    until: Column

    @classmethod
    def of_days(cls, start_col: str, end_col: str) -> Interval:
        """Build an interval from two inclusive date columns. A null end date means open-ended."""
        return cls(
            start_of_day(start_col),
            start_of_day(F.date_add(F.coalesce(end_col, day(MAX_DATE)), 1)),
        )

    def months_among(self, months: list[date]) -> Column:
        """Return the ``months`` that overlap this interval."""
        first_month = month_start(self.since)
        return F.filter(
            days(months),
            lambda month: (month >= first_month) & (start_of_day(month) < self.until),
        )

    def summaries_met(self) -> Column:
        """Return the summaries of the ``pieces`` that overlap this interval."""
        return F.filter(
            "pieces",
            lambda piece: (piece["since"] < self.until) & (piece["until"] > self.since),
        )["summary"]


def collect_distinct_months(df: DataFrame, time_col: str) -> list[date]:
    """Collect the first day of each distinct month in a column; the calendar bounds the count."""
    return sorted(
        row[0] for row in df.select(month_start(time_col)).distinct().collect()
    )


def split_intervals_by_month(
    df: DataFrame,
    key: str,
    interval: Interval,
    months: list[date],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per key and ``month``, with the intervals that overlap it as ``pieces``.

    Intervals are clipped to the month. Those with identical bounds are grouped into one struct of
    ``since``, ``until`` and ``summary``, which holds the ``aggregates`` over their rows. Intervals
    built from two dates produce at most 496 pieces per month, regardless of a key's row count.
    """
    return (
        df.withColumn("month", F.explode(interval.months_among(months)))
        .groupBy(
            key,
            "month",
            F.greatest(interval.since, start_of_day("month")).alias("since"),
            F.least(interval.until, start_of_day(F.add_months("month", 1))).alias(
                "until"
            ),
        )
        .agg(F.struct(*aggregates).alias("summary"))
        .groupBy(key, "month")
        .agg(F.collect_list(F.struct("since", "until", "summary")).alias("pieces"))
    )


def segments(monthly_intervals: DataFrame) -> DataFrame:
    """Split ``split_intervals_by_month`` output at every boundary into non-overlapping segments.

    Each row has ``since``, ``until`` and the ``summaries`` of the pieces that cover it. A
    point-in-interval lookup then becomes an equi-join on key and month with at most one match.
    """
    boundaries = F.sort_array(F.array_union("pieces.since", "pieces.until"))
    return (
        monthly_intervals.withColumn("cuts", boundaries)
        .select("*", F.posexplode("cuts").alias("place", "since"))
        .withColumn("until", F.get("cuts", F.col("place") + 1))
        .withColumn(
            "summaries", Interval(F.col("since"), F.col("until")).summaries_met()
        )
        .filter(F.size("summaries") > 0)
        .drop("pieces", "cuts", "place")
    )


def in_segment(timestamp: Column) -> Column:
    return (timestamp >= F.col("since")) & (timestamp < F.col("until"))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Uses a window partitioned by key, so callers should pre-aggregate to a bounded number of rows.
    """
    order_cols = [start_col, end_col]
    merge_cutoff = (
        F.max(end_col).over(preceding_rows_window(keys, order_cols)) + max_gap
    )
    group_id = F.count_if("_opens").over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        intervals.withColumn("_opens", F.col(start_col) > merge_cutoff)
        .withColumn("_run", group_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .drop("_run")
    )
