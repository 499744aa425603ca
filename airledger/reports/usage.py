"""Reports on network usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import date_of, start_of_day, month_label, month_start
from airledger.functions.money import ratio
from airledger.functions.rating import USAGE, usage_totals
from airledger.operators.intervals import (
    Interval,
    in_segment,
    split_intervals_by_month,
    collect_distinct_months,
    segments,
)


def aggregate_monthly_usage(cdrs: DataFrame) -> DataFrame:
    """Aggregate usage per MSISDN and ``month`` (the first day of the month)."""
    month = month_start("call_start_time").alias("month")
    return cdrs.groupBy("subscriber_msisdn", month).agg(
        F.count("*").alias("records"), *usage_totals()
    )


def compute_subscriber_trend(cdrs: DataFrame) -> DataFrame:
    """Compute monthly usage per MSISDN, with month-over-month changes.

    Months without usage are zero-filled through the latest month in ``cdrs``.
    """
    by_month = Window.partitionBy("subscriber_msisdn").orderBy("month")
    end_exclusive = cdrs.agg(
        F.add_months(month_start(F.max("call_start_time")), 1)
    ).scalar()
    months_to_next = F.months_between(
        F.coalesce("next_used", end_exclusive), "month"
    ).cast("int")
    is_gap_month = F.col("offset") > 0
    return (
        aggregate_monthly_usage(cdrs)
        .withColumn("next_used", F.lead("month").over(by_month))
        .withColumn("offsets", F.sequence(F.lit(0), months_to_next - 1))
        .withColumn("offset", F.explode("offsets"))
        .withColumn("month", F.add_months("month", "offset"))
        .withColumns(
            {name: F.when(is_gap_month, 0).otherwise(F.col(name)) for name in USAGE}
        )
        .select(
            "subscriber_msisdn",
            "month",
            *USAGE,
            *[
                (F.col(name) - F.lag(name).over(by_month)).alias(f"{service}_change")
                for name, service in zip(USAGE, ("voice", "data", "sms"))
            ],
        )
        .withColumn("month", month_label("month"))
    )


def aggregate_usage_by_effective_plan(
    cdrs: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Aggregate usage per MSISDN, ``month`` and the plan effective on each CDR's date.

    Overlapping enrolments are resolved by latest start date, then highest id. Usage on days with
    no enrolment gets a null plan. CDRs are pre-aggregated per day before the join to plans.
    """
    precedence = F.struct("plan_start_date", "subscriber_plan_id", "plan_id")
    monthly_intervals = split_intervals_by_month(
        enrolments,
        "subscriber_msisdn",
        Interval.of_days("plan_start_date", "plan_end_date"),
        collect_distinct_months(cdrs, "call_start_time"),
        [F.max(precedence).alias("best")],
    )
    plan_segments = segments(monthly_intervals).select(
        F.col("subscriber_msisdn").alias("enrolled"),
        F.col("month").alias("plan_month"),
        "since",
        "until",
        F.array_max("summaries.best")["plan_id"].alias("plan_id"),
    )
    join_conditions = [
        F.col("subscriber_msisdn") == F.col("enrolled"),
        F.col("month") == F.col("plan_month"),
        in_segment(start_of_day("usage_date")),
    ]
    return (
        cdrs.groupBy(
            "subscriber_msisdn", date_of("call_start_time").alias("usage_date")
        )
        .agg(F.count("*").alias("records"), *usage_totals())
        .withColumn("month", month_start("usage_date"))
        .join(plan_segments, join_conditions, "left")
        .groupBy("subscriber_msisdn", "month", "plan_id")
        .agg(*[F.sum(name).alias(name) for name in ("records", *USAGE)])
    )


def compute_plan_trend(cdrs: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Compute monthly usage per effective plan.

    ``growth`` is the ratio of the record count to that of the previous month.
    """
    by_month = Window.partitionBy("plan_id").orderBy("month")
    is_consecutive = F.lag("month").over(by_month) == F.add_months("month", -1)
    growth = F.when(
        is_consecutive, ratio(F.col("records"), F.lag("records").over(by_month))
    )
    return (
        aggregate_usage_by_effective_plan(cdrs, enrolments)
        .groupBy("plan_id", "month")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("subscribers"),
            *[F.sum(name).alias(name) for name in USAGE],
        )
        .withColumn("growth", growth)
        .withColumn("month", month_label("month"))
    )
