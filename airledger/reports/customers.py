"""Reports on subscribers, their plans and the notifications sent to them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.billing.accounts import date_range_contains, is_active
from airledger.functions.calendar import day, in_month, month_label, month_start
from airledger.functions.money import AMOUNT_TYPE, ratio
from airledger.functions.rules import first_matching_rule
from airledger.operators.skew import lookup


def count_active_subscribers(
    subscribers: DataFrame, enrolments: DataFrame, cdrs: DataFrame, as_of: date
) -> DataFrame:
    """Return one row of active subscriber counts: total, with an effective plan, and with usage."""

    def flag_msisdns(df: DataFrame, flag_col: str) -> DataFrame:
        msisdns = df.select(F.col("subscriber_msisdn").alias("msisdn")).distinct()
        return msisdns.withColumn(flag_col, F.lit(True))

    enrolled = enrolments.filter(
        date_range_contains("plan_start_date", "plan_end_date", as_of)
    )
    month_cdrs = cdrs.filter(in_month("call_start_time", as_of))
    return (
        subscribers.filter(is_active())
        .join(flag_msisdns(enrolled, "enrolled"), "msisdn", "left")
        .join(flag_msisdns(month_cdrs, "using"), "msisdn", "left")
        .agg(
            F.count("*").alias("active_subscribers"),
            F.count("enrolled").alias("with_plan"),
            F.count("using").alias("with_usage"),
        )
    )


def find_gaps_and_overlaps(enrolments: DataFrame, as_of: date) -> DataFrame:
    """Find the date ranges through ``as_of`` in which an MSISDN had zero or multiple enrolments.

    Enrolments are first aggregated to one net change per MSISDN and day, so each window partition
    has at most one row per day, regardless of how many enrolments the MSISDN has.
    """
    starts = enrolments.select(
        "subscriber_msisdn",
        F.col("plan_start_date").alias("from_date"),
        F.lit(1).alias("step"),
    )
    ends = enrolments.select(
        "subscriber_msisdn", F.date_add("plan_end_date", 1), F.lit(-1)
    )
    by_date = Window.partitionBy("subscriber_msisdn").orderBy("from_date")
    enrolment_count = F.col("level")
    last_day = F.coalesce(F.date_sub(F.lead("from_date").over(by_date), 1), day(as_of))
    return (
        starts.union(ends)
        .filter(F.col("from_date") <= day(as_of))
        .groupBy("subscriber_msisdn", "from_date")
        .agg(F.sum("step").alias("step"))
        .withColumns({"level": F.sum("step").over(by_date), "to_date": last_day})
        .withColumn(
            "kind",
            first_matching_rule(
                {"GAP": enrolment_count == 0, "OVERLAP": enrolment_count > 1}, "SINGLE"
            ),
        )
        .withColumn("turns", F.col("kind") != F.lag("kind").over(by_date))
        .withColumn("run", F.count_if("turns").over(by_date))
        .filter(F.col("kind") != "SINGLE")
        .groupBy("subscriber_msisdn", "run", "kind")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.max(enrolment_count).cast("int").alias("max_enrolments"),
        )
        .withColumn("days", F.datediff("to_date", "from_date") + 1)
        .select(
            "subscriber_msisdn",
            "from_date",
            "to_date",
            "kind",
            "days",
            "max_enrolments",
        )
    )


def summarize_plan_migrations(enrolments: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Summarize plan migrations per month. The highest enrolment id breaks ties on start date."""
    by_start = Window.partitionBy("subscriber_msisdn").orderBy("plan_start_date")
    days_since_prev = F.datediff(
        "plan_start_date", F.lag("plan_start_date").over(by_start)
    )
    migrations = (
        enrolments.groupBy("subscriber_msisdn", "plan_start_date")
        .agg(F.max_by("plan_id", "subscriber_plan_id").alias("to_plan_id"))
        .withColumns(
            {
                "from_plan_id": F.lag("to_plan_id").over(by_start),
                "days": days_since_prev,
            }
        )
        .filter(F.col("from_plan_id") != F.col("to_plan_id"))
        .groupBy(
            month_start("plan_start_date").alias("month"), "from_plan_id", "to_plan_id"
        )
        .agg(F.count("*").alias("moves"), F.avg("days").alias("avg_days_before"))
    )
    for prefix in ("from", "to"):
        fees = tariffs.select("plan_id", "monthly_fee").toDF(
            f"{prefix}_plan_id", f"{prefix}_fee"
        )
        migrations = lookup(migrations, fees, [f"{prefix}_plan_id"])
    return migrations.select(
        month_label("month").alias("month"),
        "from_plan_id",
        "to_plan_id",
        "moves",
        (F.col("to_fee") - F.col("from_fee")).cast(AMOUNT_TYPE).alias("fee_change"),
        "avg_days_before",
    )


def build_delivery_report(notifications: DataFrame) -> DataFrame:
    """Roll up volumes and failure rates by month, type and channel, labelling subtotals ``ALL``."""
    rollup_cols = ["month", "notification_type", "channel"]
    failed_count = F.count_if(F.col("status") == "FAILED")
    return (
        notifications.withColumn("month", month_label("sent_date"))
        .fillna("UNKNOWN", rollup_cols)
        .rollup(rollup_cols)
        .agg(
            F.count("*").alias("notices"),
            F.count_distinct("subscriber_id").alias("recipients"),
            F.count_if(F.col("status") == "READ").alias("read_count"),
            failed_count.alias("failed_count"),
            ratio(failed_count, F.count("status")).alias("failure_rate"),
        )
        .fillna("ALL", rollup_cols)
    )
