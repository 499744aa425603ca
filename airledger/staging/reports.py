"""Reports on delivered feed files and their validation outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.money import zero_if_null, ratio
from airledger.functions.rules import first_matching_rule
from airledger.operators.parallel import union_all
from airledger.sources.feeds import Feed
from airledger.staging.screening import STAGED, is_rejected, is_staged


def build_file_inventory(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each file's total, readable and unreadable lines, and source file name mismatches."""
    readable = F.col("_readable")
    source_mismatch = ~F.col("source_file_name").eqNullSafe(F.col("file_name"))
    lines = union_all(
        records.select(
            feed.file_name_column().alias("file_name"),
            F.lit(feed.name).alias("feed"),
            "file_date",
            "source_file_name",
            (~feed.unreadable()).alias("_readable"),
        )
        for feed, records in records_by_feed.items()
    )
    return lines.groupBy("file_name", "feed", "file_date").agg(
        F.count("*").alias("records"),
        F.count_if(readable).alias("readable"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(readable & source_mismatch).alias("other_source"),
    )


def compute_outcome_trend(validated_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count records by feed, date and outcome, alongside the count for the feed's previous date."""
    outcomes = union_all(
        records.select(F.lit(feed.name).alias("feed"), "file_date", "outcome")
        for feed, records in validated_by_feed.items()
    )
    counts_per_file = (
        outcomes.groupBy("feed", "file_date", "outcome")
        .count()
        .groupBy("feed", "file_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("outcome", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("all_records"),
        )
        .withColumn(
            "before",
            F.lag("counts").over(Window.partitionBy("feed").orderBy("file_date")),
        )
    )
    previous_counts = F.col("before")
    outcome_kind = first_matching_rule(
        {STAGED: is_staged(), "REJECTED": is_rejected()}, "DROPPED"
    )
    return counts_per_file.select(
        "*", F.explode("counts").alias("outcome", "records")
    ).select(
        "feed",
        "file_date",
        "outcome",
        outcome_kind.alias("kind"),
        "records",
        ratio(F.col("records"), F.col("all_records")).alias("share"),
        F.when(
            previous_counts.isNotNull(), zero_if_null(previous_counts[F.col("outcome")])
        ).alias("previous_records"),
    )


def summarize_unmatched_usage(
    unmatched_cdrs: DataFrame, subscriber_records: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Aggregate unmatched CDRs by date and MSISDN, with the reason the MSISDN was not staged."""
    keys = ["file_date", "subscriber_msisdn"]
    msisdn = F.col("msisdn").alias("subscriber_msisdn")
    feed_subscribers = subscriber_records.select(
        "file_date", msisdn, F.lit(True).alias("listed")
    ).distinct()
    cause = first_matching_rule(
        {"NOT_ACCEPTED": F.col("listed"), "NOT_IN_FILE": F.col("stored")}, "UNKNOWN"
    )
    total_cost = zero_if_null(F.sum(F.col("call_cost").try_cast("decimal(21,2)"))).cast(
        "decimal(30,2)"
    )
    return (
        unmatched_cdrs.groupBy(keys)
        .agg(F.count("*").alias("records"), total_cost.alias("total_cost"))
        .join(feed_subscribers, keys, "left")
        .join(
            subscribers.select(msisdn, F.lit(True).alias("stored")),
            "subscriber_msisdn",
            "left",
        )
        .select(*keys, cause.alias("cause"), "records", "total_cost")
    )
