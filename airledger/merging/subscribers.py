"""Upsert staged subscribers by MSISDN."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.calendar import day, start_of_day
from airledger.merging.history import INSERT, UPDATE, record_history
from airledger.merging.outcome import MergeOutcome, count_by_date
from airledger.operators.parallel import run_in_parallel
from airledger.sources.tables import STAGED_SUBSCRIBERS, SUBSCRIBER_DETAILS, SUBSCRIBERS
from airledger.sources.warehouse import Transaction


def upsert_subscribers(
    tx: Transaction, staged: DataFrame, dates: list[date], changed_only: bool = False
) -> MergeOutcome:
    """Update existing subscribers and insert new ones. Staged nulls overwrite existing values.

    ``staged`` must have at most one row per MSISDN and date. Changes are timestamped at the start
    of their file date. Every match is recorded in the history as an update, even if no values
    differ, unless ``changed_only`` is set.
    """
    row_image = F.struct(*SUBSCRIBER_DETAILS)
    staged_versions = staged.groupBy("msisdn").agg(
        F.sort_array(
            F.collect_list(F.struct("file_date", row_image.alias("image")))
        ).alias("sent")
    )
    stored = tx.read(SUBSCRIBERS).select(
        "msisdn", "subscriber_id", "created_at", "created_by", row_image.alias("stored")
    )
    matched = tx.number(
        SUBSCRIBERS,
        staged_versions.join(stored, "msisdn", "left").withColumn(
            "is_new", F.col("stored").isNull()
        ),
    )
    upsert_rows = _build_upsert_rows(tx, matched)
    changes = _build_change_records(matched)
    applied_counts, _, _ = run_in_parallel(
        tx.spark,
        lambda: count_by_date(changes, dates),
        lambda: tx.upsert(SUBSCRIBERS, upsert_rows),
        lambda: record_history(
            tx, SUBSCRIBERS, changes.filter("changed") if changed_only else changes
        ),
    )
    return MergeOutcome(
        SUBSCRIBERS, STAGED_SUBSCRIBERS, upsert_rows, applied_counts, {}
    )


def _build_upsert_rows(tx: Transaction, matched: DataFrame) -> DataFrame:
    first = F.element_at("sent", 1)
    last = F.element_at("sent", -1)
    is_new = F.col("is_new")
    is_updated = ~is_new | (F.size("sent") > 1)
    audit_cols = {
        "created_at": F.when(is_new, start_of_day(first["file_date"])).otherwise(
            F.col("created_at")
        ),
        "created_by": F.when(is_new, tx.user).otherwise(F.col("created_by")),
        "updated_at": F.when(is_updated, start_of_day(last["file_date"])),
        "updated_by": F.when(is_updated, tx.user),
    }
    details = {name: last["image"][name] for name in SUBSCRIBER_DETAILS}
    return matched.withColumns(details | audit_cols).select(
        *SUBSCRIBERS.columns, "is_new"
    )


def _build_change_records(matched: DataFrame) -> DataFrame:
    position = F.col("turn")
    before_image = F.when(position == 0, F.col("stored")).otherwise(
        F.get("sent", position - 1)["image"]
    )
    return matched.select("*", F.posexplode("sent").alias("turn", "delivery")).select(
        "subscriber_id",
        "msisdn",
        "delivery.file_date",
        "delivery.image.*",
        F.when(F.col("is_new") & (position == 0), INSERT)
        .otherwise(UPDATE)
        .alias("change_type"),
        start_of_day("delivery.file_date").alias("change_timestamp"),
        (~F.col("delivery.image").eqNullSafe(before_image)).alias("changed"),
    )


def build_scd2_history(
    subscribers: DataFrame, staged: DataFrame, as_of: date
) -> DataFrame:
    """Build the SCD Type 2 history of each MSISDN for point-in-time lookups.

    The first version is the stored row as of ``as_of``; later versions come from subsequent files.
    ``valid_to`` is exclusive, and null for the current version. Each MSISDN has at most one version
    per day.
    """
    row_image = F.struct(*SUBSCRIBER_DETAILS).alias("image")
    versions = subscribers.select(
        "msisdn", day(as_of).alias("valid_from"), row_image
    ).union(
        staged.filter(F.col("file_date") > day(as_of)).select(
            "msisdn", "file_date", row_image
        )
    )
    version_window = Window.partitionBy("msisdn").orderBy("valid_from")
    return (
        versions.withColumn("previous", F.lag("image").over(version_window))
        .filter(~F.col("image").eqNullSafe(F.col("previous")))
        .select(
            "msisdn",
            F.row_number().over(version_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "image.*",
        )
    )
