"""Archiving and deduplication of the CDR table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.calendar import start_of_day, month_label, month_start
from airledger.functions.money import total, integer_sum
from airledger.merging.history import DELETE, record_history
from airledger.operators.intervals import (
    Interval,
    in_segment,
    split_intervals_by_month,
    collect_distinct_months,
    segments,
)
from airledger.operators.skew import lookup
from airledger.sources.scratch import materialize_with_metric
from airledger.sources.tables import (
    CDR_DETAILS,
    CDR_KEY,
    CDRS,
    INVOICES,
    SUBSCRIBERS,
    Table,
)
from airledger.sources.warehouse import Warehouse

CDR_ARCHIVE = Table(
    "cdr_archive",
    {
        **CDRS.columns,
        "invoice_id": "bigint",
        "covering_invoices": "bigint",
        "archived_at": "timestamp_ntz",
    },
    stamped=("archived_at",),
    split_by=CDRS.split_by,
)
REMOVED_DUPLICATES = Table(
    "removed_cdr_copies",
    {**CDRS.columns, "kept_cdr_id": "bigint", "differs": "boolean"},
    split_by=CDRS.split_by,
)


def compute_monthly_control_totals(cdrs: DataFrame) -> DataFrame:
    """Compute control totals for each month of the CDR table."""
    return (
        cdrs.groupBy(month_start("call_start_time").alias("call_month"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("subscriber_msisdn").alias("subscribers"),
            F.min("call_start_time").alias("first_start"),
            F.max("call_start_time").alias("last_start"),
            integer_sum("call_duration_sec").alias("total_secs"),
            total("call_cost").alias("total_cost"),
        )
        .withColumn("call_month", month_label("call_month"))
    )


def archive_billed(warehouse: Warehouse) -> DataFrame:
    """Move the CDRs covered by an invoice to the archive and return the archived rows.

    Only the month partitions with a covering invoice are rewritten, using a single join.
    """
    call_start = F.col("call_start_time")
    with warehouse.transaction() as tx:
        cdr_months = collect_distinct_months(tx.read(CDRS), "call_start_time")
        invoiced_intervals, months = materialize_with_metric(
            build_invoiced_intervals(
                tx.read(SUBSCRIBERS), tx.read(INVOICES), cdr_months
            ),
            F.collect_set(month_label("month")),
        )
        cdrs = tx.read(CDRS, months).withColumn("month", month_start(call_start))
        records = lookup(
            cdrs,
            invoiced_intervals,
            ["subscriber_msisdn", "month"],
            also=in_segment(call_start),
        )
        archived = tx.move(
            CDRS, CDR_ARCHIVE, records, F.col("invoice_id").isNotNull(), months
        )
        record_history(tx, CDRS, archived, DELETE)
    return archived


def build_invoiced_intervals(
    subscribers: DataFrame, invoices: DataFrame, months: list[date]
) -> DataFrame:
    """Return the non-overlapping invoiced intervals for each MSISDN within ``months``.

    Each interval has the lowest id and the count of the invoices that cover it. As in billing, a
    period ends at 00:00 on its last day, inclusive.
    """
    start_column = "billing_period_start"
    end_column = "billing_period_end"
    periods = lookup(
        invoices.select("invoice_id", "subscriber_id", start_column, end_column),
        subscribers.select("subscriber_id", F.col("msisdn").alias("subscriber_msisdn")),
        ["subscriber_id"],
        "inner",
    )
    exclusive_end = start_of_day(end_column) + F.expr("INTERVAL 1 MICROSECOND")
    monthly_intervals = split_intervals_by_month(
        periods,
        "subscriber_msisdn",
        Interval(start_of_day(start_column), exclusive_end),
        months,
        [F.min("invoice_id").alias("lowest"), F.count("*").alias("invoices")],
    )
    invoice_count = F.aggregate(
        "summaries.invoices", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    invoice_columns = {
        "invoice_id": F.array_min("summaries.lowest"),
        "covering_invoices": invoice_count,
    }
    return segments(monthly_intervals).withColumns(invoice_columns).drop("summaries")


def remove_copies(warehouse: Warehouse) -> DataFrame:
    """Deduplicate CDRs by key using null-safe equality, keeping the record with the lowest id.

    Duplicates are moved to ``REMOVED_DUPLICATES`` and returned with the ``kept_cdr_id`` and a
    ``differs`` flag for mismatched non-key columns. They are found by aggregating on the key, so a
    heavily duplicated record does not cause skew. Only the affected month partitions are
    rewritten, using a single join. The operation is idempotent.
    """
    with warehouse.transaction() as tx:
        duplicate_keys, months = materialize_with_metric(
            tx.read(CDRS)
            .groupBy(CDR_KEY)
            .agg(
                F.min("cdr_id").alias("kept_cdr_id"),
                F.min_by(_content_hash(), "cdr_id").alias("kept_content"),
                F.count("*").alias("copies"),
            )
            .filter(F.col("copies") > 1),
            F.collect_set(month_label("call_start_time")),
        )
        records = lookup(
            tx.read(CDRS, months), duplicate_keys, CDR_KEY, null_safe=True
        ).withColumn("differs", _content_hash() != F.col("kept_content"))
        is_duplicate = F.coalesce(F.col("cdr_id") != F.col("kept_cdr_id"), F.lit(False))
        removed = tx.move(CDRS, REMOVED_DUPLICATES, records, is_duplicate, months)
        record_history(tx, CDRS, removed, DELETE)
    return removed


def _content_hash() -> Column:
    """Hash the non-key columns. Null indicators are included because xxhash64 skips nulls."""
    fields = [F.col(name) for name in CDR_DETAILS if name not in CDR_KEY]
    return F.xxhash64(*fields, *[field.isNull() for field in fields])
