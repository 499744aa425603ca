"""Maintenance jobs that run on an export of the warehouse tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.calendar import month_label
from airledger.functions.money import AMOUNT_TYPE, zero_if_null
from airledger.maintenance.daily_summary import read_summary, refresh_summary
from airledger.maintenance.deletes import purge_terminated, delete_expired_tariffs
from airledger.maintenance.usage_table import (
    archive_billed,
    compute_monthly_control_totals,
    remove_copies,
)
from airledger.merging.history import DELETE
from airledger.operators.parallel import union_all
from airledger.operators.skew import lookup
from airledger.quality.constraints import MONEY_COLUMN
from airledger.sources.dataset import AS_OF, Dataset
from airledger.sources.tables import (
    CDRS,
    CORE_TABLES,
    ENROLMENT_DETAILS,
    ENROLMENTS,
    HISTORY_TABLES,
    INVOICES,
    TABLE_LABELS,
    SUBSCRIBERS,
    TARIFFS,
)


def purge_terminated_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete terminated subscribers and their dependent rows; return one row per deleted row."""
    deleted = purge_terminated(Dataset(spark, data_dir).open_warehouse(*CORE_TABLES))
    return union_all(
        rows.select(
            F.lit(TABLE_LABELS[table]).alias("table_name"),
            F.col(table.key).alias("row_id"),
            F.col("root_id").alias("subscriber_id"),
            F.lit(table in HISTORY_TABLES).alias("in_history"),
        )
        for table, rows in deleted.items()
    )


def deleted_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge terminated subscribers and return the audit records from the five history tables."""
    warehouse = Dataset(spark, data_dir).open_warehouse(*CORE_TABLES)
    purge_terminated(warehouse)
    return union_all(
        warehouse.read(history_table).select(
            F.lit(TABLE_LABELS[table]).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "change_type",
            "changed_by",
            F.expr(MONEY_COLUMN.get(table, "null")).cast(AMOUNT_TYPE).alias("amount"),
        )
        for table, history_table in HISTORY_TABLES.items()
    )


def retire_expired_tariffs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Delete expired tariffs; return each deleted enrolment with its MSISDN's remaining count."""
    warehouse = Dataset(spark, data_dir).open_warehouse(TARIFFS, ENROLMENTS)
    deleted = delete_expired_tariffs(warehouse, as_of)[ENROLMENTS]
    remaining_counts = warehouse.read(ENROLMENTS).groupBy("subscriber_msisdn").count()
    enrolment_columns = ["subscriber_plan_id", *ENROLMENT_DETAILS]
    return lookup(
        deleted.select(enrolment_columns), remaining_counts, ["subscriber_msisdn"]
    ).select(
        *enrolment_columns,
        F.lit(DELETE).alias("change_type"),
        zero_if_null("count").alias("remaining_enrolments"),
    )


def partition_cdrs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CDR table partitioned by month and return control totals for the written data."""
    dataset = Dataset(spark, data_dir)
    with dataset.open_warehouse().transaction() as tx:
        partitioned_cdrs = tx.replace(CDRS, dataset.read(CDRS))
    return compute_monthly_control_totals(partitioned_cdrs)


def archive_billed_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive invoiced CDRs; return one row per archived record, with its invoice."""
    archived = archive_billed(
        Dataset(spark, data_dir).open_warehouse(CDRS, SUBSCRIBERS, INVOICES)
    )
    call_month = month_label("call_start_time").alias("call_month")
    return archived.select("cdr_id", "invoice_id", "covering_invoices", call_month)


def remove_duplicate_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CDR table; return one row per removed record."""
    removed = remove_copies(Dataset(spark, data_dir).open_warehouse(CDRS))
    return removed.select("cdr_id", "kept_cdr_id", "subscriber_msisdn", "differs")


def refresh_daily_usage_summary(
    spark: SparkSession, data_dir: str, first_built_at: datetime = datetime(2025, 6, 24)
) -> DataFrame:
    """Build the daily usage summary as of ``first_built_at``, then refresh it incrementally."""
    warehouse = Dataset(spark, data_dir).open_warehouse(CDRS)
    refresh_summary(warehouse, loaded_before=first_built_at)
    refresh_summary(warehouse)
    return read_summary(warehouse.snapshot())
