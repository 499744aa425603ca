"""End-to-end pipeline runs on a warehouse export and its feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.merging.core_load import MERGES, TOTAL_SOURCE
from airledger.operators.bitmaps import count_ids
from airledger.operators.parallel import union_all
from airledger.plans.daily_load import DailyLoad
from airledger.plans.month_end import run_month_end
from airledger.sources.dataset import BILLING_DATE, Dataset
from airledger.sources.tables import (
    CORE_TABLES,
    ERROR_LOG,
    HISTORY_TABLES,
    IMPORT_LOG,
    TABLE_LABELS,
    PAYMENT_REQUESTS,
    STAGING_TABLES,
    Table,
)
from airledger.sources.warehouse import Warehouse


def load_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge every date's files, and return the import log entries for the merges."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(*MERGES)
    DailyLoad(warehouse, dataset.open_inbox()).run()
    return _read_import_log(
        warehouse, TOTAL_SOURCE, *[table.name.upper() for table in STAGING_TABLES]
    )


def rolled_back_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge every date's files, and return the rolled-back merges with their errors."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(*MERGES)
    DailyLoad(warehouse, dataset.open_inbox()).run()
    errors_df = warehouse.read(ERROR_LOG).filter(F.col("process").startswith("merge_"))
    return errors_df.select("file_date", "affected_table", "reason", "error_message")


def daily_cycle_keeping_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one date at a time, retrying rolled-back staging rows, and return the daily totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(*MERGES)
    DailyLoad(
        warehouse, dataset.open_inbox(), keep_staging=True, needs_tariffs=True
    ).run()
    return _read_import_log(warehouse, "FULL_LOAD", TOTAL_SOURCE)


def resume_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption during the second date, resume, and return table row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(*MERGES)
    inbox = dataset.open_inbox()
    interrupted_load = DailyLoad(warehouse, inbox)
    if initial_dates := interrupted_load.waiting_dates()[:2]:
        interrupted_load.stage(initial_dates)
        interrupted_load.merge()
        for file_date in initial_dates[:-1]:
            interrupted_load.close(through=file_date)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    DailyLoad(reopened_warehouse, inbox).run()
    return union_all(
        _compare_row_counts(dataset, reopened_warehouse, table) for table in MERGES
    )


def load_bill_pay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, bill the month and process payment requests; return a row per subscriber."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(*CORE_TABLES)
    return run_month_end(
        warehouse, dataset.open_inbox(), BILLING_DATE, dataset.read(PAYMENT_REQUESTS)
    )


def _read_import_log(warehouse: Warehouse, *sources: str) -> DataFrame:
    log_df = warehouse.read(IMPORT_LOG).filter(F.col("source").isin(*sources))
    return log_df.drop("log_id", "import_time", "error_message")


def _compare_row_counts(
    dataset: Dataset, warehouse: Warehouse, table: Table
) -> DataFrame:
    row_count = F.count("*")
    history_count = F.lit(0).cast("bigint")
    if table in HISTORY_TABLES:
        history_count = warehouse.read(HISTORY_TABLES[table]).agg(row_count).scalar()
    return count_ids(warehouse.read(table), table.key).select(
        F.lit(TABLE_LABELS[table]).alias("table_name"),
        dataset.read(table).agg(row_count).scalar().alias("rows_before"),
        F.col("rows").alias("rows_after"),
        "distinct_ids",
        history_count.alias("history_rows"),
    )
