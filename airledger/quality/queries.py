"""Entry points for running the data quality checks on a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.quality import feed_checks
from airledger.quality.constraints import (
    build_constraint_report,
    compute_control_totals,
)
from airledger.sources.dataset import Dataset
from airledger.sources.tables import (
    CORE_TABLES,
    INVOICES,
    PAYMENT_REQUESTS,
    SUBSCRIBERS,
    TARIFFS,
)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily completeness of each feed field, flagging the required fields."""
    return feed_checks.count_missing_values(Dataset(spark, data_dir).all_records())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each daily file, with identical or conflicting records."""
    return feed_checks.find_duplicate_keys(Dataset(spark, data_dir).all_records())


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references in incoming data to MSISDNs, plans and invoices that do not exist."""
    dataset = Dataset(spark, data_dir)
    table_dfs = dataset.read_all(PAYMENT_REQUESTS, SUBSCRIBERS, TARIFFS, INVOICES)
    return feed_checks.find_orphans(dataset.all_records(), *table_dfs)


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values outside their allowed domain, flagging those normalization would fix."""
    return feed_checks.find_domain_violations(Dataset(spark, data_dir).all_records())


def check_ranges_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed values per day that violate a non-negative or date-order constraint."""
    return feed_checks.count_range_violations(Dataset(spark, data_dir).all_records())


def check_field_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed text lengths with the narrower column widths of the core tables."""
    return feed_checks.profile_text_lengths(Dataset(spark, data_dir).all_records())


def check_core_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every key, domain, range and length constraint on the core tables."""
    dataset = Dataset(spark, data_dir)
    return build_constraint_report(
        {table: dataset.read(table) for table in CORE_TABLES}
    )


def table_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, ID ranges and monetary totals for all core tables."""
    dataset = Dataset(spark, data_dir)
    return compute_control_totals({table: dataset.read(table) for table in CORE_TABLES})
