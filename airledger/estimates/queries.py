"""Estimation and sampling jobs that run on a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.estimates.distributions import (
    compute_duration_percentiles,
    estimate_top_destinations,
)
from airledger.estimates.reach import (
    DAILY_ACTIVITY,
    estimate_daily_reach,
    estimate_rolling_activity,
    write_daily_sketches,
)
from airledger.estimates.sampling import audit_sample
from airledger.sources.dataset import Dataset
from airledger.sources.tables import CDRS, INVOICES


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriber and destination counts per day and call type."""
    return estimate_daily_reach(Dataset(spark, data_dir).read(CDRS))


def approx_rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate rolling 7- and 30-day active subscribers."""
    warehouse = Dataset(spark, data_dir).open_warehouse(CDRS)
    write_daily_sketches(warehouse)
    return estimate_rolling_activity(warehouse.read(DAILY_ACTIVITY))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly percentiles of call duration and data volume."""
    return compute_duration_percentiles(Dataset(spark, data_dir).read(CDRS))


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most dialled destinations using a frequent-items sketch."""
    return estimate_top_destinations(Dataset(spark, data_dir).read(CDRS))


def sample_invoices_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 1-in-50 sample of invoices, stratified by billing month and status."""
    return audit_sample(Dataset(spark, data_dir).read(INVOICES), seed=seed)
