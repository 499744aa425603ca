"""Entry points that run the reports on an exported dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.reports import customers, finance, usage
from airledger.sources.dataset import AS_OF, Dataset
from airledger.sources.tables import (
    CDRS,
    ENROLMENTS,
    INVOICES,
    NOTIFICATIONS,
    PAYMENTS,
    SUBSCRIBERS,
    TARIFFS,
)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments received per calendar month."""
    return finance.compute_monthly_revenue(Dataset(spark, data_dir).read(PAYMENTS))


def invoice_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed, collected and outstanding amounts per billing period and status."""
    return finance.summarize_invoices(
        *Dataset(spark, data_dir).read_all(INVOICES, PAYMENTS)
    )


def debt_age_analysis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Bucket each subscriber's open balances by days past due."""
    return finance.compute_receivables_aging(
        Dataset(spark, data_dir).read(INVOICES), as_of
    )


def collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing month's collection rate at fixed horizons after the period ends."""
    return finance.compute_collection_curve(
        *Dataset(spark, data_dir).read_all(INVOICES, PAYMENTS)
    )


def top_debtors_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest debtors on each plan."""
    dataset = Dataset(spark, data_dir)
    return finance.find_top_debtors(
        *dataset.read_all(INVOICES, SUBSCRIBERS, ENROLMENTS)
    )


def usage_trend_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly voice, data and SMS usage per MSISDN, with month-over-month changes."""
    return usage.compute_subscriber_trend(Dataset(spark, data_dir).read(CDRS))


def usage_trend_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage per plan, attributing each CDR to the plan effective on its date."""
    return usage.compute_plan_trend(
        *Dataset(spark, data_dir).read_all(CDRS, ENROLMENTS)
    )


def active_subscriber_count(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active subscribers: total, with an effective plan, and with usage."""
    dataset = Dataset(spark, data_dir)
    return customers.count_active_subscribers(
        *dataset.read_all(SUBSCRIBERS, ENROLMENTS, CDRS), as_of
    )


def plan_gaps_and_overlaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the date ranges in which an MSISDN had no plan or overlapping plans."""
    return customers.find_gaps_and_overlaps(
        Dataset(spark, data_dir).read(ENROLMENTS), as_of
    )


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plan migrations per month, with the resulting change in monthly fee."""
    return customers.summarize_plan_migrations(
        *Dataset(spark, data_dir).read_all(ENROLMENTS, TARIFFS)
    )


def notification_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notification volumes and failure rates by month, type and channel, with subtotals."""
    return customers.build_delivery_report(Dataset(spark, data_dir).read(NOTIFICATIONS))
