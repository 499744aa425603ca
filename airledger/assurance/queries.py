"""Revenue assurance jobs that run on an exported billing dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.assurance import leakage, pricing
from airledger.assurance.allowances import find_allowance_breach_records
from airledger.assurance.invoice_audit import invoice_findings
from airledger.billing.accounts import get_active_accounts
from airledger.billing.usage import BillingPeriod
from airledger.merging.queries import staged_batch
from airledger.merging.tariffs import validate_tariff_changes
from airledger.sources.dataset import AS_OF, BILLING_DATE, Dataset
from airledger.sources.feeds import TARIFF_FEED
from airledger.sources.tables import (
    CDRS,
    CORE_TABLES,
    ENROLMENTS,
    INVOICES,
    PAYMENTS,
    SUBSCRIBERS,
    TARIFFS,
)


def audit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with an inconsistent payment status or a previously billed period."""
    return invoice_findings(*Dataset(spark, data_dir).read_all(INVOICES, PAYMENTS))


def backfill_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerate every month of stored usage in one run and compare with invoiced amounts."""
    return leakage.backfill(Dataset(spark, data_dir).open_warehouse(*CORE_TABLES))


def unbilled_usage_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all usage as billed or unbilled, with unbilled usage broken down by cause."""
    dataset = Dataset(spark, data_dir)
    return leakage.summarise_usage_by_cause(
        _read_active_accounts(dataset), dataset.read(CDRS)
    )


def late_usage_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additional charges for late-arriving usage loaded after month end."""
    dataset = Dataset(spark, data_dir)
    return leakage.compute_late_adjustments(
        _read_active_accounts(dataset), dataset.read(CDRS)
    )


def reconcile_network_cost(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Reconcile the month's bills with network-reported costs."""
    dataset = Dataset(spark, data_dir)
    period = BillingPeriod.month_of(billing_date)
    return leakage.reconcile_costs(
        _read_active_accounts(dataset), dataset.read(CDRS), period
    )


def bill_with_fee_and_allowances(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Compute full-month bills with the fees and allowances that the standard run ignores."""
    dataset = Dataset(spark, data_dir)
    period = BillingPeriod.month_of(billing_date, whole_last_day=True)
    return pricing.compute_bills_with_allowances(
        _read_active_accounts(dataset), dataset.read(CDRS), period
    )


def rate_usage_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate usage on the plan in effect on the usage date."""
    dataset = Dataset(spark, data_dir)
    return pricing.compute_charges_by_effective_plan(
        *dataset.read_all(CDRS, ENROLMENTS, TARIFFS)
    )


def cheapest_plan_per_subscriber(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the two cheapest available tariffs for each active subscriber's monthly usage."""
    dataset = Dataset(spark, data_dir)
    return pricing.find_cheapest_offers(
        *dataset.read_all(SUBSCRIBERS, TARIFFS, CDRS), as_of
    )


def tariff_change_impact(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Compute the impact of incoming tariff changes on the month's bills, per plan."""
    dataset = Dataset(spark, data_dir)
    period = BillingPeriod.month_of(billing_date)
    new_tariffs = validate_tariff_changes(
        dataset.read(TARIFFS), *staged_batch(dataset, TARIFF_FEED)
    ).latest()
    return pricing.compute_repricing_impact(
        _read_active_accounts(dataset), dataset.read(CDRS), period, new_tariffs
    )


def allowance_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CDR at which each MSISDN first exceeded a monthly allowance."""
    return find_allowance_breach_records(
        *Dataset(spark, data_dir).read_all(CDRS, ENROLMENTS, TARIFFS)
    )


def _read_active_accounts(dataset: Dataset) -> DataFrame:
    return get_active_accounts(*dataset.read_all(SUBSCRIBERS, ENROLMENTS, TARIFFS))
