"""Billing, payment and collection jobs that run on a warehouse export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.billing.accounts import get_active_accounts, get_plan_states
from airledger.billing.dunning import mark_overdue, send_reminders
from airledger.billing.invoicing import (
    bill_month,
    bill_number,
    count_invoices_per_subscriber,
)
from airledger.billing.ledger import build_invoice_versions, build_statements
from airledger.billing.notices import build_bill_alerts, build_receipts, send_notices
from airledger.billing.payments import REFUSED_PAYMENTS, book_payments
from airledger.billing.usage import BillingPeriod, rate, with_usage
from airledger.functions.rating import USAGE, ceil_minutes
from airledger.operators.skew import lookup
from airledger.sources.dataset import AS_OF, BILLING_DATE, Dataset
from airledger.sources.scratch import materialize
from airledger.sources.tables import (
    CDRS,
    CORE_TABLES,
    ENROLMENTS,
    INVOICE_HISTORY,
    INVOICES,
    NOTIFICATIONS,
    PAYMENT_HISTORY,
    PAYMENT_REQUESTS,
    PAYMENTS,
    SUBSCRIBERS,
    TARIFFS,
)
from airledger.sources.warehouse import Warehouse


def generate_monthly_bills(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Run monthly billing for all active subscribers and return one row per invoice issued."""
    return bill_month(
        Dataset(spark, data_dir).open_warehouse(*CORE_TABLES), billing_date
    )


def bill_one_subscriber(
    spark: SparkSession,
    data_dir: str,
    msisdn: str = "+27000000001",
    start: date = date(2025, 5, 15),
    end: date = date(2025, 6, 14),
) -> DataFrame:
    """Bill one MSISDN on demand (default: the highest-usage account, across a month boundary)."""
    warehouse = Dataset(spark, data_dir).open_warehouse(*CORE_TABLES)
    return bill_number(warehouse, msisdn, start, end).drop("invoice_id")


def resume_monthly_billing(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Resume monthly billing and return one row per previously or newly invoiced subscriber."""
    warehouse = Dataset(spark, data_dir).open_warehouse(*CORE_TABLES)
    new_invoices = bill_month(warehouse, billing_date, skip_invoiced=True)
    new_amounts = new_invoices.select(
        "subscriber_id", F.col("total_amount_due").alias("new_amount")
    )
    action = F.when(F.col("new_amount").isNull(), "KEPT").otherwise("BILLED")
    return (
        count_invoices_per_subscriber(
            warehouse.read(INVOICES), BillingPeriod.month_of(billing_date)
        )
        .join(new_amounts, "subscriber_id", "left")
        .select(
            "subscriber_id", action.alias("action"), "period_invoices", "new_amount"
        )
    )


def billing_rejects(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Return active subscribers who cannot be invoiced for the month, with their unbilled usage."""
    dataset = Dataset(spark, data_dir)
    active_accounts = get_active_accounts(
        *dataset.read_all(SUBSCRIBERS, ENROLMENTS, TARIFFS)
    )
    draft_invoices = rate(
        active_accounts, dataset.read(CDRS), BillingPeriod.month_of(billing_date)
    )
    return draft_invoices.filter(F.col("reason").isNotNull()).select(
        "subscriber_id",
        F.col("subscriber_msisdn").alias("msisdn"),
        "reason",
        "plan_id",
        "first_ranked",
        "usage_records",
    )


def usage_by_subscriber(
    spark: SparkSession, data_dir: str, billing_date: date = BILLING_DATE
) -> DataFrame:
    """Return each subscriber's unrated usage for the monthly billing period."""
    dataset = Dataset(spark, data_dir)
    subscribers = dataset.read(SUBSCRIBERS).withColumnRenamed(
        "msisdn", "subscriber_msisdn"
    )
    return with_usage(
        subscribers, dataset.read(CDRS), BillingPeriod.month_of(billing_date)
    ).select(
        "subscriber_id",
        "subscriber_msisdn",
        "status",
        "usage_records",
        *USAGE,
        ceil_minutes(F.col("voice_secs")).alias("billed_minutes"),
    )


def current_plans(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each MSISDN's billing plan, flagging ties and plans that are not in effect."""
    return get_plan_states(
        *Dataset(spark, data_dir).read_all(ENROLMENTS, TARIFFS), as_of
    )


def record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book all payment requests and return each request's outcome and resulting balance."""
    _, outcomes = _book_payment_requests(Dataset(spark, data_dir))
    return outcomes.drop("payment_date", "payment_method", "invoice")


def payment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book all payment requests and return the rejected ones as stored for their sender."""
    warehouse, _ = _book_payment_requests(Dataset(spark, data_dir))
    return warehouse.read(REFUSED_PAYMENTS).drop("refused_at")


def payment_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book all payment requests and join the payment history to the invoice history."""
    warehouse, _ = _book_payment_requests(Dataset(spark, data_dir))
    payment_history = warehouse.read(PAYMENT_HISTORY).select(
        "payment_id",
        "payment_date",
        "payment_amount",
        "reference_number",
        F.col("change_type").alias("payment_change"),
    )
    invoice_history = warehouse.read(INVOICE_HISTORY).select(
        "payment_id",
        "invoice_id",
        "subscriber_id",
        "total_amount_due",
        "status",
        F.col("change_type").alias("invoice_change"),
    )
    return payment_history.join(invoice_history, "payment_id", "full")


def bill_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the billing e-mail for every invoice."""
    dataset = Dataset(spark, data_dir)
    return _send_notices(dataset, build_bill_alerts(dataset.read(INVOICES)))


def payment_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the receipt for every booked payment."""
    dataset = Dataset(spark, data_dir)
    payments = dataset.read(PAYMENTS).select(
        "payment_id", "invoice_id", "payment_amount"
    )
    invoices = dataset.read(INVOICES).select("invoice_id", "subscriber_id")
    return _send_notices(
        dataset, build_receipts(lookup(payments, invoices, ["invoice_id"], "inner"))
    )


def mark_overdue_invoices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Mark open invoices past their due date as overdue and return the updated invoices."""
    return mark_overdue(
        Dataset(spark, data_dir).open_warehouse(INVOICES), as_of
    ).select(
        "invoice_id",
        "subscriber_id",
        "old_status",
        F.col("status").alias("new_status"),
        "total_amount_due",
        F.datediff(F.lit(as_of), "due_date").alias("days_overdue"),
    )


def send_payment_reminders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Send reminders for overdue debt and return one row per reminder sent."""
    warehouse = Dataset(spark, data_dir).open_warehouse(
        INVOICES, NOTIFICATIONS, SUBSCRIBERS
    )
    return send_reminders(warehouse, as_of).drop(
        "email_address", "notification_type", "status"
    )


def rebuild_invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the invoice history from booked payments and return one row per invoice version."""
    dataset = Dataset(spark, data_dir)
    versions = materialize(
        build_invoice_versions(*dataset.read_all(INVOICES, PAYMENTS))
    )
    with dataset.open_warehouse().transaction() as tx:
        tx.replace(INVOICE_HISTORY, versions)
    return versions.select(
        "invoice_id",
        "version",
        "subscriber_id",
        "change_type",
        "payment_id",
        "total_amount_due",
        "status",
        "change_timestamp",
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's account statement: invoices and payments with a running balance."""
    return build_statements(*Dataset(spark, data_dir).read_all(INVOICES, PAYMENTS))


def _book_payment_requests(dataset: Dataset) -> tuple[Warehouse, DataFrame]:
    warehouse = dataset.open_warehouse(INVOICES, PAYMENTS, NOTIFICATIONS)
    return warehouse, book_payments(warehouse, dataset.read(PAYMENT_REQUESTS))


def _send_notices(dataset: Dataset, notices: DataFrame) -> DataFrame:
    notices = materialize(notices)
    with dataset.open_warehouse(NOTIFICATIONS).transaction() as tx:
        send_notices(tx, notices)
    return notices
