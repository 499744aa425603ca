"""Validate payment requests and post them against invoices."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.billing.notices import build_receipts, send_notices
from airledger.functions.calendar import moment
from airledger.functions.money import from_cents, to_cents
from airledger.functions.rules import any_of, first_matching_rule
from airledger.merging.history import INSERT, UPDATE, record_history
from airledger.operators.drawdown import draw_down
from airledger.operators.parallel import run_in_parallel
from airledger.operators.skew import lookup
from airledger.quality.constraints import MAX_LENGTHS
from airledger.sources.failures import logged_transaction
from airledger.sources.scratch import materialize
from airledger.sources.tables import INVOICES, PAYMENT_REQUESTS, PAYMENTS, Table
from airledger.sources.warehouse import Transaction, Warehouse

ACCEPTED = "ACCEPTED"
REFUSED_PAYMENTS = Table(
    "refused_payments",
    {**PAYMENT_REQUESTS.columns, "outcome": "string", "refused_at": "timestamp_ntz"},
    stamped=("refused_at",),
)


class PaymentRefused(ValueError):
    """Raised when a single payment request fails validation."""


def status_after_payment(balance: Column) -> Column:
    return F.when(balance == 0, "PAID").otherwise("PARTIALLY_PAID")


def validate_payment_requests(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Validate requests sequentially in ``request_no`` order, without posting any payments.

    Adds the ``outcome``, the invoice's ``balance_after`` and ``status_after``, the
    ``reference_number`` of an accepted request, and the stored ``invoice`` as a struct. An
    overpayment is refused in full, so a later, smaller request may still be accepted.
    """
    invoice_lookup = invoices.select(
        "invoice_id", F.struct(*invoices.columns).alias("invoice")
    )
    enriched_requests = materialize(lookup(requests, invoice_lookup, ["invoice_id"]))
    amount = F.col("payment_amount")
    is_unmatched = F.col("invoice").isNull()
    field_rules = {
        "BAD_AMOUNT": amount.isNull() | (amount <= 0),
        "BAD_METHOD": F.length("payment_method")
        > MAX_LENGTHS[PAYMENTS]["payment_method"],
    }
    is_ineligible = any_of([F.col("invoice.status") == "PAID", *field_rules.values()])
    amounts_in_cents = {
        "amount": F.when(is_ineligible, 0).otherwise(to_cents(amount)),
        "opening": to_cents(F.col("invoice.total_amount_due")),
    }
    running_balances = draw_down(
        enriched_requests.filter(~is_unmatched).withColumns(amounts_in_cents),
        "invoice_id",
        "request_no",
    )

    def derive_status(balance_cents: Column) -> Column:
        status_if_unchanged = F.when(
            is_unmatched | (balance_cents == F.col("opening")), F.col("invoice.status")
        )
        return status_if_unchanged.otherwise(status_after_payment(balance_cents))

    balance_before = F.col("balance")
    refusal_rules = {
        "UNKNOWN_INVOICE": is_unmatched,
        "ALREADY_PAID": derive_status(balance_before) == "PAID",
        **field_rules,
        "OVERPAYMENT": F.col("amount") > balance_before,
    }
    is_accepted = F.col("outcome") == ACCEPTED
    balance_after = balance_before - F.when(is_accepted, F.col("amount")).otherwise(0)
    return (
        running_balances.unionByName(
            enriched_requests.filter(is_unmatched), allowMissingColumns=True
        )
        .withColumn("outcome", first_matching_rule(refusal_rules, ACCEPTED))
        .select(
            *requests.columns,
            "outcome",
            from_cents(balance_after).alias("balance_after"),
            derive_status(balance_after).alias("status_after"),
            F.when(is_accepted, F.concat(F.lit("REF-"), "invoice_id")).alias(
                "reference_number"
            ),
            "invoice",
        )
    )


def pay_invoice(
    warehouse: Warehouse,
    invoice_id: int,
    amount: Decimal,
    method: str | None,
    paid_at: datetime | None = None,
) -> DataFrame:
    """Post a single payment and return its outcome. ``paid_at`` defaults to the current time.

    Raises:
        PaymentRefused: The request failed validation. It is recorded in ``refused_payments``.
    """
    values = [F.lit(1), F.lit(invoice_id), moment(paid_at or warehouse.clock())]
    values += [F.lit(amount), F.lit(method)]
    value_field_pairs = zip(values, PAYMENT_REQUESTS.columns.items())
    request_columns = [
        value.cast(data_type).alias(name)
        for value, (name, data_type) in value_field_pairs
    ]
    target_invoice = warehouse.read(INVOICES).filter(F.col("invoice_id") == invoice_id)
    results = book_payments(
        warehouse, warehouse.spark.range(1).select(request_columns), target_invoice
    )
    if (outcome := results.first().outcome) != ACCEPTED:
        raise PaymentRefused(
            f"the payment on invoice {invoice_id} was refused: {outcome}"
        )
    return results.drop("request_no", "invoice")


def book_payments(
    warehouse: Warehouse, requests: DataFrame, target_invoices: DataFrame | None = None
) -> DataFrame:
    """Run ``apply_requests`` in its own transaction."""
    with logged_transaction(warehouse, "payments") as tx:
        return apply_requests(tx, requests, target_invoices)


def apply_requests(
    tx: Transaction, requests: DataFrame, target_invoices: DataFrame | None = None
) -> DataFrame:
    """Post valid payment requests and return the outcome of every request.

    Each accepted request inserts a payment, reduces the invoice balance, writes a history row for
    both and sends a receipt. Payment IDs increase in posting order. Refused requests are recorded
    with their reason and have no other effect. ``target_invoices``, if given, restricts the
    invoices that requests can reference.
    """
    invoices = tx.read(INVOICES) if target_invoices is None else target_invoices
    results, _ = run_in_parallel(
        tx.spark,
        lambda: materialize(validate_payment_requests(requests, invoices)),
        partial(tx.next_id, PAYMENTS),
    )
    is_accepted = F.col("outcome") == ACCEPTED
    payments = tx.number(PAYMENTS, results.filter(is_accepted).orderBy("request_no"))
    updates = {
        "total_amount_due": F.col("balance_after"),
        "status": F.col("status_after"),
        "updated_at": tx.now,
        "updated_by": tx.user,
    }
    original_invoices = payments.select(
        "payment_id", "balance_after", "status_after", "invoice.*"
    )
    invoice_versions = original_invoices.withColumns(updates)
    latest_version = F.max_by(F.struct(*INVOICES.columns), "payment_id").alias("last")
    subscriber_payments = payments.withColumn(
        "subscriber_id", F.col("invoice.subscriber_id")
    )
    run_in_parallel(
        tx.spark,
        partial(tx.append, PAYMENTS, payments),
        partial(record_history, tx, PAYMENTS, payments, INSERT),
        partial(
            tx.revise,
            INVOICES,
            invoice_versions.groupBy("invoice_id").agg(latest_version).select("last.*"),
        ),
        partial(record_history, tx, INVOICES, invoice_versions, UPDATE),
        partial(send_notices, tx, build_receipts(subscriber_payments)),
        partial(tx.append, REFUSED_PAYMENTS, results.filter(~is_accepted)),
    )
    return results
