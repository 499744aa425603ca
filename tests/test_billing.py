"""Tests for the side effects of billing, payments and dunning."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from airledger.assurance.leakage import RATED_MONTHS, backfill
from airledger.assurance.pricing import find_cheapest_offers
from airledger.billing.dunning import mark_overdue, send_reminders
from airledger.billing.invoicing import bill_month, bill_number
from airledger.billing.notices import send_notices
from airledger.billing.payments import (
    REFUSED_PAYMENTS,
    PaymentRefused,
    book_payments,
    pay_invoice,
)
from airledger.sources.tables import (
    CDRS,
    ERROR_LOG,
    INVOICE_HISTORY,
    INVOICES,
    NOTIFICATIONS,
    PAYMENT_HISTORY,
    PAYMENT_REQUESTS,
    PAYMENTS,
    SUBSCRIBERS,
    TARIFFS,
)
from tests.support import rows
from tests.support.compare import values
from tests.support.rows import ANN, BEN, CAT, JUNE, NOW

AS_OF = date(2025, 6, 30)


@pytest.fixture
def books(stocked):
    """Return a warehouse where Ann is billable, Ben has no plan, and Cat is suspended."""
    return stocked(
        subscribers=[
            rows.subscriber(1, ANN),
            rows.subscriber(2, BEN),
            rows.subscriber(3, CAT, "SUSPENDED"),
        ],
        tariff_plans=[rows.make_tariff()],
        subscriber_plans=[rows.make_enrolment(1, ANN), rows.make_enrolment(2, CAT)],
        cdrs=[
            rows.cdr(1, "2025-05-10", secs=30),
            rows.cdr(2, "2025-06-01", secs=30),
            rows.cdr(3, "2025-06-30", secs=30),
            rows.cdr(4, "2025-06-30 00:00:01", kind="SMS"),
        ],
        invoices=[rows.invoice(50, 1, 10)],
    )


def test_billing_writes_invoice_history_and_notification(books):
    (bill,) = bill_month(books, JUNE).collect()
    assert (bill.subscriber_id, bill.total_amount_due, bill.due_date) == (
        1,
        1,
        date(2025, 7, 14),
    )
    invoices = values(
        books.read(INVOICES), "invoice_id", "created_by", "generated_date"
    )
    assert invoices == [(50, None, None), (bill.invoice_id, "SYSTEM", NOW)]
    history = values(books.read(INVOICE_HISTORY), "invoice_id", "change_type")
    assert history == [(bill.invoice_id, "INSERT")]
    assert values(books.read(NOTIFICATIONS), "channel", "sent_date", "message") == [
        (
            "EMAIL",
            NOW,
            "Your bill for June      2025 is R       1.00. Due date: 14-Jul-2025",
        )
    ]
    errors = values(books.read(ERROR_LOG), "reason", "raw_record")
    assert errors == [("NO_PLAN", f"{BEN},2025-06-01,2025-06-30")]


def test_whole_last_day_includes_usage_after_midnight(books):
    assert values(bill_month(books, JUNE, whole_last_day=True), "total_amount_due") == [
        1.5
    ]


def test_interrupted_billing_resumes_without_duplicate_invoices(books, stop_in):
    with stop_in("airledger.billing.invoicing.send_notices"):
        bill_month(books, JUNE, skip_invoiced=True)
    assert [bill_month(books, JUNE, skip_invoiced=True).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert [
        books.read(t).count() for t in (INVOICES, INVOICE_HISTORY, NOTIFICATIONS)
    ] == [2, 1, 1]


def test_invoice_amount_overflow_is_logged(stocked):
    warehouse = stocked(
        subscribers=[rows.subscriber(1, ANN)],
        tariff_plans=[rows.make_tariff(data_rate_per_mb="99999999.99")],
        subscriber_plans=[rows.make_enrolment(1, ANN)],
        cdrs=[rows.cdr(1, "2025-06-02", kind="DATA", secs=99999)],
    )
    assert bill_month(warehouse, JUNE).isEmpty()
    assert values(warehouse.read(ERROR_LOG), "reason") == ["AMOUNT_TOO_LARGE"]


def test_bill_number_ignores_subscriber_status(books):
    assert values(bill_number(books, CAT, JUNE, AS_OF), "total_amount_due") == [0]
    assert bill_number(books, "+27999999999", JUNE, AS_OF).isEmpty()
    assert values(books.read(ERROR_LOG), "reason") == ["NO_SUBSCRIBER"]
    assert values(books.read(NOTIFICATIONS), "subscriber_id") == [3]
    with pytest.raises(ValueError, match="must end after"):
        bill_number(books, ANN, JUNE, JUNE)


def test_only_accepted_requests_write_payments_history_and_receipts(books, frame):
    requests = [
        rows.make_payment_request(i, 50, amount)
        for i, amount in enumerate([4, 7, 6, 1])
    ]
    book_payments(books, frame(PAYMENT_REQUESTS, *requests))
    (first_id, first_amount), (second_id, second_amount) = values(
        books.read(PAYMENTS), "payment_id", "payment_amount"
    )
    assert (first_amount, second_amount) == (4, 6)
    assert values(books.read(PAYMENT_HISTORY), "payment_id") == [first_id, second_id]
    assert values(
        books.read(INVOICE_HISTORY), "payment_id", "total_amount_due", "status"
    ) == [
        (first_id, 6, "PARTIALLY_PAID"),
        (second_id, 0, "PAID"),
    ]
    invoices = values(
        books.read(INVOICES), "total_amount_due", "status", "updated_at", "updated_by"
    )
    assert invoices == [(0, "PAID", NOW, "clerk")]
    assert (
        values(books.read(NOTIFICATIONS), "subscriber_id", "channel")
        == [(1, "SMS")] * 2
    )
    assert values(books.read(REFUSED_PAYMENTS), "outcome") == [
        "ALREADY_PAID",
        "OVERPAYMENT",
    ]


def test_pay_invoice_records_valid_payment_and_rejects_overpayment(books):
    assert pay_invoice(
        books, 50, Decimal("4.60"), "Card"
    ).first().balance_after == Decimal("5.40")
    with pytest.raises(PaymentRefused, match="OVERPAYMENT"):
        pay_invoice(books, 50, Decimal("5.41"), None)
    assert values(books.read(PAYMENTS), "payment_date", "reference_number") == [
        (NOW, "REF-50")
    ]


def test_invalid_notification_is_logged_and_skipped(warehouse, frame):
    notifications = [
        {"subscriber_id": 1, "channel": channel} for channel in ("SMS", "PIGEON")
    ]
    with warehouse.transaction() as tx:
        send_notices(tx, frame(NOTIFICATIONS, *notifications).drop("notification_id"))
    assert values(warehouse.read(NOTIFICATIONS), "channel") == ["SMS"]
    assert values(warehouse.read(ERROR_LOG), "reason") == ["channel in list"]


def test_dunning_is_idempotent(books):
    assert [mark_overdue(books, AS_OF).count() for _ in range(2)] == [1, 0]
    assert values(books.read(INVOICES), "status", "updated_at") == [("OVERDUE", NOW)]
    assert values(books.read(INVOICE_HISTORY), "status", "change_type") == [
        ("OVERDUE", "UPDATE")
    ]
    assert [send_reminders(books, AS_OF).count() for _ in range(2)] == [1, 0]
    assert values(books.read(NOTIFICATIONS), "notification_type") == [
        "Payment reminder"
    ]


def test_backfill_overwrites_only_requested_month(books, frame):
    backfill(books)
    with books.transaction() as tx:
        tx.replace(TARIFFS, frame(TARIFFS, rows.make_tariff(call_rate_per_minute=3)))
    backfill(books, ["2025-06"])
    rated_months = values(
        books.read(RATED_MONTHS), "billing_period_start", "rated_amount"
    )
    assert rated_months == [(date(2025, 5, 1), 1), (JUNE, 3)]


def test_finds_cheapest_offers_across_tariff_batches(books, frame):
    offers_df = frame(
        TARIFFS, *[rows.make_tariff(n, monthly_fee=abs(n - 4) + 1) for n in range(8)]
    )
    cheapest_df = find_cheapest_offers(
        books.read(SUBSCRIBERS), offers_df, books.read(CDRS), AS_OF, 3
    )
    assert values(cheapest_df, *cheapest_df.columns) == [
        (1, 4, 2.5, 3, 3.5),
        (2, 4, 1, 3, 2),
    ]
