"""Builders for synthetic rows and feed files, used in tests with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from airledger.sources.feeds import (
    CDR_FEED,
    ENROLMENT_FEED,
    SUBSCRIBER_FEED,
    TARIFF_FEED,
    Feed,
)
from airledger.sources.inbox import COMPLETE, Inbox

NOW = datetime(2025, 7, 10, 8, 30)
JUNE = date(2025, 6, 1)
DAY_1, DAY_2, DAY_3 = (date(2025, 7, day) for day in (1, 2, 3))
ANN, BEN, CAT = (f"+2710000000{suffix}" for suffix in (1, 2, 3))


def subscriber(
    subscriber_id: int, msisdn: str, status: str = "ACTIVE", **overrides
) -> dict:
    names = {"first_name": "Ann", "last_name": "Ash"}
    return {
        "subscriber_id": subscriber_id,
        "msisdn": msisdn,
        "status": status,
        **names,
        **overrides,
    }


def make_tariff(plan_id: int = 1, **overrides) -> dict:
    rates = {
        "call_rate_per_minute": 1,
        "sms_rate_per_message": "0.50",
        "data_rate_per_mb": "0.10",
    }
    plan = {"plan_id": plan_id, "plan_name": f"Plan {plan_id}", "monthly_fee": 10}
    return {**plan, **rates, "valid_from": "2025-01-01", **overrides}


def make_enrolment(subscriber_plan_id: int, msisdn: str, plan_id: int = 1) -> dict:
    key = {
        "subscriber_msisdn": msisdn,
        "plan_id": plan_id,
        "plan_start_date": "2025-01-01",
    }
    return {"subscriber_plan_id": subscriber_plan_id, **key}


def cdr(
    cdr_id: int, start_time: str, kind: str = "VOICE", secs: int = 60, **overrides
) -> dict:
    usage = {
        "call_type": kind,
        "call_start_time": start_time,
        "call_duration_sec": secs,
    }
    caller = {"subscriber_msisdn": ANN, "call_direction": "OUTBOUND"}
    return {"cdr_id": cdr_id, **caller, **usage, **overrides}


def invoice(invoice_id: int, subscriber_id: int, balance: int, **overrides) -> dict:
    period = {"billing_period_start": "2025-05-01", "billing_period_end": "2025-05-31"}
    payment_fields = {
        "total_amount_due": balance,
        "due_date": "2025-06-14",
        "status": "UNPAID",
    }
    return {
        "invoice_id": invoice_id,
        "subscriber_id": subscriber_id,
        **period,
        **payment_fields,
        **overrides,
    }


def make_payment_request(request_no: int, invoice_id: int, amount: int) -> dict:
    return {
        "request_no": request_no,
        "invoice_id": invoice_id,
        "payment_amount": amount,
    }


def deliver(inbox: Inbox, feed: Feed, file_date: date, *lines: str) -> Path:
    path = Path(inbox.folder) / feed.file_name(file_date)
    path.write_text(
        "\n".join([",".join(feed.field_names), *lines, ""]), encoding="utf-8"
    )
    return path


def write_feed_part(
    inbox: Inbox, feed: Feed, file_date: date, part_number: int, *lines: str
) -> None:
    folder = Path(inbox.folder) / feed.file_name(file_date)
    folder.mkdir(exist_ok=True)
    text = "\n".join([",".join(feed.field_names), *lines, ""])
    (folder / f"part-{part_number}.csv").write_text(text, encoding="utf-8")


def mark_delivery_complete(inbox: Inbox, feed: Feed, file_date: date) -> None:
    Path(inbox.folder, feed.file_name(file_date), COMPLETE).touch()


def write_daily_feeds(inbox: Inbox, file_date: date, cost: str = "1.00") -> None:
    """Write four well-formed feed files. The CDR has no end time, so re-merging duplicates it."""
    deliver(inbox, SUBSCRIBER_FEED, file_date, f"{ANN},Ann,Ash,,,,ACTIVE")
    deliver(inbox, TARIFF_FEED, file_date, "1,Plan 1,,10,1,0.5,0.1,,,,2025-01-01")
    deliver(inbox, ENROLMENT_FEED, file_date, f"{ANN},1,{file_date}")
    deliver(
        inbox,
        CDR_FEED,
        file_date,
        f"{ANN},VOICE,2025-06-{file_date:%d} 10:00:00,,90,,{cost}",
    )
