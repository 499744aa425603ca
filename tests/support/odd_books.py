"""Generate a small billing dataset that covers edge cases and invalid input.

All people, addresses and numbers are synthetic, and much of the feed text is deliberately
malformed. Values are drawn from short lists so that ties, duplicates and boundary values are common.
The data is skewed: one MSISDN, one email and one invoice each account for a third of their table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

HOT_MSISDN = "+27000000001"
MSISDNS = [HOT_MSISDN, *[f"+2710000{index:04d}" for index in range(39)]]
NEW_MSISDNS = [f"+2720000{index:04d}" for index in range(5)]
FILE_DATES = [date(2025, 6, 30), *[date(2025, 7, day) for day in (1, 2, 4, 5)]]

_SUBSCRIBER_IDS = [7 * index + 3 for index in range(len(MSISDNS))]
_NAMES = [
    "Ann",
    "ann",
    " Bo ",
    'Cy "C"',
    "D,ee",
    "E\\ve\\",
    "Žofie",
    "😀" * 100,
    "#hash",
    " ",
    '"',
]
_DATES = [
    "2025-02-28",
    "2025-04-15",
    "2025-05-31",
    "2025-06-01",
    "2025-06-15",
    "2025-06-30",
]
_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 5, 15),
    datetime(2025, 5, 31),
    datetime(2025, 6, 1),
    datetime(2025, 6, 14),
    datetime(2025, 6, 30),
    datetime(2025, 7, 1),
]
_INVALID_DATES = [
    "2025-02-30",
    "2025-6-1",
    " 2025-06-01",
    "2025-06-01 ",
    "20250601",
    "٢٠٢٥-06-01",
]
_INVALID_NUMBERS = ["1e3", ".5", "5.", " 5", "1,5", "NaN", "1" * 19, "--1"]


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, rate=0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def skewed(self, options):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def moment(self) -> datetime:
        seconds = self.pick(
            0, 0, -1, 1, 60, 600, 1800, -1800, 1801, 3600, 3601, -3600, 86400
        )
        return self.choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=seconds)

    def money(self):
        return self.pick("0.01", "1.00", "2.50", "10.00", "25.00", "50.00", "100.00")


def generate_edge_case_tables(seed: int = 10) -> dict[str, list[dict]]:
    """Return rows keyed by table name. The default seed triggers every business rule at least once."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "subscribers": [
            _generate_subscriber(rng, *keys) for keys in zip(_SUBSCRIBER_IDS, MSISDNS)
        ],
        "tariff_plans": [_generate_tariff(rng, plan_id) for plan_id in range(1, 10)],
        "subscriber_plans": _assign_ids(
            "subscriber_plan_id", [_generate_enrolment(rng) for _ in range(110)]
        ),
        "cdrs": _assign_ids("cdr_id", [_generate_cdr(rng) for _ in range(1500)]),
        "invoices": _assign_ids(
            "invoice_id", [_generate_invoice(rng) for _ in range(150)]
        ),
    }
    invoice_ids = [invoice["invoice_id"] for invoice in tables["invoices"]]
    tables["invoices"][0].update(total_amount_due="700.00", status="OVERDUE")
    tables["payments"] = _assign_ids(
        "payment_id", [_generate_payment(rng, invoice_ids) for _ in range(200)]
    )
    tables["notifications"] = _assign_ids(
        "notification_id", [_generate_notification(rng) for _ in range(200)]
    )
    tables["payment_requests"] = _assign_ids(
        "request_no",
        [_generate_payment_request(rng, invoice_ids[:40]) for _ in range(250)],
    )
    return tables | _generate_feeds(rng, tables)


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{**row, id_column: 3 * index + 2} for index, row in enumerate(rows)]


def _generate_subscriber(
    rng: _RandomDataGenerator, subscriber_id: int, msisdn: str
) -> dict:
    emails = [
        "Desk@x.test",
        "desk@X.test",
        "É@x.test",
        "é@x.test",
        "",
        None,
        None,
        None,
        None,
    ]
    return {
        "subscriber_id": subscriber_id,
        "msisdn": msisdn,
        "first_name": rng.choice(_NAMES[:4]),
        "last_name": rng.choice(_NAMES[:3]),
        "date_of_birth": rng.pick(None, "1990-01-01", "1991-02-03"),
        "email_address": rng.skewed(emails),
        "registration_date": rng.pick(None, "2020-01-01", "2025-06-20"),
        "status": rng.mostly(
            "ACTIVE", None, "TERMINATED", "TERMINATED", "SUSPENDED", rate=0.3
        ),
        "created_at": rng.mostly(rng.moment(), None),
        "updated_at": rng.pick(rng.moment(), None),
    }


def _generate_tariff(rng: _RandomDataGenerator, plan_id: int) -> dict:
    return {
        "plan_id": plan_id,
        "plan_name": f"Plan {plan_id}",
        "monthly_fee": rng.pick("0.00", "10.00", "10.00", "99.99"),
        "call_rate_per_minute": rng.pick("0.00", "0.99", "0.99"),
        "sms_rate_per_message": None if plan_id == 9 else "0.25",
        "data_rate_per_mb": rng.pick("0.01", "0.50"),
        "data_limit_mb": rng.pick(None, 0, 60, 1000),
        "voice_limit_minutes": rng.pick(None, 0, 1, 30),
        "sms_limit": rng.pick(None, 0, 2),
        "valid_from": rng.mostly("2024-01-01", "2025-06-30", "2025-07-01", rate=0.2),
        "valid_to": (
            "2025-06-29" if plan_id == 8 else rng.pick(None, None, "2025-07-01")
        ),
    }


def _generate_enrolment(rng: _RandomDataGenerator) -> dict:
    start = date.fromisoformat(rng.pick(*_DATES, "2025-07-01"))
    return {
        "subscriber_msisdn": rng.skewed([*MSISDNS, NEW_MSISDNS[0]]),
        "plan_id": rng.randint(1, 10),
        "plan_start_date": start,
        "plan_end_date": rng.pick(
            None, *[start + timedelta(days=n) for n in (0, 1, 14, 29, 400)]
        ),
    }


def _generate_cdr(rng: _RandomDataGenerator) -> dict:
    msisdn = rng.skewed([*MSISDNS[:-3], NEW_MSISDNS[0]])
    start = rng.moment()
    # Most subscribers call only the next MSISDN in the list, creating long chains in the call graph.
    next_msisdn = (
        MSISDNS[(MSISDNS.index(msisdn) + 1) % 30] if msisdn in MSISDNS[:30] else None
    )
    other_destinations = ["+9991", "+9992", "+27999", "112", "", "+", None, msisdn]
    return {
        "subscriber_msisdn": msisdn,
        "call_type": rng.pick("VOICE", "VOICE", "VOICE", "SMS", "DATA", "DATA", None),
        "call_start_time": start,
        "call_end_time": rng.mostly(
            start + timedelta(seconds=rng.pick(0, 1.5, 60, 1800)), None
        ),
        "call_duration_sec": rng.mostly(
            rng.pick(None, 0, 1, 59, 60, 61), 99999, rate=0.02
        ),
        "destination_number": rng.pick(
            next_msisdn, next_msisdn, next_msisdn, *other_destinations
        ),
        "call_cost": rng.mostly(rng.money(), None, "0.00"),
        "call_direction": rng.mostly("OUTBOUND", "INBOUND", None, rate=0.2),
        "created_at": rng.pick(
            None, *[start + timedelta(seconds=n) for n in (5, 172800, 172801, 864000)]
        ),
    }


def _generate_invoice(rng: _RandomDataGenerator) -> dict:
    start, end = rng.pick(
        ("2025-03-01", "2025-03-31"),
        ("2025-04-01", "2025-04-30"),
        ("2025-05-01", "2025-05-31"),
        ("2025-06-01", "2025-06-30"),
        ("2025-05-15", "2025-06-14"),
        ("2025-05-31", "2025-06-01"),
        ("2024-12-20", "2025-05-15"),
    )
    return {
        "subscriber_id": rng.skewed(_SUBSCRIBER_IDS),
        "billing_period_start": start,
        "billing_period_end": end,
        "total_amount_due": rng.mostly(
            rng.pick(rng.money(), "0.00"), "999999.99", "1000000.00"
        ),
        "due_date": date(2025, 6, 30)
        - timedelta(days=rng.pick(-5, 0, 1, 30, 31, 60, 61, 90, 91)),
        "status": rng.pick(
            None, "UNPAID", "UNPAID", "PARTIALLY_PAID", "PAID", "OVERDUE"
        ),
        "created_at": rng.mostly(rng.moment(), None),
    }


def _generate_payment(rng: _RandomDataGenerator, invoice_ids: list[int]) -> dict:
    return {
        "invoice_id": rng.mostly(rng.skewed(invoice_ids), 1, rate=0.02),
        "payment_date": rng.mostly(rng.moment(), None),
        "payment_amount": rng.mostly(rng.money(), "9999.99", "10000.00"),
        "created_at": rng.mostly(rng.moment(), None),
    }


def _generate_notification(rng: _RandomDataGenerator) -> dict:
    notification_type = rng.pick(
        None, "Billing alert", "Payment alert", "Payment alert", "Payment reminder"
    )
    return {
        "subscriber_id": rng.skewed(_SUBSCRIBER_IDS),
        "notification_type": rng.mostly(notification_type, "Fraud alert", rate=0.025),
        "sent_date": rng.mostly(
            rng.moment(), None, "2025-06-17 00:00:00", "2025-06-16 23:59:59"
        ),
        "status": rng.pick(None, "SENT", "READ", "FAILED", "FAILED"),
        "channel": rng.pick(None, "SMS", "APP"),
    }


def _generate_payment_request(
    rng: _RandomDataGenerator, invoice_ids: list[int]
) -> dict:
    return {
        # The unknown IDs are the ones that will be assigned to the next invoices created.
        "invoice_id": rng.mostly(rng.skewed(invoice_ids), None, 450, 451, 452),
        "payment_date": rng.mostly(rng.moment(), None),
        "payment_amount": rng.mostly(rng.money(), None, "0.00", "-1.00"),
        "payment_method": rng.mostly("Card", None, "", "😀" * 20, "x" * 21, rate=0.2),
    }


def _generate_feeds(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    feeds = {"subscriber_feed": [], "tariff_feed": [], "plan_feed": [], "cdr_feed": []}
    faults = rng.sample(["no tariffs", "bad tariff", "bad enrolment and cost", None], 4)
    for file_date, fault in zip(FILE_DATES, [None, *faults]):
        daily_feeds = {
            "subscriber_feed": _generate_subscriber_feed(rng),
            "tariff_feed": _generate_tariff_feed(rng, fault),
            "plan_feed": _generate_plan_feed(
                rng, tables["subscriber_plans"], feeds["plan_feed"], fault
            ),
            "cdr_feed": _generate_cdr_feed(
                rng, tables["cdrs"], feeds["cdr_feed"], fault
            ),
        }
        for name, rows in daily_feeds.items():
            source_file_names = [
                None,
                "",
                f"cdr_data_{file_date:%Y%m%d}.csv",
                'a "b", c.csv',
            ]
            feeds[name] += [
                {
                    **row,
                    "file_date": file_date,
                    "source_file_name": rng.choice(source_file_names),
                }
                for row in rows
            ]
    for name in ("subscriber_feed", "tariff_feed"):
        feeds[name] = _assign_ids(
            "record_no", rng.sample(feeds[name], len(feeds[name]))
        )
        rng.shuffle(feeds[name])
    return feeds


def _generate_subscriber_feed(rng: _RandomDataGenerator) -> list[dict]:
    malformed_msisdns = [
        None,
        "",
        "27100000001",
        "+2710000000",
        f"{HOT_MSISDN} ",
        "+27" + "1" * 18,
    ]
    return [
        {
            "msisdn": msisdn,
            "first_name": rng.mostly(
                rng.mostly("Ann", *_NAMES, rate=0.4), None, "x" * 101
            ),
            "last_name": rng.mostly("Ann", "", rate=0.02),
            "date_of_birth": rng.mostly(
                "1990-01-01", None, "", *_INVALID_DATES, rate=0.08
            ),
            "email_address": rng.mostly(
                None, "", "a@b.test", "a@b", "é@b.test", "a.b@c"
            ),
            "registration_date": rng.mostly("2020-01-01", None, "2024-02-29"),
            "status": rng.mostly(
                "ACTIVE", None, "INACTIVE", "TERMINATED", " active", "actıve"
            ),
        }
        for msisdn in [
            *[HOT_MSISDN] * 20,
            *MSISDNS[:-2],
            *MSISDNS[:6],
            *NEW_MSISDNS,
            *malformed_msisdns,
        ]
    ]


def _generate_tariff_feed(rng: _RandomDataGenerator, fault: str | None) -> list[dict]:
    rows = [
        {
            "plan_id": plan_id,
            "plan_name": rng.mostly(
                f"Plan {(plan_id or '').lstrip('0')}", None, rate=0.05
            ),
            "description": rng.pick(None, "", 'Talk, "more"', "é" * 200),
            "monthly_fee": rng.mostly(
                "+12.345", None, "0.004", "-1", "99999999.995", rate=0.15
            ),
            "call_rate_per_minute": rng.mostly(
                rng.pick("0.995", "0.5"), None, "-0.004"
            ),
            "sms_rate_per_message": rng.mostly("0.25", *_INVALID_NUMBERS, rate=0.05),
            "data_rate_per_mb": rng.pick("0.01", "0.6"),
            "data_limit_mb": rng.pick(None, "9.495", "-0.49", "99999999.99"),
            "voice_limit_minutes": "10.5",
            "sms_limit": rng.pick("", "0007"),
            "valid_from": rng.mostly("2025-01-01", None, "2025-13-01", rate=0.05),
            "valid_to": rng.mostly(None, "2025-01-01", "2024-12-31"),
        }
        for plan_id in [
            "1",
            "2",
            "3",
            "4",
            "5",
            "7",
            "07",
            "7",
            "20",
            "21",
            " 3",
            "x",
            "1" * 19,
            None,
        ]
    ]
    if fault == "no tariffs":
        return [{**row, "valid_to": "never"} for row in rows[: rng.pick(0, 2)]]
    if fault == "bad tariff":
        valid_row = {
            "plan_id": "30",
            "plan_name": "New",
            "monthly_fee": "1",
            "valid_from": _DATES[0],
        }
        invalid_fields = [
            ("plan_name", "Plan 9"),
            ("plan_name", "n" * 51),
            ("sms_limit", "-0.5"),
        ]
        rows.append(
            valid_row
            | dict([rng.pick(*invalid_fields, ("data_rate_per_mb", "-0.005"))])
        )
    return rows


def _generate_plan_feed(
    rng: _RandomDataGenerator,
    table_rows: list[dict],
    sent_rows: list[dict],
    fault: str | None,
) -> list[dict]:
    def build_row(template: dict) -> dict:
        start = template["plan_start_date"]
        return {
            "subscriber_msisdn": template["subscriber_msisdn"],
            "plan_id": template["plan_id"] and str(template["plan_id"]),
            "plan_start_date": start and str(start),
            "plan_end_date": rng.pick(
                None, "", "2025-06-15", "2025-08-01", "2025-09-01", "open"
            ),
        }

    new_rows = [
        {
            "subscriber_msisdn": rng.mostly(
                rng.skewed(MSISDNS + NEW_MSISDNS), None, "+270"
            ),
            "plan_id": rng.pick(
                "1", "2", "007", "20", "21", "30", "30", "6", "x", "+1", None
            ),
            "plan_start_date": rng.mostly(rng.choice(_DATES), None),
        }
        for _ in range(25)
    ]
    rows = map(
        build_row,
        new_rows
        + rng.sample(table_rows, 25)
        + rng.sample(sent_rows, min(25, len(sent_rows))),
    )
    rows_by_key = {
        (
            row["subscriber_msisdn"],
            str(row["plan_id"]).lstrip("0"),
            row["plan_start_date"],
        ): row
        for row in rows
    }
    unused_start_date = date(2026, 1, 1) + timedelta(days=len(sent_rows))
    duplicate_key_rows = [
        build_row(
            {
                "subscriber_msisdn": msisdn,
                "plan_id": "1",
                "plan_start_date": unused_start_date,
            }
        )
        for msisdn in MSISDNS[:4] * 3
    ]
    return [*rows_by_key.values()] * (
        2 if fault == "bad enrolment and cost" else 1
    ) + duplicate_key_rows


def _generate_cdr_feed(
    rng: _RandomDataGenerator,
    table_rows: list[dict],
    sent_rows: list[dict],
    fault: str | None,
) -> list[dict]:
    invalid_times = [
        None,
        "",
        "2025-06-01 24:00:00",
        "2025-06-01T10:00:00",
        "2025-02-29 10:00:00",
    ]
    edge_case_durations = [None, "-0.1", "-0", "99999.49", "99999.5", "100000", "x"]
    edge_case_costs = ["99999999.994", "99999999.995", "9" * 18, "R"]
    negative_cost = "-0.005" if fault == "bad enrolment and cost" else "-0.004"

    def build_row(template: dict) -> dict:
        return {
            "subscriber_msisdn": rng.mostly(
                template["subscriber_msisdn"], None, "+270", MSISDNS[-1]
            ),
            "call_type": rng.mostly(
                template["call_type"], "", "voice ", "MMS", rate=0.05
            ),
            "call_start_time": rng.mostly(
                template["call_start_time"], *invalid_times, rate=0.05
            ),
            "call_end_time": template["call_end_time"],
            "call_duration_sec": rng.mostly(
                rng.pick("59.5", "+007"), *edge_case_durations
            ),
            "destination_number": rng.mostly(
                rng.choice(_NAMES[:7]), None, "9" * 21, "é" * 20
            ),
            "call_cost": rng.mostly(
                rng.pick("1.005", None, negative_cost), *edge_case_costs
            ),
            "call_direction": rng.mostly(
                "OUTBOUND", None, "inbound", "BOTH", rate=0.05
            ),
        }

    new_rows = [_generate_cdr(rng) for _ in range(50)]
    rows = [
        *map(
            build_row,
            new_rows
            + rng.sample(table_rows, 15)
            + rng.sample(sent_rows, min(30, len(sent_rows))),
        )
    ]
    extreme_times = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ]
    extreme_time_row = {
        "subscriber_msisdn": rng.choice(MSISDNS),
        "call_start_time": rng.choice(extreme_times),
    }
    return [*rows, *rows[:8], dict.fromkeys(rows[0]) | extreme_time_row]
