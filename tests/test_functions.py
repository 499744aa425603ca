"""Test field formats, usage charges and notification messages against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airledger.functions import formats
from airledger.functions.calendar import day, month_bounds, month_labels
from airledger.functions.messages import bill_message, receipt_message
from airledger.functions.rating import usage_charge


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


# The phone numbers and email addresses are synthetic.
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            formats.is_valid_msisdn,
            {
                "+27100000001": True,
                "+2710000000": False,
                "+27100000001\n": False,
                None: None,
            },
        ),
        (
            formats.is_valid_email,
            {"a.b+c@x.test": True, "a@x": False, "é@x.test": False},
        ),
        (formats.has_email_shape, {"é@x.test": True, "a.b@x": False}),
        (formats.is_foreign, {"+9991": True, "+27100000001": False, "112": False}),
        (formats.is_negative, {"-0.004": True, "-0.000": False, "+1": False}),
        (formats.ID.parse, {"007": 7, "+7": None, " 7": None, "1" * 19: None}),
        (
            formats.MONEY.parse,
            {"-1.005": Decimal("-1.01"), "99999999.995": None, "1e3": None, ".5": None},
        ),
        (formats.DATE.parse, {"2024-02-29": date(2024, 2, 29), "2025-02-29": None}),
        (
            formats.DATE.fits,
            {"2025-06-01": True, "2025-6-1": False, "2025-06-01 ": False},
        ),
        (
            formats.TIME.parse,
            {
                "2025-06-01 23:59:59": datetime(2025, 6, 1, 23, 59, 59),
                "2025-06-01 24:00:00": None,
            },
        ),
    ],
)
def test_field_formats(spark, function, expected):
    columns = [function(F.lit(text).cast("string")) for text in expected]
    assert evaluate(spark, *columns) == list(expected.values())


def test_voice_charge_rounds_up_to_whole_minutes(spark):
    usage = spark.sql(
        """SELECT explode(array(0L, 60L, 61L)) AS voice_secs, 3L AS data_mb, 2L AS sms_count,
                  0.99 AS call_rate_per_minute, 0.05 AS data_rate_per_mb,
                  0.30 AS sms_rate_per_message"""
    )
    charges = usage.select(usage_charge()).collect()
    assert [str(charge) for (charge,) in charges] == ["0.75", "1.74", "2.73"]


def test_notification_messages_use_fixed_width_format(spark):
    def build_bill_message(amount):
        return bill_message(
            day(date(2025, 6, 1)), F.lit(Decimal(amount)), day(date(2025, 7, 4))
        )

    receipts = [
        receipt_message(F.lit(Decimal(amount))) for amount in ("0.60", "10000.00")
    ]
    assert evaluate(
        spark,
        build_bill_message("1234.50"),
        build_bill_message("1000000.00"),
        *receipts,
    ) == [
        "Your bill for June      2025 is R   1,234.50. Due date: 04-Jul-2025",
        "Your bill for June      2025 is R###########. Due date: 04-Jul-2025",
        "Payment received: R    0.60 Thank you :)",
        "Payment received: R######## Thank you :)",
    ]


def test_month_bounds_and_labels():
    assert month_bounds(date(2024, 2, 10)) == (date(2024, 2, 1), date(2024, 2, 29))
    assert month_labels(date(2024, 11, 30), date(2025, 1, 1)) == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]
