"""Tests that core table constraint checks detect violations without false positives."""

from __future__ import annotations

import pytest

from airledger.quality.queries import check_core_constraints
from tests.support import rows
from tests.support.compare import values
from tests.support.exports import write_export
from tests.support.rows import ANN, BEN


@pytest.mark.parametrize("case", ["given", "empty"])
@pytest.mark.parametrize("job", ["check_core_constraints"])
def test_valid_data_has_no_violations(result):
    assert set(result["violations"].to_pylist()) == {0}


def test_each_constraint_type_detects_violations(spark, tmp_path):
    tables = {
        "subscribers": [
            rows.subscriber(1, ANN, "GONE", email_address="nowhere"),
            rows.subscriber(2, ANN, None, last_name=None),
        ],
        "tariff_plans": [
            rows.make_tariff(plan_name="n" * 51, sms_limit=-1, valid_to="2024-12-31")
        ],
        "subscriber_plans": [rows.make_enrolment(1, BEN), rows.make_enrolment(2, BEN)],
        "invoices": [rows.invoice(1, 1, 0, billing_period_end="2025-05-01")],
        "payments": [{"payment_id": 1, "invoice_id": 1, "payment_amount": 0}],
    }
    report_df = check_core_constraints(spark, write_export(tmp_path, tables))
    assert values(report_df.filter("violations > 0"), "rule", "violations") == [
        ("billing_period_end after start", 1),
        ("email_address shape", 1),
        ("last_name required", 1),
        ("msisdn unique", 1),
        ("payment_amount positive", 1),
        ("plan_name width", 1),
        ("sms_limit not negative", 1),
        ("status in list", 1),
        ("subscriber_msisdn in subscribers", 2),
        ("valid_to not before start", 1),
    ]
