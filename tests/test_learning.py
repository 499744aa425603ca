"""Test model quality on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.functions.calendar import moment
from airledger.learning import examples
from airledger.learning.models import MODEL_LOG, score, train_classifier
from airledger.learning.segments import (
    SHARE_COLUMNS,
    compute_service_mix,
    train_segments,
)
from airledger.sources.tables import CDRS, INVOICES, PAYMENTS, SUBSCRIBERS
from tests.support.compare import assert_same_rows, values
from tests.support.exports import run_sql
from tests.support.odd_books import generate_edge_case_tables
from tests.support.rows import ANN, BEN, CAT, JUNE, cdr

_SUBSCRIBER_USAGE_SQL = """FROM subscribers JOIN cdrs ON subscriber_msisdn = msisdn GROUP BY subscriber_id"""
_CALL_MONTH_SQL = "strftime(call_start_time, '%Y-%m')"

# The rows each job should score, with their ground-truth values.
REFERENCE_QUERIES = {
    "learn_fraud_scores": """
        SELECT subscriber_id, subscriber_id % 5 = 0 AS held_out, (subscriber_id IN (
            SELECT subscriber_id FROM notifications WHERE notification_type = 'Fraud alert'
        ))::INTEGER AS label FROM subscribers""",
    "learn_churn_risk": f"""
        SELECT subscriber_id, subscriber_id % 5 = 0 AS held_out,
               bool_and({_CALL_MONTH_SQL} <> '2025-06')::INTEGER AS label
        {_SUBSCRIBER_USAGE_SQL} HAVING bool_or({_CALL_MONTH_SQL} = '2025-05')""",
    "learn_monthly_spend": f"""
        SELECT subscriber_id, subscriber_id % 5 = 0 AS held_out,
               coalesce(sum(call_cost) FILTER ({_CALL_MONTH_SQL} = '2025-05'), 0) AS may_cost,
               coalesce(sum(call_cost) FILTER ({_CALL_MONTH_SQL} = '2025-06'), 0) AS june_cost
        {_SUBSCRIBER_USAGE_SQL} HAVING min({_CALL_MONTH_SQL}) < '2025-06'""",
    "learn_late_payment_risk": """
        SELECT invoice_id, subscriber_id, (
            total_amount_due > 0
            OR count(payment_id) > count(*) FILTER (payment_date::DATE <= due_date)
        )::INTEGER AS label
        FROM invoices LEFT JOIN payments USING (invoice_id)
        WHERE strftime(due_date, '%Y-%m') = '2025-06'
        GROUP BY invoice_id, subscriber_id, total_amount_due
        HAVING total_amount_due > 0 OR count(payment_id) > 0""",
    "learn_usage_segments": """
        SELECT subscriber_msisdn, avg((call_type = 'VOICE')::INTEGER) AS voice_share,
               avg((call_type = 'SMS')::INTEGER) AS sms_share,
               avg((call_type = 'DATA')::INTEGER) AS data_share
        FROM cdrs WHERE call_type IN ('VOICE', 'SMS', 'DATA') GROUP BY ALL""",
}
MIN_AUC = {
    "learn_fraud_scores": 0.70,
    "learn_churn_risk": 0.78,
    "learn_late_payment_risk": 0.68,
}


def area_under_roc(predictions):
    positives = predictions["label"].sum()
    rank_sum = predictions["score"].rank()[predictions["label"] == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )


def make_toy_examples(spark, label_expr):
    return spark.range(200, numPartitions=1).selectExpr(
        "id",
        "id % 5 = 0 as held_out",
        f"int({label_expr}) as label",
        "struct(id / 9 as x) as features",
    )


@pytest.mark.parametrize("case", ["large", "crowded", "empty"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_rows_and_labels_match_reference_and_predictions_are_in_range(
    job, export, result
):
    expected = run_sql(export, REFERENCE_QUERIES[job])
    assert result.column_names[:-1] == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist(), expected.column_names)
    upper_bound = {"score": 1, "segment": 3, "forecast": 1e12}[result.column_names[-1]]
    assert all(0 <= value <= upper_bound for value in result[-1].to_pylist())


@pytest.mark.parametrize("case", ["large"])
@pytest.mark.parametrize("job", MIN_AUC)
def test_held_out_auc_meets_threshold(job, result):
    df = result.to_pandas()
    assert (
        area_under_roc(df[df["held_out"]] if "held_out" in df else df) >= MIN_AUC[job]
    )


@pytest.mark.parametrize(("job", "case"), [("learn_monthly_spend", "large")])
def test_forecast_beats_previous_month_baseline(result):
    df = result.to_pandas().query("held_out").astype(float)

    def rmsle(prediction_col):
        return np.sqrt(
            np.mean((np.log1p(df[prediction_col]) - np.log1p(df["june_cost"])) ** 2)
        )

    assert rmsle("forecast") <= 0.97 * rmsle("may_cost")


@pytest.mark.parametrize(("job", "case"), [("learn_usage_segments", "large")])
def test_segments_have_low_within_cluster_variance(result):
    df = result.to_pandas()
    points = df[SHARE_COLUMNS].to_numpy()
    centroids = df.groupby("segment")[SHARE_COLUMNS].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(df)), df["segment"]]
    assert (
        assigned_sq_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95


def test_two_distinct_service_mixes_produce_two_segments(warehouse, frame):
    call_types = {ANN: "SMS", BEN: "SMS", CAT: "DATA"}
    cdrs = [
        cdr(0, "2025-06-01", call_type, subscriber_msisdn=msisdn)
        for msisdn, call_type in call_types.items()
    ]
    segments = train_segments(warehouse, "mix", compute_service_mix(frame(CDRS, *cdrs)))
    segment_ids = [
        segment for _, segment in values(segments, "subscriber_msisdn", "segment")
    ]
    assert segment_ids in ([0, 0, 1], [1, 1, 0])


def test_held_out_labels_affect_evaluation_but_not_training(spark, warehouse):
    original = make_toy_examples(spark, "id > 90")
    flipped = make_toy_examples(spark, "(id > 90) != (id % 5 = 0)")
    scores = values(train_classifier(warehouse, "toy", original), "id", "score")
    assert values(train_classifier(warehouse, "toy", flipped), "id", "score") == scores
    assert values(warehouse.read(MODEL_LOG), "quality") == pytest.approx([0, 1])
    assert (
        values(
            score(warehouse, "toy", original.select("id", "features")), "id", "score"
        )
        == scores
    )


def test_single_class_training_data_produces_constant_score(spark, warehouse):
    scored = train_classifier(warehouse, "toy", make_toy_examples(spark, "id % 10 = 0"))
    assert set(values(scored, "score")) == {0}


def test_features_do_not_leak_target_month(stocked):
    warehouse = stocked(**generate_edge_case_tables())
    subscribers, cdrs, invoices, payments = map(
        warehouse.read, (SUBSCRIBERS, CDRS, INVOICES, PAYMENTS)
    )

    def build_usage_features(cdrs_df):
        examples_df = examples.build_spend_examples(subscribers, cdrs_df, JUNE)
        return values(examples_df, "subscriber_id", "features")

    def build_payment_features(payments_df):
        examples_df = examples.build_late_payment_examples(
            invoices, payments_df, subscribers, JUNE
        )
        return np.array(values(examples_df, "invoice_id", "features.*"))

    assert build_usage_features(cdrs) == build_usage_features(
        cdrs.where("call_start_time < '2025-06-01'")
    )
    masked_date = F.when(
        F.col("payment_date") < moment(datetime(2025, 6, 1)), F.col("payment_date")
    )
    masked_features = build_payment_features(
        payments.withColumn("payment_date", masked_date)
    )
    assert build_payment_features(payments) == pytest.approx(masked_features)


def test_spend_features_depend_only_on_usage(stocked):
    subscribers, cdrs = map(
        stocked(**generate_edge_case_tables()).read, (SUBSCRIBERS, CDRS)
    )
    backdated = subscribers.withColumn(
        "registration_date", F.to_date(F.lit("1999-01-01"))
    )
    original_features, backdated_features = (
        values(
            examples.build_spend_examples(df, cdrs, JUNE), "subscriber_id", "features"
        )
        for df in (subscribers, backdated)
    )
    assert original_features == backdated_features
