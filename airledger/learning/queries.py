"""Model training and scoring queries that run on an exported billing dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.learning import examples
from airledger.learning.models import train_classifier, train_forecaster
from airledger.learning.segments import compute_service_mix, train_segments
from airledger.sources.dataset import BILLING_DATE, Dataset
from airledger.sources.tables import (
    CDRS,
    INVOICES,
    NOTIFICATIONS,
    PAYMENTS,
    SUBSCRIBERS,
)


def learn_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier using past alerts as labels and score every subscriber."""
    dataset = Dataset(spark, data_dir)
    fraud_examples = examples.build_fraud_examples(
        *dataset.read_all(SUBSCRIBERS, CDRS, NOTIFICATIONS)
    )
    return train_classifier(dataset.open_warehouse(), "fraud", fraud_examples)


def learn_late_payment_risk(
    spark: SparkSession, data_dir: str, month: date = BILLING_DATE
) -> DataFrame:
    """Predict the probability that each invoice due in ``month`` is not paid in full on time."""
    dataset = Dataset(spark, data_dir)
    payment_examples = examples.build_late_payment_examples(
        *dataset.read_all(INVOICES, PAYMENTS, SUBSCRIBERS), month
    )
    scored = train_classifier(
        dataset.open_warehouse(), "late_payment", payment_examples
    )
    return scored.filter("held_out").drop("held_out")


def learn_churn_risk(
    spark: SparkSession, data_dir: str, month: date = BILLING_DATE
) -> DataFrame:
    """Predict the churn probability in ``month`` for each subscriber active in the prior month."""
    dataset = Dataset(spark, data_dir)
    churn_examples = examples.build_churn_examples(
        *dataset.read_all(SUBSCRIBERS, CDRS), month
    )
    return train_classifier(dataset.open_warehouse(), "churn", churn_examples)


def learn_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each subscriber's June usage cost from the preceding months."""
    dataset = Dataset(spark, data_dir)
    spend_examples = examples.build_spend_examples(
        *dataset.read_all(SUBSCRIBERS, CDRS), BILLING_DATE
    )
    return train_forecaster(
        dataset.open_warehouse(), "spend", spend_examples
    ).withColumnsRenamed(
        {"previous_cost": "may_cost", "label": "june_cost", "score": "forecast"}
    )


def learn_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MSISDNs into four segments by their mix of voice, SMS and data usage."""
    dataset = Dataset(spark, data_dir)
    return train_segments(
        dataset.open_warehouse(), "segments", compute_service_mix(dataset.read(CDRS))
    )
