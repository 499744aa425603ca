"""Fraud detection queries that run on an exported billing dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.fraud import networks, signals
from airledger.fraud.cases import open_cases
from airledger.learning.examples import build_fraud_examples
from airledger.learning.models import train_classifier
from airledger.sources.dataset import AS_OF, Dataset
from airledger.sources.tables import CDRS, INVOICES, NOTIFICATIONS, SUBSCRIBERS


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outgoing calls that overlap an earlier call from the same MSISDN."""
    return signals.detect_overlapping_calls(Dataset(spark, data_dir).read(CDRS))


def daily_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an MSISDN's spend far exceeds its recent daily average."""
    return signals.detect_spend_spikes(Dataset(spark, data_dir).read(CDRS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts linked to the same person or household, with their combined debt."""
    return networks.resolve_households(
        *Dataset(spark, data_dir).read_all(SUBSCRIBERS, INVOICES)
    )


def fraud_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call graph distance from each subscriber to the nearest one with a fraud alert."""
    dataset = Dataset(spark, data_dir)
    return networks.compute_distance_to_flagged(
        *dataset.read_all(SUBSCRIBERS, CDRS, NOTIFICATIONS)
    )


def call_graph_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's PageRank in the call graph."""
    return networks.compute_subscriber_pagerank(
        *Dataset(spark, data_dir).read_all(SUBSCRIBERS, CDRS)
    )


def fraud_case_queue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Combine all fraud signals into ranked cases and raise alerts for the urgent ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.open_warehouse(SUBSCRIBERS, CDRS, INVOICES, NOTIFICATIONS)
    examples = build_fraud_examples(*dataset.read_all(SUBSCRIBERS, CDRS, NOTIFICATIONS))
    return open_cases(warehouse, train_classifier(warehouse, "fraud", examples), as_of)
