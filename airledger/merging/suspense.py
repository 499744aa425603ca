"""Reprocess CDRs that arrived late or whose MSISDN was missing from that day's subscriber file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.merging.cdrs import insert_cdrs_once
from airledger.sources.feeds import CDR_FEED
from airledger.sources.scratch import materialize
from airledger.sources.tables import SUBSCRIBERS
from airledger.sources.warehouse import Warehouse
from airledger.staging.late_files import LATE_DELIVERY
from airledger.staging.rejects import QUARANTINE, quarantine, read_quarantined_records
from airledger.staging.screening import validate_cdrs_against_core, select_staged_rows


def reprocess_suspended_usage(warehouse: Warehouse) -> DataFrame:
    """Revalidate suspended CDRs against the subscriber table and insert the valid ones.

    Records whose MSISDN is still unknown stay suspended, and those that now fail a validation rule
    stay quarantined under that rule. Returns the inserted records. The operation is idempotent.
    """
    is_suspended = F.col("outcome").isin("UNKNOWN_SUBSCRIBER", LATE_DELIVERY)
    with warehouse.transaction() as tx:
        suspended_cdrs = (
            read_quarantined_records(tx, CDR_FEED).filter(is_suspended).drop("outcome")
        )
        validated = materialize(
            validate_cdrs_against_core(suspended_cdrs, tx.read(SUBSCRIBERS))
        )
        other_quarantined = tx.read(QUARANTINE).filter(
            ~is_suspended | (F.col("feed") != CDR_FEED.name)
        )
        tx.replace(QUARANTINE, other_quarantined)
        quarantine(tx, {CDR_FEED: validated})
        return insert_cdrs_once(tx, select_staged_rows(CDR_FEED, validated))
