"""The audit trail: an image of every row that a job inserts, updates or deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.sources.tables import HISTORY_TABLES, Table
from airledger.sources.warehouse import Transaction

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def record_history(
    tx: Transaction,
    table: Table,
    images: DataFrame,
    change_type: str | None = None,
    *,
    consecutive: bool = False,
) -> DataFrame:
    """Append row images to a core table's history table and return the written rows.

    ``images`` holds after-images for inserts and updates, and before-images for deletes. If
    ``change_type`` is omitted, ``images`` must have a column of that name. Set ``consecutive`` when
    the row ids have no gaps or duplicates, as with newly assigned ids, so that the audit ids can be
    derived from them.
    """
    if change_type:
        images = images.withColumn("change_type", F.lit(change_type))
    rank = (
        F.col(table.key) - images.agg(F.min(table.key)).first()[0]
        if consecutive
        else None
    )
    return tx.append(HISTORY_TABLES[table], images, rank=rank)
