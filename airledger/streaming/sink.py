"""Exactly-once streaming writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airledger.sources.scratch import scratch_scope
from airledger.sources.warehouse import Transaction, Warehouse

_PROGRESS_KEY = "streams"


def build_warehouse_writer(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch in its own transaction.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with the
    rows, so an already committed batch is detected and skipped. The caller sets a trigger and
    starts the writer, or passes it to ``run_until_caught_up``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == warehouse.snapshot().progress.get(_PROGRESS_KEY, {}).get(name):
            # Spark only commits aggregation state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
            process_batch(tx, batch_df)
            tx.progress.setdefault(_PROGRESS_KEY, {})[name] = batch_id

    return build_checkpointed_writer(warehouse, name, stream).foreachBatch(commit_batch)


def build_checkpointed_writer(
    warehouse: Warehouse, name: str, stream: DataFrame
) -> DataStreamWriter:
    """Build a writer that stores its checkpoint under the warehouse root."""
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Resume streams from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
