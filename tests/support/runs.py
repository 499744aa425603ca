"""Run catalog jobs concurrently on full exports, caching the result for each job and case."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from airledger.catalog import jobs
from airledger.operators.skew import HOT_KEY_SETTING
from tests.support.exports import get_provided_export_path, write_export
from tests.support.odd_books import generate_edge_case_tables

# Provided data, synthetic edge cases, the same edge cases with skew settings, and empty tables.
CASES = ("given", "odd", "crowded", "empty")


def create_skew_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and a ten-row hot-key threshold.

    The session time zone has a DST gap that overlaps calls in the edge-case data.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(HOT_KEY_SETTING, "10")
    return session


class Runs:
    def __init__(self, spark: SparkSession, folder: Path):
        edge_case_export = write_export(folder / "odd", generate_edge_case_tables())
        self.exports = {
            "given": get_provided_export_path("sf0.01"),
            "large": get_provided_export_path("sf0.1"),
            "odd": edge_case_export,
            "crowded": edge_case_export,
            "empty": write_export(folder / "empty", {}),
        }
        # Use separate sessions to isolate these runs from config changes made by other tests.
        self._sessions = dict.fromkeys(self.exports, spark.newSession())
        self._sessions["crowded"] = create_skew_session(spark)
        self._pool = ThreadPoolExecutor(4)
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, job: str, case: str) -> Future:
        def run_job() -> pa.Table:
            return jobs()[job](self._sessions[case], self.exports[case]).toArrow()

        if (job, case) not in self._started:
            self._started[job, case] = self._pool.submit(run_job)
        return self._started[job, case]

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)
