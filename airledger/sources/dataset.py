"""A read-only warehouse export: one folder with a ``<table>.parquet`` for each table.

Each function in a package's ``queries`` module runs one job on an export. Jobs that write get
their own new warehouse, so the export itself is never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.parallel import run_in_parallel, union_all
from airledger.sources.feeds import FEEDS, Feed
from airledger.sources.inbox import Inbox
from airledger.sources.scratch import new_run_folder
from airledger.sources.tables import CORE_TABLES, Table
from airledger.sources.warehouse import Warehouse

# The export's snapshot date (end of day), and the month due for billing at that point.
AS_OF = date(2025, 6, 30)
BILLING_DATE = date(2025, 6, 1)


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table.name))

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records. For ordered feeds, ``record_no`` becomes ``position``."""
        record_no_ddl = "record_no bigint, " if feed.ordered else ""
        schema = f"{record_no_ddl}file_date date, {feed.csv_schema}"
        raw_records = self.spark.read.schema(schema).parquet(self._path(feed.name))
        position = [F.col("record_no").alias("position")] if feed.ordered else []
        return raw_records.select("file_date", *feed.texts(), *position)

    def all_records(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.records(feed) for feed in feeds}

    def file_dates(self, *feeds: Feed) -> list[date]:
        dates = union_all(
            self.records(feed).select("file_date") for feed in feeds
        ).distinct()
        return sorted(row.file_date for row in dates.collect())

    @cached_property
    def run_folder(self) -> str:
        """The output folder for a job run on this export."""
        folder = new_run_folder(self.spark)
        logging.getLogger(__name__).info("this job writes to %s", folder)
        return folder

    def open_warehouse(self, *tables: Table) -> Warehouse:
        """Create a warehouse with ``tables`` seeded from the export and all other tables empty."""
        warehouse = Warehouse(self.spark, f"{self.run_folder}/warehouse")
        with warehouse.transaction() as tx:
            for table in tables:
                tx.adopt(table, self._path(table.name))
        return warehouse

    def copy_into(self, warehouse: Warehouse) -> None:
        """Copy the core tables into an unused warehouse, partitioned by month."""
        if warehouse.version:
            raise FileExistsError(f"{warehouse.root} is already in use")
        with warehouse.transaction() as tx:
            run_in_parallel(
                self.spark, *[partial(tx.append, t, self.read(t)) for t in CORE_TABLES]
            )

    def write_from(self, warehouse: Warehouse) -> None:
        """Export the core tables from a consistent snapshot. Never overwrites existing data."""
        snapshot = warehouse.snapshot()
        for table in CORE_TABLES:
            snapshot.read(table).write.parquet(self._path(table.name))

    def open_inbox(self, feeds: Iterable[Feed] = FEEDS) -> Inbox:
        """Create an inbox containing the raw records of ``feeds`` as dated CSV files."""
        inbox = Inbox(
            self.spark, f"{self.run_folder}/inbox", f"{self.run_folder}/archive"
        )
        run_in_parallel(
            self.spark, *[partial(inbox.deliver, f, self.records(f)) for f in feeds]
        )
        return inbox

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
