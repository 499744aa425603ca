"""Atomic multi-table transactions on Parquet.

Parquet supports neither updates nor transactions, but an invoice must never be visible without its
history row and notification. Each write therefore goes to a new folder, and a small commit file
then lists the folders that make up each table. A job that fails before committing has no effect.
Committed files are never overwritten or deleted, so running reports are isolated from loads.

A warehouse supports a single writer at a time. Jobs and streams sharing a ``Warehouse`` instance
are serialized by a lock; any other concurrent writer is rejected at commit time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime
from threading import RLock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.functions.calendar import date_of, moment
from airledger.operators.running import to_consecutive_ids
from airledger.operators.skew import has_small_inputs
from airledger.sources.files import Files
from airledger.sources.revisions import apply_revisions, diff_rows
from airledger.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, materialize_with_metric
from airledger.sources.tables import Table

_USER_COLUMNS = ("created_by", "changed_by")


class ConcurrentWriteError(RuntimeError):
    """Another writer committed while this transaction was open."""


@dataclass
class _TableManifest:
    """Per-table metadata stored in a commit."""

    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    superseded: list[str] = field(default_factory=list)
    next_id: int | None = None

    def clear(self, partitions: Collection[str] | None) -> None:
        if partitions is None:
            self.folders, self.adopted, self.superseded = [], None, []
            return
        self.folders = [
            path
            for path in self.folders
            if _parse_partition_value(path) not in partitions
        ]
        if self.adopted:
            self.superseded = sorted({*self.superseded, *partitions})


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Snapshot:
    """A view of the tables and saved job progress as of one commit."""

    def __init__(self, spark: SparkSession, root: str, commit: Mapping[str, Any]):
        self.spark = spark
        self.root = root
        self.progress: dict[str, Any] = deepcopy(commit.get("progress", {}))
        self._files = Files(spark)
        self._tables = defaultdict(_TableManifest)
        for name, manifest in deepcopy(commit.get("tables", {})).items():
            self._tables[name] = _TableManifest(**manifest)

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """A table's rows. With ``partitions``, the folders of other partitions are not opened.

        ``choose`` keeps some rows by their identifying columns, before any revision is applied.
        """
        df = key_filter(self._read_stored(table, partitions))
        if not self._tables[table.revisions.name].folders:
            return df
        return apply_revisions(
            table, df, key_filter(self._read_stored(table.revisions, partitions))
        )

    def _read_stored(
        self, table: Table, partitions: Collection[str] | None
    ) -> DataFrame:
        if partitions is not None and not table.split_by:
            raise ValueError(f"{table.name} has no partitions")
        manifest = self._tables[table.name]
        folders = [
            folder
            for folder in manifest.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if manifest.adopted is None:
            return self._read_folders(table, folders)
        df = self.spark.read.schema(table.schema).parquet(manifest.adopted)
        if partitions is not None:
            df = df.filter(table.partitioning.holds(partitions))
        if manifest.superseded:
            df = df.filter(~F.expr(table.partitioning.holds(manifest.superseded)))
        df = df.select(*table.columns)
        return df.union(self._read_folders(table, folders)) if folders else df

    def partitions(self, table: Table) -> list[str]:
        """List the partitions that have been written to a partitioned table."""
        folders = (
            self._tables[table.name].folders
            + self._tables[table.revisions.name].folders
        )
        return sorted(set(map(_parse_partition_value, folders)))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed runs; safe to delete while no job runs."""
        orphaned = []
        for name in self._files.names(self.root):
            live, table_path = set(self._tables[name].folders), f"{self.root}/{name}"
            partitioned_batches = {folder.partition("/")[0] for folder in live} - live
            for batch_id in self._files.names(table_path):
                folders = [batch_id]
                if batch_id in partitioned_batches:
                    folders = [
                        f"{batch_id}/{part}"
                        for part in self._files.names(f"{table_path}/{batch_id}")
                    ]
                orphaned += [
                    f"{table_path}/{folder}" for folder in folders if folder not in live
                ]
        return orphaned

    def _read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            nulls = [
                f"cast(null as {dtype}) as {name}"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*nulls).filter(F.lit(False))
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *[f"{self.root}/{table.name}/{folder}" for folder in folders]
        )


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads within the transaction see its own writes.

    Multiple threads may write concurrently; writes to the same table are serialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        commit: Mapping[str, Any],
        user: str,
        time: datetime,
    ):
        super().__init__(spark, root, commit)
        self.user = F.lit(user)
        self.now = moment(time)
        self._locks = defaultdict(RLock)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a table's contents, without copying or modifying it."""
        self._tables[table.name] = _TableManifest(adopted=path)
        self._tables[table.revisions.name] = _TableManifest()

    @contextmanager
    def attempt(self, *tables: Table) -> Iterator[None]:
        """Roll back writes to ``tables`` if the block raises. It must be their only writer."""
        names = [target.name for table in tables for target in (table, table.revisions)]
        savepoint = {name: deepcopy(self._tables[name]) for name in names}
        try:
            yield
        except BaseException:
            self._tables.update(savepoint)
            raise

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        rank: Column | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append rows and return them as written, with generated ids, audit columns and defaults.

        Pass a contiguous, zero-based ``rank`` to avoid materializing the rows to assign ids.
        Set ``rebalance=False`` to skip the shuffle when rows are already clustered by partition.
        """
        with self._locks[table.name]:
            if rank is not None:
                df = df.withColumn(table.generated_id, rank + self.next_id(table))
            folders = self._write(table, df, rebalance)
            self._tables[table.name].folders += folders
        return self._read_folders(table, folders)

    def append_records(
        self, table: Table, records: Sequence[Mapping[str, Any]]
    ) -> None:
        """Append a small number of records built on the driver, such as log entries."""
        if records:
            df = self.spark.createDataFrame(pa.Table.from_pylist(list(records)))
            self.append(table, df.coalesce(1))

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Truncate a table or the given partitions. Generated ids are not reused."""
        with self._locks[table.name]:
            if table.generated_id:
                self.next_id(table)
            for target in (table, table.revisions):
                self._tables[target.name].clear(partitions)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, with ``df``.

        Set ``rebalance=False`` to skip the shuffle when rows are already clustered by partition.
        """
        with self._locks[table.name]:
            return self._install(table, self._write(table, df, rebalance), partitions)

    def move(
        self,
        source: Table,
        target: Table,
        df: DataFrame,
        condition: Column,
        partitions: list[str],
    ) -> DataFrame:
        """Append rows matching ``condition`` to ``target``; the rest overwrite ``source`` partitions.

        ``df`` is computed and written once. ``target`` must have the same partitioning as
        ``source`` and include all its columns. Returns the moved rows as written.
        """
        target_only = {
            name: F.when(condition, F.col(name))
            for name in {*target.columns} - {*source.columns}
        }
        tagged_df = self._complete(target, df).withColumns(
            {"leaves": condition, **target_only}
        )
        batch_id, folders = uuid4().hex, {}
        with self._files.draft_folder(self.root) as temp_dir:
            writer = tagged_df.selectExpr("*", *source.folder_columns).write.options(
                **NO_SUCCESS_MARKER_OPTIONS
            )
            writer.partitionBy("leaves", *source.split_by).parquet(f"{temp_dir}/rows")
            for table, flag in ((source, "false"), (target, "true")):
                if self._files.exists(output_path := f"{temp_dir}/rows/leaves={flag}"):
                    self._files.move(
                        output_path, f"{self.root}/{table.name}/{batch_id}"
                    )
                folders[table] = self._partition_folders(table, batch_id)
        with self._locks[source.name], self._locks[target.name]:
            self._install(source, folders[source], partitions)
            self._tables[target.name].folders += folders[target]
        return self._read_folders(target, folders[target])

    def revise(
        self, table: Table, df: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert using merge-on-read: write only ``df``, as revisions applied at read time.

        If ``instead_of`` is given, its stored rows are deleted unless also in ``df``, and only the
        diff is written. Rewriting the partitions, as compaction does, merges in the revisions.
        """
        df = self._complete(table, df)
        if instead_of is None:
            changes_df = df.withColumn("present", F.lit(True))
        else:
            changes_df = diff_rows(instead_of.select(*table.columns), df)
        with self._locks[table.name]:
            revision = self.next_id(table.revisions)
            self.append(
                table.revisions, changes_df.withColumn("revision", F.lit(revision))
            )
            self._reserve(table.revisions, revision)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str] = ()) -> None:
        """Upsert ``df`` into the table, matching keys with null-safe equality.

        Keys must be unique and rows must not change partition, because only the partitions present
        in ``df`` are rewritten. ``df`` is evaluated more than once.
        """
        partitions, keys = self.partitions_in(table, df), keys or [table.key]
        keys_df = df.select(*[F.col(key).alias(f"_gone_{key}") for key in keys])
        join_condition = [F.col(key).eqNullSafe(F.col(f"_gone_{key}")) for key in keys]
        unmatched_df = self.read(table, partitions).join(
            keys_df, join_condition, "left_anti"
        )
        self.replace(
            table, unmatched_df.unionByName(self._complete(table, df)), partitions
        )

    def number(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign the next consecutive ids, in row order, to rows without an id.

        The rows are materialized first, so ids remain stable if executors are lost later.
        """
        id_column = table.generated_id
        position = F.monotonically_increasing_id()
        existing_id = F.col(id_column) if id_column in df.columns else F.lit(None)
        if id_column in df.columns:
            df = df.sortWithinPartitions(existing_id.isNotNull())
        indexed_df = df.withColumn("_place", position).withColumn(
            "_place", F.when(existing_id.isNull(), F.col("_place"))
        )
        materialized_df, (count, max_position) = materialize_with_metric(
            indexed_df,
            F.array(F.count("_place"), F.coalesce(F.max("_place"), F.lit(-1))),
        )
        with self._locks[table.name]:
            first_id = self.next_id(table)
            is_contiguous = max_position + 1 == count
            new_id = (
                F.col("_place") + first_id
                if is_contiguous
                else to_consecutive_ids(materialized_df, "_place", first_id)
            )
            self._reserve(table, first_id + count - 1)
        return materialized_df.withColumn(
            id_column, F.coalesce(existing_id, new_id)
        ).drop("_place")

    def next_id(self, table: Table) -> int:
        """Return the next available id, one above the table's high-water mark."""
        with self._locks[table.name]:
            manifest = self._tables[table.name]
            if manifest.next_id is None:
                max_id = None
                if manifest.adopted:
                    max_id = self.read(table).agg(F.max(table.generated_id)).first()[0]
                manifest.next_id = 1 if max_id is None else max_id + 1
            return manifest.next_id

    @staticmethod
    def partitions_in(table: Table, df: DataFrame) -> list[str] | None:
        """Return the partitions (days or months) in ``df``, or None for an unpartitioned table."""
        if not table.split_by:
            return None
        spec = table.partitioning
        dates_df = df.select(date_of(spec.column).alias(spec.column)).distinct()
        return sorted(
            {partition for (partition,) in dates_df.selectExpr(spec.label).collect()}
        )

    def as_commit(self) -> dict[str, Any]:
        tables = {
            name: asdict(manifest)
            for name, manifest in self._tables.items()
            if manifest != _TableManifest()
        }
        return {"tables": tables, "progress": self.progress}

    def _install(
        self, table: Table, folders: list[str], partitions: Collection[str] | None
    ) -> DataFrame:
        if partitions is not None and (
            unexpected := {*map(_parse_partition_value, folders)} - {*partitions}
        ):
            raise ValueError(
                f"{table.name}: rows belong to other partitions: {sorted(unexpected)}"
            )
        self.clear(table, partitions)
        self._tables[table.name].folders += folders
        return self._read_folders(table, folders)

    def _reserve(self, table: Table, max_id: int | None) -> None:
        if max_id is not None:
            self._tables[table.name].next_id = max(self.next_id(table), max_id + 1)

    def _complete(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with their defaults."""

        def get_default(name: str) -> Column:
            if name in table.stamped:
                return self.now
            return (
                self.user if name in _USER_COLUMNS else F.lit(table.defaults.get(name))
            )

        missing = {
            name: get_default(name) for name in table.columns if name not in df.columns
        }
        casts = [
            f"cast({name} as {dtype}) as {name}"
            for name, dtype in table.columns.items()
        ]
        return df.withColumns(missing).selectExpr(*casts)

    def _write(self, table: Table, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Write ``df`` to a new batch folder; return it or its partition folders, if non-empty."""
        if table.generated_id and table.generated_id not in df.columns:
            if has_small_inputs(df):
                # A single task generates consecutive ids and writes one file per partition.
                new_id = F.monotonically_increasing_id() + self.next_id(table)
                df = df.coalesce(1).withColumn(table.generated_id, new_id)
                rebalance = False
            else:
                df = self.number(table, df)
        df = self._complete(table, df).selectExpr("*", *table.folder_columns)
        if table.split_by and rebalance:
            df = df.hint("rebalance", *table.split_by)
        metrics = [F.count("*").alias("rows")]
        if table.generated_id:
            metrics.append(F.max(table.generated_id).alias("top_id"))
        observation, batch_id = Observation(), uuid4().hex
        writer = df.observe(observation, *metrics).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*table.split_by).parquet(
            f"{self.root}/{table.name}/{batch_id}"
        )
        self._reserve(table, observation.get.get("top_id"))
        if table.split_by:
            return self._partition_folders(table, batch_id)
        return [batch_id] if observation.get["rows"] else []

    def _partition_folders(self, table: Table, batch_id: str) -> list[str]:
        return [
            f"{batch_id}/{name}"
            for name in self._files.names(f"{self.root}/{table.name}/{batch_id}")
        ]


class Warehouse:
    """The tables under one root folder. ``user`` and ``clock`` populate the audit columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        user: str = "SYSTEM",
        clock: Callable[[], datetime] = datetime.now,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.user = user
        self.clock = clock
        self._turn = RLock()
        self._files = Files(spark)
        commits = self._files.names(f"{self.root}/_commits")
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        version = self._version
        while self._files.exists(self._commit_path(version + 1)):
            version += 1
        self._version = version
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._commit(self.version))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        with self._turn:
            version = self.version
            tx = Transaction(
                self.spark, self.root, self._commit(version), self.user, self.clock()
            )
            yield tx
            try:
                self._files.publish_text(
                    self._commit_path(version + 1), json.dumps(tx.as_commit())
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} changed during the transaction"
                ) from error

    def _commit(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self._files.read_text(self._commit_path(version)))
            if version
            else {}
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"
