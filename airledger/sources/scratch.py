"""Working folders and intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write options that skip the _SUCCESS marker, for paths exposed only after the write completes.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return get_shared_folder(spark)


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique output path for one run. The output is retained after the session ends."""
    return f"{get_shared_folder(spark)}/airledger-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when its scope or the application ends."""
    folder = _scope.get() or _get_session_folder(spark, get_shared_folder(spark))
    return f"{folder}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running jobs."""
    with Files(spark).draft_folder(get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return Files(spark).make_session_folder(parent)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage and freezes non-deterministic values. Unlike a cache, the result
    survives executor loss.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(rows, F.count("*"))
