"""Running batch functions on the executors, and storing what lies between the steps of a job."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from importlib.resources import files
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.text import iter_text_slices
from airledger.sources.files import Files
from airledger.sources.scratch import (
    materialize_counted,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)

MAX_BROADCAST_ROWS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_PACKAGE_UPLOAD_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the executors, and keep batches of long texts small unless told else."""
    with _PACKAGE_UPLOAD_LOCK:
        _upload_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@cache
def _upload_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        folders = [("airledger", files("airledger"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    shared = Files(spark)
    path = (
        f"{shared.make_session_folder(get_shared_folder(spark))}/airledger-workers.zip"
    )
    shared.publish_bytes(path, content.getvalue())
    context.addPyFile(path)


def _start_task() -> None:
    _release_memory(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _release_memory(stage: int) -> None:
    """Workers outlive their jobs, so each gives back what earlier stages left in its allocators."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def clean_text(text: Column | str) -> Column:
    """A null text is empty, and bytes that are no UTF-8 become the replacement character."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def make_arrow_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that is computed from whole Arrow arrays of its arguments."""
    prepare_workers(SparkSession.active())

    def on_batch(*columns):
        _start_task()
        return compute(*columns)

    on_batch.__name__ = compute.__name__
    return F.arrow_udf(on_batch, returns)


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """The column that ``compute`` makes of the texts, which it gets in slices of bounded size."""

    def on_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in iter_text_slices(texts)]
        )

    on_slices.__name__ = compute.__name__
    return make_arrow_udf(on_slices, returns)(clean_text(text))


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task, cut into slices by the size of their ``text``."""
    _start_task()
    return (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    )


def tree_sum_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """The sum of the vectors that ``compute`` makes of each partition, added up in a tree."""
    prepare_workers(rows.sparkSession)

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"vector": [compute(batches).astype(np.float64).tobytes()]}
        )

    vectors = rows.mapInArrow(on_partition, "vector binary").rdd
    total = vectors.map(lambda row: np.frombuffer(row.vector)).treeAggregate(
        0, np.add, np.add, 4
    )
    return np.zeros(size) + total


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder, free the shuffles that made them, and read them back."""
    return materialize_with_count(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    with _settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize_counted(rows)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Store narrow ``rows``. They are broadcast if their count allows it, and else shuffled."""
    stored, count = materialize_with_count(rows)
    return F.broadcast(stored) if count <= MAX_BROADCAST_ROWS else stored


def store_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``job`` returns, and remove all that it stored on the way, even if it fails."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        rows = job()
        with _settings(spark, _MATERIALIZE_SETTINGS):
            rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Only what is changed here is put back, so jobs on several threads leave nothing behind."""
    before = {
        name: old
        for name, new in settings.items()
        if (old := spark.conf.get(name)) != new
    }
    try:
        for name in before:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
