"""Replay stored rows as a stream to rebuild a streaming table or test restart recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.sources.files import Files


class Replay:
    """File stream source that delivers rows in two parts: ``is_early`` rows, then the rest."""

    PARTS = ("early", "rest")

    def __init__(self, rows: DataFrame, is_early: Column, folder: str):
        spark = rows.sparkSession
        self._files = Files(spark)
        self._folder = folder
        part = F.when(is_early, "early").otherwise("rest")
        rows.withColumn("part", part).write.partitionBy("part").parquet(
            f"{folder}/waiting"
        )
        self._files.make_folder(f"{folder}/landed")
        self.stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/landed/*")

    def land(self, part: str) -> None:
        pending_path = f"{self._folder}/waiting/part={part}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self._folder}/landed/{part}")
