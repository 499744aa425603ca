"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import clean_text, store, materialize_with_count


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and deduplicate them by text.

    Returns ``text``, ``label`` and a pseudorandom sort key, ``draw``. ``labels`` has ``doc_id`` and
    ``label``. Null ids, null labels, labels without a matching document and texts with conflicting
    labels are dropped.
    """
    unique_labels = labels.select("doc_id", "label").dropna().distinct()
    matched, count = materialize_with_count(
        unique_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter by hash; otherwise every partition sends its top rows to the single final task.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(count, 1)
    sampled = (
        matched.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "label")
        .limit(max_rows)
    )
    return store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy(clean_text("text").alias("text"))
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .select("text", "label", F.xxhash64("text").alias("draw"))
    )


def collect_sample(
    sample: DataFrame, max_rows: int, size: Column, max_size: int
) -> pa.Table:
    """Collect rows in ascending ``draw`` order, up to ``max_rows`` and a total of ``max_size``.

    Rows whose ``size`` exceeds a tenth of ``max_size`` are skipped.
    """
    eligible = sample.filter(size <= max_size // 10)
    head = (
        eligible.select("draw", size.alias("size"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_draws = head["draw"].to_numpy()[
        np.cumsum(head["size"].to_numpy()) <= max_size
    ]
    is_selected = (
        F.col("draw") <= int(selected_draws[-1])
        if len(selected_draws)
        else F.lit(False)
    )
    return eligible.filter(is_selected).toArrow().sort_by("draw")
