"""Skew-resistant running totals and row numbers.

A window function sends all rows of a key to one task. To avoid that, the rows of a hot key are
range-partitioned into slices of about equal size. Each slice is aggregated independently, then
combined with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.money import zero_if_null
from airledger.operators.skew import (
    find_hot_keys,
    lookup,
    materialize_if_large,
    get_shuffle_partitions,
)
from airledger.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# ``monotonically_increasing_id`` stores the row offset in the low bits, below the partition ID.
_ROW_OFFSET_BITS = 33


def assign_range_slices(
    rows: DataFrame, order: Sequence[str], at_least: int = 1
) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the partition ID as the slice number.

    Spark samples the range boundaries randomly, so the result is materialized to keep them stable.
    """
    partitioned_df = rows.repartitionByRange(
        max(at_least, get_shuffle_partitions(rows.sparkSession)), *order
    )
    return materialize(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, sorted by ``order``.

    Args:
        order: Ascending sort columns. Must order the rows of each key deterministically.
        sums: Output column names mapped to expressions to sum; 0 in a key's first row.
        maxima: Output column names mapped to expressions to take the maximum of; null in a key's
            first row.
    """
    maxima = maxima or {}
    is_hot_key = find_hot_keys(rows, keys)
    if is_hot_key is None:
        return _with_window_aggregates(rows, keys, order, sums, maxima)
    non_hot_df = _with_window_aggregates(
        rows.filter(~is_hot_key), keys, order, sums, maxima
    )

    sliced_df = assign_range_slices(rows.filter(is_hot_key), [*keys, *order])
    slice_aggregates_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[F.max(expr).alias(name) for name, expr in maxima.items()],
    )
    preceding_slices_df = _with_window_aggregates(
        slice_aggregates_df,
        keys,
        [SLICE_COLUMN],
        {f"_carried_{name}": F.col(name) for name in sums},
        {f"_carried_{name}": F.col(name) for name in maxima},
    ).drop(*sums, *maxima)
    within_slice_df = _with_window_aggregates(
        sliced_df, [*keys, SLICE_COLUMN], order, sums, maxima
    )
    hot_df = lookup(
        within_slice_df,
        materialize(preceding_slices_df),
        [*keys, SLICE_COLUMN],
        null_safe=True,
    ).withColumns(
        {name: F.col(name) + F.col(f"_carried_{name}") for name in sums}
        | {name: F.greatest(name, f"_carried_{name}") for name in maxima}
    )
    return non_hot_df.union(
        hot_df.select(*[F.col(name).cast(dtype) for name, dtype in non_hot_df.dtypes])
    )


def with_lookahead_sums(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    interval: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add sums over same-key ``events`` from each row's time to ``interval`` later, inclusive.

    ``rows`` must be distinct. To avoid a range join, each sum is computed as the difference
    between the running totals at the two ends of the interval.
    """
    side = F.col("_side")
    boundaries_df = rows.select(
        key, time_col, F.struct(*rows.columns).alias("_row")
    ).withColumn("_side", F.explode(F.lit([-1, 1])))
    boundaries_df = boundaries_df.withColumn(
        time_col,
        F.when(side > 0, F.col(time_col) + interval).otherwise(F.col(time_col)),
    )
    amount_cols = [expr.alias(name) for name, expr in sums.items()]
    timeline_df = boundaries_df.unionByName(
        events.select(key, time_col, F.lit(0).alias("_side"), *amount_cols),
        allowMissingColumns=True,
    )
    totals_df = with_preceding_aggregates(
        materialize_if_large(timeline_df),
        [key],
        [time_col, "_side"],
        {name: F.col(name) for name in sums},
    )
    return (
        totals_df.filter(side != 0)
        .groupBy(key, "_row")
        .agg(*[F.sum(side * F.col(name)).alias(name) for name in sums])
        .select("_row.*", *sums)
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    window = preceding_rows_window(keys, order)
    return rows.withColumns(
        {name: zero_if_null(F.sum(expr).over(window)) for name, expr in sums.items()}
        | {name: F.max(expr).over(window) for name, expr in maxima.items()}
    )


def number_without_gaps(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in ``order``, starting at ``first``, with a single shuffle.

    Tied rows get adjacent numbers. The input partition ID is used as a tie-breaker, so a large
    group of ties can be spread over several partitions.
    """
    sort_cols = [*order, "_origin"]
    indexed_df = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.select(
        to_consecutive_ids(indexed_df, "_place", first).alias(name), *rows.columns
    )


def to_consecutive_ids(materialized_df: DataFrame, id_col: str, first: int) -> Column:
    """Convert a materialized ``monotonically_increasing_id`` to consecutive IDs from ``first``.

    Rows with a null ``id_col`` get a null ID, and must have been last in their partition. Only one
    count per partition is collected to the driver.
    """
    partition_id = F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(
        materialized_df.filter(F.col(id_col).isNotNull())
        .groupBy(partition_id)
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return offset + F.col(id_col) % (1 << _ROW_OFFSET_BITS)
