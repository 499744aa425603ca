"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the common "aggregate, then join back" pattern, so such joins use ``lookup``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.scratch import materialize

HOT_KEY_SETTING = "spark.airledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the 2000 most frequent accounts for less than 1/2000 of the rows.
MAX_HOT_KEYS = 2000
_SAMPLES_PER_HOT_KEY = 50
_MAX_IN_LIST_KEYS = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_size)) <= get_broadcast_threshold(df.sparkSession)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` are small enough to process in one task."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    total_size = 0
    while leaves.hasNext():
        total_size += int(str(leaves.next().stats().sizeInBytes()))
    return total_size <= get_broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute."""
    return df if is_broadcastable(df) else materialize(df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Key counts are estimated from a sample. This affects only partitioning, never query results.
    """
    if is_broadcastable(df):
        return None
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.select(key_hash.alias("fingerprint"))
        .sample(fraction, seed=0)
        .groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    also: Column | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` with one or a few rows per key.

    The table is broadcast if it fits the broadcast threshold. If only the facts fit, their keys
    are broadcast to pre-filter the table. Otherwise the rows of each hot key are salted across all
    shuffle partitions, and only the table rows for those keys are replicated.

    Args:
        keys: Join keys, with the same names and types on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        also: An additional join condition.
        costly: Materialize large ``facts`` before hot key detection to avoid recomputing them.
    """
    join = partial(_join, how=how, null_safe=null_safe, also=also)
    if is_broadcastable(table):
        return join(facts, F.broadcast(table), keys)
    facts = materialize_if_large(facts) if costly else facts
    if is_broadcastable(facts):
        filtered_table = _join(
            table, F.broadcast(facts.select(*keys)), keys, "left_semi", null_safe
        )
        return join(facts, filtered_table, keys)
    is_hot_key = find_hot_keys(facts, keys)
    if is_hot_key is None:
        return join(facts, table, keys)
    if facts.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides, or they hash differently"
        )
    return join(
        _add_salt(facts, is_hot_key),
        _replicate_hot_keys(table, is_hot_key),
        [*keys, "_salt"],
    ).drop("_salt")


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins materialized ``facts`` to a lookup table.

    Hot key detection, shuffling and sorting run only once, and the facts are then cached. If an
    executor is lost, its cached partitions are rebuilt from storage.
    """
    if is_broadcastable(facts):
        yield partial(lookup, facts, keys=keys, how="inner")
        return
    is_hot_key, join_keys = find_hot_keys(facts, keys), [*keys, "_salt"]
    if is_hot_key is None:
        join_keys = list(keys)
    else:
        facts = _add_salt(facts, is_hot_key)
    partitioned_df = facts.repartition(
        get_shuffle_partitions(facts.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    partitioned_df.persist()
    try:
        yield lambda table: partitioned_df.join(
            table if is_hot_key is None else _replicate_hot_keys(table, is_hot_key),
            join_keys,
        )
    finally:
        partitioned_df.unpersist()


def build_pruning_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate matching every ``key`` value in ``df``, to prune a large table scan.

    A small key set becomes an IN list, so the scan can skip whole files. With too many keys, the
    predicate matches all rows.
    """
    key_rows = df.select(key).dropna().distinct().limit(_MAX_IN_LIST_KEYS + 1).collect()
    return (
        F.lit(True)
        if len(key_rows) > _MAX_IN_LIST_KEYS
        else F.col(key).isin([value for (value,) in key_rows])
    )


def _add_salt(facts: DataFrame, is_hot_key: Column) -> DataFrame:
    # Hash the input partition ID too: it spreads identical rows and is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *facts.columns)
    salt = F.pmod(row_hash, F.lit(get_shuffle_partitions(facts.sparkSession)))
    return facts.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))


def _replicate_hot_keys(table: DataFrame, is_hot_key: Column) -> DataFrame:
    max_salt = F.when(
        is_hot_key, get_shuffle_partitions(table.sparkSession) - 1
    ).otherwise(0)
    return table.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def with_exists_flag(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``table``, whose keys must be distinct.

    Optimized for the case where nearly all keys match. If the table is too large to broadcast, the
    missing keys are looked up instead, which usually avoids shuffling the facts.
    """
    keys_df, flag_on_match = table.select(*keys), True
    if not is_broadcastable(keys_df):
        missing_keys_df = (
            facts.select(*keys).distinct().join(keys_df, list(keys), "left_anti")
        )
        keys_df = materialize(missing_keys_df)
        flag_on_match = False
    flagged_df = lookup(
        facts,
        keys_df.withColumn(flag_col, F.lit(flag_on_match)),
        keys,
        null_safe=not flag_on_match,
    )
    return flagged_df.withColumn(
        flag_col, F.coalesce(flag_col, F.lit(not flag_on_match))
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    also: Column | None = None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    keys_match = F.expr(
        " AND ".join(f"`{key}` {operator} `{right_keys[key]}`" for key in keys)
    )
    condition = keys_match if also is None else keys_match & also
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
