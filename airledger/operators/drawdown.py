"""Deduct requested amounts from a balance in order, rejecting any that exceed what remains.

A rejection leaves the balance unchanged, so each request's outcome depends on the earlier ones.
A running sum resolves a key's requests up to the first rejection, which usually covers all of
them. The rest are folded sequentially, and hot keys are split into slices of bounded size that are
processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.money import zero_if_null
from airledger.operators.parallel import union_all
from airledger.operators.running import (
    SLICE_COLUMN,
    preceding_rows_window,
    assign_range_slices,
)
from airledger.operators.skew import find_hot_keys, lookup
from airledger.sources.scratch import materialize, materialize_counted

_ROWS_PER_SLICE = 100_000
_ROWS_PER_CHUNK = 128


def draw_down(requests: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add ``balance``, the key's remaining balance before each request is processed.

    ``requests`` needs two non-null integer columns: ``amount``, which must be non-negative, and
    ``opening``, which must be constant per key. A request is accepted if its amount is at most its
    ``balance``. Keys must not be null.
    """
    is_hot_key = find_hot_keys(requests, [key])
    if is_hot_key is None:
        return _fold_balances(requests, [key], order_col, "opening")
    hot_requests = requests.filter(is_hot_key)
    sliced = assign_range_slices(
        hot_requests, [key, order_col], at_least=hot_requests.count() // _ROWS_PER_SLICE
    )
    with_openings = lookup(
        sliced,
        _compute_slice_opening_balances(sliced, key, order_col),
        [key, SLICE_COLUMN],
        "inner",
    )
    hot_balances = _fold_balances(
        with_openings, [key, SLICE_COLUMN], order_col, "_slice_opening"
    ).drop(SLICE_COLUMN, "_slice_opening")
    return _fold_balances(
        requests.filter(~is_hot_key), [key], order_col, "opening"
    ).unionByName(hot_balances)


def _fold_balances(
    requests: DataFrame, group_cols: Sequence[str], order_col: str, opening_col: str
) -> DataFrame:
    """Add the running ``balance`` within groups of bounded size, using a single shuffle."""
    eligible_amount = F.when(
        F.col("amount") <= F.col(opening_col), F.col("amount")
    ).otherwise(0)
    spent = zero_if_null(
        F.sum(eligible_amount).over(preceding_rows_window(group_cols, [order_col]))
    )
    with_balance = requests.withColumn("balance", F.col(opening_col) - spent)
    is_resolved = eligible_amount <= F.col("balance")

    # Appending each balance copies the whole array, so process the requests in chunks.
    sorted_requests = F.sort_array(
        F.collect_list(F.struct(order_col, F.struct(*requests.columns).alias("row")))
    )
    chunk_starts = F.sequence(F.lit(1), F.size("_rows"), F.lit(_ROWS_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("_rows", start, _ROWS_PER_CHUNK)
    )
    folded = (
        with_balance.filter(~is_resolved)
        .groupBy(*group_cols)
        .agg(sorted_requests["row"].alias("_rows"), F.max("balance").alias("balance"))
        .select(chunks.alias("_items"), "balance")
        .select(
            _explode_running_balances(
                lambda balance, chunk: F.aggregate(
                    chunk, balance, _deduct_if_sufficient
                )
            )
        )
        .select(_explode_running_balances(_deduct_if_sufficient))
        .select("_items.*", "balance")
    )
    return with_balance.filter(is_resolved).union(folded)


def _deduct_if_sufficient(balance: Column, request: Column) -> Column:
    return balance - F.when(request["amount"] <= balance, request["amount"]).otherwise(
        0
    )


def _explode_running_balances(
    update_balance: Callable[[Column, Column], Column],
) -> Column:
    """Explode ``_items`` into rows, each with the running ``balance`` before that item."""
    balances = F.aggregate(
        "_items",
        F.array("balance").cast("array<bigint>"),
        lambda acc, item: F.array_append(
            acc, update_balance(F.element_at(acc, -1), item)
        ),
    )
    return F.inline(
        F.arrays_zip("_items", F.slice(balances, 1, F.size("_items")).alias("balance"))
    )


def _compute_slice_opening_balances(
    sliced: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Compute each slice's opening balance without folding the slices sequentially.

    Given a known opening balance, a request is small if its amount is at most half of it. As long
    as all small requests are accepted and all large ones rejected, a running sum gives the balance.
    The first exception, a small request rejected or a large one accepted, leaves less than half of
    the balance. Each pass therefore resolves all slices up to the first with an exception and folds
    that slice, and the next pass starts with less than half the balance. A balance of ``b`` takes
    at most ``log2(b) + 2`` passes, regardless of the number of requests.
    """
    known_balances, pending_count = materialize_counted(
        sliced.groupBy(key).agg(
            F.min(SLICE_COLUMN).alias("_from"), F.min("opening").alias("_known")
        )
    )
    opening_dfs = []
    while pending_count:
        remaining = lookup(sliced, known_balances, [key], "inner").filter(
            F.col(SLICE_COLUMN) >= F.col("_from")
        )
        resolved_slices = materialize(
            _resolve_until_first_exception(remaining, key, order_col)
        )
        opening_dfs.append(resolved_slices.drop("_exception"))
        exception_slice_rows = lookup(
            sliced, resolved_slices.filter("_exception"), [key, SLICE_COLUMN], "inner"
        )
        deducted = F.when(
            F.col("amount") <= F.col("balance"), F.col("amount")
        ).otherwise(0)
        known_balances, pending_count = materialize_counted(
            _fold_balances(
                exception_slice_rows, [key, SLICE_COLUMN], order_col, "_slice_opening"
            )
            .groupBy(key)
            .agg(
                (F.max(SLICE_COLUMN) + 1).alias("_from"),
                F.min(F.col("balance") - deducted).alias("_known"),
            )
        )
    return union_all(opening_dfs)


def _resolve_until_first_exception(
    remaining: DataFrame, key: str, order_col: str
) -> DataFrame:
    amount = F.col("amount")
    is_small = amount * 2 <= F.col("_known")
    small_total = F.sum(F.when(is_small, amount))
    preceding_small_total = zero_if_null(
        small_total.over(preceding_rows_window([key, SLICE_COLUMN], [order_col]))
    )
    slice_stats = (
        remaining.withColumn(
            "_needed", F.when(~is_small, preceding_small_total + amount)
        )
        .groupBy(key, SLICE_COLUMN, "_known")
        .agg(
            zero_if_null(small_total).alias("_spent"), F.min("_needed").alias("_least")
        )
    )
    preceding_slices = preceding_rows_window([key], [SLICE_COLUMN])
    opening_balance = F.col("_slice_opening")
    small_rejected = F.col("_spent") > opening_balance
    large_accepted = F.coalesce(F.col("_least") <= opening_balance, F.lit(False))
    return (
        slice_stats.withColumn(
            "_slice_opening",
            F.col("_known") - zero_if_null(F.sum("_spent").over(preceding_slices)),
        )
        .withColumn("_exception", small_rejected | large_accepted)
        .withColumn(
            "_earlier_exceptions", F.count_if("_exception").over(preceding_slices)
        )
        .filter(F.col("_earlier_exceptions") == 0)
        .select(key, SLICE_COLUMN, "_slice_opening", "_exception")
    )
