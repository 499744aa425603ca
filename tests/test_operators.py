"""Skew-aware operators return the same results as their naive equivalents."""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from random import Random
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from airledger.operators.drawdown import draw_down
from airledger.operators.graph import connected_components, find_nearest_sources
from airledger.operators.parallel import run_in_parallel
from airledger.operators.running import (
    number_without_gaps,
    with_preceding_aggregates,
    with_lookahead_sums,
)
from airledger.operators.skew import (
    find_hot_keys,
    lookup,
    repeated_lookup,
    with_exists_flag,
)
from tests.support.compare import sort_rows, values


def largest_partition_fraction(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_find_hot_keys_matches_only_frequent_keys(crowded):
    df = crowded.range(90).selectExpr("if(id < 30, null, if(id < 60, 7, id)) as key")
    assert values(df.filter(find_hot_keys(df, ["key"])).distinct(), "key") == [None, 7]
    assert find_hot_keys(crowded.range(90), ["id"]) is None


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(crowded, how, null_safe):
    keys = [1] * 30 + [None] * 20 + [2] * 15 + [3, 4]
    facts = crowded.createDataFrame(
        [(key, "same") for key in keys], "key int, note string"
    )
    lookup_df = crowded.createDataFrame(
        [(1, 1), (1, 2), (None, 3), (3, 4)], "key int, found int"
    )
    join_condition = F.expr("key <=> other" if null_safe else "key = other")
    expected = facts.join(lookup_df.toDF("other", "found"), join_condition, how).drop(
        "other"
    )
    actual = lookup(facts, lookup_df, ["key"], how, null_safe=null_safe)
    assert sort_rows(actual.collect()) == sort_rows(expected.collect())


@pytest.mark.parametrize("size", [3, 5_000_000])
def test_small_fact_table_joins_lookup_table_of_any_size(spark, size):
    facts = spark.sql("SELECT explode(array(2L, 2L, -1L, NULL)) AS id")
    lookup_df = spark.range(size).withColumn("twice", F.col("id") * 2)
    assert values(lookup(facts, lookup_df, ["id"]), "twice") == [None, None, 4, 4]
    flagged = values(
        with_exists_flag(facts, lookup_df, ["id"], "listed"), "id", "listed"
    )
    assert flagged == [(None, False), (-1, False), (2, True), (2, True)]


def test_hot_key_is_spread_across_partitions(crowded):
    df = crowded.range(3000).selectExpr(
        "0L as key", "id", "1L as amount", "2000L as opening"
    )
    assert (
        largest_partition_fraction(lookup(df, crowded.range(5).toDF("key"), ["key"]))
        < 0.8
    )
    running_counts = with_preceding_aggregates(
        df, ["key"], ["id"], {"earlier": F.lit(1)}
    )
    assert largest_partition_fraction(running_counts.filter("earlier >= 0")) < 0.8
    assert largest_partition_fraction(draw_down(df, "key", "id")) < 0.8


def test_salted_lookup_rejects_mismatched_key_types(crowded):
    facts = crowded.range(30).selectExpr("1 as key")
    with pytest.raises(TypeError):
        lookup(facts, crowded.range(5).toDF("key"), ["key"])


def test_running_aggregates_carry_across_slices(crowded):
    rng = Random(0)
    rows = [
        (
            rng.choice(["a", "a", None, f"rare {seq % 9}"]),
            seq,
            rng.choice([None, -5, 3, seq]),
        )
        for seq in range(200)
    ]
    preceding, expected = defaultdict(list), []
    for key, seq, value in rows:
        expected.append((seq, sum(preceding[key]), max(preceding[key], default=None)))
        preceding[key] += [] if value is None else [value]
    df = crowded.createDataFrame(
        rng.sample(rows, len(rows)), "key string, turn int, value int"
    )
    value = F.col("value")
    actual = with_preceding_aggregates(
        df, ["key"], ["turn"], {"total": value}, {"top": value}
    )
    assert values(actual, "turn", "total", "top") == expected


def test_lookahead_sums_include_both_window_bounds(crowded):
    df = crowded.range(40).selectExpr("0 as key", "id div 2 as time", "id")
    events = crowded.range(60).selectExpr(
        "cast(id div 30 as int) as key", "id % 15 as time"
    )
    actual = with_lookahead_sums(
        df, events, "key", "time", F.lit(3), {"seen": F.lit(1)}
    )
    expected = [
        (n, sum(0 <= event % 15 - n // 2 <= 3 for event in range(30)))
        for n in range(40)
    ]
    assert values(actual, "id", "seen") == expected


def test_gapless_numbering_follows_sort_order_with_ties(crowded):
    df = crowded.range(500, numPartitions=7).selectExpr(
        "if(id % 2 = 0, 250, 500 - id) as place"
    )
    numbered = values(
        number_without_gaps(df, ["place"], "number", first=11), "number", "place"
    )
    assert numbered == list(enumerate(values(df, "place"), 11))


@pytest.mark.parametrize("seed", range(3))
def test_sliced_drawdown_matches_sequential_drawdown(crowded, seed):
    session, rng = crowded.newSession(), Random(seed)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.airledger.hotKeyRows", "10")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    opening_balances = {0: 5000, 1: 300, 2: 0, 3: 40}
    balances = dict(opening_balances)
    rows = []
    expected = []
    for seq in range(600):
        key = rng.choice([0, 0, 0, 1, 2]) if seq % 100 else 3
        amount = rng.choice([0, 1, 2, 7, 9000, int(2 ** rng.uniform(0, 12))])
        rows.append((key, seq, amount, opening_balances[key]))
        expected.append((seq, balances[key]))
        balances[key] -= amount if amount <= balances[key] else 0
    requests = session.createDataFrame(
        rows, "key int, turn int, amount bigint, opening bigint"
    )
    assert values(draw_down(requests, "key", "turn"), "turn", "balance") == expected


def test_drawdown_handles_many_rejections_across_chunks(spark):
    rng = Random(0)
    balance = 20_000
    rows = []
    expected = []
    for seq in range(1000):
        amount = balance + 1 if seq % 3 == 1 else rng.randrange(100)
        rows.append((0, seq, amount, 20_000))
        expected.append((seq, balance))
        balance -= amount if amount <= balance else 0
    requests = spark.createDataFrame(
        rows, "key int, turn int, amount bigint, opening bigint"
    )
    assert values(draw_down(requests, "key", "turn"), "turn", "balance") == expected


@pytest.mark.parametrize("key", ["id", "if(id < 40, 0, id)"])
def test_repeated_lookup_shuffles_only_lookup_tables(crowded, capsys, key):
    facts = crowded.range(60).selectExpr(f"{key} as key", "id")
    with repeated_lookup(facts, ["key"]) as look_up:
        for step in (2, 7):
            lookup_df = crowded.range(0, 60, step).toDF("key")
            assert values(look_up(lookup_df), "id") == values(
                facts.join(lookup_df, "key"), "id"
            )
        look_up(lookup_df).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_connected_components_handles_long_chains_and_large_stars(crowded):
    chain = Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 2000) for leaf in range(2001, 2060)],
        (3000, 3000),
    ]
    components = connected_components(
        crowded.createDataFrame(edges, "src bigint, dst bigint")
    )
    groups = values(
        components.groupBy("component").agg(F.expr("sort_array(collect_list(node)) n")),
        "n",
    )
    assert groups == [sorted(chain), list(range(2000, 2060)), [3000]]


def test_nearest_sources_breaks_ties_by_lowest_id(spark):
    edges = [(9, 1), (2, 1), (2, 3), (4, 3), (4, 5), (5, 3), (7, 8)]
    actual = find_nearest_sources(
        spark.createDataFrame(edges, "src bigint, dst bigint"),
        spark.createDataFrame([(9,), (4,)], "node bigint"),
    )
    expected = [(1, 1, 9), (2, 2, 4), (3, 1, 4), (4, 0, 4), (5, 1, 4), (9, 0, 9)]
    assert values(actual, "node", "hops", "source") == expected


def test_nearest_sources_traverses_long_chain_in_large_graph(spark):
    chain = spark.range(4000).selectExpr("id as src", "id + 1 as dst")
    unreachable_edges = spark.range(10_000, 111_000).selectExpr(
        "id as src", "-1 - id div 50 as dst"
    )
    sources = spark.sql("SELECT explode(array(4000L, 0L)) AS node")
    actual = find_nearest_sources(chain.union(unreachable_edges), sources)
    expected = [(node, *min((node, 0), (4000 - node, 4000))) for node in range(4001)]
    assert values(actual, "node", "hops", "source") == expected
    assert values(find_nearest_sources(unreachable_edges, sources), "node") == [0, 4000]


def test_nearest_sources_matches_naive_search_on_chains_branches_and_cycles(crowded):
    rng = Random(1)
    isolated_cycle = [(100 + n, 100 + (n + 1) % 5) for n in range(5)]
    source_cycle = [(0, 200), (200, 201), (201, 202), (202, 0), (0, 0), (200, 0)]
    edges = [
        *[(rng.randrange(60), rng.randrange(60)) for _ in range(62)],
        *isolated_cycle,
        *source_cycle,
    ]
    expected = {source: (0, source) for source in (0, 7, 31)}
    for _ in edges:
        for src, dst in [*edges, *[edge[::-1] for edge in edges]]:
            if src in expected:
                candidate = (expected[src][0] + 1, expected[src][1])
                expected[dst] = min(candidate, expected.get(dst, candidate))
    actual = find_nearest_sources(
        crowded.createDataFrame(edges, "src bigint, dst bigint"),
        crowded.sql("SELECT explode(array(0L, 7L, 31L)) AS node"),
    )
    assert {node: (hops, source) for node, hops, source in actual.collect()} == expected


def test_parallel_actions_have_isolated_local_properties(spark):
    barrier = Barrier(2)

    def set_and_read_label(label):
        spark.sparkContext.setLocalProperty("label", label)
        barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("label")

    assert run_in_parallel(
        spark, *[partial(set_and_read_label, label) for label in "ab"]
    ) == ["a", "b"]


def test_all_parallel_actions_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
