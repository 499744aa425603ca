"""Graph algorithms over edge tables with integer ``src`` and ``dst`` columns.

Each iteration is materialized before the next one starts. This keeps query plans short, and losing
an executor only requires rerunning its active tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.money import zero_if_null
from airledger.operators.parallel import union_all
from airledger.operators.skew import lookup, repeated_lookup
from airledger.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge and its ``component``, labelled with a member's id.

    The graph is contracted until no edges remain. Each iteration maps every node to the
    lowest-ranked node it is known to be connected to. Ranks are rehashed in each iteration, so a
    chain of any length takes a logarithmic number of iterations regardless of id order.
    """
    edges, edge_count = materialize_counted(edges.select("src", "dst").distinct())
    mappings = []
    while edge_count or not mappings:
        mapping = materialize(_contract_graph(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            mapped_edges = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = mapped_edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, edge_count = materialize_counted(
            edges.filter(F.col("src") != F.col("dst"))
            .select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            .distinct()
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = materialize(
            lookup(mapping, final_labels, ["component"]).select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Find components within each Arrow batch, then map each node to its lowest-ranked root."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([batch["src"], batch["dst"]])
            endpoint_ranks = np.concatenate([batch["src_rank"], batch["dst_rank"]])
            nodes, first_indices, inverse_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(endpoint_ranks[first_indices], kind="stable")
            nodes = nodes[rank_order]
            ranks = endpoint_ranks[first_indices][rank_order]
            src, dst = np.split(np.argsort(rank_order)[inverse_indices], 2)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                src, dst = root[src], root[dst]
                np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    return (
        edges.withColumns(ranks)
        .mapInArrow(find_local_components, "node bigint, root bigint, rank bigint")
        .groupBy("node")
        .agg(F.min_by("root", "rank").alias("component"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse)))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run an undirected shortest-path search from all ``sources`` (distinct ``node`` values).

    Returns ``node``, ``hops`` and ``source`` for every reachable node, breaking ties by lowest
    source id. In each iteration, nodes whose result just improved propagate it to their neighbours.
    Shortcut edges first link every node of a chain to both of its endpoints, so the number of
    iterations depends on the branch points along a path rather than its length.
    """
    adjacency = materialize(
        symmetrize_edges(edges.filter("src != dst")).distinct().toDF("node", "dst")
    )
    shortcuts = _find_chain_endpoints(adjacency, sources)
    reverse_shortcuts = shortcuts.selectExpr("dst AS node", "node AS dst", "length")
    weighted_edges = union_all(
        [adjacency.withColumn("length", F.lit(1)), shortcuts, reverse_shortcuts]
    )
    distances, frontier_size = materialize_counted(
        sources.selectExpr("node", "0 AS hops", "node AS source", "true AS fresh")
    )
    with repeated_lookup(weighted_edges, ["node"]) as join_edges:
        while frontier_size:
            candidates = join_edges(distances.filter("fresh")).selectExpr(
                "dst AS node", "hops + length AS hops", "source", "true AS fresh"
            )
            distances, frontier_size = materialize_with_metric(
                candidates.union(distances.withColumn("fresh", F.lit(False)))
                .groupBy("node")
                .agg(F.min(F.struct("hops", "source", "fresh")).alias("best"))
                .select("node", "best.*"),
                F.count_if("fresh"),
            )
    return distances.drop("fresh")


def _find_chain_endpoints(adjacency: DataFrame, stop_nodes: DataFrame) -> DataFrame:
    """Return the chain endpoints (``dst``) and their distances for each ``node`` of degree 2.

    Uses pointer jumping: a path starts from each such node in both directions, and each iteration
    appends the onward path of its current endpoint, doubling its length. Once an iteration
    completes no path, only cycles remain.
    """
    neighbour_aggs = (
        F.min("dst").alias("low"),
        F.max("dst").alias("high"),
        F.count("*").alias("degree"),
    )
    paths, active_count = materialize_counted(
        adjacency.groupBy("node")
        .agg(*neighbour_aggs)
        .filter(F.col("degree") == 2)
        .join(stop_nodes, "node", "left_anti")
        .selectExpr("node", "explode(array(low, high)) AS via")
        .selectExpr("node", "via", "node AS before", "via AS dst", "1 AS length")
    )
    previous_count = active_count + 1
    while 0 < active_count < previous_count:
        next_paths = paths.selectExpr(
            "node AS dst", "struct(via, before, dst, length) AS next"
        )
        extended = lookup(
            paths, next_paths, ["dst"], also=F.expr("next.via != before")
        ).selectExpr(
            "node",
            "via",
            "coalesce(next.before, before) AS before",
            "coalesce(next.dst, dst) AS dst",
            "length + coalesce(next.length, 0) AS length",
            "next IS NOT NULL AS moved",
        )
        previous_count, (paths, active_count) = active_count, materialize_with_metric(
            extended, F.count_if("moved")
        )
    return paths.filter(F.col("length") > 1).select("node", "dst", "length")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` after a fixed number of iterations.

    ``edges`` needs a ``weight`` column. Scores start at 1. The scores of dangling nodes (those with
    no outgoing edges) are redistributed to all nodes, so scores always sum to the number of nodes.
    """
    edges = edges.select(F.col("src").alias("node"), "dst", "weight")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    dangling_share_expr = F.avg(
        F.when(F.col("outgoing").isNull(), F.col("score")).otherwise(0.0)
    )
    scores, dangling_share = materialize_with_metric(
        nodes.join(out_weights, "node", "left").withColumn("score", F.lit(1.0)),
        dangling_share_expr,
    )
    with repeated_lookup(edges, ["node"]) as join_edges:
        for _ in range(iterations):
            contributions = join_edges(scores).select(
                F.col("dst").alias("node"),
                (F.col("score") * F.col("weight") / F.col("outgoing")).alias(
                    "received"
                ),
            )
            score = (1 - damping) + damping * (
                zero_if_null(F.sum("received")) + (dangling_share or 0.0)
            )
            # Union in a row per node so the same aggregation keeps nodes with no incoming edges.
            scores, dangling_share = materialize_with_metric(
                contributions.unionByName(
                    scores.select("node", "outgoing"), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(F.max("outgoing").alias("outgoing"), score.alias("score")),
                dangling_share_expr,
            )
    return scores.select("node", "score")
