"""Cluster near-duplicate embeddings using one HNSW index per shard.

Identical vectors are collapsed into one weighted node. Each label's nodes are hash-partitioned into
shards of bounded size, and each shard is indexed once. Every node is then compared with every shard
of its label, one task per shard pair; links are symmetric, so each pair is searched in only one
direction. A task emits link counts and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.components import with_component_minimum
from airledger.llm.hnsw import MAX_LINKS, Hnsw
from airledger.llm.tasks import prepare_workers, store
from airledger.llm.text import as_lists, counts_to_offsets
from airledger.operators.graph import connected_components
from airledger.operators.skew import lookup

INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 128

_VECTOR_SPACE_KEYS = ("label", "dimensions")
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class NearDuplicates:
    """Results per input row (``vectors``), and beam width and recall per search (``audits``)."""

    vectors: DataFrame
    audits: DataFrame


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    min_recall: float = 0.98,
    shard_rows: int = 30_000,
) -> NearDuplicates:
    """Link rows that share a label and have a cosine similarity of at least ``min_cosine``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Each row gets ``n_links`` (the number
    of other rows linked to it), ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether that id is its own). Every link is verified in double precision. Each search
    widens its beam until it reaches ``min_recall`` on an audit sample.

    Rows never match if the label is null or the vector is null, empty, zero or has a null or
    non-finite element; nor do vectors of different lengths. Duplicate rows match each other. A row
    with a null id matches normally, but never represents a component and is not kept. Extra columns
    are ignored, and empty input gives empty output. Each task holds two shards in memory, so lower
    ``shard_rows`` for very high-dimensional vectors.
    """
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")
    ).withColumn("key", F.when(_is_comparable(), _vector_fingerprint()))
    nodes = store(
        rows.filter(F.col("key").isNotNull())
        .groupBy("key", "label", F.size("vector").alias("dimensions"), "vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("component_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    indexed = _index_shards(nodes, shard_rows, min_cosine)
    search_results = store(_search_shards(indexed, min_cosine, min_recall))
    linked_nodes = search_results.filter(F.col("node").isNotNull())
    forest = linked_nodes.filter("node != root").selectExpr(
        "node AS src", "root AS dst"
    )
    link_counts = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    node_metadata = nodes.select("node", "key", "weight", "component_id")
    clustered = with_component_minimum(
        node_metadata, connected_components(forest), "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    node_results = store(clustered.join(link_counts, "node", "left"))
    return NearDuplicates(
        lookup(rows.select("vec_id", "key"), node_results, ["key"]).select(
            "vec_id",
            (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        ),
        search_results.filter(F.col("node").isNull()).select("beam", "recall"),
    )


def _is_comparable() -> Column:
    # NaN sorts above infinity, so checking the min and max catches every non-finite element.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = ~F.exists("vector", lambda element: element.isNull())
    return (
        F.col("label").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )


def _vector_fingerprint() -> Column:
    return F.array(*[F.xxhash64(F.lit(seed), "label", "vector") for seed in (0, 1)])


def _index_shards(nodes: DataFrame, shard_rows: int, min_cosine: float) -> DataFrame:
    """Assign each node a ``shard``, a sort key within it (``place``) and its HNSW links."""
    counts = nodes.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    sharded = lookup(nodes, store(counts), list(_VECTOR_SPACE_KEYS), "inner").select(
        *_VECTOR_SPACE_KEYS,
        "shards",
        F.pmod(F.col("key")[0], F.col("shards")).alias("shard"),
        F.col("key")[1].alias("place"),
        "node",
        "weight",
        "vector",
    )
    leaf_cosine = np.cos(np.arccos(min_cosine) / 2)

    def build_index(shard: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        graph = Hnsw.build(_unit_vectors(shard), leaf_cosine)
        # Group the adjacency rows by node, ordered from the bottom layer up.
        node_ids = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(graph.layers)]
        )
        adjacency = np.vstack(graph.layers[::-1])[np.argsort(node_ids, kind="stable")]
        links = as_lists(
            adjacency.ravel(), MAX_LINKS * counts_to_offsets(np.bincount(node_ids))
        )
        return shard.append_column("anchor", pa.array(graph.anchors)).append_column(
            "links", links
        )

    schema = f"{sharded.schema.toNullable().toDDL()}, anchor int, links array<int>"
    return store(
        sharded.groupBy(*_VECTOR_SPACE_KEYS, "shard").applyInArrow(build_index, schema)
    )


def _load_shard_graph(shard: pa.Table, vectors: np.ndarray) -> Hnsw:
    offsets = range(0, len(shard["links"][0]), MAX_LINKS)
    layers = [
        pc.list_flatten(pc.list_slice(shard["links"], i, i + MAX_LINKS))
        for i in offsets
    ]
    links = [layer.to_numpy().reshape(-1, MAX_LINKS) for layer in reversed(layers)]
    return Hnsw(vectors.astype(np.float32), links, shard["anchor"].to_numpy())


def _search_shards(
    indexed: DataFrame, min_cosine: float, min_recall: float
) -> DataFrame:
    shard = F.col("shard")
    queries = indexed.drop("anchor", "links").withColumns(
        {"asker": shard, "asked": F.explode(F.sequence(shard, F.col("shards") - 1))}
    )
    graphs = indexed.withColumns(
        {"asker": F.explode(F.sequence(F.lit(0), shard)), "asked": shard}
    )
    cogroup_keys = [*_VECTOR_SPACE_KEYS, "asker", "asked"]
    search = partial(_search, min_cosine=min_cosine, min_recall=min_recall)
    return (
        queries.toDF(*queries.columns)
        .groupBy(*cogroup_keys)
        .cogroup(graphs.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda query_rows, index_rows: search(
                _sort_shard(query_rows), _sort_shard(index_rows)
            ),
            "node bigint, root bigint, links bigint, beam bigint, recall double",
        )
    )


def _search(
    askers: pa.Table, shard: pa.Table, min_cosine: float, min_recall: float
) -> pa.Table:
    """Search a shard pair, returning one row per linked node plus an audit row with a null node."""
    queries = _unit_vectors(askers)
    vectors = _unit_vectors(shard)
    graph = _load_shard_graph(shard, vectors)
    same_shard = askers["node"][0] == shard["node"][0]
    beam_width, recall = _tune_beam_width(
        graph, queries, vectors, min_cosine, min_recall
    )
    hits = graph.within(
        queries, min_cosine, beam_width, np.arange(len(queries)) if same_shard else None
    )

    tables = [shard] if same_shard else [shard, askers]
    nodes, weights = (
        np.concatenate([t[name] for t in tables]) for name in ("node", "weight")
    )
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for query_idx, match_idx in _verified(graph, queries, vectors, hits, min_cosine):
        query_idx += len(nodes) - len(queries)
        query_idx, match_idx = (
            query_idx[query_idx > match_idx],
            match_idx[query_idx > match_idx],
        )
        np.add.at(n_links, query_idx, weights[match_idx])
        np.add.at(n_links, match_idx, weights[query_idx])
        roots = _union_components(roots, query_idx, match_idx)
    linked = pa.table({"node": nodes, "root": nodes[roots], "links": n_links}).filter(
        n_links > 0
    )
    audit = pa.table({"beam": [beam_width], "recall": [recall]})
    return pa.concat_tables([linked, audit], promote_options="default")


def _tune_beam_width(
    graph: Hnsw,
    queries: np.ndarray,
    vectors: np.ndarray,
    min_cosine: float,
    min_recall: float,
) -> tuple[int, float]:
    """Double the beam width until it passes a brute-force recall audit; return width and recall.

    Few real queries have any match, so the audit adds worst-case synthetic queries: shard vectors
    rotated in a random direction to just within the similarity threshold.
    """
    rng = np.random.default_rng(0)
    real, origins = (
        arr[rng.permutation(len(arr))[:AUDIT_QUERIES]] for arr in (queries, vectors)
    )
    tangents = rng.normal(size=origins.shape)
    tangents -= origins * np.einsum("nd,nd->n", tangents, origins)[:, None]
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-9)
    angle = 0.99 * np.arccos(min_cosine)
    sample = _l2_normalize(
        np.vstack([real, np.cos(angle) * origins + np.sin(angle) * tangents])
    )
    expected = [graph.anchors[vectors @ query >= min_cosine] for query in sample]
    beam_width = INITIAL_BEAM_WIDTH
    while True:
        query_idx, hits = graph.within(sample, min_cosine, beam_width)
        recalls = [
            np.isin(ids, hits[query_idx == i]).mean()
            for i, ids in enumerate(expected)
            if len(ids)
        ]
        recall = float(np.mean(recalls or [1.0]))
        if recall >= min_recall or beam_width >= len(vectors):
            return beam_width, recall
        beam_width *= 2


def _verified(
    graph: Hnsw,
    queries: np.ndarray,
    vectors: np.ndarray,
    hits: tuple[np.ndarray, np.ndarray],
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield verified matches among the candidate anchors and their leaves, per query batch."""
    query_idx, anchors = (indices[np.argsort(hits[0])] for indices in hits)
    unique_query_idx = np.unique(query_idx)
    for start in range(0, len(unique_query_idx), _QUERY_BATCH_SIZE):
        batch = unique_query_idx[start : start + _QUERY_BATCH_SIZE]
        hit_start, hit_end = np.searchsorted(query_idx, [batch[0], batch[-1] + 1])
        candidates = np.flatnonzero(np.isin(graph.anchors, anchors[hit_start:hit_end]))
        rows, columns = np.nonzero(queries[batch] @ vectors[candidates].T >= min_cosine)
        yield batch[rows], candidates[columns]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every node's root (its component's minimum)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("place", "ascending"), ("node", "ascending")])


def _unit_vectors(table: pa.Table) -> np.ndarray:
    return _l2_normalize(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Rescale first to avoid overflow or underflow when squaring.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
