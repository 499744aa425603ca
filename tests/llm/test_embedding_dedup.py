"""Test the recall and precision of HNSW near-duplicate search against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from airledger.llm.embedding_dedup import INITIAL_BEAM_WIDTH, find_near_duplicates
from airledger.llm.hnsw import Hnsw
from tests.llm.corpora import connected_component_ids
from tests.llm.plain import cosine_edges
from tests.support.compare import sort_rows, values

THRESHOLD = 0.93


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_vectors(rng, vectors, noise):
    return unit(vectors + noise * unit(rng.normal(size=vectors.shape)))


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.coalesce(2).selectExpr(
        "*", "0 as node", "0 as weight", "0 as key", "0 as kept"
    )


def brute_force_dedup(rows):
    edges = cosine_edges(rows, THRESHOLD)
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = connected_component_ids(ids, edges)
    keep_flags = [
        vec_id is not None and vec_id == component_id
        for vec_id, component_id in zip(ids, component_ids)
    ]
    return sort_rows(
        zip(ids, [degrees[row] for row in range(len(rows))], component_ids, keep_flags)
    )


def test_handles_invalid_vectors_duplicates_and_chains(crowded):
    chain = [[float(np.cos(0.3 * n)), float(np.sin(0.3 * n)), 0.0] for n in range(6)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *[(20 - n, vector, 1) for n, vector in enumerate(chain)],
        *[(30 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)],
        *[
            (50, chain[0], None),
            (51, chain[0], None),
            (52, chain[0], 2),
            (53, chain[0][:2], 1),
        ],
        *[
            (60, [2.0], 3),
            (60, [2.0], 3),
            (None, [5.0], 3),
            (61, [-1.0], 3),
            (None, [1.0], 4),
        ],
    ]
    actual = find_near_duplicates(
        embeddings(crowded, rows), THRESHOLD, shard_rows=2
    ).vectors
    assert values(actual, *actual.columns) == brute_force_dedup(rows)


@pytest.mark.parametrize("shard_rows", [1200, 30_000])
def test_recall_against_brute_force(spark, shard_rows):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(2400, 48)))
    tight_cluster = perturb_vectors(rng, np.tile(base_vectors[-1], (400, 1)), 0.05)
    loose_cluster = perturb_vectors(rng, np.tile(base_vectors[-2], (200, 1)), 0.27)
    vectors = np.vstack(
        [
            base_vectors,
            perturb_vectors(rng, base_vectors[:400], 0.37),
            tight_cluster,
            loose_cluster,
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result = find_near_duplicates(
        embeddings(spark, rows), THRESHOLD, shard_rows=shard_rows
    )
    actual = np.array(values(result.vectors, *result.vectors.columns))
    expected = np.array(brute_force_dedup(rows))
    has_duplicates = expected[:, 1] > 0
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (actual[has_duplicates, 1] / expected[has_duplicates, 1]).mean() >= 0.97
    assert (actual[has_duplicates, 2] == expected[has_duplicates, 2]).mean() >= 0.97
    assert min(values(result.audits, "recall")) >= 0.98


def test_recall_increases_with_beam_width_and_reaches_one():
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(3000, 96)))
    graph = Hnsw.build(vectors, 0.98)
    queries = perturb_vectors(rng, vectors[:200], 0.35)
    assert [len(layer) for layer in graph.layers] == [187, 3000]

    def compute_recall(beam_width):
        query_indices, match_indices = graph.within(queries, THRESHOLD, beam_width)
        return (query_indices == match_indices).sum() / len(queries)

    assert (
        compute_recall(2)
        < compute_recall(INITIAL_BEAM_WIDTH)
        <= compute_recall(len(vectors))
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(embeddings(spark, [])).vectors.collect() == []
