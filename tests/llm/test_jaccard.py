"""Test that the filtered Jaccard join finds the same edges as an all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from airledger.llm import jaccard
from airledger.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    documents,
    connected_component_ids,
    edge_case_rows,
    generate_text,
)
from tests.llm.plain import jaccard_edges, shingles
from tests.support.compare import sort_rows, values


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate randomly edited copies of texts, with many pairs near any similarity threshold."""
    rng = Random(seed)
    texts = [generate_text(rng, n_words).split() for n_words in (4, 12, 30, 60, 90)]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2), "ab"
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(800), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_components_and_edges_match_brute_force(crowded, monkeypatch, words, threshold):
    monkeypatch.setattr(jaccard, "SETS_PER_TILE", 4)
    rows = [*generate_near_duplicates(words), *edge_case_rows()]
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, words) for _, text in rows]
    edges = jaccard_edges(sets, Fraction(threshold))
    join = JaccardJoin(documents(crowded, rows), words, float(threshold))
    expected = zip(ids, map(len, sets), connected_component_ids(ids, edges))
    assert values(join.groups(), "doc_id", "n_shingles", "component_id") == sort_rows(
        expected
    )

    pairs = {
        frozenset(map(frozenset, (sets[a], sets[b])))
        for a, b in edges
        if sets[a] != sets[b]
    }
    similarities = [len(a & b) / len(a | b) for a, b in pairs]
    assert values(join.links(), "similarity") == sorted(similarities)
    rows_per_node = Counter(values(join.members(), "node"))
    assert sorted(rows_per_node.values()) == sorted(
        Counter(map(frozenset, sets)).values()
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = JaccardJoin._verified
    candidate_pairs = []

    def record_and_verify(join, pairs):
        candidate_pairs.extend(values(pairs, "src", "dst"))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    words = generate_text(Random(0), 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]]))
        for n in range(600)
    ]
    groups = JaccardJoin(documents(spark, rows), 3, 0.9).groups()
    assert set(values(groups, "component_id")) == {0}
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 15 * len(rows)


def test_shingle_udf_runs_at_most_once_per_step(spark, monkeypatch, capsys, tmp_path):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    udf_counts = []
    original_write(
        documents(session, [(1, "a b"), (2, "c d")]).write, str(tmp_path / "docs")
    )

    def explain_and_write(writer, path):
        if writer._spark is session:
            writer._df.explain()
            udf_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    JaccardJoin(session.read.parquet(str(tmp_path / "docs"))).links()
    assert max(udf_counts) == 1


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(Random(0), 100)
    rows = [(3, text), (2, f"{text} more"), (2, f"{text} more"), (None, text.title())]
    docs = documents(
        spark, [*rows, (7, None), (8, None), (None, "alone"), (3, "another text")]
    )
    deduplicated = JaccardJoin(docs).keep_one_of_each_group()
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (None, "alone"),
        (2, f"{text} more"),
        (3, "another text"),
        (7, None),
        (8, None),
    ]
    assert values(deduplicated, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.groups().collect() == join.keep_one_of_each_group().collect() == []
