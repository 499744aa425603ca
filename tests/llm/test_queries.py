"""Tests for the corpus jobs and pipeline on sample data, against brute force and held-out labels."""

from __future__ import annotations

import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from hashlib import sha256
from importlib.resources import files

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airledger.llm import queries
from airledger.llm.tasks import store, store_result
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    connected_component_ids,
    edge_case_rows,
    words_of,
)
from tests.support.compare import values
from tests.support.exports import get_provided_export_path

SMALL = get_provided_export_path("sf0.01")
LARGE = get_provided_export_path("sf0.1")
QUERY_SCALES = {
    queries.toxicity_scores: LARGE,
    queries.quality_scores: LARGE,
    queries.shingle_near_duplicates: SMALL,
    queries.language_model_scores: SMALL,
    queries.bpe_round_trip: SMALL,
    queries.domain_mixture: SMALL,
    queries.embedding_near_duplicates: SMALL,
    queries.url_verdicts: SMALL,
    queries.quality_rule_verdicts: SMALL,
}


def index_by_id(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index(df.columns[0], verify_integrity=True).sort_index()


def table(name: str, data_dir: str = SMALL) -> pd.DataFrame:
    return index_by_id(pd.read_parquet(f"{data_dir}/{name}.parquet"))


def in_fold(ids: pd.Index, fold: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % 5 == fold for doc_id in ids]


@pytest.fixture(scope="module")
def output_of(spark):
    def run_job(job):
        return index_by_id(job(spark, QUERY_SCALES[job]).toArrow().to_pandas())

    with ThreadPoolExecutor(3) as pool:
        futures = {job: pool.submit(run_job, job) for job in QUERY_SCALES}
        yield lambda job: futures[job].result()


def test_token_digests_match_reference_tokenizer(output_of):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = [
        [
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ]
        for text in table("documents").text
        for ids in [tokenizer.encode(text, add_special_tokens=False).ids]
    ]
    assert output_of(queries.bpe_round_trip).to_numpy().tolist() == expected


def test_token_shares_by_true_language_match_domain_weights(output_of):
    plan = output_of(queries.domain_mixture).join(table("documents"))
    tokens_by_lang = (plan.n_tokens * plan.rate).groupby(plan.lang).sum()
    assert dict(tokens_by_lang / plan.n_tokens.sum()) == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=0.015
    )
    assert (plan.domain == plan.lang).mean() > 0.95


@pytest.mark.parametrize(
    ("job", "label", "threshold", "rare", "min_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 1, 0.8),
        (queries.quality_scores, "quality", 0.3, 0, 0.97),
    ],
)
def test_classifiers_meet_held_out_recall_targets(
    output_of, job, label, threshold, rare, min_recall
):
    scored = output_of(job)
    assert list(scored.held_out) == in_fold(table("documents", LARGE).index, 0)
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    labelled = scored[scored.held_out].join(table("labels", LARGE), how="inner")
    recall_by_class = (
        (labelled.predicted == labelled[label]).groupby(labelled[label]).mean()
    )
    assert recall_by_class[rare] >= min_recall
    assert recall_by_class[1 - rare] >= 0.99


def test_quality_rule_statistics_and_verdicts(output_of):
    verdicts = output_of(queries.quality_rule_verdicts)
    docs = table("documents")
    counts = pd.DataFrame(map(plain.statistics, docs.text), docs.index)
    assert verdicts.iloc[:, :5].equals(counts[verdicts.columns[:5]])
    failed = (counts.n_words < 10) | (100 * counts.n_repeat_words > 20 * counts.n_words)
    assert (verdicts.base_failed == failed).all()
    assert not verdicts.kept[failed].any()
    labelled = verdicts[~failed].join(table("labels"), how="inner")
    assert (labelled.kept == labelled.quality)[
        in_fold(labelled.index, 0)
    ].mean() >= 0.98


def test_shingle_near_duplicates_match_reference(output_of):
    docs = table("documents")
    shingle_sets = [plain.shingles(text, 3) for text in docs.text]
    component_ids = connected_component_ids(
        list(docs.index), plain.jaccard_edges(shingle_sets, Fraction(9, 10))
    )
    expected = [
        [len(shingles), component_id]
        for shingles, component_id in zip(shingle_sets, component_ids)
    ]
    assert output_of(queries.shingle_near_duplicates).to_numpy().tolist() == expected


def test_embedding_near_duplicates_match_reference(output_of):
    vectors = table("embeddings")
    actual = output_of(queries.embedding_near_duplicates)
    edges = plain.cosine_edges(list(vectors.itertuples()), 0.93)
    assert list(actual.component_id) == connected_component_ids(
        list(vectors.index), edges
    )
    assert actual.n_links.sum() == 2 * len(edges)


def test_language_model_scores(output_of):
    scored = output_of(queries.language_model_scores)
    docs = table("documents")
    assert list(scored.held_out) == in_fold(docs.index, 1)
    expected = np.array(
        plain.count_based_scores(list(docs.text[~scored.held_out]), list(docs.text))
    )
    assert scored[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out_totals = scored[scored.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


def test_url_verdicts_match_reference_sql(output_of):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{SMALL}/pages.parquet'")
        statement = (
            files("airledger.llm") / "sql" / "listed_url_rules.sql"
        ).read_text()
        expected = index_by_id(conn.sql(statement).to_arrow_table().to_pandas())
    actual = output_of(queries.url_verdicts)
    tree_verdicts = pd.Series(
        np.where(actual.purity >= 0.7, "block", "allow"), actual.index
    )
    assert actual[expected.columns].equals(
        expected.assign(verdict=expected.verdict.fillna(tree_verdicts))
    )


def test_pipeline_applies_every_stage(spark, monkeypatch):
    snapshots = [table("documents")]

    def store_and_record(session, job):
        docs = store_result(session, job)
        snapshots.append(index_by_id(docs.toArrow().to_pandas()))
        return docs

    monkeypatch.setattr(corpus_pipeline, "store_result", store_and_record)
    assert values(corpus_pipeline.run(spark, SMALL), "doc_id") == list(
        snapshots[-1].index
    )
    source, classified, rule_filtered, deduplicated, mixed, tokenized = snapshots
    for before, after in zip(snapshots, snapshots[1:-1]):
        assert len(after) < len(before)
        assert after.equals(before.loc[after.index])
    quality = table("labels").quality
    assert (quality.index.isin(classified.index) == quality).mean() > 0.98
    assert min(len(words_of(text)) for text in rule_filtered.text) >= 10
    edges = plain.jaccard_edges(
        [plain.shingles(text, 5) for text in rule_filtered.text], Fraction(4, 5)
    )
    assert set(deduplicated.index) == set(
        connected_component_ids(list(rule_filtered.index), edges)
    )
    words_by_lang = mixed.text.map(words_of).map(len).groupby(source.lang).sum()
    assert dict(words_by_lang / words_by_lang.sum()) == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=0.04
    )
    assert tokenized.text.equals(mixed.text)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, rows):
    docs = documents(spark, rows)
    data_dir = get_provided_export_path("sf0.001")
    with ThreadPoolExecutor(3) as pool:
        stages = dict(corpus_pipeline.STAGES).values()
        results = list(
            pool.map(lambda stage: store(stage(spark, docs, data_dir)), stages)
        )
    for filtered_df in results[:-1]:
        assert filtered_df.dtypes == docs.dtypes
        assert set(values(filtered_df, "doc_id", "text")) <= set(rows)
    assert results[-1].count() == len(rows)
