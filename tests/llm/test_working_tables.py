"""Tests that a pipeline run leaves only its final output in the shared directory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from airledger.llm.tasks import store
from tests.llm.corpora import documents
from tests.support.compare import values


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, enumerate("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_retains_only_input_and_final_output(spark, corpus, monkeypatch):
    input_files, intermediate_files = [], []

    def drop_first(spark, docs, data_dir):
        assert not any(
            path.exists()
            for paths in input_files[1:] + intermediate_files
            for path in paths
        )
        stored_df = store(docs.filter(docs.doc_id > len(input_files)))
        input_files.append(get_input_files(docs))
        intermediate_files.append(get_input_files(stored_df))
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 3)
    assert values(corpus_pipeline.run(spark, corpus), "doc_id", "text") == [(3, "d")]
    files_exist = [
        {path.exists() for path in paths} for paths in input_files + intermediate_files
    ]
    assert files_exist == [{True}, *[{False}] * 5]


def test_cleans_up_intermediate_tables_on_stage_failure(spark, corpus, monkeypatch):
    intermediate_files = []

    def store_and_fail(spark, docs, data_dir):
        intermediate_files.extend(get_input_files(store(docs)))
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("store_and_fail", store_and_fail)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus)
    assert {path.exists() for path in intermediate_files} == {False}
