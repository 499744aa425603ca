"""Corpus pipeline: two quality filters, near-duplicate removal, domain mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and transforms ``docs``. Stages that use a model train
it on the labelled tables in ``sf_dir``, because earlier stages have already removed the negative
examples from ``docs``. All stages except the last return input rows unchanged, including any extra
columns, regardless of their names. Only ``doc_id`` and the full ``text`` affect the result, and
both are nullable. Duplicate rows are kept or dropped together, except in the third stage, which
keeps only one of them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import bpe, queries
from airledger.llm.jaccard import JaccardJoin
from airledger.llm.mixing import fit_mixture
from airledger.llm.tasks import store_result


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the subword classifier rates as low quality. Null text is scored as empty."""
    return docs.filter(queries.quality_score(spark, sf_dir) >= queries.MIN_QUALITY)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule, including null and empty texts."""
    return queries.quality_rules(spark, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, keeping one row with the smallest ID per group."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).keep_one_of_each_group()


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target language proportions, keeping as much text as possible.

    Null or empty text has no tokens and is sampled at the rate of its predicted language.
    """
    classifier = queries.train_domain_classifier(spark, sf_dir)
    mixture = fit_mixture(
        docs, classifier, queries.DOMAIN_WEIGHTS, max_rate=1.0, store_rows=True
    )
    return mixture.resample()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``tokens`` and the decoded ``text`` for each row.

    Null or empty text has no tokens and decodes to an empty string.
    """
    return bpe.encode_and_decode(docs, queries.load_default_vocabulary())


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("domain_mixing", mix_domains),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return store_result(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
