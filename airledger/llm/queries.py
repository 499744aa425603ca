"""Jobs that run the corpus operators with production settings on a directory of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import bpe
from airledger.llm.byte_level import ByteLevelVocabulary
from airledger.llm.embedding_dedup import find_near_duplicates
from airledger.llm.jaccard import JaccardJoin
from airledger.llm.language_model import fit_language_model
from airledger.llm.mixing import fit_mixture
from airledger.llm.quality_rules import QualityRules, fit_quality_rules
from airledger.llm.subword_classifier import SubwordClassifier, fit_subword_classifier
from airledger.llm.toxicity import fit_toxicity
from airledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_template_tree,
    parse_host_and_path,
)
from airledger.operators.skew import lookup

TOKENIZER_FILE = "byte_bpe_50k.json"
FOLDS = 5
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# Target token proportion per language in the resampled corpus.
DOMAIN_WEIGHTS = {"en": 0.50, "fr": 0.20, "de": 0.17, "es": 0.13}
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> ByteLevelVocabulary:
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteLevelVocabulary.from_file(os.path.join(directory, TOKENIZER_FILE))


def read_training_tables(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Read all documents and the ``label_col`` labels, excluding labels in the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(CLASSIFIER_FOLD))
    docs = read_table(spark, data_dir, "documents")
    return docs, labels.select("doc_id", F.col(label_col).alias("label"))


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Train a classifier on the labels and return the probability that ``text`` is high quality."""
    classifier = fit_subword_classifier(
        *read_training_tables(spark, data_dir, "quality")
    )
    return classifier.probability("text", 1)


def quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    return fit_quality_rules(*read_training_tables(spark, data_dir, "quality"))


def train_domain_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train a language classifier on the documents that have a ``lang`` value."""
    docs = read_table(spark, data_dir, "documents")
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return fit_subword_classifier(docs, labels, steps=5000, max_rows=2000)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, load_default_vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that match the target token proportions per language."""
    classifier = train_domain_classifier(spark, data_dir)
    mixture = fit_mixture(
        read_table(spark, data_dir, "documents"), classifier, DOMAIN_WEIGHTS
    )
    domains = F.lit(list(classifier.classes)).cast("array<string>")
    posteriors = F.arrays_zip(
        F.col("posteriors").alias("posterior"), domains.alias("domain")
    )
    return mixture.plan().withColumns(
        {"posteriors": posteriors, "domain": F.array_max(posteriors)["domain"]}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on four of five folds."""
    docs, labels = read_training_tables(spark, data_dir, "toxic")
    return _predict_with_threshold(
        docs, fit_toxicity(docs, labels).score("text"), MIN_TOXICITY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_with_threshold(docs, quality_score(spark, data_dir), MIN_QUALITY)


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(CLASSIFIER_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    verdicts = quality_rules(spark, data_dir).judge(
        read_table(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93 and keep one per group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    ).vectors


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to its path template.

    The last number in the URL path is the page's ``doc_id``. A page is marked bad if that document
    is labelled toxic or low quality, and is unlabelled if the document has no label.
    """
    pages = read_table(spark, data_dir, "pages")
    path_numbers = F.regexp_extract_all(
        parse_host_and_path("url")[1], F.lit("([0-9]+)")
    )
    doc_id = F.try_element_at(path_numbers, F.lit(-1)).try_cast("long").alias("doc_id")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    labelled = lookup(pages.select("url", doc_id), labels, ["doc_id"])
    return fit_template_tree(labelled).judge(pages, URL_RULES)


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).groups()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
