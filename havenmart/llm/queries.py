"""Entry points that run the corpus operators on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from havenmart.llm.boilerplate import drop_boilerplate
from havenmart.llm.chat import format_chats
from havenmart.llm.decontamination import find_contamination
from havenmart.llm.mixing import MixtureConfig, compute_sampling_rates
from havenmart.llm.near_duplicates import near_duplicate_classes
from havenmart.llm.quality import fit_quality_classifier, held_out, score_quality
from havenmart.llm.substrings import remove_repeated_passages
from havenmart.llm.subword import SubwordModel, TrainingConfig, fit_classifier
from havenmart.sources.inputs import read_input_all_columns

# Target token share of each language in the mixed corpus.
LANGUAGE_MIXTURE = MixtureConfig({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})
# Languages are easy to separate, so a small training set and a single n-gram size are enough.
LANGUAGE_TRAINING_CONFIG = TrainingConfig(
    max_examples=2_000, char_grams=(3,), pair_weight=1, epochs=2
)


def fit_language_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a language classifier on the ``lang`` column of the documents listed in ``labels``."""
    docs = read_input_all_columns(spark, data_dir, "documents")
    labelled_ids = read_input_all_columns(spark, data_dir, "labels").select("doc_id")
    language_labels = docs.select("doc_id", col("lang").alias("label")).join(
        labelled_ids, "doc_id", "semi"
    )
    return fit_classifier(docs, language_labels, training=LANGUAGE_TRAINING_CONFIG)


def fit_quality_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a quality classifier on ``labels``, excluding the holdout set."""
    tables = (
        read_input_all_columns(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    return fit_quality_classifier(*tables)


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_chats(read_input_all_columns(spark, data_dir, "conversations"))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target token share."""
    docs = read_input_all_columns(spark, data_dir, "documents")
    return compute_sampling_rates(
        docs, fit_language_model(spark, data_dir), LANGUAGE_MIXTURE
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a hash of the matched item ids."""
    tables = (
        read_input_all_columns(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_input_all_columns(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(spark, data_dir))
    is_held_out = held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", is_held_out, "score", "predicted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_input_all_columns(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_input_all_columns(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and report the bytes removed."""
    docs = read_input_all_columns(spark, data_dir, "documents")
    docs_with_size = docs.select(
        "doc_id", "source", "text", octet_length("text").alias("before")
    )
    bytes_removed = zeroifnull(col("before") - octet_length("text")).cast("long")
    cleaned = drop_boilerplate(docs_with_size)
    return cleaned.select(
        "doc_id", "source", bytes_removed.alias("n_bytes_removed"), "text"
    )
