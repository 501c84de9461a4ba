"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns. Every stage accepts nulls, duplicate rows, extra
columns and empty input, and handles them as documented by its underlying operator.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, octet_length, zeroifnull

from havenmart.llm.boilerplate import drop_boilerplate
from havenmart.llm.decontamination import drop_contaminated
from havenmart.llm.mixing import mix_documents
from havenmart.llm.near_duplicates import drop_near_duplicates
from havenmart.llm.quality import drop_low_quality
from havenmart.llm.queries import (
    LANGUAGE_MIXTURE,
    fit_language_model,
    fit_quality_model,
)
from havenmart.runtime import SESSION_CONFIG, make_scratch_path
from havenmart.sources.inputs import read_input_all_columns
from havenmart.sources.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    return drop_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark text is 5% or more."""
    return drop_contaminated(docs, read_input_all_columns(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target language mixture, dropping those with no words."""
    return mix_documents(docs, fit_language_model(spark, sf_dir), LANGUAGE_MIXTURE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("domain_mixing", mix_languages),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_input_all_columns(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def run_pipeline_to_store(store: TableStore, sf_dir: str) -> DataFrame:
    """Like ``run_pipeline``, but persist each stage's output as a durable table in ``store``.

    Writes are atomic, and stages whose table already exists are skipped. A rerun therefore
    resumes from the failed stage, and a different input requires a separate store.
    """
    docs = read_input_all_columns(store.spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            store.replace(name, stage(store.spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def stage_output_stats(store: TableStore, sf_dir: str) -> DataFrame:
    """Count documents and text bytes in the input and each ``run_pipeline_to_store`` output."""
    tables = {"input": read_input_all_columns(store.spark, sf_dir, "documents")}
    tables |= {name: store.read(name) for name, _ in STAGES}
    n_bytes = zeroifnull(F.sum(octet_length("text"))).alias("n_bytes")
    n_documents = count("*").alias("n_documents")
    totals = (
        docs.agg(
            lit(step).alias("step"), lit(name).alias("stage"), n_documents, n_bytes
        )
        for step, (name, docs) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, totals).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Build a training mix, or resume an incomplete run, and show per-stage output statistics."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--store", required=True, help="folder for the tables of this corpus"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus").config(map=SESSION_CONFIG).getOrCreate()
    )
    store = TableStore(spark, args.store)
    run_pipeline_to_store(store, args.data)
    stage_output_stats(store, args.data).show(truncate=False)


if __name__ == "__main__":
    main()
