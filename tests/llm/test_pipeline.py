"""End-to-end tests for the five-stage corpus pipeline."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, concat, isnull, lit

import corpus_pipeline
from havenmart.runtime import materialize
from havenmart.sources.inputs import read_input_all_columns
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns

FOOTER = "This is the footer of the site."


def test_each_stage_removes_its_target_content(spark, sample_data):
    input_df = read_input_all_columns(spark, sample_data, "documents")
    high_quality_df = input_df.join(
        read_input_all_columns(spark, sample_data, "labels"), "doc_id"
    ).filter("quality = 1")
    words = (
        high_quality_df.filter("n_chars > 3000").orderBy("doc_id").first().text.split()
    )
    benchmark_text = (
        read_input_all_columns(spark, sample_data, "benchmark")
        .orderBy("item_id")
        .first()
        .text
    )
    # Synthetic rows: a new text, its exact and near duplicates, junk, and a text with a benchmark item.
    new_text = " ".join(reversed(words))
    injected_rows = [
        (10_000, new_text),
        (10_001, new_text),
        (10_002, f"{new_text} And the end."),
        (10_003, "$$$ ".join(words)),
        (10_004, f"{' '.join(words[:200:2])} {benchmark_text}"),
    ]
    edge_case_rows = [
        (doc_id and doc_id + 20_000, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    with_footer_df = input_df.withColumn("text", concat("text", lit(f"\n{FOOTER}")))
    docs = with_conflicting_columns(with_footer_df).unionByName(
        documents(spark, injected_rows + edge_case_rows), True
    )

    columns, remaining_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_data))
        rows = docs.select("doc_id", "text", "n_chars").collect()
        remaining_ids[name] = {
            row.doc_id - 10_000 for row in rows if row.doc_id in dict(injected_rows)
        }
        if name == "line_dedup":
            assert all(
                FOOTER not in r.text and r.n_chars == len(r.text)
                for r in rows
                if r.text
            )
    assert (
        remaining_ids["quality_classifier"]
        == remaining_ids["line_dedup"]
        == {0, 1, 2, 4}
    )
    assert remaining_ids["near_dedup"] == {0, 4}
    assert remaining_ids["benchmark_decontamination"] == {0}
    chars_by_lang = dict(docs.groupBy("lang").sum("n_chars").collect())
    assert 0.3 < chars_by_lang["en"] / sum(chars_by_lang.values()) < 0.5


def test_empty_inputs_produce_empty_output(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(Path(small_data) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_rerun_resumes_from_failed_stage(store, small_data, monkeypatch):
    calls = []

    def shorten(spark, docs, sf_dir):
        calls.append("shorten")
        return docs.withColumn("text", lit("né"))

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        should_pass = lit(calls.count("fail_once") > 1) | isnull("doc_id")
        return docs.filter(assert_true(should_pass, "made-up failure").isNull()).limit(
            7
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("short", shorten), ("few", fail_once)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run_pipeline_to_store(store, small_data)
    assert corpus_pipeline.run_pipeline_to_store(store, small_data).count() == 7
    assert calls == ["shorten", "fail_once", "fail_once"]
    input_stats, short_stats, few_stats = map(
        tuple, corpus_pipeline.stage_output_stats(store, small_data).collect()
    )
    assert (short_stats, few_stats) == (
        (1, "short", input_stats[2], 3 * input_stats[2]),
        (2, "few", 7, 21),
    )
