"""Tests for the corpus entry points on sample data, against reference SQL and held-out labels."""

from hashlib import sha256

import pytest

from havenmart.llm import queries, queries_sql
from havenmart.sources.inputs import read_input_all_columns
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_decontamination, queries_sql.BENCHMARK_DECONTAMINATION),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    assert_matches_sql(query(spark, sample_data), sample_data, statement)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_data):
    labels_df = read_input_all_columns(spark, sample_data, "labels")
    predictions_df = (
        queries.quality_classifier(spark, sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95


def test_language_shares_match_target_weights(spark, sample_data):
    rates_df = queries.domain_mixing(spark, sample_data)
    shares_df = rates_df.selectExpr(
        "rate * n_tokens AS used", "explode(posteriors) AS (lang, share)"
    )
    lang_tokens_df = (
        shares_df.selectExpr("lang", "used * share AS tokens")
        .groupBy("lang")
        .sum("tokens")
    )
    totals = dict(lang_tokens_df.collect())
    actual = {lang: tokens / sum(totals.values()) for lang, tokens in totals.items()}
    assert actual == pytest.approx(queries.LANGUAGE_MIXTURE.weights, abs=1e-3)
