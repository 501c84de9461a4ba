"""Tests for domain mixing with soft membership: fitted sampling rates versus target weights."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from havenmart.llm.mixing import (
    MixtureConfig,
    compute_sampling_rates,
    domain_shares,
    mix_documents,
)
from havenmart.llm.subword import TrainingConfig, fit_classifier
from havenmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    generate_words,
    text_of,
)

DOMAIN_ALPHABETS = {"a": "abcde", "b": "fghij", "c": "klmno"}
DOMAINS = "aaaaaabbbc" * 30
ROWS = [
    (n, text_of(generate_words(n, 20 + n % 50, DOMAIN_ALPHABETS[domain])))
    for n, domain in enumerate(DOMAINS)
]
MIXED_DOMAIN_ROWS = [
    (
        500 + n,
        text_of(generate_words(n, 40, "abcde"), generate_words(n, 30 + n, "klmno")),
    )
    for n in range(20)
]
WEIGHTS = {"a": 0.2, "b": 0.3, "c": 0.5}


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [*ROWS, *MIXED_DOMAIN_ROWS, *EDGE_CASE_DOCUMENTS])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels_df = make_labels_df(spark, enumerate(DOMAINS[:100]))
    return fit_classifier(docs, labels_df, training=TrainingConfig(min_updates=500))


def expected_token_shares(rows):
    """Return each domain's expected token count as a fraction of the corpus total."""
    totals = [
        sum(r.rate * r.n_tokens * r.posteriors[domain] for r in rows)
        for domain in "abc"
    ]
    return np.array(totals) / sum(row.n_tokens for row in rows)


def test_expected_token_shares_match_targets(docs, model):
    rows = compute_sampling_rates(
        docs, model, MixtureConfig(WEIGHTS | {"unknown": 9}, epochs=2)
    ).collect()
    assert len(rows) == docs.count()
    assert expected_token_shares(rows) == pytest.approx([0.4, 0.6, 1.0], abs=1e-3)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(r.copies for r in rows) == pytest.approx(
        sum(r.rate for r in rows), rel=0.05
    )
    by_id = {row.doc_id: row for row in rows}
    assert all(by_id[n].posteriors[DOMAINS[n]] > 0.9 for n in range(100, 300))
    assert any(0.2 < by_id[n].posteriors["a"] < 0.8 for n, _ in MIXED_DOMAIN_ROWS)
    assert by_id[0].rate < by_id[510].rate < by_id[9].rate
    assert [by_id[n].rate for n in (901, 902, 903)] == [0, 0, 0]


def test_infeasible_target_gives_best_fit_within_rate_bounds(docs, model):
    rows = compute_sampling_rates(
        docs, model, MixtureConfig({"b": 1, "c": 1}, max_rate=2.5)
    ).collect()
    assert min(row.rate for row in rows if row.n_tokens) == 0
    assert max(row.rate for row in rows) == 2.5

    posteriors = np.array(
        [[row.posteriors[d] for d in "abc"] for row in rows if row.n_tokens]
    )
    tokens = np.array([row.n_tokens for row in rows if row.n_tokens])
    contributions = posteriors * (tokens / tokens.sum())[:, None]
    metric = np.linalg.inv(contributions.T @ posteriors)
    # Reference solution: exact coordinate descent, one document at a time.
    rates = np.zeros(len(tokens))
    residual = np.array([0, 0.5, 0.5])
    for _ in range(100):
        for i, contrib in enumerate(contributions):
            new_rate = np.clip(
                rates[i] + contrib @ metric @ residual / (contrib @ metric @ contrib),
                0,
                2.5,
            )
            residual, rates[i] = residual - (new_rate - rates[i]) * contrib, new_rate
    assert expected_token_shares(rows) == pytest.approx(
        [0, 0.5, 0.5] - residual, abs=0.01
    )


def test_mix_emits_one_row_per_document_copy(docs, model):
    mixed_df = mix_documents(
        docs.withColumn("rate", lit("old")), model, MixtureConfig(WEIGHTS)
    )
    assert mixed_df.columns == [*docs.columns, "rate", "copy"]
    rates = compute_sampling_rates(docs, model, MixtureConfig(WEIGHTS)).collect()
    expected = Counter(
        (row.doc_id, copy + 1) for row in rates for copy in range(row.copies)
    )
    assert count_rows(mixed_df, "doc_id", "copy") == expected


def test_no_reweighting_without_documents_or_domains(spark, model):
    assert (
        mix_documents(documents(spark, []), model, MixtureConfig(WEIGHTS)).collect()
        == []
    )
    long_doc_df = documents(spark, [(1, "word " * 300_000)])
    rates_df = compute_sampling_rates(
        long_doc_df,
        fit_classifier(long_doc_df, make_labels_df(spark, [])),
        MixtureConfig(WEIGHTS),
    )
    assert rates_df.collect() == [(1, 300_000, {}, 1.0, 1)]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})


def test_domain_shares_report_achieved_mixture(docs, model):
    rates_df = compute_sampling_rates(docs, model, MixtureConfig(WEIGHTS))
    shares = domain_shares(rates_df).collect()
    total = sum(row.tokens for row in shares)
    assert {r.domain: r.fitted_tokens / total for r in shares} == pytest.approx(
        WEIGHTS, abs=1e-3
    )
    assert {r.domain: r.share for r in shares} == pytest.approx(WEIGHTS, abs=0.05)
    assert domain_shares(rates_df.limit(0)).collect() == []
