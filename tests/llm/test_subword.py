"""Tests that the classifier's memory limits do not change what it learns or predicts."""

import numpy as np
import pyarrow as pa
import pytest

from havenmart.llm import subword
from havenmart.llm.subword import TrainingConfig, fit_classifier
from tests.llm.corpus import documents, generate_words, text_of


@pytest.mark.parametrize("piece_bytes", [1, 7, 100])
def test_chunked_scores_match_full_text_scores(monkeypatch, piece_bytes):
    texts = pa.array(
        [
            text_of(generate_words(1, 200)),
            None,
            "",
            " a\n\n a\té 😀 ",
            "x" * 300,
            " " * 300,
        ]
    )
    logits = np.random.default_rng(0).normal(size=(3, 1 << 10))
    logits[:, 0] = 0

    def predict():
        return subword._predict(
            TrainingConfig(bucket_bits=10), np.zeros(3), logits, texts
        ).to_pylist()

    expected = predict()
    monkeypatch.setattr(subword, "SLICE_BYTES", piece_bytes)
    assert np.allclose(predict(), expected, rtol=0, atol=1e-12)


def test_learns_rare_class_from_small_sample(spark):
    rare_rows = [(n, text_of(generate_words(n, 40, "wxyz")), "rare") for n in range(5)]
    common_rows = [
        (n, text_of(generate_words(n, 40)), "common") for n in range(5, 3_000)
    ]
    docs = documents(spark, rare_rows + common_rows, ", label string")
    model = fit_classifier(
        docs, docs, training=TrainingConfig(max_examples=20, min_updates=500)
    )
    assert model.classes == ("common", "rare")
    unseen_df = documents(
        spark,
        enumerate(
            map(text_of, [generate_words(9_998, 40), generate_words(9_999, 40, "wxyz")])
        ),
    )
    for label, posteriors in unseen_df.select(
        "doc_id", model.posteriors(spark, unseen_df.text)
    ).take(2):
        assert posteriors[label] > 0.9
