"""Tests for the subword quality classifier, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from havenmart.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    held_out,
    score_quality,
)
from havenmart.llm.subword import SubwordModel, TrainingConfig
from havenmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    generate_words,
    text_of,
)

TRAINING = TrainingConfig(min_updates=2_000)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def example(doc_id):
    """Return clean text for even IDs and deliberately corrupted text for odd IDs."""
    words = generate_words(doc_id, 60)
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        text_of(words[:1] * 60),
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 2 else text_of(words)


ROWS = [(doc_id, example(doc_id)) for doc_id in range(300)]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
EDGE_CASE_LABELS = [
    (None, 1),
    (904, None),
    (903, 7),
    (905, 0),
    (905, 1),
    (902, 1),
    (5000, 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    long_doc = (1000, text_of(generate_words(1, 100)) + " | x" * 200_000)
    return documents(spark, [*ROWS, *EDGE_CASE_DOCUMENTS, long_doc])


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_quality_classifier(
        docs, labels(spark, LABELS + EDGE_CASE_LABELS), TRAINING
    )


def test_classifies_held_out_documents_accurately(docs, model):
    predictions_df = (
        score_quality(docs, model)
        .filter(held_out(col("doc_id")))
        .filter("doc_id < 300")
    )
    is_correct = [
        row.predicted == 1 - row.doc_id % 2 for row in predictions_df.collect()
    ]
    assert len(is_correct) > 80 and np.mean(is_correct) >= 0.95


def test_model_is_independent_of_held_out_labels_and_row_order(spark, docs, model):
    flipped_labels = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 3 == 1)) for i, label in LABELS
    ]
    reordered_df = labels(spark, EDGE_CASE_LABELS * 2 + flipped_labels[::-1])
    retrained_model = fit_quality_classifier(
        docs.repartition(5), reordered_df, TRAINING
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_scores_every_row_on_its_full_text(docs, model):
    scored_df = score_quality(docs, model)
    rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[901] == scores[902] == scores[903] and scores[1000] < 0.5
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert count_rows(filtered_df, "doc_id") == count_rows(
        scored_df.filter("predicted = 1"), "doc_id"
    )


def test_scores_default_to_half_without_training_examples(spark, docs):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_classifier(empty_df, labels(spark, []))
    assert score_quality(empty_df, untrained_model).collect() == []
    byte_limited_model = fit_quality_classifier(
        docs, labels(spark, LABELS), TrainingConfig(max_bytes=10)
    )
    for model in (untrained_model, byte_limited_model):
        assert set(count_rows(score_quality(docs, model), "score", "predicted")) == {
            (0.5, 1)
        }


def test_save_load_round_trip_preserves_scores(spark, docs, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = SubwordModel.load(spark, str(tmp_path / "model"))
    assert (loaded.classes, loaded.training) == (model.classes, model.training)
    assert count_rows(score_quality(docs, loaded), "*") == count_rows(
        score_quality(docs, model), "*"
    )
