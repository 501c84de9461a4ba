"""Score document quality with a classifier trained on labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from havenmart.llm.subword import SubwordModel, TrainingConfig, fit_classifier

QUALITY_THRESHOLD = 0.5


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from text, excluding the holdout set.

    Null labels are ignored. A document with both labels is used as an example of both classes.
    """
    quality_labels = labels.select("doc_id", col("quality").alias("label"))
    return fit_classifier(
        docs, quality_labels.filter(~held_out(col("doc_id"))), (0, 1), config
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each document's ``score`` (probability of high quality) and ``predicted`` label.

    The score depends only on the text. Null and empty texts get the same score. A model trained
    without any labels scores every document 0.5, which passes the threshold.
    """
    scored = docs.select("doc_id", _quality_score(docs, model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: SubwordModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least ``min_score``, in a single scan with no shuffle."""
    return docs.filter(_quality_score(docs, model) >= min_score)


def _quality_score(docs: DataFrame, model: SubwordModel) -> Column:
    return model.posteriors(docs.sparkSession, col("text"))[model.classes.index(1)]
