"""A text classifier based on averaged subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): words, word bigrams
and character n-grams are hashed into an embedding table, a text is represented by the mean of its
embeddings, and a softmax layer outputs the class probabilities. The model has a fixed size. It is
trained with stochastic gradient descent on a bounded sample; inference runs on the executors.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    least,
    lit,
    octet_length,
    xxhash64,
)

from havenmart.llm.frames import text_or_empty
from havenmart.llm.words import (
    SLICE_BYTES,
    VERBATIM_TABLE,
    TokenizedTexts,
    map_slices,
    mix64,
    slice_by_bytes,
)
from havenmart.runtime import materialize, create_small_df

# The 32-bit multiplier for Fibonacci hashing.
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
# Invalid features, such as n-grams that span a space, map to this all-zero row.
_EMPTY_BUCKET = 0
_NEXT_WORD = re.compile(rb"\s(\S+)")
_MODEL_SCHEMA = "classes string, training string, arrays binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    The training sample is capped at ``max_examples`` untruncated texts and ``max_bytes`` in total.
    About ``min_per_class`` examples of each class are selected first, so rare classes are learned
    too. The model has ``2 ** bucket_bits`` embeddings of size ``dimensions``. Word bigrams are
    weighted by ``pair_weight`` in the mean; otherwise the many character n-grams would dominate.
    """

    max_examples: int = 4_000
    max_bytes: int = 16 << 20
    min_per_class: int = 50
    bucket_bits: int = 18
    dimensions: int = 8
    char_grams: tuple[int, ...] = (2, 3, 4)
    pair_weight: int = 8
    epochs: int = 3
    min_updates: int = 3_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A trained model: ``embeddings`` per hash bucket, ``output`` weights and ``bias`` per class."""

    classes: tuple
    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def posteriors(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of class probabilities. A text with no words is scored by bias only."""
        # Both layers are linear, so a text's logits are the mean of its buckets' logits.
        bucket_logits = spark.sparkContext.broadcast(self.output.T @ self.embeddings.T)
        predict = partial(_predict, self.training, self.bias)

        @arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            return map_slices(partial(predict, bucket_logits.value), texts)

        return classify(text)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder so that later deliveries can be scored with it."""
        buffer = io.BytesIO()
        np.savez(buffer, embeddings=self.embeddings, output=self.output, bias=self.bias)
        row = (
            json.dumps(self.classes),
            json.dumps(asdict(self.training)),
            buffer.getvalue(),
        )
        create_small_df(spark, [row], _MODEL_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SubwordModel:
        """Load a model written by ``save``. Only arrays and JSON are read; no code is executed."""
        classes, config, arrays = (
            spark.read.schema(_MODEL_SCHEMA).parquet(folder).first()
        )
        config = json.loads(config)
        training = TrainingConfig(
            **config | {"char_grams": tuple(config["char_grams"])}
        )
        return cls(tuple(json.loads(classes)), training, **np.load(io.BytesIO(arrays)))


def fit_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    classes: Sequence | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on document text, using the labels in ``labels_df`` (doc_id, label).

    ``classes`` defaults to the labels in the sample. Labels that are null, not in ``classes`` or
    have no matching document are ignored, and examples are deduplicated. With no examples, all
    classes are equally likely. The model does not depend on row order or partitioning.
    """
    is_valid = (
        col("label").isNotNull() if classes is None else col("label").isin(*classes)
    )
    sample = _collect_training_sample(
        docs, labels_df.select("doc_id", "label").filter(is_valid), training
    )
    labels = sample["label"].to_pylist()
    classes = tuple(sorted(set(labels)) if classes is None else classes)
    targets = np.array([classes.index(label) for label in labels], np.int64)
    return _train_sgd(sample["text"].combine_chunks(), targets, classes, training)


def _collect_training_sample(
    docs: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect the sampled texts within the size limits in one scan, shuffling no other texts."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(broadcast(_sample_labels(docs, labels_df, training)), "doc_id")
    sampled = sampled.select("place", xxhash64("text").alias("hash"), "label", "text")
    examples = materialize(sampled.distinct())
    key_columns = ["place", "hash"]
    sizes = examples.select(*key_columns, octet_length("text")).orderBy(key_columns)
    selected_keys = []
    remaining_bytes = training.max_bytes
    for *key, size in sizes.take(training.max_examples):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = broadcast(
        create_small_df(docs.sparkSession, selected_keys, "place int, hash bigint")
    )
    return (
        examples.join(keys_df, key_columns)
        .toArrow()
        .sort_by([(name, "ascending") for name in key_columns])
    )


def _sample_labels(
    docs: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` labels that have a document; ``place`` is the sample order."""
    matched = labels_df.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    class_counts = matched.groupBy("label").count().orderBy(desc("count"), "label")
    with_counts = matched.join(
        broadcast(class_counts.limit(training.max_examples)), "label"
    )
    uniform_hash = xxhash64(lit(training.seed), "doc_id") / 2.0**64 + 0.5
    # Scaling by the class size approximates the rank within the class without a window function.
    rank = least(uniform_hash * col("count"), lit(training.min_per_class))
    sampled_rows = with_counts.orderBy(rank, uniform_hash, "doc_id", "label").take(
        training.max_examples
    )
    indexed_rows = [
        (row.doc_id, row.label, position) for position, row in enumerate(sampled_rows)
    ]
    return create_small_df(
        docs.sparkSession, indexed_rows, f"{matched.schema.toDDL()}, place int"
    )


def _extract_features(
    texts: pa.Array, training: TrainingConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (weight, bucket ids of all texts, per-text offsets) for each feature type."""
    words = TokenizedTexts.of(texts, VERBATIM_TABLE)
    hashes = words.hashes()
    yield 1, _hash_to_buckets(hashes, training), words.bounds
    # Hashing a bigram by the difference of its word hashes maps every doubled word to the same
    # bucket, so the model can learn to detect repetition regardless of the word.
    bigrams = _hash_to_buckets(mix64(~(hashes - np.roll(hashes, 1))), training)
    bigrams[words.bounds[:-1][words.counts() > 0]] = _EMPTY_BUCKET
    yield training.pair_weight, bigrams, words.bounds

    code_points = np.frombuffer(
        words.data.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    in_word = code_points != ord(" ")
    # A text's n-grams start at the space before its first word.
    space_offsets = np.append(
        np.flatnonzero(in_word[1:] > in_word[:-1]), len(code_points)
    )
    ngrams = code_points * _FIBONACCI_MULTIPLIER
    is_valid = in_word
    for n in range(1, max(training.char_grams, default=0) + 1):
        if n > 1:
            ngrams = (ngrams[:-1] + code_points[n - 1 :]) * _FIBONACCI_MULTIPLIER
            is_valid = (
                is_valid[:-1] | in_word[1:]
                if n == 2
                else is_valid[:-1] & in_word[n - 2 : -1]
            )
        if n in training.char_grams:
            offsets = np.minimum(space_offsets[words.bounds], len(ngrams))
            yield 1, _hash_to_buckets(ngrams, training) * is_valid, offsets


def _hash_to_buckets(hashes: np.ndarray, training: TrainingConfig) -> np.ndarray:
    high_bits = hashes >> (8 * hashes.itemsize - training.bucket_bits)
    return np.maximum(high_bits.astype(np.int32), _EMPTY_BUCKET + 1)


def _feature_bags(
    texts: pa.Array, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their weighted relative frequencies."""
    for text_slice in slice_by_bytes(texts):
        features = list(_extract_features(texts[text_slice], training))
        for i in range(text_slice.stop - text_slice.start):
            text_buckets = np.concatenate(
                [
                    ids[offsets[i] : offsets[i + 1]].repeat(n)
                    for n, ids, offsets in features
                ]
            )
            buckets, counts = np.unique(
                text_buckets[text_buckets != _EMPTY_BUCKET], return_counts=True
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _train_sgd(
    texts: pa.Array, targets: np.ndarray, classes: tuple, training: TrainingConfig
) -> SubwordModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

    Features are several times larger than their texts, so they are recomputed in each epoch.
    """
    rng = np.random.default_rng(training.seed)
    dim = training.dimensions
    embeddings = np.zeros((1 << training.bucket_bits, dim), np.float32)
    output = rng.normal(0, dim**-0.5, (dim, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    # Viewing each vector as a single element makes gather and scatter several times faster.
    embedding_rows = embeddings.view(f"V{4 * dim}").ravel()
    num_epochs = (
        max(training.epochs, -(-training.min_updates // len(texts)))
        if len(texts)
        else 0
    )
    permutations = (rng.permutation(len(texts)) for _ in range(num_epochs))
    epochs = (
        zip(_feature_bags(texts.take(order), training), targets[order])
        for order in permutations
    )
    for step, ((buckets, weights), target) in enumerate(chain.from_iterable(epochs)):
        vectors = embedding_rows.take(buckets).view(np.float32).reshape(-1, dim)
        hidden = weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[target] -= 1
        error *= training.learning_rate * (1 - step / (num_epochs * len(texts)))
        # A plain gradient step barely changes the mean of thousands of vectors. Dividing by the
        # squared norm of the weights makes the change independent of text length.
        vectors -= np.dot(
            weights[:, None], (output @ error)[None] / max(weights @ weights, 1e-9)
        )
        embedding_rows.put(buckets, vectors.view(embedding_rows.dtype).ravel())
        output -= np.outer(hidden, error) / (dim + hidden @ hidden)
        bias -= error / dim
    return SubwordModel(classes, training, embeddings, output, bias)


def _predict(
    training: TrainingConfig,
    bias: np.ndarray,
    bucket_logits: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Predict class probabilities, chunking long texts because features use far more memory."""
    is_long = pc.greater(pc.binary_length(texts), SLICE_BYTES).fill_null(False)
    sums = _summed_logits(
        training, bucket_logits, pc.if_else(is_long, pa.scalar("", texts.type), texts)
    )
    for row in np.flatnonzero(is_long):
        for sign, chunk in _split_signed_chunks(texts[row].as_buffer().to_pybytes()):
            sums[row] += (
                sign
                * _summed_logits(
                    training, bucket_logits, pa.array([chunk]).view("utf8")
                )[0]
            )
    probabilities = _softmax(sums[:, :-1] / np.maximum(sums[:, -1:], 1) + bias)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(bias), probabilities.ravel()
    )


def _split_signed_chunks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (sign, chunk) pairs whose signed features sum to the features of the full text.

    Chunks overlap by one word so that no bigram is lost. That word is also yielded with a negative
    sign to avoid double counting.
    """
    start = 0
    while overlap := _NEXT_WORD.search(text, start + SLICE_BYTES):
        yield 1, text[start : overlap.end()]
        yield -1, overlap[1]
        start = overlap.start(1)
    yield 1, text[start:]


def _summed_logits(
    training: TrainingConfig, bucket_logits: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return one row per text: the weighted logit sum per class, then the weighted feature count."""
    sums = np.zeros((len(texts), len(bucket_logits) + 1))
    for weight, buckets, offsets in _extract_features(texts, training):
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        buckets = buckets.astype(np.intp)
        sums[non_empty, -1] += weight * np.add.reduceat(
            buckets != _EMPTY_BUCKET, starts, dtype=np.int64
        )
        for class_index, class_logits in enumerate(bucket_logits):
            sums[non_empty, class_index] += weight * np.add.reduceat(
                class_logits.take(buckets), starts
            )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(-1, keepdims=True)
