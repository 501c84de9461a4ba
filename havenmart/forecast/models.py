"""Distributed model training, with one model fitted per DataFrame row.

MLlib fits one model per job, which would mean one job per country. Here each row is a training
task: a ``model`` name and the ``training`` rows of one series. Each Spark task fits all the rows
in its partition. A failed fit fails the job with an error that identifies the series.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    expm1,
    floor,
    lit,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from havenmart.forecast.features import FEATURES, Keys
from havenmart.forecast.learners import Learner
from havenmart.forecast.trees import Trees, fit_ensembles, predict

# Trees are stored contiguously in the three arrays, with 2 ** depth elements per tree.
_ENSEMBLE_FIELD = (
    "ensemble struct<base: double, depth: int, "
    "feature: array<tinyint>, threshold: array<double>, leaf: array<double>>"
)
# Bounds per-task memory regardless of the number of series.
_SERIES_PER_FIT = 128
_SERIES_PER_TASK = 4096
# Around an outlier year, boosted trees can predict counts far outside the observed range, even
# negative ones. Published counts are clipped to within this margin of that range (log scale).
DEFAULT_MAX_OVERSHOOT = 0.5

# Builds the result column from a batch of tasks and their fitted means and trees.
_ResultBuilder = Callable[[pa.RecordBatch, np.ndarray, Trees], pa.Array]


def repartition_series(df: DataFrame, num_series: int = 0) -> DataFrame:
    """Repartition series to one partition per core, or more if ``num_series`` is large.

    The rows are so small that Spark would not otherwise parallelize the work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(num_series / _SERIES_PER_TASK)))


def fit_and_predict(
    tasks: DataFrame,
    keys: Keys,
    learners: Mapping[str, Learner],
    overshoot: float = math.inf,
) -> DataFrame:
    """Fit each task and add ``predictions``, with one count per feature vector in ``cases``.

    A count is clipped only if it lies more than ``overshoot`` outside the training range on the
    log scale.
    """

    def predict_log_counts(
        batch: pa.RecordBatch, base: np.ndarray, trees: Trees
    ) -> pa.Array:
        sizes = batch["cases"].value_lengths().to_numpy()
        predicted = predict(
            base, trees, _to_feature_matrix(batch["cases"].flatten()), sizes
        )
        return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), predicted)

    fitted = _fit_tasks(
        tasks,
        keys,
        learners,
        predict_log_counts,
        "predictions array<double>",
        overshoot,
    )
    return fitted.withColumn("predictions", transform("predictions", _to_bounded_count))


def fit_and_attach_ensemble(
    tasks: DataFrame,
    keys: Keys,
    learners: Mapping[str, Learner],
    overshoot: float = math.inf,
) -> DataFrame:
    """Fit each task and add its trees as ``ensemble``, for scoring inputs not yet known."""

    def serialize_ensemble(
        batch: pa.RecordBatch, base: np.ndarray, trees: Trees
    ) -> pa.Array:
        offsets = np.arange(len(batch) + 1) * trees.leaf[0].size
        depth = np.full(len(batch), np.log2(trees.leaf.shape[2]), np.int32)
        compact_trees = trees._replace(feature=trees.feature.astype(np.int8))
        node_arrays = (
            pa.ListArray.from_arrays(offsets, array.ravel()) for array in compact_trees
        )
        return pa.StructArray.from_arrays(
            [base, depth, *node_arrays], ["base", "depth", *Trees._fields]
        )

    return _fit_tasks(
        tasks, keys, learners, serialize_ensemble, _ENSEMBLE_FIELD, overshoot
    )


def predict_count(ensemble: Column, inputs: Column) -> Column:
    """Predict the incident count for one feature vector using a stored ensemble."""
    feature, threshold, leaf = (ensemble[field] for field in Trees._fields)
    tree_size = F.pow(lit(2), ensemble["depth"]).cast("int")
    levels = sequence(lit(1), ensemble["depth"])

    def predict_log_count(feature_values: Column) -> Column:
        def add_leaf_value(acc: Column, tree_offset: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = (
                    feature_values[feature[tree_offset + node]]
                    > threshold[tree_offset + node]
                )
                return 2 * node + goes_right.cast("int")

            return (
                acc + leaf[tree_offset + aggregate(levels, lit(1), descend) - tree_size]
            )

        tree_offsets = sequence(lit(0), size(leaf) - 1, tree_size)
        return aggregate(tree_offsets, ensemble["base"], add_leaf_value)

    # Wrap the inputs in a one-element array so they are evaluated once, not at every node.
    return _to_bounded_count(transform(F.array(inputs), predict_log_count)[0])


def _to_bounded_count(log_count: Column) -> Column:
    """Convert a log count to a count, clipping it if it is out of bounds.

    Clipped values use the nearest in-bounds hundredth so that later rounding keeps them in bounds.
    """
    return (
        when(log_count < col("log_floor"), ceil(100 * expm1("log_floor")) / 100)
        .when(log_count > col("log_ceiling"), floor(100 * expm1("log_ceiling")) / 100)
        .otherwise(expm1(log_count))
    )


def _fit_tasks(
    tasks: DataFrame,
    keys: Keys,
    learners: Mapping[str, Learner],
    build_result: _ResultBuilder,
    result_ddl: str,
    overshoot: float,
) -> DataFrame:
    """Fit each task, replacing ``training`` with clipping bounds and ``build_result``'s column."""
    (result_field,) = StructType.fromDDL(result_ddl)
    with_bounds = tasks.select(
        "*",
        (array_min("training.log_target") - overshoot).alias("log_floor"),
        (array_max("training.log_target") + overshoot).alias("log_ceiling"),
    )

    def fit_batch(learner: Learner, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        try:
            column = build_result(batch, *_fit_arrays(learner, batch["training"]))
        except Exception as error:
            if len(batch) == 1:
                series_key = batch.select(list(keys)).to_pylist()[0]
                raise RuntimeError(
                    f"cannot fit {learner.label} to {series_key}: {error}"
                ) from error
            for row_index in range(len(batch)):
                yield from fit_batch(learner, batch.slice(row_index, 1))
        else:
            yield batch.drop_columns("training").append_column(
                result_field.name, column
            )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, learner in learners.items():
                model_batch = batch.filter(pc.equal(batch["model"], name))
                for start in range(0, len(model_batch), _SERIES_PER_FIT):
                    yield from fit_batch(
                        learner, model_batch.slice(start, _SERIES_PER_FIT)
                    )

    return with_bounds.mapInArrow(
        fit_partition, StructType([*with_bounds.drop("training").schema, result_field])
    )


def _fit_arrays(learner: Learner, training: pa.ListArray) -> tuple[np.ndarray, Trees]:
    sizes = training.value_lengths().to_numpy()
    rows = training.flatten()
    inputs = _to_feature_matrix(rows.field("inputs"))
    target = rows.field("log_target").to_numpy()
    if not (sizes.all() and np.isfinite(inputs).all() and np.isfinite(target).all()):
        raise ValueError("the training rows are missing or not finite")
    return fit_ensembles(learner, inputs, target, sizes)


def _to_feature_matrix(inputs: pa.ListArray) -> np.ndarray:
    return inputs.flatten().to_numpy().astype(np.float64).reshape(-1, len(FEATURES))
