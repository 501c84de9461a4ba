"""Regression tree ensembles in NumPy, the only forecast step that Spark cannot express.

Each Spark task receives a batch of short series. Their rows are concatenated and training is
vectorised across the whole batch. Feature engineering, train/test splits, scoring and model
selection are all done in Spark.

Split scores are summed in fixed point, and every series uses the same random numbers, indexed by
row position. A series therefore gets bit-identical trees regardless of what else is in its batch.

The algorithms follow Breiman, "Random Forests" (2001), and Friedman, "Stochastic Gradient
Boosting" (2002), with the leaf penalty of Chen and Guestrin (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from havenmart.forecast.learners import GradientBoosting, RandomForest, Learner

_FIXED_POINT_SCALE = 2.0**40
_MIN_GAIN = 1e-9 * _FIXED_POINT_SCALE**2
_EPSILON = 1e-30
# Trees are grown and traversed in batches sized to keep the arrays in the CPU cache.
_ROWS_PER_PASS = 3000
_TRAVERSALS_PER_PASS = 15_000


class Trees(NamedTuple):
    """Complete binary trees, concatenated. Node 1 is the root; node n has children 2n and 2n + 1.

    A row goes right when its ``feature`` exceeds ``threshold``, which is infinite for nodes that
    are not split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


class _TrainingRows(NamedTuple):
    """Per-feature ``values`` and their sort ``order`` within each ``owner`` (the row's tree)."""

    values: np.ndarray
    order: np.ndarray
    owner: np.ndarray


def fit_ensembles(
    learner: Learner, inputs: np.ndarray, target: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, Trees]:
    """Fit one ensemble per series, where series ``i`` consists of the next ``sizes[i]`` rows.

    Returns each series' mean target and its trees, shaped (series, tree, node).
    """
    series_ids = np.arange(len(sizes)).repeat(sizes)
    target_means = np.bincount(series_ids, target) / sizes
    values = np.ascontiguousarray(inputs.T)
    rows = _TrainingRows(
        values,
        np.stack([np.lexsort((column, series_ids)) for column in values]),
        series_ids,
    )
    fit_trees = (
        _fit_boosted_trees
        if isinstance(learner, GradientBoosting)
        else _fit_bagged_trees
    )
    batches = fit_trees(learner, rows, target - target_means[series_ids])
    shape = (learner.trees, len(sizes), -1)
    arrays = (
        np.concatenate(chunks).reshape(shape).swapaxes(0, 1) for chunks in zip(*batches)
    )
    return target_means, Trees(*map(np.ascontiguousarray, arrays))


def predict(
    target_means: np.ndarray, trees: Trees, inputs: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Predict each row as its series' mean target plus the sum of its leaf values in all trees."""
    _, num_trees, num_leaves = trees.leaf.shape
    series_ids = np.arange(len(sizes)).repeat(sizes)
    predicted = target_means[series_ids]
    batch_size = max(1, _TRAVERSALS_PER_PASS // num_trees)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(series_ids), batch_size)
    ):
        tree_offset = (
            series_ids[batch, None] * num_trees + np.arange(num_trees)
        ) * num_leaves
        node = np.ones_like(tree_offset)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                inputs[batch], trees.feature.take(tree_offset + node), axis=1
            )
            node = 2 * node + (values > trees.threshold.take(tree_offset + node))
        predicted[batch] += trees.leaf.take(tree_offset + node - num_leaves).sum(axis=1)
    return predicted


def _fit_boosted_trees(
    learner: GradientBoosting, rows: _TrainingRows, residual: np.ndarray
) -> Iterator[Trees]:
    """Yield one tree per series per boosting round, fitted to the residuals of earlier rounds."""
    draws = _draw_row_uniforms(learner, rows.owner)
    series_starts = np.flatnonzero(np.diff(rows.owner, prepend=-1))
    min_draws = np.minimum.reduceat(draws, series_starts, axis=1)[:, rows.owner]
    # Always include the row with the lowest draw, so that no sample is empty.
    sample_masks = (draws < learner.row_share) | (draws == min_draws)
    feature_draws = np.random.default_rng(learner.seed).random(
        (learner.trees, len(rows.values))
    )
    max_features = max(1, int(learner.feature_share * len(rows.values)))
    for sample_mask, features in zip(
        sample_masks, np.sort(feature_draws.argsort()[:, :max_features])
    ):
        feature_subset = _TrainingRows(
            rows.values.take(features, 0), rows.order.take(features, 0), rows.owner
        )
        trees, leaf_ids = _grow_trees(learner, feature_subset, residual, sample_mask)
        leaf_values = trees.leaf * learner.rate
        residual = residual - leaf_values.take(leaf_ids)
        yield Trees(features.take(trees.feature), trees.threshold, leaf_values)


def _fit_bagged_trees(
    learner: RandomForest, rows: _TrainingRows, residual: np.ndarray
) -> Iterator[Trees]:
    """Yield batches of trees for every series, each tree fitted to its own bootstrap sample."""
    values, order, series_ids = rows
    sizes = np.bincount(series_ids)
    bootstrap_indices = (
        _draw_row_uniforms(learner, series_ids) * sizes[series_ids]
    ).astype(np.int64)
    bootstrap_indices += np.searchsorted(series_ids, series_ids)
    batch_size = max(1, _ROWS_PER_PASS // len(series_ids))
    for samples in np.split(
        bootstrap_indices, range(batch_size, learner.trees, batch_size)
    ):
        sample_ids = np.arange(len(samples))[:, None]
        row_offset = sample_ids * len(series_ids)
        tiled_rows = _TrainingRows(
            np.tile(values, len(samples)),
            (order[:, None, :] + row_offset).reshape(len(values), -1),
            (series_ids + sample_ids * len(sizes)).ravel(),
        )
        weight = np.bincount((samples + row_offset).ravel(), minlength=samples.size)
        trees, _ = _grow_trees(
            learner, tiled_rows, np.tile(residual, len(samples)), weight
        )
        yield trees._replace(leaf=trees.leaf / learner.trees)


def _draw_row_uniforms(learner: Learner, series_ids: np.ndarray) -> np.ndarray:
    """Draw uniform values shaped (tree, row) that depend only on a row's position in its series."""
    position = np.arange(len(series_ids)) - np.searchsorted(series_ids, series_ids)
    rngs = np.random.default_rng(learner.seed).spawn(position.max() + 1)
    return np.stack([rng.random(learner.trees) for rng in rngs], 1).take(position, 1)


def _grow_trees(
    learner: Learner, rows: _TrainingRows, residual: np.ndarray, weight: np.ndarray
) -> tuple[Trees, np.ndarray]:
    """Grow one tree per ``rows.owner``, level by level; return the trees and each row's leaf index.

    Rows with weight 0 are excluded from the fit but are still assigned to a leaf.
    """
    values, order, tree_ids = rows
    num_leaves = 2**learner.depth
    num_slots = (tree_ids[-1] + 1) * num_leaves
    feature = np.zeros(num_slots, np.int64)
    threshold = np.full(num_slots, np.inf)
    weighted_residual = residual * weight
    scaled_residual = (weighted_residual * _FIXED_POINT_SCALE).astype(np.int64)
    order = order.compress((weight > 0).take(order).ravel()).reshape(len(values), -1)
    feature_ids = np.arange(len(values))[:, None]
    row_ids = np.arange(len(tree_ids))
    tree_offset = tree_ids * num_leaves
    row_nodes = tree_offset + 1
    for levels_left in reversed(range(learner.depth)):
        sorted_values = values.take(order + feature_ids * len(tree_ids))
        nodes = row_nodes.take(order[0])
        sorted_weights = None if weight.dtype == bool else weight.take(order)
        best_feature, split_pos = _find_best_splits(
            learner, nodes, sorted_values, scaled_residual.take(order), sorted_weights
        )
        split_nodes = nodes.take(split_pos)
        flat_pos = best_feature * len(nodes) + split_pos
        feature[split_nodes], threshold[split_nodes] = (
            best_feature,
            (sorted_values.take(flat_pos) + sorted_values.take(flat_pos + 1)) / 2,
        )
        row_threshold = threshold.take(row_nodes)
        goes_right = (
            values.take(feature.take(row_nodes) * len(tree_ids) + row_ids)
            > row_threshold
        )
        row_nodes += row_nodes - tree_offset + goes_right
        if levels_left and len(split_pos):
            # Sort left-child rows before right-child rows, and drop the rows of unsplit nodes.
            side = np.where(row_threshold < np.inf, goes_right, np.uint8(2)).take(order)
            active_pos = side.argsort(kind="stable")[:, : np.count_nonzero(side[0] < 2)]
            order = order.take(active_pos + feature_ids * len(nodes))
    leaf_ids = row_nodes - num_leaves
    leaf_weights = np.bincount(leaf_ids, weight, num_slots) + learner.leaf_penalty
    leaf_values = np.bincount(leaf_ids, weighted_residual, num_slots) / np.maximum(
        leaf_weights, 1
    )
    return Trees(feature, threshold, leaf_values), leaf_ids


def _find_best_splits(
    learner: Learner,
    nodes: np.ndarray,
    sorted_values: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-child row position for each node with enough gain.

    ``sorted_values`` holds each feature's values, sorted within ``nodes``. ``residuals`` (weighted,
    in fixed point) and ``weights`` are aligned with it. Without ``weights`` every row has weight 1.
    """
    position = np.arange(len(nodes))
    boundaries = np.concatenate(([True], nodes[1:] != nodes[:-1], [True])).nonzero()[0]
    first = boundaries[:-1]
    last = boundaries[1:] - 1
    sizes = boundaries[1:] - boundaries[:-1]

    def left_right_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums within each node up to and including each position, and after it."""
        cumulative = values.cumsum(axis=1)
        start_sum = cumulative.take(first) - values.take(first)
        end_sum = cumulative.take(last)
        return cumulative - start_sum.repeat(sizes), end_sum.repeat(sizes) - cumulative

    def loss_reduction(residual_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
        score = residual_sum.astype(float)
        score *= score
        score /= weight_sum + (learner.leaf_penalty or _EPSILON)
        return score

    row_counts = position - (first - 1).repeat(sizes), last.repeat(sizes) - position
    score, right_score = map(
        loss_reduction,
        left_right_sums(residuals),
        row_counts if weights is None else left_right_sums(weights),
    )
    score += right_score
    parent_score = score.take(last)
    # A split cannot fall between equal feature values.
    score.ravel()[:-1] *= sorted_values.ravel()[:-1] < sorted_values.ravel()[1:]
    best_per_position = np.maximum.reduce(score) * (
        np.minimum(*row_counts) >= learner.min_leaf
    )
    best_per_node = np.maximum.reduceat(best_per_position, first)
    split_pos = np.maximum.reduceat(
        position * (best_per_position == best_per_node.repeat(sizes)), first
    )
    split_pos = split_pos[best_per_node > parent_score + _MIN_GAIN]
    return score.take(split_pos, axis=1).argmax(axis=0), split_pos
