"""Tests for the batched tree learner against a recursive reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from havenmart.forecast.learners import GradientBoosting, RandomForest
from havenmart.forecast.trees import fit_ensembles, predict

SINGLE_TREE_LEARNER = GradientBoosting(
    trees=1, depth=1, rate=1.0, row_share=1.0, feature_share=1.0
)


def random_series(seed, n_rows, features=4):
    rng = np.random.default_rng(seed)
    return rng.integers(0, 6, (n_rows, features)).astype(float), rng.normal(size=n_rows)


def fit_and_predict(learner, *series):
    """Fit all series in one batch and return the in-sample predictions for each series."""
    sizes = np.array([len(target) for _, target in series])
    inputs, target = map(np.concatenate, zip(*series))
    predictions = predict(*fit_ensembles(learner, inputs, target, sizes), inputs, sizes)
    return [chunk.tolist() for chunk in np.split(predictions, sizes.cumsum()[:-1])]


def reference_tree_predictions(learner, inputs, residual, weight, depth):
    """Return each row's leaf value using exhaustive split search. All weights must be positive."""

    def score(mask):
        return (residual[mask] @ weight[mask]) ** 2 / (
            weight[mask].sum() + learner.leaf_penalty
        )

    splits = (
        [column <= threshold for column in inputs.T for threshold in set(column)]
        if depth
        else []
    )
    splits = [
        left for left in splits if learner.min_leaf <= min(left.sum(), (~left).sum())
    ]
    best_split = max(splits, key=lambda left: score(left) + score(~left), default=None)
    leaf_values = np.full(
        len(residual), residual @ weight / (weight.sum() + learner.leaf_penalty)
    )
    if (
        best_split is not None
        and score(best_split) + score(~best_split) > score(slice(None)) + 1e-9
    ):
        for child_mask in (best_split, ~best_split):
            child_data = (inputs[child_mask], residual[child_mask], weight[child_mask])
            leaf_values[child_mask] = reference_tree_predictions(
                learner, *child_data, depth - 1
            )
    return leaf_values


def test_single_stump_matches_hand_computed_values():
    inputs = np.array([[1.0], [2.0], [4.0], [8.0]])
    target = np.array([0.0, 0.0, 6.0, 6.0])
    base_score, trees = fit_ensembles(
        SINGLE_TREE_LEARNER, inputs, target, np.array([4])
    )
    assert (base_score[0], trees.threshold[0, 0, 1], list(trees.leaf[0, 0])) == (
        3.0,
        3.0,
        [-2.0, 2.0],
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 25), st.integers(1, 4), st.integers(1, 3))
def test_boosting_matches_reference_trees_fit_on_residuals(
    seed, n_rows, depth, min_leaf
):
    learner = replace(
        SINGLE_TREE_LEARNER, trees=4, rate=0.3, depth=depth, min_leaf=min_leaf
    )
    inputs, target = random_series(seed, n_rows)
    expected = np.full(n_rows, target.mean())
    for _ in range(learner.trees):
        expected += 0.3 * reference_tree_predictions(
            learner, inputs, target - expected, np.ones(n_rows), depth
        )
    actual = fit_and_predict(learner, random_series(1, 9), (inputs, target))[1]
    assert actual == pytest.approx(expected, abs=1e-9)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 30))
def test_forest_tree_matches_reference_tree_on_bootstrap_sample(seed, n_rows):
    learner = RandomForest(trees=1, seed=seed)
    inputs, target = random_series(seed, n_rows)
    bootstrap_indices = [
        int(rng.random() * n_rows) for rng in np.random.default_rng(seed).spawn(n_rows)
    ]
    in_bag, weight = np.unique(bootstrap_indices, return_counts=True)
    expected = reference_tree_predictions(
        learner, inputs[in_bag], target[in_bag], weight, learner.depth
    )
    actual = np.array(fit_and_predict(learner, (inputs, target))[0])
    assert actual[in_bag] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "learner", [GradientBoosting(trees=30, rate=0.2), RandomForest(trees=150)]
)
def test_predictions_are_independent_of_other_series_in_batch(learner):
    series = random_series(3, 20)
    other_series = [
        random_series(seed, n_rows) for seed, n_rows in enumerate([45, 1, 7, 30])
    ]
    assert (
        fit_and_predict(learner, series)[0]
        == fit_and_predict(learner, *other_series, series)[-1]
    )


@pytest.mark.parametrize("kind", [GradientBoosting, RandomForest])
def test_increasing_tree_count_preserves_earlier_trees(kind):
    small_ensemble, large_ensemble = (
        fit_ensembles(kind(trees=n_trees), *random_series(2, 15), np.array([15]))[1]
        for n_trees in (6, 20)
    )
    assert (small_ensemble.threshold == large_ensemble.threshold[:, :6]).all()


@pytest.mark.parametrize(
    "learner", [GradientBoosting(trees=20), RandomForest(trees=20)]
)
def test_constant_target_is_predicted_exactly(learner):
    inputs, _ = random_series(0, 12)
    assert fit_and_predict(learner, (inputs, np.full(12, 2.5))) == [[2.5] * 12]


def test_boosting_subsamples_features_per_tree():
    inputs, target = random_series(0, 40, features=7)
    _, trees = fit_ensembles(GradientBoosting(trees=60), inputs, target, np.array([40]))
    features_per_tree = [
        set(f[np.isfinite(t)]) for f, t in zip(trees.feature[0], trees.threshold[0])
    ]
    assert max(map(len, features_per_tree)) == 4 and set().union(
        *features_per_tree
    ) == set(range(7))
