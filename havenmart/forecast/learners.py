"""Hyperparameters of the two candidate tree models for each series."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees with squared loss.

    ``label`` is the value that dashboards filter on. It only identifies the model type: the trees
    are trained by this package, not by the XGBoost library.
    """

    label: ClassVar[str] = "XGBoost"

    trees: int = 1000
    depth: int = 3
    rate: float = 0.01
    row_share: float = 0.7
    feature_share: float = 0.7
    min_leaf: int = 1
    leaf_penalty: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class RandomForest:
    """A random forest: trees on bootstrap samples, with every feature eligible at every split."""

    label: ClassVar[str] = "Random Forest"

    trees: int = 500
    depth: int = 5
    min_leaf: int = 2
    leaf_penalty: float = 0.0
    seed: int = 42


Learner = GradientBoosting | RandomForest
LearnerPair = tuple[GradientBoosting, RandomForest]

# Ties are broken in favor of the first model in each pair.
COUNTRY_LEARNERS = (GradientBoosting(), RandomForest())
EVALUATION_LEARNERS = (
    GradientBoosting(row_share=1.0, feature_share=1.0),
    RandomForest(),
)
# Many city series, with small counts: use fewer trees and a proportionally higher learning rate.
CITY_LEARNERS = (GradientBoosting(trees=100, rate=0.1), RandomForest(trees=50))
