"""Tests for the distributed forecast against a local, single-series reference implementation."""

import itertools
from functools import cache

import numpy as np
import pytest

from havenmart.forecast import contest
from havenmart.forecast.explanations import explain_forecast
from havenmart.forecast.features import FEATURES
from havenmart.forecast.learners import GradientBoosting, RandomForest
from havenmart.forecast.trees import fit_ensembles, predict
from tests.support import assert_rows, make_series_df

LEARNERS = (GradientBoosting(trees=40, rate=0.2), RandomForest(trees=20))
SERIES = {
    "Jumpy": [1, 9, 0, 2, 30, 4, 0, 0, 1, 12, 3, 3, 25, 1, 8, 2, 0, 14, 5],
    "Rising": [20, 24, 25, 31, 30, 38, 37, 45, 44, 52, 50, 57, 61, 60, 68, 66, 75],
    "Fading": [90, 70, 81, 40, 44, 20, 31, 12, 0, 17, 6, 9, 14, 11, 16, 13],
}


class ReferenceForecast:
    """Model selection for one series, with the best learner refitted on all rows as ``model``."""

    def __init__(self, yearly_counts):
        self.years = [year for year, count in enumerate(yearly_counts, 2000) if count]
        self.counts = [float(count) for count in yearly_counts if count]
        self.inputs = np.array(
            [
                self.features(
                    self.counts[:i], self.counts[i - 2 : i + 1], 1, self.years[i]
                )
                for i in range(3, len(self.counts))
            ]
        )
        actual = np.array(self.counts[3:])
        train_size = len(actual) * 4 // 5
        self.accuracies = []
        for learner in LEARNERS:
            errors = abs(self.fit(learner, train_size)(self.inputs) - actual) / (
                actual + 1
            )
            self.accuracies.append(max(0.0, 100 - 100 * errors[train_size:].mean()))
        self.winner = LEARNERS[int(np.argmax(self.accuracies))]
        self.model = self.fit(self.winner, len(actual))

    def features(self, history, rolling_window, ddof, year):
        scaled_year = (year - self.years[0]) / (self.years[-1] - self.years[0])
        rolling_std = np.std(rolling_window, ddof=ddof)
        trend = history[-1] - history[-2]
        return np.float32(
            [*history[:-4:-1], np.mean(rolling_window), rolling_std, trend, scaled_year]
        ).tolist()

    def ahead(self, counts, horizon):
        return self.features(counts, counts[-3:], 0, self.years[-1] + horizon)

    def fit(self, learner, train_size):
        target = np.log1p(self.counts[3 : 3 + train_size])
        fitted = fit_ensembles(
            learner, self.inputs[:train_size], target, np.array([train_size])
        )
        return lambda samples: np.expm1(
            predict(*fitted, np.array(samples), np.array([len(samples)]))
        )


REFERENCE_FORECASTS = {
    country: ReferenceForecast(yearly_counts)
    for country, yearly_counts in SERIES.items()
}


@pytest.fixture(scope="module")
def series(spark):
    return make_series_df(spark, SERIES)


def test_model_selection_matches_reference(series):
    expected = []
    for country, reference in REFERENCE_FORECASTS.items():
        values = [
            reference.model([reference.ahead(reference.counts, 1)])[0],
            *reference.accuracies,
        ]
        expected.append(
            (country, reference.winner.label, *(round(float(x), 2) for x in values))
        )
    assert {row[1] for row in expected} == {GradientBoosting.label, RandomForest.label}
    columns = (
        "country_name",
        "model_used",
        "predicted_attacks",
        "xgb_accuracy",
        "rf_accuracy",
    )
    assert_rows(
        contest.forecast_next_year(series, learners=LEARNERS).select(*columns), expected
    )


def test_recursive_multi_year_forecast_matches_reference(series):
    expected = []
    for country, reference in REFERENCE_FORECASTS.items():
        counts = list(reference.counts)
        for horizon in range(1, 6):
            counts.append(float(reference.model([reference.ahead(counts, horizon)])[0]))
            expected.append((country, horizon, round(counts[-1], 2)))
    actual_df = contest.forecast_years_ahead(series, learners=LEARNERS)
    assert_rows(
        actual_df.select("country_name", "horizon", "predicted_attacks"), expected
    )


def reference_shapley_values(reference):
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    actual = reference.ahead(reference.counts, 1)
    baseline = np.float32(reference.inputs.mean(axis=0)).tolist()

    @cache
    def evaluate_coalition(coalition):
        return reference.model(
            [[(actual if i in coalition else baseline)[i] for i in range(7)]]
        )[0]

    permutations = list(itertools.permutations(range(7)))
    contributions = np.zeros(7)
    for order in permutations:
        contributions[list(order)] += np.diff(
            [evaluate_coalition(frozenset(order[:size])) for size in range(8)]
        )
    return (contributions / len(permutations)).tolist()


def test_contributions_are_shapley_values(series):
    expected = [
        (country, feature, contribution)
        for country, reference in REFERENCE_FORECASTS.items()
        for feature, contribution in zip(FEATURES, reference_shapley_values(reference))
    ]
    actual_df = explain_forecast(series, learners=LEARNERS)
    assert_rows(
        actual_df.select("country_name", "feature", "attack_contribution"), expected
    )
