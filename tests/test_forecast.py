"""Tests for features and scores against hand-computed values, and for forecast invariants."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit

from havenmart.forecast import contest, features, scoring
from havenmart.forecast.explanations import explain_forecast
from havenmart.forecast.learners import GradientBoosting, RandomForest
from havenmart.forecast.models import DEFAULT_MAX_OVERSHOOT
from havenmart.forecast.pooled import pooled_forecast, build_yearly_examples
from havenmart.forecast.tuning import select_best_learners, search_parameters
from havenmart.plans import predictions
from havenmart.queries import dashboard, forecasts
from havenmart.queries.common import build_incident_series
from havenmart.runtime import create_small_df
from tests.support import assert_rows, collect_sorted_rows, make_series_df

FAST_LEARNERS = (GradientBoosting(trees=40, rate=0.2), RandomForest(trees=20))
SERIES = {
    "Flat": [7] * 16,
    "Rising": [3 * year + 20 for year in range(20)],
    "Jumpy": [1, 9, 0, 2, 30, 4, 0, 0, 1, 12, 3, 3, 25, 1, 8, 2, 0, 14, 5],
    "Short": [4] * 12,
}
SCORED_SCHEMA = "country_name string, model string, actual double, predicted double"
KEYS = features.COUNTRY_KEYS


@pytest.fixture(scope="module")
def series(spark):
    return make_series_df(spark, SERIES)


@pytest.fixture(scope="module")
def quick_forecast(series):
    rows = contest.forecast_next_year(series, learners=FAST_LEARNERS).collect()
    return {row.country_name: row for row in rows}


@pytest.fixture(scope="module")
def sample_rows(spark, sample_data):
    """Return sample feature rows with a ``naive`` baseline from each country's mean training target."""
    features_pdf = forecasts.feature_table(spark, sample_data).toPandas()
    train_means = (
        features_pdf[features_pdf.is_train].groupby("country_name").log_target.mean()
    )
    return features_pdf.assign(
        naive=np.expm1(features_pdf.country_name.map(train_means))
    )


def test_lag_features_use_row_offsets_across_missing_years(spark):
    gapped_df = make_series_df(spark, {"A": [1, 2, 0, 4, 9]})
    expected_row = (
        "A",
        2004,
        9.0,
        4.0,
        2.0,
        1.0,
        5.0,
        math.sqrt(13),
        2.0,
        1.0,
        math.log(10),
        False,
    )
    assert_rows(features.build_feature_table(gapped_df, min_years=0), [expected_row])
    expected_next_row = ("A", 2005, 9.0, 4.0, 2.0, 5.0, math.sqrt(26 / 3), 5.0, 1.25)
    assert_rows(
        features.next_period_features(gapped_df, min_years=0), [expected_next_row]
    )


def test_evaluation_requires_ten_years_and_forecast_requires_thirteen(spark):
    series_df = make_series_df(
        spark, {f"{years:02}": [1] * years for years in (2, 9, 10, 12, 13)}
    )
    columns = (
        "country_name",
        "train_rows",
        "test_rows",
        "can_evaluate",
        "can_forecast",
    )
    assert collect_sorted_rows(features.series_eligibility(series_df), *columns) == [
        ("02", 0, 0, False, False),
        ("09", 4, 2, False, False),
        ("10", 5, 2, True, False),
        ("12", 7, 2, True, False),
        ("13", 8, 2, True, True),
    ]


def test_selects_most_accurate_model_and_first_on_tie(spark):
    rows = [("A", "x", 9.0, 8.0), ("A", "x", 19.0, 23.0), ("A", "y", 9.0, 7.5)]
    rows += [("B", "x", 1.0, 10.0), ("B", "y", 1.0, 20.0)]
    rows += [("C", "x", 9.0, 8.0), ("C", "y", 9.0, 8.0001)]
    best_models_df = scoring.select_best_model(
        create_small_df(spark, rows, SCORED_SCHEMA), KEYS, {"x": "x", "y": "y"}
    )
    assert_rows(
        best_models_df,
        [
            ("A", 85.0, 85.0, 85.0, "x"),
            ("B", 0.0, 0.0, 0.0, "x"),
            ("C", 90.0, 90.001, 90.001, "y"),
        ],
    )


def test_r2_can_be_negative_and_handles_constant_actuals(spark):
    rows = [("A", "x", actual, actual + 1) for actual in (1.0, 2.0, 3.0)]
    rows += [("B", "x", 3.0, 3.0), ("B", "y", 3.0, 5.0)]
    assert_rows(
        scoring.regression_metrics(create_small_df(spark, rows, SCORED_SCHEMA), KEYS),
        [
            ("A", "x", 3, 1.0, 1.0, -0.5),
            ("B", "x", 1, 0.0, 0.0, 1.0),
            ("B", "y", 1, 2.0, 2.0, 0.0),
        ],
    )


def test_skill_uses_previous_count_as_baseline_per_magnitude(spark):
    rows = [
        (9, 5, 6.0, 1.0),
        (10, 60, 40.0, 20.0),
        (99, 49, 79.0, 30.0),
        (1000, 1000, 990.0, 10.0),
    ]
    schema = "previous bigint, actual bigint, predicted_attacks double, absolute_error double"
    assert_rows(
        scoring.forecast_skill(create_small_df(spark, rows, schema)),
        [
            (1, 1, 1.0, 4.0, 0, 0, 0.75),
            (10, 2, 25.0, 50.0, 1, 1, 0.5),
            (1000, 1, 10.0, 0.0, 0, 0, None),
        ],
    )


def test_forecasts_for_simple_series(quick_forecast):
    assert set(quick_forecast) == {"Flat", "Rising", "Jumpy"}
    assert quick_forecast["Flat"] == (
        "Flat",
        16,
        2016,
        7.0,
        7.0,
        100.0,
        100.0,
        100.0,
        "XGBoost",
    )
    assert 70 < quick_forecast["Rising"].predicted_attacks < 80
    assert quick_forecast["Rising"].risk_score == 100


def test_predictions_stay_within_max_overshoot_despite_outliers(spark):
    rng = np.random.default_rng(0)
    counts = 1 + rng.poisson(3, (60, 20)) + 10**9 * (rng.random((60, 20)) < 0.1)
    outlier_df = make_series_df(
        spark, {str(index): row for index, row in enumerate(counts)}
    )
    unbounded = contest.predict_train_and_holdout(
        outlier_df, FAST_LEARNERS[0], overshoot=math.inf
    ).toPandas()
    fits = contest.predict_train_and_holdout(
        outlier_df, FAST_LEARNERS[0]
    ).withColumnRenamed("predicted", "reported")
    fits = unbounded.merge(fits.toPandas())
    in_bounds = compute_overshoot(fits, "predicted") <= DEFAULT_MAX_OVERSHOOT
    assert not in_bounds.all() and (fits.reported == fits.predicted)[in_bounds].all()
    assert compute_overshoot(fits, "reported").max() <= DEFAULT_MAX_OVERSHOOT

    expected_mae = (
        (unbounded.predicted - unbounded.actual)
        .abs()[~unbounded.is_train]
        .groupby(unbounded.country_name)
        .mean()
    )
    metrics_df = contest.evaluate_models(outlier_df, learners=FAST_LEARNERS).where(
        "model = 'XGBoost'"
    )
    assert_rows(metrics_df.select("country_name", "mae"), expected_mae.items())


def compute_overshoot(fits, column):
    train_targets = np.log1p(fits.actual[fits.is_train]).groupby(fits.country_name)
    low, high = (
        fits.country_name.map(bound)
        for bound in (train_targets.min(), train_targets.max())
    )
    return np.maximum(low - np.log1p(fits[column]), np.log1p(fits[column]) - high)


def test_overshoot_limit_does_not_affect_typical_series(spark, sample_data):
    series_df = build_incident_series(spark, sample_data)
    fits = contest.predict_train_and_holdout(
        series_df, GradientBoosting(), overshoot=math.inf
    ).toPandas()
    assert compute_overshoot(fits, "predicted").max() < DEFAULT_MAX_OVERSHOOT
    unbounded_df = contest.forecast_next_year(series_df, overshoot=math.inf)
    assert collect_sorted_rows(unbounded_df) == collect_sorted_rows(
        contest.forecast_next_year(series_df)
    )


def test_pooled_examples_cover_every_year_after_series_start(spark):
    series_df = make_series_df(
        spark, {"Old": [2] + [0] * 38 + [1], "New": [0] * 35 + [3]}
    )
    example_counts_df = (
        build_yearly_examples(series_df, KEYS, lit(2039)).groupBy(*KEYS).count()
    )
    assert collect_sorted_rows(example_counts_df) == [("New", 4), ("Old", 39)]


def test_empty_evaluation_does_not_return_stale_report(store, series):
    predictions.report_model_quality(store, series.where("country_name = 'Flat'"))
    assert predictions.read_quality_report(store).count() == 2
    predictions.report_model_quality(store, series.limit(0))
    assert predictions.read_quality_report(store).isEmpty()


def test_forecast_is_independent_of_row_order_and_other_series(series, quick_forecast):
    single_series_df = (
        series.where("country_name = 'Jumpy'").orderBy(desc("year")).repartition(5)
    )
    assert contest.forecast_next_year(
        single_series_df, learners=FAST_LEARNERS
    ).collect() == [quick_forecast["Jumpy"]]


def test_multi_year_forecast_starts_with_next_year_forecast(series, quick_forecast):
    rows = contest.forecast_years_ahead(series, learners=FAST_LEARNERS).collect()
    assert sorted(row.horizon for row in rows) == sorted([1, 2, 3, 4, 5] * 3)
    assert {row.predicted_attacks for row in rows if row.country_name == "Flat"} == {
        7.0
    }
    for row in rows:
        next_year_forecast = quick_forecast[row.country_name]
        assert (
            row.prediction_year == next_year_forecast.prediction_year + row.horizon - 1
        )
        assert row.model_used == next_year_forecast.model_used
        assert (
            row.horizon > 1
            or row.predicted_attacks == next_year_forecast.predicted_attacks
        )


def test_backtest_matches_forecasts_from_truncated_series(spark, series):
    truncated = {
        f"{country} {2000 + cutoff}": counts[:cutoff]
        for country, counts in SERIES.items()
        for cutoff in [index for index, count in enumerate(counts) if count][-3:]
    }
    expected = []
    for row in contest.forecast_next_year(
        make_series_df(spark, truncated), learners=FAST_LEARNERS
    ).collect():
        country, year = row.country_name.split()
        actual = float(SERIES[country][int(year) - 2000])
        previous = float([count for count in truncated[row.country_name] if count][-1])
        forecast = (
            row.predicted_attacks,
            row.model_used,
            abs(actual - row.predicted_attacks),
        )
        expected.append(
            (country, int(year), row.observed_years, actual, previous, *forecast)
        )
    assert len(expected) == 8
    assert_rows(contest.backtest(series, learners=FAST_LEARNERS), expected)


def test_contributions_sum_to_forecast_and_risk_score(series, quick_forecast):
    explanations = explain_forecast(series, learners=FAST_LEARNERS).toPandas()
    for country, rows in explanations.groupby("country_name"):
        first_row = rows.iloc[0]
        forecast = quick_forecast[country]
        assert list(rows.feature) == list(features.FEATURES)
        attacks = first_row.typical_attacks + rows.attack_contribution.sum()
        score = first_row.typical_score + rows.score_contribution.sum()
        assert round(attacks, 2) == forecast.predicted_attacks
        assert round(score, 2) == forecast.risk_score
    baseline_rows = explanations[
        explanations.feature_value == explanations.typical_value
    ]
    assert len(baseline_rows) and not baseline_rows.attack_contribution.any()


def test_parameter_search_rejects_underfit_model_without_holdout_leakage(series):
    candidates = [
        GradientBoosting(trees=20, rate=1e-6),
        GradientBoosting(trees=20, rate=0.3),
        RandomForest(trees=10),
    ]
    rising_df = series.where("country_name = 'Rising'")
    search_df = search_parameters(rising_df, candidates=candidates)
    assert select_best_learners(search_df) == (candidates[1], candidates[2])
    altered_holdout_df = rising_df.withColumn(
        "attack_count", expr("if(year > 2015, 1, attack_count)")
    )
    assert collect_sorted_rows(
        search_parameters(altered_holdout_df, candidates=candidates)
    ) == collect_sorted_rows(search_df)


def test_fit_error_fails_job_and_reports_country(spark, store):
    invalid_df = make_series_df(spark, SERIES | {"Broken": [1, 2, 3, math.inf] * 4})
    with pytest.raises(Exception, match="cannot fit .* to .*Broken"):
        predictions.refresh_predictions(store, invalid_df, FAST_LEARNERS)
    assert predictions.PREDICTIONS not in store


def test_stored_predictions_are_retained_when_no_country_is_eligible(
    series, store, caplog
):
    with caplog.at_level(logging.INFO, "havenmart"):
        predictions.refresh_predictions(store, series, FAST_LEARNERS)
    assert "XGBoost" in caplog.text and "wins" in caplog.text
    short_series_df = series.where("year < 2005")
    predictions.refresh_predictions(store, short_series_df, FAST_LEARNERS)
    assert predictions.read_predictions(store).count() == 3
    predictions.report_model_quality(store, short_series_df)
    assert not (store.root / predictions.QUALITY_REPORT_PATH).exists()


@pytest.mark.parametrize(
    ("query", "error_share", "overshoot"),
    [
        (forecasts.boosted_holdout_fit, 0.1, 0.5),
        (forecasts.forest_holdout_fit, 0.6, 1e-9),
    ],
)
def test_each_model_fits_training_data(
    spark, sample_data, sample_rows, query, error_share, overshoot
):
    fits = query(spark, sample_data).toPandas().merge(sample_rows)
    assert len(fits) == len(sample_rows) and (fits.actual == fits.annual_attacks).all()
    train = fits[fits.is_train]
    squared_errors = [
        ((np.log1p(train[c]) - train.log_target) ** 2).sum()
        for c in ("predicted", "naive")
    ]
    assert squared_errors[0] <= error_share * squared_errors[1]
    train_targets = train.groupby("country_name").log_target
    low, high = (
        fits.country_name.map(bound)
        for bound in (train_targets.min(), train_targets.max())
    )
    assert np.log1p(fits.predicted).between(low - overshoot, high + overshoot).all()


def test_selected_models_beat_mean_baseline_on_holdout(spark, sample_data, sample_rows):
    result = (
        forecasts.risk_predictions(spark, sample_data)
        .toPandas()
        .set_index("country_name")
    )
    eligible_rows = sample_rows.groupby("country_name").filter(
        lambda group: len(group) >= 10
    )
    target_ranges = eligible_rows.groupby("country_name").log_target.agg(["min", "max"])
    assert sorted(result.index) == list(target_ranges.index) and len(result) >= 50
    result = result.loc[target_ranges.index]
    assert (
        np.log1p(result.predicted_attacks)
        .between(target_ranges["min"] - 0.5, target_ranges["max"] + 0.5)
        .all()
    )
    assert (
        result.winner_accuracy == result[["xgb_accuracy", "rf_accuracy"]].max(axis=1)
    ).all()
    holdout = eligible_rows[~eligible_rows.is_train]
    baseline_errors = (holdout.naive - holdout.annual_attacks).abs() / (
        holdout.annual_attacks + 1
    )
    baseline_accuracy = (
        100 - 100 * baseline_errors.groupby(holdout.country_name).mean()
    ).clip(lower=0)
    assert result.winner_accuracy.mean() > baseline_accuracy.mean()


def test_quality_report_averages_evaluation_metrics(
    spark, sample_data, sample_rows, store
):
    predictions.report_model_quality(store, build_incident_series(spark, sample_data))
    metrics = store.read(predictions.EVALUATION).toPandas()
    holdout = sample_rows[~sample_rows.is_train]
    baseline_mae = (
        (holdout.naive - holdout.annual_attacks)
        .abs()
        .groupby(holdout.country_name)
        .mean()
    )
    mean_metrics = metrics.groupby("model")[["mae", "rmse", "r2"]].mean()
    assert (
        metrics.test_rows.sum() == 2 * len(holdout)
        and (mean_metrics.mae < baseline_mae.mean()).all()
    )
    assert (metrics.mae <= metrics.rmse).all() and (metrics.r2 <= 1).all()
    expected = [
        (model, len(baseline_mae), *values)
        for model, *values in mean_metrics.itertuples()
    ]
    assert_rows(predictions.read_quality_report(store), expected)


def test_city_forecasts_stay_near_observed_range(spark, sample_data):
    city_keys = list(features.CITY_KEYS)
    counts = (
        build_incident_series(spark, sample_data, city_keys)
        .toPandas()
        .groupby(city_keys)
        .attack_count
    )
    city_stats = counts.agg(["min", "max", "count"]).query("count >= 13")
    result = (
        forecasts.city_risk_predictions(spark, sample_data)
        .toPandas()
        .set_index(city_keys)
    )
    assert len(result) == len(city_stats)
    result = result.loc[city_stats.index]
    assert (result.observed_years == city_stats["count"]).all()
    low = np.log1p(city_stats["min"]) - 0.5
    high = np.log1p(city_stats["max"]) + 0.5
    assert np.log1p(result.predicted_attacks).between(low, high).all()


def test_pooled_model_beats_naive_baselines_without_target_leakage(spark, sample_data):
    city_series_df = build_incident_series(spark, sample_data, features.CITY_KEYS)
    forecast_df = pooled_forecast(city_series_df)
    rows = forecast_df.toPandas()

    def compute_msle(predicted):
        return ((np.log1p(predicted) - np.log1p(rows.actual)) ** 2).mean()

    assert len(rows) >= 500 and (rows.predicted >= 0).all()
    assert compute_msle(rows.predicted) < min(
        compute_msle(rows.previous), compute_msle(0)
    )
    inflated_count = expr(f"attack_count * if(year = {rows.year[0]}, 50, 1)")
    columns = (*features.CITY_KEYS, "previous", "predicted")
    perturbed_forecast_df = pooled_forecast(
        city_series_df.withColumn("attack_count", inflated_count)
    )
    assert collect_sorted_rows(perturbed_forecast_df, *columns) == collect_sorted_rows(
        forecast_df, *columns
    )


@pytest.mark.parametrize(
    ("counts", "predicted"),
    [([3], []), ([3, 5], [3.0]), ([2, 2, 9], [2.0]), ([4] + [0] * 30 + [1], [0.0])],
)
def test_pooled_model_handles_minimal_history(spark, counts, predicted):
    forecast_df = pooled_forecast(make_series_df(spark, {"A": counts}), KEYS)
    assert [row.predicted for row in forecast_df.collect()] == predicted


@pytest.mark.parametrize(
    ("query", "odd_rows"),
    [
        (forecasts.risk_predictions, 1),
        (forecasts.city_risk_predictions, 1),
        (forecasts.model_evaluation, 2),
        (forecasts.model_quality_summary, 2),
        (forecasts.forecast_backtest, 3),
        (forecasts.forecast_skill, 1),
        (dashboard.tree_model_scoreboard, 2),
        (dashboard.forecast_dashboard, 1),
        (forecasts.multi_year_forecast, 5),
        (forecasts.pooled_city_forecast, 20),
        (forecasts.forecast_tuning, 20),
        (forecasts.forecast_explanations, 7),
    ],
)
def test_model_queries_handle_edge_case_and_empty_inputs(
    spark, odd_data, no_data, query, odd_rows
):
    result = query(spark, odd_data).drop("learning_rate").toPandas()
    assert len(result) >= odd_rows and result.notna().all(axis=None)
    assert query(spark, no_data).collect() == []
