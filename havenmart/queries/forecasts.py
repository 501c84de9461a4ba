"""Entry points for feature engineering, forecasting and model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from havenmart.forecast import baselines, contest, features, scoring
from havenmart.forecast.explanations import explain_forecast
from havenmart.forecast.learners import GradientBoosting, RandomForest
from havenmart.forecast.pooled import pooled_forecast
from havenmart.forecast.tuning import search_parameters
from havenmart.plans import predictions
from havenmart.queries.common import build_incident_series, create_scratch_store
from havenmart.runtime import materialize
from havenmart.sources.store import TableStore


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's train/test split and whether it has enough history to evaluate and forecast."""
    eligibility = materialize(
        features.series_eligibility(build_incident_series(spark, data_dir))
    )
    return eligibility.withColumn("country_count", eligibility.agg(count("*")).scalar())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven features, the target and the chronological split per country and year."""
    return features.build_feature_table(build_incident_series(spark, data_dir))


def next_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's features for the year after its last observation."""
    return features.next_period_features(build_incident_series(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from prior calendar years only, zero-filling years with no incidents."""
    return features.leak_free_features(build_incident_series(spark, data_dir))


def baseline_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores from the better of two baselines, as a benchmark for the tree models."""
    return baselines.baseline_predictions(build_incident_series(spark, data_dir))


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for both baselines on each country's holdout years."""
    metrics = baselines.baseline_metrics(build_incident_series(spark, data_dir))
    return metrics.withColumnRenamed("country_name", "country")


def boosted_holdout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient boosting per country and return train and holdout predictions with actuals."""
    return contest.predict_train_and_holdout(
        build_incident_series(spark, data_dir), GradientBoosting()
    )


def forest_holdout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per country and return train and holdout predictions with actuals."""
    return contest.predict_train_and_holdout(
        build_incident_series(spark, data_dir), RandomForest()
    )


def risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish next year's incident forecast and risk score per country, using the better tree model."""
    store = create_scratch_store(spark)
    predictions.refresh_predictions(store, build_incident_series(spark, data_dir))
    return predictions.read_predictions(store)


def city_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts for cities with enough history, using the same model selection as countries."""
    store = create_scratch_store(spark)
    predictions.refresh_city_predictions(
        store, build_incident_series(spark, data_dir, features.CITY_KEYS)
    )
    return store.read(predictions.CITY_PREDICTIONS).drop(
        *contest.ACCURACY_COLUMNS.values()
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tree models' holdout error metrics per country, and export their means."""
    return _run_model_evaluation(spark, data_dir).read(predictions.EVALUATION)


def model_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree model's mean error metrics across countries, read from the exported report."""
    return predictions.read_quality_report(_run_model_evaluation(spark, data_dir))


def _run_model_evaluation(spark: SparkSession, data_dir: str) -> TableStore:
    store = create_scratch_store(spark)
    predictions.report_model_quality(store, build_incident_series(spark, data_dir))
    return store


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on each country's last three years to measure out-of-sample error."""
    return contest.backtest(build_incident_series(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backtested models with a naive last-value forecast, bucketed by prior-year count."""
    return scoring.forecast_skill(forecast_backtest(spark, data_dir))


def multi_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's incidents over a five-year horizon."""
    return contest.forecast_years_ahead(build_incident_series(spark, data_dir))


def pooled_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every city's latest year with a single pooled model, regardless of history length."""
    return pooled_forecast(build_incident_series(spark, data_dir, features.CITY_KEYS))


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hyperparameters (tree count, depth, learning rate) by performance across all countries."""
    return search_parameters(build_incident_series(spark, data_dir))


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contributions of the seven features to each country's forecast and risk score."""
    return explain_forecast(build_incident_series(spark, data_dir))
