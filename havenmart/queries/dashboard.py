"""Dashboard entry points. Rankings use the baseline forecasts unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.forecast import baselines, contest
from havenmart.operators import geography, reports
from havenmart.operators.mart import build_risk_mart
from havenmart.operators.staging import filter_dated_incidents
from havenmart.plans.dashboard import refresh_dashboard, refresh_forecast_page
from havenmart.plans.predictions import refresh_predictions
from havenmart.queries.common import (
    build_incident_series,
    read_located_attacks,
    create_scratch_store,
    read_security_and_prices,
    read_staged_attacks,
)
from havenmart.queries.forecasts import baseline_risk_predictions, risk_predictions
from havenmart.queries.warehouse import built_warehouse
from havenmart.runtime import materialize


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all extracts from a newly built warehouse, and return the headline KPIs."""
    return refresh_dashboard(built_warehouse(spark, data_dir))


def forecast_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree models, store their predictions, and return the forecast page's risk ranking."""
    store = create_scratch_store(spark)
    refresh_predictions(store, build_incident_series(spark, data_dir))
    return refresh_forecast_page(store)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate global incidents, deaths and injuries by year, including rows with no location."""
    return reports.yearly_trend(
        filter_dated_incidents(read_staged_attacks(spark, data_dir))
    )


def recent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most recent located incidents for the map."""
    return reports.recent_locations(read_located_attacks(spark, data_dir))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate located incidents into grid cells at three zoom levels."""
    return geography.compute_grid_density(read_located_attacks(spark, data_dir))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investment signals for the mart's latest year, ranked by house-price index."""
    return reports.get_latest_signals(
        materialize(build_risk_mart(*read_security_and_prices(spark, data_dir)))
    )


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries that have a forecast by risk score, and flag the safest."""
    return reports.rank_by_risk(baseline_risk_predictions(spark, data_dir))


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk countries and the model used for each."""
    return reports.top_risk(baseline_risk_predictions(spark, data_dir))


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two baseline models by win count, win rate and mean accuracy across countries."""
    predictions = baseline_risk_predictions(spark, data_dir)
    return reports.build_model_scoreboard(predictions, baselines.ACCURACY_COLUMNS)


def tree_model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient boosting and random forest on the same metrics as ``model_scoreboard``."""
    return reports.build_model_scoreboard(
        risk_predictions(spark, data_dir), contest.ACCURACY_COLUMNS
    )
