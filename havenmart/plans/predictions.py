"""Train forecast models, store their predictions and report on model quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from havenmart.forecast.contest import (
    ACCURACY_COLUMNS,
    evaluate_models,
    forecast_next_year,
)
from havenmart.forecast.features import CITY_KEYS
from havenmart.forecast.learners import CITY_LEARNERS, COUNTRY_LEARNERS, LearnerPair
from havenmart.forecast.scoring import summarize_metrics
from havenmart.operators import star
from havenmart.operators.constraints import FACT_TABLE
from havenmart.operators.dimensions import DATE, LOCATION
from havenmart.operators.reports import build_model_scoreboard
from havenmart.sources.csv_export import export_csv, read_csv_export
from havenmart.sources.store import TableStore

log = logging.getLogger(__name__)

PREDICTIONS = "investment_risk_predictions"
PREDICTIONS_SCHEMA = (
    "country_name string, prediction_year bigint, predicted_attacks double, risk_score double, "
    "xgb_accuracy double, rf_accuracy double, winner_accuracy double, model_used string"
)
CITY_PREDICTIONS = "city_risk_predictions"
EVALUATION = "model_evaluation"
QUALITY_REPORT_PATH = "exports/model_quality.csv"


def read_incident_series(store: TableStore) -> DataFrame:
    """Read yearly incident counts per country from the published warehouse tables."""
    metrics = star.security_metrics(
        store.read_all([FACT_TABLE, DATE.table, LOCATION.table])
    )
    return metrics.selectExpr("country_name", "year", "total_attacks AS attack_count")


def read_predictions(store: TableStore) -> DataFrame:
    """Read the stored predictions, or return an empty DataFrame if no forecast has run yet."""
    return store.read(PREDICTIONS, or_empty=PREDICTIONS_SCHEMA)


def refresh_predictions(
    store: TableStore, series: DataFrame, learners: LearnerPair = COUNTRY_LEARNERS
) -> None:
    """Overwrite the country predictions and log each model's wins and mean accuracy.

    Existing predictions are left unchanged if no country has enough history.
    """
    predictions = forecast_next_year(series, learners=learners).drop("observed_years")
    files = store.write(PREDICTIONS, predictions)
    scoreboard = build_model_scoreboard(store.open(files), ACCURACY_COLUMNS).collect()
    if not scoreboard:
        log.warning("no country has enough history for a forecast")
        return
    store.publish({PREDICTIONS: files})
    for row in scoreboard:
        log.info(
            "%s: %d wins, mean accuracy %.2f", row.model, row.wins, row.mean_accuracy
        )


def refresh_city_predictions(
    store: TableStore, series: DataFrame, learners: LearnerPair = CITY_LEARNERS
) -> None:
    """Overwrite the city predictions with forecasts for all cities that have enough history."""
    store.replace(CITY_PREDICTIONS, forecast_next_year(series, CITY_KEYS, learners))


def report_model_quality(store: TableStore, series: DataFrame) -> None:
    """Store both models' holdout metrics per country, and export their means as CSV.

    No report is written if no country has enough history.
    """
    metrics = evaluate_models(series).withColumnRenamed("country_name", "country")
    evaluation = store.replace(EVALUATION, metrics)
    if evaluation.isEmpty():
        log.warning("no country has enough history to evaluate the models")
    else:
        export_csv(summarize_metrics(evaluation), store.root / QUALITY_REPORT_PATH)


def read_quality_report(store: TableStore) -> DataFrame:
    """Read the exported mean metrics. Return no rows if the evaluation is empty or has no export."""
    evaluation = store.read(EVALUATION)
    summary = summarize_metrics(evaluation)
    report_path = store.root / QUALITY_REPORT_PATH
    if evaluation.isEmpty() or not report_path.exists():
        return summary.limit(0)
    return read_csv_export(store.spark, report_path, summary.schema)
