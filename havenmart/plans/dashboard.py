"""Small precomputed extracts that the dashboard reads instead of querying the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from havenmart.forecast.contest import ACCURACY_COLUMNS
from havenmart.operators import reports, star
from havenmart.operators.constraints import FACT_TABLE
from havenmart.operators.dimensions import DATE, LOCATION
from havenmart.plans.predictions import read_predictions
from havenmart.plans.warehouse import MART
from havenmart.sources.store import TableStore

SOURCE_TABLES = (FACT_TABLE, DATE.table, LOCATION.table, MART)

TREND_EXTRACT = "dashboard_trend"
MAP_EXTRACT = "dashboard_map"
SIGNAL_EXTRACT = "dashboard_signals"
PREDICTION_EXTRACT = "dashboard_predictions"
RANKING_EXTRACT = "dashboard_risk_ranking"
TOP_RISK_EXTRACT = "dashboard_top_risk"


def refresh_dashboard(store: TableStore) -> DataFrame:
    """Atomically replace the four extracts and return the headline metrics.

    The prediction extract is empty if the forecast has not run yet. Any other missing table
    raises an error.
    """
    tables = store.read_all(SOURCE_TABLES)
    extracts = {
        TREND_EXTRACT: reports.yearly_trend(star.dated_facts(tables)),
        MAP_EXTRACT: star.recent_locations(tables),
        SIGNAL_EXTRACT: reports.get_latest_signals(tables[MART]),
        PREDICTION_EXTRACT: read_predictions(store),
    }
    store.publish(store.write_all(extracts))
    return reports.compute_headline_metrics(
        store.read(TREND_EXTRACT), store.read(PREDICTION_EXTRACT)
    )


def refresh_forecast_page(store: TableStore) -> DataFrame:
    """Rebuild the ranking and top-ten extracts from stored predictions and return the ranking.

    No models are trained. Both extracts are empty if there are no predictions.
    """
    predictions = read_predictions(store)
    detail_cols = (*reports.ACCURACY_COLUMN_NAMES, "model_used")
    ranked = reports.rank_by_risk(
        predictions, *(c for c in detail_cols if c in predictions.columns)
    )
    ranking = ranked.selectExpr(
        "* EXCEPT (risk_rank, is_safest, headline_year)",
        "risk_rank",
        f"risk_rank <= {reports.TOP_COUNTRIES_LIMIT} AS in_top_ten",
        "is_safest",
        "headline_year",
    )
    extracts = {
        RANKING_EXTRACT: ranking,
        TOP_RISK_EXTRACT: ranking.filter("in_top_ten"),
    }
    store.publish(store.write_all(extracts))
    return store.read(RANKING_EXTRACT)


def refresh_forecast_panels(store: TableStore) -> dict[str, DataFrame]:
    """Refresh the dashboard's forecast page from the stored predictions, and return its panels."""
    predictions = read_predictions(store)
    return {
        "scoreboard": reports.build_model_scoreboard(predictions, ACCURACY_COLUMNS),
        "ranking": refresh_forecast_page(store).orderBy("risk_rank"),
        "top_risk": store.read(TOP_RISK_EXTRACT).orderBy("risk_rank"),
        "detail": reports.select_prediction_details(predictions),
    }
