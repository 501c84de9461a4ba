"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from havenmart.operators import dimensions, mart
from havenmart.plans.register import get_superseded_rows
from havenmart.queries import (
    analysis,
    audit,
    dashboard,
    forecasts,
    ingest,
    marts,
    quality,
)
from havenmart.queries.common import read_staged_attacks, read_staged_economy
from havenmart.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_security_metrics_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_data, plan_of
):
    metrics_df = marts.security_metrics(spark, small_data)
    formatted_plan = plan_of(metrics_df, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(iyear,1900\)", formatted_plan)
    assert not re.search(r"ReadSchema: .*(summary|gname|eventid)", formatted_plan)
    assert plan_of(metrics_df).count("Exchange") == 1


def test_fact_and_narrative_tables_do_not_shuffle_incidents(spark, small_data, plan_of):
    attacks_df = read_staged_attacks(spark, small_data)
    fact_df = dimensions.attack_facts(
        attacks_df, mart.aggregate_annual_prices(read_staged_economy(spark, small_data))
    )
    incident_subplan = plan_of(fact_df).partition("BroadcastExchange")[0]
    assert "eventid" in incident_subplan and "Exchange" not in incident_subplan
    assert "Exchange" not in plan_of(dimensions.narrative_dimension(attacks_df))


def test_mart_update_prunes_summaries_and_avoids_full_register_shuffle(
    spark, small_data, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = read_input(session, small_data, "incident_updates")
    superseded_df = get_superseded_rows(updates_df, session.range(9).toDF("eventid"))
    assert not re.search(
        "ReadSchema: .*(summary|gname)", plan_of(superseded_df, "formatted")
    )
    pre_shuffle_subplan = (
        plan_of(superseded_df).partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", pre_shuffle_subplan)


def test_top_n_limit_is_applied_per_partition(spark, small_data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.recent_locations(spark, small_data)
    )
    cities_plan = plan_of(analysis.deadliest_cities(spark, small_data))
    assert re.search("WindowGroupLimit .*Partial", cities_plan)


def test_each_response_is_parsed_once_when_filtered(spark, small_data, plan_of):
    observations_df = ingest.price_observations(spark, small_data).where(
        "country = 'Korea'"
    )
    failures_df = ingest.price_response_check(spark, small_data).where(
        "verdict != 'ok'"
    )
    for filtered_df in (observations_df, failures_df):
        assert plan_of(filtered_df, "formatted").count("parseJson(concat(") == 1


@pytest.mark.parametrize(
    "query",
    [
        analysis.approx_distinct_counts,
        analysis.approx_frequent_cities,
        analysis.casualty_rollup,
        analysis.perpetrator_profiles,
        audit.run_resume_plan,
        audit.task_reliability,
        dashboard.map_grid_density,
        dashboard.model_scoreboard,
        forecasts.baseline_risk_predictions,
        forecasts.feature_table,
        forecasts.leak_free_features,
        quality.incident_column_profile,
        quality.primary_key_check,
    ],
)
def test_query_scans_once_without_python_udfs_or_cross_joins(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
