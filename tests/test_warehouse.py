"""Tests for the star schema build, key constraint validation, and dashboard refresh."""

import pytest

from havenmart.operators import reports
from havenmart.operators.constraints import (
    FACT_TABLE,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    ForeignKey,
    find_key_violations,
)
from havenmart.operators.dimensions import LOCATION
from havenmart.operators.staging import located, stage_attacks
from havenmart.plans import dashboard
from havenmart.plans.predictions import PREDICTIONS
from havenmart.plans.warehouse import (
    MART,
    REFUSED_INCIDENTS,
    WAREHOUSE_TABLES,
    KeyViolation,
    BatchValidationResult,
    append_new_locations,
    build_warehouse,
    validate_and_publish,
    rebuild_if_valid,
)
from havenmart.queries.dashboard import dashboard_refresh
from havenmart.runtime import create_small_df
from havenmart.sources.store import MissingTable
from tests.support import assert_rows, make_incident, price, collect_sorted_rows, table

STATES = {"country_txt": "United States"}
KOREA = {"country_txt": "South Korea", "city": "Béta"}
INCIDENTS = [
    make_incident(1, **STATES, nkill=2.0, nwound=3.0),
    make_incident(2, **STATES, imonth=0, iday=0, nkill=None, nwound=None, gname=None),
    make_incident(3, **STATES, latitude=None, nkill=7.0, nwound=0.0),
    make_incident(4, **KOREA, imonth=4, iday=0, nwound=0.0, gname="Red Cell"),
    make_incident(
        5,
        **KOREA,
        iyear=2002,
        imonth=1,
        iday=9,
        nkill=4.0,
        nwound=1.0,
        gname="Red Cell",
    ),
    make_incident(6, iyear=1900, country_txt="Oldland"),
]
PRICES = [
    price("United States of America", "2001-Q1", 100.0),
    price("United States of America", "2001-Q2", 104.0),
    price("United States of America", "1970-Q4", 55.0),
    price("Korea", "2001-Q1", 100.0),
    price("Nowhere", "2001-Q1", 120.0),
]


@pytest.fixture
def raw(spark):
    prices_df = table(spark, "raw_property_index", PRICES)
    return lambda rows: (table(spark, "raw_incidents", rows), prices_df)


@pytest.fixture
def built(store, raw):
    build_warehouse(store, *raw(INCIDENTS))
    return store


def test_build_fails_without_publishing_on_invalid_id_or_date(built, raw):
    initial_release = built.release()
    with pytest.raises(KeyViolation, match="repeated_key") as exc_info:
        build_warehouse(built, *raw([*INCIDENTS, make_incident(4)]))
    assert (FACT_TABLE, "4", "repeated_key", 2) in collect_sorted_rows(
        exc_info.value.violations
    )
    with pytest.raises(KeyViolation, match="null_key"):
        build_warehouse(built, *raw([*INCIDENTS, make_incident(None)]))
    with pytest.raises(Exception, match="impossible date 2001-2-30"):
        build_warehouse(built, *raw([make_incident(7, imonth=2, iday=30)]))
    assert built.release() == initial_release


def test_emptying_any_dimension_violates_foreign_key(built):
    assert len(PRIMARY_KEYS) == len(FOREIGN_KEYS) == 10
    for parent_table in {foreign_key.parent for foreign_key in FOREIGN_KEYS}:
        empty_table_files = built.write(parent_table, built.read(parent_table).limit(0))
        with pytest.raises(KeyViolation, match=rf"in {parent_table} \(missing_key\)"):
            validate_and_publish(built, {parent_table: empty_table_files})


def test_find_key_violations_reports_duplicate_null_and_missing_keys(spark):
    tables = {
        "parent": create_small_df(spark, [(1,), (2,), (2,), (None,)], "id int"),
        "child": create_small_df(
            spark, [(1,), (2,), (3,), (3,), (3,), (None,)], "id int"
        ),
    }
    assert_rows(
        find_key_violations(tables, {"parent": "id"}, [ForeignKey("child", "parent")]),
        [
            ("parent", "2", "repeated_key", 2),
            ("parent", None, "null_key", 1),
            ("parent", "3", "missing_key", 3),
        ],
    )


def test_rebuild_rejects_invalid_batch_and_publishes_valid_batch(built, raw):
    initial_release = built.release()
    invalid_batch = [
        *INCIDENTS,
        make_incident(1),
        make_incident(None, imonth=13),
        make_incident(6, iyear=1900),
    ]
    assert rebuild_if_valid(built, *raw(invalid_batch)) == BatchValidationResult(
        7, 1, 1, 1
    )
    assert {name: built.files(name) for name in WAREHOUSE_TABLES} == initial_release
    assert collect_sorted_rows(
        built.read(REFUSED_INCIDENTS), "event_id", "problem"
    ) == [
        (1, "repeated_key"),
        (None, "impossible_date"),
        (None, "null_key"),
    ]
    assert rebuild_if_valid(built, *raw([*INCIDENTS, make_incident(7)])).published
    assert built.read(FACT_TABLE).count() == 6


def test_append_new_locations_is_idempotent_and_adds_countries(built, raw):
    locations_before = set(collect_sorted_rows(built.read(LOCATION.table)))
    incidents_df, _ = raw(
        [INCIDENTS[2], make_incident(8), make_incident(9), make_incident(10, city=None)]
    )
    staged_df = stage_attacks(incidents_df)
    assert collect_sorted_rows(append_new_locations(built, staged_df), "city_name") == [
        ("Alpha",),
        (None,),
    ]
    assert append_new_locations(built, staged_df).isEmpty()
    locations_after = collect_sorted_rows(built.read(LOCATION.table))
    assert locations_before < set(locations_after) and len(locations_after) == 5
    assert ("Arden",) in collect_sorted_rows(built.read("dim_country"), "country_name")


def test_dashboard_reports_last_ranked_country_and_requires_mart(spark, built):
    predictions = [
        ("A", 0.0, -0.2),
        ("B", 0.0, -0.2),
        ("C", 0.0, 0.0),
        ("D", 100.0, 70.0),
    ]
    schema = "country_name string, risk_score double, predicted_attacks double"
    built.replace(PREDICTIONS, create_small_df(spark, predictions, schema))
    assert collect_sorted_rows(dashboard.refresh_dashboard(built)) == [
        (5, 14.0, 2001, "B")
    ]
    built.publish_only(
        {name: files for name, files in built.release().items() if name != MART}
    )
    with pytest.raises(MissingTable, match=MART):
        dashboard.refresh_dashboard(built)


def test_reports_support_legacy_prediction_schemas(spark):
    schema = "country_name string, risk_score double, predicted_attacks double, model_used string"
    base_df = create_small_df(
        spark, [("A", 1.0, 1.0, "x"), ("B", 2.0, 2.0, "x")], schema
    )
    legacy_df = base_df.selectExpr("*", "70D AS model_accuracy")
    current_df = legacy_df.selectExpr("*", "80D AS winner_accuracy")
    accuracies = [
        reports.select_prediction_details(df).first().accuracy
        for df in (base_df, legacy_df, current_df)
    ]
    assert accuracies == [None, 70.0, 80.0]
    scoreboard_df = reports.build_model_scoreboard(
        base_df, {"x": "x_accuracy", "y": "y_accuracy"}
    )
    assert collect_sorted_rows(scoreboard_df) == [
        ("x", 2, 2, 1.0, 0.0, 0.0),
        ("y", 2, 0, 0.0, 0.0, 0.0),
    ]


def test_forecast_page_ranks_stored_predictions(spark, store):
    assert dashboard.refresh_forecast_page(store).isEmpty()
    assert store.read(dashboard.TOP_RISK_EXTRACT).isEmpty()
    rows = [
        (f"C{n:02}", 2020 - n, n // 2 * 1.0, n // 2 * 1.0, 50.0, "XGBoost")
        for n in range(12)
    ]
    schema = (
        "country_name string, prediction_year bigint, predicted_attacks double, "
        "risk_score double, winner_accuracy double, model_used string"
    )
    store.replace(PREDICTIONS, create_small_df(spark, rows, schema))
    ranked_rows = enumerate(sorted(rows, key=lambda row: (-row[2], row[0])), 1)
    expected = [(*row, rank, rank <= 10, rank == 12, 2010) for rank, row in ranked_rows]
    assert_rows(dashboard.refresh_forecast_page(store), expected)
    assert_rows(store.read(dashboard.TOP_RISK_EXTRACT), expected[:10])
