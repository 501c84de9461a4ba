"""Tests for the daily job and its audit log."""

from datetime import date, datetime

import pytest

from havenmart.plans import audit
from havenmart.plans.daily import DailyRun
from havenmart.plans.predictions import PREDICTIONS
from havenmart.plans.warehouse import KeyViolation
from havenmart.queries.ingest import daily_refresh
from havenmart.queries.ingest_sql import PRICE_INDEX_INGEST
from havenmart.queries.marts_sql import MART_RISK_ANALYSIS
from havenmart.sources.price_replies import write_landing_responses
from tests.support import (
    assert_matches_sql,
    make_sdmx_body,
    make_incident,
    make_incident_csv,
    reference_load_incidents,
    outcome,
    reply,
    collect_sorted_rows,
    run_sql,
    table,
    write_files,
    write_tables,
)

RUN_DATE = date(2021, 9, 5)
HISTORICAL_INCIDENTS = [make_incident(year, iyear=year) for year in range(2000, 2014)]
SUCCESSFUL_LOADS = [("load_incidents", 1, "SUCCESS"), ("load_prices", 1, "SUCCESS")]


@pytest.fixture
def sources(spark, tmp_path):
    body = make_sdmx_body(["Arden"], ["2001-Q1"], {"0:0:0": {"0": [120.0]}})
    write_landing_responses(
        table(spark, "price_responses", [reply(1, body)]), tmp_path / "replies"
    )
    lake = write_files(
        tmp_path / "lake", {"incidents/a.csv": make_incident_csv(HISTORICAL_INCIDENTS)}
    )
    return lake, tmp_path / "replies"


def attempts(store):
    log_rows = audit.read_audit_log(store).orderBy("log_id").collect()
    assert [row.log_id for row in log_rows] == list(range(1, len(log_rows) + 1))
    return [(row.task_id, row.try_number, row.status) for row in log_rows]


@pytest.mark.parametrize("tables", ["small_data", "no_data"])
def test_daily_refresh_mart_matches_reference_sql(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    reference_dir = write_tables(
        tmp_path,
        raw_incidents=reference_load_incidents(data_dir),
        raw_property_index=run_sql(data_dir, PRICE_INDEX_INGEST).to_pylist(),
    )
    assert_matches_sql(
        daily_refresh(spark, data_dir), reference_dir, MART_RISK_ANALYSIS
    )


def test_duplicate_ids_fail_run_until_source_files_are_fixed(store, sources):
    write_files(
        sources[0], {"incidents/again.csv": make_incident_csv(HISTORICAL_INCIDENTS[:1])}
    )
    with pytest.raises(KeyViolation):
        DailyRun(store, *sources, RUN_DATE).start()
    assert attempts(store) == [*SUCCESSFUL_LOADS, ("build_models", 1, "FAILED")]
    write_files(sources[0], {"incidents/again.csv": b""})
    DailyRun(store, *sources, RUN_DATE).start(redo=True)
    successful_tries = [
        try_number
        for _, try_number, status in attempts(store)[3:]
        if status == "SUCCESS"
    ]
    assert successful_tries == [2, 2, 2, 1]


def test_late_arriving_outcomes_are_numbered_after_existing_rows(spark, store):
    duplicate = outcome(9, day=5)
    for rows in ([duplicate, outcome(8, day=6)], [duplicate, outcome(7, day=1)] * 2):
        audit.append_outcomes(store, table(spark, "task_outcomes", rows))
    assert collect_sorted_rows(audit.read_audit_log(store), "log_id", "outcome_id") == [
        (1, 9),
        (2, 8),
        (3, 7),
    ]


def test_audit_write_error_is_logged_not_raised(store, monkeypatch, caplog):
    monkeypatch.setattr(store, "write", lambda *_: 1 / 0)
    task_outcome = audit.Outcome(
        dag_id="a",
        task_id="b",
        status="SUCCESS",
        execution_date=datetime(2021, 1, 1),
        try_number=1,
    )
    audit.record_outcome(store, task_outcome)
    assert "could not add" in caplog.text
