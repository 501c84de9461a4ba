"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from havenmart.cli import main
from havenmart.queries.common import landed_lake, landed_replies
from havenmart.sources.price_replies import write_landing_responses
from tests.support import (
    make_arrow_table,
    make_sdmx_body,
    make_incident,
    make_incident_csv,
    outcome,
    reply,
    table,
    update,
    write_files,
)

PRICE_SDMX_BODY = make_sdmx_body(["Arden"], ["2001-Q1"], {"0:0:0": {"0": [120.0]}})


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_refresh_report_update_backup_and_restore_workflow(
    spark, small_data, tmp_path, run
):
    store_args = ("--store", tmp_path / "store")
    lake_args = ("--lake", landed_lake(spark, small_data))
    snapshot_args = ("--snapshots", tmp_path / "snapshots")
    assert "has no table" in run("dashboard", *store_args, status=1)
    run(
        "daily", *store_args, *lake_args, "--replies", landed_replies(spark, small_data)
    )
    assert "N/A" not in run("dashboard", *store_args)
    assert "Random Forest" in run("evaluate", *store_args)
    assert "raw files copied" in run(
        "back-up", *store_args, *lake_args, "--backups", tmp_path / "vault"
    )
    assert (
        run("snapshot", *store_args, *lake_args, *snapshot_args, "--id", "noon").strip()
        == "noon"
    )

    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table("incident_updates", [update(1, 1)]),
        tmp_path / "feed" / "1.parquet",
    )
    run("follow", "updates", *store_args, "--feed", tmp_path / "feed")
    run("merge-updates", tmp_path / "feed", *store_args)
    assert (
        run("sql", "SELECT city FROM incident_register_recent", *store_args).count(
            "Alpha"
        )
        == 1
    )
    run("build", *store_args, "--corrected")
    assert "Arden" in run(
        "sql", "SELECT * FROM dim_location WHERE city_name = 'Alpha'", *store_args
    )

    assert "complete snapshots: noon" in run(
        "restore", *store_args, *lake_args, *snapshot_args, status=1
    )
    run(
        "restore",
        *store_args,
        *lake_args,
        *snapshot_args,
        "--id",
        "noon",
        "--overwrite",
    )
    assert "has no table" in run(
        "compact", "incident_register_recent", *store_args, status=1
    )


@pytest.mark.parametrize(
    ("stream", "feed", "row", "result"),
    [
        ("prices", "price_responses", reply(1, PRICE_SDMX_BODY), "live_yearly_prices"),
        ("audit-log", "task_outcomes", outcome(1), "etl_audit_logs"),
        ("failures", "task_outcomes", outcome(1), "failure_windows"),
    ],
)
def test_follow_streams_feed_into_table(
    store, tmp_path, run, stream, feed, row, result
):
    (tmp_path / "feed").mkdir()
    pq.write_table(make_arrow_table(feed, [row]), tmp_path / "feed" / "1.parquet")
    run("follow", stream, "--store", store.root, "--feed", tmp_path / "feed")
    assert store.read(result).count() == 1


def test_follow_incident_files_loads_only_new_files(store, tmp_path, run):
    path_args = (
        "--store",
        store.root,
        "--feed",
        tmp_path / "feed",
        "--files-in",
        tmp_path / "lake",
    )
    for file_number in (1, 2):
        payload = make_incident_csv([make_incident(file_number)])
        write_files(tmp_path / "lake", {f"incidents/{file_number}.csv": payload})
        run("follow", "incident-files", *path_args)
        assert store.read("live_raw_incidents").count() == file_number


def test_merge_prices_leaves_previous_table_version_unused(spark, store, tmp_path, run):
    store.replace("raw_property_index", table(spark, "raw_property_index", []))
    (old_folder,) = store.files("raw_property_index").folders
    write_landing_responses(
        table(spark, "price_responses", [reply(1, PRICE_SDMX_BODY)]),
        tmp_path / "replies",
    )
    run("merge-prices", "--store", store.root, "--replies", tmp_path / "replies")
    assert store.read("raw_property_index").count() == 1
    assert run("unused", "--store", store.root) == ""
    assert (
        run("unused", "--store", store.root, "--days=-1")
        == f"{store.root / old_folder}\n"
    )


def test_query_runs_entry_point_by_name(spark, small_data, tmp_path, run):
    run(
        "query",
        "dashboard.yearly_trend",
        "--data",
        small_data,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    with pytest.raises(SystemExit, match="no entry point"):
        run("query", "dashboard.nothing", "--data", small_data)
