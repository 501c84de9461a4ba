"""Tests for backups, snapshots and restores."""

from datetime import date
from pathlib import Path

import pytest

from havenmart.plans import snapshots
from havenmart.plans.snapshots import (
    MANIFEST_LAKE_FILES,
    MANIFEST_ROW_COUNTS,
    MANIFEST_TABLE_FILES,
    SnapshotError,
)
from havenmart.runtime import create_small_df
from havenmart.sources.files import write_objects
from havenmart.sources.store import TableStore
from tests.support import read_files, collect_sorted_rows, write_files

RUN_DATE = date(2021, 7, 4)
FILES = {
    "incidents/2021/a [1].csv": b"a,b\n",
    "incidents/_READY": b"",
    "scans/x/y/z/page.gz": bytes(range(256)) * 20_000,
    ".hidden": b"kept",
}


@pytest.fixture
def lake(tmp_path):
    return write_files(tmp_path / "bucket" / "lake", FILES)


@pytest.fixture
def saved(spark, store, lake, tmp_path):
    """Snapshot a small store and the lake as ``first`` and return the snapshot root directory."""
    store.replace(
        "numbers", spark.range(4).selectExpr("id", "map('k', id / 3) AS nested")
    )
    store.replace("nothing", spark.range(0))
    snapshots.take_snapshot(store, lake, tmp_path / "snapshots", "first")
    return tmp_path / "snapshots"


def collect_store_tables(store):
    return {
        name: collect_sorted_rows(df)
        for name, df in store.read_all(store.release()).items()
    }


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    traversal_df = create_small_df(
        spark, [("../outside", b"x")], "object_key string, payload binary"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        write_objects(traversal_df, tmp_path / "lake")
    assert read_files(tmp_path) == {}


def test_restore_reverts_all_changes_since_snapshot(spark, store, lake, saved):
    tables_before = collect_store_tables(store)
    store.replace("numbers", spark.range(0))
    store.replace("later", spark.range(1))
    write_files(lake, {"incidents/2021/a [1].csv": b"c,d\n", "stray/note": b"new"})
    (lake / ".hidden").rename(lake / "renamed")
    store.stream_checkpoints.make_folder()
    snapshots.restore_snapshot(store, lake, saved, "first", overwrite=True)
    assert not store.stream_checkpoints.exists()
    assert collect_store_tables(store) == tables_before and read_files(lake) == FILES
    assert sorted(read_files(lake.parent / "_replaced").values()) == [
        b"c,d\n",
        b"kept",
        b"new",
    ]


def test_restore_to_new_location_does_not_need_source_store(
    spark, store, saved, tmp_path
):
    tables_before = collect_store_tables(store)
    target_store = TableStore(spark, tmp_path / "new" / "store")
    for file in Path(store.root.path).rglob("*.parquet"):
        file.write_bytes(b"")
    snapshots.restore_snapshot(target_store, tmp_path / "new" / "lake", saved, "first")
    assert (
        collect_store_tables(target_store) == tables_before
        and read_files(tmp_path / "new" / "lake") == FILES
    )


def test_restore_requires_known_snapshot_id_and_overwrite_flag(store, lake, saved):
    expected_errors = {
        None: "complete snapshots: first",
        "other": "no snapshot other",
        "first": "overwrite",
    }
    for snapshot_id, message in expected_errors.items():
        with pytest.raises(SnapshotError, match=message):
            snapshots.restore_snapshot(store, lake, saved, snapshot_id)
    with pytest.raises(SnapshotError, match="exists already"):
        snapshots.take_snapshot(store, lake, saved, "first")


@pytest.mark.parametrize(
    "pattern", ["first/tables/numbers/*/*.parquet", "first/lake/.hidden"]
)
def test_corrupt_snapshot_leaves_live_state_unchanged(store, lake, saved, pattern):
    corrupt_file = next(saved.glob(pattern))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[::-1])
    write_files(lake, {"stray": b"new"})
    state_before = store.release(), read_files(lake)
    with pytest.raises(SnapshotError, match="missing or damaged"):
        snapshots.restore_snapshot(store, lake, saved, "first", overwrite=True)
    assert (store.release(), read_files(lake)) == state_before


@pytest.mark.parametrize(
    "part", [MANIFEST_LAKE_FILES, MANIFEST_TABLE_FILES, MANIFEST_ROW_COUNTS]
)
def test_restore_rejects_manifest_with_missing_rows(store, lake, saved, tmp_path, part):
    for file in saved.glob(f"first/tables/{part}/*/*.parquet"):
        file.rename(tmp_path / file.name)
    state_before = store.release(), read_files(lake)
    with pytest.raises(SnapshotError, match="manifest"):
        snapshots.restore_snapshot(store, lake, saved, "first", overwrite=True)
    assert (store.release(), read_files(lake)) == state_before


def test_restore_succeeds_when_store_or_other_snapshot_is_corrupt(
    spark, store, lake, saved
):
    tables_before = collect_store_tables(store)
    # Simulate corruption with truncated release files.
    write_files(Path(store.root.path), {"releases/0000000009/tables.json": b'{"numb'})
    write_files(saved, {"second/releases/0000000001/tables.json": b""})
    assert snapshots.list_snapshots(spark, saved) == ["first"]
    snapshots.restore_snapshot(store, lake, saved, "first", overwrite=True)
    assert collect_store_tables(store) == tables_before


def test_rejects_raw_bucket_containing_store_or_snapshots(store, saved, tmp_path):
    with pytest.raises(SnapshotError, match="inside the raw bucket"):
        snapshots.restore_snapshot(store, tmp_path, saved, "first", overwrite=True)
    with pytest.raises(SnapshotError, match="inside the raw bucket"):
        snapshots.take_snapshot(store, saved, saved, "second")


def test_failed_snapshot_is_not_listed(spark, store, lake, saved, monkeypatch):
    monkeypatch.setattr(snapshots, "row_counts", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        snapshots.take_snapshot(store, lake, saved, "second")
    assert snapshots.list_snapshots(spark, saved) == ["first"]


def test_snapshot_without_lake_warns_and_restores_only_tables(
    spark, store, lake, caplog
):
    snapshot_root = lake.parent / "snapshots"
    store.replace("numbers", spark.range(2))
    snapshot_id = snapshots.take_snapshot(store, lake.parent / "missing", snapshot_root)
    assert "no raw bucket" in caplog.text
    manifest_df = snapshots.read_manifest(spark, snapshot_root, snapshot_id)
    assert collect_sorted_rows(manifest_df, "kind", "name", "row_count") == [
        ("table", "numbers", 2)
    ]
    snapshots.restore_snapshot(store, lake, snapshot_root, snapshot_id, overwrite=True)
    assert read_files(lake) == FILES
