"""Tests for table publishing, CSV export and the session's shared directory."""

import itertools
import os
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, lit
from havenmart.runtime import run_concurrently, get_shared_dir, create_small_df, utc_now
from havenmart.sources.csv_export import export_csv, read_csv_export
from havenmart.sources.files import (
    SUCCESS_MARKER,
    list_files,
    replace_folder,
    walk_folders,
)
from havenmart.sources.locations import Location, resolve_location
from havenmart.sources.store import MissingTable, TableStore
from tests.support import read_files, collect_sorted_rows, write_files


def test_writes_are_invisible_until_published_atomically(spark, store):
    store.replace("a", spark.range(1))
    previous_df = store.read("a")
    staged_tables = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    reader = TableStore(spark, store.root)
    assert reader.read("a").count() == 1 and "b" not in reader
    store.publish(staged_tables)
    assert [reader.read(name).count() for name in "ab"] == [2, 3]
    assert previous_df.count() == 1


def test_append_preserves_existing_files_and_compaction_preserves_rows(spark, store):
    first_files = store.write("log", spark.range(2))
    second_files = store.write("log", spark.range(2, 3))
    store.publish(append={"log": first_files})
    store.publish(append={"log": second_files})
    assert store.files("log").folders == first_files.folders + second_files.folders
    store.compact("log")
    assert len(store.files("log").folders) == 1
    assert collect_sorted_rows(store.read("log")) == [(0,), (1,), (2,)]


def test_concurrent_publishes_do_not_lose_updates(spark, store):
    files = store.write("t", spark.range(1))
    run_concurrently(
        spark, *(lambda n=n: store.publish({f"t{n}": files}) for n in range(12))
    )
    assert len(store.release()) == 12


def test_conflicting_publish_retries_on_top_of_latest_release(
    spark, store, monkeypatch
):
    files = store.write("t", spark.range(1))
    original_move_to = Location.move_to

    def move_after_concurrent_publish(source, target):
        monkeypatch.setattr(Location, "move_to", original_move_to)
        monkeypatch.setattr("havenmart.sources.store._PUBLISHING", nullcontext())
        TableStore(spark, store.root).publish({"theirs": files})
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_after_concurrent_publish)
    store.publish({"ours": files})
    assert set(store.release()) == {"theirs", "ours"}


def test_unused_folders_excludes_those_referenced_by_recent_releases(spark, store):
    start_time = utc_now()
    replaced_files, orphaned_files = (
        store.write("a", spark.range(1)) for _ in range(2)
    )
    store.publish({"a": replaced_files})
    store.publish({"a": store.write_split("a", spark.range(2), col("id") > 0)[0]})
    assert store.unused_folders(start_time) == []
    expected = sorted(
        (store.root / files.folders[0]).uri
        for files in (replaced_files, orphaned_files)
    )
    assert store.unused_folders(utc_now() + timedelta(seconds=2)) == expected


def test_reading_missing_table_raises_unless_fallback_schema_is_given(store):
    with pytest.raises(MissingTable, match="nothing"):
        store.read("nothing")
    assert store.read("nothing", or_empty="a int").dtypes == [("a", "int")]


def test_write_split_treats_null_as_unmatched_and_allows_empty_output(spark, store):
    numbers_df = create_small_df(spark, [(1,), (2,), (None,)], "n int")
    matched, unmatched = store.write_split("n", numbers_df, col("n") > 1)
    assert (
        collect_sorted_rows(store.open(matched)),
        collect_sorted_rows(store.open(unmatched)),
    ) == ([(2,)], [(1,), (None,)])
    assert store.open(store.write_split("n", numbers_df, lit(True))[1]).isEmpty()


def test_store_path_may_contain_glob_characters(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a [b] {c} 100% é")
    store.replace("numbers", spark.range(3))
    store.register_views()
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3


@pytest.mark.parametrize("key", ["../out", "/etc/out", "a/../../out", "a//b", ""])
def test_location_rejects_path_traversal_and_malformed_keys(spark, tmp_path, key):
    with pytest.raises(ValueError, match="relative path"):
        resolve_location(spark, tmp_path) / key


def test_object_store_moves_directories_file_by_file(tmp_path):
    write_files(tmp_path, {"old/a": b"1", "old/deep/b": b"2"})
    get_file_info = fs.LocalFileSystem().get_file_info
    stub_s3 = SimpleNamespace(
        type_name="s3", get_file_info=get_file_info, move=os.renames
    )
    root = Location("s3://bucket", stub_s3, str(tmp_path))
    (root / "old").move_to(root / "x/new")
    assert read_files(tmp_path) == {"x/new/a": b"1", "x/new/deep/b": b"2"}


def test_object_store_export_moves_files_on_executors_and_success_marker_last(
    spark, tmp_path
):
    new_files = {f"part-{i}": b"new" for i in range(5)} | {SUCCESS_MARKER: b""}
    write_files(tmp_path / "draft", new_files)
    write_files(tmp_path / "live", {"part-old": b"old", SUCCESS_MARKER: b""})
    driver_pid = os.getpid()
    marker_path = tmp_path / "live" / SUCCESS_MARKER

    def move(source, target):
        assert source.endswith(SUCCESS_MARKER) or os.getpid() != driver_pid
        assert source.endswith(SUCCESS_MARKER) or not marker_path.exists()
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.rename(source, target)

    get_file_info = fs.LocalFileSystem().get_file_info
    stub_s3 = SimpleNamespace(type_name="s3", get_file_info=get_file_info, move=move)
    root = Location("s3://bucket", stub_s3, str(tmp_path))
    replace_folder(spark, root / "live", root / "draft")
    assert read_files(tmp_path / "live") == new_files
    assert b"old" in read_files(tmp_path / "_replaced").values()
    with pytest.raises(FileNotFoundError, match="no complete export"):
        read_csv_export(spark, tmp_path / "draft", "a int")


def test_listing_distributes_nested_directories_and_batches_flat_ones(spark, tmp_path):
    nested_files = {
        f"{a}/{b}/c/d/{n}": b"x" * n for a in "ab" for b in "ab" for n in range(2)
    }
    listing_df = list_files(
        spark, write_files(tmp_path / "tree", nested_files), folders_per_task=1
    )
    assert dict(listing_df.collect()) == {
        key: len(content) for key, content in nested_files.items()
    }

    flat_files = dict.fromkeys(map(str, range(10_050)), b"")
    flat_dir = resolve_location(spark, write_files(tmp_path / "flat", flat_files))
    root_batch = pa.record_batch(
        {"object_key": [""], "size_bytes": pa.nulls(1, pa.int64())}
    )
    assert list(map(len, walk_folders(flat_dir, 0, [root_batch]))) == [10_000, 50]


def test_repeated_appends_respect_max_folders_without_listing_releases(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path, max_folders=8)
    listed_dirs = []
    original_entries = Location.entries
    store.publish_only({})
    store.release()
    monkeypatch.setattr(
        Location,
        "entries",
        lambda loc: listed_dirs.append(loc.name) or original_entries(loc),
    )
    for batch_id in range(50):
        store.publish(
            append={
                "log": store.write("log", spark.range(batch_id, batch_id + 1, 1, 1))
            }
        )
        assert len(store.files("log").folders) <= 8
    assert sorted(row.id for row in store.read("log").collect()) == list(range(50))
    assert "releases" not in listed_dirs


def test_csv_export_preserves_types_and_archives_previous_export(spark, tmp_path):
    schema = "n bigint, x double, d date, t timestamp_ntz, b boolean"
    rows = [
        (2**63 - 1, 0.1 + 0.2, date(1901, 1, 1), datetime(2021, 9, 5, 0, 0, 0, 1), True)
    ]
    rows.append((None,) * 5)
    export_csv(spark.range(5), tmp_path / "t.csv")
    export_csv(create_small_df(spark, rows, schema), tmp_path / "t.csv")
    assert (
        collect_sorted_rows(read_csv_export(spark, tmp_path / "t.csv", schema)) == rows
    )
    (archived_export,) = (tmp_path / "_replaced").iterdir()
    assert read_csv_export(spark, archived_export, "id bigint").count() == 5


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(make_stub_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert get_shared_dir(make_stub_session("local[2]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_stub_session(master, None))
