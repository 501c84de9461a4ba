"""Create and restore snapshots of all tables, CSV exports and raw files.

Tables are saved as byte-for-byte copies of their Parquet files, which preserves types and values.
A snapshot is itself a table store. Its single release lists the copied tables and the manifest,
and is written last as a commit marker: a folder without it is not a valid snapshot.
"""

from __future__ import annotations

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from havenmart.plans.backup import EXPORTS, has_exports
from havenmart.plans.warehouse import row_counts
from havenmart.runtime import run_concurrently, utc_now
from havenmart.sources.files import (
    CHECKSUM_SCHEMA,
    checksum_files,
    copy_files,
    list_files,
    mirror_files,
)
from havenmart.sources.locations import Location, PathLike, resolve_location
from havenmart.sources.store import (
    TableFiles,
    TableStore,
    get_release_folders,
    new_table_folder,
)

log = logging.getLogger(__name__)

SNAPSHOT_ID_FORMAT = "%Y%m%d_%H%M%S"
LAKE_BACKUP_DIR = "lake"

# The manifest holds checksums of the table files, raw files and exports, plus the row count of
# every table, including the three checksum tables.
MANIFEST_ROW_COUNTS = "manifest_row_counts"
MANIFEST_TABLE_FILES = "manifest_table_files"
MANIFEST_LAKE_FILES = "manifest_lake_files"
MANIFEST_EXPORT_FILES = "manifest_export_files"
_MANIFEST_TABLES = (
    MANIFEST_ROW_COUNTS,
    MANIFEST_TABLE_FILES,
    MANIFEST_LAKE_FILES,
    MANIFEST_EXPORT_FILES,
)


class SnapshotError(RuntimeError):
    """Raised when a snapshot cannot be taken or restored. Live data is left unchanged."""


def list_snapshots(spark: SparkSession, root: PathLike) -> list[str]:
    """Return the IDs of the complete snapshots under ``root``, oldest first."""
    root = resolve_location(spark, root)
    folders = (entry.base_name for entry in root.entries() if not entry.is_file)
    return sorted(
        name for name in folders if _is_complete(TableStore(spark, root / name))
    )


def _is_complete(snapshot: TableStore) -> bool:
    try:
        return MANIFEST_ROW_COUNTS in snapshot
    except (OSError, ValueError) as error:
        log.warning("the snapshot in %s cannot be opened: %s", snapshot.root, error)
        return False


def take_snapshot(
    store: TableStore, lake: PathLike, root: PathLike, snapshot_id: str | None = None
) -> str:
    """Back up the live tables, exports and raw bucket, and return the snapshot ID.

    The ID defaults to the current UTC timestamp.
    """
    spark = store.spark
    snapshot_id = snapshot_id or utc_now().strftime(SNAPSHOT_ID_FORMAT)
    snapshot = TableStore(spark, resolve_location(spark, root) / snapshot_id)
    lake, tables = resolve_location(spark, lake), store.release()
    _require_stores_outside_lake(lake, store, snapshot)
    if MANIFEST_ROW_COUNTS in snapshot:
        raise SnapshotError(f"snapshot {snapshot_id} exists already")
    if not tables:
        raise SnapshotError(f"{store.root} has no tables to save")

    def save_tables() -> dict[str, TableFiles]:
        source_files = list_files(spark, store.root, get_release_folders(tables))
        copied_files = copy_files(source_files, store.root, snapshot.root)
        return tables | {
            MANIFEST_TABLE_FILES: snapshot.write(MANIFEST_TABLE_FILES, copied_files)
        }

    def save_lake() -> dict[str, TableFiles]:
        if not lake.exists():
            log.warning("there is no raw bucket at %s; saving the tables only", lake)
            return {}
        copied_files = copy_files(
            list_files(spark, lake), lake, snapshot.root / LAKE_BACKUP_DIR
        )
        return {MANIFEST_LAKE_FILES: snapshot.write(MANIFEST_LAKE_FILES, copied_files)}

    def save_exports() -> dict[str, TableFiles]:
        if not has_exports(store):
            return {}
        copied_files = copy_files(
            list_files(spark, store.root, EXPORTS), store.root, snapshot.root
        )
        return {
            MANIFEST_EXPORT_FILES: snapshot.write(MANIFEST_EXPORT_FILES, copied_files)
        }

    saved_tables = reduce(
        or_, run_concurrently(spark, save_tables, save_lake, save_exports)
    )
    counts = row_counts(
        {name: snapshot.open(files) for name, files in saved_tables.items()}
    )
    snapshot.publish_only(
        saved_tables
        | {MANIFEST_ROW_COUNTS: snapshot.write(MANIFEST_ROW_COUNTS, counts)}
    )
    return snapshot_id


def read_manifest(spark: SparkSession, root: PathLike, snapshot_id: str) -> DataFrame:
    """List a snapshot's tables with row counts, and its raw and export files with size and SHA-256."""
    snapshot = _open_snapshot(spark, root, snapshot_id)
    counts = snapshot.read(MANIFEST_ROW_COUNTS).filter(
        ~col("table_name").isin(*_MANIFEST_TABLES)
    )
    tables = counts.selectExpr("'table' AS kind", "table_name AS name", "row_count")
    raw_files, export_files = snapshot.read_all(
        [MANIFEST_LAKE_FILES, MANIFEST_EXPORT_FILES], CHECKSUM_SCHEMA
    ).values()
    files = raw_files.union(export_files).selectExpr(
        "'file' AS kind", "object_key AS name", "size_bytes", "sha256"
    )
    manifest = tables.unionByName(files, allowMissingColumns=True)
    return manifest.select(lit(snapshot_id).alias("snapshot_id"), "*")


def restore_snapshot(
    store: TableStore,
    lake: PathLike,
    root: PathLike,
    snapshot_id: str | None = None,
    overwrite: bool = False,
) -> None:
    """Restore the live tables, their exports and the raw bucket from a snapshot.

    All snapshot checksums are verified before anything is modified. New or changed raw files are
    moved to ``_replaced`` next to the bucket. The store's streaming queries must be stopped first,
    and will reprocess their sources from the beginning. If the ID is missing or unknown, the error
    lists the available snapshots.
    """
    spark = store.spark
    snapshot = _open_snapshot(spark, root, snapshot_id)
    lake = resolve_location(spark, lake)
    _require_stores_outside_lake(lake, store, snapshot)
    if not overwrite and (store.release() or lake.entries()):
        raise SnapshotError(
            "restoring would replace live data; allow it with overwrite"
        )
    verify_snapshot(snapshot)

    prefix = new_table_folder("restored")
    steps = [
        partial(
            copy_files,
            snapshot.read(MANIFEST_TABLE_FILES),
            snapshot.root,
            store.root / prefix,
        )
    ]
    if MANIFEST_LAKE_FILES in snapshot:
        lake_backup = snapshot.root / LAKE_BACKUP_DIR
        steps.append(
            partial(mirror_files, snapshot.read(MANIFEST_LAKE_FILES), lake_backup, lake)
        )
    else:
        log.warning(
            "snapshot %s holds no raw files; leaving %s as it is", snapshot_id, lake
        )
    if MANIFEST_EXPORT_FILES in snapshot or has_exports(store):
        export_files = snapshot.read(MANIFEST_EXPORT_FILES, or_empty=CHECKSUM_SCHEMA)
        steps.append(
            partial(mirror_files, export_files, snapshot.root, store.root, EXPORTS)
        )
    run_concurrently(spark, *steps)
    if (checkpoints := store.stream_checkpoints).exists():
        checkpoints.move_to(checkpoints.new_archive())
    store.publish_only(
        {
            name: TableFiles(
                files.schema, tuple(f"{prefix}/{folder}" for folder in files.folders)
            )
            for name, files in snapshot.release().items()
            if name not in _MANIFEST_TABLES
        }
    )


def verify_snapshot(snapshot: TableStore) -> None:
    """Raise ``SnapshotError`` if the manifest is incomplete or a listed file is missing or corrupt."""
    expected_row_counts = dict(snapshot.read(MANIFEST_ROW_COUNTS).collect())

    def verify_manifest(manifest_name: str, folder: Location) -> None:
        expected_files = snapshot.read(manifest_name)
        if expected_files.count() != expected_row_counts.get(manifest_name):
            raise SnapshotError(f"the manifest in {snapshot.root} is damaged")
        mismatches = expected_files.join(
            checksum_files(expected_files, folder), expected_files.columns, "left_anti"
        )
        if first_mismatch := mismatches.first():
            raise SnapshotError(
                f"{folder / first_mismatch.object_key} is missing or damaged"
            )

    root = snapshot.root
    base_folders = {
        MANIFEST_TABLE_FILES: root,
        MANIFEST_EXPORT_FILES: root,
        MANIFEST_LAKE_FILES: root / LAKE_BACKUP_DIR,
    }
    checks = [
        partial(verify_manifest, name, folder)
        for name, folder in base_folders.items()
        if name in snapshot
    ]
    run_concurrently(snapshot.spark, *checks)


def _require_stores_outside_lake(lake: Location, *stores: TableStore) -> None:
    """Reject stores inside the raw bucket, because a restore removes all new files from it."""
    for store in stores:
        if lake.holds(store.root):
            raise SnapshotError(f"{store.root} lies inside the raw bucket {lake}")


def _open_snapshot(
    spark: SparkSession, root: PathLike, snapshot_id: str | None
) -> TableStore:
    available_ids = list_snapshots(spark, root)
    if snapshot_id not in available_ids:
        reason = (
            f"there is no snapshot {snapshot_id}" if snapshot_id else "name a snapshot"
        )
        raise SnapshotError(
            f"{reason}; complete snapshots: {', '.join(available_ids) or 'none'}"
        )
    return TableStore(spark, resolve_location(spark, root) / snapshot_id)
