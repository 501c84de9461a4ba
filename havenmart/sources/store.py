"""A store of named Parquet tables with atomic multi-table commits.

Every write is staged in a new folder, invisible to readers until a release references it. A
release is a small JSON manifest that maps table names to folders, and readers use the latest one.
Publishing is therefore atomic across tables, and a failed job leaves published tables unchanged.

Each table supports one writer at a time. Applications that write different tables may share a
store if the filesystem has atomic folder renames: HDFS and NFS do, but object stores do not.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from havenmart.runtime import (
    run_concurrently,
    format_timestamp_prefix,
    generate_unique_id,
)
from havenmart.sources.locations import Location, PathLike, resolve_location

Schema = StructType | str

MAX_FOLDERS = 24
# Partition column used by ``write_split``; the input must not have a column with this name.
SPLIT_COLUMN = "kept"

_RELEASE_FILE = "tables.json"
_PUBLISHING = threading.Lock()


class MissingTable(LookupError):
    """Raised when the requested table is not in the release."""


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and its Parquet folders, relative to the store root."""

    schema: StructType
    folders: tuple[str, ...]

    def __add__(self, other: TableFiles) -> TableFiles:
        """Concatenate both folder lists, using the schema of ``other``."""
        return TableFiles(other.schema, self.folders + other.folders)

    def select(self, columns: Iterable[str]) -> TableFiles:
        """Return the same files with the schema projected to ``columns``."""
        return TableFiles(
            StructType([self.schema[name] for name in columns]), self.folders
        )


Release = dict[str, TableFiles]


def new_table_folder(name: str) -> str:
    """Return a unique folder path for one table write, relative to the store root."""
    return f"tables/{name}/{generate_unique_id()}"


def get_release_folders(release: Release) -> list[str]:
    """Return the distinct folders referenced by a release, sorted."""
    return sorted({folder for files in release.values() for folder in files.folders})


class TableStore:
    """Manages the tables under a root folder. Appends compact to at most ``max_folders`` each."""

    def __init__(
        self, spark: SparkSession, root: PathLike, max_folders: int = MAX_FOLDERS
    ):
        self.spark = spark
        self._max_folders = max_folders
        self._seen_number = 0
        self.root = resolve_location(spark, root)
        self.stream_checkpoints = self.root / "streams"
        self._releases = self.root / "releases"
        # Written folders are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=64)(self._new_scan)

    def __contains__(self, name: str) -> bool:
        return name in self.release()

    def release(self) -> Release:
        """Return the latest release."""
        return self._read_release(self._latest_number())

    def files(self, name: str) -> TableFiles:
        """Return the files of a published table."""
        return self._look_up(self.release(), name)

    def read(self, name: str, or_empty: Schema | None = None) -> DataFrame:
        """Read a published table. The DataFrame stays pinned to this version after later releases.

        A missing table raises an error, unless ``or_empty`` gives a schema for an empty DataFrame.
        """
        return self.read_all([name], or_empty)[name]

    def read_all(
        self,
        names: Iterable[str],
        or_empty: Schema | None = None,
        release: Release | None = None,
    ) -> dict[str, DataFrame]:
        """Read several tables from the same ``release``, which defaults to the latest."""
        release = self.release() if release is None else release

        def read_table(name: str) -> DataFrame:
            if name not in release and or_empty is not None:
                return self._empty(or_empty)
            return self.open(self._look_up(release, name))

        return {name: read_table(name) for name in names}

    def open(self, files: TableFiles) -> DataFrame:
        """Read staged or published files as a DataFrame."""
        return self._scan(files) if files.folders else self._empty(files.schema)

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register published tables (all by default) as temporary views for ``spark.sql``."""
        for name, df in self.read_all(
            self.release() if names is None else names
        ).items():
            df.createOrReplaceTempView(name)

    def write(self, name: str, df: DataFrame) -> TableFiles:
        """Write a DataFrame to a new folder without publishing it."""
        folder = new_table_folder(name)
        df.write.parquet((self.root / folder).uri)
        return TableFiles(df.schema, (folder,))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write several tables concurrently without publishing them."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def write_split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Write rows matching ``condition`` and all other rows to two partitions in one pass."""
        folder = new_table_folder(name)
        flagged_df = df.withColumn(SPLIT_COLUMN, condition.eqNullSafe(True))
        flagged_df.write.partitionBy(SPLIT_COLUMN).parquet((self.root / folder).uri)
        matched_files, unmatched_files = (
            TableFiles(
                df.schema, (partition,) if (self.root / partition).exists() else ()
            )
            for partition in (
                f"{folder}/{SPLIT_COLUMN}=true",
                f"{folder}/{SPLIT_COLUMN}=false",
            )
        )
        return matched_files, unmatched_files

    def publish(
        self,
        replace: Mapping[str, TableFiles] | None = None,
        append: Mapping[str, TableFiles] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others, creating any that are missing."""

        def build_next_release(version: int) -> Release:
            tables = self._read_release(version) | dict(replace or {})
            for name, files in (append or {}).items():
                tables[name] = tables[name] + files if name in tables else files
            return tables

        self._add_release(build_next_release)
        for name in append or ():
            self._merge_newest_folders(name)

    def publish_only(self, tables: Mapping[str, TableFiles]) -> None:
        """Publish a release with exactly these tables, regardless of the latest release's state."""
        self._add_release(lambda _: dict(tables))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, and return a DataFrame over the stored files."""
        files = self.write(name, df)
        self.publish({name: files})
        return self.open(files)

    def compact(self, name: str) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        self.replace(name, self.read(name).hint("rebalance"))

    def unused_folders(self, cutoff: datetime) -> list[str]:
        """List folders that are safe to delete: written before ``cutoff`` (UTC), unused since."""
        referenced = set()
        for version in range(self._latest_number(), 0, -1):
            folders = get_release_folders(self._read_release(version))
            referenced |= {"/".join(folder.split("/")[:3]) for folder in folders}
            if self._release_file(version).modified_at() < cutoff:
                break
        candidates = (
            self.root.key_of(folder)
            for table in (self.root / "tables").entries()
            for folder in (self.root / self.root.key_of(table)).entries()
            if folder.base_name < format_timestamp_prefix(cutoff)
        )
        return sorted(
            (self.root / folder).uri
            for folder in candidates
            if folder not in referenced
        )

    def _merge_newest_folders(self, name: str) -> None:
        """Run size-tiered compaction on a table that exceeds the folder limit.

        Merges the newer half of the folders, extending to each older folder that is no larger than
        the merged total. Sizes then decrease geometrically, so each row is rewritten only a few
        times.
        """
        files = self.files(name)
        if len(files.folders) <= self._max_folders:
            return
        listings = ((self.root / folder).entries() for folder in files.folders)
        sizes = [sum(entry.size or 0 for entry in entries) for entries in listings]
        n_kept = self._max_folders // 2
        while n_kept and sizes[n_kept - 1] <= sum(sizes[n_kept:]):
            n_kept -= 1
        newest_df = self.open(TableFiles(files.schema, files.folders[n_kept:]))
        compacted = self.write(name, newest_df.hint("rebalance"))
        self.publish(
            {name: TableFiles(files.schema, files.folders[:n_kept] + compacted.folders)}
        )

    def _look_up(self, release: Release, name: str) -> TableFiles:
        if name not in release:
            raise MissingTable(f"{self.root} has no table {name}")
        return release[name]

    def _new_scan(self, files: TableFiles) -> DataFrame:
        paths = [(self.root / folder).glob for folder in files.folders]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def _empty(self, schema: Schema) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _release_file(self, version: int) -> Location:
        return self._releases / f"{version:010d}" / _RELEASE_FILE

    def _latest_number(self) -> int:
        """Return the latest release version.

        Releases are listed once; later calls only probe for versions after the cached one.
        """
        version = self._seen_number
        if not (version and self._release_file(version).exists()):
            names = (entry.base_name for entry in self._releases.entries())
            version = max((int(name) for name in names if name.isdigit()), default=0)
        while self._release_file(version + 1).parent.exists():
            version += 1
        self._seen_number = version
        return version

    def _read_release(self, version: int) -> Release:
        if not version:
            return {}
        with self._release_file(version).open() as source:
            manifest = json.loads(source.read())
        return {
            name: TableFiles(
                StructType.fromJson(table["schema"]), tuple(table["folders"])
            )
            for name, table in manifest.items()
        }

    def _add_release(self, build_next_release: Callable[[int], Release]) -> None:
        """Commit the next release, retrying if another application commits that version first."""
        with _PUBLISHING:
            while True:
                version = self._latest_number()
                manifest = {
                    name: {"schema": files.schema.jsonValue(), "folders": files.folders}
                    for name, files in build_next_release(version).items()
                }
                staging_folder = self._releases.new_draft()
                with (staging_folder / _RELEASE_FILE).create() as sink:
                    sink.write(json.dumps(manifest).encode())
                if staging_folder.move_unless_taken(
                    self._release_file(version + 1).parent
                ):
                    return
