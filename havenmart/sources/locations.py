"""Storage paths that resolve identically in Spark and in Python, on any node of the cluster.

This module never deletes data. New content is staged under ``_drafts`` and moved into place once
complete; previous content is archived to ``_replaced``, where storage retention policies expire it.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from havenmart.runtime import generate_unique_id

STAGING_DIR = "_drafts"
REPLACED_DIR = "_replaced"


@dataclass(frozen=True)
class Location:
    """A file or folder, addressed by ``uri`` in Spark and by ``path`` in ``filesystem``."""

    uri: str
    filesystem: fs.FileSystem
    path: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, key: str) -> Location:
        """The entry at a relative path. Keys come from data, so one that leads out is refused."""
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} is not a plain relative path")
        return Location(f"{self.uri}/{key}", self.filesystem, f"{self.path}/{key}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Location:
        return Location(
            self.uri.rpartition("/")[0], self.filesystem, self.path.rpartition("/")[0]
        )

    @property
    def glob(self) -> str:
        """The URI with glob characters escaped, because Spark's readers treat paths as globs."""
        return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", self.uri)

    @property
    def has_folders(self) -> bool:
        """Whether the filesystem can rename a folder atomically, which object stores cannot."""
        return self.filesystem.type_name in ("local", "hdfs")

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return self.filesystem == other.filesystem and f"{other.path}/".startswith(
            f"{self.path}/"
        )

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound

    def is_file(self) -> bool:
        return self.filesystem.get_file_info(self.path).is_file

    def modified_at(self) -> datetime:
        """Return the file's modification time as a naive UTC datetime."""
        return self.filesystem.get_file_info(self.path).mtime.replace(tzinfo=None)

    def entries(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List this folder, including empty and hidden files. A missing folder has no entries."""
        selector = fs.FileSelector(self.path, allow_not_found=True, recursive=recursive)
        return self.filesystem.get_file_info(selector)

    def scan(self) -> Iterator[tuple[str, int | None]]:
        """Yield each entry's name and size (None for a folder), streaming on local filesystems."""
        if self.filesystem.type_name != "local":
            yield from ((entry.base_name, entry.size) for entry in self.entries())
        elif os.path.isdir(self.path):
            with os.scandir(self.path) as entries:
                yield from (
                    (e.name, e.stat().st_size if e.is_file() else None) for e in entries
                )

    def make_folder(self) -> None:
        self.filesystem.create_dir(self.path)

    def open(self) -> pa.NativeFile:
        """Open the file for random-access binary reads."""
        return self.filesystem.open_input_file(self.path)

    def create(self) -> pa.NativeFile:
        """Open a new file for binary writes, without inferring compression from its extension."""
        if self.has_folders:
            self.parent.make_folder()
        return self.filesystem.open_output_stream(self.path, compression=None)

    def move_to(self, target: Location) -> None:
        """Rename a file or folder. Object stores have no folders, so files are moved one by one."""
        if self.has_folders:
            target.parent.make_folder()
        if self.has_folders or self.is_file():
            self.filesystem.move(self.path, target.path)
            return
        for entry in self.entries(recursive=True):
            if entry.is_file:
                key = self.key_of(entry)
                (self / key).move_to(target / key)

    def move_unless_taken(self, target: Location) -> bool:
        """Rename a folder unless another writer has populated ``target``; return True if moved."""
        if target.entries():
            return False
        try:
            self.move_to(target)
        except OSError:
            if not target.entries():
                raise
            return False
        # Renaming onto a non-empty folder fails on POSIX, but HDFS nests the source inside it.
        return not (target / self.name).exists()

    def key_of(self, entry: fs.FileInfo) -> str:
        """Return the path of a listed entry relative to this folder."""
        return entry.path[len(self.path) + 1 :]

    def new_draft(self) -> Location:
        """Return a unique staging path beside this location, for in-progress writes."""
        return self.parent / STAGING_DIR / f"{self.name}.{generate_unique_id()}"

    def new_archive(self) -> Location:
        """Return a unique archive path beside this location, for replaced content."""
        return self.parent / REPLACED_DIR / f"{self.name}.{generate_unique_id()}"

    def replace_with(self, staging: Location, archive: Location) -> None:
        """Move any existing content to ``archive``, then move ``staging`` into its place."""
        if self.exists():
            self.move_to(archive)
        staging.move_to(self)


PathLike = str | os.PathLike | Location


def resolve_location(spark: SparkSession, path: PathLike) -> Location:
    """Resolve a path as Spark does, using the default filesystem if it has no scheme."""
    if isinstance(path, Location):
        return path
    uri = str(path).rstrip("/")
    if not re.match(r"\w+:/", uri):
        uri = _get_default_filesystem(spark) + os.path.abspath(uri)
    if uri.startswith("file:"):
        return Location(uri, fs.LocalFileSystem(), re.sub("^file:/+", "/", uri))
    return Location(
        uri, *fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), ":/@"))
    )


@lru_cache(maxsize=1)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value.rstrip("/")
