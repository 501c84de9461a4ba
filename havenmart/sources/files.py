"""Distributed file operations: list, write, copy and checksum raw files on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and hold
the listing on the driver. Neither is acceptable for a backup, so listings here are DataFrames of
``object_key`` and ``size_bytes``. Every task is idempotent and safe to retry.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from havenmart.runtime import materialize, create_small_df
from havenmart.sources.locations import Location, PathLike, resolve_location

LISTING_SCHEMA = "object_key string, size_bytes bigint"
CHECKSUM_SCHEMA = f"{LISTING_SCHEMA}, sha256 string"
SUCCESS_MARKER = "_SUCCESS"

_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 128 << 10
_BLOCK_BYTES = 4 << 20
_FOLDERS_PER_TASK = 256
_ENTRIES_PER_BATCH = 10_000

Checksum = tuple[int | None, str | None]


def list_files(
    spark: SparkSession,
    root: PathLike,
    subfolders: Sequence[str] = ("",),
    folders_per_task: int = _FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively list the files in ``subfolders`` of ``root``, as a materialized snapshot.

    Each task visits up to ``folders_per_task`` of the folders it discovers and the rest are
    repartitioned for the next round, so even a skewed tree is walked in parallel. A missing
    ``root`` raises, so a mistyped path is not mistaken for an empty bucket; a missing subfolder is
    treated as empty.
    """
    root = resolve_location(spark, root)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    folders_df = create_small_df(
        spark, [(folder, None) for folder in subfolders], LISTING_SCHEMA
    )
    walk_partition = partial(walk_folders, root, folders_per_task)
    file_dfs = []
    while True:
        entries_df = materialize(folders_df.mapInArrow(walk_partition, LISTING_SCHEMA))
        file_dfs.append(entries_df.filter("size_bytes IS NOT NULL"))
        folders_df = entries_df.filter("size_bytes IS NULL")
        if not (num_pending := folders_df.count()):
            return reduce(DataFrame.union, file_dfs)
        num_tasks = max(
            estimate_task_count(spark, num_pending, 0), num_pending // _FOLDERS_PER_TASK
        )
        folders_df = folders_df.repartition(num_tasks)


def walk_folders(
    root: Location, max_subfolders: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each batch's folders and up to ``max_subfolders`` more, breadth first.

    Folders that remain unvisited are emitted with a null size.
    """

    def iter_entries(queue: deque[str]) -> Iterator[tuple[str, int | None]]:
        for _ in range(len(queue) + max_subfolders):
            if not queue:
                return
            folder = queue.popleft()
            for name, size in (root / folder if folder else root).scan():
                key = f"{folder}/{name}" if folder else name
                if size is None:
                    queue.append(key)
                else:
                    yield key, size
        yield from ((folder, None) for folder in queue)

    for batch in batches:
        entries = iter_entries(deque(batch["object_key"].to_pylist()))
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing according to the total size of the listed files.

    Adaptive query execution sees only the size of the listing and would coalesce it into one task.
    """
    num_files, total_bytes = listing_df.agg(count("*"), F.sum("size_bytes")).first()
    return listing_df.repartition(
        estimate_task_count(listing_df.sparkSession, num_files, total_bytes or 0)
    )


def estimate_task_count(spark: SparkSession, num_files: int, size_bytes: int) -> int:
    """Return a task count that keeps the bytes per task small and uses every core if possible."""
    tasks_by_size = math.ceil(
        (size_bytes + num_files * _OPEN_COST_BYTES) / _BYTES_PER_TASK
    )
    return max(1, tasks_by_size, min(num_files, spark.sparkContext.defaultParallelism))


def write_objects(objects_df: DataFrame, root: PathLike) -> None:
    """Write each row's ``payload`` to the file ``object_key`` under ``root``."""
    root = resolve_location(objects_df.sparkSession, root)
    root.make_folder()
    archive = root.new_archive()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, payload in zip(batch["object_key"].to_pylist(), batch["payload"]):
                blocks = [payload.as_buffer()]
                if not (root / key).is_file() or _checksum_file(
                    root / key
                ) != _compute_checksum(blocks):
                    _write_atomically(root, key, blocks, archive)
            yield batch.select(["object_key"])

    written_df = objects_df.select("object_key", "payload").mapInArrow(
        write_partition, "object_key string"
    )
    written_df.write.format("noop").mode("append").save()


def copy_files(listing_df: DataFrame, source: PathLike, target: PathLike) -> DataFrame:
    """Eagerly copy the listed files and return the size and SHA-256 of each copy.

    Every copy is read back and verified against its source. Files that already match are skipped,
    so rerunning an interrupted copy resumes it.
    """
    source, target = (
        resolve_location(listing_df.sparkSession, folder) for folder in (source, target)
    )
    archive = target.new_archive()

    def copy_file(key: str) -> Checksum:
        existing_checksum = _checksum_file(target / key)
        if existing_checksum != (None, None) and existing_checksum == _checksum_file(
            source / key
        ):
            return existing_checksum
        source_checksum = _write_atomically(
            target, key, _read_blocks(source / key), archive
        )
        if _checksum_file(target / key) != source_checksum:
            raise OSError(f"the copy of {source / key} differs from it")
        return source_checksum

    return materialize(_map_files(listing_df, copy_file))


def checksum_files(listing_df: DataFrame, root: PathLike) -> DataFrame:
    """Return the current size and SHA-256 of the listed files, or nulls for missing files."""
    root = resolve_location(listing_df.sparkSession, root)
    return _map_files(listing_df, lambda key: _checksum_file(root / key))


def mirror_files(
    listing_df: DataFrame,
    source: PathLike,
    target: PathLike,
    subfolders: Sequence[str] = ("",),
) -> DataFrame:
    """Archive any unlisted files in ``subfolders`` of ``target``, then copy the listed files."""
    spark = listing_df.sparkSession
    target = resolve_location(spark, target)
    target.make_folder()
    unlisted_df = list_files(spark, target, subfolders).join(
        listing_df, "object_key", "left_anti"
    )
    move_files(materialize(unlisted_df), target, target.new_archive())
    return copy_files(listing_df, source, target)


def move_files(listing_df: DataFrame, source: Location, target: Location) -> None:
    """Move the listed files from ``source`` to ``target``, preserving their keys."""

    def move_file(key: str) -> Checksum:
        if (source / key).exists():
            (source / key).move_to(target / key)
        return None, None

    _map_files(listing_df, move_file).write.format("noop").mode("append").save()


def replace_folder(spark: SparkSession, target: Location, staging: Location) -> None:
    """Replace ``target`` with a fully written staging folder, archiving its previous contents.

    Where folders cannot be renamed, executors move the files. The old ``SUCCESS_MARKER`` is moved
    out first and the new one moved in last, so that readers can detect a partially moved folder.
    """
    archive = target.new_archive()
    if not (staging / SUCCESS_MARKER).exists():
        (staging / SUCCESS_MARKER).create().close()
    if target.has_folders:
        target.replace_with(staging, archive)
        return
    if (target / SUCCESS_MARKER).exists():
        (target / SUCCESS_MARKER).move_to(archive / SUCCESS_MARKER)
    if target.exists():
        move_files(list_files(spark, target), target, archive)
    data_files_df = list_files(spark, staging).filter(
        col("object_key") != SUCCESS_MARKER
    )
    move_files(data_files_df, staging, target)
    (staging / SUCCESS_MARKER).move_to(target / SUCCESS_MARKER)


def _map_files(listing_df: DataFrame, action: Callable[[str], Checksum]) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = zip(*map(action, batch["object_key"].to_pylist()))
            batch_with_size = batch.append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            )
            yield batch_with_size.append_column(
                "sha256", pa.array(digests, pa.string())
            )

    return (
        repartition_by_size(listing_df)
        .select("object_key")
        .mapInArrow(process_partition, CHECKSUM_SCHEMA)
    )


def _write_atomically(
    root: Location, key: str, blocks: Iterable[bytes], archive: Location
) -> Checksum:
    """Write a file atomically via a staging path and return the checksum of the input bytes."""
    staging = root.new_draft()
    with staging.create() as sink:
        checksum = _compute_checksum(blocks, sink)
    (root / key).replace_with(staging, archive / key)
    return checksum


def _checksum_file(file: Location) -> Checksum:
    return _compute_checksum(_read_blocks(file)) if file.is_file() else (None, None)


def _read_blocks(file: Location) -> Iterator[bytes]:
    with file.open() as source:
        yield from iter(partial(source.read, min(_BLOCK_BYTES, source.size() + 1)), b"")


def _compute_checksum(
    blocks: Iterable[bytes], sink: pa.NativeFile | None = None
) -> Checksum:
    size, digest = 0, hashlib.sha256()
    for block in blocks:
        size += len(block)
        digest.update(block)
        if sink is not None:
            sink.write(block)
    return size, digest.hexdigest()
