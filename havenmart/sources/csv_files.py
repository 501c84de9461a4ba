"""Read raw CSV files as string columns, mapping each file's fields by its own header.

Spark's CSV source applies one column order to all files, rewrites line breaks inside quotes and
cannot split a file that has any. Here Spark splits the files into record-aligned byte ranges and
Arrow's CSV reader parses each range, so even a single huge file is read in parallel.

Computing the splits requires a first pass over large files only, as in Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics" (2019): each block is scanned as if it began
outside quotes and as if it began inside, and a window over the blocks resolves the actual state.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from havenmart.sources.files import repartition_by_size, estimate_task_count
from havenmart.sources.locations import Location, PathLike, resolve_location

ENCODING = "iso-8859-1"
# Tokens that are parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")
BLOCK_BYTES = 16 << 20
# An unterminated quote turns the rest of a file into one record, so cap the record size to load.
MAX_RECORD_BYTES = 128 << 20

# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_QUOTE_PATTERN = rb'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE_PATTERN)
_FIRST_RECORD_RE = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTE_PATTERN)
_COMPLETE_RECORDS_RE = re.compile(rb'(?:(?:[^"\r\n]++|%s)*+[\r\n])*+' % _QUOTE_PATTERN)

_SCAN_SCHEMA = (
    "object_key string, size_bytes bigint, block bigint, start_if_closed bigint, "
    "start_if_open bigint, opens_if_closed bigint, opens_if_open bigint"
)

# (valid records as arrays by column name, valid record count, raw text of malformed records)
_ParsedChunk = tuple[dict[str, pa.Array], int, list[str]]


def read_csv_headers(listing_df: DataFrame, root: PathLike) -> DataFrame:
    """Return ``source_key`` and ``header`` (the list of column names) for each listed file."""
    root = resolve_location(listing_df.sparkSession, root)

    def read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [
                _read_header(root / key) for key in batch["source_key"].to_pylist()
            ]
            yield batch.append_column(
                "header", pa.array(headers, pa.list_(pa.string()))
            )

    keys_df = repartition_by_size(listing_df).select(
        col("object_key").alias("source_key")
    )
    return keys_df.mapInArrow(read_headers, "source_key string, header array<string>")


def read_csv_records(
    listing_df: DataFrame,
    root: PathLike,
    columns: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
    runaway_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the listed files into one row per record, with raw string values or null if missing.

    Each row has ``source_key``, the requested ``columns`` (null where a file lacks one) and the
    file's remaining fields in the ``other_columns`` map. A record whose field count differs from
    its header's has only ``source_key`` and its raw text in ``malformed_record``. For a record
    larger than ``runaway_bytes``, that column reports the byte range instead, to bound memory use.
    """
    spark = listing_df.sparkSession
    root = resolve_location(spark, root)
    non_empty_df = listing_df.filter("size_bytes > 0")
    num_files, num_blocks, total_bytes = non_empty_df.selectExpr(
        "count(*)", f"sum(ceil(size_bytes / {block_bytes}))", "sum(size_bytes)"
    ).first()
    is_large = col("size_bytes") > block_bytes
    ranges_df = non_empty_df.filter(~is_large).selectExpr(
        "object_key", "0L AS start", "bigint(NULL) AS stop"
    )
    num_tasks = estimate_task_count(spark, num_blocks or 0, total_bytes or 0)
    if num_files and num_blocks > num_files:
        ranges_df = ranges_df.unionByName(
            _compute_file_splits(
                non_empty_df.filter(is_large), root, block_bytes, num_tasks
            )
        )
    columns_ddl = "".join(f"`{name}` string, " for name in columns)
    schema = f"source_key string, {columns_ddl}other_columns map<string,string>, malformed_record string"
    read_partition = partial(
        _read_ranges, root, columns, max(runaway_bytes, block_bytes)
    )
    return ranges_df.repartition(num_tasks).mapInArrow(read_partition, schema)


def _compute_file_splits(
    files_df: DataFrame, root: Location, block_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files into record-aligned ranges of about ``block_bytes``; the last has a null stop."""
    offsets_expr = f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS block"
    blocks_df = files_df.selectExpr(
        "object_key", "size_bytes", offsets_expr
    ).repartition(num_tasks)
    scans_df = blocks_df.mapInArrow(
        partial(_scan_blocks, root, block_bytes), _SCAN_SCHEMA
    )

    # A block that ends in the same quote state regardless of its initial state is a sync point.
    # Each later block preserves or toggles the state, so a block starts inside quotes if the number
    # of toggles since the last sync point is odd.
    file_window = Window.partitionBy("object_key").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = coalesce(F.sum("opens_if_closed").over(preceding_window), lit(0))
    is_sync_point = col("opens_if_closed") == col("opens_if_open")
    flips_at_sync = coalesce(
        F.max(when(is_sync_point, col("flips"))).over(preceding_window), lit(0)
    )
    starts_in_quotes = (col("flips") - flips_at_sync) % 2 == 1
    start = when(starts_in_quotes, col("start_if_open")).otherwise(
        col("start_if_closed")
    )
    return (
        scans_df.withColumn("flips", flip_count)
        .withColumn("start", start)
        .filter("start IS NOT NULL")
        .select("object_key", "start", lead("start").over(file_window).alias("stop"))
    )


def _scan_blocks(
    root: Location, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's first record offset and final quote state, for both initial states.

    A block's scan covers the lines that start within it.
    """
    for block in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader((root / block["object_key"]).open()) as source:
            start = _find_line_start(source, block["block"])
            stop = _find_line_start(
                source, min(block["block"] + block_bytes, block["size_bytes"])
            )
            source.seek(start)
            lines = source.read(stop - start)
        quote_prefixed = b'"' + lines
        first_record = _FIRST_RECORD_RE.match(quote_prefixed)
        scan = block | {
            "start_if_closed": start,
            "start_if_open": start + first_record.end() - 1 if first_record else None,
            "opens_if_closed": int(not _BALANCED_QUOTES_RE.fullmatch(lines)),
            "opens_if_open": int(not _BALANCED_QUOTES_RE.fullmatch(quote_prefixed)),
        }
        field_types = dict.fromkeys(scan, pa.int64()) | {"object_key": pa.string()}
        yield pa.RecordBatch.from_pylist([scan], pa.schema(field_types))


def _find_line_start(source: io.BufferedReader, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or of EOF."""
    if offset == 0:
        return 0
    source.seek(offset - 1)
    return offset - 1 + len(source.readline())


def _read_header(file: Location) -> list[str]:
    """Return the fields of the file's first non-blank line, with no limit on field size."""
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(file.open(), ENCODING, newline="") as lines:
        return next(filter(None, csv.reader(lines)), [])


def _read_ranges(
    root: Location,
    columns: Sequence[str],
    max_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    field_types = dict.fromkeys(
        ["source_key", *columns, "other_columns", "malformed_record"], pa.string()
    )
    schema = pa.schema(
        field_types | {"other_columns": pa.map_(pa.string(), pa.string())}
    )

    def build_batch(
        key: str, num_rows: int, data: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        data = data | {"source_key": pa.repeat(key, num_rows)}
        arrays = [
            data[f.name] if f.name in data else pa.nulls(num_rows, f.type)
            for f in schema
        ]
        return pa.record_batch(arrays, schema)

    for key, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        for fields, num_rows, malformed in _parse_range_in_chunks(
            root / key, start, stop, max_bytes
        ):
            if num_rows:
                selected = {
                    name: fields.pop(name) for name in columns if name in fields
                }
                yield build_batch(
                    key,
                    num_rows,
                    selected | {"other_columns": _to_map_array(fields, num_rows)},
                )
            if malformed:
                yield build_batch(
                    key, len(malformed), {"malformed_record": pa.array(malformed)}
                )


def _parse_range_in_chunks(
    file: Location, start: int, stop: int | None, max_bytes: int
) -> Iterator[_ParsedChunk]:
    """Parse a range in chunks of up to ``max_bytes``. Only its last record can exceed that size."""
    header = _read_header(file)
    with file.open() as source:
        stop = source.size() if stop is None else stop
        while start < stop:
            data = source.read_at(min(stop - start, max_bytes), start)
            if start + len(data) < stop:
                data = data[: _COMPLETE_RECORDS_RE.match(data).end()]
            if not data:
                yield {}, 0, [f"a runaway record from byte {start} to byte {stop}"]
                return
            has_header = _has_only_blank_lines(source, start)
            yield _parse_chunk(data.decode(ENCODING).encode(), header, has_header)
            start += len(data)


def _parse_chunk(data: bytes, header: list[str], has_header: bool) -> _ParsedChunk:
    if not header or not data:
        return {}, 0, []
    malformed: list[str] = []

    def handle_invalid_row(row: pyarrow.csv.InvalidRow) -> str:
        malformed.append(row.text)
        return "skip"

    table = pyarrow.csv.read_csv(
        pa.BufferReader(data),
        pyarrow.csv.ReadOptions(
            column_names=header, use_threads=False, block_size=len(data) + 1
        ),
        pyarrow.csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        pyarrow.csv.ConvertOptions(
            column_types=dict.fromkeys(header, pa.string()),
            null_values=NULL_TOKENS,
            strings_can_be_null=True,
        ),
    ).slice(int(has_header))
    fields = {
        name: table.column(header.index(name)).combine_chunks() for name in header
    }
    return fields, table.num_rows, malformed


def _has_only_blank_lines(source: pa.NativeFile, stop: int) -> bool:
    step = io.DEFAULT_BUFFER_SIZE
    chunks = (
        source.read_at(min(step, stop - offset), offset)
        for offset in range(0, stop, step)
    )
    return not any(chunk.strip(b"\r\n") for chunk in chunks)


def _to_map_array(fields: dict[str, pa.Array], num_rows: int) -> pa.MapArray:
    """Convert equal-length columns into one map of column name to value per row."""
    row_idx, col_idx = np.divmod(np.arange(num_rows * len(fields)), max(1, len(fields)))
    names = pa.array(list(fields), pa.string()).take(col_idx)
    values = pa.chunked_array(fields.values(), pa.string()).combine_chunks()
    offsets = np.arange(num_rows + 1) * len(fields)
    return pa.MapArray.from_arrays(
        offsets, names, values.take(col_idx * num_rows + row_idx)
    )
