"""Read and write WARC (ISO 28500) files as DataFrames of records.

Each record has a ``head`` (the version line and header fields, as text) and a binary ``block``.
Headers are parsed and built with column expressions; Python tasks only do framing and compression.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring,
    translate,
    zip_with,
)

from havenmart.llm.frames import bind_once, session_setting
from havenmart.runtime import materialize, generate_unique_id
from havenmart.sources.files import LISTING_SCHEMA, repartition_by_size
from havenmart.sources.locations import Location, PathLike, resolve_location

WARC_VERSION = "WARC/1.1"
TARGET_FILE_BYTES = 128 << 20
MAX_BLOCK_BYTES = 512 << 20

_READ_SCHEMA = "object_key string, head string, block binary, problem string"
_READ_TYPES = (pa.string(), pa.string(), pa.binary(), pa.string())
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# zlib copies any unused input at the end of a gzip member, so feed it small chunks.
_CHUNK_BYTES = 16 << 10
_MAX_HEAD_BYTES = 4 << 20
_HEADER_PATTERN = re.compile(rb"[\r\n]*+((?:(?!\r\n)[^\n]++\n)*+)(\r?\n)?")
_CONTENT_LENGTH_PATTERN = re.compile(rb"\n(?i:content-length):[ \t]*(\d+)")
_BLANK_LINE = b"\r\n\r\n"
_BLOCK_TOO_LARGE_MESSAGE = "the block is too large for a row"
# The base32 alphabets used by Spark and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# A field value includes continuation lines, which start with a space or tab.
_FIELD_VALUE_PATTERN = r"[ \t]*+([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)"


def field(header: Column, name: str) -> Column:
    """Return a WARC or HTTP header field's first value, ignoring case; null if missing or empty."""
    value = regexp_extract(
        header, rf"\n(?i){re.escape(name)}:{_FIELD_VALUE_PATTERN}", 1
    )
    return get(array_remove(array(value), ""), 0)


def parse_header_fields(header: Column) -> Column:
    """Return all (name, value) fields of a WARC or HTTP header in order, including duplicates."""
    pattern = lit(rf"\n([^\s:]++):{_FIELD_VALUE_PATTERN}")
    names, values = (regexp_extract_all(header, pattern, group) for group in (1, 2))
    return zip_with(
        names, values, lambda n, v: struct(n.alias("name"), v.alias("value"))
    )


def digest(content: Column) -> Column:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""

    def to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return concat(lit("sha1:"), translate(digits, _SPARK_DIGITS, _BASE32_DIGITS))

    return bind_once(sha1(content), to_base32)


def record_id(*parts: Column) -> Column:
    """Return a name-based UUID, so that a retried task generates the same record ids."""
    hex_digest = md5(concat_ws(" ", *parts))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build the header for ``block``: the non-null fields, followed by its digest and length.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    length = F.length(block).cast("string")
    computed_fields = {"WARC-Block-Digest": digest(block), "Content-Length": length}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, r"[\r\n]\s*", " "))
        for name, value in {**fields, **computed_fields}.items()
    ]
    return concat_ws("\r\n", lit(WARC_VERSION), *lines)


def write_archives(
    records: DataFrame,
    folder: PathLike,
    suffix: Column | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Eagerly append ``records`` to ``folder`` in files of about ``file_bytes``; return the listing.

    Each record is a separate gzip member, and records are split into files by ``suffix``
    (``warc.gz`` by default). Tasks write to a staging directory and only the output of successful
    tasks is committed, so a lost executor leaves no partial or duplicate records in ``folder``.
    Rows with a null ``head``, as read from a corrupt file, are skipped. A null ``block`` is written
    as empty.
    """
    folder = resolve_location(records.sparkSession, folder)
    folder.make_folder()
    staging_dir = folder.new_draft()
    suffix = lit("warc.gz") if suffix is None else suffix
    output_df = records.select(
        suffix.alias("suffix"), col("head").cast("binary"), "block"
    )
    write_partition = partial(
        _write_staging_files, staging_dir, file_bytes, compression_level
    )
    # Cap the Arrow batch size: full pages make large batches, and every upstream Python operator
    # holds one in memory too.
    with session_setting(records.sparkSession, _ARROW_BATCH_BYTES_CONF, _BATCH_BYTES):
        staged_files = materialize(
            output_df.mapInArrow(write_partition, LISTING_SCHEMA)
        )

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                if not (folder / key).exists():
                    (staging_dir / key).move_to(folder / key)
            yield batch

    return materialize(staged_files.mapInArrow(commit_files, LISTING_SCHEMA))


def read_archives(
    listing: DataFrame, folder: PathLike, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Read records from the listed plain or gzipped files, streaming one file at a time.

    A corrupt file yields the records before the corruption, then one row with ``problem`` set.
    A block larger than ``max_block_bytes`` (e.g. a video, or due to a corrupt length) is never
    loaded into memory: its row has ``head`` and ``problem`` set, and reading resumes after it.
    """
    read_partition = partial(
        _read_files, resolve_location(listing.sparkSession, folder), max_block_bytes
    )
    return repartition_by_size(listing).mapInArrow(read_partition, _READ_SCHEMA)


def _write_staging_files(
    staging_dir: Location,
    file_bytes: int,
    compression_level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_sizes, open_files = {}, {}
    with ExitStack() as stack:
        for batch in batches:
            for suffix, header, block in zip(
                *(c.to_numpy(False) for c in batch.columns)
            ):
                if header is None:
                    continue
                if suffix not in open_files:
                    key = f"{generate_unique_id()}.{suffix}"
                    sink = pa.BufferedOutputStream(
                        (staging_dir / key).create(), _BUFFER_BYTES
                    )
                    open_files[suffix] = key, stack.enter_context(sink)
                key, sink = open_files[suffix]
                member = gzip.compress(
                    _BLANK_LINE.join([header, block or b"", b""]),
                    compression_level,
                    mtime=0,
                )
                file_sizes[key] = file_sizes.get(key, 0) + sink.write(member)
                if file_sizes[key] >= file_bytes:
                    open_files.pop(suffix)[1].close()
    if file_sizes:
        yield pa.record_batch(
            {"object_key": list(file_sizes), "size_bytes": list(file_sizes.values())}
        )


def _read_files(
    folder: Location, max_block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*rows), _READ_TYPES)
        ]
        return pa.record_batch(columns, ["object_key", "head", "block", "problem"])

    rows, buffered_bytes = [], 0
    for key in (key for batch in batches for key in batch["object_key"].to_pylist()):
        with (folder / key).open() as source:
            chunks = iter(partial(source.read, _BUFFER_BYTES), b"")
            is_gzip = source.read(2) == b"\x1f\x8b"
            source.seek(0)
            content = _decompress_gzip_members(chunks) if is_gzip else chunks
            try:
                for header, block in _parse_records(content, max_block_bytes):
                    rows.append(
                        (
                            key,
                            header,
                            block,
                            _BLOCK_TOO_LARGE_MESSAGE if block is None else None,
                        )
                    )
                    buffered_bytes += len(header) + len(block or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            except (EOFError, ValueError, zlib.error) as error:
                rows.append((key, None, None, str(error)))
    if rows:
        yield to_record_batch(rows)


def _decompress_gzip_members(buffers: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for buffer in buffers:
        for start in range(0, len(buffer), _CHUNK_BYTES):
            chunk = buffer[start : start + _CHUNK_BYTES]
            while chunk:
                decompressor = decompressor or zlib.decompressobj(zlib.MAX_WBITS | 16)
                yield decompressor.decompress(chunk)
                chunk = decompressor.unused_data
                decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError("the file ends inside a gzip member")


def _parse_records(
    chunks: Iterable[bytes], max_block_bytes: int
) -> Iterator[tuple[str, bytes | None]]:
    buffer, bytes_to_skip = bytearray(), 0
    for chunk in chunks:
        buffer += chunk[bytes_to_skip:]
        bytes_to_skip = max(bytes_to_skip - len(chunk), 0)
        while (match := _HEADER_PATTERN.match(buffer))[2]:
            header = match[1].rstrip(b"\r\n")
            length_match = _CONTENT_LENGTH_PATTERN.search(match[1])
            if not (header.startswith(b"WARC/") and length_match):
                raise ValueError("a record lacks its version or its length")
            end = match.end() + int(length_match[1])
            within_limit = end - match.end() <= max_block_bytes
            if within_limit and end > len(buffer):
                break
            yield header.decode(errors="replace"), (
                bytes(buffer[match.end() : end]) if within_limit else None
            )
            bytes_to_skip = max(end - len(buffer), 0)
            del buffer[:end]
        if not match[2] and len(buffer) > _MAX_HEAD_BYTES:
            raise ValueError("a head does not end")
    if bytes_to_skip or buffer.strip(b"\r\n"):
        raise EOFError("the file ends inside a record")
