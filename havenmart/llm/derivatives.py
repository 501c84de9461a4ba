"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    substr,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from havenmart.llm.warc import (
    digest,
    field,
    parse_header_fields,
    build_header,
    record_id,
    write_archives,
)
from havenmart.llm.web_pages import parse_response
from havenmart.llm.words import map_slices
from havenmart.sources.locations import PathLike

_PAGE_TYPE = pa.struct(
    {
        "http_head": pa.string(),
        "payload_offset": pa.int32(),
        "problem": pa.string(),
        "text": pa.string(),
        "title": pa.string(),
        "metas": pa.list_(pa.struct(dict.fromkeys(("name", "content"), pa.string()))),
        "links": pa.list_(
            pa.struct(dict.fromkeys(("element", "url", "text"), pa.string()))
        ),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from each (head, block) response row.

    Both reference the response in ``WARC-Refers-To`` and copy its URI, date and digests. The
    metadata record references the conversion in ``WARC-Concurrent-To``. Its JSON contains all WARC
    and HTTP headers, whether the declared SHA-1 digests are valid, and the page's title, meta tags
    and links. Returns ``warc_type``, ``head`` and ``block`` in a single scan with no shuffle.

    Content that cannot be read as text, such as an image or a null block, produces no conversion
    record; an empty page produces an empty one. Missing digests are computed, and the reference is
    omitted if the response has no id. Duplicate responses produce duplicate records. Other record
    types, rows with a null ``head`` and extra columns are ignored.
    """
    responses = _parse_responses(records.select("head", "block"))
    blocks = responses.withColumns(
        {
            "metadata": _build_metadata_json().cast("binary"),
            "conversion": col("page.text").cast("binary"),
        }
    )

    def derive_id(warc_type: str) -> Column:
        source_columns = map(col, ("source_id", "uri", "date", "block_digest"))
        return record_id(lit(warc_type), *source_columns)

    def build_record(
        warc_type: str, content_type: str, **extra_headers: Column
    ) -> Column:
        headers = {
            "WARC-Type": lit(warc_type),
            "WARC-Record-ID": derive_id(warc_type),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("uri"),
            "WARC-Refers-To": col("source_id"),
            **extra_headers,
            "WARC-Source-Block-Digest": coalesce("stated_block", "block_digest"),
            "WARC-Source-Payload-Digest": coalesce("stated_payload", "payload_digest"),
            "Content-Type": lit(content_type),
        }
        block = col(warc_type)
        columns = {
            "warc_type": lit(warc_type),
            "head": build_header(headers, block),
            "block": block,
        }
        return _named_struct(columns)

    concurrent_to = {
        "WARC-Concurrent-To": when(
            col("conversion").isNotNull(), derive_id("conversion")
        )
    }
    derived_records = array(
        build_record("metadata", "application/json", **concurrent_to),
        build_record("conversion", "text/plain; charset=utf-8"),
    )
    return blocks.select(inline(derived_records)).where("block IS NOT NULL")


def write_derivatives(records: DataFrame, output_dir: PathLike) -> DataFrame:
    """Write the derived records as ``.wat.gz`` and ``.wet.gz`` files and return the file listing."""
    suffix = when(col("warc_type") == "metadata", "warc.wat.gz").otherwise(
        "warc.wet.gz"
    )
    return write_archives(derive_records(records), output_dir, suffix)


def describe_derivatives(records: DataFrame) -> DataFrame:
    """Extract derived records' references and digests as columns, and the block as ``content``."""
    column_to_header = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "warc_date": "WARC-Date",
        "source_block_digest": "WARC-Source-Block-Digest",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    columns = [
        field(col("head"), header).alias(column)
        for column, header in column_to_header.items()
    ]
    return records.select(*columns, col("block").cast("string").alias("content"))


def _parse_responses(records: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_blocks(blocks: pa.Array) -> pa.Array:
        return map_slices(_parse_pages, blocks)

    head = col("head")
    block = coalesce("block", lit(b""))
    responses = records.where(lower(field(head, "WARC-Type")) == "response")
    return responses.withColumn("page", parse_blocks("block")).select(
        "head",
        "page",
        field(head, "WARC-Record-ID").alias("source_id"),
        field(head, "WARC-Target-URI").alias("uri"),
        field(head, "WARC-Date").alias("date"),
        field(head, "WARC-Block-Digest").alias("stated_block"),
        field(head, "WARC-Payload-Digest").alias("stated_payload"),
        digest(block).alias("block_digest"),
        digest(substr(block, col("page.payload_offset") + 1)).alias("payload_digest"),
        (length(block) - col("page.payload_offset")).alias("payload_length"),
    )


def _parse_pages(blocks: pa.Array) -> pa.Array:
    return pa.array(
        [tuple(parse_response(block or b"")) for block in blocks.to_pylist()],
        _PAGE_TYPE,
    )


def _build_metadata_json() -> Column:
    def digest_matches(declared_col: str, computed_col: str) -> Column:
        is_base32_sha1 = col(declared_col).rlike("(?i)^sha1:[A-Z2-7]{32}$")
        return when(is_base32_sha1, upper(declared_col) == upper(computed_col))

    http_head = col("page.http_head")
    response_metadata = {
        "Status": regexp_extract(http_head, r"^\S+ +(\d{3})", 1).try_cast("int"),
        "Headers": parse_header_fields(http_head),
        "Entity-Length": col("payload_length"),
        "Entity-Digest": col("payload_digest"),
    }
    html_metadata = {
        name.title(): col("page")[name] for name in ("title", "metas", "links")
    }
    envelope = {
        "WARC-Header-Metadata": parse_header_fields(col("head")),
        "Block-Digest-Holds": digest_matches("stated_block", "block_digest"),
        "Payload-Digest-Holds": digest_matches("stated_payload", "payload_digest"),
        "Problem": col("page.problem"),
        "HTTP-Response-Metadata": _named_struct(response_metadata),
        "HTML-Metadata": _named_struct(html_metadata),
    }
    return to_json(_named_struct(envelope), {"ignoreNullFields": "true"})


def _named_struct(columns: dict[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))
