"""Tests for reading WARC archives in bounded memory, using synthetic valid and corrupt records."""

import gzip
import random

import pytest

from havenmart.llm.warc import read_archives
from havenmart.sources.files import list_files

BLOCK_TOO_LARGE_ERROR = "the block is too large for a row"


def record(block, content_length=None):
    return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        content_length or len(block),
        block,
    )


def write_and_read_warc(spark, directory, content):
    (directory / "crawl.warc").write_bytes(content)
    rows = read_archives(
        list_files(spark, directory), directory, max_block_bytes=100
    ).collect()
    return [
        (row.head and int(row.head.split()[-1]), row.block, row.problem) for row in rows
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_reports_oversized_blocks_and_reads_subsequent_records(spark, tmp_path, pack):
    large_block = random.Random(1).randbytes(3 << 20) + record(b"no record of its own")
    blocks = [b"a" * 100, large_block, b"b" * 101, b"", b"last"]
    assert write_and_read_warc(
        spark, tmp_path, b"".join(pack(record(block)) for block in blocks)
    ) == [
        (100, b"a" * 100, None),
        (len(large_block), None, BLOCK_TOO_LARGE_ERROR),
        (101, None, BLOCK_TOO_LARGE_ERROR),
        (0, b"", None),
        (4, b"last", None),
    ]


def test_reports_content_length_past_eof_as_corrupt(spark, tmp_path):
    content = record(b"first") + record(b"damaged", 10**30) + record(b"swallowed")
    assert write_and_read_warc(spark, tmp_path, content) == [
        (5, b"first", None),
        (10**30, None, BLOCK_TOO_LARGE_ERROR),
        (None, None, "the file ends inside a record"),
    ]
