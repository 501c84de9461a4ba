"""Tests for WARC files and their WAT/WET derivatives, using synthetic valid and corrupt data."""

import base64
import gzip
import hashlib
import html
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from havenmart.llm.derivatives import (
    derive_records,
    describe_derivatives,
    write_derivatives,
)
from havenmart.llm.warc import read_archives, write_archives
from havenmart.llm.web_pages import parse_html, parse_response
from havenmart.runtime import create_small_df
from havenmart.sources.files import list_files
from tests.llm.corpus import count_rows, with_conflicting_columns
from tests.support import write_files

PAGE = (
    '<!DOCTYPE html><title>A &amp; B</title><meta name="robots" content="all"><!-- <p>no -->'
    '<script>x = "</p>"</script><h1>Caf<b>é</b></h1>1 < 2\n and<br><A title="a>b" '
    "HREF='/x?a=1&copy=2&amp;b'>the <i>link</i></a>."
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(name, block, *extra_headers, warc_type="response"):
    headers = [
        f"WARC-Type: {warc_type}",
        f"warc-record-id: <urn:{name}>",
        "WARC-Date: 2021-07-01",
    ]
    uri_header = f"WARC-Target-URI: https://site.example/{name}"
    length_header = f"Content-Length: {len(block or b'')}"
    return (
        "\r\n".join(["WARC/1.0", *headers, uri_header, *extra_headers, length_header]),
        block,
    )


def build_warc_record(head, block):
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "head string, block binary")
    )


def test_parse_html_extracts_text_title_meta_tags_and_links():
    assert parse_html(PAGE) == (
        "Café\n1 < 2 and\nthe link.",
        "A & B",
        [("robots", "all")],
        [("a", "/x?a=1&copy=2&b", "the link")],
    )


@pytest.mark.parametrize("opening", ["<script>", "<!--", '<a b="', "<a "])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_html("before" + opening * 100_000)[0] == "before"


@given(
    st.lists(
        st.sampled_from(
            "& &amp; &lt; &quot; &#39; &# amp; lt; copy ; x 0000 65".split()
        )
    )
)
def test_character_reference_decoding_matches_html_unescape(fragments):
    text = "".join(fragments)
    assert parse_html(text)[0] == " ".join(html.unescape(text).split())


def test_decodes_very_long_numeric_character_references():
    oversized, padded = f"&#{'9' * 5_000};", f"&#{'0' * 5_000}65;"
    text, _, _, links = parse_html(f'<a href="/{padded}">{oversized}{padded}</a>')
    assert text == "\N{REPLACEMENT CHARACTER}A" and links == [("a", "/A", text)]


def test_decodes_transfer_encoding_content_encoding_and_charset():
    compressed = gzip.compress("<p>señor".encode("iso-8859-1"))
    chunks = compressed[:9], compressed[9:], b""
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    latin1_header = "Content-Type: text/html; charset=latin1"
    assert parse_response(http(chunked_body, *headers, latin1_header)).text == "señor"
    assert parse_response(http(b'<meta charset="no-such">ok')).text == "ok"
    assert parse_response(http(compressed[:-9], headers[1])).problem


def test_written_derivatives_reference_their_source_responses(spark, tmp_path):
    body = PAGE.encode()
    block = http(body, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b")
    digests = [
        f"WARC-Block-Digest: {sha1(block)}",
        f"WARC-Payload-Digest: {sha1(b'other')}",
    ]
    crawl = [
        record("page", block, *digests, "X-Own: kept"),
        record("image", http(b"\x89PNG", "Content-Type: image/png")),
        record("long", http(b"<p>word" * 100_000)),
        *[record("empty", http(b""))] * 2,
        record("null", None),
        record("request", b"GET /", warc_type="request"),
        (None, b"no head"),
    ]
    listing = write_derivatives(records(spark, crawl), tmp_path / "out")
    assert {row.object_key[-7:] for row in listing.collect()} == {".wat.gz", ".wet.gz"}
    derived = describe_derivatives(read_archives(listing, tmp_path / "out"))
    assert count_rows(derived, "refers_to") == {
        ("<urn:page>",): 2,
        ("<urn:image>",): 1,
        ("<urn:long>",): 2,
        ("<urn:empty>",): 4,
        ("<urn:null>",): 1,
    }
    rows_by_key = {
        (row.refers_to[5:-1], row.warc_type): row for row in derived.collect()
    }
    assert len({row.record_id for row in rows_by_key.values()}) == len(rows_by_key)
    assert all(
        row.block_digest == sha1(row.content.encode()) for row in rows_by_key.values()
    )
    text = rows_by_key["page", "conversion"]
    metadata = rows_by_key["page", "metadata"]
    assert (
        text.content == parse_html(PAGE)[0]
        and text.target_uri == "https://site.example/page"
    )
    assert (text.source_block_digest, text.source_payload_digest) == (
        sha1(block),
        sha1(b"other"),
    )
    assert metadata.concurrent_to == text.record_id
    envelope = json.loads(metadata.content)
    assert {"name": "X-Own", "value": "kept"} in envelope["WARC-Header-Metadata"]
    assert envelope["Block-Digest-Holds"] and not envelope["Payload-Digest-Holds"]
    response = envelope["HTTP-Response-Metadata"]
    assert [header["value"] for header in response["Headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert (response["Status"], response["Entity-Digest"]) == (200, sha1(body))
    assert rows_by_key["image", "metadata"].concurrent_to is None
    assert rows_by_key["image", "metadata"].source_payload_digest == sha1(b"\x89PNG")
    assert rows_by_key["long", "conversion"].content.count("word") == 100_000


def test_records_round_trip_with_file_rollover(spark, tmp_path):
    rows = [
        record(n, random.Random(n).randbytes(n * 9) + b"\r\n\r\nWARC/1.0")
        for n in range(60)
    ]
    write_archives(records(spark, rows).coalesce(1), tmp_path / "out", file_bytes=4_000)
    listing = list_files(spark, tmp_path / "out")
    actual = read_archives(listing, tmp_path / "out").select("head", "block").collect()
    assert listing.count() > 3 and sorted(map(tuple, actual)) == sorted(rows)


def test_corrupt_files_return_valid_records_and_an_error_row(spark, tmp_path):
    valid_record = build_warc_record(*record("a", b"content"))
    files = {
        "plain.warc": valid_record * 2,
        "cut.warc": valid_record + valid_record[:-8],
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:40],
        "other.txt": b"not an archive",
        "empty.warc": b"",
    }
    result = read_archives(list_files(spark, write_files(tmp_path, files)), tmp_path)
    assert count_rows(
        result.selectExpr("object_key", "problem IS NULL AS good"), "*"
    ) == {
        ("plain.warc", True): 2,
        **{
            (key, is_valid): 1
            for key in ("cut.warc", "cut.warc.gz")
            for is_valid in (True, False)
        },
        ("other.txt", False): 1,
    }


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    assert derive_records(records(spark, [])).collect() == []
    listing = write_derivatives(records(spark, []), tmp_path / "out")
    assert read_archives(listing, tmp_path / "out").collect() == []


def test_skips_null_headers_and_writes_null_blocks_as_empty(spark, tmp_path):
    rows = [record("null", None), (None, b"no head"), (None, None)]
    listing = write_archives(records(spark, rows), tmp_path / "out")
    actual = (
        read_archives(listing, tmp_path / "out")
        .select("head", "block", "problem")
        .collect()
    )
    assert actual == [(rows[0][0], b"", None)]
