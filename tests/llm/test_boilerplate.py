"""Tests for boilerplate removal by per-host line frequency, against a pure-Python reference."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from havenmart.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, count_rows, documents, get_query_plan


def reference_remove_boilerplate(rows, ratio, min_pages):
    def trim(line):
        return line.strip(" \t\r")

    page_counts = Counter(host for *_, host in rows)
    line_counts = Counter(
        (h, line) for _, t, h in rows for line in set(map(trim, (t or "").split("\n")))
    )

    def is_kept(host, line):
        count = line_counts[host, trim(line)]
        return not trim(line) or count < min_pages or count / page_counts[host] <= ratio

    return Counter(
        (
            doc_id,
            text
            and "\n".join(line for line in text.split("\n") if is_kept(host, line)),
            host,
        )
        for doc_id, text, host in rows
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_drops_lines_by_per_host_frequency(spark, capsys, broadcast_rows):
    rng = random.Random(2)
    line_pool = [
        "",
        " Home\r",
        "Home",
        "home",
        *(f"line {number}" for number in range(40)),
    ]
    hosts = ["big"] * 6 + ["small", "other", None]
    rows = [
        (n, "\n".join(rng.choices(line_pool, range(44, 0, -1), k=9)), rng.choice(hosts))
        for n in range(150)
    ]
    rows += [(*row, "big") for row in EDGE_CASE_DOCUMENTS]
    rows += [
        (n, "\n".join(map(str, range(20_000 + n))), "long") for n in range(200, 204)
    ]
    docs = documents(spark, rows, ", source string")
    result = drop_boilerplate(
        docs, ratio=0.2, min_pages=3, broadcast_rows=broadcast_rows
    )
    assert result.columns == docs.columns
    expected = reference_remove_boilerplate(rows, 0.2, 3)
    assert count_rows(result, "doc_id", "text", "source") == expected != Counter(rows)
    assert "Python" not in get_query_plan(result, capsys)


def test_keeps_line_at_ratio_threshold_with_hosts_extracted_from_urls(spark):
    rows = [
        (n, "half\nall" if n % 2 else "all", f"http://Site.example/{n}")
        for n in range(10)
    ]
    pages = documents(spark, [*rows, (10, "all", "no url")], ", url string")
    cleaned = drop_boilerplate(
        pages.withColumn("site", extract_host(col("url"))), "site", ratio=0.5
    )
    assert count_rows(cleaned, "site", "text") == {
        ("site.example", "half"): 5,
        ("site.example", ""): 5,
        (None, "all"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [], ", source string")).collect() == []
