"""Tests that the winnowing column expressions meet the algorithm's definition and guarantee."""

import random

import pytest
from pyspark.sql.functions import array_max, col

from havenmart.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    gram_hashes,
    jaccard_similarity,
)
from havenmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_query_plan,
    generate_words,
    text_of,
)


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 5), (8, 1), (2, 11)])
def test_selects_rightmost_minimum_hash_per_window(spark, gram, window):
    rng = random.Random(3)
    rows = [(size, text_of(rng.choices("ab", k=size))) for size in range(60)]
    text = col("text")
    columns = gram_hashes(text, gram), fingerprint(text, gram, window)
    for words, hashes, actual in (
        documents(spark, rows).select("text", *columns).collect()
    ):
        words = words.split()
        grams = [
            tuple(words[i : i + gram])
            for i in range(max(len(words) - gram + 1, bool(words)))
        ]
        assert (
            len(set(zip(grams, hashes, strict=True)))
            == len(set(grams))
            == len(set(hashes))
        )
        positions = range(len(hashes))
        starts = range(max(len(positions) - window + 1, bool(words)))
        windows = [positions[start : start + window] for start in starts]
        selected = {min(span, key=lambda pos: (hashes[pos], -pos)) for span in windows}
        assert list(map(tuple, actual)) == [
            (pos, hashes[pos]) for pos in sorted(selected)
        ]


def test_eleven_word_overlap_shares_a_hash_at_expected_offset(spark):
    rows = [
        (
            n,
            text_of(
                generate_words(n, n),
                generate_words(500 + n, 11),
                generate_words(900, 9),
            ),
            text_of(generate_words(500 + n, 11)),
        )
        for n in range(80)
    ]
    pairs = create_small_df(spark, rows, "shift int, a string, b string")
    for shift, a, b in pairs.select(
        "shift", *(fingerprint(col(c)) for c in "ab")
    ).collect():
        assert [(position + shift, value) in a for position, value in b] == [True]


def test_jaccard_similarity_reflects_text_overlap(spark):
    words = generate_words(1, 900)
    rows = [
        (text_of(words), ", ".join(words).upper()),
        (text_of(words), text_of(words[:600], generate_words(2, 300))),
        (text_of(words), text_of(generate_words(2, 900))),
        (None, "?"),
        (None, "word"),
    ]
    similarity = jaccard_similarity(fingerprint(col("a")), fingerprint(col("b")))
    pairs = create_small_df(spark, rows, "a string, b string")
    actual = [row[0] for row in pairs.select(similarity).collect()]
    assert actual == [1.0, pytest.approx(0.5, abs=0.07), 0.0, 1.0, 0.0]


def test_fully_fingerprints_edge_case_and_long_documents_without_python_udfs(
    spark, capsys
):
    long_doc = (1, text_of(generate_words(1, 200_000)))
    result = fingerprint_documents(documents(spark, [*EDGE_CASE_DOCUMENTS, long_doc]))
    rows = result.select("doc_id", array_max("fingerprint.position")).collect()
    max_positions = dict(rows)
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS) + 1 and max_positions[1] >= 200_000 - 11
    )
    assert [max_positions[doc_id] for doc_id in (901, 902, 903, 904, 905)] == [
        None
    ] * 4 + [0]
    assert "Python" not in get_query_plan(result, capsys)
    assert fingerprint_documents(documents(spark, [])).collect() == []
