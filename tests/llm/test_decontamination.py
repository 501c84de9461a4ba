"""Tests for winnowing-based decontamination, against a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from havenmart.llm.decontamination import drop_contaminated, find_contamination
from havenmart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    generate_words,
    text_of,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_find_contamination(text, items):
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), 13)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hits.update(range(start, start + width))
                matched_ids.add(item_id)
    contaminated = bool(hits) and 20 * len(hits) >= len(words)
    return (
        len(words),
        len(hits),
        tuple(sorted(hits)),
        tuple(sorted(matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_matches_brute_force_ngram_search(spark, broadcast_rows):
    rng = random.Random(4)
    texts = [generate_words(size, size) for size in [*range(1, 16), 40]]
    texts += [rng.choices("ab", k=size) for size in (7, 11, 13, 25)] + [["c"] * 30]
    items = [
        *enumerate(map(text_of, texts)),
        (None, "without ANY id"),
        (50, None),
        (51, "?"),
    ]
    rows = [(0, text_of(generate_words(99, 20_000), texts[15])), *EDGE_CASE_DOCUMENTS]
    for doc_id in range(1, 150):
        sampled = rng.sample(texts, 3)
        excerpts = [
            text[rng.randint(0, 1) :][: rng.randint(10, 30)] for text in sampled
        ]
        text = text_of(
            excerpts[0], rng.choices("ab", k=rng.randint(0, 60)), *excerpts[1:]
        )
        rows.append(
            (doc_id, text.replace("a", "A").replace(" ", rng.choice([" ", "_", ",\n"])))
        )
    report = find_contamination(
        documents(spark, rows),
        benchmark(spark, items + items[:3]),
        broadcast_rows=broadcast_rows,
    )
    actual = Counter(
        (
            doc_id,
            n_words,
            n_hits,
            tuple(p for s in spans for p in range(*s)),
            tuple(ids),
            flagged,
        )
        for doc_id, n_words, n_hits, spans, ids, flagged in report.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_find_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_words(1, 13)
    clean_rows = [
        (1, text_of(item, generate_words(2, 248))),
        (2, text_of(item[:12])),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, text_of(item, generate_words(2, 247))),
            (None, text_of(item)),
        ],
    )
    result = drop_contaminated(docs, benchmark(spark, [(1, text_of(item))]))
    assert result.columns == docs.columns
    assert count_rows(result, "doc_id", "text") == Counter(clean_rows)


def test_empty_inputs_report_no_contamination(spark):
    report = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert report.collect() == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
