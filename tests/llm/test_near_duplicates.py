"""Tests for DartMinHash and near-duplicate clustering against an all-pairs reference."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from havenmart.llm.darts import ShingleBags, minhash_signatures
from havenmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    generate_words,
    text_of,
)

WEIGHT_FUNCTIONS = {
    "binary": lambda n: 1,
    "log": lambda n: 1 + math.log(n),
    "count": lambda n: n,
}


def weighted_shingles(text, weighting="log"):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return Counter(
        {shingle: WEIGHT_FUNCTIONS[weighting](n) for shingle, n in counts.items()}
    )


def jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def reference_duplicate_clusters(rows):
    bags, labels = [weighted_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (rows[i][1] or "") == (rows[j][1] or "") or jaccard(
            bags[i], bags[j]
        ) >= 0.8 - 1e-9:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), cluster_label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == cluster_label
        ]
        yield doc_id, min((i for i in member_ids if i is not None), default=None), len(
            member_ids
        )


@pytest.mark.parametrize("weighting", WEIGHT_FUNCTIONS)
def test_signature_match_rate_estimates_weighted_jaccard(weighting):
    base = generate_words(1, 60)
    phrase = generate_words(2, 8)
    texts = [
        text_of(base, phrase * 9),
        text_of(base, phrase * 2),
        text_of(phrase * 30),
        "a b",
    ]
    signatures = minhash_signatures(ShingleBags.of(pa.array(texts), 5, weighting), 4000)
    for i, j in combinations(range(len(texts)), 2):
        expected = jaccard(
            weighted_shingles(texts[i], weighting),
            weighted_shingles(texts[j], weighting),
        )
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )
    assert (
        minhash_signatures(ShingleBags.of(pa.array(texts[1:2]), 5, weighting), 4000)
        == signatures[1]
    ).all()


@pytest.mark.parametrize("block_shingles", [1_500, 1 << 16])
def test_clusters_are_connected_components_of_similar_pairs(spark, block_shingles):
    rng = random.Random(6)
    base = generate_words(1, 120)
    passage = generate_words(2, 100)
    chain = generate_words(3, 400)
    long_doc = generate_words(4, 5_000)
    texts = [text_of(base)] * 10 + [
        text_of(long_doc),
        text_of(long_doc[:4_500]),
        text_of(long_doc[:3_000]),
    ]
    # Variants above and below the similarity threshold; some only match each other.
    for _ in range(25):
        words = list(base)
        for pos in rng.sample(range(120), rng.randint(1, 5)):
            words[pos] = f"w{rng.random()}".replace(".", "")
        texts += [text_of(words), text_of(words[1:])][: rng.randint(1, 2)]
    texts += [text_of(passage, generate_words(100 + n, 5 + n)) for n in range(40)]
    texts += [text_of(chain[start : start + 100]) for start in range(0, 300, 10)]
    # One pair exactly at the threshold and one just below it.
    texts += [text_of(generate_words(5, n)) for n in (104, 84)] + [
        text_of(generate_words(6, n)) for n in (104, 83)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    config = SimilarityConfig(block_shingles=block_shingles)
    result = near_duplicate_classes(documents(spark, rows), config)
    assert count_rows(result, *result.columns) == Counter(
        reference_duplicate_clusters(rows)
    )


def test_keeps_one_row_per_cluster(spark):
    words = generate_words(1, 200)
    rows = [
        (3, text_of(words)),
        (2, text_of(words[2:])),
        (None, text_of(words)),
        (2, "other"),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    expected = {rows[1], rows[3], *EDGE_CASE_DOCUMENTS} - {(902, "")}
    assert count_rows(result, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
