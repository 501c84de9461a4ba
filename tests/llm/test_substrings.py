"""Tests for suffix automata and substring deduplication against brute-force window counts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from havenmart.llm.automaton import build_automaton, matching_statistics
from havenmart.llm.substrings import ShardingConfig, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_words, text_of

SYMBOLS = st.lists(st.integers(1, 3), max_size=14)
SHARDINGS = {
    "broadcast": ShardingConfig(shard_words=300, route_stretches=3),
    "routed": ShardingConfig(shard_words=300, route_stretches=3, broadcast_words=-1),
}


@settings(deadline=None)
@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 2)), max_size=4), SYMBOLS)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, query):
    substring_counts = Counter()
    for words, copies in passages:
        for end in range(len(words) + 1):
            substring_counts.update(
                {tuple(words[start:end]): copies for start in range(end)}
            )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if substring_counts[tuple(query[start:end])] > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(matching_statistics(build_automaton(passages), query)) == expected


def reference_remove_duplicate_substrings(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    window_counts = Counter(
        tuple(w[i : i + width]) for _, w in tokenized for i in range(len(w) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = (
            i
            for i in range(len(words))
            if window_counts[tuple(words[i : i + width])] > 1
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


def removed(spark, rows, *args):
    result = remove_repeated_passages(documents(spark, rows), *args).collect()
    return Counter((*row[:3], tuple(row.text.encode().split())) for row in result)


@pytest.mark.parametrize("sharding", SHARDINGS)
@pytest.mark.parametrize("width", [35, 11])
def test_removes_exactly_the_repeated_windows(spark, width, sharding):
    rng = random.Random(5)
    passages = [
        generate_words(size, size) for size in (width - 1, width, width + 1, 90)
    ]
    rows = [(0, text_of(generate_words(7, 30_000), passages[3])), *EDGE_CASE_DOCUMENTS]
    rows += [(1, text_of(["x"] * width)), (2, text_of(["y"] * (width + 1)))]
    rows += [
        (3, text_of(generate_words(300, 40) * 2)),
        *[(4, text_of(generate_words(400, 50)))] * 2,
    ]
    rows += [
        (4, text_of(generate_words(500, 50))),
        (None, text_of(passages[3]).upper()),
    ]
    for doc_id in range(10, 90):
        shared = rng.choice(passages)[rng.randint(0, 1) :]
        text = text_of(
            generate_words(1000 + doc_id, doc_id % 20),
            shared,
            rng.choices("ab", k=doc_id % 30),
        )
        rows.append((doc_id, text.replace(" ", rng.choice([" ", "\n", " \t"]))))
    expected = Counter(reference_remove_duplicate_substrings(rows, width))
    assert removed(spark, rows, width, SHARDINGS[sharding]) == expected


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " één\n\ntwo a b c\tthree  four\n"), (2, "a  b\nc"), (3, None)]
    result = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert sorted(result.select("doc_id", "spans", "text").collect()) == [
        (1, [(2, 5)], " één\n\ntwo three  four\n"),
        (2, [(0, 3)], ""),
        (3, [], ""),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "short"])
def test_removes_nothing_without_a_full_window(spark, rows):
    assert removed(spark, rows) == Counter(
        reference_remove_duplicate_substrings(rows, 35)
    )
