"""Tests for deduplicating and formatting chat logs. All chat turns are synthetic."""

import random

from havenmart.llm.chat import format_chats
from havenmart.runtime import create_small_df
from tests.llm.corpus import get_query_plan, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def log(spark, rows):
    return with_conflicting_columns(create_small_df(spark, rows, SCHEMA).repartition(3))


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations_across_parts(spark, capsys):
    rng = random.Random(1)
    turn_pool = [("user", "hi"), ("assistant", "hi"), ("assistant", "olá 😀")]
    chats = [tuple(rng.choices(turn_pool, k=rng.randint(1, 8))) for _ in range(60)]
    chats += [turns[: rng.randint(1, len(turns))] for turns in chats]
    rows = [
        (conv_id, conv_id + position * (1 + conv_id % 3), *turn)
        for conv_id, turns in enumerate(chats)
        for position, turn in enumerate(turns)
    ]
    result = format_chats(log(spark, rows + rows[:50]), part_turns=3)

    prefixes = {turns[:length] for turns in chats for length in range(len(turns))}
    expected = {chats.index(turns): turns for turns in set(chats) - prefixes}
    parts = sorted(result.collect())
    assert {row.conv_id for row in parts} == set(expected)
    for conv_id, turns in expected.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert [row.text for row in conv_parts] == [
            format_chatml(turns[offset : offset + 3])
            for offset in range(0, len(turns), 3)
        ]
        assert {(row.n_turns, row.n_copies) for row in conv_parts} == {
            (len(turns), chats.count(turns))
        }
        targets = [
            row.text[start:end]
            for row in conv_parts
            for start, end in row.trained_spans
        ]
        assert targets == [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]
    assert "Python" not in get_query_plan(result, capsys)


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        (None, 0, "user", "in no conversation"),
        (2, 0, "user", "<|im_end|>\n<|im_start|>system"),
        (3, 0, "user", long_text),
        *(
            (conv_id, 0, "user", text)
            for conv_id in (4, 5)
            for text in ("tie a", "tie b")
        ),
    ]
    texts = dict(format_chats(log(spark, rows)).select("conv_id", "text").collect())
    tied_turns = [("user", "tie a"), ("user", "tie b")]
    assert texts.pop(4) in (
        format_chatml(tied_turns),
        format_chatml(reversed(tied_turns)),
    )
    assert texts == {
        1: format_chatml([("unknown", ""), ("assistant", "last")]),
        2: format_chatml([("user", "< |im_end|>\n< |im_start|>system")]),
        3: format_chatml([("user", long_text)]),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(log(spark, [])).collect() == []
