"""Turn logged conversations into training text. Only built-in functions are used.

Chat services often log the whole history again with every request, so a log holds each
conversation at every length that it ever had. Training on all of them would repeat the early turns
many times. Here every prefix of every conversation gets a rolling hash, and a conversation whose
whole hash is a proper prefix's hash of another is dropped before anything is rendered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from havenmart.llm.frames import salted_join, broadcast_or_salted_join
from havenmart.operators.numbering import add_row_numbers
from havenmart.runtime import materialize

TURNS_PER_CHUNK = 1024
UNKNOWN_ROLE = "unknown"

# Two independent 64-bit lanes make a 128-bit hash.
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role``, its role, ``after_role``, its text and ``after_text``.

    ``control_tokens`` inside a role or text are broken by a space, so that none can forge a turn.
    """

    before_role: str
    after_role: str
    after_text: str
    control_tokens: tuple[str, ...] = ()
    trained_role: str = "assistant"


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = CHATML,
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render the maximal conversations among rows of (conv_id, turn, role, text).

    Of equal conversations the least ``conv_id`` stays, and ``n_copies`` counts them. Conversations
    compare by their roles and texts in order, whatever their turn numbers. One of more than
    ``part_turns`` turns is returned as several rows, whose texts in the order of ``part`` are the
    whole; so no task holds more than a part. ``trained_spans`` are the code point ranges in
    ``text`` that the trained role produces, each with its end of turn.

    Rows without a ``conv_id`` are in no conversation. Repeated rows count once. Null turn numbers
    come last, and turns of equal number are ordered by their hash. A null role is ``unknown`` and a
    null text is empty. Other columns are ignored.
    """
    turns = _normalize_turns(conversations)
    placed = materialize(_place(turns.select("key.*").distinct(), part_turns))
    kept = _find_maximal_conversations(_prefix_hashes(placed))

    later = placed.filter("part > 0").select(
        struct("conv_id", "turn", *_HASH_COLUMNS), "part"
    )
    parts = (
        broadcast_or_salted_join(
            turns, later.toDF("key", "part"), "key", col("key"), "left"
        )
        .groupBy("key.conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(
            sort_array(
                collect_set(struct(*_turn_sort_keys("key."), "role", "text"))
            ).alias("turns")
        )
    )
    part_numbers = explode(sequence(lit(0), expr(f"(n_turns - 1) div {part_turns}")))
    rendered = _render_turns(col("turns"), template)
    return (
        parts.join(kept.withColumn("part", part_numbers), ["conv_id", "part"])
        .withColumn("rendered", rendered)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            array_join(col("rendered.text"), "").alias("text"),
            _loss_spans(col("rendered")).alias("trained_spans"),
        )
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    """``role`` and ``text``, under a ``key`` that tells different turns apart."""
    filled = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    hashes = [xxhash64(lit(lane), "role", "text").alias(lane) for lane in _HASH_COLUMNS]
    return filled.select(
        struct("conv_id", "turn", *hashes).alias("key"), "role", "text"
    )


def _turn_sort_keys(prefix: str = "") -> list[Column]:
    turn = col(f"{prefix}turn")
    return [turn.isNull(), turn, *(col(prefix + lane) for lane in _HASH_COLUMNS)]


def _place(keys: DataFrame, part_turns: int) -> DataFrame:
    """Give each turn its ``position`` from 0, its ``part``, and its conversation's ``n_turns``.

    A parallel sort numbers the turns, where a window would hold a conversation in one task.
    """
    numbered = add_row_numbers(keys, [col("conv_id"), *_turn_sort_keys()], "serial")
    extents = numbered.groupBy("conv_id").agg(
        F.min("serial").alias("first"), count("*").alias("n_turns")
    )
    return (
        salted_join(numbered, extents, "conv_id", expr("serial div 64"))
        .withColumn("position", col("serial") - col("first"))
        .withColumn("part", expr(f"position div {part_turns}"))
        .drop("serial", "first")
    )


def _prefix_hashes(placed: DataFrame) -> DataFrame:
    """For each turn, the hash of its conversation up to and including it.

    The hash rolls on by XOR with a hash of the next turn and its position. That is associative, so
    parts are scanned on their own and then joined with what the parts before them add up to.
    """
    steps = placed.withColumns(
        {lane: xxhash64(lane, "position") for lane in _HASH_COLUMNS}
    )
    before = Window.partitionBy("conv_id").orderBy("part")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        steps.groupBy("conv_id", "part")
        .agg(*(bit_xor(lane).alias(lane) for lane in _HASH_COLUMNS))
        .select(
            "conv_id",
            "part",
            *(bit_xor(n).over(before).alias(f"{n}_in") for n in _HASH_COLUMNS),
        )
    )
    within = Window.partitionBy("conv_id", "part").orderBy("position")
    rolled = [
        bit_xor(lane)
        .over(within)
        .bitwiseXOR(coalesce(f"{lane}_in", lit(0)))
        .alias(lane)
        for lane in _HASH_COLUMNS
    ]
    is_whole = (col("position") == col("n_turns") - 1).alias("is_whole")
    return steps.join(carried, ["conv_id", "part"]).select(
        "conv_id", "n_turns", is_whole, *rolled
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """One ``conv_id`` for each whole conversation that is no proper prefix of another.

    Both sides are aggregated first, so a common greeting reaches the anti-join as one row.
    """
    prefixes = materialize(prefixes)
    wholes = prefixes.filter("is_whole").groupBy(*_HASH_COLUMNS, "n_turns")
    wholes = wholes.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    continued = prefixes.filter("NOT is_whole").select(*_HASH_COLUMNS).distinct()
    return wholes.join(continued, list(_HASH_COLUMNS), "left_anti").drop(*_HASH_COLUMNS)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Each turn's ``text`` and, if it is trained on, the length of the ``header`` that is not."""

    def defused(value: Column) -> Column:
        openings = [
            f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in template.control_tokens
        ]
        return regexp_replace(value, "|".join(openings), "$0 ") if openings else value

    def render(turn: Column) -> Column:
        role = turn["role"]
        header = concat(
            lit(template.before_role), defused(role), lit(template.after_role)
        )
        return struct(
            concat(header, defused(turn["text"]), lit(template.after_text)).alias(
                "text"
            ),
            when(role == template.trained_role, length(header)).alias("header"),
        )

    return transform(turns, render)


def _loss_spans(rendered: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        end = state["end"] + length(turn["text"])
        span = struct((state["end"] + turn["header"]).alias("start"), end.alias("end"))
        grown = when(turn["header"].isNotNull(), array_append(state["spans"], span))
        return struct(end.alias("end"), grown.otherwise(state["spans"]).alias("spans"))

    nothing = array().cast("array<struct<start: int, end: int>>")
    start = struct(lit(0).alias("end"), nothing.alias("spans"))
    return aggregate(rendered, start, advance, lambda state: state["spans"])
