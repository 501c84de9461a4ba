"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from havenmart.runtime import create_small_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "host",
    "lines",
    "spans",
    "score",
    "n",
    "_salt",
    "part",
    "a.b",
)
# Null, empty, whitespace-only and punctuation-only text, a null ID, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "?!"),
    (None, "a text without any id"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id Ünï 😀"),
    (906, "and two texts"),
]


def generate_words(
    seed: int, n_words: int, alphabet: str = "abdeghiklmnorstué"
) -> list[str]:
    """Generate seeded random words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def text_of(*word_lists: Sequence[str]) -> str:
    return " ".join(word for words in word_lists for word in words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition (doc_id, text, ...) DataFrame with conflicting columns added."""
    df = create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
