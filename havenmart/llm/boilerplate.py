"""Drop the lines that a site repeats on many of its pages. Only built-in functions are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from havenmart.llm.frames import bind_once, nest_rows, broadcast_or_salted_join
from havenmart.operators.groups import BROADCAST_ROWS
from havenmart.runtime import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5
_WHITESPACE_CHARS = " \t\r"


def extract_host(url: Column) -> Column:
    """A URL's host in lower case; null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Remove from ``text`` each line that is on more than ``ratio`` of its host's pages.

    A line must also be on ``min_pages`` pages, or a small site would lose everything. Lines end at
    line feeds, compare without outer blanks and count once per page; blank lines stay. Every row
    counts as a page, also with a null text, which stays null. Null hosts form one host. All rows
    are returned, so a page of nothing but boilerplate has an empty text.

    A host has at most (mean lines per page) / ``ratio`` boilerplate lines however many pages it
    has, so they fit one sorted array. If all arrays together are within ``broadcast_rows`` entries,
    no text is shuffled.
    """
    text = col("row.text")
    # As a struct, a null host is a key like any other.
    pages = nest_rows(docs).withColumn("host", struct(col("row")[host].alias("name")))
    listed = materialize(
        _find_boilerplate_lines(pages, text, ratio, min_pages, broadcast_rows)
    )
    spread_by = struct("row.doc_id", octet_length(text))
    joined = broadcast_or_salted_join(
        pages, listed, "host", spread_by, "left", size("lines"), broadcast_rows
    )
    kept = F.filter(
        _split_lines(text),
        lambda line: ~_sorted_array_contains(col("lines"), xxhash64(_trim_line(line))),
    )
    cleaned = when(col("lines").isNull(), text).otherwise(array_join(kept, "\n"))
    return joined.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _find_boilerplate_lines(
    pages: DataFrame, text: Column, ratio: float, min_pages: int, broadcast_rows: int
) -> DataFrame:
    """For each ``host`` that has any, the sorted hashes of its boilerplate ``lines``."""
    filled = array_remove(transform(_split_lines(text), _trim_line), "")
    hashes = array_distinct(transform(filled, lambda line: xxhash64(line)))
    frequent = materialize(
        pages.select("host", explode(hashes).alias("line"))
        .groupBy("host.name", "line")
        .count()
        .filter(col("count") >= min_pages)
        .select(struct("name").alias("host"), "line", "count")
    )
    totals = materialize(pages.groupBy("host").agg(count("*").alias("pages")))
    return (
        broadcast_or_salted_join(
            frequent, totals, "host", col("line"), broadcast_rows=broadcast_rows
        )
        .filter(col("count") / col("pages") > ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("lines"))
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE_CHARS))


def _sorted_array_contains(ascending: Column, value: Column) -> Column:
    """Whether a sorted, non-empty array has ``value``, by binary search."""

    def search(wanted: Column) -> Column:
        def narrow(low: Column, bit: Column) -> Column:
            probe = low + call_function("shiftleft", lit(1), bit)
            return when(get(ascending, probe) <= wanted, probe).otherwise(low)

        bits = sequence(log2(size(ascending)).cast("int"), lit(0), lit(-1))
        return get(ascending, aggregate(bits, lit(0), narrow)) == wanted

    return bind_once(value, search)
