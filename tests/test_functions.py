"""Boundary-value tests for the business rules."""

import calendar
import itertools
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from havenmart.functions.dates import (
    is_impossible_date,
    is_quarter_between,
    partial_date,
    period_year,
)
from havenmart.functions.keys import place_key, surrogate_key
from havenmart.functions.places import fold_spelling, normalize_country
from havenmart.functions.risk import (
    HIGH_RISK,
    NEUTRAL,
    SAFE_HAVEN,
    investment_signal,
    risk_score,
)
from havenmart.runtime import create_small_df

DATE_PARTS_SCHEMA = "a bigint, b bigint, c bigint"


@pytest.fixture
def evaluate(spark):
    def apply_rule(rule, schema, rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        df = create_small_df(spark, tuples, schema)
        return [value for (value,) in df.select(rule(*map(col, df.columns))).collect()]

    return apply_rule


def test_signal_thresholds_are_strict(evaluate):
    cases = {
        (4, 100.1): SAFE_HAVEN,
        (51, 100.1): HIGH_RISK,
        (5, 101.0): NEUTRAL,
        (50, 101.0): NEUTRAL,
        (4, 100.0): NEUTRAL,
        (51, 100.0): NEUTRAL,
        (4, None): NEUTRAL,
    }
    assert evaluate(investment_signal, "a bigint, b double", cases) == list(
        cases.values()
    )


def test_risk_score_is_maximum_above_fifty(evaluate):
    cases = {-0.5: 0.0, 12.3: 12.3, 50.0: 50.0, 50.001: 100.0, 250.0: 100.0, None: None}
    assert evaluate(risk_score, "a double", cases) == list(cases.values())


def test_surrogate_keys_match_known_hashes(evaluate):
    cases = {
        "United States": "f253efe302d32ab264a76e0ce65be769",
        None: "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "": "d41d8cd98f00b204e9800998ecf8427e",
    }
    assert evaluate(lambda _: surrogate_key("a"), "a string", cases) == list(
        cases.values()
    )
    date_keys = evaluate(
        lambda *_: surrogate_key("a", "b", "c"), DATE_PARTS_SCHEMA, [(2001, 3, 5)]
    )
    assert date_keys == ["443251e515ebce5e5c6b44a8e5c88380"]


def test_place_keys_match_only_for_equal_places(evaluate):
    places = [
        ("a", "b", "c", 0.0, 1.0),
        ("a", "b", "c", -0.0, 1.0),
        ("a", "b", "c", 1e-300, 1.0),
        ("a", "b", "c", None, 1.0),
        ("a", "b", "c", 1.0, None),
        ("a|1:b", "c", None, 0.0, 1.0),
        ("a", "b", "", 0.0, 1.0),
        ("a", "b", None, 0.0, 1.0),
        ("a", None, "b", 0.0, 1.0),
    ]
    schema = "a string, b string, c string, d double, e double"
    keys = evaluate(lambda *_: place_key(*"abcde"), schema, places)
    assert keys[0] == keys[1]
    assert len(set(keys)) == len(places) - 1


def test_is_impossible_date_matches_calendar_module(evaluate):
    days = [-1, 0, 1, *range(28, 33)]
    date_parts = list(itertools.product([1901, 2000, 2004, 2100], range(-1, 14), days))
    date_parts += [(2001, None, 40), (2001, 13, None), (2001, 2**40, 1)]

    def is_invalid(year, month, day):
        if not month or not day:
            return False
        return not (
            1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    assert evaluate(is_impossible_date, DATE_PARTS_SCHEMA, date_parts) == [
        is_invalid(*p) for p in date_parts
    ]


def test_partial_dates_are_null_and_invalid_dates_raise(evaluate):
    cases = {(2001, 3, 5): date(2001, 3, 5), (2001, 0, 5): None, (2001, 2, None): None}
    assert evaluate(partial_date, DATE_PARTS_SCHEMA, cases) == list(cases.values())
    with pytest.raises(SparkRuntimeException, match="impossible date 2001-2-30"):
        evaluate(partial_date, DATE_PARTS_SCHEMA, [(2001, 2, 30)])


def test_period_year_parsing_and_quarter_range_check(evaluate):
    periods = [
        "1970-Q1",
        "2020-Q4",
        "2021-Q1",
        "2001",
        "2001-Q5",
        "2001-Q1\n",
        "-200-Q1",
        "20",
    ]
    expected_years = [1970, 2020, 2021, 2001, 2001, 2001, None, None]
    assert evaluate(period_year, "a string", periods) == expected_years
    in_range = evaluate(
        lambda p: is_quarter_between(p, "1970-Q1", "2020-Q4"), "a string", periods
    )
    assert in_range == [True, True] + [False] * 6


def test_normalize_country_maps_only_exact_matches(evaluate):
    cases = {"Korea": "South Korea", "korea": "korea", "Korea ": "Korea ", None: None}
    assert evaluate(normalize_country, "a string", cases) == list(cases.values())


def test_fold_spelling_normalizes_case_spaces_and_unicode(evaluate):
    spellings = ["Zoé", " ZOE\u0301  ", "zoé\t", None]
    assert evaluate(fold_spelling, "a string", spellings) == [
        "zoé",
        "zoé",
        "zoé\t",
        None,
    ]
