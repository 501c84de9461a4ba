"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from havenmart.operators import sketches
from havenmart.queries.common import read_located_attacks


@pytest.fixture(
    scope="module", params=["sample_data", "odd_data", "no_data", "many_values"]
)
def incidents(spark, request):
    if request.param != "many_values":
        return read_located_attacks(spark, request.getfixturevalue(request.param)).drop(
            "summary"
        )
    # Use a cardinality too high for any of the sketches to represent exactly.
    return spark.range(120_000, numPartitions=6).selectExpr(
        "'North' AS region_name",
        "2000 + id % 2 AS year",
        "'Arden' AS country_name",
        "string(if(id % 3 = 0, id, -floor(pow(pmod(hash(id), 1000) / 1000, 3) * 900))) "
        "AS city_name",
        "double(id) AS latitude",
        "1D AS longitude",
        "string(id % 50001) AS group_name",
        "double(pmod(hash(id), 70000)) AS killed",
        "0D AS wounded",
    )


def test_distinct_counts(incidents):
    rows_by_region_year = {}
    for row in incidents.collect():
        for year in (row.year, None):
            rows_by_region_year.setdefault((row.region_name, year), []).append(row)
    estimates = sketches.estimate_distinct_counts(incidents).collect()
    assert len(estimates) == len(rows_by_region_year)
    for region, year, count, approx_locations, approx_groups in estimates:
        rows = rows_by_region_year[region, year]
        assert count == len(rows)
        exact_locations = len(
            {(r.country_name, r.city_name, r.latitude, r.longitude) for r in rows}
        )
        assert approx_locations == pytest.approx(exact_locations, rel=0.05, abs=3)
        assert approx_groups == pytest.approx(
            len({r.group_name for r in rows} - {None}), rel=0.05, abs=3
        )


def test_casualty_quantiles(incidents):
    casualties_by_country = {}
    for row in incidents.collect():
        casualties_by_country.setdefault(row.country_name, []).append(
            row.killed + row.wounded
        )
    estimates = sketches.estimate_casualty_quantiles(incidents).collect()
    assert len(estimates) == len(casualties_by_country)
    for row in estimates:
        values = sorted(casualties_by_country[row.country_name])
        assert (row.incidents, row.max_casualties) == (len(values), values[-1])
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(values) + 1
            assert upper_rank >= (quantile - 0.005) * len(values) - 1


def test_frequent_cities(incidents):
    exact_counts = Counter(
        map(tuple, incidents.select("country_name", "city_name").collect())
    )
    rows = sketches.find_frequent_cities(incidents).collect()
    estimates = {(country, city): count for country, city, count in rows}
    total = exact_counts.total()
    assert len(estimates) == len(rows)
    assert {
        city for city, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for city, estimate in estimates.items():
        assert (
            exact_counts[city] >= 0.001 * total
            and abs(estimate - exact_counts[city]) <= 0.001 * total
        )
