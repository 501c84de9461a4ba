"""Approximate aggregations for dashboard tiles. Tasks shuffle sketches instead of raw values.

All operators expect incidents with a date and location (see ``staging.located``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from havenmart.operators.dimensions import casualties

# 2**14 registers give a standard error of 0.8%, so a 5% deviation is six standard errors.
_HLL_PRECISION_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of input partitions combined into each intermediate sketch before the final merge.
_MERGE_FAN_IN = 256


def estimate_distinct_counts(incidents: DataFrame) -> DataFrame:
    """Estimate distinct locations and groups per region and year.

    A null year marks the region's total across all years. It is computed by merging the yearly
    HyperLogLog sketches, so incidents are hashed only once.
    """
    location_hash = xxhash64("country_name", "city_name", "latitude", "longitude")
    # Hash the name because the sketch ignores empty strings.
    group_hash = when(col("group_name").isNotNull(), xxhash64("group_name"))
    yearly_sketches = incidents.groupBy("region_name", "year").agg(
        count("*").alias("incidents"),
        hll_sketch_agg(location_hash, _HLL_PRECISION_BITS).alias("places"),
        hll_sketch_agg(group_hash, _HLL_PRECISION_BITS).alias("groups"),
    )
    return (
        yearly_sketches.withColumn("year", explode(array("year", lit(None))))
        .groupBy("region_name", "year")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("places")).alias("approx_locations"),
            hll_sketch_estimate(hll_union_agg("groups")).alias("approx_groups"),
        )
    )


def estimate_casualty_quantiles(
    incidents: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate per-incident casualty quantiles by country, within ``rank_error`` in rank."""
    quantiles = percentile_approx(
        casualties(), list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return incidents.groupBy("country_name").agg(
        count("*").alias("incidents"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        F.max(casualties()).alias("max_casualties"),
    )


def find_frequent_cities(incidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all cities with at least ``min_share`` of incidents, and none below half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the total. The
    sketch is sized to keep the error below ``min_share / 4``, and cities are kept when their
    estimated share is at least ``0.75 * min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    city_key = "to_json((country_name, city_name))"
    sketch = (
        incidents.withColumn("tasks", expr(f"spark_partition_id() div {_MERGE_FAN_IN}"))
        .groupBy("tasks")
        .agg(
            expr(f"approx_top_k_accumulate({city_key}, {num_counters}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so empty input yields no rows instead of an empty sketch.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    return (
        sketch.selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .withColumn("city", from_json("item", "country_name string, city_name string"))
        .selectExpr("city.*", "count AS approx_incidents")
    )
