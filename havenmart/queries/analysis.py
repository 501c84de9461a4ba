"""Analytical queries on incident locations and perpetrators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.operators import geography, perpetrators, reports, sketches
from havenmart.queries.common import read_located_attacks, read_staged_attacks


def casualty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incidents and casualties at the world, region, country and year levels."""
    return reports.build_casualty_rollup(read_located_attacks(spark, data_dir))


def deadliest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five cities by deaths, to show how concentrated its risk is."""
    return geography.rank_cities_by_deaths(read_located_attacks(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-density grid cells into hotspots, which may cross borders."""
    return geography.find_hotspots(read_located_attacks(spark, data_dir))


def perpetrator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each perpetrator group's active years, country count, casualties and main target."""
    return perpetrators.build_perpetrator_profiles(read_staged_attacks(spark, data_dir))


def linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of groups, or spelling variants, that attack the same city on the same day."""
    return perpetrators.find_linked_groups(read_staged_attacks(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and group counts per region, by year and across all years."""
    return sketches.estimate_distinct_counts(read_located_attacks(spark, data_dir))


def approx_casualty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of casualties per incident, by country."""
    return sketches.estimate_casualty_quantiles(read_located_attacks(spark, data_dir))


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities with a large share of all incidents (heavy hitters), with estimated counts."""
    return sketches.find_frequent_cities(read_located_attacks(spark, data_dir))
