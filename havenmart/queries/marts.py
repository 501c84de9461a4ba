"""Entry points for the marts that join incidents with house prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.operators import mart
from havenmart.plans.warehouse import MART
from havenmart.queries.common import (
    read_located_attacks,
    create_scratch_store,
    read_security_and_prices,
)
from havenmart.sources.inputs import read_input


def security_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate located incidents and deaths by country and year for the mart and forecasts."""
    return mart.security_metrics(read_located_attacks(spark, data_dir))


def mart_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the investment signal for each country-year that has both incidents and prices."""
    return create_scratch_store(spark).replace(
        MART, mart.build_risk_mart(*read_security_and_prices(spark, data_dir))
    )


def zero_filled_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal for every country-year with prices, including those with no incidents."""
    return mart.build_zero_filled_risk_mart(*read_security_and_prices(spark, data_dir))


def quarterly_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per country and quarter with the latest price as of that quarter."""
    prices_df = read_input(spark, data_dir, "raw_property_index")
    return mart.build_quarterly_risk_mart(
        read_located_attacks(spark, data_dir), prices_df
    )


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's runs of consecutive years with the same signal, and the next signal."""
    return mart.find_signal_streaks(
        mart.build_risk_mart(*read_security_and_prices(spark, data_dir))
    )


def attack_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate incident counts with price growth at lags of zero, one and two years."""
    return mart.compute_attack_price_correlation(
        *read_security_and_prices(spark, data_dir)
    )
