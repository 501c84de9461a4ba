"""The risk mart, which compares each country's incidents with its house prices, and its variants.

Incidents are aggregated to one row per country and period before any join or sort, so window
partitions hold a country's years or quarters, never individual incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from havenmart.functions.dates import quarter_label
from havenmart.functions.numbers import is_constant, snap_to_zero
from havenmart.functions.places import normalize_country
from havenmart.functions.risk import investment_signal
from havenmart.operators.staging import LAST_UNUSED_PRICE_YEAR

COUNTRY_YEAR_KEYS = ["country_name", "year"]
# Larger values are data entry errors and may have caused floating-point precision loss in a sum.
_MAX_PLAUSIBLE_CASUALTIES = 1e6


def security_metrics(incidents: DataFrame) -> DataFrame:
    """Count incidents and deaths per country and year. Years without incidents have no row."""
    return incidents.groupBy(*COUNTRY_YEAR_KEYS).agg(
        count("*").alias("total_attacks"), F.sum("killed").alias("total_killed")
    )


def aggregate_annual_prices(economy: DataFrame) -> DataFrame:
    """Average staged prices per country and year, and count the ``quarters`` that have a price."""
    return economy.groupBy(*COUNTRY_YEAR_KEYS).agg(
        avg("property_index").alias("property_index"),
        count("property_index").alias("quarters"),
    )


def build_risk_mart(security: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the investment signal for each country-year with both incidents and price rows."""
    return _add_investment_signal(security.join(prices, COUNTRY_YEAR_KEYS))


def build_zero_filled_risk_mart(security: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the signal for every country-year in ``prices``, filling missing totals with zero."""
    filled_totals = {
        name: coalesce(name, lit(0)) for name in ("total_attacks", "total_killed")
    }
    return _add_investment_signal(
        prices.join(security, COUNTRY_YEAR_KEYS, "left").withColumns(filled_totals)
    )


def apply_risk_mart_delta(
    mart: DataFrame, prices: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update the mart from removed and added incidents with location columns.

    Only the deltas are aggregated, so cost scales with the change rather than the full history.
    Unaffected rows keep their totals. An implausibly large death count cannot be subtracted
    accurately, so removing one sets ``total_killed`` to null for the caller to recompute.
    """
    changes = removed.withColumn("sign", lit(-1)).unionByName(
        added.withColumn("sign", lit(1))
    )
    deltas = changes.groupBy(*COUNTRY_YEAR_KEYS).agg(
        F.sum("sign").alias("attacks"),
        expr("sum(sign * killed) AS killed"),
        expr(
            f"every(sign > 0 OR abs(killed) <= {_MAX_PLAUSIBLE_CASUALTIES}) AS is_exact"
        ),
    )
    # Round to keep floating-point error from accumulating across batches.
    updated_killed_sql = (
        "if(is_exact, round(coalesce(total_killed, 0) + killed, 9), NULL)"
    )
    totals = mart.join(deltas, COUNTRY_YEAR_KEYS, "full").selectExpr(
        *COUNTRY_YEAR_KEYS,
        "coalesce(total_attacks, 0) + coalesce(attacks, 0) AS total_attacks",
        f"if(attacks IS NULL, total_killed, {updated_killed_sql}) AS total_killed",
    )
    return build_risk_mart(totals.filter("total_attacks > 0"), prices)


def _add_investment_signal(totals: DataFrame) -> DataFrame:
    signal = investment_signal(col("total_attacks"), col("property_index"))
    return totals.select(
        *COUNTRY_YEAR_KEYS,
        "total_attacks",
        "total_killed",
        "property_index",
        signal.alias("investment_signal"),
    )


def build_quarterly_risk_mart(
    incidents: DataFrame, raw_property_index: DataFrame
) -> DataFrame:
    """Count incidents per country and quarter, with a rolling four-quarter total and as-of price.

    The as-of join unions prices with incident counts and forward-fills the price per country,
    which avoids a range join of each quarter against all earlier ones.
    """
    quarter = ceil(col("month") / 3).alias("quarter")
    quarter_window = Window.partitionBy("country_name").orderBy(
        expr("4 * year + quarter")
    )
    quarterly_attacks = (
        incidents.filter(col("month").between(1, 12))
        .groupBy(*COUNTRY_YEAR_KEYS, quarter)
        .agg(count("*").alias("total_attacks"))
        .select(
            "country_name",
            quarter_label(col("year"), col("quarter")).alias("period"),
            "total_attacks",
            F.sum("total_attacks")
            .over(quarter_window.rangeBetween(-3, 0))
            .alias("attacks_4q"),
        )
    )
    quarterly_prices = (
        raw_property_index.filter(col("year") > LAST_UNUSED_PRICE_YEAR)
        .filter("real_house_price_index IS NOT NULL")
        .groupBy(normalize_country(col("country")).alias("country_name"), "period")
        .agg(avg("real_house_price_index").alias("property_index"))
        .selectExpr(
            "country_name",
            "period",
            "(period AS price_period, property_index) AS price",
        )
    )
    prices_first_window = Window.partitionBy("country_name").orderBy(
        "period", isnull("price")
    )
    forward_fill_window = prices_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        quarterly_attacks.unionByName(quarterly_prices, allowMissingColumns=True)
        .withColumn("price", last("price", ignorenulls=True).over(forward_fill_window))
        .filter("total_attacks IS NOT NULL")
        .select(*quarterly_attacks.columns, "price.*")
    )


def find_signal_streaks(mart: DataFrame) -> DataFrame:
    """Return each country's streaks of consecutive years with one signal, and the next signal."""
    year_window = Window.partitionBy("country_name").orderBy("year")
    year = col("year")
    signal = col("investment_signal")
    continues_streak = (lag(year).over(year_window) == year - 1) & (
        lag(signal).over(year_window) == signal
    )
    next_signal = when(
        lead(year).over(year_window) == year + 1, lead(signal).over(year_window)
    )
    return (
        mart.withColumns(
            {"starts": ~continues_streak.eqNullSafe(True), "following": next_signal}
        )
        .withColumn("first_year", F.max(when(col("starts"), year)).over(year_window))
        .groupBy("country_name", "first_year")
        .agg(
            F.max(year).alias("last_year"),
            F.max(signal).alias("investment_signal"),
            F.sum("total_attacks").alias("total_attacks"),
            max_by("following", year).alias("next_signal"),
        )
    )


def compute_attack_price_correlation(
    security: DataFrame, prices: DataFrame, max_lag: int = 2, min_pairs: int = 3
) -> DataFrame:
    """Compute Pearson's r per country between annual incidents and price growth ``lag_years`` later."""
    year_window = Window.partitionBy("country_name").orderBy("year")
    previous_year_index = F.max("property_index").over(year_window.rangeBetween(-1, -1))
    growth = (
        prices.filter("property_index > 0")
        .withColumn("growth", col("property_index") / previous_year_index - 1)
        .filter("growth IS NOT NULL")
        .withColumn("lag_years", explode(sequence(lit(0), lit(max_lag))))
        .selectExpr("country_name", "year - lag_years AS year", "lag_years", "growth")
    )
    stddev_product = stddev_pop("total_attacks") * stddev_pop("growth")
    pearson = try_divide(covar_pop("total_attacks", "growth"), stddev_product)
    has_variance = ~is_constant("total_attacks") & ~is_constant("growth")
    correlation = when(has_variance, snap_to_zero(pearson))
    return (
        security.join(growth, COUNTRY_YEAR_KEYS)
        .groupBy("country_name", "lag_years")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )
