"""Builders for the warehouse's nine dimension tables and its fact table.

::

    fact_attacks -+-> dim_date, dim_attack, dim_target, dim_perpetrator, dim_weapon, dim_narrative
                  +-> dim_location -+-> dim_country
                  +-> dim_economy --+

Each surrogate key is a hash of the member's natural key. The fact table can therefore compute its
foreign keys directly, without shuffling incidents to join them to the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from havenmart.functions.dates import partial_date
from havenmart.functions.keys import all_not_null, place_key, surrogate_key
from havenmart.operators.groups import left_join_lookup
from havenmart.operators.staging import DATE_COLUMNS, LOCATION_COLUMNS

NO_SUMMARY = "No summary available"


@dataclass(frozen=True)
class Dimension:
    """A dimension and the staged columns that form its natural key."""

    name: str
    attributes: tuple[str, ...]
    hashed_by: Callable[..., Column] = surrogate_key

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    def key(self) -> Column:
        """Return the surrogate key, which is defined even when attributes are null."""
        return self.hashed_by(*self.attributes).alias(self.id)

    def reference(self) -> Column:
        """Return the foreign key to this dimension, or null if any attribute is null."""
        is_complete = all_not_null(*self.attributes)
        return when(is_complete, self.hashed_by(*self.attributes)).alias(self.id)


COUNTRY = Dimension("country", ("country_name",))
DATE = Dimension("date", DATE_COLUMNS)
LOCATION = Dimension("location", LOCATION_COLUMNS, place_key)
ATTACK = Dimension("attack", ("attack_type",))
TARGET = Dimension("target", ("target_type",))
PERPETRATOR = Dimension("perpetrator", ("group_name",))
WEAPON = Dimension("weapon", ("weapon_type",))
NARRATIVE = Dimension("narrative", ("event_id",))
ECONOMY = Dimension("economy", ("country_name", "year"))

LOOKUP_DIMENSIONS = (COUNTRY, ATTACK, TARGET, WEAPON, PERPETRATOR)
FACT_DIMENSIONS = (
    DATE,
    LOCATION,
    ATTACK,
    TARGET,
    PERPETRATOR,
    WEAPON,
    NARRATIVE,
    ECONOMY,
)
DIMENSIONS = (COUNTRY, *FACT_DIMENSIONS)


def distinct_attributes(
    attacks: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct members of several dimensions in one scan, labeled by ``dimension``."""
    grouping_sets = [list(dim.attributes) for dim in dimensions]
    dimension_labels = (
        when(grouping(dim.attributes[0]) == 0, dim.name) for dim in dimensions
    )
    grouped = attacks.groupingSets(
        grouping_sets, *(name for columns in grouping_sets for name in columns)
    )
    return grouped.agg(coalesce(*dimension_labels).alias("dimension"))


def build_lookup_dimension(attacks: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a single-attribute dimension. Null is kept as a member, except for perpetrators."""
    return add_surrogate_key(
        attacks.select(*dimension.attributes).distinct(), dimension
    )


def build_date_dimension(attacks: DataFrame) -> DataFrame:
    """Build the date dimension, including partial dates. An impossible date fails the job."""
    return add_surrogate_key(attacks.select(*DATE_COLUMNS).distinct(), DATE)


def add_surrogate_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a lookup or date dimension from deduplicated members, without a shuffle."""
    table = members.select(dimension.key(), *dimension.attributes)
    if dimension == PERPETRATOR:
        return table.filter(all_not_null(*dimension.attributes))
    if dimension == DATE:
        return table.withColumn("full_date", partial_date(*map(col, DATE_COLUMNS)))
    return table


def location_dimension(attacks: DataFrame) -> DataFrame:
    """Build the location dimension, including locations with null attributes."""
    locations = attacks.select(*LOCATION_COLUMNS).distinct()
    return locations.select(LOCATION.key(), COUNTRY.reference(), "*")


def narrative_dimension(attacks: DataFrame) -> DataFrame:
    """Build the dimension of incident summaries. Duplicate ids are left for key validation to reject."""
    return attacks.select(
        NARRATIVE.key(),
        col("event_id").alias("original_event_id"),
        coalesce("summary", lit(NO_SUMMARY)).alias("incident_summary"),
    )


def build_economy_dimension(
    annual_prices: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the economy dimension from the annual prices of countries in the country dimension."""
    matched_prices = annual_prices.join(countries, "country_name", "left_semi")
    return matched_prices.select(
        ECONOMY.key(), COUNTRY.reference(), "year", "property_index"
    )


def get_dimension_members(
    tables: Mapping[str, DataFrame], dimension: Dimension
) -> DataFrame:
    """Return a stored dimension with its attributes under their staging column names."""
    table = tables[dimension.table]
    if dimension == ECONOMY:
        return table.join(tables[COUNTRY.table], COUNTRY.id)
    return table.withColumnRenamed("original_event_id", "event_id")


def attack_facts(attacks: DataFrame, annual_prices: DataFrame) -> DataFrame:
    """Build the fact table: one row per incident, with eight foreign keys and four measures.

    Seven dimensions are derived from the same incidents, so their members are guaranteed to
    exist. Only the economy key needs a lookup.
    """
    economy_keys = annual_prices.select(*ECONOMY.attributes, ECONOMY.key())
    return left_join_lookup(
        attacks, economy_keys, ECONOMY.attributes, spread_by="event_id"
    ).select(
        *(ECONOMY.id if dim == ECONOMY else dim.reference() for dim in FACT_DIMENSIONS),
        *fact_measures(),
    )


def fact_measures() -> list[Column]:
    """Return the fact table's event id, casualty measures and constant incident count of 1."""
    return [
        col("event_id"),
        col("killed"),
        col("wounded"),
        casualties().alias("total_casualties"),
        lit(1).alias("incident_count"),
    ]


def casualties() -> Column:
    """Return the sum of killed and wounded for a staged incident."""
    return col("killed") + col("wounded")
