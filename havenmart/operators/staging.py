"""Staging layer: rename raw columns to the warehouse schema and filter out placeholder years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from havenmart.functions.keys import all_not_null
from havenmart.functions.places import normalize_country

# Inclusive cutoffs for placeholder incident years and for years before the usable price series.
LAST_PLACEHOLDER_YEAR = 1900
LAST_UNUSED_PRICE_YEAR = 1970

# Maps source columns in the incident register to warehouse column names.
STAGING_COLUMN_MAPPING = {
    "eventid": "event_id",
    "iyear": "year",
    "imonth": "month",
    "iday": "day",
    "country_txt": "country_name",
    "region_txt": "region_name",
    "city": "city_name",
    "latitude": "latitude",
    "longitude": "longitude",
    "nkill": "killed",
    "nwound": "wounded",
    "attacktype1_txt": "attack_type",
    "targtype1_txt": "target_type",
    "gname": "group_name",
    "weaptype1_txt": "weapon_type",
    "summary": "summary",
}
_CASUALTY_COLUMNS = ("killed", "wounded")

DATE_COLUMNS = ("year", "month", "day")
LOCATION_COLUMNS = ("country_name", "region_name", "city_name", "latitude", "longitude")
# Sentinel value the register uses for an unidentified city or group.
UNKNOWN = "Unknown"


def standardize_incident_columns(
    raw_incidents: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Rename incident columns to their staging names and fill null casualty counts with 0."""
    select_exprs = (
        (
            f"coalesce({raw}, 0D) AS {staged}"
            if staged in _CASUALTY_COLUMNS
            else f"{raw} AS {staged}"
        )
        for raw, staged in STAGING_COLUMN_MAPPING.items()
    )
    return raw_incidents.selectExpr(*passthrough_cols, *select_exprs)


def has_valid_year() -> Column:
    """Return a predicate that is true for non-placeholder years and null for missing years."""
    return col("year") > LAST_PLACEHOLDER_YEAR


def stage_attacks(raw_incidents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage incidents with a valid year, also keeping any ``passthrough_cols``."""
    return standardize_incident_columns(raw_incidents, *passthrough_cols).filter(
        has_valid_year()
    )


def stage_updates(updates: DataFrame) -> DataFrame:
    """Stage the incident rows in ``updates``, keeping ``update_id`` and excluding withdrawals."""
    return stage_attacks(updates.filter(~col("withdrawn")), "update_id")


def stage_economy(raw_property_index: DataFrame) -> DataFrame:
    """Stage quarterly prices, normalizing country names to match the incident data."""
    return raw_property_index.filter(col("year") > LAST_UNUSED_PRICE_YEAR).select(
        "year",
        col("real_house_price_index").alias("property_index"),
        normalize_country(col("country")).alias("country_name"),
    )


def filter_dated_incidents(attacks: DataFrame) -> DataFrame:
    """Keep staged incidents that match a date dimension row. A month or day of 0 is valid."""
    return attacks.filter(all_not_null(*DATE_COLUMNS))


def located(attacks: DataFrame) -> DataFrame:
    """Keep staged incidents with both a date and a location, which are the ones the mart counts.

    Keeps the same rows as inner-joining the fact table to both dimensions, without the joins.
    """
    return attacks.filter(all_not_null(*DATE_COLUMNS, *LOCATION_COLUMNS))


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary SQL view without materializing it."""
    df.createOrReplaceTempView(name)
    return df
