"""Deterministic hash keys. They depend only on column values, so they are stable across builds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder for a null key component. Stored keys depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined with ``-``."""
    parts = (f"coalesce(string(`{name}`), '{NULL_KEY_PART}')" for name in columns)
    return expr(f"md5(concat_ws('-', {', '.join(parts)}))")


def place_key(
    country: str, region: str, city: str, latitude: str, longitude: str
) -> Column:
    """Return the MD5 hash of a place, encoded so that distinct places never share a hash input.

    Names may contain any separator, so each is length-prefixed. Adding zero normalises the
    coordinate -0.0 to 0.0, since the two are equal.
    """
    names = [
        f"octet_length(`{name}`) || ':' || `{name}`" for name in (country, region, city)
    ]
    coordinates = [f"string(`{name}` + 0D)" for name in (latitude, longitude)]
    parts = (f"coalesce({part}, '')" for part in names + coordinates)
    return expr(f"md5(concat_ws('|', {', '.join(parts)}))")


def all_not_null(*columns: str) -> Column:
    """Return true when none of the columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
