"""Place name normalisation and coordinate validation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, pandas_udf, when

# Maps country names in the price data to their spelling in the incident data.
COUNTRY_RENAMES = {
    "United States of America": "United States",
    "Korea": "South Korea",
}


def normalize_country(name: Column) -> Column:
    """Map a country name from the price data to its incident data spelling. Exact matches only."""
    renamed = [
        when(name == source, target) for source, target in COUNTRY_RENAMES.items()
    ]
    return coalesce(*renamed, name)


def fold_spelling(name: Column) -> Column:
    """Trim surrounding spaces from a name, normalise it to Unicode NFC and lowercase it.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct
    names to limit the cost.
    """

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.normalize("NFC").str.lower()

    return normalize_names(name)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return false if either coordinate is out of range, else null if one is missing, else true."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)
