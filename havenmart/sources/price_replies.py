"""Parse house-price API responses, whose bodies are statistical cubes in SDMX-JSON.

A cube references countries and periods by index rather than by name. A series key such as ``3:0:0``
starts with an index into the cube's list of countries, and an observation key is an index into its
list of periods. Both are zero-based.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    map_values,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from havenmart.functions.dates import period_year
from havenmart.sources.inputs import SCHEMAS
from havenmart.sources.locations import PathLike, resolve_location

STATUS_OK = "ok"
REJECTED_COLUMNS = ("fetch_id", "fetched_at", "http_status", "response_body", "verdict")

_LANDING_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# JSON path and Spark type of each extracted cube field. The rest of the cube may have any schema.
_CUBE_FIELDS = {
    "series": (
        "dataSets[0].series",
        "map<string,struct<observations:map<string,array<double>>>>",
    ),
    "countries": (
        "structure.dimensions.series[0].values",
        "array<struct<name:string>>",
    ),
    "periods": (
        "structure.dimensions.observation[0].values",
        "array<struct<id:string>>",
    ),
}


def write_landing_responses(responses_df: DataFrame, folder: PathLike) -> None:
    """Append responses to a landing folder as JSON Lines files."""
    target = resolve_location(responses_df.sparkSession, folder)
    responses_df.write.options(**_LANDING_JSON_OPTIONS).mode("append").json(target.uri)


def read_landing_responses(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read responses from a landing folder. A corrupt line yields a row with a null status."""
    reader = spark.read.schema(SCHEMAS["price_responses"]).options(
        **_LANDING_JSON_OPTIONS
    )
    return reader.json(resolve_location(spark, folder).glob)


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate responses, adding ``series``, ``countries``, ``periods`` and ``verdict``.

    The verdict is the first of ``http_error``, ``not_json``, ``wrong_layout`` and
    ``bad_position`` that applies, and otherwise ``ok``.
    """

    def has_valid_indices(entry: Column) -> Column:
        keys = map_keys(entry["value"]["observations"])
        periods_valid = forall(
            keys, lambda key: _is_valid_index(_parse_index(key), "periods")
        )
        country_valid = _is_valid_index(_parse_country_index(entry["key"]), "countries")
        return country_valid & coalesce(periods_valid, lit(True))

    validation_status = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(~col("is_json"), "not_json")
        .when(
            expr("series IS NULL OR countries IS NULL OR periods IS NULL"),
            "wrong_layout",
        )
        .when(~forall(map_entries("series"), has_valid_indices), "bad_position")
        .otherwise(STATUS_OK)
    )
    return (
        _parse_bodies(responses_df)
        .withColumn("verdict", validation_status)
        .drop("is_json")
    )


def _parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Add each response's cube fields (null where missing) and an ``is_json`` flag."""
    # The JSON parser stops after one value. To detect trailing content, wrap the body in an array
    # with its own hash as a sentinel second element.
    sentinel = xxhash64("response_body")
    wrapped_json = try_parse_json(
        concat(lit("["), "response_body", lit(","), sentinel, lit("]"))
    )
    is_fully_parsed = try_variant_get("sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    parsed_df = responses_df.withColumn("sealed", wrapped_json).select(
        *responses_df.columns,
        is_fully_parsed.alias("is_json"),
        *(
            when(
                is_fully_parsed, try_variant_get("sealed", f"$[0].{path}", dtype)
            ).alias(name)
            for name, (path, dtype) in _CUBE_FIELDS.items()
        ),
    )

    # Spark's parser also rejects duplicate keys and very long strings, so fall back to Python's
    # parser, but only for the bodies that Spark rejects.
    @arrow_udf("string")
    def parse_fallback(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_cube_fields(body) for body in bodies.to_pylist()], pa.string()
        )

    unparsed_body = expr("if(NOT is_json AND http_status = 200, response_body, NULL)")
    is_json = expr("is_json OR reread IS NOT NULL AS is_json")
    cube_columns = (
        coalesce(name, try_variant_get("reread", f"$.{name}", dtype)).alias(name)
        for name, (_, dtype) in _CUBE_FIELDS.items()
    )
    # The generator blocks predicate pushdown. Without it, a downstream filter on the verdict would
    # reparse the body for every observation in it.
    pushdown_barrier = inline(array(struct(*cube_columns, is_json)))
    reparsed_df = parsed_df.withColumn(
        "reread", try_parse_json(parse_fallback(unparsed_body))
    )
    return reparsed_df.select(*responses_df.columns, pushdown_barrier)


def _extract_cube_fields(body: str | None) -> str | None:
    """Return a body's cube fields as JSON, or None if invalid. The last duplicate key wins."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(body or "", parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    fields = {}
    for name, (path, _) in _CUBE_FIELDS.items():
        path_keys = (
            int(token) if token.isdigit() else token
            for token in re.findall(r"\w+", path)
        )
        with suppress(LookupError, TypeError):
            fields[name] = reduce(getitem, path_keys, document)
    return json.dumps(fields)


def is_usable() -> Column:
    """Return whether a decoded response passed validation."""
    return col("verdict") == STATUS_OK


def flatten_observations(decoded_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per observation, resolving its country and period."""
    series_df = decoded_df.filter(is_usable()).select(
        "fetch_id",
        "fetched_at",
        "countries",
        "periods",
        explode("series").alias("series_key", "series"),
    )
    observations_df = series_df.select(
        "fetch_id",
        "fetched_at",
        "series_key",
        "periods",
        get("countries", _parse_country_index(col("series_key")))["name"].alias(
            "country"
        ),
        explode("series.observations").alias("obs_key", "observation"),
    ).withColumn("period", get("periods", _parse_index(col("obs_key")))["id"])
    return observations_df.select(
        "fetch_id",
        "fetched_at",
        "series_key",
        "obs_key",
        "country",
        "period",
        get("observation", 0).alias("real_house_price_index"),
        period_year(col("period")).alias("year"),
    )


def summarize_responses(decoded_df: DataFrame) -> DataFrame:
    """Return each response's verdict and, if valid, its series, observation and null counts."""

    def get_observations(series: Column) -> Column:
        return coalesce(map_values(series["observations"]), array())

    masked_df = decoded_df.withColumn("series", when(is_usable(), col("series")))
    values = flatten(transform(map_values("series"), get_observations))
    null_values = F.filter("values", lambda value: get(value, 0).isNull())
    return masked_df.withColumn("values", values).select(
        "fetch_id",
        "verdict",
        array_size(map_keys("series")).cast("long").alias("series_count"),
        array_size("values").cast("long").alias("observation_count"),
        array_size(null_values).cast("long").alias("null_count"),
    )


def _parse_index(key: Column) -> Column:
    return when(key.rlike(r"^[0-9]+\z"), key.try_cast("int"))


def _parse_country_index(series_key: Column) -> Column:
    return _parse_index(substring_index(series_key, ":", 1))


def _is_valid_index(index: Column, array_col: str) -> Column:
    return (index < size(array_col)).eqNullSafe(True)
