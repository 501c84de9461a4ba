"""Load the raw incident and price tables from landing files, and upsert price index updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from havenmart.operators.prices import (
    INDEX_COLUMNS,
    get_latest_vintages,
    upsert_price_index,
)
from havenmart.sources import incident_files, price_replies
from havenmart.sources.csv_export import export_csv
from havenmart.sources.locations import PathLike
from havenmart.sources.store import SPLIT_COLUMN, Release, TableFiles, TableStore

RAW_INCIDENTS = "raw_incidents"
REJECTED_INCIDENTS = "rejected_incidents"
RAW_PRICES = "raw_property_index"
REJECTED_REPLIES = "rejected_price_replies"
PRICE_REVISIONS = "price_revisions"
PRICE_EXPORT = "exports/property_index.csv"


def load_incidents(store: TableStore, lake: PathLike, typed: bool = False) -> None:
    """Overwrite the raw incident table and its quarantine table from the raw bucket's CSV files.

    Fields outside the incident schema are stored as strings in the ``other_columns`` map. With
    ``typed``, each becomes its own column instead, which requires an extra pass to infer types.
    """
    file_listing = incident_files.list_incident_files(store.spark, lake)
    accepted, rejected = validate_incident_files(store, file_listing, lake, typed)
    store.publish({RAW_INCIDENTS: accepted, REJECTED_INCIDENTS: rejected})


def validate_incident_files(
    store: TableStore, file_listing: DataFrame, lake: PathLike, typed: bool = False
) -> tuple[TableFiles, TableFiles]:
    """Validate the listed files in one pass and return unpublished accepted and rejected records."""
    records = incident_files.read_incident_files(file_listing, lake)
    columns = list(incident_files.ACCEPTED_COLUMNS)
    if typed:
        extra_cols = incident_files.build_typed_extra_columns(
            file_listing, lake, [*records.columns, SPLIT_COLUMN]
        )
        records = records.select("*", *extra_cols.values()).drop("other_columns")
        columns.remove("other_columns")
        columns += extra_cols
    accepted, rejected = store.write_split(RAW_INCIDENTS, records, isnull("reason"))
    return accepted.select(columns), rejected.select(incident_files.REJECTED_COLUMNS)


def load_prices(store: TableStore, responses_path: PathLike) -> None:
    """Overwrite the raw price table, its quarantine table and CSV export from landed responses."""
    responses = price_replies.read_landing_responses(store.spark, responses_path)
    observations, rejected = validate_price_responses(store, responses)
    index_files = store.write(
        RAW_PRICES, get_latest_vintages(observations).select(*INDEX_COLUMNS)
    )
    publish_prices(store, index_files, {REJECTED_REPLIES: rejected})


def publish_prices(
    store: TableStore, index_files: TableFiles, extra_tables: Release | None = None
) -> None:
    """Export ``index_files`` to CSV and publish them as the raw price table with ``extra_tables``."""
    export_csv(store.open(index_files), store.root / PRICE_EXPORT)
    store.publish({RAW_PRICES: index_files} | (extra_tables or {}))


def validate_price_responses(
    store: TableStore, responses: DataFrame
) -> tuple[DataFrame, TableFiles]:
    """Parse each response once. Return valid observations and rejected responses, unpublished."""
    is_usable = price_replies.is_usable()
    body_if_rejected = when(~is_usable, col("response_body"))
    decoded = price_replies.decode_responses(responses).withColumn(
        "response_body", body_if_rejected
    )
    accepted, rejected = store.write_split("price_replies", decoded, is_usable)
    observations = price_replies.flatten_observations(store.open(accepted))
    return observations, rejected.select(price_replies.REJECTED_COLUMNS)


def merge_prices(store: TableStore, responses: DataFrame) -> None:
    """Upsert newly fetched responses into the raw price table and refresh its CSV export.

    ``price_revisions`` exposes the same rows with their previous value and change type.
    """
    observations = price_replies.flatten_observations(
        price_replies.decode_responses(responses)
    )
    merged = upsert_price_index(
        store.read(RAW_PRICES), get_latest_vintages(observations)
    )
    files = store.write(RAW_PRICES, merged)
    publish_prices(store, files.select(INDEX_COLUMNS), {PRICE_REVISIONS: files})
