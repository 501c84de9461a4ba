"""Streaming updates of quarterly and yearly house prices from price service responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from havenmart.operators.mart import aggregate_annual_prices
from havenmart.operators.prices import VINTAGE_COLUMNS, get_latest_vintages
from havenmart.operators.staging import stage_economy
from havenmart.plans.ingest import validate_price_responses
from havenmart.sources.locations import PathLike
from havenmart.sources.store import TableStore
from havenmart.streaming.feeds import start_merge_stream

LIVE_QUARTERS = "live_quarterly_prices"
LIVE_YEARS = "live_yearly_prices"
LIVE_REJECTED = "live_rejected_price_replies"


def follow_replies(
    store: TableStore,
    replies: DataFrame,
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of responses into the price tables and quarantine invalid responses.

    Each quarterly row records its source fetch, so a stale response cannot overwrite it.
    """
    return start_merge_stream(
        replies, partial(_merge_replies, store), checkpoint, every
    )


def read_live_prices(store: TableStore) -> DataFrame:
    """Return the current mean price and quarter count per country and year."""
    schema = "country_name string, year bigint, property_index double, quarters bigint"
    return store.read(LIVE_YEARS, or_empty=schema)


def _merge_replies(store: TableStore, replies: DataFrame) -> None:
    observations, rejected = validate_price_responses(store, replies)
    incoming_df = observations.select(*VINTAGE_COLUMNS)
    existing_df = store.read(LIVE_QUARTERS, or_empty=incoming_df.schema)
    quarantined_df = store.read(LIVE_REJECTED, or_empty=rejected.schema)
    staged = store.write_all(
        {
            LIVE_QUARTERS: get_latest_vintages(existing_df.unionByName(incoming_df)),
            LIVE_REJECTED: store.open(rejected).join(
                quarantined_df, "fetch_id", "left_anti"
            ),
        }
    )
    yearly_df = aggregate_annual_prices(
        stage_economy(store.open(staged[LIVE_QUARTERS]))
    )
    store.publish(
        replace={
            LIVE_QUARTERS: staged[LIVE_QUARTERS],
            LIVE_YEARS: store.write(LIVE_YEARS, yearly_df),
        },
        append={LIVE_REJECTED: staged[LIVE_REJECTED]},
    )
