"""Streaming job that applies corrections to the incident register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from havenmart.plans.register import IncidentRegister
from havenmart.sources.locations import PathLike
from havenmart.sources.store import TableStore
from havenmart.streaming.feeds import start_merge_stream


def follow_updates(
    store: TableStore,
    updates: DataFrame,
    checkpoint: PathLike,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the store's incident register, which may initially be empty.

    If the register was loaded with prices, each batch also refreshes the investment signals.
    """
    return start_merge_stream(updates, IncidentRegister(store).merge, checkpoint, every)
