"""Entry points for source ingestion, standalone and as part of the daily job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from havenmart.operators.prices import build_revision_history
from havenmart.plans import ingest
from havenmart.plans.daily import run_daily_refresh
from havenmart.plans.warehouse import MART
from havenmart.queries.common import (
    landed_lake,
    landed_replies,
    create_scratch_location,
    create_scratch_store,
)
from havenmart.runtime import run_concurrently, utc_now
from havenmart.sources import incident_files, price_replies
from havenmart.sources.inputs import read_input


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both sources as files, run the full daily job for today, and return the mart."""
    lake, responses = run_concurrently(
        spark,
        partial(landed_lake, spark, data_dir),
        partial(landed_replies, spark, data_dir),
    )
    store = run_daily_refresh(
        spark,
        lake,
        responses,
        create_scratch_location(spark, "store"),
        utc_now().date(),
    )
    return store.read(MART)


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bucket's incident files and return the valid records with their source keys."""
    store = create_scratch_store(spark)
    ingest.load_incidents(store, landed_lake(spark, data_dir))
    return store.read(ingest.RAW_INCIDENTS).drop("other_columns")


def incident_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incident files with typed extra columns and return those columns unpivoted."""
    store = create_scratch_store(spark)
    ingest.load_incidents(store, landed_lake(spark, data_dir), typed=True)
    return incident_files.unpivot_extra_columns(store.read(ingest.RAW_INCIDENTS))


def incident_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incident files and count quarantined records by file and rejection reason."""
    store = create_scratch_store(spark)
    ingest.load_incidents(store, landed_lake(spark, data_dir))
    rejected_df = store.read(ingest.REJECTED_INCIDENTS)
    return rejected_df.groupBy("source_key", "reason").agg(count("*").alias("records"))


def incident_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident file column with its inferred type and the files that contain it."""
    lake = landed_lake(spark, data_dir)
    return incident_files.infer_file_columns(
        incident_files.list_incident_files(spark, lake), lake
    )


def price_index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price API responses and return the latest index value per country and quarter."""
    store = create_scratch_store(spark)
    ingest.load_prices(store, landed_replies(spark, data_dir))
    return store.read(ingest.RAW_PRICES)


def price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations from valid price API responses, so revisions can be traced."""
    return price_replies.flatten_observations(
        _read_decoded_responses(spark, data_dir)
    ).drop("fetched_at")


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters with revised prices, flagging revisions that could change a signal."""
    return build_revision_history(
        price_replies.flatten_observations(_read_decoded_responses(spark, data_dir))
    )


def price_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price API response's validation result, so failed fetches can be retried."""
    return price_replies.summarize_responses(_read_decoded_responses(spark, data_dir))


def _read_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_replies.decode_responses(
        read_input(spark, data_dir, "price_responses")
    )
