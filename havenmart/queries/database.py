"""Entry point for publishing to the dashboard's relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from havenmart.plans.database import publish_to_database
from havenmart.plans.predictions import refresh_predictions, read_incident_series
from havenmart.queries.common import create_scratch_location
from havenmart.queries.recovery import loaded_store
from havenmart.sources.database import Database

DATABASE_URL_CONFIG_KEY = "spark.havenmart.database.url"


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, warehouse, mart and predictions into the database; return row counts.

    ``spark.havenmart.database.url`` sets the target database. If it is unset, a local session
    falls back to a new embedded database, which is only accessible from the same process.
    """
    if url := spark.conf.get(DATABASE_URL_CONFIG_KEY, None):
        database = Database(spark, url)
    else:
        database = Database.embedded(spark, create_scratch_location(spark, "database"))
    store = loaded_store(spark, data_dir)
    refresh_predictions(store, read_incident_series(store))
    return publish_to_database(store, database)
