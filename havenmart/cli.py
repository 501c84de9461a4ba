"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from havenmart.forecast.learners import COUNTRY_LEARNERS
from havenmart.forecast.tuning import select_best_learners, search_parameters
from havenmart.operators.outcomes import FAILED
from havenmart.plans import backup, ingest, predictions, register, snapshots
from havenmart.plans.daily import run_daily_refresh
from havenmart.plans.dashboard import refresh_forecast_panels, refresh_dashboard
from havenmart.plans.database import publish_to_database
from havenmart.plans.warehouse import KeyViolation, rebuild_if_valid
from havenmart.runtime import SESSION_CONFIG, utc_now
from havenmart.sources.database import Database
from havenmart.sources.files import LISTING_SCHEMA
from havenmart.sources.inputs import SCHEMAS
from havenmart.sources.price_replies import read_landing_responses
from havenmart.sources.store import MissingTable, TableStore
from havenmart.streaming.feeds import read_feed
from havenmart.streaming.incident_files import enqueue_new_files, follow_incident_files
from havenmart.streaming.outcomes import follow_audit_log, follow_failures
from havenmart.streaming.prices import follow_replies
from havenmart.streaming.updates import follow_updates

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_MAX_DISPLAY_ROWS = 50
_POLL_INTERVAL_SECONDS = 300

# Stream name -> (function that starts the query, source schema).
_STREAMS = {
    "incident-files": (follow_incident_files, LISTING_SCHEMA),
    "updates": (follow_updates, SCHEMAS["incident_updates"]),
    "prices": (follow_replies, SCHEMAS["price_responses"]),
    "audit-log": (follow_audit_log, SCHEMAS["task_outcomes"]),
    "failures": (follow_failures, SCHEMAS["task_outcomes"]),
}

_ARGUMENTS = {
    "--store": {"required": True, "help": "folder of the table store"},
    "--lake": {"required": True, "help": "folder of the raw files"},
    "--replies": {"required": True, "help": "folder of landed price replies"},
    "--backups": {"required": True, "help": "root folder of the weekly backups"},
    "--snapshots": {"required": True, "help": "folder of the snapshots"},
    "--feed": {"required": True, "help": "folder that Parquet files arrive in"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; by default today in UTC",
    },
    "--days": {
        "type": float,
        "default": 7,
        "help": "how long a folder must have been unused",
    },
    "--id": {"help": "the snapshot's id"},
    "--every": {"help": "keep running, at an interval such as '5 minutes'"},
    "--files-in": {"help": "for incident-files: the folder of the raw files"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--redo": {
        "action": "store_true",
        "help": "also repeat the tasks that have succeeded",
    },
    "--corrected": {"action": "store_true", "help": "include the merged corrections"},
    "--typed": {
        "action": "store_true",
        "help": "store further CSV columns with their types",
    },
    "--tuned": {
        "action": "store_true",
        "help": "search for the models' settings first",
    },
    "--overwrite": {"action": "store_true", "help": "allow live data to be replaced"},
    "stream": {"choices": _STREAMS},
    "delivery": {"help": "Parquet file or folder of incident updates"},
    "table": {"help": "name of a live table"},
    "statement": {"help": "a Spark SQL query"},
    "name": {"help": "module and function, such as marts.mart_risk_analysis"},
}


def daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest both sources, rebuild the warehouse and forecast; resumes an interrupted run."""
    paths = args.lake, args.replies, args.store
    run_daily_refresh(spark, *paths, _get_run_date(args), args.redo, args.typed)


def build(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the warehouse from the stored raw tables if their IDs and dates pass validation."""
    store = TableStore(spark, args.store)
    raw_tables = store.read_all([ingest.RAW_INCIDENTS, ingest.RAW_PRICES])
    if args.corrected:
        validation_result = register.rebuild_with_corrections(store)
    else:
        validation_result = rebuild_if_valid(store, *raw_tables.values())
    print(validation_result)
    return 0 if validation_result.published else 1


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Recompute and overwrite the risk predictions from the live warehouse."""
    store = TableStore(spark, args.store)
    series = predictions.read_incident_series(store)
    learners = (
        select_best_learners(search_parameters(series))
        if args.tuned
        else COUNTRY_LEARNERS
    )
    predictions.refresh_predictions(store, series, learners)


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Evaluate both tree models on holdout years and export the quality report."""
    store = TableStore(spark, args.store)
    predictions.report_model_quality(store, predictions.read_incident_series(store))
    _show(predictions.read_quality_report(store))


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard extracts and show the KPIs and forecast panels."""
    store = TableStore(spark, args.store)
    for panel in (refresh_dashboard(store), *refresh_forecast_panels(store).values()):
        _show(panel)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the raw tables, warehouse, mart and predictions into a relational database."""
    _show(publish_to_database(TableStore(spark, args.store), Database(spark, args.url)))


def merge_updates(spark: SparkSession, args: Arguments) -> None:
    """Validate a batch of incident updates and merge valid rows into the register and live mart."""
    store = TableStore(spark, args.store)
    updates_df = spark.read.schema(SCHEMAS["incident_updates"]).parquet(args.delivery)
    register.validate_updates(store, updates_df)
    register.IncidentRegister(store).merge(store.read(register.ACCEPTED_UPDATES))


def merge_prices(spark: SparkSession, args: Arguments) -> None:
    """Merge newly landed price responses into the raw price table and the live mart."""
    store = TableStore(spark, args.store)
    ingest.merge_prices(store, read_landing_responses(spark, args.replies))
    if (incident_register := register.IncidentRegister(store)).exists():
        incident_register.catch_up()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query to update its tables from its feed, once or continuously."""
    store = TableStore(spark, args.store)
    start_stream, schema = _STREAMS[args.stream]
    if start_stream is follow_incident_files:
        if not args.files_in:
            raise SystemExit("incident-files needs --files-in")
        enqueue_new_files(spark, args.files_in, args.feed)
        start_stream = partial(start_stream, lake=args.files_in)
    elif start_stream is follow_updates:
        register.IncidentRegister(store).catch_up()
    checkpoint = store.stream_checkpoints / args.stream
    stream = start_stream(
        store, read_feed(spark, args.feed, schema), checkpoint, args.every
    )
    while not stream.awaitTermination(_POLL_INTERVAL_SECONDS):
        if args.stream == "incident-files" and args.every:
            enqueue_new_files(spark, args.files_in, args.feed)


def back_up(spark: SparkSession, args: Arguments) -> int:
    """Export tables as CSV and copy raw files to a dated backup; fails if any export fails."""
    store = TableStore(spark, args.store)
    report = backup.back_up_tables(store, args.backups, _get_run_date(args))
    copied_files = backup.back_up_raw_files(
        spark, args.lake, args.backups, _get_run_date(args), store
    )
    _show(report)
    print(f"{copied_files.count()} raw files copied")
    return 0 if report.filter(report.status == FAILED).isEmpty() else 1


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Save all tables and raw files as a restore point, and print its ID."""
    store = TableStore(spark, args.store)
    print(snapshots.take_snapshot(store, args.lake, args.snapshots, args.id))


def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore tables and raw files from a snapshot, or list the snapshots if no ID is given."""
    store = TableStore(spark, args.store)
    snapshots.restore_snapshot(
        store, args.lake, args.snapshots, args.id, args.overwrite
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table fragmented by frequent appends, such as the audit log."""
    TableStore(spark, args.store).compact(args.table)


def unused(spark: SparkSession, args: Arguments) -> None:
    """List orphaned directories from replaced tables and failed jobs that can be deleted."""
    cutoff = utc_now() - timedelta(days=args.days)
    for folder in TableStore(spark, args.store).unused_folders(cutoff):
        print(folder)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the live tables."""
    TableStore(spark, args.store).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the entry points in havenmart.queries on a directory of input tables."""
    module_name, _, function_name = args.name.partition(".")
    try:
        entry_point = getattr(
            importlib.import_module(f"havenmart.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"havenmart.queries has no entry point {args.name}") from None
    _write_or_show(entry_point(spark, args.data), args.output)


_COMMANDS: dict[Command, str] = {
    daily: "--store --lake --replies --date --redo --typed",
    build: "--store --corrected",
    forecast: "--store --tuned",
    evaluate: "--store",
    dashboard: "--store",
    publish: "--store --url",
    merge_updates: "delivery --store",
    merge_prices: "--store --replies",
    follow: "stream --store --feed --files-in --every",
    back_up: "--store --lake --backups --date",
    snapshot: "--store --lake --snapshots --id",
    restore: "--store --lake --snapshots --id --overwrite",
    compact: "table --store",
    unused: "--store --days",
    sql: "statement --store --output",
    query: "name --data --output",
}


def _get_run_date(args: Arguments) -> date:
    return args.date or utc_now().date()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="havenmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("havenmart").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("havenmart")
        .config(map=SESSION_CONFIG)
        .getOrCreate()
    )
    try:
        return args.command(spark, args) or 0
    except (
        FileNotFoundError,
        KeyViolation,
        MissingTable,
        snapshots.SnapshotError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
