"""Tests that streaming results match batch results, even after crashes before or after a publish."""

from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from havenmart.operators.outcomes import failure_windows
from havenmart.plans.audit import read_audit_log
from havenmart.plans.register import LIVE_MART, IncidentRegister
from havenmart.queries import streams, streams_sql
from havenmart.queries.common import landed_lake, read_raw_tables
from havenmart.sources.files import LISTING_SCHEMA, list_files
from havenmart.sources.inputs import SCHEMAS, read_input
from havenmart.sources.store import TableStore
from havenmart.streaming import incident_files, prices
from havenmart.streaming.feeds import read_feed, replay_as_feed
from havenmart.streaming.outcomes import (
    follow_audit_log,
    follow_failures,
    read_failure_windows,
)
from havenmart.streaming.updates import follow_updates
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_incident,
    make_incident_csv,
    reference_load_incidents,
    outcome,
    collect_sorted_rows,
    write_files,
)


class CrashingStore(TableStore):
    """A store that fails the streaming query just before or just after its first publish."""

    def __init__(self, store, crash_after_publish):
        super().__init__(store.spark, store.root)
        self.publishes = crash_after_publish

    def publish(self, replace=None, append=None):
        if self.publishes:
            super().publish(replace, append)
        raise OSError("power cut")


@pytest.fixture
def run_with_crashes(store, tmp_path):
    def run(start_query, source_df):
        stream_df = replay_as_feed(source_df, tmp_path / "feed", batches=2)
        for crash_after_publish in (False, True):
            crashing_store = CrashingStore(store, crash_after_publish)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(
                    crashing_store, stream_df, tmp_path / "checkpoint"
                ).awaitTermination()
        query = start_query(store, stream_df, tmp_path / "checkpoint")
        query.awaitTermination()
        assert query.lastProgress.batchId >= 1

    return run


def reference_yearly_trend(data_dir):
    metrics_by_year = defaultdict(list)
    for row in reference_load_incidents(data_dir):
        if (row["iyear"] or 0) > 1900 and None not in (row["imonth"], row["iday"]):
            metrics_by_year[row["iyear"]].append(
                (1, row["nkill"] or 0.0, row["nwound"] or 0.0)
            )
    return [
        (year, *map(sum, zip(*metrics))) for year, metrics in metrics_by_year.items()
    ]


def test_updates_are_applied_exactly_once(spark, odd_data, store, run_with_crashes):
    IncidentRegister(store).load(*read_raw_tables(spark, odd_data))
    run_with_crashes(follow_updates, read_input(spark, odd_data, "incident_updates"))
    signals_df = store.read(LIVE_MART).drop("total_killed")
    assert_matches_sql(signals_df, odd_data, streams_sql.STREAM_RISK_SIGNALS)


def test_invalid_responses_are_quarantined_exactly_once(
    spark, odd_data, store, run_with_crashes
):
    run_with_crashes(
        prices.follow_replies, read_input(spark, odd_data, "price_responses")
    )
    assert_matches_sql(
        prices.read_live_prices(store), odd_data, streams_sql.STREAM_PRICE_INDEX
    )
    rejected_ids = collect_sorted_rows(store.read(prices.LIVE_REJECTED), "fetch_id")
    assert len(rejected_ids) == len(set(rejected_ids)) == 15


def test_outcomes_are_logged_exactly_once_with_sequential_ids(
    spark, odd_data, store, run_with_crashes
):
    run_with_crashes(follow_audit_log, read_input(spark, odd_data, "task_outcomes"))
    log_df = read_audit_log(store)
    assert_matches_sql(
        log_df.drop("log_id"), odd_data, streams_sql.STREAM_AUDIT_LOG_WITHOUT_ID
    )
    assert sorted(row.log_id for row in log_df.collect()) == list(
        range(1, log_df.count() + 1)
    )


def test_late_outcomes_update_their_windows(spark, odd_data, store, run_with_crashes):
    run_with_crashes(follow_failures, read_input(spark, odd_data, "task_outcomes"))
    assert_matches_sql(
        read_failure_windows(store), odd_data, streams_sql.STREAM_FAILURE_ALERTS
    )


def test_micro_batch_preserves_earlier_windows(spark, odd_data, store, tmp_path):
    outcomes_df = read_input(spark, odd_data, "task_outcomes")
    feed_dir = str(tmp_path / "feed")
    for batch_filter in (
        "day(reported_at) = 5",
        "day(reported_at) <> 4",
        "false",
        "true",
    ):
        outcomes_df.filter(batch_filter).write.mode("append").parquet(feed_dir)
        stream_df = read_feed(spark, feed_dir, outcomes_df.schema)
        follow_failures(store, stream_df, tmp_path / "checkpoint").awaitTermination()
    assert_matches_sql(
        read_failure_windows(store), odd_data, streams_sql.STREAM_FAILURE_ALERTS
    )


def test_duplicate_notifications_load_files_exactly_once(
    spark, odd_data, store, run_with_crashes
):
    lake = landed_lake(spark, odd_data)
    notifications_df = (
        list_files(spark, lake).selectExpr("*", "explode(array(1, 2))").drop("col")
    )
    run_with_crashes(
        partial(incident_files.follow_incident_files, lake=lake), notifications_df
    )
    assert_rows(incident_files.read_live_trend(store), reference_yearly_trend(odd_data))
    loaded_df = store.read(incident_files.LIVE_INCIDENTS).drop("other_columns")
    assert_rows(loaded_df, (row.values() for row in reference_load_incidents(odd_data)))
    assert store.read(incident_files.LIVE_REJECTED).count() == 6


def test_running_stream_ingests_newly_enqueued_files(spark, store, tmp_path):
    lake = write_files(tmp_path / "lake", {"notes.txt": b""})
    feed_dir = tmp_path / "feed"
    incident_files.enqueue_new_files(spark, lake, feed_dir)
    notifications_df = read_feed(spark, feed_dir, LISTING_SCHEMA)
    query = incident_files.follow_incident_files(
        store, notifications_df, tmp_path / "checkpoint", "100 milliseconds", lake=lake
    )
    try:
        for file_number in (1, 2):
            write_files(
                lake,
                {
                    f"incidents/{file_number}.csv": make_incident_csv(
                        [make_incident(file_number)]
                    )
                },
            )
            incident_files.enqueue_new_files(spark, lake, feed_dir)
            query.processAllAvailable()
            assert (
                incident_files.read_live_trend(store).first().total_attacks
                == file_number
            )
    finally:
        query.stop()
    assert spark.read.parquet(str(feed_dir)).count() == 2


@pytest.mark.parametrize("tables", ["sample_data", "no_data"])
def test_streaming_trend_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        streams.stream_incident_files(spark, data_dir), reference_yearly_trend(data_dir)
    )


def test_late_outcome_recomputes_only_affected_day(spark, store, tmp_path, monkeypatch):
    recomputed_days = []

    def spy_failure_windows(attempts_df):
        recomputed_days.append({row.day.day for row in attempts_df.collect()})
        return failure_windows(attempts_df)

    monkeypatch.setattr(
        "havenmart.streaming.outcomes.failure_windows", spy_failure_windows
    )
    (tmp_path / "feed").mkdir()
    for name, rows in {
        "a": [outcome(day, day) for day in (1, 2, 3)],
        "b": [outcome(4, 1)],
    }.items():
        pq.write_table(
            make_arrow_table("task_outcomes", rows),
            tmp_path / "feed" / f"{name}.parquet",
        )
        stream_df = read_feed(spark, tmp_path / "feed", SCHEMAS["task_outcomes"])
        follow_failures(store, stream_df, tmp_path / "checkpoint").awaitTermination()
    assert recomputed_days == [{1, 2, 3}, {1}]
    assert collect_sorted_rows(read_failure_windows(store), "attempts") == [
        (1,),
        (1,),
        (2,),
    ]
