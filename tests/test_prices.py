"""Tests for ingesting price API responses into the price index table."""

import pytest
from pyspark.errors import AnalysisException

from havenmart.operators.mart import aggregate_annual_prices
from havenmart.operators.staging import stage_economy
from havenmart.plans import ingest
from havenmart.sources.csv_export import read_csv_export
from havenmart.sources.inputs import SCHEMAS
from havenmart.sources.price_replies import (
    decode_responses,
    flatten_observations,
    write_landing_responses,
)
from tests.support import (
    assert_rows,
    make_sdmx_body,
    price,
    reply,
    collect_sorted_rows,
    table,
)

SDMX_BODY = make_sdmx_body(
    ["United States of America", "Korea", "Nowhere", "Empty"],
    ["2001-Q2", "2001-Q1", "1970-Q4"],
    {
        "0:0:0": {"0": [104.0, 0], "1": [100.0], "2": [55.0]},
        "1:0:0": {"0": [None], "1": [100]},
        "2:0:0": {"1": [120.0]},
        "3:0:0": {},
    },
)


@pytest.fixture
def loaded(spark, store, tmp_path):
    responses = [
        reply(1, SDMX_BODY),
        reply(2, SDMX_BODY[:40]),
        reply(3, SDMX_BODY, status=429),
    ]
    write_landing_responses(
        table(spark, "price_responses", responses), tmp_path / "replies"
    )
    ingest.load_prices(store, tmp_path / "replies")
    return store


def test_sdmx_response_aggregates_to_annual_means_with_normalized_country_names(loaded):
    assert loaded.read(ingest.RAW_PRICES).count() == 6
    assert_rows(
        aggregate_annual_prices(stage_economy(loaded.read(ingest.RAW_PRICES))),
        [
            ("United States", 2001, 102.0, 2),
            ("South Korea", 2001, 100.0, 1),
            ("Nowhere", 2001, 120.0, 1),
        ],
    )


def test_rejected_responses_retain_full_body_and_reason(loaded):
    rejected_rows = collect_sorted_rows(
        loaded.read(ingest.REJECTED_REPLIES), "fetch_id", "verdict", "response_body"
    )
    assert rejected_rows == [
        (2, "not_json", SDMX_BODY[:40]),
        (3, "http_error", SDMX_BODY),
    ]


def test_reload_overwrites_table_and_export(spark, loaded, tmp_path):
    rows_before = collect_sorted_rows(loaded.read(ingest.RAW_PRICES))
    ingest.load_prices(loaded, tmp_path / "replies")
    export_df = read_csv_export(
        spark, loaded.root / ingest.PRICE_EXPORT, SCHEMAS[ingest.RAW_PRICES]
    )
    assert (
        collect_sorted_rows(loaded.read(ingest.RAW_PRICES))
        == collect_sorted_rows(export_df)
        == rows_before
    )


def test_failed_load_leaves_table_unchanged(loaded, tmp_path):
    release_before = loaded.release()
    with pytest.raises(AnalysisException):
        ingest.load_prices(loaded, tmp_path / "no such folder")
    assert loaded.release() == release_before


def test_merge_prices_is_idempotent(spark, store):
    existing_rows = [price("Korea", "2001-Q2", 7.0), price("Korea", "2001-Q1", 100.0)]
    existing_rows.append(price("Arden", "1999-Q1", 1.0))
    store.replace(ingest.RAW_PRICES, table(spark, ingest.RAW_PRICES, existing_rows))
    responses_df = table(spark, "price_responses", [reply(1, SDMX_BODY)])

    def merge_and_collect():
        ingest.merge_prices(store, responses_df)
        change_counts_df = (
            store.read(ingest.PRICE_REVISIONS).groupBy("change_type").count()
        )
        return collect_sorted_rows(store.read(ingest.RAW_PRICES)), dict(
            change_counts_df.collect()
        )

    price_rows, change_counts = merge_and_collect()
    assert ("Korea", "2001-Q2", None, 2001) in price_rows
    assert change_counts == {"inserted": 4, "kept": 1, "revised": 1, "unchanged": 1}
    assert merge_and_collect() == (price_rows, {"kept": 1, "unchanged": 6})


def test_json_parsing_accepts_duplicate_keys_and_large_strings_but_rejects_trailing_text(
    spark,
):
    duplicate_key_prefix = '{"note": 1, "note": 2, '
    large_string_prefix = '{"note": "' + "x" * (21 << 20) + '", '
    verdict_by_body = {
        duplicate_key_prefix + SDMX_BODY[1:]: "ok",
        large_string_prefix + SDMX_BODY[1:]: "ok",
        duplicate_key_prefix + '"dataSets": []}': "wrong_layout",
        duplicate_key_prefix + SDMX_BODY[1:] + " x": "not_json",
        SDMX_BODY + ", 1": "not_json",
        '{"note": NaN}': "not_json",
    }
    decoded_df = decode_responses(
        table(spark, "price_responses", map(reply, range(9), verdict_by_body))
    )
    assert collect_sorted_rows(decoded_df, "fetch_id", "verdict") == list(
        enumerate(verdict_by_body.values())
    )
    assert collect_sorted_rows(
        flatten_observations(decoded_df).groupBy("fetch_id").count()
    ) == [(0, 6), (1, 6)]
