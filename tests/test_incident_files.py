"""Tests for incident CSV ingestion against the standard library's CSV reader."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest

from havenmart.plans.ingest import RAW_INCIDENTS, REJECTED_INCIDENTS, load_incidents
from havenmart.queries.ingest import (
    incident_csv_ingest,
    incident_extra_columns,
    incident_file_schemas,
    incident_rejections,
)
from havenmart.sources.csv_files import NULL_TOKENS, read_csv_records
from havenmart.sources.files import list_files
from havenmart.sources.incident_files import unpivot_extra_columns
from havenmart.sources.inputs import INCIDENT_COLUMNS
from tests.support import (
    assert_rows,
    parse_csv_records,
    make_incident,
    make_incident_csv,
    read_incident_payloads,
    reference_load_incidents,
    collect_sorted_rows,
    write_files,
)

DATA_FIXTURES = ["sample_data", "odd_data", "no_data"]


@pytest.mark.parametrize("tables", DATA_FIXTURES)
def test_ingest_matches_reference_loader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = (row.values() for row in reference_load_incidents(data_dir))
    assert_rows(incident_csv_ingest(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_rejected_count_equals_total_minus_accepted(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = read_incident_payloads(data_dir).items()
    total_counts = Counter(
        key for key, payload in files for _ in parse_csv_records(payload)[1:]
    )
    accepted_counts = Counter(
        row["source_key"] for row in reference_load_incidents(data_dir)
    )
    rejected_counts_df = (
        incident_rejections(spark, data_dir).groupBy("source_key").sum("records")
    )
    assert_rows(rejected_counts_df, (total_counts - accepted_counts).items())


@pytest.mark.parametrize("tables", DATA_FIXTURES)
def test_file_schemas_match_reference_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    file_counts = Counter()
    fields_by_column = defaultdict(list)
    for payload in read_incident_payloads(data_dir).values():
        header, *records = parse_csv_records(payload) or [[]]
        file_counts.update(header)
        for record in (record for record in records if len(record) == len(header)):
            for name, field in zip(header, record):
                fields_by_column[name].append(field)

    def profile_column(name):
        values = [field for field in fields_by_column[name] if field not in NULL_TOKENS]
        non_numeric_count = sum(
            not re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", v) for v in values
        )
        all_bigint = all(
            re.fullmatch(r"[+-]?\d+", v) and abs(int(v)) < 2**63 for v in values
        )
        data_type = (
            "string"
            if non_numeric_count or not values
            else "bigint" if all_bigint else "double"
        )
        return (
            name,
            file_counts[name],
            len(fields_by_column[name]) - len(values),
            len(values),
            non_numeric_count,
            data_type,
        )

    assert_rows(
        incident_file_schemas(spark, data_dir), map(profile_column, file_counts)
    )


@pytest.mark.parametrize("block_bytes", [3, 17, 1 << 20])
def test_parsed_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    # Fuzz with synthetic sequences of quotes, commas and line endings; most are malformed CSV.
    rng = random.Random(block_bytes)
    tokens = [
        '"',
        '""',
        ",",
        ',"',
        '",',
        '"\n',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é",
        "text",
        "1,2\n",
    ]
    headers = ["a,b\n", "\n\r\n\nb,a\r\n", '"x\ny",a\n', "a\n"]
    files = {
        f"{file_number}.csv": (
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 40)))
        ).encode("iso-8859-1")
        for file_number in range(150)
    }
    expected = Counter()
    expected_malformed = Counter()
    for key, payload in files.items():
        header, *records = parse_csv_records(payload)
        for record in records:
            if len(record) == len(header):
                expected[
                    key, frozenset(zip(header, [field or None for field in record]))
                ] += 1
            else:
                expected_malformed[key] += 1

    listing = list_files(spark, write_files(tmp_path, files))
    rows = read_csv_records(listing, tmp_path, ["a"], block_bytes).collect()
    valid_rows = [row for row in rows if row.malformed_record is None]
    actual = (
        (r.source_key, frozenset([("a", r.a), *r.other_columns.items()]))
        for r in valid_rows
    )
    assert Counter(actual) == expected
    assert (
        Counter(row.source_key for row in rows if row.malformed_record is not None)
        == expected_malformed
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    rows = (make_incident(eventid, summary='two\n"lines"') for eventid in range(2000))
    listing = list_files(
        spark, write_files(tmp_path, {"all.csv": make_incident_csv(rows)})
    )
    records_df = read_csv_records(listing, tmp_path, ["eventid"], block_bytes=5000)
    partition_counts = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 2000
    assert len(partition_counts) >= min(2, spark.sparkContext.defaultParallelism)


def test_file_appended_after_listing_is_read_to_eof(spark, tmp_path):
    listing = list_files(spark, write_files(tmp_path, {"a.csv": b"a\n1"}))
    write_files(tmp_path, {"a.csv": b"a\n12\n3\n"})
    assert collect_sorted_rows(read_csv_records(listing, tmp_path, ["a"]), "a") == [
        ("12",),
        ("3",),
    ]


def test_missing_bucket_raises_instead_of_loading_empty_table(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_incidents(store, tmp_path / "laek")
    assert RAW_INCIDENTS not in store


def test_load_keeps_extra_columns_quarantines_invalid_records_and_overwrites(
    store, tmp_path
):
    rows = [
        make_incident(1, damage="NA", desk=" x"),
        make_incident(2, nkill="few", iday="?", desk="y"),
    ]
    payload = (
        make_incident_csv(rows, ["desk", *INCIDENT_COLUMNS, "damage"])
        + b'3,"too\nshort"\n'
    )
    lake = write_files(tmp_path / "lake", {"incidents/a.csv": payload})
    for _ in range(2):
        load_incidents(store, lake)
    valid_rows = collect_sorted_rows(
        store.read(RAW_INCIDENTS), "source_key", "eventid", "other_columns"
    )
    assert valid_rows == [("incidents/a.csv", 1, {"desk": " x", "damage": None})]
    non_numeric_row, short_row = collect_sorted_rows(store.read(REJECTED_INCIDENTS))
    assert non_numeric_row[:2] == ("incidents/a.csv", "not a number: iday, nkill")
    assert json.loads(non_numeric_row[2])["nkill"] == "few"
    assert short_row == ("incidents/a.csv", "wrong number of fields", '3,"too\nshort"')


def test_unterminated_quote_is_reported_as_malformed_with_byte_range(spark, tmp_path):
    # The first file is deliberately corrupted for the test; the second has no line feed to split on.
    valid_csv = b"a,b\n" + b'1,"x\ny"\n' * 100
    unterminated = b'2,"open\n' + b"3,z\n" * 5000
    files = {
        "open.csv": valid_csv + unterminated,
        "returns.csv": b"a,b\r" + b"4,z\r" * 1000,
    }
    listing = list_files(spark, write_files(tmp_path, files))
    records_df = read_csv_records(
        listing, tmp_path, ["a"], block_bytes=300, runaway_bytes=1000
    )
    expected_message = f"a runaway record from byte {len(valid_csv)} to byte {len(valid_csv + unterminated)}"
    assert Counter(collect_sorted_rows(records_df, "a", "malformed_record")) == {
        ("1", None): 100,
        (None, expected_message): 1,
        ("4", None): 1000,
    }


def test_extra_columns_are_stored_with_inferred_types_and_unique_names(
    spark, store, tmp_path
):
    first_extras = {
        "n": "+07",
        "x": "1",
        "Desk": " a",
        "desk": "NA",
        "CITY": "2",
        "a.`b": "3",
    }
    second_extras = {"x": "2.5e1", "reason": "r", "kept": "k"}
    files = {
        f"incidents/{eventid}.csv": make_incident_csv(
            [make_incident(eventid) | extras], ["eventid", *extras]
        )
        for eventid, extras in enumerate([first_extras, second_extras])
    }
    load_incidents(store, write_files(tmp_path / "lake", files), typed=True)
    store.register_views()
    result_df = spark.sql(
        "SELECT eventid, n, x, Desk, desk_2, CITY_2, reason_2 FROM raw_incidents"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 7, 1.0, " a", None, 2, None),
        (1, None, 25.0, None, None, None, "r"),
    ]
    unpivoted_df = unpivot_extra_columns(store.read(RAW_INCIDENTS))
    assert unpivoted_df.count() == 2 * len(first_extras | second_extras)
    assert (
        "incidents/0.csv",
        0,
        "a.`b",
        "bigint",
        3,
        None,
        None,
    ) in collect_sorted_rows(unpivoted_df)


@pytest.mark.parametrize("tables", DATA_FIXTURES)
def test_casting_preserves_record_count_and_uses_inferred_types(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inferred_types = collect_sorted_rows(
        incident_file_schemas(spark, data_dir), "column_name", "inferred_type"
    )
    record_count = len(reference_load_incidents(data_dir))
    assert_rows(
        incident_extra_columns(spark, data_dir)
        .groupBy("column_name", "stored_type")
        .count(),
        [
            (name, data_type, record_count)
            for name, data_type in inferred_types
            if name not in INCIDENT_COLUMNS
        ],
    )
