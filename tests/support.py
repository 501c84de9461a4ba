"""Test data builders and assertion helpers."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from havenmart.runtime import create_small_df
from havenmart.sources.inputs import INCIDENT_COLUMNS, INCIDENT_TYPES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_incident(eventid: int | None, **overrides) -> dict:
    """Build an incident row with coordinates; ``overrides`` replace the default field values."""
    base_values = (2001, 3, 5, "Arden", "North", "Alpha", 10.0, 20.0, 1.0, 2.0)
    descriptive_values = ("Raid", "Depot", "Grey Band", "Blade", "Something happened.")
    return (
        dict(
            zip(
                INCIDENT_COLUMNS,
                (eventid, *base_values, *descriptive_values),
                strict=True,
            )
        )
        | overrides
    )


def update(update_id: int, eventid: int | None, day: int = 1, **overrides) -> dict:
    """Build an incident update row dated on the given ``day`` of August 2021."""
    metadata = {
        "update_id": update_id,
        "changed_at": datetime(2021, 8, day),
        "withdrawn": False,
    }
    return metadata | make_incident(eventid) | overrides


def make_withdrawal(update_id: int, eventid: int | None, day: int = 1) -> dict:
    return update(
        update_id, eventid, day, **dict.fromkeys(INCIDENT_COLUMNS[1:]), withdrawn=True
    )


def price(country: str, period: str, value: float | None) -> dict:
    year = int(period[:4])
    return {
        "country": country,
        "period": period,
        "real_house_price_index": value,
        "year": year,
    }


def make_sdmx_body(
    countries: Sequence[str], periods: Sequence[str], series: Mapping[str, Mapping]
) -> str:
    """Build an SDMX-JSON response body; ``series`` maps series keys to their observations."""
    dimensions = {
        "series": [
            {"values": [{"name": name} for name in countries]},
            {"values": [{"id": "Q"}]},
        ],
        "observation": [{"values": [{"id": period} for period in periods]}],
    }
    dataset = {
        "series": {key: {"observations": values} for key, values in series.items()}
    }
    return json.dumps({"dataSets": [dataset], "structure": {"dimensions": dimensions}})


def reply(fetch_id: int, body: str | None, day: int = 1, status: int = 200) -> dict:
    metadata = {"fetch_id": fetch_id, "fetched_at": datetime(2021, 8, day)}
    return metadata | {"http_status": status, "response_body": body}


def outcome(outcome_id: int, day: int = 1, **overrides) -> dict:
    """Build a task outcome row for a successful first attempt on the given ``day`` of August 2021."""
    return {
        "outcome_id": outcome_id,
        "dag_id": "site_a",
        "task_id": "load_prices",
        "status": "SUCCESS",
        "execution_date": datetime(2021, 8, day),
        "try_number": 1,
        "duration": 2.5,
        "exception": None,
        "reported_at": datetime(2021, 8, day, 1),
    } | overrides


def make_incident_csv(
    rows: Iterable[Mapping], columns: Sequence[str] = INCIDENT_COLUMNS
) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode("iso-8859-1")


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_series_df(
    spark: SparkSession, counts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build a yearly time series per country, starting in 2000. Years with a count of 0 are omitted."""
    rows = [
        (country, year, float(count))
        for country, values in counts.items()
        for year, count in enumerate(values, 2000)
        if count
    ]
    return create_small_df(
        spark, rows, "country_name string, year bigint, attack_count double"
    )


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, bytes]) -> Path:
    for key, content in files.items():
        (directory / key).parent.mkdir(parents=True, exist_ok=True)
        (directory / key).write_bytes(content)
    return directory


def read_files(directory: Path) -> dict[str, bytes]:
    file_paths = (path for path in directory.rglob("*") if path.is_file())
    return {
        path.relative_to(directory).as_posix(): path.read_bytes() for path in file_paths
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def parse_csv_records(payload: bytes) -> list[list[str]]:
    """Parse a CSV payload with the standard library and return its records, header first."""
    csv.field_size_limit(1 << 30)
    return list(
        filter(None, csv.reader(io.StringIO(payload.decode("iso-8859-1"), newline="")))
    )


def read_incident_payloads(data_dir: str) -> dict[str, bytes]:
    predicate = "object_key LIKE 'incidents/%.csv'"
    return dict(
        fetch_sql_rows(
            data_dir, f"SELECT object_key, payload FROM lake_objects WHERE {predicate}"
        )
    )


def reference_load_incidents(data_dir: str) -> list[dict]:
    """Parse the bucket's incident files row by row and return the valid records."""

    def parse(text: str, data_type: str):
        if text in ("", "NA", "N/A", "NULL", "NaN"):
            return None
        if data_type != "string" and not re.fullmatch(r"[-+.0-9eE]+", text):
            raise ValueError(text)
        if data_type == "bigint" and abs(int(text)) >= 2**63:
            raise ValueError(text)
        return {"bigint": int, "double": float, "string": str}[data_type](text)

    valid_records = []
    for key, payload in read_incident_payloads(data_dir).items():
        header, *records = parse_csv_records(payload) or [[]]
        for record in records:
            try:
                fields = dict(zip(header, record, strict=True))
                typed_fields = {
                    name: parse(fields.get(name, ""), t)
                    for name, t in INCIDENT_TYPES.items()
                }
            except ValueError:
                continue
            valid_records.append({"source_key": key} | typed_fields)
    return valid_records


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_sort_key(value) -> str:
        return (
            f"{round(value, 9) + 0.0:.6e}" if isinstance(value, float) else repr(value)
        )

    return sorted(
        map(tuple, rows), key=lambda row: [to_sort_key(value) for value in row]
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within floating-point tolerance."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, int | float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows(df, (row.values() for row in expected.to_pylist()))
