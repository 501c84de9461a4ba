"""Build the warehouse with write-audit-publish: tables go live only after their keys are validated."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import DataFrame

from havenmart.operators import dimensions, mart
from havenmart.operators.constraints import (
    FACT_TABLE,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    find_batch_violations,
    find_key_violations,
    count_batch_violations,
)
from havenmart.operators.dimensions import (
    COUNTRY,
    DATE,
    ECONOMY,
    LOCATION,
    LOOKUP_DIMENSIONS,
    NARRATIVE,
)
from havenmart.operators.staging import (
    register_temp_view,
    located,
    stage_attacks,
    stage_economy,
)
from havenmart.runtime import materialize, run_concurrently
from havenmart.sources.store import MissingTable, TableFiles, TableStore

log = logging.getLogger(__name__)

MART = "mart_risk_analysis"
STAR_TABLES = tuple(PRIMARY_KEYS)
WAREHOUSE_TABLES = (*STAR_TABLES, MART)
REFUSED_INCIDENTS = "refused_incidents"

_MAX_VIOLATIONS_IN_MESSAGE = 10


class KeyViolation(ValueError):
    """Raised on a primary or foreign key violation. ``violations`` lists every offending key."""

    def __init__(self, violations: DataFrame, examples: Iterable[str]):
        super().__init__(
            f"nothing was published, because of keys such as {'; '.join(examples)}"
        )
        self.violations = violations


@dataclass(frozen=True)
class BatchValidationResult:
    """Row and violation counts for a batch, and whether it was published."""

    staged_rows: int
    null_ids: int
    repeated_ids: int
    impossible_dates: int

    @property
    def published(self) -> bool:
        return not (self.null_ids or self.repeated_ids or self.impossible_dates)


def get_warehouse_builders(
    attacks: DataFrame, economy: DataFrame, tables: Sequence[str] = WAREHOUSE_TABLES
) -> dict[str, Callable[[], DataFrame]]:
    """Map each of ``tables`` to a function that builds it from the two staging views.

    No table depends on another, so all can be written concurrently. The six small dimensions
    share one scan, which is triggered by whichever is built first.
    """
    prices = mart.aggregate_annual_prices(economy)
    small_dims = [
        dim
        for dim in (*LOOKUP_DIMENSIONS, DATE)
        if dim.table in tables or dim == COUNTRY
    ]
    shared_scan = cache(
        lambda: materialize(dimensions.distinct_attributes(attacks, small_dims))
    )
    scan_lock = threading.Lock()

    def build_small_dimension(dimension: dimensions.Dimension) -> DataFrame:
        with scan_lock:
            members = shared_scan().filter(f"dimension = '{dimension.name}'")
        return dimensions.add_surrogate_key(members, dimension)

    builders = {
        dim.table: partial(build_small_dimension, dim) for dim in small_dims
    } | {
        LOCATION.table: partial(dimensions.location_dimension, attacks),
        NARRATIVE.table: partial(dimensions.narrative_dimension, attacks),
        ECONOMY.table: lambda: dimensions.build_economy_dimension(
            prices, build_small_dimension(COUNTRY)
        ),
        FACT_TABLE: partial(dimensions.attack_facts, attacks, prices),
        MART: lambda: mart.build_risk_mart(
            mart.security_metrics(located(attacks)), prices
        ),
    }
    return {name: builders[name] for name in tables}


def build_warehouse(
    store: TableStore, raw_incidents: DataFrame, raw_prices: DataFrame
) -> None:
    """Rebuild all eleven tables and register them, along with the staging views, for SQL queries.

    A key violation or an invalid date fails the build and leaves the live tables unchanged.
    """
    attacks = register_temp_view(stage_attacks(raw_incidents), "stg_attacks")
    economy = register_temp_view(stage_economy(raw_prices), "stg_economy")
    build_tables(store, attacks, economy, WAREHOUSE_TABLES)


def build_tables(
    store: TableStore, attacks: DataFrame, economy: DataFrame, tables: Sequence[str]
) -> None:
    """Write, validate, publish and register the given warehouse tables from staged rows."""
    builders = get_warehouse_builders(attacks, economy, tables)

    def write_table(name: str) -> TableFiles:
        return store.write(name, builders[name]())

    table_files = run_concurrently(
        store.spark, *(partial(write_table, name) for name in tables)
    )
    validate_and_publish(store, dict(zip(tables, table_files)))
    store.register_views(tables)


def validate_and_publish(
    store: TableStore, new_tables: Mapping[str, TableFiles]
) -> None:
    """Validate key constraints across the new and remaining live tables, then publish.

    A table whose parent is neither new nor live cannot be validated and is rejected.
    """
    candidate_release = store.release() | dict(new_tables)
    for child, parent in FOREIGN_KEYS:
        if child in new_tables and parent not in candidate_release:
            raise MissingTable(f"{child} cannot be published without {parent}")
    foreign_keys = [
        key
        for key in FOREIGN_KEYS
        if set(key) <= set(candidate_release) and set(key) & set(new_tables)
    ]
    new_and_parent_tables = {*new_tables, *(key.parent for key in foreign_keys)}
    primary_keys = {
        table: key
        for table, key in PRIMARY_KEYS.items()
        if table in new_and_parent_tables
    }
    if primary_keys:
        tables_to_validate = {*primary_keys, *(key.child for key in foreign_keys)}
        tables = {
            name: store.open(candidate_release[name]) for name in tables_to_validate
        }
        violations = find_key_violations(tables, primary_keys, foreign_keys)
        if sample_rows := violations.orderBy("table_name", "key").take(
            _MAX_VIOLATIONS_IN_MESSAGE
        ):
            examples = (
                f"{row.key} in {row.table_name} ({row.problem})" for row in sample_rows
            )
            raise KeyViolation(violations, examples)
    store.publish(new_tables)


def rebuild_if_valid(
    store: TableStore, batch: DataFrame, raw_prices: DataFrame
) -> BatchValidationResult:
    """Rebuild the warehouse from a full batch of incidents if its IDs and dates are valid.

    A rejected batch is neither repaired nor loaded. Its offending IDs are published as
    ``refused_incidents``, and the warehouse is left unchanged.
    """
    attacks = stage_attacks(batch)
    validation = BatchValidationResult(*count_batch_violations(attacks).first())
    if validation.published:
        build_warehouse(store, batch, raw_prices)
    else:
        store.replace(REFUSED_INCIDENTS, find_batch_violations(attacks))
        log.warning("refused a delivery: %s; see %s", validation, REFUSED_INCIDENTS)
    return validation


def append_new_locations(store: TableStore, attacks: DataFrame) -> DataFrame:
    """Append new locations from staged incidents to the location dimension, and return them."""
    existing_files = store.files(LOCATION.table)
    incoming = dimensions.location_dimension(attacks)
    new_files = store.write(
        LOCATION.table,
        incoming.join(store.open(existing_files), LOCATION.id, "left_anti"),
    )
    countries = store.read(COUNTRY.table).union(
        dimensions.build_lookup_dimension(attacks, COUNTRY)
    )
    country_files = store.write(COUNTRY.table, countries.distinct())
    validate_and_publish(
        store,
        {LOCATION.table: existing_files + new_files, COUNTRY.table: country_files},
    )
    return store.open(new_files)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    counts = (
        table.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)
