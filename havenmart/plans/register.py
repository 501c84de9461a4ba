"""The incident register: a merge-on-read table that accepts corrections without a full reload.

Rewriting all incidents for each batch would cost as much as a reload. The register therefore
consists of two tables with the same schema: a compacted table with one row per incident, and a
small delta table of updates accepted since the last compaction. Reads merge the two, and the
delta is periodically merged into the compacted table.

Every row stores the version that wrote it, and withdrawals are kept as tombstones. An update is
accepted only if it is newer than the stored row, so batches can be replayed or arrive out of order.

Corrections also survive a reload: the register tracks which raw tables it was built from, and
reapplies its corrections on top of newer ones when they are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from havenmart.operators.changes import (
    as_unversioned,
    filter_newer_updates,
    overlay_updates,
    winning_updates,
)
from havenmart.operators.groups import bloom_semi_join
from havenmart.operators.mart import (
    apply_risk_mart_delta,
    aggregate_annual_prices,
    build_risk_mart,
    security_metrics,
)
from havenmart.operators.quality import add_rule_violations
from havenmart.operators.staging import located, stage_attacks, stage_economy
from havenmart.plans.ingest import RAW_INCIDENTS, RAW_PRICES
from havenmart.plans.warehouse import BatchValidationResult, rebuild_if_valid
from havenmart.sources.inputs import INCIDENT_COLUMNS, SCHEMAS
from havenmart.sources.store import Release, TableFiles, TableStore

REGISTER_COMPACTED = "incident_register"
REGISTER_DELTA = "incident_register_recent"
UPDATES_WITHOUT_ID = "updates_without_id"
LIVE_MART = "live_risk_mart"
LIVE_PRICES = "live_risk_mart_prices"
ACCEPTED_UPDATES = "accepted_updates"
QUARANTINED_UPDATES = "quarantined_updates"

# Snapshots of the raw tables the register was last built from are retained under these names.
_BASE_TABLE_BY_RAW_TABLE = {
    RAW_INCIDENTS: "incident_register_base",
    RAW_PRICES: "live_risk_mart_price_base",
}
# Columns the mart does not use, which can be pruned when updating it.
_NON_MART_COLUMNS = (
    "nwound",
    "attacktype1_txt",
    "targtype1_txt",
    "gname",
    "weaptype1_txt",
    "summary",
)

_UPDATE_SCHEMA = SCHEMAS["incident_updates"]
_REGISTER_COLUMNS = ("update_id", "changed_at", "withdrawn", *INCIDENT_COLUMNS)


def validate_updates(store: TableStore, updates: DataFrame) -> None:
    """Deduplicate a batch of updates and split it into accepted and quarantined rows.

    The accepted table is overwritten, ready to be merged. Invalid updates are appended to the
    quarantine table with their ``broken_rules``.
    """
    quarantined = store.read(QUARANTINED_UPDATES, or_empty=_UPDATE_SCHEMA)
    checked = add_rule_violations(
        updates.distinct().join(quarantined, "update_id", "left_anti")
    )
    valid, invalid = store.write_split(
        "checked_updates", checked, size("broken_rules") == 0
    )
    store.publish(
        replace={ACCEPTED_UPDATES: valid.select(updates.columns)},
        append={QUARANTINED_UPDATES: invalid},
    )


@dataclass(frozen=True)
class IncidentRegister:
    """Manages the stored register and, if loaded with prices, keeps the live risk mart in sync.

    After ``tidy_after`` batches the delta table is compacted. If its row count has reached
    ``fold_share`` of the compacted table's, it is merged into that table instead.
    """

    store: TableStore
    tidy_after: int = 16
    fold_share: float = 0.1

    def exists(self) -> bool:
        return REGISTER_COMPACTED in self.store or REGISTER_DELTA in self.store

    def load(
        self, raw_incidents: DataFrame, raw_prices: DataFrame | None = None
    ) -> None:
        """Reset the register from a full snapshot. Any update counts as newer than its rows."""
        self._rebuild(
            self.store.release(), as_unversioned(raw_incidents), None, raw_prices
        )

    def catch_up(self) -> None:
        """Rebase the register and live mart on the store's raw tables if those were replaced."""
        release = self.store.release()
        raw_prices = (
            self.store.open(release[RAW_PRICES]) if RAW_PRICES in release else None
        )
        if _is_raw_table_replaced(release, RAW_INCIDENTS):
            self._rebuild(release, *self._tables(release), raw_prices)
        elif _is_raw_table_replaced(release, RAW_PRICES):
            prices = aggregate_annual_prices(stage_economy(raw_prices))
            mart = _recompute_mart(overlay_updates(*self._tables(release)), prices)
            written_tables = self.store.write_all(
                {LIVE_PRICES: prices, LIVE_MART: mart}
            )
            self.store.publish(written_tables | _get_base_tables(release))

    def read(self) -> DataFrame:
        """Return current, non-withdrawn incidents with their ``update_id`` and ``changed_at``."""
        return (
            overlay_updates(*self._tables()).filter("NOT withdrawn").drop("withdrawn")
        )

    def merge(self, updates: DataFrame) -> None:
        """Atomically apply a batch of updates to the register and the live mart.

        Updates with a null ``eventid`` are routed to ``updates_without_id``.
        """
        self.catch_up()
        compacted, delta = self._tables()
        updates = updates.select(*_REGISTER_COLUMNS)
        unkeyed = updates.filter("eventid IS NULL").distinct()
        existing_unkeyed = self.store.read(UPDATES_WITHOUT_ID, or_empty=_UPDATE_SCHEMA)
        to_append = self.store.write_all(
            {
                REGISTER_DELTA: filter_newer_updates(updates, compacted.union(delta)),
                UPDATES_WITHOUT_ID: unkeyed.join(
                    existing_unkeyed, "update_id", "left_anti"
                ),
            }
        )
        to_replace = {}
        if LIVE_MART in self.store:
            new_updates = self.store.open(to_append[REGISTER_DELTA])
            to_replace[LIVE_MART] = self._write_mart(compacted, delta, new_updates)
        self.store.publish(to_replace, to_append)
        if len(self.store.files(REGISTER_DELTA).folders) >= self.tidy_after:
            self.tidy()

    def tidy(self) -> None:
        """Compact the register to speed up reads, without changing any incident."""
        compacted, delta = self._tables()
        if delta.count() < self.fold_share * compacted.count():
            self.store.replace(REGISTER_DELTA, winning_updates(delta))
        else:
            merged_files = self.store.write(
                REGISTER_COMPACTED, overlay_updates(compacted, delta)
            )
            self.store.publish(
                {
                    REGISTER_COMPACTED: merged_files,
                    REGISTER_DELTA: TableFiles(delta.schema, ()),
                }
            )

    def _write_mart(
        self, compacted: DataFrame, delta: DataFrame, new_updates: DataFrame
    ) -> TableFiles:
        """Write the live mart, counting ``new_updates`` in place of the rows they supersede."""
        superseded = get_superseded_rows(compacted.union(delta), new_updates)
        mart, prices = self.store.read_all([LIVE_MART, LIVE_PRICES]).values()
        updated_mart = apply_risk_mart_delta(
            mart,
            prices,
            _filter_mart_incidents(superseded),
            _filter_mart_incidents(new_updates),
        )
        files = self.store.write(LIVE_MART, updated_mart)
        if self.store.open(files).filter("total_killed IS NULL").isEmpty():
            return files
        merged = overlay_updates(compacted, delta.unionByName(new_updates))
        return self.store.write(LIVE_MART, _recompute_mart(merged, prices))

    def _rebuild(
        self,
        release: Release,
        compacted: DataFrame,
        corrections: DataFrame | None,
        raw_prices: DataFrame | None,
    ) -> None:
        tables = {REGISTER_COMPACTED: compacted}
        current_rows = compacted
        if corrections is not None:
            tables[REGISTER_DELTA] = winning_updates(corrections)
            current_rows = overlay_updates(compacted, corrections)
        if raw_prices is not None:
            tables[LIVE_PRICES] = aggregate_annual_prices(stage_economy(raw_prices))
        elif LIVE_PRICES in release:
            tables[LIVE_PRICES] = self.store.open(release[LIVE_PRICES])
        if LIVE_PRICES in tables:
            tables[LIVE_MART] = _recompute_mart(current_rows, tables[LIVE_PRICES])
        empty_delta = {REGISTER_DELTA: TableFiles(compacted.schema, ())}
        self.store.publish(
            empty_delta | self.store.write_all(tables) | _get_base_tables(release)
        )

    def _tables(self, release: Release | None = None) -> tuple[DataFrame, DataFrame]:
        """Return compacted and delta rows, or after a reload, the new rows and all corrections."""
        release = self.store.release() if release is None else release
        compacted, delta = self.store.read_all(
            [REGISTER_COMPACTED, REGISTER_DELTA], _UPDATE_SCHEMA, release
        ).values()
        if not _is_raw_table_replaced(release, RAW_INCIDENTS):
            return compacted, delta
        corrections = compacted.filter("update_id IS NOT NULL").union(delta)
        return as_unversioned(self.store.open(release[RAW_INCIDENTS])), corrections


def rebuild_with_corrections(store: TableStore) -> BatchValidationResult:
    """Rebuild the warehouse from the latest raw tables, with all merged corrections applied.

    The build scans the incidents several times, so they are first materialized to an unpublished
    table.
    """
    incidents = IncidentRegister(store).read()
    raw_prices = store.read(RAW_PRICES)
    corrected_files = store.write(
        "corrected_incidents", incidents.select(*INCIDENT_COLUMNS)
    )
    return rebuild_if_valid(store, store.open(corrected_files), raw_prices)


def get_superseded_rows(register_rows: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Return the latest existing row for each incident in ``new_updates``.

    Only the mart's columns are read, and the rest are returned as null. Only rows for the updated
    incidents are shuffled.
    """
    latest = winning_updates(
        bloom_semi_join(register_rows.drop(*_NON_MART_COLUMNS), new_updates, "eventid")
    )
    return latest.withColumns(
        {c: lit(None).cast(register_rows.schema[c].dataType) for c in _NON_MART_COLUMNS}
    )


def _get_base_tables(release: Release) -> Release:
    return {
        base: release[raw]
        for raw, base in _BASE_TABLE_BY_RAW_TABLE.items()
        if raw in release
    }


def _is_raw_table_replaced(release: Release, raw_table: str) -> bool:
    return raw_table in release and release[raw_table] != release.get(
        _BASE_TABLE_BY_RAW_TABLE[raw_table]
    )


def _filter_mart_incidents(register_rows: DataFrame) -> DataFrame:
    """Stage register rows and keep only the incidents that the mart counts."""
    return located(stage_attacks(register_rows.filter("NOT withdrawn")))


def _recompute_mart(register_rows: DataFrame, prices: DataFrame) -> DataFrame:
    return build_risk_mart(
        security_metrics(_filter_mart_incidents(register_rows)), prices
    )
