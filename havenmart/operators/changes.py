"""Apply upserts and deletes to the incident table, and compare table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when, xxhash64

from havenmart.operators.groups import get_latest_per_key, bloom_anti_join
from havenmart.sources.inputs import INCIDENT_COLUMNS

# Updates to the same incident are ordered by change time, with ties broken by update id.
VERSION_COLUMNS = ("changed_at", "update_id")


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each incident, which may be a withdrawal."""
    return get_latest_per_key(
        updates.filter("eventid IS NOT NULL"), ["eventid"], VERSION_COLUMNS
    )


def as_unversioned(incidents: DataFrame) -> DataFrame:
    """Convert a release's incidents to the update schema, with a null version that sorts lowest."""
    return incidents.selectExpr(
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS withdrawn",
        *INCIDENT_COLUMNS,
    )


def overlay_updates(base_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each incident into ``base_df``, keeping withdrawal rows."""
    unchanged = bloom_anti_join(base_df, updates, "eventid")
    return winning_updates(updates).unionByName(unchanged)


def apply_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the release with each incident's latest update applied as an upsert or delete."""
    merged = overlay_updates(as_unversioned(incidents), updates)
    return merged.filter("NOT withdrawn").select(*INCIDENT_COLUMNS)


def filter_newer_updates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incident's latest incoming update, unless ``stored`` has that version or newer."""
    version = struct(*VERSION_COLUMNS)
    stored_versions = (
        stored.filter("update_id IS NOT NULL")
        .join(incoming.select("eventid").distinct(), "eventid", "left_semi")
        .select(col("eventid").alias("stored_id"), version.alias("stored_version"))
    )
    is_stale = (col("eventid") == col("stored_id")) & (version <= col("stored_version"))
    return winning_updates(incoming).join(stored_versions, is_stale, "left_anti")


def diff_releases(old: DataFrame, new: DataFrame, key: str = "eventid") -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, listing the columns that changed.

    Both releases must have the same columns and unique keys. The comparison is null-safe.
    """
    value_columns = [name for name in old.columns if name != key]
    before, after = (
        release.select(key, struct(*value_columns).alias(side))
        for side, release in (("old", old), ("new", new))
    )
    diff_exprs = ", ".join(
        f"if(old.`{c}` <=> new.`{c}`, NULL, '{c}')" for c in value_columns
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = when(
        change_type == "changed", expr(f"concat_ws(',', {diff_exprs})")
    )
    return (
        before.join(after, key, "full")
        .filter("NOT (old <=> new)")
        .select(
            key,
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
    )


def fingerprint(df: DataFrame) -> tuple:
    """Return a row count and order-independent checksum to compare tables without a shuffle."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())
