"""Global row numbering without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from havenmart.runtime import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str, first: int = 1
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers from ``first``, in ``order_by`` order.

    Rows are sorted in parallel and materialized with their position in their partition, so that
    losing an executor cannot renumber them. Offsets are derived from per-partition row counts.
    ``order_by`` must uniquely identify each row.
    """
    indexed = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = (
        indexed.groupBy("_partition").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_position
        first += row_count
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    return indexed.select(
        (col("_place") + partition_offset).alias(output_column), *df.columns
    )
