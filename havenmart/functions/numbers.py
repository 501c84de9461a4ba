"""Guards against floating-point rounding error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def is_constant(column: str) -> Column:
    """Return an aggregate that is true when a group has a single distinct value.

    Compares min and max because rounding can leave the variance slightly off 0.
    """
    return F.min(column) == F.max(column)
