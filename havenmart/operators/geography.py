"""Grid density, hotspots and city rankings. All operators take incidents with location columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    try_divide,
)

from havenmart.functions.places import is_valid_coordinate
from havenmart.operators.components import label_connected_components
from havenmart.operators.staging import UNKNOWN
from havenmart.runtime import materialize

FINEST_CELL_DEGREES = 0.25
# Cell size at each zoom level, as a multiple of the finest cell size.
ZOOM_FACTORS = (16, 4, 1)
# Exceeds the number of grid columns, so a column offset never wraps into another row.
_CELL_ID_ROW_STRIDE = 2048


def _aggregate_finest_cells(incidents: DataFrame) -> DataFrame:
    """Aggregate incidents per grid cell, giving at most 721 x 1,441 rows for any input size."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        incidents.filter(is_valid_coordinate(latitude, longitude))
        .groupBy(
            floor(latitude / FINEST_CELL_DEGREES).alias("cell_row"),
            floor(longitude / FINEST_CELL_DEGREES).alias("cell_col"),
        )
        .agg(
            count("*").alias("incidents"),
            F.sum("killed").alias("killed"),
            F.max("year").alias("last_year"),
        )
    )


def compute_grid_density(incidents: DataFrame) -> DataFrame:
    """Count incidents and deaths per grid cell at each zoom level by rolling up the finest cells."""
    zoom_factor = col("factor")
    return (
        _aggregate_finest_cells(incidents)
        .withColumn("factor", explode(lit(list(ZOOM_FACTORS))))
        .groupBy(
            (zoom_factor * FINEST_CELL_DEGREES).alias("cell_degrees"),
            floor(col("cell_row") / zoom_factor).alias("cell_row"),
            floor(col("cell_col") / zoom_factor).alias("cell_col"),
        )
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("killed").alias("killed"),
            F.max("last_year").alias("last_year"),
        )
    )


def find_hotspots(incidents: DataFrame, min_incidents: int = 3) -> DataFrame:
    """Label each dense cell with its hotspot, a connected component of adjacent dense cells.

    A cell is dense if it has at least ``min_incidents``. A hotspot is identified by the cell with
    the lowest id. Its size is bounded by the grid, so a window aggregation is safe.
    """
    dense_cells = materialize(
        _aggregate_finest_cells(incidents)
        .filter(col("incidents") >= min_incidents)
        .selectExpr("cell_row", "cell_col", "incidents")
        .withColumn("cell", col("cell_row") * _CELL_ID_ROW_STRIDE + col("cell_col"))
    )
    neighbor_offsets = lit(
        [1, _CELL_ID_ROW_STRIDE - 1, _CELL_ID_ROW_STRIDE, _CELL_ID_ROW_STRIDE + 1]
    )
    edges = (
        dense_cells.select(
            col("cell").alias("origin"), explode(neighbor_offsets).alias("step")
        )
        .selectExpr("origin", "origin + step AS cell")
        .join(dense_cells, "cell", "left_semi")
    )
    hotspot_window = Window.partitionBy("component")
    return label_connected_components(dense_cells, "cell", edges).select(
        "cell_row",
        "cell_col",
        "incidents",
        min_by("cell_row", "cell").over(hotspot_window).alias("hotspot_row"),
        min_by("cell_col", "cell").over(hotspot_window).alias("hotspot_col"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("incidents").over(hotspot_window).alias("hotspot_incidents"),
    )


def rank_cities_by_deaths(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's top cities by deaths, with their share of deaths in its known cities.

    The rank filter directly follows the window so that Spark applies the limit in each task
    before shuffling by country.
    """
    city_totals = materialize(
        incidents.filter(col("city_name") != UNKNOWN)
        .groupBy("country_name", "city_name")
        .agg(count("*").alias("incidents"), F.sum("killed").alias("total_killed"))
    )
    rank_window = Window.partitionBy("country_name").orderBy(
        desc("total_killed"), desc("incidents"), "city_name"
    )
    ranked = city_totals.withColumn("city_rank", row_number().over(rank_window))
    country_totals = city_totals.groupBy("country_name").agg(
        F.sum("total_killed").alias("country_killed")
    )
    return (
        ranked.filter(col("city_rank") <= top_n)
        .join(country_totals, "country_name")
        .select(
            "country_name",
            "city_rank",
            "city_name",
            "incidents",
            "total_killed",
            try_divide("total_killed", "country_killed").alias("killed_share"),
        )
    )
