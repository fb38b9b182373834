"""Multi-resolution spatial aggregation: fine cells for nearby sites, coarser ones for distant ones.

Cell sizes double at each grid level. A point is paired with a cell at the one level where that cell
is not a neighbour of its own but their parent cells are. Every site is therefore covered exactly
once, by a cell that is small relative to its distance, and the number of cells per point is bounded
regardless of the number of sites.
"""

from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
)

from skyledger.functions import geo
from skyledger.operators.proximity import NEAR_COLUMN_FORMAT, with_cartesian_coordinates

CELL_INDEX_COLUMNS = [f"index_{axis}" for axis in geo.AXES]
TILE_JOIN_KEYS = ["level", "tile"]

# Cells are joined on tiles four parent cells wide, so a search extending two parents in each
# direction overlaps eight tiles.
_TILE_BITS = 2


def explode_grid_levels(
    points: DataFrame, finest_cell_km: float, radius_km: float = geo.WORLD_CELL_KM
) -> DataFrame:
    """Explode each point to every grid `level` the radius requires, adding `CELL_INDEX_COLUMNS`."""
    max_level = max(
        ceil(log2(min(radius_km, geo.WORLD_CELL_KM / 4) / finest_cell_km)), 0
    )
    cell_size = finest_cell_km * F.pow(2.0, col("level"))
    return (
        with_cartesian_coordinates(points)
        .withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .withColumns(
            {
                index: floor(col(axis) / cell_size)
                for index, axis in zip(CELL_INDEX_COLUMNS, geo.AXES)
            }
        )
    )


def aggregate_cells(exploded_points: DataFrame, **sums: Column) -> DataFrame:
    """Compute the given sums and the centroid, weighted by `weight`, per level and cell."""
    centroid = [F.sum(col("weight") * col(axis)) / F.sum("weight") for axis in geo.AXES]
    totals = [F.sum(value).alias(name) for name, value in sums.items()]
    return exploded_points.groupBy("level", *CELL_INDEX_COLUMNS).agg(
        *geo.to_lat_lon(*centroid), *totals
    )


def explode_to_tiles(cells: DataFrame, max_offset: int = 0) -> DataFrame:
    """Explode each row to every `tile` containing a parent cell within `max_offset` of its own."""
    tile_cols = [f"_tile_{axis}" for axis in geo.AXES]
    for index, tile_col in zip(CELL_INDEX_COLUMNS, tile_cols):
        first, last = (
            shiftright(_parent_index(index) + offset, _TILE_BITS)
            for offset in (-max_offset, max_offset)
        )
        cells = cells.withColumn(
            tile_col, explode(sequence(first, last)) if max_offset else first
        )
    return cells.withColumn("tile", geo.cell_id(list(map(col, tile_cols)))).drop(
        *tile_cols
    )


def is_paired_at_level(max_offset: int) -> Column:
    """Check if two cells in a tile have neighbouring parents and no finer level covers the pair."""
    return (_chebyshev_distance(_parent_index) <= max_offset) & (
        (_chebyshev_distance(col) > max_offset) | (col("level") == 0)
    )


def _parent_index(index: str) -> Column:
    return shiftright(index, 1)


def _chebyshev_distance(get_index: Callable[[str], Column]) -> Column:
    return greatest(
        *[
            F.abs(get_index(index) - get_index(NEAR_COLUMN_FORMAT.format(index)))
            for index in CELL_INDEX_COLUMNS
        ]
    )
