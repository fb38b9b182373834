"""Great-circle distances and a spatial grid index for proximity search.

The grid partitions 3D Cartesian space into cubes rather than by latitude and longitude, so the
poles and the antimeridian need no special handling. Grid lengths are Euclidean distances in km.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pi,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6373.0
AXES = ("x", "y", "z")

# A cell id packs three indexes into one long, which limits the grid resolution to 7.8 m.
CELL_INDEX_BITS = 21
WORLD_CELL_KM = 2.0**14
FINEST_CELL_KM = WORLD_CELL_KM / 2**CELL_INDEX_BITS


def haversine_km(
    latitude_1: Column,
    longitude_1: Column,
    latitude_2: Column,
    longitude_2: Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance between points in degrees; null if any input is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lon_scale = cos(radians(latitude_1)) * cos(radians(latitude_2))
    hav = haversine(latitude_2 - latitude_1) + lon_scale * haversine(
        longitude_2 - longitude_1
    )
    # Floating-point error can push the value just above 1 for antipodal points, making asin NaN.
    clamped = least(greatest(hav, lit(0.0)), lit(1.0))
    has_coordinates = (latitude_1 + longitude_1 + latitude_2 + longitude_2).isNotNull()
    return when(has_coordinates, 2 * radius_km * asin(sqrt(clamped)))


def chord_km(arc_km: Column) -> Column:
    """Convert a great-circle distance to the corresponding chord length."""
    half_angle = least(arc_km / (2 * EARTH_RADIUS_KM), pi() / 2)
    return 2 * EARTH_RADIUS_KM * sin(half_angle)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to `x`, `y` and `z`, with the Earth centred in the grid's root cell."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {
        axis: WORLD_CELL_KM / 2 + EARTH_RADIUS_KM * u
        for axis, u in zip(AXES, unit_vector)
    }


def to_lat_lon(x: Column, y: Column, z: Column) -> list[Column]:
    """Project a Cartesian point onto the Earth's surface as `latitude` and `longitude`."""
    x, y, z = (coordinate - WORLD_CELL_KM / 2 for coordinate in (x, y, z))
    latitude = atan2(z, hypot(x, y))
    longitude = atan2(y, x)
    return [
        F.degrees(latitude).alias("latitude"),
        F.degrees(longitude).alias("longitude"),
    ]


def cell_id(indexes: Sequence[Column]) -> Column:
    """Pack three per-axis indexes into a cell id."""
    return reduce(
        lambda packed, index: shiftleft(packed, CELL_INDEX_BITS) + index, indexes
    )


def z_order_index(indexes: Sequence[Column]) -> Column:
    """Return the Z-order index of a finest-level cell. Coarser cells map to contiguous ranges."""
    bits = [
        shiftleft(index.bitwiseAND(1 << bit), (len(AXES) - 1) * bit + axis)
        for axis, index in enumerate(indexes)
        for bit in range(CELL_INDEX_BITS)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def parent_cell(cell: Column) -> Column:
    """Return the id of the enclosing cell with twice the side length."""
    axis_mask = 2 ** (CELL_INDEX_BITS - 1) - 1
    mask = sum(axis_mask << CELL_INDEX_BITS * axis for axis in range(len(AXES)))
    return shiftright(cell, 1).bitwiseAND(mask)


def containing_cell_id(side_km: Column | float) -> Column:
    """Return the id of the cell of size `side_km` that contains the row's `x`, `y` and `z`."""
    return cell_id([floor(col(axis) / side_km) for axis in AXES])


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group's points."""
    lows = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    return lows + [F.max(axis).alias(f"high_{axis}") for axis in AXES]


class Box(NamedTuple):
    """An axis-aligned 3D bounding box, defined by its minimum and maximum corners."""

    low: list[Column]
    high: list[Column]

    @classmethod
    def of_point(cls, template: str = "{}") -> "Box":
        """Build a zero-size box at the row's point, using a column name template like "near_{}"."""
        corner = [col(template.format(axis)) for axis in AXES]
        return cls(corner, corner)

    @classmethod
    def of_group(cls, template: str = "{}") -> "Box":
        """Build a box from the columns produced by `bounding_box`."""
        low = cls.of_point(template.format("low_{}"))
        high = cls.of_point(template.format("high_{}"))
        return cls(low.low, high.high)

    def least_distance(self, other: "Box") -> Column:
        """Return the minimum distance between a point in this box and a point in `other`."""
        bounds = zip(self.low, self.high, other.low, other.high)
        return _euclidean_norm(
            [greatest(a - d, c - b, lit(0.0)) for a, b, c, d in bounds]
        )

    def greatest_distance(self, other: "Box") -> Column:
        """Return the maximum distance between a point in this box and a point in `other`."""
        bounds = zip(self.low, self.high, other.low, other.high)
        return _euclidean_norm([greatest(b - c, d - a) for a, b, c, d in bounds])


def euclidean_distance_km(template: str) -> Column:
    """Return the Euclidean distance from the row's point to the one in the `template` columns."""
    return _euclidean_norm([col(axis) - col(template.format(axis)) for axis in AXES])


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(add, [component * component for component in components]))
