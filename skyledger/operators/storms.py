"""Cluster heavy rainfall that is adjacent in space and time into events."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    unix_date,
)

from skyledger.operators.components import connected_components
from skyledger.operators.readings import station_days
from skyledger.sources.scratch import stash

# Half of the 26 (date, latitude, longitude) neighbour offsets; the rest are the same edges reversed.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _node_id(
    days: Column | int = 0, north: Column | int = 0, east: Column | int = 0
) -> Column:
    """Encode the row's date and grid cell, shifted by the given offsets, as a numeric node id."""
    day = unix_date("obs_date").cast("long") + days
    return (day * 256 + col("lat") + north) * 360 + pmod(col("lon") + east, lit(360))


def heavy_rain_events(
    daily: DataFrame, sites: DataFrame, threshold: float = 250
) -> DataFrame:
    """Return one row per connected component of one-degree cell-days with rain >= `threshold`."""
    station_cells = sites.select(
        "station_id",
        floor("latitude").cast("int").alias("lat"),
        pmod(floor("longitude"), lit(360)).cast("int").alias("lon"),
    )
    nodes = stash(
        station_days(daily.filter(col("value") >= threshold), ["PRCP"])
        .join(station_cells, "station_id")
        .groupBy("obs_date", "lat", "lon")
        .agg(F.max("prcp").alias("prcp"))
        .withColumn("node", _node_id())
    )
    step = col("step")
    edges = (
        nodes.withColumn(
            "step", explode(lit([list(offset) for offset in _FORWARD_OFFSETS]))
        )
        .select(
            col("node").alias("origin"),
            _node_id(step[0], step[1], step[2]).alias("node"),
        )
        .join(nodes, "node", "left_semi")
    )
    return (
        nodes.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            min_by("obs_date", "node").alias("start_date"),
            min_by("lat", "node").alias("start_lat"),
            min_by("lon", "node").alias("start_lon"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("cell_days"),
            F.max("prcp").alias("peak"),
        )
        .select("start_date", "start_lat", "start_lon", "end_date", "cell_days", "peak")
    )
