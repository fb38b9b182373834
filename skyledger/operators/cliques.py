"""Cliques: grid cells small enough that all their sites are within a given radius of each other.

A clique has a bounded number of neighbouring cliques, however many sites they contain. Operating on
cliques instead of sites avoids a quadratic self-join within dense clusters.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from skyledger.functions import geo
from skyledger.operators.frames import rename_all, repartition_by_keys
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import (
    NEAR_COLUMN_FORMAT,
    POSITION,
    DISTANCE_TOLERANCE_KM,
    is_within_radius,
    join_nearby,
    with_cartesian_coordinates,
)
from skyledger.sources.scratch import Measured, stash, stash_measured

MIN_RADIUS_KM = 2 * geo.FINEST_CELL_KM


def with_clique(df: DataFrame, radius_km: float) -> DataFrame:
    """Add Cartesian coordinates and the `clique` id for the given radius."""
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"a radius of {radius_km} km is finer than the grid")
    cell_size = (geo.chord_km(lit(radius_km)) - DISTANCE_TOLERANCE_KM) / math.sqrt(3)
    return with_cartesian_coordinates(df).withColumn(
        "clique", geo.containing_cell_id(cell_size)
    )


def clique_summaries(points: DataFrame) -> DataFrame:
    """Return each clique's `sites` count, bounding box, and its first site's id and position."""
    first_site = F.min(struct("station_id", *POSITION))
    return (
        points.groupBy("clique")
        .agg(
            first_site.alias("first_site"),
            count("*").alias("sites"),
            *geo.bounding_box(),
        )
        .select("*", "first_site.*")
        .drop("first_site")
    )


def clique_links(points: Measured, cliques: Measured, radius_km: float) -> DataFrame:
    """Return the clique pairs where a site in one is within the radius of a site in the other.

    Bounding boxes prune most pairs, and the distance between first sites confirms most others. Only
    the remainder need a site-level comparison, using a semi join that stops at the first match.
    """
    radius = lit(radius_km)
    other_box = geo.Box.of_group(NEAR_COLUMN_FORMAT)
    max_chord = geo.chord_km(radius) + DISTANCE_TOLERANCE_KM
    # Search three radii, as each first site can be up to one radius from its clique's linked site.
    candidates = stash_measured(
        join_nearby(cliques.table, cliques, 3 * radius_km)
        .filter(col("clique") < col("near_clique"))
        .filter(geo.Box.of_group().least_distance(other_box) <= max_chord)
        .select("clique", "near_clique", "distance_km", *other_box.low, *other_box.high)
    )
    definite_links = candidates.table.filter(col("distance_km") <= radius_km)
    unverified_links = candidates.narrowed(
        candidates.table.filter(col("distance_km") > radius_km)
    )

    positions = points.table.drop("station_id").distinct()
    is_near_other_box = geo.Box.of_point().least_distance(other_box) <= max_chord
    candidate_positions = lookup_join(
        positions, unverified_links, ["clique"], where=is_near_other_box
    )
    near_positions = points.narrowed(rename_all(positions, NEAR_COLUMN_FORMAT))
    verified_links = lookup_join(
        candidate_positions,
        near_positions,
        ["near_clique"],
        "left_semi",
        is_within_radius(radius),
    )
    link_columns = ["clique", "near_clique"]
    return definite_links.select(link_columns).union(
        verified_links.select(link_columns).distinct()
    )


def merge_dense_positions(
    sites: DataFrame, radius_km: float, crowd: int = 32
) -> DataFrame:
    """Return site positions, snapping sites in a dense clique together if their neighbours match.

    A clique is dense if it has at least `crowd` sites. The set of site pairs within the radius is
    preserved exactly. Sites in a small clique can only differ in neighbours from cliques on the
    radius boundary, so only those cliques are checked.
    """
    clique_radius_km = max(radius_km / 8, min(radius_km, MIN_RADIUS_KM))
    points = stash_measured(
        with_clique(sites.select("station_id", *POSITION), clique_radius_km)
    )
    cliques = clique_summaries(points.table)
    dense_cliques = cliques.filter(col("sites") >= crowd)
    if dense_cliques.isEmpty():
        return points.table.select("station_id", *POSITION)

    radius = lit(radius_km)
    box = geo.Box.of_group()
    other_box = geo.Box.of_group(NEAR_COLUMN_FORMAT)
    boundary_pairs = (
        join_nearby(dense_cliques, cliques, radius_km + 2 * clique_radius_km)
        .filter(
            box.least_distance(other_box)
            <= geo.chord_km(radius) + DISTANCE_TOLERANCE_KM
        )
        .filter(
            box.greatest_distance(other_box)
            >= geo.chord_km(radius) - DISTANCE_TOLERANCE_KM
        )
        .select("clique", "near_clique")
    )
    positions = points.table.drop("station_id").distinct()
    candidate_positions = lookup_join(
        repartition_by_keys(positions, *POSITION), boundary_pairs, ["clique"]
    )
    near_positions = points.narrowed(rename_all(positions, NEAR_COLUMN_FORMAT))
    fingerprints = (
        lookup_join(
            candidate_positions,
            near_positions,
            ["near_clique"],
            where=is_within_radius(radius),
        )
        .groupBy(*POSITION)
        .agg(
            bit_xor(xxhash64(*map(NEAR_COLUMN_FORMAT.format, POSITION))).alias(
                "edge_neighbours"
            )
        )
    )
    dense_positions = stash(
        lookup_join(positions, dense_cliques.select("clique"), ["clique"], "left_semi")
        .join(fingerprints, POSITION, "left")
        .select(
            "clique", zeroifnull("edge_neighbours").alias("edge_neighbours"), *POSITION
        )
    )
    group_keys = ["clique", "edge_neighbours"]
    shared_positions = dense_positions.groupBy(group_keys).agg(
        F.min(struct(*POSITION)).alias("shared")
    )
    position_mapping = lookup_join(
        dense_positions, shared_positions, group_keys
    ).select(*POSITION, "shared")
    return lookup_join(points.table, position_mapping, POSITION, "left").select(
        "station_id",
        *[coalesce(f"shared.{name}", name).alias(name) for name in POSITION],
    )
