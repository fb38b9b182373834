"""Spatial analysis of the station network. Each operator takes the output of `stations.sites`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.operators.cliques import clique_links, clique_summaries, with_clique
from skyledger.operators.components import connected_components
from skyledger.operators.frames import repartition_by_keys
from skyledger.operators.joins import lookup_join, sparse_join
from skyledger.operators.proximity import POSITION, join_nearby, nearest_sites
from skyledger.sources.scratch import stash, stash_measured


def close_station_pairs(sites: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Return each unordered pair of sites at most `radius_km` apart, with the smaller id first."""
    points = stash_measured(sites.select("station_id", *POSITION))
    left_id = col("station_id")
    right_id = col("near_station_id")
    return (
        join_nearby(repartition_by_keys(points.table, "station_id"), points, radius_km)
        .filter(left_id < right_id)
        .select(
            left_id.alias("station_id_1"),
            right_id.alias("station_id_2"),
            "distance_km",
            (left_id.substr(1, 2) == right_id.substr(1, 2)).alias("same_country"),
        )
    )


def nearest_stations(sites: DataFrame, k: int = 5, on: Sequence[str] = ()) -> DataFrame:
    """Return each site's `k` nearest neighbours among sites that match on the `on` columns.

    There is no distance limit. Co-located sites share a single search.
    """
    # Normalize longitude at the poles, where all longitudes refer to the same point.
    longitude = when(F.abs("latitude") == 90, 0.0).otherwise(col("longitude"))
    points = stash(
        sites.select("station_id", *on, "latitude", longitude.alias("longitude"))
    )
    station_keys = [*on, "station_id"]
    position_keys = [*on, *POSITION]
    neighbour_lists = stash(
        nearest_sites(points, k + 1, on)
        .groupBy(station_keys)
        .agg(
            collect_list(struct("place", "near_station_id", "distance_km")).alias(
                "nearest"
            )
        )
    )
    # A site with a unique position already has its list. Only co-located sites need to look up the
    # list for their position.
    has_unique_position = (
        size(F.filter("nearest", lambda site: F.round(site.distance_km, 6) == 0)) < 2
    )
    position_lists = sparse_join(
        points, neighbour_lists.filter(~has_unique_position), station_keys
    ).drop("station_id")
    colocated_lists = sparse_join(
        points, position_lists.dropDuplicates(position_keys), position_keys
    ).drop(*POSITION)
    other_sites = F.filter(
        "nearest", lambda site: site.near_station_id != col("station_id")
    )
    return (
        neighbour_lists.filter(has_unique_position)
        .unionByName(colocated_lists)
        .select("station_id", *on, posexplode(F.slice(sort_array(other_sites), 1, k)))
        .select(
            "station_id",
            *on,
            (col("pos") + 1).alias("neighbour_rank"),
            col("col.near_station_id").alias("neighbour_id"),
            "col.distance_km",
        )
    )


def colocated_station_groups(sites: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Group sites into connected components, linking sites at most `radius_km` apart.

    Each group is identified by its smallest station id. The graph's nodes are cliques rather than
    sites, so a dense cluster of sites adds no extra edges.
    """
    points = stash_measured(
        with_clique(sites.select("station_id", *POSITION), radius_km)
    )
    cliques = stash_measured(clique_summaries(points.table))
    components = connected_components(clique_links(points, cliques, radius_km))
    labelled_cliques = stash_measured(
        cliques.table.join(
            components.toDF("clique", "component"), "clique", "left"
        ).select(
            "clique",
            "station_id",
            "sites",
            coalesce("component", "clique").alias("component"),
        )
    )
    groups = labelled_cliques.table.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.sum("sites").alias("group_size")
    )
    component_lookup = labelled_cliques.narrowed(
        labelled_cliques.table.select("clique", "component")
    )
    members = lookup_join(
        points.table.select("station_id", "clique"), component_lookup, ["clique"]
    )
    return lookup_join(
        members, labelled_cliques.narrowed(groups), ["component"]
    ).select("station_id", "group_id", "group_size")
