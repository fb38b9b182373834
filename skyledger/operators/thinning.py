"""Spatial thinning of a station network to evenly spaced sites.

Sites are ranked, and a site is kept unless a higher-ranked kept site lies within the radius. This
greedy rule is sequential, but depends only on nearby sites. Each iteration therefore partitions the
globe into tiles, resolves the sites that don't depend on anything outside their tile, and drops all
sites that are then covered. Each tile is as large as the limit on undecided sites allows, so tiles
grow as fewer sites remain and long dependency chains resolve in few iterations.
"""

from collections.abc import Callable
from itertools import cycle
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    sequence,
    substr,
    when,
)

from skyledger.functions import geo
from skyledger.operators.cliques import with_clique
from skyledger.operators.frames import repartition_by_keys, union_tables
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import (
    POSITION,
    DISTANCE_TOLERANCE_KM,
    join_nearby,
    explode_to_nearby_cells,
)
from skyledger.operators.ranking import top_per_group
from skyledger.operators.stations import in_network
from skyledger.sources.scratch import keeping_only_its_result, stash, stash_measured

# Minimum tile size, in radii. Alternates so that tile boundaries shift between iterations.
_TILE_RADII = (6, 7.75)
# Cap on sites per clique when even a minimum-size tile is crowded, regardless of site density.
_SITES_PER_CLIQUE = 16

_SITE_SCHEMA = "rank string, latitude double, longitude double"


@keeping_only_its_result
def thin_network(
    sites: DataFrame, radius_km: float = 10.0, tile_sites: int = 2000
) -> DataFrame:
    """Return whether each site is `kept`, and the highest-ranked kept site it is `covered_by`.

    Sites are ranked with GSN members first, then by ascending id. A tile with more than
    `tile_sites` sites is considered crowded; this affects partitioning but not the result.
    """
    rank = concat(when(in_network("GSN"), "1").otherwise("2"), col("station_id"))
    undecided = all_sites = stash_measured(sites.select(rank.alias("rank"), *POSITION))
    kept_dfs = [all_sites.table.limit(0)]
    tile_radii = cycle(_TILE_RADII)
    while undecided.row_count:
        tiles = _assign_tiles(
            undecided.table, radius_km, next(tile_radii) * radius_km, tile_sites
        )
        newly_kept = stash_measured(_surely_kept(stash(tiles)))
        kept_dfs.append(newly_kept.table)
        uncovered = join_nearby(undecided.table, newly_kept, radius_km, how="left_anti")
        undecided = stash_measured(uncovered)
    # Kept sites are more than one radius apart, which bounds the fan-out of this join.
    return (
        join_nearby(
            all_sites.table, all_sites.narrowed(union_tables(kept_dfs)), radius_km
        )
        .groupBy("rank")
        .agg(F.min("near_rank").alias("cover"))
        .select(
            substr("rank", lit(2)).alias("station_id"),
            (col("rank") == col("cover")).alias("kept"),
            substr("cover", lit(2)).alias("covered_by"),
        )
    )


def _assign_tiles(
    undecided: DataFrame, radius_km: float, min_tile_km: float, tile_sites: int
) -> DataFrame:
    """Assign each site to its own and nearby tiles, the largest cells that aren't `crowded`."""
    level = col("level")
    chord = geo.chord_km(lit(radius_km))
    top = max(ceil(log2(geo.WORLD_CELL_KM / min_tile_km)), 0)
    side = min_tile_km * F.pow(2.0, level)
    levels = explode(sequence(lit(0), lit(top)))
    site_levels = with_clique(undecided, radius_km).withColumn("level", levels)
    site_cells = explode_to_nearby_cells(
        site_levels, chord + DISTANCE_TOLERANCE_KM, side
    ).withColumns(
        {
            "above": level + 1,
            "parent": geo.parent_cell(col("cell")),
            "at_home": col("cell") == geo.containing_cell_id(side),
            "chord": chord,
        }
    )
    cells = site_cells.groupBy("level", "cell").agg(
        (count("*") > tile_sites).alias("crowded")
    )
    crowded = stash_measured(cells.where("crowded"))
    parents = crowded.narrowed(crowded.table.toDF("above", "parent", "divided"))
    site_cells = lookup_join(site_cells, parents, ["above", "parent"], "left")
    site_cells = site_cells.where(col("divided") | (level == top))
    return lookup_join(site_cells, crowded, ["level", "cell"], "left").where(
        isnull("crowded") | (level == 0)
    )


def _surely_kept(tiles: DataFrame) -> DataFrame:
    """Return sites provably kept from their tile alone. Always includes the top-ranked site."""
    # The first site beyond a clique's cap acts as a proxy for all its lower-ranked sites.
    crowded = tiles.where("crowded")
    capped = top_per_group(crowded, ["cell", "clique"], ["rank"], _SITES_PER_CLIQUE + 1)
    candidates = (
        tiles.where(isnull("crowded")).withColumn("place", lit(1)).unionByName(capped)
    )
    candidates = candidates.withColumn("stands_in", col("place") > _SITES_PER_CLIQUE)
    by_tile = repartition_by_keys(candidates, "level", "cell").groupBy("level", "cell")
    return by_tile.applyInPandas(_make_tile_thinner(), _SITE_SCHEMA)


def _make_tile_thinner() -> Callable[[pd.DataFrame], pd.DataFrame]:
    # A nested function is pickled by value, so executors don't need this package installed.
    def thin_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("rank")
        coords = tile[["x", "y", "z"]].to_numpy()
        chord = tile.chord.iloc[0]
        is_proxy = tile.stands_in.to_numpy()
        cover_radii = np.where(is_proxy, 2 * chord, chord)
        covered = np.zeros(len(tile), bool)
        kept_indices = []
        for i in np.flatnonzero(tile.at_home.to_numpy() & ~is_proxy):
            if covered[i]:
                continue
            distances = np.linalg.norm(coords - coords[i], axis=1)
            may_cover = (is_proxy | ~covered) & (distances <= cover_radii)
            if not may_cover[:i].any():
                kept_indices.append(i)
                covered |= distances <= chord
        return tile.iloc[kept_indices][["rank", "latitude", "longitude"]]

    return thin_tile
