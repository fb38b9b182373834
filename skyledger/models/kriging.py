"""Interpolation with uncertainty by simple kriging (Cressie, Statistics for Spatial Data, 1993).

Inputs are tables of `latitude`, `longitude`, `value` and, optionally, `noise`: the known variance
of the value's measurement error. Variogram estimation and kriging both use grid cell aggregates, so
every site contributes, noisy sites are down-weighted, and no pairwise join of sites is needed.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    pandas_udf,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from skyledger.functions import geo
from skyledger.operators import rings
from skyledger.operators.frames import rename_all, repartition_by_keys
from skyledger.operators.joins import fits_broadcast, lookup_join, sparse_join
from skyledger.operators.proximity import NEAR_COLUMN_FORMAT, POSITION, distance_to_near
from skyledger.operators.ranking import top_per_group
from skyledger.operators.readings import station_days
from skyledger.sources.scratch import stash, stash_measured

# Upper bound of the first lag bin. The bound doubles with each subsequent bin.
FIRST_LAG_KM = 2.0

_FINEST_CELL_KM = FIRST_LAG_KM / 4
_EPSILON = 1e-18


class Variogram(NamedTuple):
    """Exponential variogram model: semivariance = nugget + sill * (1 - exp(-km / range))."""

    nugget: float
    sill: float
    range_km: float


def empirical_variogram(points: DataFrame) -> DataFrame:
    """Compute the mean distance, site pair count and semivariance of each lag bin.

    Every pair of sites counts once, regardless of distance, weighted by the precision of both.
    `noise` is the part of the semivariance explained by measurement error. Squared differences
    between the sites of two cells are derived exactly from the cell aggregates; only the distance
    is approximated.
    """
    points = stash(_with_default_noise(points))
    radius_cells = 2
    variance = points.agg(var_pop("value")).first()[0] or 1.0
    weight = col("weight")
    value = col("value")
    noise = col("noise")
    weighted = points.withColumn("weight", variance / (variance + noise))
    cells = stash_measured(
        rings.aggregate_cells(
            rings.explode_grid_levels(weighted, _FINEST_CELL_KM),
            sites=lit(1.0),
            mass=weight,
            total=weight * value,
            squares=weight * value * value,
            errors=weight * noise,
            own_mass=weight * weight,
            own_errors=weight * weight * noise,
        )
    )
    # Repartition only for a broadcast join; a shuffle join already distributes the cells. Most
    # adjacent tiles are empty (off the surface or between sites), so prune them before shuffling.
    left = (
        repartition_by_keys(cells.table, "level", *rings.CELL_INDEX_COLUMNS)
        if fits_broadcast(cells)
        else cells.table
    )
    cell_pairs = sparse_join(
        rings.explode_to_tiles(left, radius_cells),
        cells.narrowed(
            rename_all(
                rings.explode_to_tiles(cells.table),
                NEAR_COLUMN_FORMAT,
                rings.TILE_JOIN_KEYS,
            )
        ),
        rings.TILE_JOIN_KEYS,
        where=rings.is_paired_at_level(radius_cells),
    )
    same_cell = array(*rings.CELL_INDEX_COLUMNS) == array(
        *map(NEAR_COLUMN_FORMAT.format, rings.CELL_INDEX_COLUMNS)
    )

    def sum_pair_products(
        left_col: str, right_col: str, self_pair_col: str | None = None
    ) -> Column:
        products = col(left_col) * col(NEAR_COLUMN_FORMAT.format(right_col))
        return products - when(
            same_cell, col(self_pair_col) if self_pair_col else 0
        ).otherwise(0)

    distance = col("distance_km")
    pair_weight = sum_pair_products("mass", "mass", "own_mass")
    half_squared_diffs = sum_pair_products("squares", "mass") - sum_pair_products(
        "total", "total"
    )
    return (
        cell_pairs.where(~same_cell | (col("sites") > 1))
        .withColumn("distance_km", distance_to_near())
        .groupBy(
            F.pow(2.0, ceil(log2(greatest(distance, lit(FIRST_LAG_KM))))).alias(
                "lag_km"
            )
        )
        .agg(
            (F.sum(pair_weight * distance) / F.sum(pair_weight)).alias(
                "mean_distance_km"
            ),
            (F.sum(sum_pair_products("sites", "sites", "sites")) / 2).alias(
                "site_pairs"
            ),
            greatest(F.sum(half_squared_diffs) / F.sum(pair_weight), lit(0.0)).alias(
                "semivariance"
            ),
            (
                F.sum(sum_pair_products("errors", "mass", "own_errors"))
                / F.sum(pair_weight)
            ).alias("noise"),
        )
    )


def fit_variogram(lag_bins: Sequence[Row]) -> Variogram:
    """Fit a variogram to one or more lag bins by non-negative weighted least squares.

    Ties are broken in favour of the simplest model, so a single bin yields a pure nugget model.
    """
    distance, pair_counts, observed, noise = np.array(
        [
            (row.mean_distance_km, row.site_pairs, row.semivariance, row.noise)
            for row in lag_bins
        ]
    ).T
    # Use relative error, or distant bins with many pairs would flatten the nugget. Smooth with one
    # pseudo-pair of average semivariance so a few coincidentally similar pairs can't dominate.
    scale = (observed * pair_counts + np.average(observed, weights=pair_counts)) / (
        pair_counts + 1
    )
    weight = pair_counts**0.25 / (scale + _EPSILON)
    response = weight * np.maximum(observed - noise, 0)

    fits = []
    for range_km in np.geomspace(
        *np.maximum([distance.min(), distance.max()], FIRST_LAG_KM), 50
    ):
        design_matrix = np.column_stack(
            [weight, weight * (1 - np.exp(-distance / range_km))]
        )
        for complexity, term_mask in enumerate([(1, 0), (0, 1), (1, 1)]):
            coefficients = (
                np.maximum(np.linalg.lstsq(design_matrix * term_mask, response)[0], 0)
                * term_mask
            )
            squared_error = round(
                np.sum((design_matrix @ coefficients - response) ** 2), 9
            )
            fits.append(
                (
                    squared_error,
                    complexity,
                    Variogram(*coefficients.tolist(), float(range_km)),
                )
            )
    return min(fits)[-1]


def krige(
    points: DataFrame,
    targets: DataFrame,
    neighbours: int = 16,
    reach_in_ranges: float = 4.0,
    block_km: float = 25.0,
) -> DataFrame:
    """Compute an `estimate` and its `standard_error` at each distinct position in `targets`.

    Sites are aggregated into blocks, `block_km` wide near the target and larger further away, so a
    dense cluster counts as one precise measurement. For each target, a small linear system is
    solved over the `neighbours` nearest blocks within `reach_in_ranges` fitted ranges; at four
    ranges, correlation is below 2%. Targets with no block in range get the global mean and the
    total variance. The standard error refers to the true value at a new site, and is null if there
    are fewer than two sites to estimate it from.
    """
    points = stash(_with_default_noise(points))
    if not (lag_bins := empirical_variogram(points).collect()):
        fallback_estimate = lit(points.agg(avg("value")).first()[0]).cast("double")
        return targets.withColumns(
            {
                "estimate": fallback_estimate,
                "standard_error": lit(None).cast("double"),
                "station_count": lit(0).cast("long"),
            }
        )
    model = fit_variogram(lag_bins)
    radius_km = reach_in_ranges * model.range_km
    weight = col("weight")

    # The lower bound keeps the system non-singular when the nugget is zero.
    site_variance = col("noise") + max(model.nugget, 1e-6 * model.sill, _EPSILON)
    exploded = rings.explode_grid_levels(
        points.withColumn("weight", 1 / site_variance), block_km, radius_km
    )
    blocks = rings.aggregate_cells(
        exploded, sites=lit(1), mass=weight, total=weight * col("value")
    )
    block_stats = {"value": blocks.total / blocks.mass, "noise": 1 / blocks.mass}
    blocks = stash(blocks.withColumns(block_stats).drop("total", "mass"))
    precision = 1 / (model.sill + col("noise"))
    mean = (
        blocks.where("level = 0")
        .agg(F.sum(precision * col("value")) / F.sum(precision))
        .first()[0]
    )

    candidates = lookup_join(
        rings.explode_to_tiles(
            rings.explode_grid_levels(targets.select(POSITION), block_km, radius_km)
        ),
        rename_all(
            rings.explode_to_tiles(blocks, 1), NEAR_COLUMN_FORMAT, rings.TILE_JOIN_KEYS
        ),
        rings.TILE_JOIN_KEYS,
        where=rings.is_paired_at_level(1),
    ).withColumn("distance_km", distance_to_near())
    near_position = [col(NEAR_COLUMN_FORMAT.format(name)) for name in POSITION]
    within_radius = candidates.where(candidates.distance_km <= radius_km)
    nearest = top_per_group(
        within_radius, POSITION, ["distance_km", *near_position], neighbours
    )
    block = array(
        *geo.to_cartesian(*near_position).values(),
        geo.chord_km(col("distance_km")),
        col("near_noise") / max(model.sill, _EPSILON),
        col("near_value") - mean,
    )
    solved = nearest.groupBy(*POSITION).agg(
        flatten(collect_list(block)).alias("blocks"), F.sum("near_sites").alias("sites")
    )
    solved = solved.withColumn(
        "solution", _make_kriging_solver(model.range_km)("blocks")
    ).drop("blocks")
    return targets.join(solved, POSITION, "left").select(
        *targets.columns,
        (zeroifnull("solution.departure") + mean).alias("estimate"),
        sqrt(model.nugget + model.sill * (1 - zeroifnull("solution.explained"))).alias(
            "standard_error"
        ),
        zeroifnull("sites").cast("long").alias("station_count"),
    )


def _with_default_noise(points: DataFrame) -> DataFrame:
    return points if "noise" in points.columns else points.withColumn("noise", lit(0.0))


def _make_kriging_solver(range_km: float) -> Callable[[str], Column]:
    """Build a UDF mapping a target's blocks to its departure from the mean and explained variance."""

    @pandas_udf("departure double, explained double")
    def solve(flat_blocks: pd.Series) -> pd.DataFrame:
        solution = pd.DataFrame(
            0.0, index=flat_blocks.index, columns=["departure", "explained"]
        )
        for _, batch in flat_blocks.groupby(flat_blocks.map(len)):
            blocks = np.stack(batch.to_list()).reshape(len(batch), -1, 6)
            coords = blocks[..., :3]
            target_distances, noise, departure = blocks[..., 3:].transpose(2, 0, 1)
            block_distances = np.linalg.norm(
                coords[:, :, None] - coords[:, None], axis=-1
            )
            block_cov = (
                np.exp(-block_distances / range_km)
                + np.eye(noise.shape[1]) * noise[:, None]
            )
            target_cov = np.exp(-target_distances / range_km)
            weights = np.linalg.solve(block_cov, target_cov[..., None])[..., 0]
            solution.loc[batch.index, "departure"] = (weights * departure).sum(axis=1)
            solution.loc[batch.index, "explained"] = (
                (weights * target_cov).sum(axis=1).clip(0, 1)
            )
        return solution

    return solve


def world_grid(spark: SparkSession, degrees: float = 1.0) -> DataFrame:
    """Return the centre of every cell in a global latitude/longitude grid."""
    num_rows = round(180 / degrees)
    return spark.range(2 * num_rows * num_rows).select(
        ((col("id") % num_rows + 0.5) * degrees - 90).alias("latitude"),
        ((floor(col("id") / num_rows) + 0.5) * degrees - 180).alias("longitude"),
    )


def mean_site_rainfall(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute mean daily precipitation (`value`) and its `noise` for each site with a reading.

    `noise` is the daily variance, pooled over all sites, divided by the site's day count. Negative
    amounts are missing-value sentinels and are excluded.
    """
    site_stats = stash(
        station_days(daily.where(col("value") >= 0), ["PRCP"])
        .groupBy("station_id")
        .agg(avg("prcp"), count("*"), var_pop("prcp"))
        .toDF("station_id", "value", "days", "variance")
        .join(sites.select("station_id", *POSITION), "station_id")
    )
    days = col("days")
    pooled_variance = site_stats.agg(
        try_divide(F.sum(col("variance") * days), F.sum(days - 1))
    ).first()[0]
    return site_stats.select(
        *POSITION, "value", ((pooled_variance or 0.0) / days).alias("noise")
    )


def rainfall_surface(
    daily: DataFrame, sites: DataFrame, degrees: float = 1.0, **kriging_options: float
) -> DataFrame:
    """Estimate mean daily precipitation and its standard error on a global grid, in tenths of mm."""
    grid = world_grid(daily.sparkSession, degrees)
    return (
        krige(mean_site_rainfall(daily, sites), grid, **kriging_options)
        .where(isnotnull("estimate"))
        .withColumn("estimate", greatest("estimate", lit(0.0)))
        .withColumnRenamed("estimate", "rainfall")
    )
