"""Models of spatial variation in climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    month,
    stddev_pop,
    var_pop,
    when,
)

from skyledger.operators.readings import station_days
from skyledger.operators.stations import has_elevation
from skyledger.sources.scratch import stash_measured

# Latitude and elevation are treated as collinear if 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12
_CLUSTERING_ATTEMPTS = 5
_MAX_ITERATIONS = 300


def temperature_geography_fit(
    daily: DataFrame, sites: DataFrame, min_sites: int = 10
) -> DataFrame:
    """Regress mean maximum temperature on latitude and elevation for each seasonal month.

    Southern-hemisphere months are shifted by six. All twelve least-squares fits come from a single
    aggregation of means and covariances; coefficients are null if there is no unique solution.
    """
    site_features = sites.filter(has_elevation()).select(
        "station_id",
        when(col("latitude") < 0, 6).otherwise(0).alias("shift"),
        F.abs("latitude").alias("degrees"),
        (col("elevation") / 1000).alias("km"),
    )
    monthly_means = (
        station_days(daily, ["TMAX"])
        .groupBy("station_id", month("obs_date").alias("month"))
        .agg(avg("tmax").alias("tmax"))
        .join(site_features, "station_id")
    )

    var_lat = var_pop("degrees")
    var_elev = var_pop("km")
    cov_lat_elev = covar_pop("degrees", "km")
    cov_lat_tmax = covar_pop("degrees", "tmax")
    cov_elev_tmax = covar_pop("km", "tmax")
    determinant = var_lat * var_elev - cov_lat_elev * cov_lat_elev
    is_solvable = (count("*") >= min_sites) & (
        determinant > _COLLINEARITY_TOLERANCE * var_lat * var_elev
    )
    per_degree = when(
        is_solvable,
        (cov_lat_tmax * var_elev - cov_elev_tmax * cov_lat_elev) / determinant,
    )
    per_km = when(
        is_solvable,
        (cov_elev_tmax * var_lat - cov_lat_tmax * cov_lat_elev) / determinant,
    )
    intercept = avg("tmax") - per_degree * avg("degrees") - per_km * avg("km")

    season_month = (col("month") - 1 + col("shift")) % 12 + 1
    return monthly_means.groupBy(season_month.alias("season_month")).agg(
        count("*").alias("station_count"),
        intercept.alias("intercept"),
        per_degree.alias("per_degree"),
        per_km.alias("per_km"),
    )


def climate_zones(daily: DataFrame, n_zones: int = 6, seed: int = 0) -> DataFrame:
    """Return each station's mean TMAX, TMIN and PRCP, and its 1-based k-means cluster as `zone`.

    Raises `RuntimeError` unless k-means converges with as many non-empty clusters as the data
    allows, up to `n_zones`.
    """
    elements = ["TMAX", "TMIN", "PRCP"]
    means = {f"mean_{element.lower()}": avg(element.lower()) for element in elements}
    stations, station_count, _ = stash_measured(
        station_days(daily, elements)
        .groupBy("station_id")
        .agg(*[mean.alias(name) for name, mean in means.items()])
        .dropna()
    )
    if not station_count:
        return stations.withColumn("zone", lit(1))

    feature_stats = stations.agg(
        *[array(avg(name), stddev_pop(name)) for name in means]
    ).first()
    standardised = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(means, feature_stats)
    ]
    features_df = stations.withColumn("features", array_to_vector(array(*standardised)))
    expected_clusters = stations.select(*means).distinct().limit(n_zones).count()
    zone = (col("prediction") + 1).alias("zone")
    # A poor initialisation can leave a cluster empty, so retry with different seeds.
    for attempt_seed in range(seed, seed + _CLUSTERING_ATTEMPTS):
        k_means = KMeans(
            k=n_zones,
            seed=attempt_seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-3,
            solver="row",
        )
        model = k_means.fit(features_df)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty_clusters == expected_clusters
            and model.summary.numIter < _MAX_ITERATIONS
        ):
            return model.transform(features_df).select(*stations.columns, zone)
    raise RuntimeError(
        f"k-means didn't settle on {expected_clusters} zones; try another seed"
    )
