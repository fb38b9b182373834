"""Export jobs, one per analysis output.

Each job fails if its output already exists, and returns the rows as written.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import distance, rainfall, stations, temperature
from skyledger.schemas import (
    DEFAULT_COUNTRY,
    DEFAULT_STATION_PATTERN,
    EXTRACT_SCHEMA,
    PRECIPITATION_SCHEMA,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.folders import read_csv_folder, write_csv, write_parquet


def _export(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with multiline mode off; text parsed from metadata lines has no line breaks."""
    return write_csv(df, path, multi_line=False)


def store_station_profiles(dataset: Dataset, path: str) -> DataFrame:
    """Write each station's elements and active years, as Parquet because elements are an array."""
    return write_parquet(
        stations.station_profiles(dataset.stations(), dataset.inventory()), path
    )


def export_countries(dataset: Dataset, path: str) -> DataFrame:
    """Export the parsed country table."""
    return _export(dataset.countries(), path)


def export_country_station_counts(dataset: Dataset, path: str) -> DataFrame:
    """Export the country table with station counts."""
    return _export(
        stations.country_station_counts(dataset.countries(), dataset.stations()), path
    )


def export_state_station_counts(dataset: Dataset, path: str) -> DataFrame:
    """Export the state table with station counts."""
    return _export(
        stations.state_station_counts(dataset.states(), dataset.stations()), path
    )


def export_station_distances(
    dataset: Dataset, path: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Export the pairwise distances between one country's stations, in descending order."""
    pairs = distance.pair_distances(
        distance.country_station_pairs(dataset.stations(), country)
    )
    matrix = pairs.select(*distance.PAIR_LABELS, "distance_km")
    return _export(distance.sort_by_distance_desc(matrix), path)


def export_temperature_extract(
    dataset: Dataset, path: str, pattern: str = DEFAULT_STATION_PATTERN
) -> DataFrame:
    """Export temperature observations for the stations that match `pattern`."""
    return write_csv(temperature.temperature_extract(dataset.daily(), pattern), path)


def read_temperature_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract written by `export_temperature_extract`."""
    return read_csv_folder(spark, path, EXTRACT_SCHEMA)


def export_country_precipitation(dataset: Dataset, path: str) -> DataFrame:
    """Export mean daily precipitation per country and year."""
    means = rainfall.country_yearly_precipitation(dataset.daily(), dataset.countries())
    return _export(means, path)


def rainfall_map(dataset: Dataset, means_path: str) -> DataFrame:
    """Compute each map region's average rainfall and colour class from exported yearly means."""
    yearly = read_csv_folder(
        dataset.spark, means_path, PRECIPITATION_SCHEMA, multi_line=False
    )
    totals = rainfall.country_rainfall_totals(rainfall.running_rainfall(yearly))
    averages = rainfall.country_average_rainfall(totals)
    regions = rainfall.join_map_regions(dataset.map_regions(), averages)
    return rainfall.equal_width_classes(regions, "average_rainfall")


def export_rainfall_map(dataset: Dataset, path: str, means_path: str) -> DataFrame:
    """Export the result of `rainfall_map`."""
    return _export(rainfall_map(dataset, means_path), path)
