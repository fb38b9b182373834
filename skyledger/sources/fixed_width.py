"""Readers for the fixed-width station, inventory, country and state files.

Every line becomes a row, even if empty, so row counts match the files and bad records stay visible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.parsing import fixed_width_field
from skyledger.schemas import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATE_LAYOUT,
    STATION_LAYOUT,
    Field,
)


def layout_columns(layout: Sequence[Field]) -> list[Column]:
    """Build expressions that extract the layout's typed fields from the `line` column."""
    return [
        fixed_width_field(col("line"), start, end, dtype).alias(name)
        for name, start, end, dtype in layout
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a single `line` column."""
    return spark.read.text(path).toDF("line")


def read_fixed_width(
    spark: SparkSession, path: str, layout: Sequence[Field]
) -> DataFrame:
    """Read fixed-width text using a layout of field names, positions and types."""
    return read_lines(spark, path).select(layout_columns(layout))


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read each station's coordinates, name, state and network flags."""
    return read_fixed_width(spark, path, STATION_LAYOUT)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the declared year range for each station and element."""
    return read_fixed_width(spark, path, INVENTORY_LAYOUT)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read country codes and names."""
    return read_fixed_width(spark, path, COUNTRY_LAYOUT)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read state codes and names."""
    return read_fixed_width(spark, path, STATE_LAYOUT)
