"""Readers for deliveries: unvalidated year files in the archive format.

A delivery may contain truncated lines, unbalanced quotes or thousands of concatenated records. It
is read as text and split on commas, so malformed lines can't fail the job and can be kept verbatim.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, substring_index, trim, when

from skyledger.functions.dates import parse_obs_date
from skyledger.functions.parsing import parse_typed_value
from skyledger.schemas import DAILY_COLUMNS, DAILY_SCHEMA
from skyledger.sources.archive import YEAR_FILE_SUFFIX


def read_delivery_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each `line` of the given files along with its source `file_name`."""
    return _select_lines_with_file_name(spark.read.text(paths))


def stream_delivery_lines(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream lines from year files in `folder`, passing `options` to Spark's file source."""
    return _select_lines_with_file_name(
        spark.readStream.options(**options).text(f"{folder}/*{YEAR_FILE_SUFFIX}")
    )


def with_daily_fields(lines: DataFrame) -> DataFrame:
    """Add the `DAILY_SCHEMA` columns and `well_formed`, true if a line has exactly eight fields.

    Empty, missing and unparseable fields become null without affecting the other fields.
    """
    fields = col("fields")
    typed_columns = {
        field.name: parse_typed_value(
            get(fields, position), field.dataType.simpleString()
        )
        for position, field in enumerate(DAILY_SCHEMA)
    }
    return (
        lines.withColumn("fields", split("line", ",", len(DAILY_SCHEMA) + 1))
        .withColumns(
            {**typed_columns, "well_formed": size(fields) == len(DAILY_SCHEMA)}
        )
        .withColumn("obs_date", parse_obs_date())
        .drop("fields")
    )


def parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed observation, keeping its `file_name`."""
    return with_daily_fields(lines.filter(trim("line") != "")).select(
        "file_name", *DAILY_COLUMNS
    )


def read_daily(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read delivery files into typed observations."""
    return parse_daily_lines(read_delivery_lines(spark, paths))


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _year_file_name().alias("file_name"), col("value").alias("line")
    )


def _year_file_name() -> Column:
    """Return the source file name, or its directory name if the year is split into part files."""
    parent = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return when(parent.endswith(YEAR_FILE_SUFFIX), parent).otherwise(
        col("_metadata.file_name")
    )
