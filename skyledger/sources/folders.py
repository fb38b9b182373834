"""Readers and writers for Parquet and CSV output directories.

By default, writers fail if the path exists. They return a DataFrame backed by the written files, so
downstream steps read the output instead of recomputing it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Location

# Escape quotes by doubling them, as spreadsheets and R expect, and preserve surrounding whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Some clusters disable the `_SUCCESS` marker, which `is_finished` depends on.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def write_parquet(
    df: DataFrame, path: str, mode: str = "error", partition_by: str | None = None
) -> DataFrame:
    """Write `df` as Parquet, optionally partitioned by a column."""
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
        path, mode=mode, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "error",
    multi_line: bool | None = None,
) -> DataFrame:
    """Write `df` as CSV part files. Sort order is preserved across files in file name order."""
    df.write.options(**CSV_DIALECT, **_SUCCESS_MARKER_OPTIONS).csv(
        path, mode=mode, header=header
    )
    return read_csv_folder(
        df.sparkSession, path, df.schema, header, multi_line=multi_line
    )


def read_csv_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    infer_types: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a directory's `*.csv` files into one DataFrame, ignoring other files.

    If a schema is given, headers that don't match it raise an error. Otherwise, types are inferred
    in an extra pass, or every column is read as a string if `infer_types=False`.

    Large files are split across tasks unless fields contain line breaks. `multi_line` specifies
    whether any do; if omitted, it is detected with a quick scan for unbalanced quotes.
    """
    if multi_line is None:
        lines = spark.read.text(path, pathGlobFilter="*.csv").filter(
            col("value").contains('"')
        )
        multi_line = not lines.filter(
            regexp_count("value", lit('"')) % 2 == 1
        ).isEmpty()
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        header=header,
        inferSchema=infer_types,
        enforceSchema=False,
        multiLine=multi_line,
        pathGlobFilter="*.csv",
    )


def is_finished(folder: Location) -> bool:
    """Return whether the directory has a `_SUCCESS` marker, indicating a completed write."""
    return (folder / "_SUCCESS").exists()
