"""Readers for the archive: one headerless gzip CSV file per year, named `<year>.csv.gz`.

Gzip is not splittable, so a large year may instead be a directory of that name containing multiple
gzip part files. Any other `*.csv.gz` in the archive contains the rows that have no year.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import DAILY_SCHEMA
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import CSV_DIALECT

YEAR_FILE_SUFFIX = ".csv.gz"


def year_file_name(year: int) -> str:
    """Return the archive file name for a year."""
    return f"{year:04d}{YEAR_FILE_SUFFIX}"


def list_year_files(
    spark: SparkSession, root: str, years: Iterable[int | None] | None = None
) -> dict[str, int | None]:
    """Map each file path in `root` to its year, optionally filtered to `years`."""
    folder = Location(spark, root)
    if years is None:
        names = [name for name in folder.names() if name.endswith(YEAR_FILE_SUFFIX)]
        return {(folder / name).path: _parse_file_year(name) for name in names}
    if not folder.exists():
        raise FileNotFoundError(root)
    return {path: year for year in years for path in _list_files_for_year(folder, year)}


def _parse_file_year(file_name: str) -> int | None:
    stem = file_name.removesuffix(YEAR_FILE_SUFFIX)
    return int(stem) if re.fullmatch("[0-9]{4}", stem) else None


def _list_files_for_year(folder: Location, year: int | None) -> list[str]:
    if year is None:
        year_by_path = list_year_files(folder.spark, folder.path)
        return [path for path in year_by_path if year_by_path[path] is None]
    year_file = folder / year_file_name(year)
    return [year_file.path] if year_file.exists() else []


def read_daily_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read archive files with the eight-column `DAILY_SCHEMA`. Unparseable fields become null."""
    return spark.read.options(**CSV_DIALECT).csv(paths, schema=DAILY_SCHEMA)


def read_daily_years(
    spark: SparkSession, root: str, years: Iterable[int | None]
) -> DataFrame:
    """Read only the files for the given years. Years without a file are skipped."""
    return read_daily_files(spark, list(list_year_files(spark, root, years)))


def read_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in the archive."""
    return read_daily_files(spark, list(list_year_files(spark, root)))


def stream_daily_archive(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream observations from year files in `root`, passing `options` to Spark's file source."""
    reader = spark.readStream.options(**CSV_DIALECT, **options)
    return reader.csv(f"{root}/*{YEAR_FILE_SUFFIX}", schema=DAILY_SCHEMA)
