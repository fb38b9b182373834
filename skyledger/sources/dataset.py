"""Access to a directory of archive and reference data, stored as raw files or Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.dates import obs_year
from skyledger.session import configure_task_size
from skyledger.sources import archive, delivery, fixed_width
from skyledger.sources.filesystem import Location

# Relative path of each raw input, used when `<input>.parquet` does not exist.
RAW_NAMES = {
    "daily": "daily",
    "daily_lines": "delivery",
    "station_lines": "stations",
    "inventory_lines": "inventory",
    "country_lines": "countries",
    "state_lines": "states",
}


class Dataset:
    """Reader for the input tables under a root directory.

    Each input is read from `<input>.parquet` if it exists and otherwise from its raw files (see
    `RAW_NAMES`), so every job runs on a fresh download as well as on converted tables.
    `table_paths` overrides individual inputs with Parquet tables stored elsewhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._root = Location(spark, str(root))
        self._elsewhere = {
            name: Location(spark, path) for name, path in (table_paths or {}).items()
        }

    def require(self, *inputs: str) -> None:
        """Raise `FileNotFoundError` listing any of the given inputs that are missing."""
        missing = [
            location.path
            for location in map(self._location, inputs)
            if not location.exists()
        ]
        if missing:
            raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")

    def daily(self, years: Iterable[int | None] | None = None) -> DataFrame:
        """Read observations, optionally filtered by year. A year of None selects undated rows."""
        if self._is_raw("daily"):
            root = self._location("daily").path
            if years is None:
                return configure_task_size(archive.read_daily_archive(self.spark, root))
            return configure_task_size(
                archive.read_daily_years(self.spark, root, years)
            )
        daily_df = configure_task_size(self._table("daily", schemas.DAILY_SCHEMA))
        if years is None:
            return daily_df
        # A prefix predicate is pushed down to the Parquet scan; one on a derived year is not.
        date, predicate = col("obs_date"), lit(False)
        for year in years:
            predicate |= (
                obs_year().isNull() if year is None else date.startswith(f"{year:04d}")
            )
        return daily_df.filter(predicate)

    def long_record(self) -> DataFrame:
        """Union the archive with the earlier observations digitized from paper records."""
        history_df = configure_task_size(
            self._table("daily_history", schemas.DAILY_SCHEMA)
        )
        return self.daily().unionByName(history_df)

    def years(self) -> set[int | None]:
        """Return the distinct years in the archive."""
        if self._is_raw("daily"):
            return set(
                archive.list_year_files(
                    self.spark, self._location("daily").path
                ).values()
            )
        return {
            year for (year,) in self.daily().select(obs_year()).distinct().collect()
        }

    def delivery_lines(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read unparsed delivery lines, optionally filtered by the year in the file name."""
        if self._is_raw("daily_lines"):
            files = archive.list_year_files(
                self.spark, self._location("daily_lines").path, years
            )
            return delivery.read_delivery_lines(self.spark, list(files))
        lines = self._table("daily_lines", schemas.DELIVERY_LINE_SCHEMA)
        if years is None:
            return lines
        return lines.filter(
            col("file_name").isin(list(map(archive.year_file_name, years)))
        )

    def updates(self) -> DataFrame:
        """Read the change feed of inserted, updated and deleted observations."""
        return self._table("daily_updates", schemas.UPDATE_SCHEMA)

    def station_lines(self) -> DataFrame:
        """Read the unparsed lines of the station list."""
        return self._lines("station_lines")

    def stations(self) -> DataFrame:
        """Read each station's coordinates, name, state and network flags."""
        return self._parsed("station_lines", schemas.STATION_LAYOUT)

    def inventory(self) -> DataFrame:
        """Read the declared year range for each station and element."""
        return self._parsed("inventory_lines", schemas.INVENTORY_LAYOUT)

    def countries(self) -> DataFrame:
        """Read country codes and names."""
        return self._parsed("country_lines", schemas.COUNTRY_LAYOUT)

    def states(self) -> DataFrame:
        """Read state codes and names."""
        return self._parsed("state_lines", schemas.STATE_LAYOUT)

    def map_regions(self) -> DataFrame:
        """Read the named world map regions, without their geometries."""
        return self._table("map_regions", schemas.MAP_REGION_SCHEMA)

    def daily_stream(self, **options: str) -> DataFrame:
        """Stream `daily`, passing options such as `maxBytesPerTrigger` to the file source."""
        if self._is_raw("daily"):
            return archive.stream_daily_archive(
                self.spark, self._location("daily").path, **options
            )
        return self._table_stream("daily", schemas.DAILY_SCHEMA, options)

    def delivery_line_stream(self, **options: str) -> DataFrame:
        """Read `delivery_lines` as a stream."""
        if self._is_raw("daily_lines"):
            folder = self._location("daily_lines").path
            return delivery.stream_delivery_lines(self.spark, folder, **options)
        return self._table_stream("daily_lines", schemas.DELIVERY_LINE_SCHEMA, options)

    def update_stream(self, **options: str) -> DataFrame:
        """Read `updates` as a stream."""
        return self._table_stream("daily_updates", schemas.UPDATE_SCHEMA, options)

    def _is_raw(self, name: str) -> bool:
        return name in RAW_NAMES and not self._as_table(name).exists()

    def _as_table(self, name: str) -> Location:
        return self._elsewhere.get(name, self._root / f"{name}.parquet")

    def _location(self, name: str) -> Location:
        return (
            self._root / RAW_NAMES[name] if self._is_raw(name) else self._as_table(name)
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name).path)

    def _table_stream(
        self, name: str, schema: StructType, options: dict[str, str]
    ) -> DataFrame:
        location = self._location(name)
        # The file source accepts a directory or a glob pattern, but not a single file path.
        source = (
            location if location.is_folder() else self._root / f"{{{name}.parquet}}"
        )
        return (
            self.spark.readStream.schema(schema).options(**options).parquet(source.path)
        )

    def _lines(self, name: str) -> DataFrame:
        if self._is_raw(name):
            return fixed_width.read_lines(self.spark, self._location(name).path)
        return self._table(name, schemas.LINE_SCHEMA)

    def _parsed(self, name: str, layout: Sequence[schemas.Field]) -> DataFrame:
        if self._is_raw(name):
            return fixed_width.read_fixed_width(
                self.spark, self._location(name).path, layout
            )
        return self._table(name, schemas.LINE_SCHEMA).select(
            fixed_width.layout_columns(layout)
        )
