"""Jobs that load the archive and write it in other layouts."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from skyledger.functions.codes import is_flagged
from skyledger.functions.dates import obs_year, parse_obs_date
from skyledger.operators.frames import (
    materialize,
    rebalance,
    table_row_counts,
    union_tables,
)
from skyledger.operators.readings import station_days
from skyledger.session import run_concurrently
from skyledger.sources.dataset import Dataset
from skyledger.sources.folders import write_parquet
from skyledger.sources.versioned import VersionedTable


class LoadedYears:
    """Named selections of years, cached in Spark for reuse until released.

    Each year is read and cached once, even if several selections include it. Exiting a `with` block
    releases all selections.
    """

    def __init__(self, dataset: Dataset):
        self._dataset = dataset
        self._selections: dict[str, set[int]] = {}
        self._cached: dict[int, DataFrame] = {}

    def __enter__(self) -> "LoadedYears":
        return self

    def __exit__(self, *exc_info) -> None:
        for name in list(self._selections):
            self.release(name)

    def __getitem__(self, name: str) -> DataFrame:
        year_dfs = [self._cached[year] for year in sorted(self._selections[name])]
        return union_tables(year_dfs or [self._dataset.daily([])])

    def load(self, name: str, years: Iterable[int]) -> DataFrame:
        """Cache the given years under `name`, eagerly reading any that aren't cached yet."""
        self._selections[name] = set(years)
        self._cached |= run_concurrently(
            self._dataset.spark,
            lambda year: materialize(self._dataset.daily([year])),
            self._selections[name] - self._cached.keys(),
        )
        self._drop_unused()
        return self[name]

    def release(self, name: str) -> None:
        del self._selections[name]
        self._drop_unused()

    def row_counts(self) -> DataFrame:
        """Count rows per loaded `selection`, plus an "all" total that also scans uncached years."""
        uncached_df = self._dataset.daily(self._dataset.years() - self._cached.keys())
        # Group years by the selections that include them, so each group is counted only once.
        groups = defaultdict(list, {frozenset(["all"]): [uncached_df]})
        for year, df in self._cached.items():
            selections = [
                name for name, years in self._selections.items() if year in years
            ]
            groups[frozenset([*selections, "all"])].append(df)
        tables = {
            str(index): union_tables(dfs) for index, dfs in enumerate(groups.values())
        }

        def count_selection(name: str) -> Column:
            labels = [
                label for label, selections in zip(tables, groups) if name in selections
            ]
            count = F.sum(when(col("part").isin(labels), col("row_count")).otherwise(0))
            return struct(lit(name).alias("selection"), count.alias("row_count"))

        totals = map(count_selection, dict.fromkeys([*self._selections, "all"]))
        return table_row_counts(tables, "part").agg(inline(array(*totals)))

    def _drop_unused(self) -> None:
        for year in set(self._cached).difference(*self._selections.values()):
            self._cached.pop(year).unpersist()


def year_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that `load_year_table` maintains at `path`."""
    return VersionedTable(spark, path, "file_year", then_by="year")


def load_year_table(
    dataset: Dataset,
    path: str,
    reload: Iterable[int | None] = (),
    years_at_once: int = 32,
) -> DataFrame:
    """Convert the archive to Parquet partitioned by year, adding a `parsed_date` column.

    Each year is committed separately and only missing years are read, so a rerun resumes after an
    interruption. Years in `reload` are also overwritten. Years load concurrently because gzip files
    aren't splittable. A row in the wrong source file is stored under its own `year`, but is loaded
    and replaced with the file identified by its `file_year`.
    """
    table = year_table(dataset.spark, path)
    date_columns = {"parsed_date": parse_obs_date(), "year": obs_year()}

    def load_year(year: int | None) -> None:
        df = dataset.daily([year]).withColumns(
            {**date_columns, "file_year": lit(year).cast("int")}
        )
        table.replace(df, [year])

    pending_years = dataset.years() - (table.partitions() - set(reload))
    run_concurrently(
        dataset.spark, load_year, sorted(pending_years, key=str), years_at_once
    )
    if not table.exists():
        load_year(None)
    return table.read()


def write_shards(
    daily: DataFrame, path: str, shards_per_core: int = 4, cores: int | None = None
) -> DataFrame:
    """Write the rows to evenly sized, numbered shards, regardless of year or station skew."""
    rebalanced = rebalance(daily, shards_per_core, cores, in_runs=True)
    sharded = rebalanced.withColumn("shard", spark_partition_id())
    return write_parquet(sharded, path, partition_by="shard")


def split_by_quality(daily: DataFrame, path: str) -> DataFrame:
    """In one pass, store flagged rows in `<path>/output=quarantine`, the rest in `output=clean`."""
    output = when(is_flagged(), "quarantine").otherwise("clean")
    return write_parquet(
        daily.withColumn("output", output), path, partition_by="output"
    )


def store_station_days(daily: DataFrame, path: str) -> DataFrame:
    """Write one row per station and day, with the core readings and the temperature range."""
    days = station_days(daily).withColumn(
        "temperature_range", col("tmax") - col("tmin")
    )
    return write_parquet(days, path)
