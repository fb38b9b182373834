"""Streaming jobs that process observation files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.observations import filter_core_elements
from skyledger.operators.rainfall import (
    precipitation_means_by_country_name,
    precipitation_totals,
)
from skyledger.sources.delivery import parse_daily_lines
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.appended import AppendedTable
from skyledger.streaming.job import StreamJob
from skyledger.streaming.keyed import KeyedTable


class ArchiveLoad(StreamJob):
    """Ingest a stream of delivery lines into `observations` and count core elements per file."""

    RESULT_SCHEMA = (
        "file_name string, element string, observation_count long, value_count long"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.observations = AppendedTable(spark, f"{path}/observations")
        self._counts = KeyedTable(
            spark, f"{path}/counts", ["batch", "file_name", "element"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_daily_lines(stream).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(
            filter_core_elements(self.observations.append(batch_df, batch_id))
            .groupBy("batch", "file_name", "element")
            .agg(count("*").alias("rows"), count("value").alias("values"))
        )

    def _stored_result(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("file_name", "element")
            .agg(
                F.sum("rows").alias("observation_count"),
                F.sum("values").alias("value_count"),
            )
        )


class CountryPrecipitation(StreamJob):
    """Maintain the mean precipitation per country and year from a stream of observations.

    The state is only a sum and count per country and year, so each batch rewrites the full result.
    """

    RESULT_SCHEMA = "country_name string, year int, value_count long, avg_prec double"

    def __init__(self, spark: SparkSession, path: str, countries: DataFrame):
        super().__init__(spark, path)
        self._countries = countries
        self._means = VersionedTable(spark, f"{path}/means")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        totals_df = precipitation_totals(stream)
        return totals_df.writeStream.outputMode("complete").foreachBatch(self._store)

    def _store(self, totals_df: DataFrame, _batch_id: int) -> None:
        self._means.replace(
            precipitation_means_by_country_name(totals_df, self._countries)
        )

    def _stored_result(self) -> DataFrame:
        return self._means.read()
