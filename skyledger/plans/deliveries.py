"""Validation and ingestion of raw deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from skyledger.operators.quality import ACCEPTED, validate_delivery
from skyledger.schemas import DAILY_COLUMNS
from skyledger.sources.scratch import release, stash
from skyledger.sources.versioned import VersionedTable


class DeliveryStore:
    """Stores each delivery's valid rows in `observations` and rejected lines in `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        self.observations = VersionedTable(spark, f"{path}/observations", "delivery")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", "delivery")

    def load(self, lines: DataFrame, delivery: int | None = None) -> None:
        """Validate a delivery and store it under the id `delivery`, by default its checksum.

        The checksum makes loading idempotent and keeps different deliveries from overwriting each
        other. To replace a delivery deliberately, pass its id.
        """
        is_valid = col("outcome") == ACCEPTED
        cols = {
            "line": when(~is_valid, col("line")),
            "hash": xxhash64("file_name", "line"),
        }
        validated = stash(validate_delivery(lines).withColumns(cols))
        if delivery is None:
            checksum = validated.agg(F.sum(col("hash").cast("decimal(38, 0)"))).first()[
                0
            ]
            delivery = int(checksum or 0) % 2**63
        tagged = validated.withColumn("delivery", lit(delivery).cast("long"))
        self.observations.replace(
            tagged.filter(is_valid).select("file_name", *DAILY_COLUMNS, "delivery"),
            [delivery],
        )
        self.quarantine.replace(
            tagged.filter(~is_valid).select("file_name", "outcome", "line", "delivery"),
            [delivery],
        )
        release(validated)

    def outcome_counts(self) -> DataFrame:
        """Count the stored lines per file and validation outcome."""
        accepted = self.observations.read().select(
            "file_name", lit(ACCEPTED).alias("outcome")
        )
        return (
            accepted.unionByName(self.quarantine.read().select("file_name", "outcome"))
            .groupBy("file_name", "outcome")
            .agg(count("*").alias("line_count"))
        )
