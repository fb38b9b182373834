"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it against executor loss and gives the
optimizer accurate size statistics. Each application creates its own subdirectory, which is deleted
when Spark exits; jobs release their large tables earlier.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from skyledger.session import is_local
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import write_parquet

SLOT_BYTES = 8
ROW_OVERHEAD_BYTES = 32

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_stash_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scope: ContextVar[set[DataFrame]] = ContextVar("scope")


class Measured(NamedTuple):
    """A materialized table with upper bounds on its row count and in-memory size."""

    table: DataFrame
    row_count: int
    size_bytes: int

    def narrowed(self, subset_df: DataFrame) -> "Measured":
        """Wrap a subset of the table's rows or columns, reusing the same upper bounds."""
        return self._replace(table=subset_df)


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique temporary path that every executor can access until Spark exits."""
    # Key by application ID because each streaming micro-batch has its own session.
    run_key = spark.sparkContext.applicationId, _get_checkpoint_dir(spark)
    if run_key not in _run_folders:
        _run_folders[run_key] = (
            Location(spark, run_key[1]).make_temporary_folder("skyledger").path
        )
    return f"{_run_folders[run_key]}/{label}-{uuid4().hex}"


def stash(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` as Parquet and return a DataFrame backed by the written files."""
    location = Location(df.sparkSession, scratch_path(df.sparkSession))
    materialized_df = write_parquet(df, location.path)
    _stash_locations[materialized_df] = location
    _scope.get(set()).add(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `stash`. They must not be read afterwards."""
    for table in tables:
        _stash_locations.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the tables that this thread materialized with `stash` inside the block.

    Yields a function that retains a table by moving it to the enclosing scope, and returns it.
    """
    outer_scope = _scope.get(set())
    inner_scope = set()

    def retain(table: DataFrame) -> DataFrame:
        inner_scope.remove(table)
        outer_scope.add(table)
        return table

    token = _scope.set(inner_scope)
    try:
        yield retain
    finally:
        _scope.reset(token)
        release(*(table for table in inner_scope if table in _stash_locations))


def keeping_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and release its intermediate tables.

    Intended for jobs whose intermediate tables are larger than their result.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as retain:
            return retain(stash(job(*args, **kwargs)))

    return wrapper


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stash_measured(df: DataFrame) -> Measured:
    """Materialize `df` with `stash` and compute its row count and estimated size."""
    return measure(stash(df))


def measure(df: DataFrame) -> Measured:
    """Compute the row count and estimated in-memory size of an already materialized table.

    File sizes would underestimate the size because Parquet is compressed.
    """
    row_bytes = sum(map(_field_bytes, df.schema), lit(ROW_OVERHEAD_BYTES).cast("long"))
    # An `Observation` would avoid this small job, but in Spark 4.1 it leaves the session unable to
    # serialize MLlib models.
    row_count, size_bytes = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).first()
    return Measured(df, row_count, size_bytes)


def _field_bytes(field: StructField) -> Column:
    dtype = field.dataType
    if isinstance(dtype, AtomicType) and not isinstance(
        dtype, (StringType, BinaryType)
    ):
        return lit(SLOT_BYTES)
    return SLOT_BYTES + coalesce(octet_length(col(field.name).cast("string")), lit(0))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
