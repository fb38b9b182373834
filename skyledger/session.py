"""SparkSession creation and performance tuning.

None of these settings affects results, so the jobs also run in an externally created session.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

TASK_INPUT_SETTING = "spark.skyledger.taskInputBytes"
# About 1-2 million observations, which need a few hundred MB of memory to sort or aggregate.
DEFAULT_TASK_INPUT = 8 * 2**20

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per country and element in memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A task rarely spans more than a few year partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Iterative jobs repeatedly generate the same code, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # Allow files of only a few MB to be split across all cores.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master configured by `spark-submit`."""
    builder = SparkSession.builder.appName("skyledger")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    cpu_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session({**LOCAL_SETTINGS, **cpu_conf, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the parallelism to use when input size is a poor predictor of compute cost."""
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    # Spark's default of 200 partitions lets a cluster scale out, but only adds overhead locally.
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return cores
    return max(int(spark.conf.get(conf_key)), cores)


def configure_task_size(observations: DataFrame) -> DataFrame:
    """Tune the session's partition sizes for a newly read DataFrame and return it unchanged.

    Observations are about 40x larger in memory than on disk, so Spark's defaults would give each
    task gigabytes of data. Spark reads these settings only when an action runs, so they are not
    restored afterwards. Task sizes only ever decrease, and input that fits one task is a no-op.
    """
    spark = observations.sparkSession
    target_size = int(spark.conf.get(TASK_INPUT_SETTING, None) or DEFAULT_TASK_INPUT)
    size = int(str(observations._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if size <= target_size:
        return observations

    limits = {
        "spark.sql.files.maxPartitionBytes": target_size,
        "spark.sql.files.openCostInBytes": target_size // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * target_size,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, limit in limits.items():
        if parse_bytes(spark.conf.get(key)) > limit:
            spark.conf.set(key, limit)
    # Adaptive query execution coalesces these partitions when a shuffle turns out to be small.
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = size // target_size + 1
    if partitions > int(
        spark.conf.get(initial_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(initial_key, partitions)
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(writers_key, None) is None:
        spark.conf.set(writers_key, SETTINGS[writers_key])
    return observations


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Key], Result],
    keys: Iterable[Key],
    max_workers: int = 32,
) -> dict[Key, Result]:
    """Run a Spark job for each key concurrently. Errors are raised only after all jobs finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
