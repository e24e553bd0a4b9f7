"""Spark session configuration.

These settings only affect performance. Results never depend on them, including the session time zone.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PARQUET_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Apply skew join optimisation even if it adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs run many small queries, which would thrash the codegen cache at its default size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fieldstream").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution can't size.

    Uses the configured value if set, otherwise one partition per core (at least Spark's default on a cluster).
    """
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
