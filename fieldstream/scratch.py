"""Checkpointing and staging of intermediate results so that they survive executor loss.

All data is written to the shared folder set by `spark.checkpoint.dir`, which in local mode defaults to `scratch`
under Spark's warehouse directory. Jobs delete large staging tables once they are no longer needed. Lazily evaluated
results keep reading their staged data from this folder, so configure a retention policy for it.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldstream.session import is_local
from fieldstream.sources.shared_folder import SharedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to a Parquet staging table and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, so Spark
    broadcasts it in a join if it is small and shuffles it otherwise.

    Stage an aggregate before joining it to data that may be skewed on the join key. Adaptive query execution (AQE)
    only splits skewed partitions when both sides come directly from a shuffle, which an aggregate on that key doesn't.
    """
    return _materialise_to_parquet(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose tables are deleted on exit and must not be read afterwards."""
    path = new_scratch_path(spark, "stages")
    try:
        yield lambda rows: _materialise_to_parquet(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        folder, name = SharedFolder.of_file(spark, path)
        folder.remove(name)


def _materialise_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Leaves no files, which suits micro-batches."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
