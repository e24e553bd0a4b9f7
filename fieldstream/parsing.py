"""Helpers for CPU-bound transformations, such as text parsing, that cost far more per row than the scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan by `key_cols` if it has too few partitions to keep the cores busy; otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated only once per row.

    With `withColumns`, the optimizer would inline each expression into every downstream filter and join condition
    that references it. A generator acts as an optimization barrier, and this one yields exactly one row per input row.
    """
    return df.select(
        "*",
        inline_outer(
            array(struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
