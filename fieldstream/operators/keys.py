"""Deduplication and lookups by key.

Deduplication uses aggregates rather than windows to handle skew: each task partially aggregates its own rows
first, so the rows of a hot key are never all shuffled to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from fieldstream.scratch import staged


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row by `order_cols`."""
    return _select_per_key(df, key_cols, order_cols, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the last row by `order_cols`."""
    return _select_per_key(df, key_cols, order_cols, max_by)


def _select_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(value_struct, struct(*order_cols)).alias("chosen"))
        .select(*key_cols, "chosen.*")
    )


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if the row's key exists in `lookup_df`.

    `lookup_df` must be unique on `key_cols`. Null keys never match.
    """
    lookup_keys = lookup_df.select(*key_cols, lit(True).alias(flag_col))
    return df.join(lookup_keys, list(key_cols), "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if an earlier row by `order_cols` has the same key. Null keys are never flagged."""
    sort_key = struct(*order_cols)
    duplicate_keys = (
        df.groupBy(*key_cols)
        .agg(F.min(sort_key).alias(flag_col), count("*").alias("copies"))
        .filter("copies > 1")
    )
    first_occurrences = staged(duplicate_keys.drop("copies"))
    return df.join(first_occurrences, list(key_cols), "left").withColumn(
        flag_col, coalesce(col(flag_col) < sort_key, lit(False))
    )
