"""Assign consecutive row numbers without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fieldstream.functions.columns import ColumnOrName
from fieldstream.scratch import checkpoint_eagerly


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `group_size` and a 1-based `row_no` within each group, ordered by `order_cols`.

    Group columns must not be null. Rows are range-partitioned, so a large group is spread across many tasks. Each
    task numbers its own partition, and only the per-partition row counts are summed per group to derive offsets.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    # The IDs depend on the sampled range bounds, so checkpoint them before they are read twice.
    indexed_df = checkpoint_eagerly(
        sorted_df.withColumns(
            {"stretch": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_row_count = F.sum("length").over(group_window.orderBy("stretch")) - col(
        "length"
    )
    partition_offsets = (
        indexed_df.groupBy(*group_cols, "stretch")
        .agg(F.min("place").alias("first_place"), count("*").alias("length"))
        .select(
            *group_cols,
            "stretch",
            (preceding_row_count + 1 - col("first_place")).alias("shift"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    return indexed_df.join(partition_offsets, [*group_cols, "stretch"]).select(
        *df.columns, (col("place") + col("shift")).alias("row_no"), "group_size"
    )


def with_sequential_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_col: str,
    order_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Set `id_col` to consecutive IDs ordered by `order_cols`, starting after the maximum ID in `existing_df`."""
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    numbered_df = with_row_numbers(df, [], order_cols)
    return numbered_df.withColumn(id_col, col("row_no") + max_id).drop(
        "row_no", "group_size"
    )
