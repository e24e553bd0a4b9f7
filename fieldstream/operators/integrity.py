"""Referential integrity and constraint checks over full tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    length,
    lit,
    struct,
    when,
)

from fieldstream.functions.numbers import zero_if_null
from fieldstream.operators.keys import flag_matches
from fieldstream.tables import (
    FOREIGN_KEYS,
    INPUT_TABLES,
    TEXT_LIMITS,
    ForeignKey,
    Table,
)

TableReader = Callable[[Table], DataFrame]


def audit_foreign_keys(
    read_table: TableReader, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count child rows with a non-null key, orphan rows and distinct missing parent keys."""

    def audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        key_cols = foreign_key.parent.key
        # Pre-aggregate the child rows so that the join processes each key only once.
        key_counts = (
            read_table(foreign_key.child)
            .select(*key_cols)
            .dropna()
            .groupBy(*key_cols)
            .agg(count("*").alias("n"))
        )
        is_orphan = ~col("has_parent")
        return flag_matches(
            key_counts, read_table(foreign_key.parent), key_cols, "has_parent"
        ).agg(
            lit(foreign_key.child.name).alias("child_table"),
            lit(foreign_key.parent.name).alias("parent_table"),
            zero_if_null(F.sum("n")).alias("checked_rows"),
            zero_if_null(F.sum(when(is_orphan, col("n")))).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_keys"),
        )

    return reduce(DataFrame.union, map(audit_foreign_key, foreign_keys))


def audit_constraints(
    read_table: TableReader, tables: Iterable[Table] = INPUT_TABLES
) -> DataFrame:
    """Count the rows that violate each table's `unique`, `not_null` and `max_length` constraints.

    A key that occurs n times counts as n - 1 violations. Each table is scanned once.
    """

    def audit_table(table: Table) -> DataFrame:
        violation_exprs = {("unique", ", ".join(table.key)): count("*") - 1}
        for name in (*table.key, *table.required):
            violation_exprs["not_null", name] = count_if(col(name).isNull())
        for name, limit in TEXT_LIMITS.get(table, {}).items():
            violation_exprs["max_length", name] = count_if(length(name) > limit)

        count_cols = [
            expr.alias(f"rule_{i}") for i, expr in enumerate(violation_exprs.values())
        ]
        key_counts = (
            read_table(table)
            .groupBy(*table.key)
            .agg(count("*").alias("n"), *count_cols)
        )
        findings = [
            struct(
                lit(table.name).alias("table_name"),
                lit(rule).alias("rule"),
                lit(columns).alias("column_names"),
                zero_if_null(F.sum("n")).alias("checked_rows"),
                zero_if_null(F.sum(f"rule_{i}")).alias("violations"),
            )
            for i, (rule, columns) in enumerate(violation_exprs)
        ]
        return key_counts.agg(array(*findings).alias("findings")).select(
            inline_outer("findings")
        )

    return reduce(DataFrame.union, map(audit_table, tables))


def with_child_count(
    parents: DataFrame, children: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Add `count_col` with the number of `children` rows that match each parent on `join_key`."""
    counts = children.groupBy(join_key).agg(count("*").alias(count_col))
    return parents.join(counts, join_key, "left").withColumn(
        count_col, zero_if_null(count_col)
    )
