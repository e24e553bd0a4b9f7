"""Maintenance jobs that apply to any table."""

from functools import partial

from pyspark.sql import DataFrame

from fieldstream.session import run_concurrently
from fieldstream.sources.warehouse import Transaction, Warehouse, get_partition_values
from fieldstream.tables import DERIVED_FOREIGN_KEYS, FOREIGN_KEYS, Table


def compact(warehouse: Warehouse, table: Table) -> DataFrame:
    """Rewrite a table in its declared layout, merging imported, appended and revised data. Returns its rows."""
    with warehouse.transaction() as transaction:
        return transaction.replace(table, transaction.read(table))


def cascade_delete(
    transaction: Transaction, parent: Table, keys_to_delete: DataFrame
) -> None:
    """Delete the `parent` rows that match `keys_to_delete`, along with their dependent rows in child tables.

    Only the affected partitions are rewritten. Deleting preserves their sort order, so no shuffle is needed.
    """
    if keys_to_delete.isEmpty():
        return
    child_tables = [
        fk.child
        for fk in FOREIGN_KEYS + DERIVED_FOREIGN_KEYS
        if fk.parent == parent and fk.cascade
    ]

    def delete_from(table: Table) -> None:
        if transaction.has(table):
            partitions = get_partition_values(
                table,
                transaction.read(table).join(
                    keys_to_delete, list(parent.key), "left_semi"
                ),
            )
            remaining = transaction.read(table, partitions).join(
                keys_to_delete, list(parent.key), "left_anti"
            )
            transaction.replace(table, remaining, partitions, in_ranges=True)

    run_concurrently(
        transaction.spark,
        *(partial(delete_from, table) for table in (parent, *child_tables))
    )
