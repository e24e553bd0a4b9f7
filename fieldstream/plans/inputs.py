"""Table readers that let read-only plans accept either a data folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fieldstream.operators.periods import filter_by_values
from fieldstream.sources import data_folder
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import OBJECTS, Table


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a data folder or from a single consistent warehouse snapshot."""
    snapshot = Warehouse(spark, folder).snapshot()
    if snapshot.version > 0:
        return [snapshot.read(table) for table in tables]
    return data_folder.read_tables(spark, folder, *tables)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from a data folder or warehouse."""
    return read_tables(spark, folder, table)[0]


def read_tier(spark: SparkSession, folder: str, tier: str) -> DataFrame:
    """Read the image objects of one storage tier. In a warehouse, the other tiers' partitions are pruned."""
    snapshot = Warehouse(spark, folder).snapshot()
    if snapshot.version > 0:
        return snapshot.read(OBJECTS, [tier])
    return filter_by_values(data_folder.read_table(spark, folder, OBJECTS), tier=tier)
