"""Readers for a data folder, which stores each input table as `<name>.parquet` (a single file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from fieldstream.tables import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables and return them in argument order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, including files that arrive later.

    By default each micro-batch processes all new files, so file order doesn't matter. With `files_per_batch`, files
    are processed in order of modification time, which must then match the order of their rows.
    """
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that a single file also matches; a plain path would have to be a directory.
    folder, name = table_path(data_dir, table).rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")
