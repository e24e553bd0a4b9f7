"""Tiered image storage (hot, cold and catalogue) that puts old images on cheaper storage, with single-image lookup."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    first,
    isnotnull,
    lit,
    md5,
    octet_length,
    substring,
    when,
)

from fieldstream.functions.object_keys import PARTITION_YEAR, object_key, tier_for_date
from fieldstream.functions.times import utc_day
from fieldstream.operators.object_store import find_image
from fieldstream.scratch import staged
from fieldstream.session import run_concurrently
from fieldstream.sources.files import write_files
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import CATALOGUE, OBJECTS, Table

# Reads the objects of one tier without scanning the other tiers.
TierReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class TieredStore:
    """Hot, cold and catalogue warehouses, each on any file system. An unknown tier gets its own folder in `cold`."""

    hot: Warehouse
    cold: Warehouse
    catalogue: Warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, hot: str, cold: str, catalogue: str
    ) -> "TieredStore":
        return cls(*(Warehouse(spark, place) for place in (hot, cold, catalogue)))

    def read_tier(self, tier: str) -> DataFrame:
        return (self.hot if tier == "hot" else self.cold).read(OBJECTS, [tier])

    def build(self, objects: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Write the objects partitioned by tier and sorted by key, and the catalogue partitioned by day.

        Returns per-partition statistics computed from the written files. Each table is fully overwritten, so the
        build is idempotent, even after an interrupted run.
        """
        if self.hot.root == self.cold.root:
            raise ValueError("hot and cold images need separate places")
        writes = [
            (self.hot, OBJECTS, objects.filter("tier = 'hot'"), "file_bytes"),
            (self.cold, OBJECTS, objects.filter("tier != 'hot'"), "file_bytes"),
            (self.catalogue, CATALOGUE, catalogue, "image_etag"),
        ]
        return reduce(
            DataFrame.union,
            run_concurrently(
                objects.sparkSession, *(partial(_write, *args) for args in writes)
            ),
        )


def fetch_image(
    read_tier: TierReader,
    area_name: str,
    product_name: str,
    day: date,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Look up an image in the tier for its date.

    Returns one row with a `found` flag and, if the image exists, its download file name and `file_bytes`.
    """
    tier = tier_for_date(day, partition_year)
    image_df = find_image(read_tier(tier), area_name, product_name, day, partition_year)
    is_found = isnotnull("file_bytes")
    return image_df.agg(first("file_bytes").alias("file_bytes")).select(
        lit(day).alias("image_date"),
        object_key(lit(area_name), lit(product_name), lit(day)).alias("object_key"),
        lit(tier).alias("tier"),
        is_found.alias("found"),
        when(is_found, f"{area_name}_{product_name}_{day}.tif").alias("file_name"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        md5("file_bytes").alias("content_md5"),
        "file_bytes",
    )


def download_images(
    read_tier: TierReader,
    area_name: str,
    product_name: str,
    days: Iterable[date],
    output_dir: str,
    partition_year: int = PARTITION_YEAR,
) -> DataFrame:
    """Fetch the image for each day and write those found to a new directory. Returns one row per day."""
    lookups = (
        fetch_image(read_tier, area_name, product_name, day, partition_year)
        for day in sorted(set(days))
    )
    images_df = staged(reduce(DataFrame.union, lookups))
    write_files(images_df.filter("found"), output_dir, array("file_name"), "file_bytes")
    return images_df.drop("file_bytes")


def _write(place: Warehouse, table: Table, rows: DataFrame, content: str) -> DataFrame:
    with place.transaction() as transaction:
        written_df = transaction.replace(table, rows.select(table.columns))
    partition = coalesce(
        (utc_day(table.day_of) if table.day_of else col(table.section)).cast("string"),
        lit(""),
    )
    metrics = {
        "row_count": lit(1),
        "content_bytes": octet_length(content),
        "checksum": conv(substring(md5(content), 1, 8), 16, 10).cast("bigint"),
    }
    file_size = col("_metadata.file_size").alias("stored_bytes")
    by_file = written_df.groupBy(
        partition.alias("section"), "_metadata.file_path", file_size
    )
    file_stats_df = by_file.agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    totals = [F.sum(name).alias(name) for name in (*metrics, "stored_bytes")]
    return file_stats_df.groupBy(lit(table.name).alias("table_name"), "section").agg(
        *totals
    )
